"""Approximate distinct orders against an exact count, and page jobs."""

import os

import pytest
from pyspark.sql import functions as F

from depotline import reports
from depotline.operators import freight, inventory
from depotline.plans import pages
from depotline.sources.readers import Sources


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_shipments_within_bound(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = {r.CarrierName: r for r in reports.approx_shipments_by_carrier(spark, data).collect()}
    exact = {r.CarrierName: r for r in reports.carrier_freight_ranking(spark, data).collect()}
    assert set(got) == set(exact)
    for name, row in exact.items():
        approx = got[name].ApproxShipments
        if row.Shipments <= 1000:
            assert approx == row.Shipments, name
        else:
            assert abs(approx - row.Shipments) <= 0.05 * row.Shipments, name
        assert got[name].FreightCost == pytest.approx(row.FreightCost)


def test_inventory_page_with_selection(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    sel = pages.Selection(warehouse="Southbay Warehouse", category="Phones")
    page = pages.inventory_analytics_page(Sources(spark, data), sel)
    stock = reports.stock_fact(spark, data).where(
        (F.col("WarehouseLocation") == "Southbay Warehouse") & (F.col("Category") == "Phones")
    )
    assert page.headline.collect() == inventory.inventory_kpis(stock).collect()
    paths = pages.write_page(page, str(tmp_path / "out"))
    assert set(paths) == {
        "stock_by_product", "inventory_status_distribution", "turnover_by_product",
        "holding_cost_by_product", "low_stock_alerts", "inventory_detail",
    }
    detail = spark.read.parquet(paths["inventory_detail"])
    assert detail.count() == stock.count()


def test_control_tower_page_writes_outputs(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    page = pages.control_tower_page(Sources(spark, data))
    paths = pages.write_page(page, str(tmp_path / "tower"))
    assert len(paths) == 16
    assert spark.read.parquet(paths["action_plan"]).count() == 1
    assert page.headline.count() == 1


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_pages_follow_category_and_product(spark, data_root):
    from depotline.operators import delivery, executive, supplier

    data = os.path.join(data_root, "sf0.001")
    src = Sources(spark, data)
    orders = reports.order_fact(spark, data)
    product = orders.where(F.col("Category") == "Audio").select("ProductName").first().ProductName
    sel = pages.Selection(category="Audio", product=product)
    kept = orders.where((F.col("Category") == "Audio") & (F.col("ProductName") == product))
    page = pages.delivery_operations_page(src, sel)
    assert _rows(page.headline) == _rows(delivery.delivery_kpis(kept))
    page = pages.executive_logistics_page(src, sel)
    assert _rows(page.headline) == _rows(supplier.supplier_scorecard(kept, "a"))
    # The warehouse slicer narrows stock lines only, never order rows.
    tower = pages.control_tower_page(src, pages.Selection(warehouse="Northgate Warehouse"))
    stock = reports.stock_fact(spark, data).where(F.col("WarehouseLocation") == "Northgate Warehouse")
    assert _rows(tower.headline) == _rows(executive.kpi_ribbon(stock, orders))


def test_approx_shipments_of_odd_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    src = Sources(spark, data)
    got = freight.approx_shipments_by_carrier(src.orders(), src.shipments()).collect()
    want = freight.carrier_freight_ranking(reports.order_fact(spark, data, False)).collect()
    assert sorted((r.CarrierName, r.ApproxShipments, round(r.FreightCost, 4)) for r in got) == sorted(
        (r.CarrierName, r.Shipments, round(r.FreightCost, 4)) for r in want
    )
