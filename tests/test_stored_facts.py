"""Facts that later reports read again, published pages, and live figures over replaced files."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotline import reports
from depotline.operators import delivery, executive, freight, supplier
from depotline.plans import facts, pages
from depotline.plans.storage import StoredFacts
from depotline.sources.readers import Sources


@pytest.fixture
def tables(data_root, tmp_path):
    """A copy of the source tables that a test may change."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("products", "inventory", "supplier_orders", "transportation", "hubs"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def _halve(spark, path):
    """Replace a table by the first half of its rows."""
    import pyarrow.parquet as pq

    table = pq.read_table(path)
    pq.write_table(table.slice(0, table.num_rows // 2), path)


def test_a_second_report_reads_the_stored_fact(spark, tables):
    lazy = sorted(map(tuple, reports.supplier_summary(spark, tables).collect()))
    stored = reports.build_order_fact(spark, tables)
    again = reports.order_fact(spark, tables, with_products=False)
    assert again.inputFiles() == stored.inputFiles() == facts.stored_orders(Sources(spark, tables)).inputFiles()
    assert sorted(map(tuple, reports.supplier_summary(spark, tables).collect())) == lazy
    _halve(spark, os.path.join(tables, "supplier_orders.parquet"))
    changed = reports.build_order_fact(spark, tables)
    assert changed.inputFiles() != stored.inputFiles() and changed.count() < stored.count()


def test_stored_orders_hold_no_measures_but_return_them(spark, tables):
    joined = reports.order_fact(spark, tables)
    rows = sorted(map(str, joined.collect()))
    stored = reports.build_order_fact(spark, tables)
    written = spark.read.parquet(os.path.dirname(stored.inputFiles()[0])).columns
    measures = {"LeadTime", "Delay", "TransitDays", "OnTime", "UnitsForCost", "Revenue", "ProductCost", "Profit"}
    assert set(written) == set(joined.columns) - measures
    assert stored.dtypes == joined.dtypes and sorted(map(str, stored.collect())) == rows != []


def test_leaders_join_the_sources_once(spark, tables):
    joined = reports.order_fact(spark, tables)
    leaders = reports.top_performers(spark, tables)
    (folder,) = {os.path.dirname(file) for file in leaders.inputFiles()}
    assert "order_rows" in folder
    assert sorted(map(tuple, leaders.collect())) == sorted(map(tuple, executive.top_performers(joined).collect()))
    stored = reports.build_order_fact(spark, tables)
    assert set(reports.top_performers(spark, tables).inputFiles()) == set(stored.inputFiles())


def test_figures_with_a_shared_order_count_are_the_same(spark):
    columns = "OrderID string, OrderStatus string, SupplierName string, TransitMode string, CarrierName string, ShippingCost decimal(18,4), DistanceMiles decimal(18,4), TransitDays int, LeadTime int, OnTime boolean, QuantityReceived long, DefectQuantity long"
    lines = [("A", "Delivered", "S", "Air", "C", 5, 10, 2, 4, True, 3, 1), ("A", "Delivered", "S", "Road", "C", 2, 30, None, 5, False, 3, 0)]
    lines += [("B", "Delivered", "T", "Air", "D", 7, 20, 1, None, True, 2, 0), ("B", "Delivered", None, "Air", "D", 7, 20, 1, 3, True, 2, 0), ("C", "Cancelled", "S", None, None, 0, 0, None, None, False, 0, 0)]
    orders = spark.createDataFrame([tuple(Decimal(v) if i in (5, 6) else v for i, v in enumerate(line)) for line in lines], columns)
    for figures in (freight.mode_efficiency, freight.carrier_mode_cost, freight.carrier_freight_ranking, supplier.supplier_summary):
        once, apart = figures(orders), figures(orders, stored=True)
        assert once.columns == apart.columns and sorted(once.collect(), key=str) == sorted(apart.collect(), key=str) != []
    count = delivery.order_count(orders)
    assert count.first().OrderCount == 3
    assert freight.freight_summary(orders, count).collect() == freight.freight_summary(orders).collect()


def test_outputs_of_a_page_share_the_count_of_orders(spark, tables):
    page = pages.executive_summary_page(Sources(spark, tables))
    for output in ("financial_kpis", "freight_summary", "mode_freight_ranking", "freight_extremes"):
        assert "count(distinct" not in page.outputs[output]._jdf.queryExecution().optimizedPlan().toString(), output


def test_outputs_of_the_executive_page_share_the_sums_of_the_order_rows(spark, tables):
    page = pages.executive_summary_page(Sources(spark, tables))
    reading = {name for name, rows in page.outputs.items() if [file for file in rows.inputFiles() if "/order_fact-" in file]}
    assert reading == {"carrier_freight_ranking", "executive_detail"}


def test_outputs_of_the_tower_share_the_sums_of_the_order_rows(spark, tables):
    page = pages.control_tower_page(Sources(spark, tables))
    shared = ["sla_benchmark", "category_financials", "supplier_scorecard_b", "supplier_rates_long", "mode_speed_comparison", "action_plan"]
    for name, rows in [("kpi_ribbon", page.headline), *((name, page.outputs[name]) for name in shared)]:
        assert not [file for file in rows.inputFiles() if "_fact-" in file], name


def test_an_unfinished_fact_is_not_used(spark, tables):
    def fail():
        raise RuntimeError("stopped")

    store, source = StoredFacts(spark), [os.path.join(tables, "hubs.parquet")]
    with pytest.raises(RuntimeError):
        store.get("unfinished", source, fail)
    assert store.find("unfinished", source) is None
    assert store.get("unfinished", source, lambda: spark.range(3)).count() == store.find("unfinished", source).count() == 3


def test_pages_are_published_and_replaced_as_a_whole(spark, tables, tmp_path, monkeypatch):
    out = str(tmp_path / "published")
    first = {(row.Page, row.Output): row for row in reports.page_outputs(spark, tables, out).collect()}
    assert len(first) == 71
    read = lambda page, output: spark.read.parquet(os.path.join(out, page, output))
    for (page, output), row in first.items():
        table = read(page, output)
        assert row.Location == f"{page}/{output}" and table.count() == row.Rows
        assert len(table.columns) == len(set(table.columns)) > 0
    assert [row.Leader for row in read("executive_logistics_page", "top_performers").collect()] == ["Best supplier A"]
    assert read("control_tower_page", "kpi_ribbon").collect() == reports.kpi_ribbon(spark, tables).collect()

    for page in list(pages.PAGES)[1:4]:  # the other pages are published in the same way
        monkeypatch.delitem(pages.PAGES, page)
    with monkeypatch.context() as broken:
        broken.setitem(pages.PAGES, "control_tower_page", lambda *_: pages.Page(spark.range(1).select(F.raise_error(F.lit("stopped")))))
        with pytest.raises(Exception, match="stopped"):
            reports.page_outputs(spark, tables, out, category="Audio")
    assert read("inventory_analytics_page", "inventory_detail").count() == first["inventory_analytics_page", "inventory_detail"].Rows

    second = {(row.Page, row.Output): row.Rows for row in reports.page_outputs(spark, tables, out, category="no such category").collect()}
    assert second["inventory_analytics_page", "inventory_detail"] == 0 == read("inventory_analytics_page", "inventory_detail").count()
    assert set(second) == {key for key in first if key[0] in pages.PAGES}
    assert read("delivery_operations_page", "delivery_kpis").count() == 1


def test_live_figures_start_afresh_when_a_file_was_replaced(spark, tables):
    same = lambda: reports.live_delivery_kpis(spark, tables).collect() == reports.delivery_kpis(spark, tables).collect()
    assert same() and same()
    _halve(spark, os.path.join(tables, "supplier_orders.parquet"))
    assert same()


def test_text_with_a_line_feed_is_unreadable(spark):
    from depotline.functions.parsing import parse_date, parse_integer, parse_money

    rows = spark.createDataFrame([("12\n", "1.5\n", "2025-01-01\n"), (" 12 ", "1.5", "2025-01-01")], "i string, m string, d string")
    bad, good = rows.select(parse_integer("i"), parse_money("m").cast("double"), parse_date("d").cast("string")).collect()
    assert tuple(bad) == (0, 0.0, None) and tuple(good) == (12, 1.5, "2025-01-01")


def test_a_fine_holding_rate_keeps_its_digits(spark, tables):
    coarse = {row.ProductName: row.MonthlyHoldingCost for row in reports.holding_cost_by_product(spark, tables, rate="0.01").collect()}
    fine = {row.ProductName: row.MonthlyHoldingCost for row in reports.holding_cost_by_product(spark, tables, rate="0.01234567").collect()}
    for name, cost in coarse.items():
        assert float(fine[name]) == pytest.approx(1.234567 * float(cost), abs=1e-5)


def test_an_empty_order_id_counts_as_an_order(spark):
    from depotline.operators import freight

    orders = spark.createDataFrame([("",), ("A",)], "OrderID string")
    shipments = spark.createDataFrame([("", "Carrier", 1), ("A", "Carrier", 1)], "OrderID string, CarrierName string, ShippingCost int")
    (row,) = freight.approx_shipments_by_carrier(orders, shipments).collect()
    assert row.ApproxShipments == 2
