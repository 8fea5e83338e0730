"""Odd cases of the facts and reports on small hand-made tables.

All rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from depotline.operators import delivery, executive, finance, freight, inventory, supplier
from depotline.operators.sums import summed
from depotline.plans import facts
from depotline.sources import schemas
from depotline.sources.readers import typed_inventory, typed_orders, typed_products, typed_shipments

PRODUCTS = [
    ("P1", "Widget", "Audio", "10.00", "15.00"),
    ("P2", "Widget", "Audio ", "20.00", "n/a"),
    ("P3", "Gadget", None, "5.00", "9.00"),
]
INVENTORY = [
    ("P1", " Hub A ", "0", "5", "0", "100", 7),
    ("P1", "Hub B", "3", "5", "10", "100", 2),
    ("P2", "Hub B", "50", "5", "10", "100", 3),
    ("P9", "Hub A", "-4", "1", "-10", "", 4),
]
ORDERS = [
    # early, on time, 3 days late, 4 days late
    ("O1", "P1", "S1", "2025-01-01", "2025-01-10", "2025-01-08", "10", "10", "1", "Delivered"),
    ("O2", "P1", "S1", "2025-01-01", "2025-01-10", "2025-01-10", "10", "10", "0", "Delivered"),
    ("O3", "P2", "S2", "2025-01-01", "2025-01-10", "2025-01-13", "10", "8", "0", "Delivered"),
    ("O4", "P3", "S2", "2025-02-01", "2025-02-10", "2025-02-14", "10", "10", "2", "Delivered"),
    # in transit, cancelled without a shipment, unknown product, odd spelling
    ("O5", "P1", "S1", "2025-02-01", "2025-02-10", "", "10", "0", "0", "In Transit"),
    ("O6", "P2", None, "2025-02-01", "2025-02-10", None, "10", "0", "0", "Cancelled"),
    ("O7", "PX", "S3", "2025-03-01", "2025-03-05", "2025-03-05", "4", "0", "0", "Delivered"),
    ("O8", "P1", "S1", "31/12/2025", "2025-02-30", "TBD", "1,000", "5", "0", "delivered"),
]
SHIPMENTS = [
    ("O1", "C1", "Air", "100.00", "50.0", "2025-01-02"),
    ("O2", "C1", "Air", "300.00", "50.0", "2025-01-02"),
    ("O3", "C2", "Road", "50.00", "40.0", "2025-01-14"),
    ("O3", "C2", "Road", "70.00", "40.0", "2025-01-02"),
    ("O4", "C3", "AIR", "N/A", "", "2025-02-02"),
    ("O5", "C1", None, "10.00", "10.0", "2025-02-03"),
    ("O7", "C2 ", "Road", "20.00", "5.0", None),
    ("OZ", "C1", "Air", "999.00", "1.0", "2025-01-01"),
]


@pytest.fixture(scope="module")
def src(spark):
    return {
        "products": typed_products(spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)),
        "inventory": typed_inventory(spark.createDataFrame(INVENTORY, schemas.INVENTORY)),
        "orders": typed_orders(spark.createDataFrame(ORDERS, schemas.SUPPLIER_ORDERS)),
        "shipments": typed_shipments(spark.createDataFrame(SHIPMENTS, schemas.TRANSPORTATION)),
    }


@pytest.fixture(scope="module")
def orders(src):
    return facts.build_order_fact(src["orders"], src["shipments"], src["products"], src["inventory"]).cache()


@pytest.fixture(scope="module")
def stock(src):
    return facts.build_inventory_fact(src["inventory"], src["products"]).cache()


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_order_fact_rows_and_measures(orders):
    rows = orders.collect()
    assert len(rows) == 9  # O3 has two shipment lines; OZ names no order
    o = {}
    for r in rows:
        o.setdefault(r.OrderID, []).append(r)
    assert [r.OnTime for r in o["O1"]] == [True] and o["O1"][0].Delay == -2
    assert o["O3"][0].Delay == 3 and not o["O3"][0].OnTime
    assert o["O5"][0].LeadTime is None and o["O5"][0].OnTime is False
    assert o["O6"][0].TransitMode is None and float(o["O6"][0].ShippingCost) == 0.0
    assert o["O7"][0].ProductName is None and float(o["O7"][0].UnitCost) == 0.0
    assert o["O7"][0].WarehouseLocation == "Central Warehouse"
    assert o["O1"][0].WarehouseLocation == "Hub B"  # smallest LineNo
    assert o["O4"][0].WarehouseLocation == "Central Warehouse"
    assert o["O8"][0].OrderDate is None and o["O8"][0].QuantityOrdered == 0
    assert float(o["O3"][0].Revenue) == 0.0 and float(o["O3"][0].Profit) == -160.0
    transit = sorted(r.TransitDays for r in o["O3"])
    assert transit == [-1, 11]


def test_delivery_kpis(orders):
    k = delivery.delivery_kpis(orders).first()
    assert (k.TotalOrders, k.Delivered, k.Cancelled, k.InTransit) == (9, 6, 1, 1)
    assert k.SuccessRate == pytest.approx(6 / 8 * 100)
    assert k.OTDPercent == pytest.approx(3 / 6 * 100)
    assert k.QuantityReceived == 46 and k.Defects == 3  # O3 counts once per shipment line


def test_status_labels(orders):
    labels = {(r.OrderID, r.DeliveryStatus) for r in delivery.shipment_inspector(orders, "tower").collect()}
    assert ("O1", "On Time") in labels and ("O3", "Moderate Delay") in labels
    assert ("O4", "Critical Delay (>3 Days)") in labels and ("O5", "Moderate Delay") in labels


def test_transit_means(orders):
    t = freight.transport_kpis(orders).first()
    assert t.Shipments == 8  # distinct orders, cancelled included
    eff = by(freight.mode_efficiency(orders), "TransitMode")
    assert set(eff) == {"Air", "Road", "AIR"}
    assert eff["Road"].AvgTransitDays == pytest.approx((11 - 1) / 2)
    by_mode = by(freight.freight_by_mode(orders), "TransitMode")
    assert by_mode["Road"].Shipments == 3


def test_product_groups_skip_unknown(orders):
    names = by(finance.sales_by_product(orders), "ProductName")
    assert set(names) == {"Widget", "Gadget"} and names["Widget"].QuantityReceived == 36
    cats = by(finance.category_sales(orders), "Category")
    assert set(cats) == {"Audio", "Audio "}


def test_freight_savings_variants(orders):
    strict = freight.freight_savings(orders).first()
    loose = freight.freight_savings(orders, permissive=True).first()
    assert strict.AirCost == pytest.approx(200.0) and strict.RoadCost == pytest.approx(140 / 3)
    assert strict.NonUrgentAir == 2
    assert strict.PotentialSavings == pytest.approx(2 * (200 - 140 / 3))
    assert loose.CostDifference == pytest.approx(strict.CostDifference)


def test_stock_rules(stock):
    dist = by(inventory.inventory_status_distribution(stock), "Status")
    assert (dist["Healthy"].Lines, dist["Low Stock"].Lines, dist["Out of Stock"].Lines) == (3, 1, 1)
    k = inventory.inventory_kpis(stock).first()
    assert (k.LowStockProducts, k.Stockouts, k.TotalStock) == (2, 1, 49)
    wh = by(inventory.warehouse_inventory(stock), "WarehouseLocation")
    assert set(wh) == {" Hub A ", "Hub A", "Hub B"}
    assert (wh["Hub B"].LowStockProducts, wh["Hub B"].LowStockHere) == (1, 1)
    assert (wh[" Hub A "].LowStockProducts, wh[" Hub A "].LowStockHere) == (1, 1)


def test_turnover_zero_stock(stock, orders):
    t = by(inventory.turnover_by_product(stock, orders), "ProductName")
    # P1 received 10+10+0+5 over two lines: 25/1 (stock 0) + 25/3; P2 8+8 over 50.
    assert t["Widget"].InventoryTurnover == pytest.approx(25 + 25 / 3 + 16 / 50)


def test_scorecard_equal_lead_times(orders):
    card = supplier.supplier_scorecard(orders.where(F.col("SupplierName") == "S2"), "b").first()
    assert card.SpeedScore == 100.0 and card.CostScore == 100.0 and card.Rank == 1


QUANTITIES = ["QuantityOrdered", "QuantityReceived", "DefectQuantity"]
MONEY = ["ShippingCost", "DistanceMiles", "Revenue", "ProductCost", "Profit"]


@pytest.mark.parametrize("kept", ["true", "SupplierName = 'S2'", "OrderStatus = 'Cancelled'", "false"])
def test_summed_rows_give_the_same_reports(orders, stock, kept):
    """Rows with null keys, repeated rows and days that nobody knows count as before."""
    rows = orders.unionByName(orders.where("OrderID in ('O1', 'O5', 'O6')")).where(kept)
    count = delivery.order_count(rows)
    sums = lambda *keys: summed(rows, ["OrderStatus", "OnTime", *keys], [*QUANTITIES, *MONEY, "LeadTime", "TransitDays"])
    transport, products, suppliers = sums("TransitMode", "CarrierName"), sums("ProductName", "Category"), sums("SupplierName")
    reports = {
        "scorecard a": (supplier.supplier_scorecard(rows, "a"), supplier.supplier_scorecard(suppliers, "a")),
        "scorecard b": (supplier.supplier_scorecard(rows, "b"), supplier.supplier_scorecard(suppliers, "b")),
        "gauge": (delivery.otd_gauge(rows), delivery.otd_gauge(transport)),
        "modes": (freight.freight_by_mode(rows), freight.freight_by_mode(transport)),
        "speed": (freight.mode_speed_comparison(rows), freight.mode_speed_comparison(transport)),
        "efficiency": (freight.mode_efficiency(rows), freight.mode_efficiency(rows, sums=transport)),
        "ribbon": (executive.kpi_ribbon(stock, rows), executive.kpi_ribbon(stock, transport, count=count)),
        "products": (finance.product_performance(rows), finance.product_performance(products)),
        "categories": (finance.category_financials(rows), finance.category_financials(products)),
        "finance": (finance.financial_kpis(rows), finance.financial_kpis(transport, count)),
        "sales": (finance.sales_by_product(rows), finance.sales_by_product(products)),
        "profit": (finance.profit_by_product(rows), finance.profit_by_product(products)),
        "category sales": (finance.category_sales(rows), finance.category_sales(products)),
        "reliability": (delivery.delivery_reliability(rows), delivery.delivery_reliability(transport)),
        "suppliers": (supplier.supplier_kpis(rows), supplier.supplier_kpis(suppliers)),
        "ranking": (supplier.supplier_summary(rows), supplier.supplier_summary(rows, sums=suppliers)),
        "freight": (freight.freight_summary(rows), freight.freight_summary(transport, count)),
        "carriers": (freight.carrier_freight_ranking(rows), freight.carrier_freight_ranking(rows, sums=transport)),
        "pairs": (freight.carrier_mode_cost(rows), freight.carrier_mode_cost(rows, sums=transport)),
    }
    for name, (apart, shared) in reports.items():
        assert shared.dtypes == apart.dtypes, name
        assert sorted(map(str, shared.collect())) == sorted(map(str, apart.collect())), name


def test_empty_inputs(spark, orders, stock):
    none_orders, none_stock = orders.limit(0), stock.limit(0)
    k = delivery.delivery_kpis(none_orders).first()
    assert (k.TotalOrders, k.SuccessRate, k.AvgLeadTime) == (0, 0.0, 0.0)
    assert executive.executive_summary(none_stock, none_orders).count() == 1
    assert inventory.inventory_health(none_stock).first().Status == "Healthy"
    assert freight.air_vs_road(none_orders).count() == 0
    assert freight.freight_extremes(none_orders).count() == 0
    assert executive.action_plan(none_stock, none_orders).first().BestSupplier == "Top Supplier"
    assert supplier.best_and_worst_supplier(supplier.supplier_summary(none_orders)).count() == 0


def test_with_steps_and_named_filters(spark):
    from depotline.functions import derive
    from depotline.operators import selection

    # Made-up stock and order rows.
    stock = spark.createDataFrame(
        [(5, 10, 20, "2.5000", 30), (0, 1, 0, "1.0000", 0), (-2, 1, 5, None, 4)],
        "CurrentStock long, SafetyStock long, ReorderPoint long, UnitCost string, TotalReceived long",
    ).withColumn("UnitCost", F.col("UnitCost").cast("decimal(18,4)"))
    out = derive.with_turnover(derive.with_replenishment(derive.with_stock_value(stock))).collect()
    assert [float(r.StockValue) for r in out] == [12.5, 0.0, 0.0]
    assert [r.ReplenishmentQty for r in out] == [15, 0, 7]
    assert [r.InventoryTurnover for r in out] == [6.0, 0.0, -2.0]
    assert selection.low_stock(stock).count() == 3 and selection.stockouts(stock).count() == 1
    assert selection.needs_reorder(stock).count() == 2
    assert derive.project_present(stock, ["Nope", "CurrentStock"]).columns == ["CurrentStock"]
    assert derive.with_default_column(stock, "WarehouseLocation", "Not Specified").first().WarehouseLocation == (
        "Not Specified"
    )
