"""Invariants of the reports on generated tables, and independence of the
results from the number of shuffle partitions.

Generated rows are made up for the tests.
"""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotline import reports
from depotline.operators import delivery, freight, supplier
from depotline.plans import facts
from depotline.plans.ranking import number_rows
from depotline.sources import schemas
from depotline.sources.readers import typed_inventory, typed_orders, typed_products, typed_shipments

STATUS = st.sampled_from(["Delivered", "Cancelled", "In Transit", "delivered", "Delivered ", None])
DATE = st.sampled_from(["2025-01-01", "2025-01-05", "2025-01-09", "2025-02-30", "", None, " 2025-01-03 "])
QTY = st.sampled_from(["10", "0", " 5 ", "1,000", "-3", None, "n/a"])
MONEY = st.sampled_from(["100.00", "55.5", "", "N/A", None, "-1.25"])
MODE = st.sampled_from(["Air", "Road", "Sea", "AIR", None])
ORDER_IDS = [f"O{i}" for i in range(6)]

order_row = st.tuples(
    st.sampled_from(ORDER_IDS), st.sampled_from(["P1", "P2", "P9"]), st.sampled_from(["S1", "S2", None]),
    DATE, DATE, DATE, QTY, QTY, QTY, STATUS,
)
ship_row = st.tuples(
    st.sampled_from(ORDER_IDS + ["OX"]), st.sampled_from(["C1", "C2", None]), MODE, MONEY, MONEY, DATE
)


def _fact(spark, order_rows, ship_rows):
    products = typed_products(spark.createDataFrame(
        [("P1", "A", "Cat", "1.00", "2.00"), ("P2", "B", None, "3.00", "2.50")], schemas.PRODUCTS))
    inventory = typed_inventory(spark.createDataFrame(
        [("P1", "H1", "1", "1", "1", "1", 1), ("P2", "H2", "1", "1", "1", "1", 2)], schemas.INVENTORY))
    orders = typed_orders(spark.createDataFrame(order_rows, schemas.SUPPLIER_ORDERS))
    shipments = typed_shipments(spark.createDataFrame(ship_rows, schemas.TRANSPORTATION))
    return facts.build_order_fact(orders, shipments, products, inventory)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(order_row, min_size=0, max_size=12), st.lists(ship_row, min_size=0, max_size=12))
def test_order_invariants(spark, order_rows, ship_rows):
    fact = _fact(spark, order_rows, ship_rows).cache()
    k = delivery.delivery_kpis(fact).first()
    assert k.Delivered + k.Cancelled + k.InTransit <= k.TotalOrders
    expected_rows = sum(max(1, sum(1 for s in ship_rows if s[0] == o[0])) for o in order_rows)
    assert k.TotalOrders == expected_rows == fact.count()
    total = freight.transport_kpis(fact).first().TotalCost
    by_hub = sum(r.ShippingCost for r in freight.freight_by_hub(fact).collect())
    by_mode = sum(r.TotalShippingCost for r in freight.freight_by_mode(fact).collect())
    unmoded = fact.where(F.col("TransitMode").isNull()).agg(F.sum("ShippingCost")).first()[0] or 0
    assert by_hub == pytest.approx(total) and by_mode + float(unmoded) == pytest.approx(total)
    for card in (supplier.supplier_scorecard(fact, "a"), supplier.supplier_scorecard(fact, "b")):
        for r in card.collect():
            for v in (r.SpeedScore, r.CostScore):
                assert v is None or 0.0 <= v <= 100.0
        assert sorted(r.Rank for r in card.collect()) == list(range(1, card.count() + 1))
    fact.unpersist()


def test_numbering_has_no_gaps(spark):
    df = spark.range(0, 777).select((F.col("id") % 13).alias("k"), F.col("id"))
    got = sorted(r.Position for r in number_rows(df, [F.col("k"), F.col("id")]).collect())
    assert got == list(range(1, 778))


@pytest.mark.parametrize("name", ["supplier_summary", "route_performance", "warehouse_inventory",
                                  "product_performance", "low_stock_alerts"])
def test_same_results_for_any_partition_count(spark, data_root, name):
    data = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, getattr(reports, name)(spark, data).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
