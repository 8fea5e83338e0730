"""Contradictory export lines, transfers between warehouses, and the scorecard of a selection."""

import os
from decimal import Decimal

from depotline import reports
from depotline.operators.supplier import supplier_scorecard
from depotline.operators.transfers import replenishment_plan


def test_transfers_come_before_purchases(spark):
    stock = spark.createDataFrame(
        [
            ("A", "East", 2, 10),  # misses 8
            ("A", "North", 9, 4),  # spares 5
            ("A", "South", 5, 1),  # spares 6, counted in two lines
            ("A", "South", 2, 0),
            ("A", "West", 0, 7),  # misses 7
            ("B", "East", -3, 2),  # misses 5, nobody spares any
            ("C", "East", 5, 5),  # misses and spares nothing
        ],
        "ProductID string, WarehouseLocation string, CurrentStock long, ReorderPoint long",
    )
    assert sorted(map(tuple, replenishment_plan(stock).collect())) == [
        ("A", "East", "North", 5),
        ("A", "East", "South", 3),
        ("A", "West", "Purchase", 4),
        ("A", "West", "South", 3),
        ("B", "East", "Purchase", 5),
    ]
    assert replenishment_plan(stock.limit(0)).count() == 0


def test_contradictory_lines_are_set_aside(spark, data_root, tmp_path):
    counts = reports.reconcile_sources(spark, os.path.join(data_root, "odd"), str(tmp_path / "found"))
    expected = {row.CheckName: row.Lines for row in counts.collect()}
    assert len(expected) == 8
    for table in ("supplier_orders", "transportation", "inventory"):
        written = spark.read.parquet(str(tmp_path / "found" / table))
        raw = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
        assert set(written.columns) == {"CheckName", *raw.columns}
        for row in written.groupBy("CheckName").count().collect():
            assert expected.pop(row.CheckName) == row["count"]
    assert not any(expected.values())


def test_suppliers_with_one_unit_cost_tie(spark):
    received = [1, 3, 7, 11, 49, 1_003, 77_777]
    rows = [(f"S{n}", "Delivered", n, n, 0, True, 5, Decimal("1299.99") * n) for n in received]
    orders = spark.createDataFrame(
        rows,
        "SupplierName string, OrderStatus string, QuantityOrdered long, QuantityReceived long, "
        "DefectQuantity long, OnTime boolean, LeadTime int, ProductCost decimal(38,4)",
    )
    assert {card.CostScore for card in supplier_scorecard(orders, "a").collect()} == {100.0}


def test_scorecard_of_a_selection(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    cards = reports.supplier_scorecard_selected(spark, data, category="Phones").collect()
    kept = reports.order_fact(spark, data).where("OrderStatus = 'Delivered' AND Category = 'Phones'")
    units = {r.SupplierName: r[1] for r in kept.groupBy("SupplierName").sum("QuantityReceived").collect()}
    units.pop(None, None)
    assert units and {card.SupplierName: card.QuantityReceived for card in cards} == units
