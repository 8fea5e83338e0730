"""Drafted purchase orders against a plain version."""

import os

import pytest

from depotline import reports
from depotline.sources.readers import Sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_purchases_left_after_open_orders(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    src = Sources(spark, data)
    lines = {}
    for row in src.orders().collect():
        lines.setdefault((row.OrderID, row.ProductID), []).append(row)
    open_units = {}
    for (_, product), rows in lines.items():
        if all(row.OrderStatus == "In Transit" for row in rows):
            open_units[product] = open_units.get(product, 0) + max(0, *(row.QuantityOrdered for row in rows), 0)
    rank = {row.SupplierName: row.Rank for row in reports.supplier_scorecard_a(spark, data).collect()}
    suppliers = {}
    for row in src.orders().collect():
        if row.OrderStatus == "Delivered" and row.SupplierName in rank:
            suppliers.setdefault(row.ProductID, set()).add(row.SupplierName)
    cost = {row.ProductID: row.UnitCost for row in src.products().collect()}
    expected = []
    for row in sorted(reports.replenishment_plan(spark, data).where("Source = 'Purchase'").collect(), key=lambda row: row.ToWarehouse.encode()):
        covered = min(row.Quantity, open_units.get(row.ProductID, 0))
        open_units[row.ProductID] = open_units.get(row.ProductID, 0) - covered
        if row.Quantity > covered:
            units = row.Quantity - covered
            best = min(suppliers.get(row.ProductID, rank), key=rank.get)
            expected.append((row.ProductID, row.ToWarehouse, units, best, units * cost.get(row.ProductID, 0)))
    assert expected and sorted(map(tuple, reports.draft_purchase_orders(spark, data).collect())) == sorted(expected)
