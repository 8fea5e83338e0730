"""Slicer selections, slicer choices and drill-down.

A selection keeps rows whose column equals the given value exactly; None
means "all".  A null column value never matches a given value.  The stock
page filters stock lines by warehouse, category and product; order rows are
never filtered by warehouse (orders only carry the product's primary hub).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.plans.ranking import number_rows


def select_equal(df: DataFrame, **values: str | None) -> DataFrame:
    """Keep rows where every given column equals its value (None = all)."""
    for column, value in values.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def select_stock(
    inv: DataFrame, warehouse: str | None = None, category: str | None = None, product: str | None = None
) -> DataFrame:
    return select_equal(inv, WarehouseLocation=warehouse, Category=category, ProductName=product)


def select_orders(orders: DataFrame, category: str | None = None, product: str | None = None) -> DataFrame:
    return select_equal(orders, Category=category, ProductName=product)


def drill_down(
    orders: DataFrame,
    warehouse: str | None = None,
    supplier: str | None = None,
    product: str | None = None,
    order: str | None = None,
) -> DataFrame:
    return select_equal(
        orders, WarehouseLocation=warehouse, SupplierName=supplier, ProductName=product, OrderID=order
    )


def low_stock(inv: DataFrame) -> DataFrame:
    """Stock lines below their safety stock."""
    return inv.where(F.col("CurrentStock") < F.col("SafetyStock"))


def stockouts(inv: DataFrame) -> DataFrame:
    """Stock lines with no units on hand."""
    return inv.where(F.col("CurrentStock") == 0)


def needs_reorder(inv: DataFrame) -> DataFrame:
    """Stock lines below their reorder point."""
    return inv.where(F.col("CurrentStock") < F.col("ReorderPoint"))


def slicer_options(df: DataFrame, column: str, upstream: dict[str, str] | None = None) -> DataFrame:
    """Sorted distinct non-null values of ``column`` after upstream selections.

    Values are numbered in code-point order; the numbering is distributed, so
    a slicer over order IDs works as well as one over warehouses.
    """
    kept = select_equal(df, **(upstream or {}))
    values = kept.where(F.col(column).isNotNull()).select(F.col(column).alias("Value")).distinct()
    return number_rows(values, [F.col("Value").asc()]).select("Position", "Value")
