"""Derived measures as column builders and ``with_*`` DataFrame steps.

The column builders are what the facts and reports use; the ``with_*``
functions add the same measure to any DataFrame that has the input columns,
so a user can compose their own reports from the typed source tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,4)"
MONEY_TYPE = "decimal(18,4)"


def money_or_zero(c: str) -> Column:
    """A money column with a missing value read as 0."""
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def stock_value() -> Column:
    """CurrentStock × UnitCost (unknown cost counts as 0)."""
    return (F.col("CurrentStock") * money_or_zero("UnitCost")).cast(VALUE_TYPE)


def days_between(start: str, end: str = "ActualDeliveryDate") -> Column:
    """Whole days from ``start`` to ``end``; null if either date is null."""
    return F.date_diff(F.col(end), F.col(start))


def lead_time() -> Column:
    return days_between("OrderDate")


def delay() -> Column:
    """Days late against the promised date (negative = early)."""
    return days_between("ExpectedDeliveryDate")


def transit_days() -> Column:
    return days_between("ShipDate")


def on_time() -> Column:
    """Delivered no later than promised; false when either date is missing."""
    return F.coalesce(F.col("ActualDeliveryDate") <= F.col("ExpectedDeliveryDate"), F.lit(False))


def units_for_cost() -> Column:
    """Units received when positive, else units ordered."""
    return F.when(F.col("QuantityReceived") > 0, F.col("QuantityReceived")).otherwise(F.col("QuantityOrdered"))


def revenue() -> Column:
    return (F.col("QuantityReceived") * money_or_zero("UnitPrice")).cast(VALUE_TYPE)


def product_cost() -> Column:
    return (F.col("QuantityReceived") * money_or_zero("UnitCost")).cast(VALUE_TYPE)


def replenishment_qty() -> Column:
    """Units needed to reach the reorder point, never negative."""
    return F.greatest(F.col("ReorderPoint") - F.col("CurrentStock"), F.lit(0).cast("bigint"))


# -- DataFrame steps -------------------------------------------------------------


def with_stock_value(df: DataFrame) -> DataFrame:
    return df.withColumn("StockValue", stock_value())


def with_replenishment(df: DataFrame) -> DataFrame:
    return df.withColumn("ReplenishmentQty", replenishment_qty())


def with_turnover(df: DataFrame) -> DataFrame:
    """TotalReceived / CurrentStock with a zero stock counted as 1."""
    stock = F.col("CurrentStock")
    ratio = F.coalesce(F.col("TotalReceived"), F.lit(0)).cast("double") / F.when(stock == 0, F.lit(1)).otherwise(
        stock
    ).cast("double")
    return df.withColumn("InventoryTurnover", ratio)


def with_default_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add ``name`` with a constant when the frame lacks it."""
    return df if name in df.columns else df.withColumn(name, F.lit(value))


def project_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the listed columns that the frame has, in the listed order."""
    return df.select(*[c for c in columns if c in df.columns])
