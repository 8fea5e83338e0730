"""Refilling warehouses from each other's spare stock before buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replenishment_plan(inventory: DataFrame) -> DataFrame:
    """Where each warehouse below its reorder point gets its missing units from.

    Per product, the missing units of all warehouses lie end to end on one line
    in the order of warehouse names, and the spare units of all warehouses on
    another.  Units at the same place belong together; missing units beyond the
    last spare one are bought (source ``Purchase``).  The ends of all stretches
    cut the line into pieces, each with one receiver and one giver, so warehouses
    are never paired with each other.  A product lies in a few warehouses, which
    bounds the windows.
    """
    stock = inventory.groupBy("ProductID", "WarehouseLocation").agg(
        (F.sum("ReorderPoint") - F.sum("CurrentStock")).alias("_gap")
    )
    by_name = Window.partitionBy("ProductID", F.col("_gap") > 0).orderBy("WarehouseLocation")
    missing = F.col("_gap") > 0
    ends = stock.where(F.col("_gap") != 0).select(
        "ProductID",
        F.when(missing, F.col("WarehouseLocation")).alias("_to"),
        F.when(~missing, F.col("WarehouseLocation")).alias("_from"),
        F.sum(F.abs("_gap")).over(by_name).alias("_end"),
    )
    along = Window.partitionBy("ProductID").orderBy("_end", F.col("_to").isNull())
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        "ProductID",
        F.first("_to", ignorenulls=True).over(onwards).alias("ToWarehouse"),
        F.coalesce(F.first("_from", ignorenulls=True).over(onwards), F.lit("Purchase")).alias("Source"),
        (F.col("_end") - F.coalesce(F.lag("_end").over(along), F.lit(0))).cast("bigint").alias("Quantity"),
    )
    return pieces.where(F.col("ToWarehouse").isNotNull() & (F.col("Quantity") > 0))
