"""Lines of the four exports that contradict each other.

Each check looks at the lines of one export and at what the other exports know
about the same order or product.  A line may fall under several checks and is
then listed once for each.  Keys are compared exactly; a missing ProductID
counts as a product that the catalog doesn't have.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKS = {
    "supplier_orders": ("order without product", "repeated order", "order without shipment", "cancelled but shipped"),
    "transportation": ("shipment without order", "repeated shipment"),
    "inventory": ("stock without product", "repeated stock count"),
}


def _lines_per_order(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Number of order and shipment lines of every OrderID."""
    lines = orders.select("OrderID", F.lit(1).alias("_o"), F.lit(0).alias("_s")).unionAll(
        shipments.select("OrderID", F.lit(0), F.lit(1))
    )
    return lines.groupBy("OrderID").agg(F.sum("_o").alias("_orders"), F.sum("_s").alias("_shipments"))


def _with_checks(lines: DataFrame, columns: list[str], checks: dict[str, Column]) -> DataFrame:
    """The given columns of each line, once per check that holds for it."""
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in checks.items()]))
    return lines.select(F.explode(found).alias("CheckName"), *columns)


def contradictions(orders: DataFrame, shipments: DataFrame, inventory: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Contradictory lines of the orders, shipments and stock exports, by table name.

    Each result has the columns of its export, unchanged, after a CheckName.
    """
    per_order = _lines_per_order(orders, shipments)
    # Rebalanced so that adaptive execution can split the lines of a hot product.
    catalog = products.select("ProductID", F.lit(True).alias("_listed")).distinct().hint("rebalance")
    per_count = inventory.groupBy("ProductID", "WarehouseLocation").agg(F.count(F.lit(1)).alias("_counts"))
    c = F.col
    cancelled = F.coalesce(c("OrderStatus") == "Cancelled", F.lit(False))
    return {
        "supplier_orders": _with_checks(
            orders.join(per_order, "OrderID", "left").join(catalog, "ProductID", "left"),
            orders.columns,
            {
                "order without product": c("_listed").isNull(),
                "repeated order": c("_orders") > 1,
                "order without shipment": ~cancelled & (F.coalesce("_shipments", F.lit(0)) == 0),
                "cancelled but shipped": cancelled & (c("_shipments") > 0),
            },
        ),
        "transportation": _with_checks(
            shipments.join(per_order, "OrderID", "left"),
            shipments.columns,
            {
                "shipment without order": F.coalesce("_orders", F.lit(0)) == 0,
                "repeated shipment": c("_shipments") > 1,
            },
        ),
        "inventory": _with_checks(
            inventory.join(per_count, ["ProductID", "WarehouseLocation"], "left").join(catalog, "ProductID", "left"),
            inventory.columns,
            {
                "stock without product": c("_listed").isNull(),
                "repeated stock count": c("_counts") > 1,
            },
        ),
    }


def set_aside(found: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the contradictory lines to one table per export below ``out_dir``.

    Returns the number of lines per check, 0 for checks that found none.
    """
    spark = next(iter(found.values())).sparkSession
    names = spark.createDataFrame([(name,) for checks in CHECKS.values() for name in checks], "CheckName string")
    written = None
    for table, lines in found.items():
        path = os.path.join(out_dir, table)
        lines.write.parquet(path)
        part = spark.read.schema(lines.schema).parquet(path).select("CheckName")
        written = part if written is None else written.unionAll(part)
    counts = written.groupBy("CheckName").agg(F.count(F.lit(1)).alias("Lines"))
    return names.join(counts, "CheckName", "left").select("CheckName", F.coalesce("Lines", F.lit(0)).cast("bigint").alias("Lines"))
