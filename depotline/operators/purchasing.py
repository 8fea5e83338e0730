"""Purchase orders for what other warehouses can't supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.derive import VALUE_TYPE, money_or_zero


def open_units(order_lines: DataFrame) -> DataFrame:
    """Units of each product on orders whose lines all say that they are in transit."""
    in_transit = F.coalesce(F.col("OrderStatus") == "In Transit", F.lit(False))
    orders = order_lines.groupBy("OrderID", "ProductID").agg(F.bool_and(in_transit).alias("open"), F.max("QuantityOrdered").alias("units"))
    return orders.where("open AND units > 0").groupBy("ProductID").agg(F.sum("units").alias("OpenUnits"))


def preferred_suppliers(orders: DataFrame, scorecard: DataFrame) -> DataFrame:
    """The best-ranked supplier that has delivered each product."""
    delivered = orders.where((F.col("OrderStatus") == "Delivered") & F.col("ProductID").isNotNull()).select("ProductID", "SupplierName").distinct()
    return delivered.join(scorecard.select("SupplierName", "Rank"), "SupplierName").groupBy("ProductID").agg(F.min_by("SupplierName", "Rank").alias("SupplierName"))


def draft_purchase_orders(plan: DataFrame, order_lines: DataFrame, orders: DataFrame, scorecard: DataFrame, products: DataFrame) -> DataFrame:
    """What to buy for which warehouse, from which supplier and at what cost.

    ``plan`` is the replenishment plan.  Units already on order serve its purchases warehouse after warehouse, by name;
    what they don't reach is bought from the product's best-ranked supplier, or from the best one of
    all where none has delivered the product yet.
    """
    needs = plan.where("Source = 'Purchase'").groupBy("ProductID", "ToWarehouse").agg(F.sum("Quantity").alias("needed"))
    so_far = F.sum("needed").over(Window.partitionBy("ProductID").orderBy("ToWarehouse"))
    open_ = F.coalesce("OpenUnits", F.lit(0))
    left = needs.join(open_units(order_lines), "ProductID", "left").withColumn("Quantity", F.least(F.col("needed"), so_far - open_).cast("bigint"))
    best = scorecard.agg(F.min_by("SupplierName", "Rank")).scalar()
    bought = left.where("Quantity > 0").join(preferred_suppliers(orders, scorecard), "ProductID", "left").join(products.select("ProductID", "UnitCost"), "ProductID", "left")
    return bought.select(
        "ProductID",
        "ToWarehouse",
        "Quantity",
        F.coalesce("SupplierName", best).alias("SupplierName"),
        (F.col("Quantity") * money_or_zero("UnitCost")).cast(VALUE_TYPE).alias("Cost"),
    )
