"""Stock reports over the stock fact (one row per inventory line).

Text keys (ProductID, WarehouseLocation, ProductName, Category) are compared
exactly as stored: case and blanks make different values.  Repeated lines
count each time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.functions.expr import count_where, sum_or_zero
from depotline.plans.facts import VALUE_TYPE
from depotline.plans.ranking import number_or_top


def _low() -> F.Column:
    """Line below its safety stock."""
    return F.col("CurrentStock") < F.col("SafetyStock")


def inventory_kpis(inv: DataFrame) -> DataFrame:
    """TotalStock, TotalValue, LowStockProducts, Stockouts – exactly one row.

    Lines are first reduced to one row per ProductID (a shuffle of at most one
    partial row per product and task); the distinct-product counts then become
    plain sums of per-product flags instead of two distinct aggregates.
    """
    per_product = inv.groupBy("ProductID").agg(
        F.sum("CurrentStock").alias("stock"),
        F.sum("StockValue").alias("value"),
        F.max(_low().cast("int")).alias("low"),
        F.max((F.col("CurrentStock") == 0).cast("int")).alias("out"),
    )
    return per_product.agg(
        sum_or_zero("stock").alias("TotalStock"),
        sum_or_zero("value", VALUE_TYPE).cast(VALUE_TYPE).alias("TotalValue"),
        sum_or_zero("low").alias("LowStockProducts"),
        sum_or_zero("out").alias("Stockouts"),
    )


def health_status(stockouts, low) -> F.Column:
    return (
        F.when(stockouts > 0, F.lit("Critical"))
        .when(low > 0, F.lit("Needs Attention"))
        .otherwise(F.lit("Healthy"))
    )


def inventory_health(inv: DataFrame, kpis: DataFrame | None = None) -> DataFrame:
    """One overall label: Critical, Needs Attention or Healthy.

    The ``inventory_kpis`` of the same lines may be passed in.
    """
    k = inventory_kpis(inv) if kpis is None else kpis
    return k.select(
        health_status(F.col("Stockouts"), F.col("LowStockProducts")).alias("Status"),
        "Stockouts",
        "LowStockProducts",
    )


def inventory_insight(inv: DataFrame, kpis: DataFrame | None = None) -> DataFrame:
    """Health level, the number of products behind it and a message.

    The ``inventory_kpis`` of the same lines may be passed in.
    """
    h = inventory_health(inv, kpis)
    level = F.col("Status")
    return h.select(
        level.alias("Level"),
        F.when(level == "Critical", F.col("Stockouts"))
        .when(level == "Needs Attention", F.col("LowStockProducts"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("Products"),
        F.when(level == "Critical", F.lit("out of stock"))
        .when(level == "Needs Attention", F.lit("below safety stock"))
        .otherwise(F.lit("stock levels healthy"))
        .alias("Message"),
    )


def inventory_status_distribution(inv: DataFrame) -> DataFrame:
    """Three rows (Healthy, Low Stock, Out of Stock) with independent counts."""
    stock, rop = F.col("CurrentStock"), F.col("ReorderPoint")
    counts = inv.agg(
        count_where(stock >= rop).alias("healthy"),
        count_where((stock < rop) & (stock > 0)).alias("low"),
        count_where(stock == 0).alias("out"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("Healthy").alias("Status"), F.col("healthy").cast("bigint").alias("Lines")),
                F.struct(F.lit("Low Stock").alias("Status"), F.col("low").cast("bigint").alias("Lines")),
                F.struct(F.lit("Out of Stock").alias("Status"), F.col("out").cast("bigint").alias("Lines")),
            )
        )
    )


def stock_by_product(inv: DataFrame) -> DataFrame:
    """Stock, reorder points and safety stock summed per product name."""
    return (
        inv.where(F.col("ProductName").isNotNull())
        .groupBy("ProductName")
        .agg(
            F.sum("CurrentStock").alias("CurrentStock"),
            F.sum("ReorderPoint").alias("ReorderPoint"),
            F.sum("SafetyStock").alias("SafetyStock"),
        )
    )


def receipts_by_product(orders: DataFrame) -> DataFrame:
    """Units received per ProductID over order rows of every status."""
    return (
        orders.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(sum_or_zero("QuantityReceived").alias("TotalReceived"))
    )


def turnover_by_product(inv: DataFrame, orders: DataFrame) -> DataFrame:
    """Σ over a name's stock lines of TotalReceived / stock (0 stock → 1).

    TotalReceived is the same for all lines of a product, so the sum over
    its lines is TotalReceived × Σ 1/stock.  Both factors are aggregated to
    one row per product before they meet, so no task ever holds all lines or
    orders of a popular product.
    """
    receipts = receipts_by_product(orders)
    stock = F.col("CurrentStock")
    per_product = (
        inv.where(F.col("ProductName").isNotNull())
        .groupBy("ProductID", "ProductName")
        .agg(F.sum(F.lit(1.0) / F.when(stock == 0, F.lit(1)).otherwise(stock).cast("double")).alias("_inverse"))
    )
    ratio = F.coalesce(F.col("TotalReceived"), F.lit(0)).cast("double") * F.col("_inverse")
    return (
        per_product.join(receipts, "ProductID", "left")
        .groupBy("ProductName")
        .agg(F.sum(ratio).alias("InventoryTurnover"))
    )


def holding_cost_by_product(inv: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly holding cost per product name: rate × Σ StockValue."""
    rate = F.lit(Decimal(settings.holding_rate))  # with all its digits
    return (
        inv.where(F.col("ProductName").isNotNull())
        .groupBy("ProductName")
        .agg((F.sum("StockValue") * rate).cast("decimal(38,6)").alias("MonthlyHoldingCost"))
    )


def low_stock_alerts(inv: DataFrame, limit: int | None = None) -> DataFrame:
    """Lines below safety stock, lowest stock first, numbered from 1."""
    order = [
        F.col("CurrentStock").asc(),
        F.col("ProductID").asc(),
        F.col("WarehouseLocation").asc(),
        F.col("LineNo").asc(),
    ]
    rows = inv.where(_low()).select(
        "LineNo",
        "ProductID",
        "WarehouseLocation",
        "ProductName",
        "Category",
        "CurrentStock",
        "SafetyStock",
        "ReorderPoint",
        "MaxCapacity",
    )
    out = number_or_top(rows, order, limit)
    return out.select("Position", *rows.columns)


def replenishment_list(inv: DataFrame, limit: int | None = 10) -> DataFrame:
    """Lines below reorder point with the quantity to reach it, largest first."""
    rows = inv.where(F.col("CurrentStock") < F.col("ReorderPoint")).select(
        "LineNo",
        "ProductID",
        "ProductName",
        "WarehouseLocation",
        "CurrentStock",
        "ReorderPoint",
        "SafetyStock",
        (F.col("ReorderPoint") - F.col("CurrentStock")).alias("ReplenishmentQty"),
    )
    order = [
        F.col("ReplenishmentQty").desc(),
        F.col("ProductID").asc(),
        F.col("WarehouseLocation").asc(),
        F.col("LineNo").asc(),
    ]
    out = number_or_top(rows, order, limit)
    return out.select("Position", *rows.columns)


def warehouse_inventory(inv: DataFrame) -> DataFrame:
    """Per warehouse: units, value, lines of products low anywhere, lines low here.

    Lines are first reduced to one row per (warehouse, product); whether a
    product is low anywhere is then a per-product aggregate of those rows, so
    every shuffle and join sees at most one row per warehouse and product.
    """
    pairs = inv.groupBy("WarehouseLocation", "ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("CurrentStock").alias("stock"),
        F.sum("StockValue").alias("value"),
        F.sum(_low().cast("bigint")).alias("low_here"),
    )
    low_products = pairs.groupBy("ProductID").agg(F.max((F.col("low_here") > 0).cast("bigint")).alias("low_any"))
    return (
        pairs.join(low_products, "ProductID")
        .groupBy("WarehouseLocation")
        .agg(
            F.sum("stock").alias("CurrentStock"),
            F.sum("value").cast(VALUE_TYPE).alias("InventoryValue"),
            F.sum(F.col("lines") * F.col("low_any")).cast("bigint").alias("LowStockProducts"),
            F.sum("low_here").cast("bigint").alias("LowStockHere"),
        )
    )


def warehouse_value(inv: DataFrame) -> DataFrame:
    """Stock value held in each warehouse."""
    return inv.groupBy("WarehouseLocation").agg(F.sum("StockValue").cast(VALUE_TYPE).alias("StockValue"))


def inventory_detail(inv: DataFrame) -> DataFrame:
    """Stock lines with product details and stock value (apply selections first)."""
    return inv.select(
        "LineNo",
        "ProductID",
        "WarehouseLocation",
        "ProductName",
        "Category",
        "CurrentStock",
        "SafetyStock",
        "ReorderPoint",
        "MaxCapacity",
        "UnitCost",
        "StockValue",
    )
