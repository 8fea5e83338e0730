"""Sales and profit reports over the order fact.

Revenue = QuantityReceived × UnitPrice and Profit = Revenue − QuantityReceived
× UnitCost; freight and defects are not deducted.  Product and category keys
are compared exactly as stored; rows with a null key are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.expr import sum_or_zero
from depotline.operators.delivery import is_delivered, totals_and_orders
from depotline.operators.sums import mean_days, with_counts
from depotline.plans.facts import VALUE_TYPE
from depotline.plans.ranking import number_rows


def financial_kpis(orders: DataFrame, count: DataFrame | None = None) -> DataFrame:
    """Units sold, revenue, profit, distinct orders, average delivery time.

    The ``order_count`` of the same orders may be passed in, which may be ``summed`` then.
    """
    totals = [
        sum_or_zero(F.when(is_delivered(), F.col("QuantityReceived"))).alias("GadgetsSold"),
        sum_or_zero("Revenue", VALUE_TYPE).cast(VALUE_TYPE).alias("Revenue"),
        sum_or_zero("Profit", VALUE_TYPE).cast(VALUE_TYPE).alias("Profit"),
        F.coalesce(mean_days("LeadTime", is_delivered()), F.lit(0.0)).alias("AvgDeliveryTime"),
    ]
    kpis = totals_and_orders(with_counts(orders), totals, "Orders", count)
    return kpis.select("GadgetsSold", "Revenue", "Profit", "Orders", "AvgDeliveryTime")


def _delivered_by(orders: DataFrame, key: str) -> DataFrame:
    return orders.where(is_delivered() & F.col(key).isNotNull()).groupBy(key)


def sales_by_product(orders: DataFrame) -> DataFrame:
    return _delivered_by(orders, "ProductName").agg(F.sum("QuantityReceived").alias("QuantityReceived"))


def profit_by_product(orders: DataFrame) -> DataFrame:
    return _delivered_by(orders, "ProductName").agg(F.sum("Profit").cast(VALUE_TYPE).alias("Profit"))


def product_performance(orders: DataFrame) -> DataFrame:
    """Units sold and net profit per product name, ranked by profit.

    Product names grow with the catalog, so the ranking is distributed.
    """
    grouped = _delivered_by(orders, "ProductName").agg(
        F.sum("QuantityReceived").alias("UnitsSold"),
        F.sum("Profit").cast(VALUE_TYPE).alias("NetProfit"),
    )
    ranked = number_rows(grouped, [F.col("NetProfit").desc(), F.col("ProductName").asc()], "Rank")
    return ranked.select("Rank", "ProductName", "UnitsSold", "NetProfit")


def category_sales(orders: DataFrame) -> DataFrame:
    return _delivered_by(orders, "Category").agg(F.sum("QuantityReceived").alias("QuantityReceived"))


def category_profit(orders: DataFrame) -> DataFrame:
    return _delivered_by(orders, "Category").agg(F.sum("Profit").cast(VALUE_TYPE).alias("Profit"))


def category_financials(orders: DataFrame) -> DataFrame:
    return _delivered_by(orders, "Category").agg(
        F.sum("Revenue").cast(VALUE_TYPE).alias("Revenue"),
        F.sum("Profit").cast(VALUE_TYPE).alias("Profit"),
    )


def executive_detail(orders: DataFrame) -> DataFrame:
    """Order rows with revenue and profit, all statuses."""
    return orders.select(
        "OrderID",
        "ProductName",
        "Category",
        "QuantityOrdered",
        "QuantityReceived",
        "UnitPrice",
        "UnitCost",
        "Revenue",
        "Profit",
        "OrderStatus",
        "OrderDate",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
        "LeadTime",
    )
