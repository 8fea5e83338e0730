"""Delivery reports over the order fact.

"Delivered rows" are order rows whose OrderStatus is exactly 'Delivered';
other spellings and nulls are never delivered.  Every repeated line and
every second shipment line of an order is a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.functions.expr import (
    count_where,
    mean,
    month_text,
    ratio_nonzero,
    ratio_or_zero,
    sum_or_zero,
)
from depotline.operators.sums import rows_where, with_counts
from depotline.sources.readers import is_status


def is_delivered():
    """Rows whose OrderStatus is exactly 'Delivered'."""
    return is_status("Delivered")


def delivered(orders: DataFrame) -> DataFrame:
    return orders.where(is_delivered())


def order_count(orders: DataFrame) -> DataFrame:
    """One row: the number of distinct orders as OrderCount."""
    return orders.agg(F.count_distinct("OrderID").alias("OrderCount"))


def totals_and_orders(orders: DataFrame, totals: list[Column], name: str, count: DataFrame | None) -> DataFrame:
    """One row of totals with the number of distinct orders as ``name``.

    Counting distinct orders moves every OrderID between tasks, with all totals beside it.  So figures over the same
    rows can share one ``order_count``.
    """
    if count is None:
        return orders.agg(*totals, F.count_distinct("OrderID").alias(name))
    return orders.agg(*totals).crossJoin(count.select(F.col("OrderCount").alias(name)))


def totals_and_orders_by(
    rows: DataFrame, keys: list[str], totals: list[Column], name: str, stored: bool, sums: DataFrame | None = None
) -> DataFrame:
    """Totals per key with the number of distinct orders as ``name``, over rows without null keys.

    Rows that are ``stored`` are cheap to read again: then orders are counted apart, and only keys and OrderIDs move
    between tasks.  Other rows are computed only once.  The totals can come from ``sums``, the same rows added up.
    """
    count = F.count_distinct("OrderID").alias(name)
    if sums is None and not stored:
        return rows.groupBy(*keys).agg(*totals, count)
    return (rows if sums is None else sums).groupBy(*keys).agg(*totals).join(rows.groupBy(*keys).agg(count), keys)


def delivery_totals(orders: DataFrame) -> DataFrame:
    """Additive counters behind the delivery figures (one row).

    Every column is a count or a sum, so totals of disjoint parts of the
    data add up to the totals of the whole – the streaming job keeps them
    as running state.
    """
    lead = F.when(is_delivered(), F.col("LeadTime"))
    return orders.agg(*delivery_total_columns(lead))


def delivery_total_columns(lead=None):
    lead = F.when(is_delivered(), F.col("LeadTime")) if lead is None else lead
    return [
        F.count(F.lit(1)).alias("rows"),
        count_where(is_delivered()).alias("delivered"),
        count_where(is_status("Cancelled")).alias("cancelled"),
        count_where(is_status("In Transit")).alias("in_transit"),
        count_where(is_delivered() & F.col("OnTime")).alias("on_time"),
        F.coalesce(F.sum(lead.cast("double")), F.lit(0.0)).alias("lead_sum"),
        F.count(lead).alias("lead_n"),
        sum_or_zero(F.when(is_delivered(), F.col("QuantityReceived"))).alias("received"),
        sum_or_zero(F.when(is_delivered(), F.col("DefectQuantity"))).alias("defects"),
    ]


def delivery_kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The headline delivery figures from :func:`delivery_totals` counters."""
    c = F.col
    return totals.select(
        c("rows").cast("bigint").alias("TotalOrders"),
        c("delivered").cast("bigint").alias("Delivered"),
        c("cancelled").cast("bigint").alias("Cancelled"),
        c("in_transit").cast("bigint").alias("InTransit"),
        (ratio_or_zero(c("delivered"), c("rows") - c("in_transit")) * 100).alias("SuccessRate"),
        (ratio_or_zero(c("on_time"), c("delivered")) * 100).alias("OTDPercent"),
        ratio_or_zero(c("lead_sum"), c("lead_n")).alias("AvgLeadTime"),
        c("received").cast("bigint").alias("QuantityReceived"),
        c("defects").cast("bigint").alias("Defects"),
        (ratio_or_zero(c("defects"), c("received")) * 100).alias("DefectRate"),
    )


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Order counts by status, success rate, OTD %, lead time, units, defects."""
    return delivery_kpis_from_totals(delivery_totals(orders))


def otd_percent(orders: DataFrame) -> DataFrame:
    """One row: OTDPercent over delivered rows (0 without delivered rows)."""
    on_time, all_delivered = rows_where(is_delivered() & F.col("OnTime")), rows_where(is_delivered())
    return with_counts(orders).agg((ratio_or_zero(on_time, all_delivered) * 100).alias("OTDPercent"))


def otd_gauge(orders: DataFrame, high: float | None = None, low: float | None = None,
              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """OTD % with its band: Compliant / Performance Review Required / Critical."""
    high = settings.gauge_high if high is None else high
    low = settings.gauge_low if low is None else low
    otd = F.col("OTDPercent")
    return otd_percent(orders).select(
        "OTDPercent",
        F.when(otd >= high, F.lit("Compliant"))
        .when(otd >= low, F.lit("Performance Review Required"))
        .otherwise(F.lit("Critical"))
        .alias("Band"),
    )


def delivery_reliability(orders: DataFrame) -> DataFrame:
    """Two rows: delivered rows on time, and the other delivered rows."""
    counts = with_counts(orders).agg(
        rows_where(is_delivered() & F.col("OnTime")).alias("on_time"),
        rows_where(is_delivered() & ~F.col("OnTime")).alias("late"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("On Time").alias("DeliveryStatus"), F.col("on_time").cast("bigint").alias("Orders")),
                F.struct(F.lit("Delayed").alias("DeliveryStatus"), F.col("late").cast("bigint").alias("Orders")),
            )
        )
    )


def quality_totals(orders: DataFrame) -> DataFrame:
    return orders.agg(
        sum_or_zero(F.when(is_delivered(), F.col("QuantityReceived"))).alias("q_received"),
        sum_or_zero(F.when(is_delivered(), F.col("DefectQuantity"))).alias("q_defects"),
        count_where(is_delivered()).alias("q_rows"),
    )


def summary_quality(received, defects):
    """max(0, 100 − defects/received × 100) when received > 0, else 0."""
    return F.when(
        received > 0, F.greatest(F.lit(0.0), F.lit(100.0) - defects.cast("double") / received.cast("double") * 100)
    ).otherwise(F.lit(0.0))


def ribbon_quality(received, defects, rows):
    """(1 − defects/received') × 100 with received' = received or 1; 0 without rows."""
    den = F.when(received > 0, received).otherwise(F.lit(1)).cast("double")
    return F.when(rows > 0, (F.lit(1.0) - defects.cast("double") / den) * 100).otherwise(F.lit(0.0))


def quality_rate(orders: DataFrame) -> DataFrame:
    """SummaryQuality (floored at 0) and RibbonQuality (not floored)."""
    c = F.col
    return quality_totals(orders).select(
        summary_quality(c("q_received"), c("q_defects")).alias("SummaryQuality"),
        ribbon_quality(c("q_received"), c("q_defects"), c("q_rows")).alias("RibbonQuality"),
    )


def monthly_sales(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Units received per order month, with a target above the monthly mean.

    The target window runs over the monthly result (one row per month).
    """
    months = (
        orders.where(is_delivered() & F.col("OrderDate").isNotNull())
        .groupBy(month_text("OrderDate").alias("OrderMonth"))
        .agg(F.sum("QuantityReceived").alias("QuantityReceived"))
    )
    everything = Window.partitionBy()
    return months.select(
        "OrderMonth",
        "QuantityReceived",
        (F.avg(F.col("QuantityReceived").cast("double")).over(everything) * settings.sales_target_factor).alias(
            "TargetSales"
        ),
    )


def monthly_lead_time(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean lead time per order month against the target."""
    return (
        orders.where(is_delivered() & F.col("OrderDate").isNotNull())
        .groupBy(month_text("OrderDate").alias("OrderMonth"))
        .agg(mean("LeadTime").alias("AvgLeadTime"))
        .withColumn("TargetDays", F.lit(settings.lead_time_target_days).cast("int"))
    )


def carrier_audit(orders: DataFrame) -> DataFrame:
    """Per carrier over delivered rows: deliveries, lead time, delay, damage."""
    return (
        orders.where(is_delivered() & F.col("CarrierName").isNotNull())
        .groupBy("CarrierName")
        .agg(
            F.count(F.lit(1)).alias("Deliveries"),
            mean("LeadTime").alias("AvgLeadTime"),
            mean("Delay").alias("AvgDelay"),
            F.sum("DefectQuantity").alias("DefectQuantity"),
            F.sum("QuantityReceived").alias("QuantityReceived"),
        )
        .withColumn("DamageRate", ratio_nonzero("DefectQuantity", "QuantityReceived") * 100)
    )


def late_deliveries(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Delivered rows that arrived more than ``late_after_days`` late."""
    return orders.where(is_delivered() & (F.col("Delay") > settings.late_after_days)).select(
        "OrderID", "SupplierName", "ProductName", "ExpectedDeliveryDate", "ActualDeliveryDate", "Delay"
    )


STATUS_LABELS = {
    "logistics": ("Late (>3 Days)", "On Time", "Delayed"),
    "tower": ("Critical Delay (>3 Days)", "On Time", "Moderate Delay"),
}


def delivery_status(labels: str = "logistics", settings: Settings = DEFAULT_SETTINGS):
    late, on_time, other = STATUS_LABELS[labels]
    return (
        F.when(F.coalesce(F.col("Delay") > settings.late_after_days, F.lit(False)), F.lit(late))
        .when(F.col("OnTime"), F.lit(on_time))
        .otherwise(F.lit(other))
    )


def shipment_inspector(orders: DataFrame, labels: str = "logistics", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Order rows (after drill-down selections) labelled with delivery status."""
    return orders.select(
        "OrderID",
        "SupplierName",
        "ProductName",
        "WarehouseLocation",
        "CarrierName",
        "TransitMode",
        "ShippingCost",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
        delivery_status(labels, settings).alias("DeliveryStatus"),
    )


def order_transport_detail(orders: DataFrame) -> DataFrame:
    """Order rows joined with their shipments (apply selections first)."""
    return orders.select(
        "OrderID",
        "ProductID",
        "ProductName",
        "Category",
        "SupplierName",
        "OrderStatus",
        "OrderDate",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
        "QuantityOrdered",
        "QuantityReceived",
        "DefectQuantity",
        "CarrierName",
        "TransitMode",
        "ShippingCost",
        "DistanceMiles",
        "ShipDate",
        "WarehouseLocation",
        "LeadTime",
        "Delay",
        "OnTime",
    )
