"""Supplier reports over delivered order rows.

Supplier names are compared exactly as stored (a trailing blank or upper
case makes another supplier); rows without a supplier are left out.  The
per-supplier result is one row per supplier, so the min/max scaling and the
ranking run over that small result, never over order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, ScorecardPreset, Settings
from depotline.functions.expr import band, clip, nonzero, ratio_nonzero, ratio_or_zero
from depotline.operators.delivery import is_delivered, totals_and_orders_by
from depotline.operators.sums import mean_days, rows_where, with_counts
from depotline.plans.ranking import number_small

_CLIPPED = {"OTDPercent", "QualityRate", "OrderAccuracy"}


def _supplied(orders: DataFrame) -> DataFrame:
    return orders.where(is_delivered() & F.col("SupplierName").isNotNull())


def inverse_minmax(c: str) -> F.Column:
    """(max − x) / (max − min) × 100 over the whole (small) result.

    All rows get 100 when max = min; a null x otherwise stays null.
    """
    everything = Window.partitionBy()
    hi = F.max(c).over(everything)
    lo = F.min(c).over(everything)
    return F.when(hi == lo, F.lit(100.0)).otherwise((hi - F.col(c)) / (hi - lo) * 100)


def supplier_scorecard(orders: DataFrame, preset: str = "a", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weighted supplier score with rank and status band.

    ``preset`` 'a' is the logistics page scorecard (with order accuracy),
    'b' the control tower scorecard.  Order rows ``summed`` by status, punctuality and supplier do as well.
    """
    spec: ScorecardPreset = settings.scorecard_a if preset == "a" else settings.scorecard_b
    grouped = _supplied(with_counts(orders)).groupBy("SupplierName").agg(
        F.sum("Rows").alias("Orders"),
        F.sum("QuantityOrdered").alias("QuantityOrdered"),
        F.sum("QuantityReceived").alias("QuantityReceived"),
        F.sum("DefectQuantity").alias("DefectQuantity"),
        rows_where(F.col("OnTime")).alias("OnTimeOrders"),
        mean_days("LeadTime").alias("AvgLeadTime"),
        F.sum("ProductCost").cast("double").alias("TotalProcurementCost"),
    )
    c = F.col
    rates = grouped.select(
        "*",
        (c("OnTimeOrders").cast("double") / c("Orders") * 100).alias("OTDPercent"),
        (ratio_nonzero("DefectQuantity", "QuantityReceived") * 100).alias("DefectRate"),
        (ratio_nonzero("QuantityReceived", "QuantityOrdered") * 100).alias("OrderAccuracy"),
        # Rounded, so that suppliers with the same unit cost tie exactly.
        F.round(c("TotalProcurementCost") / nonzero(c("QuantityReceived").cast("double")), 9).alias("CostPerUnit"),
    ).withColumn("QualityRate", F.lit(100.0) - c("DefectRate"))
    scored = rates.withColumn("SpeedScore", inverse_minmax("AvgLeadTime")).withColumn(
        "CostScore", inverse_minmax("CostPerUnit")
    )
    score = None
    for name, weight in spec.weights:
        part = clip(name, 0.0, 100.0) if name in _CLIPPED else c(name)
        term = F.lit(weight) * part
        score = term if score is None else score + term
    scored = scored.withColumn("PerformanceScore", score)
    ranked = number_small(
        scored, [c("PerformanceScore").desc_nulls_last(), c("SupplierName").asc()], "Rank"
    ).withColumn("Status", band(c("PerformanceScore"), spec.bands, spec.fallback))
    common = ["Rank", "SupplierName", "Orders"]
    if preset == "a":
        cols = common + [
            "QuantityOrdered", "QuantityReceived", "DefectQuantity", "OnTimeOrders", "AvgLeadTime",
            "TotalProcurementCost", "OTDPercent", "QualityRate", "DefectRate", "OrderAccuracy", "CostPerUnit",
            "SpeedScore", "CostScore", "PerformanceScore", "Status",
        ]
    else:
        cols = common + [
            "QuantityReceived", "DefectQuantity", "OnTimeOrders", "AvgLeadTime", "TotalProcurementCost",
            "OTDPercent", "QualityRate", "CostPerUnit", "SpeedScore", "CostScore", "PerformanceScore", "Status",
        ]
    return ranked.select(*cols)


def supplier_summary(orders: DataFrame, stored: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Per supplier: distinct orders, on-time orders and rate, days, defects.

    The same order rows ``summed`` by status, punctuality and supplier may be passed in.
    """
    totals = [
        rows_where(F.col("OnTime")).alias("OnTimeOrders"),
        mean_days("LeadTime").alias("AverageDeliveryTime"),
        F.sum("QuantityReceived").alias("QuantityReceived"),
        F.sum("DefectQuantity").alias("Defects"),
    ]
    sums = None if sums is None else _supplied(sums)
    grouped = totals_and_orders_by(_supplied(with_counts(orders)), ["SupplierName"], totals, "TotalOrders", stored, sums)
    c = F.col
    shaped = grouped.select(
        "SupplierName",
        "TotalOrders",
        "OnTimeOrders",
        "AverageDeliveryTime",
        "QuantityReceived",
        "Defects",
        (ratio_nonzero("OnTimeOrders", "TotalOrders") * 100).alias("OnTimeDeliveryRate"),
        (c("TotalOrders") - c("OnTimeOrders")).alias("DelayedOrders"),
        (ratio_nonzero("Defects", "QuantityReceived") * 100).alias("DefectRate"),
    )
    ranked = number_small(
        shaped,
        [c("OnTimeDeliveryRate").desc(), c("AverageDeliveryTime").asc_nulls_last(), c("SupplierName").asc()],
    )
    return ranked.select("Position", *shaped.columns)


def supplier_kpis(orders: DataFrame) -> DataFrame:
    """Active suppliers, lead time, OTD % and delayed orders (delivered rows)."""
    d = with_counts(orders).where(is_delivered())
    return d.agg(
        F.count_distinct("SupplierName").alias("ActiveSuppliers"),
        F.coalesce(mean_days("LeadTime"), F.lit(0.0)).alias("AvgLeadTime"),
        (ratio_or_zero(rows_where(F.col("OnTime")), F.sum("Rows")) * 100).alias("OTDPercent"),
        rows_where(~F.col("OnTime")).alias("DelayedOrders"),
    )


def best_and_worst_supplier(summary: DataFrame) -> DataFrame:
    """First and last supplier of the supplier summary ranking."""
    row = F.struct("SupplierName", "OnTimeDeliveryRate", "AverageDeliveryTime")
    ends = summary.agg(F.min_by(row, "Position").alias("best"), F.max_by(row, "Position").alias("worst"))
    out = ends.select(
        F.inline(
            F.array(
                F.struct(F.lit("Best").alias("Which"), F.col("best").alias("r")),
                F.struct(F.lit("Worst").alias("Which"), F.col("worst").alias("r")),
            )
        )
    )
    return out.where(F.col("r").isNotNull()).select(
        "Which",
        F.col("r.SupplierName").alias("SupplierName"),
        F.col("r.OnTimeDeliveryRate").alias("OnTimeDeliveryRate"),
        F.col("r.AverageDeliveryTime").alias("AverageDeliveryTime"),
    )


def supplier_rates_long(scorecard: DataFrame) -> DataFrame:
    """OTD % and Quality Rate % of a scorecard, one row per supplier and metric."""
    return scorecard.select(
        "SupplierName",
        F.inline(
            F.array(
                F.struct(F.lit("OTD %").alias("Metric"), F.col("OTDPercent").alias("Percentage")),
                F.struct(F.lit("Quality Rate %").alias("Metric"), F.col("QualityRate").alias("Percentage")),
            )
        ),
    )
