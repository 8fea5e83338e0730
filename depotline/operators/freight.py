"""Freight reports over the order fact.

Every status counts unless stated (a cancelled order's row adds cost 0 and
has no mode or carrier).  Modes and carriers are compared exactly as stored
('AIR' is not 'Air'); rows with a null key are left out of keyed results.
Money is summed exactly as DECIMAL and converted to DOUBLE at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.functions.expr import (
    count_where,
    mean,
    mean_or_zero,
    month_text,
    ratio_nonzero,
    ratio_or_zero,
    sum_or_zero,
)
from depotline.operators.delivery import is_delivered, totals_and_orders, totals_and_orders_by
from depotline.operators.sums import mean_days, with_counts
from depotline.plans.ranking import number_small

def _mode_is(mode: str) -> F.Column:
    return F.coalesce(F.col("TransitMode") == mode, F.lit(False))


def _dsum(c) -> F.Column:
    """Exact decimal sum as DOUBLE, 0 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def transport_kpis(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS, count: DataFrame | None = None) -> DataFrame:
    """Freight cost, fuel share, shipments, units, distance, unit costs, transit.

    The ``order_count`` of the same orders may be passed in.
    """
    transit = F.col("TransitDays")
    totals = [
        _dsum(F.col("ShippingCost")).alias("TotalCost"),
        sum_or_zero("UnitsForCost").alias("Units"),
        _dsum(F.col("DistanceMiles")).alias("Distance"),
        mean_or_zero(F.when(transit >= 0, transit)).alias("AvgTransitDays"),
    ]
    base = totals_and_orders(orders, totals, "Shipments", count)
    c = F.col
    return base.select(
        "TotalCost",
        (c("TotalCost") * settings.fuel_share).alias("FuelCost"),
        "Shipments",
        "Units",
        "Distance",
        ratio_or_zero(c("TotalCost"), c("Shipments")).alias("CostPerShipment"),
        ratio_or_zero(c("TotalCost"), c("Units")).alias("CostPerUnit"),
        ratio_or_zero(c("TotalCost"), c("Distance")).alias("CostPerMile"),
        "AvgTransitDays",
    )


def freight_summary(orders: DataFrame, count: DataFrame | None = None) -> DataFrame:
    """Cost, distance, shipments, cost per shipment and per mile.

    The ``order_count`` of the same orders may be passed in.
    """
    totals = [_dsum(F.col("ShippingCost")).alias("TotalCost"), _dsum(F.col("DistanceMiles")).alias("TotalDistance")]
    base = totals_and_orders(orders, totals, "Shipments", count)
    c = F.col
    return base.select(
        "TotalCost",
        "TotalDistance",
        "Shipments",
        ratio_or_zero(c("TotalCost"), c("Shipments")).alias("AvgCostPerShipment"),
        ratio_or_zero(c("TotalCost"), c("TotalDistance")).alias("CostPerMile"),
    )


def freight_savings(orders: DataFrame, permissive: bool = False) -> DataFrame:
    """Savings from moving non-urgent delivered air shipments to road.

    Strict (control tower): the cost gap counts only when both modes occur.
    Permissive (delivery page): a missing mode's mean cost counts as 0.
    """
    d = orders.where(is_delivered())
    base = d.agg(
        F.sum(F.when(_mode_is("Air"), F.col("ShippingCost"))).alias("air_sum"),
        count_where(_mode_is("Air")).alias("air_n"),
        F.sum(F.when(_mode_is("Road"), F.col("ShippingCost"))).alias("road_sum"),
        count_where(_mode_is("Road")).alias("road_n"),
        count_where(_mode_is("Air") & (F.col("Delay") <= 0)).alias("NonUrgentAir"),
        _dsum(F.col("ShippingCost")).alias("ActualSpend"),
    )
    c = F.col
    air = F.when(c("air_n") > 0, c("air_sum").cast("double") / c("air_n"))
    road = F.when(c("road_n") > 0, c("road_sum").cast("double") / c("road_n"))
    if permissive:
        air, road = F.coalesce(air, F.lit(0.0)), F.coalesce(road, F.lit(0.0))
        diff = air - road
    else:
        diff = F.when((c("air_n") > 0) & (c("road_n") > 0), air - road).otherwise(F.lit(0.0))
    savings = F.when(diff > 0, c("NonUrgentAir") * diff).otherwise(F.lit(0.0))
    return base.select(
        air.alias("AirCost"),
        road.alias("RoadCost"),
        diff.alias("CostDifference"),
        c("NonUrgentAir").cast("bigint").alias("NonUrgentAir"),
        savings.alias("PotentialSavings"),
        "ActualSpend",
        (c("ActualSpend") - savings).alias("OptimizedSpend"),
    )


def _by_ship_month(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("ShipDate").isNotNull()).groupBy(month_text("ShipDate").alias("Month"))


def monthly_freight(orders: DataFrame) -> DataFrame:
    return _by_ship_month(orders).agg(_dsum(F.col("ShippingCost")).alias("TransportationCost"))


def _rate(settings: Settings):
    return F.lit(Decimal(settings.freight_rate_per_mile)).cast("decimal(10,4)")


def monthly_freight_variance(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ship month: actual cost, distance, per-mile budget and variance."""
    rate = _rate(settings)
    months = _by_ship_month(orders).agg(F.sum(F.col("ShippingCost")).alias("cost"), F.sum(F.col("DistanceMiles")).alias("miles"))
    expected = F.col("miles") * rate
    return months.select(
        "Month",
        F.col("cost").cast("double").alias("ActualCost"),
        F.col("miles").cast("double").alias("TotalDistance"),
        expected.cast("double").alias("ExpectedCost"),
        (F.col("cost") - expected).cast("double").alias("Variance"),
    )


def freight_variance_total(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Σ over ship months of the variance (rows without ship date excluded)."""
    rate = _rate(settings)
    shipped = F.col("ShipDate").isNotNull()
    total = orders.agg(
        F.coalesce(F.sum(F.when(shipped, F.col("ShippingCost") - F.col("DistanceMiles") * rate)), F.lit(0)).cast("double").alias("TotalVariance")
    )
    return total.select(
        "TotalVariance",
        F.when(F.col("TotalVariance") > 0, F.lit("Overspend")).otherwise(F.lit("Below baseline")).alias("Verdict"),
    )


def _with_keys(orders: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return orders.where(cond)


def _by(orders: DataFrame, *keys: str):
    return _with_keys(orders, *keys).groupBy(*keys)


def freight_by_hub(orders: DataFrame) -> DataFrame:
    return _by(orders, "WarehouseLocation").agg(_dsum(F.col("ShippingCost")).alias("ShippingCost"))


def freight_by_mode(orders: DataFrame) -> DataFrame:
    """Shipment lines (rows), cost and distance per transit mode."""
    return _by(with_counts(orders), "TransitMode").agg(
        F.sum("Rows").alias("Shipments"),
        _dsum(F.col("ShippingCost")).alias("TotalShippingCost"),
        _dsum(F.col("DistanceMiles")).alias("TotalDistance"),
    )


def mode_freight_ranking(orders: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Modes by freight cost; the ``mode_efficiency`` of the same orders may be passed in."""
    modes = mode_efficiency(orders) if modes is None else modes
    grouped = modes.select("TransitMode", "Shipments", F.col("TotalCost").alias("FreightCost"))
    ranked = number_small(grouped, [F.col("FreightCost").desc(), F.col("TransitMode").asc()], "Rank")
    return ranked.select("Rank", "TransitMode", "Shipments", "FreightCost")


def carrier_freight_ranking(orders: DataFrame, stored: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Carriers by freight cost; the same order rows ``summed`` by carrier may be passed in."""
    totals = [_dsum(F.col("ShippingCost")).alias("FreightCost"), _dsum(F.col("DistanceMiles")).alias("Distance")]
    sums = None if sums is None else _with_keys(sums, "CarrierName")
    grouped = totals_and_orders_by(_with_keys(orders, "CarrierName"), ["CarrierName"], totals, "Shipments", stored, sums)
    ranked = number_small(grouped, [F.col("FreightCost").desc(), F.col("CarrierName").asc()], "Rank")
    return ranked.select("Rank", "CarrierName", "Shipments", "FreightCost", "Distance")


def mode_efficiency(orders: DataFrame, stored: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Per mode: distinct orders, cost, distance, transit days, unit costs.

    The same order rows ``summed`` by mode may be passed in.
    """
    totals = [
        _dsum(F.col("ShippingCost")).alias("TotalCost"),
        _dsum(F.col("DistanceMiles")).alias("TotalDistance"),
        mean_days("TransitDays").alias("AvgTransitDays"),
    ]
    rows = _with_keys(with_counts(orders), "TransitMode")
    sums = None if sums is None else _with_keys(sums, "TransitMode")
    grouped = totals_and_orders_by(rows, ["TransitMode"], totals, "Shipments", stored, sums)
    return grouped.select(
        "TransitMode",
        "Shipments",
        "TotalCost",
        "TotalDistance",
        "AvgTransitDays",
        ratio_nonzero("TotalCost", "Shipments").alias("CostPerShipment"),
        ratio_nonzero("TotalCost", "TotalDistance").alias("CostPerMile"),
    )


def mode_speed_comparison(orders: DataFrame) -> DataFrame:
    """Mean transit days per mode, for modes with any transit time."""
    return (
        _by(with_counts(orders), "TransitMode")
        .agg(mean_days("TransitDays").alias("AvgTransitDays"))
        .where(F.col("AvgTransitDays").isNotNull())
    )


def carrier_mode_cost(orders: DataFrame, stored: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Per (mode, carrier): distinct orders, total and mean cost, ranked.

    The same order rows ``summed`` by mode and carrier may be passed in.
    """
    keys = ["TransitMode", "CarrierName"]
    totals = [F.sum(F.col("ShippingCost")).alias("cost"), F.sum("Rows").alias("rows")]
    sums = None if sums is None else _with_keys(sums, *keys)
    grouped = totals_and_orders_by(_with_keys(with_counts(orders), *keys), keys, totals, "Shipments", stored, sums)
    shaped = grouped.select(
        "TransitMode",
        "CarrierName",
        "Shipments",
        F.col("cost").cast("double").alias("TotalCost"),
        (F.col("cost").cast("double") / F.col("rows")).alias("AvgCost"),
    )
    ranked = number_small(
        shaped, [F.col("AvgCost").desc(), F.col("TransitMode").asc(), F.col("CarrierName").asc()], "Rank"
    )
    return ranked.select("Rank", "TransitMode", "CarrierName", "Shipments", "TotalCost", "AvgCost")


def route_performance(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (warehouse, mode): shipments, transit, cost, on-time share, rating."""
    grouped = _by(orders, "WarehouseLocation", "TransitMode").agg(
        F.count(F.lit(1)).alias("TotalShipments"),
        mean("TransitDays").alias("AvgTransitTime"),
        _dsum(F.col("DistanceMiles")).alias("TotalDistance"),
        _dsum(F.col("ShippingCost")).alias("TotalCost"),
        count_where(F.col("OnTime")).cast("bigint").alias("OnTimeCount"),
        count_where(F.col("Delay") > settings.late_after_days).cast("bigint").alias("DelayedShipments"),
    )
    otd = F.col("OnTimeCount").cast("double") / F.col("TotalShipments") * 100
    with_otd = grouped.withColumn("OTDPercent", otd)
    status = (
        F.when((F.col("OTDPercent") >= settings.route_preferred_otd) & (F.col("DelayedShipments") == 0), "Preferred")
        .when(F.col("OTDPercent") >= settings.route_satisfied_otd, "Satisfied")
        .otherwise("Requires Audit")
    )
    return with_otd.withColumn("RouteStatus", status)


def hub_map(orders: DataFrame, hubs: DataFrame, variant: str = "inner", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hub coordinates with freight cost and shipments.

    ``inner``: shipment lines (rows), only hubs with orders.  ``filled``:
    distinct orders, every hub; a hub without orders shows cost 0 and
    ``hub_missing_shipments``, and shipments are floored at
    ``hub_min_shipments``.
    """
    hub_cols = hubs.select("Warehouse", "Region", "lat", "lon")
    if variant == "inner":
        groups = _by(orders, "WarehouseLocation").agg(
            _dsum(F.col("ShippingCost")).alias("Cost"), F.count(F.lit(1)).alias("Shipments")
        )
        joined = hub_cols.join(groups, hub_cols["Warehouse"] == groups["WarehouseLocation"], "inner")
        return joined.select("Warehouse", "Region", "lat", "lon", "Cost", "Shipments")
    groups = _by(orders, "WarehouseLocation").agg(
        _dsum(F.col("ShippingCost")).alias("Cost"), F.count_distinct("OrderID").alias("Shipments")
    )
    joined = hub_cols.join(groups, hub_cols["Warehouse"] == groups["WarehouseLocation"], "left")
    shipments = F.coalesce(F.col("Shipments"), F.lit(settings.hub_missing_shipments).cast("bigint"))
    return joined.select(
        "Warehouse",
        "Region",
        "lat",
        "lon",
        F.coalesce(F.col("Cost"), F.lit(0.0)).alias("Cost"),
        F.greatest(F.lit(settings.hub_min_shipments).cast("bigint"), shipments).alias("Shipments"),
    )


def air_vs_road(orders: DataFrame) -> DataFrame:
    """Mean cost and transit days of Air and Road, only when both occur."""
    grouped = (
        orders.where(_mode_is("Air") | _mode_is("Road"))
        .groupBy(F.col("TransitMode").alias("Mode"))
        .agg(mean(F.col("ShippingCost")).alias("AverageCost"), mean("TransitDays").alias("AverageTransitDays"))
    )
    # At most two groups: counting them over the result is a two-row window.
    both = F.count(F.lit(1)).over(Window.partitionBy())
    return grouped.withColumn("_modes", both).where(F.col("_modes") == 2).drop("_modes")


def mode_recommendation_by_category(orders: DataFrame) -> DataFrame:
    """Per category with both Air and Road rows: means and the cheaper mode.

    One grouped pass with conditional sums replaces a scan per category.
    """
    transit = F.col("TransitDays")
    grouped = _by(orders, "Category").agg(
        count_where(_mode_is("Air")).alias("air_n"),
        count_where(_mode_is("Road")).alias("road_n"),
        F.sum(F.when(_mode_is("Air"), F.col("ShippingCost"))).alias("air_cost"),
        F.sum(F.when(_mode_is("Road"), F.col("ShippingCost"))).alias("road_cost"),
        mean(F.when(_mode_is("Air"), transit)).alias("AirTransitDays"),
        mean(F.when(_mode_is("Road"), transit)).alias("RoadTransitDays"),
    )
    c = F.col
    both = grouped.where((c("air_n") > 0) & (c("road_n") > 0))
    air = c("air_cost").cast("double") / c("air_n")
    road = c("road_cost").cast("double") / c("road_n")
    shaped = both.select("Category", air.alias("AirCost"), road.alias("RoadCost"), "AirTransitDays", "RoadTransitDays")
    road_cheaper = c("RoadCost") < c("AirCost")
    return shaped.select(
        "Category",
        "AirCost",
        "RoadCost",
        "AirTransitDays",
        "RoadTransitDays",
        F.when(road_cheaper, c("AirCost") - c("RoadCost")).otherwise(c("RoadCost") - c("AirCost")).alias(
            "CostDifference"
        ),
        F.when(road_cheaper, F.lit("Road recommended")).otherwise(F.lit("Air recommended")).alias("Recommendation"),
    )


def carrier_mode_recommendation(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (carrier, mode) over delivered rows: damage, delay and routing advice."""
    grouped = _by(orders.where(is_delivered()), "CarrierName", "TransitMode").agg(
        F.count(F.lit(1)).alias("Deliveries"),
        mean("LeadTime").alias("AvgLeadTime"),
        mean("Delay").alias("AvgDelay"),
        F.sum("DefectQuantity").alias("TotalDefects"),
        F.sum("QuantityReceived").alias("Units"),
    )
    damage = ratio_nonzero("TotalDefects", "Units") * 100
    with_rate = grouped.withColumn("DamageRate", damage)
    advice = (
        F.when(F.col("DamageRate") > settings.fragile_damage_rate, "Use Air")
        .when(F.coalesce(F.col("AvgDelay") > settings.slow_carrier_delay, F.lit(False)), "Expedite Carrier")
        .otherwise("Safe for Road")
    )
    return with_rate.withColumn("Recommendation", advice)


def freight_extremes(orders: DataFrame, modes: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Dearest and cheapest mode by cost per shipment; dearest carrier-mode.

    Each extreme is an ``min_by`` aggregate over a small grouped result with
    the tie-break in the ordering struct, so no sort or window is needed.
    The ``mode_efficiency`` and ``carrier_mode_cost`` of the same orders may be passed in.
    """
    modes = mode_efficiency(orders) if modes is None else modes
    value = F.col("CostPerShipment")
    mode_row = F.struct(F.col("TransitMode"), F.lit(None).cast("string").alias("CarrierName"), value.alias("Value"))
    mode_ext = modes.agg(
        F.min_by(mode_row, F.struct((-value).alias("v"), F.col("TransitMode"))).alias("dear"),
        F.min_by(mode_row, F.struct(value.alias("v"), F.col("TransitMode"))).alias("cheap"),
    )
    pairs = carrier_mode_cost(orders) if pairs is None else pairs
    avg = F.col("AvgCost")
    pair_row = F.struct(F.col("TransitMode"), F.col("CarrierName"), avg.alias("Value"))
    pair_ext = pairs.agg(
        F.min_by(pair_row, F.struct((-avg).alias("v"), F.col("TransitMode"), F.col("CarrierName"))).alias("carrier")
    )
    rows = mode_ext.crossJoin(pair_ext).select(
        F.inline(
            F.array(
                F.struct(F.lit("Most expensive mode").alias("Extreme"), F.col("dear").alias("r")),
                F.struct(F.lit("Cheapest mode").alias("Extreme"), F.col("cheap").alias("r")),
                F.struct(F.lit("Most expensive carrier").alias("Extreme"), F.col("carrier").alias("r")),
            )
        )
    )
    return rows.where(F.col("r").isNotNull()).select(
        "Extreme", F.col("r.TransitMode").alias("TransitMode"), F.col("r.CarrierName").alias("CarrierName"),
        F.col("r.Value").alias("Value"),
    )


def approx_shipments_by_carrier(orders: DataFrame, shipments: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct orders per carrier, exact freight cost.

    Takes typed order and shipment lines.  Order lines are first reduced to one
    row per OrderID with their count; each shipment line joins many-to-one and
    carries that count as the number of order rows it stands for.

    One theta sketch of ``2 ** sketch_bits`` entries per carrier counts the
    orders: exactly up to that many, and within about 1 % (one standard
    deviation at 14 bits) beyond.  It gets hashes of the ids, since a sketch ignores empty text.
    """
    per_order = orders.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(F.count(F.lit(1)).alias("_w"))
    lines = shipments.where(F.col("CarrierName").isNotNull()).join(per_order, "OrderID")
    cost = F.coalesce(F.col("ShippingCost"), F.lit(0)) * F.col("_w")
    return lines.groupBy("CarrierName").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("OrderID"), sketch_bits)).cast("bigint").alias("ApproxShipments"),
        _dsum(cost).alias("FreightCost"),
    )
