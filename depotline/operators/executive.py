"""Executive roll-ups: one-row summaries, targets, risks and leaders.

Each one-row figure is a single aggregate pass over its fact; the passes are
combined with cross joins of one-row frames (a broadcast of exactly one
row), and long-form tables are produced by ``inline`` over that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.functions.expr import ratio_or_zero, sum_or_zero
from depotline.operators.delivery import is_delivered, ribbon_quality, summary_quality, totals_and_orders
from depotline.operators.finance import profit_by_product, sales_by_product
from depotline.operators.inventory import health_status, inventory_kpis
from depotline.operators.sums import mean_days, rows_where, with_counts
from depotline.operators.supplier import supplier_scorecard, supplier_summary
from depotline.plans.facts import VALUE_TYPE


def _order_figures(orders: DataFrame, count: DataFrame | None = None) -> DataFrame:
    """All one-row order figures used by the summaries, in one pass."""
    received = F.when(is_delivered(), F.col("QuantityReceived"))
    totals = [
        F.coalesce(F.sum("ShippingCost"), F.lit(0)).cast(VALUE_TYPE).alias("freight"),
        F.coalesce(F.sum("Revenue"), F.lit(0)).cast(VALUE_TYPE).alias("revenue"),
        F.coalesce(F.sum("Profit"), F.lit(0)).cast(VALUE_TYPE).alias("profit"),
        rows_where(is_delivered()).alias("delivered"),
        rows_where(is_delivered() & F.col("OnTime")).alias("on_time"),
        F.coalesce(mean_days("LeadTime", is_delivered()), F.lit(0.0)).alias("lead"),
        sum_or_zero(received).alias("received"),
        sum_or_zero(F.when(is_delivered(), F.col("DefectQuantity"))).alias("defects"),
    ]
    return totals_and_orders(with_counts(orders), totals, "distinct_orders", count)


def _otd(c=F.col):
    return ratio_or_zero(c("on_time"), c("delivered")) * 100


def executive_summary(
    inv: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame | None = None,
    count: DataFrame | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Stock value and alerts, orders, OTD, delivery days, quality, freight,
    supplier OTD (plain mean over suppliers) and supplier count.

    ``suppliers`` and ``count`` are the supplier summary and the ``order_count`` of
    the same orders, when already computed; with both, the orders may be ``summed``.
    ``stock`` are the ``inventory_kpis`` of the same stock lines.
    """
    stock = inventory_kpis(inv) if stock is None else stock
    figures = _order_figures(orders, count)
    ranking = supplier_summary(orders) if suppliers is None else suppliers
    suppliers = ranking.agg(
        F.coalesce(F.avg("OnTimeDeliveryRate"), F.lit(0.0)).alias("SupplierOTD"),
        F.count(F.lit(1)).alias("SupplierCount"),
    )
    c = F.col
    freight = c("freight").cast("double")
    return stock.crossJoin(figures).crossJoin(suppliers).select(
        c("TotalValue").alias("InventoryValue"),
        "LowStockProducts",
        "Stockouts",
        c("distinct_orders").alias("TotalOrders"),
        _otd().alias("OTDPercent"),
        c("lead").alias("AvgDeliveryDays"),
        summary_quality(c("received"), c("defects")).alias("QualityRate"),
        freight.alias("TotalFreight"),
        c("distinct_orders").alias("Shipments"),
        ratio_or_zero(freight, c("distinct_orders")).alias("AvgFreightPerShipment"),
        "SupplierOTD",
        c("SupplierCount").cast("bigint").alias("SupplierCount"),
    )


def kpi_ribbon(
    inv: DataFrame,
    orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    count: DataFrame | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """The control tower's eight headline KPIs with deltas to the targets.

    The ``order_count`` of the same orders may be passed in, which may be ``summed`` then, and the ``inventory_kpis``.
    """
    stock = inventory_kpis(inv) if stock is None else stock
    c = F.col
    figures = _order_figures(orders, count)
    otd = _otd()
    quality = ribbon_quality(c("received"), c("defects"), c("delivered"))
    return figures.crossJoin(stock).select(
        c("received").alias("GadgetsSold"),
        c("revenue").alias("TotalRevenue"),
        c("profit").alias("TotalProfit"),
        c("distinct_orders").alias("TotalOrders"),
        c("lead").alias("AvgLeadTime"),
        otd.alias("OTDPercent"),
        (otd - settings.otd_target).alias("OTDDelta"),
        quality.alias("QualityRate"),
        (quality - settings.quality_target).alias("QualityDelta"),
        health_status(c("Stockouts"), c("LowStockProducts")).alias("InventoryHealth"),
        c("freight").alias("TotalFreight"),
    )


def _long(df: DataFrame, key_names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """Rows (labels..., value column) of a one-row frame in long form."""
    *labels, value = key_names
    structs = []
    for row in rows:
        *texts, expr = row
        fields = [F.lit(t).alias(n) for n, t in zip(labels, texts)]
        structs.append(F.struct(*fields, expr.cast("double").alias(value)))
    return df.select(F.inline(F.array(*structs)))


def performance_vs_target(summary: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Actual and target for on-time delivery, supplier OTD and quality."""
    c = F.col
    return _long(
        summary,
        ("Metric", "Measure", "Percentage"),
        [
            ("On-Time Delivery", "Actual", c("OTDPercent")),
            ("On-Time Delivery", "Target", F.lit(settings.otd_target)),
            ("Supplier OTD", "Actual", c("SupplierOTD")),
            ("Supplier OTD", "Target", F.lit(settings.otd_target)),
            ("Quality Rate", "Actual", c("QualityRate")),
            ("Quality Rate", "Target", F.lit(settings.quality_target)),
        ],
    )


def sla_benchmark(ribbon: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """On-time delivery, quality and accuracy against their standards."""
    c = F.col
    return _long(
        ribbon,
        ("CoreMetric", "Type", "Percentage"),
        [
            ("On-Time Delivery", "Actual", c("OTDPercent")),
            ("On-Time Delivery", "Target Standard", F.lit(settings.otd_target)),
            ("Quality Rate", "Actual", c("QualityRate")),
            ("Quality Rate", "Target Standard", F.lit(settings.quality_target)),
            ("Accuracy Rate", "Actual", F.lit(settings.accuracy_target)),
            ("Accuracy Rate", "Target Standard", F.lit(settings.accuracy_target)),
        ],
    )


def risk_summary(summary: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Risk level per area from the executive summary."""
    c = F.col
    inv_level = F.when(c("Stockouts") > 0, "Critical").when(c("LowStockProducts") > 0, "Warning").otherwise("OK")
    inv_value = (
        F.when(c("Stockouts") > 0, c("Stockouts"))
        .when(c("LowStockProducts") > 0, c("LowStockProducts"))
        .otherwise(F.lit(0))
    )
    delivery_level = F.when(c("OTDPercent") < settings.otd_target, "Warning").otherwise("OK")
    supplier_level = (
        F.when((c("SupplierCount") > 0) & (c("SupplierOTD") < settings.otd_target), "Warning")
        .when(c("SupplierCount") > 0, "OK")
        .otherwise("No data")
    )

    def row(area, level, value, detail):
        return F.struct(
            F.lit(area).alias("Area"),
            level.alias("Level"),
            value.cast("double").alias("Value"),
            detail.cast("double").alias("Detail"),
        )

    none = F.lit(None).cast("double")
    return summary.select(
        F.inline(
            F.array(
                row("Inventory", inv_level, inv_value, none),
                row("Delivery", delivery_level, c("OTDPercent"), none),
                row("Suppliers", supplier_level, c("SupplierOTD"), none),
                row("Transportation", F.lit("Info"), c("Shipments"), c("AvgFreightPerShipment")),
            )
        )
    )


def decision_summary(summary: DataFrame) -> DataFrame:
    """Ten executive figures in three blocks, long form."""
    c = F.col
    return _long(
        summary,
        ("Block", "Metric", "Value"),
        [
            ("Inventory", "Inventory value", c("InventoryValue")),
            ("Inventory", "Low stock", c("LowStockProducts")),
            ("Inventory", "Stockouts", c("Stockouts")),
            ("Operations & Suppliers", "Total orders", c("TotalOrders")),
            ("Operations & Suppliers", "On-time delivery", c("OTDPercent")),
            ("Operations & Suppliers", "Avg delivery time", c("AvgDeliveryDays")),
            ("Operations & Suppliers", "Supplier OTD", c("SupplierOTD")),
            ("Transportation", "Freight cost", c("TotalFreight")),
            ("Transportation", "Shipments", c("Shipments")),
            ("Transportation", "Avg cost per shipment", c("AvgFreightPerShipment")),
        ],
    )


def best_supplier_name(scorecard: DataFrame, fallback: str = "Top Supplier") -> DataFrame:
    """One row: the Rank 1 supplier of a scorecard, or ``fallback``."""
    return scorecard.agg(
        F.coalesce(F.max(F.when(F.col("Rank") == 1, F.col("SupplierName"))), F.lit(fallback)).alias("BestSupplier")
    )


def action_plan(
    inv: DataFrame,
    orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ribbon: DataFrame | None = None,
    card_b: DataFrame | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Low stock, stockouts, OTD, lead time, best supplier (scorecard B), quality.

    The KPI ribbon, scorecard B and ``inventory_kpis`` of the same data may be passed in.
    """
    ribbon = kpi_ribbon(inv, orders, settings) if ribbon is None else ribbon
    card_b = supplier_scorecard(orders, "b", settings) if card_b is None else card_b
    stock = inventory_kpis(inv) if stock is None else stock
    best = best_supplier_name(card_b)
    return stock.crossJoin(ribbon.select("OTDPercent", "AvgLeadTime", "QualityRate")).crossJoin(best).select(
        F.col("LowStockProducts").alias("LowStockItems"),
        "Stockouts",
        "OTDPercent",
        "AvgLeadTime",
        "BestSupplier",
        "QualityRate",
    )


def _leader(df: DataFrame, label: str, name_col: str, value_col: str) -> DataFrame:
    """Row with the largest value, ties to the smaller name; none if empty."""
    v = F.col(value_col)
    picked = df.agg(
        F.min_by(F.struct(F.col(name_col).alias("Name"), v.cast("double").alias("Value")),
                 F.struct((-v).alias("v"), F.col(name_col))).alias("r")
    )
    return picked.where(F.col("r").isNotNull()).select(
        F.lit(label).alias("Leader"), F.col("r.Name").alias("Name"), F.col("r.Value").alias("Value")
    )


def best_supplier(card: DataFrame, preset: str) -> DataFrame:
    """The first supplier of scorecard ``a`` or ``b``, as a row of the leaders."""
    return card.where(F.col("Rank") == 1).select(
        F.lit(f"Best supplier {preset.upper()}").alias("Leader"),
        F.col("SupplierName").alias("Name"),
        F.col("PerformanceScore").cast("double").alias("Value"),
    )


#: What the leaders are found from; only delivered order rows count.
LEADER_COLUMNS = [
    "OrderStatus",
    "ProductName",
    "SupplierName",
    "QuantityOrdered",
    "QuantityReceived",
    "DefectQuantity",
    "OnTime",
    "LeadTime",
    "ProductCost",
    "Profit",
]


def top_performers(
    orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    card_a: DataFrame | None = None,
    card_b: DataFrame | None = None,
) -> DataFrame:
    """Best seller, top profit product and best supplier of each scorecard.

    Scorecards already computed for the same orders may be passed in; with both, the orders may be ``summed``.
    """
    parts = [
        _leader(sales_by_product(orders), "Best seller", "ProductName", "QuantityReceived"),
        _leader(profit_by_product(orders), "Top profit product", "ProductName", "Profit"),
    ]
    for preset, card in (("a", card_a), ("b", card_b)):
        parts.append(best_supplier(card if card is not None else supplier_scorecard(orders, preset, settings), preset))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
