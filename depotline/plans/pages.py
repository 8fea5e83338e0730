"""Page jobs: every output of one report page from one read of the sources.

A page job reads the stored facts, which are built once for all pages over the same
sources, applies its slicer selections (and writes what they leave once), then derives
the page's headline result and its side outputs.  What several outputs build on is
written once as well, for all pages over the same selection: the number of distinct orders, the stock figures, and
the order rows summed up per supplier, per product, and per transit mode and carrier.

Stock lines are filtered by warehouse, category and product; order rows by
category and product only (orders carry only their product's primary hub).

``run_page`` writes each side output as a Parquet table below a fresh folder
and returns the headline.  The outputs are independent Spark jobs, submitted
from a few driver threads so small jobs overlap on the cluster.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.operators import delivery, executive, finance, freight, inventory, supplier
from depotline.operators.selection import select_orders, select_stock
from depotline.operators.sums import summed
from depotline.plans import facts
from depotline.plans.storage import materialize, move_folder, shared_root
from depotline.sources.readers import Sources


@dataclass
class Page:
    """Headline result and named side outputs of a page."""

    headline: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Selection:
    """Slicer values of a page; None means all."""

    warehouse: str | None = None
    category: str | None = None
    product: str | None = None


def _stock(src: Sources, sel: Selection) -> DataFrame:
    selected = select_stock(facts.stored_stock(src), sel.warehouse, sel.category, sel.product)
    return selected if sel == Selection() else src.once((sel,), lambda: materialize(selected, "page_stock"))


def _orders(src: Sources, sel: Selection, settings: Settings) -> DataFrame:
    selected = select_orders(facts.stored_orders(src, settings), sel.category, sel.product)
    chosen = (sel.category, sel.product)
    return selected if chosen == (None, None) else src.once(chosen, lambda: materialize(selected, "page_orders"))


def _both(src: Sources, sel: Selection, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Stock and order facts of a page, written concurrently if they aren't stored yet."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        stock = pool.submit(_stock, src, sel)
        orders = pool.submit(_orders, src, sel, settings)
        return stock.result(), orders.result()


def _shared(src: Sources, sel: Selection, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A result over the selected order rows, computed once for all outputs and pages that use it."""
    return src.once((name, sel.category, sel.product), lambda: materialize(build(), f"page_{name}"))


def _order_count(src: Sources, sel: Selection, orders: DataFrame) -> DataFrame:
    """The number of distinct orders."""
    return _shared(src, sel, "order_count", lambda: delivery.order_count(orders))


def _transport(src: Sources, sel: Selection, orders: DataFrame) -> DataFrame:
    """Order rows summed up per transit mode and carrier, for figures of freight and of all orders."""
    keys = ["OrderStatus", "OnTime", "TransitMode", "CarrierName"]
    measures = ["QuantityReceived", "DefectQuantity", "ShippingCost", "DistanceMiles", "Revenue", "Profit", "LeadTime", "TransitDays"]
    return _shared(src, sel, "transport", lambda: summed(orders, keys, measures))


def _suppliers(src: Sources, sel: Selection, orders: DataFrame) -> DataFrame:
    """Delivered order rows summed up per supplier."""
    keys = ["OrderStatus", "OnTime", "SupplierName"]
    measures = ["QuantityOrdered", "QuantityReceived", "DefectQuantity", "ProductCost", "LeadTime"]
    return _shared(src, sel, "suppliers", lambda: summed(delivery.delivered(orders), keys, measures))


def _products(src: Sources, sel: Selection, orders: DataFrame) -> DataFrame:
    """Delivered order rows summed up per product name and category."""
    keys, measures = ["OrderStatus", "ProductName", "Category"], ["QuantityReceived", "Revenue", "Profit"]
    return _shared(src, sel, "products", lambda: summed(delivery.delivered(orders), keys, measures))


def _modes(src: Sources, sel: Selection, orders: DataFrame) -> DataFrame:
    """The efficiency of the transit modes."""
    transport = _transport(src, sel, orders)
    return _shared(src, sel, "modes", lambda: freight.mode_efficiency(orders, sums=transport))


def _month_variance(src: Sources, sel: Selection, orders: DataFrame, settings: Settings) -> DataFrame:
    """Freight per month against its budget."""
    return _shared(src, sel, "month_variance", lambda: freight.monthly_freight_variance(orders, settings))


def _stock_kpis(src: Sources, sel: Selection, stock: DataFrame) -> DataFrame:
    """The headline stock figures of the selected stock lines, computed once for all outputs and pages."""
    return src.once(("stock_kpis", sel), lambda: materialize(inventory.inventory_kpis(stock), "page_stock_kpis"))


def inventory_analytics_page(src: Sources, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS) -> Page:
    """Stock KPIs, stock and status by product, turnover, holding cost, low-stock lines and detail."""
    stock = _stock(src, sel)
    # Receipts need only product and quantity of the orders, which isn't worth storing the whole fact.
    orders = select_orders(facts.order_fact(src), sel.category, sel.product)
    return Page(
        _stock_kpis(src, sel, stock),
        {
            "stock_by_product": inventory.stock_by_product(stock),
            "inventory_status_distribution": inventory.inventory_status_distribution(stock),
            "turnover_by_product": inventory.turnover_by_product(stock, orders),
            "holding_cost_by_product": inventory.holding_cost_by_product(stock, settings),
            "low_stock_alerts": inventory.low_stock_alerts(stock, None),
            "inventory_detail": inventory.inventory_detail(stock),
        },
    )


def delivery_operations_page(src: Sources, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS) -> Page:
    """Delivery KPIs, monthly sales, carrier audit, late deliveries, air-to-road savings and order detail."""
    orders = _orders(src, sel, settings)
    return Page(
        delivery.delivery_kpis(orders),
        {
            "monthly_sales": delivery.monthly_sales(orders, settings),
            "carrier_audit": delivery.carrier_audit(orders),
            "late_deliveries": delivery.late_deliveries(orders, settings),
            "freight_savings_permissive": freight.freight_savings(orders, permissive=True),
            "order_transport_detail": delivery.order_transport_detail(orders),
        },
    )


def executive_logistics_page(
    src: Sources, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS
) -> Page:
    """Scorecard A with transport KPIs, freight by month/hub/mode, routes, hub map, mode advice and drill-down."""
    orders = _orders(src, sel, settings)
    hubs = src.hubs()
    transport = _transport(src, sel, orders)
    card_a = supplier.supplier_scorecard(_suppliers(src, sel, orders), "a", settings)
    return Page(
        card_a,
        {
            "top_performers": executive.best_supplier(card_a, "a"),
            "transport_kpis": freight.transport_kpis(orders, settings, _order_count(src, sel, orders)),
            "monthly_freight": freight.monthly_freight(orders),
            "freight_by_hub": freight.freight_by_hub(orders),
            "freight_by_mode": freight.freight_by_mode(transport),
            "route_performance": freight.route_performance(orders, settings),
            "hub_map_inner": freight.hub_map(orders, hubs, "inner", settings),
            "air_vs_road": freight.air_vs_road(orders),
            "mode_recommendation_by_category": freight.mode_recommendation_by_category(orders),
            "otd_gauge": delivery.otd_gauge(transport, settings=settings),
            "monthly_freight_variance": _month_variance(src, sel, orders, settings),
            "freight_variance_total": freight.freight_variance_total(orders, settings),
            "shipment_inspector": delivery.shipment_inspector(orders, "logistics", settings),
        },
    )


def executive_summary_page(src: Sources, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS) -> Page:
    """Executive summary with financial, stock, supplier and freight summaries, targets, risks and detail."""
    stock, orders = _both(src, sel, settings)
    transport, suppliers, products = _transport(src, sel, orders), _suppliers(src, sel, orders), _products(src, sel, orders)
    count, modes, stock_kpis = _order_count(src, sel, orders), _modes(src, sel, orders), _stock_kpis(src, sel, stock)
    ranking = materialize(supplier.supplier_summary(orders, sums=suppliers), "page_supplier_ranking")
    pairs = materialize(freight.carrier_mode_cost(orders, sums=transport), "page_carrier_modes")
    summary = materialize(executive.executive_summary(stock, transport, ranking, count, stock_kpis), "page_summary")
    card_a, card_b = (supplier.supplier_scorecard(suppliers, preset, settings) for preset in "ab")
    return Page(
        summary,
        {
            "financial_kpis": finance.financial_kpis(transport, count),
            "inventory_health": inventory.inventory_health(stock, stock_kpis),
            "sales_by_product": finance.sales_by_product(products),
            "profit_by_product": finance.profit_by_product(products),
            "top_performers": executive.top_performers(products, settings, card_a, card_b),
            "warehouse_inventory": inventory.warehouse_inventory(stock),
            "replenishment_list": inventory.replenishment_list(stock, 10),
            "low_stock_alerts": inventory.low_stock_alerts(stock, 10),
            "supplier_summary": ranking,
            "supplier_kpis": supplier.supplier_kpis(suppliers),
            "best_and_worst_supplier": supplier.best_and_worst_supplier(ranking),
            "delivery_reliability": delivery.delivery_reliability(transport),
            "freight_summary": freight.freight_summary(transport, count),
            "mode_freight_ranking": freight.mode_freight_ranking(orders, modes),
            "carrier_freight_ranking": freight.carrier_freight_ranking(orders, sums=transport),
            "mode_efficiency": modes,
            "mode_speed_comparison": freight.mode_speed_comparison(transport),
            "carrier_mode_cost": pairs,
            "freight_extremes": freight.freight_extremes(orders, modes, pairs),
            "inventory_insight": inventory.inventory_insight(stock, stock_kpis),
            "category_sales": finance.category_sales(products),
            "category_profit": finance.category_profit(products),
            "executive_detail": finance.executive_detail(orders),
            "performance_vs_target": executive.performance_vs_target(summary, settings),
            "risk_summary": executive.risk_summary(summary, settings),
            "decision_summary": executive.decision_summary(summary),
        },
    )


def control_tower_page(src: Sources, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS) -> Page:
    """KPI ribbon with product, category, stock, supplier, freight and drill-down outputs and the action plan."""
    stock, orders = _both(src, sel, settings)
    transport, products, stock_kpis = _transport(src, sel, orders), _products(src, sel, orders), _stock_kpis(src, sel, stock)
    ribbon = executive.kpi_ribbon(stock, transport, settings, _order_count(src, sel, orders), stock_kpis)
    card_b = supplier.supplier_scorecard(_suppliers(src, sel, orders), "b", settings)
    return Page(
        ribbon,
        {
            "product_performance": finance.product_performance(products),
            "category_financials": finance.category_financials(products),
            "sla_benchmark": executive.sla_benchmark(ribbon, settings),
            "replenishment_list": inventory.replenishment_list(stock, 5),
            "warehouse_value": inventory.warehouse_value(stock),
            "monthly_lead_time": delivery.monthly_lead_time(orders, settings),
            "freight_savings": freight.freight_savings(orders, permissive=False),
            "supplier_scorecard_b": card_b,
            "supplier_rates_long": supplier.supplier_rates_long(card_b),
            "mode_efficiency": _modes(src, sel, orders),
            "mode_speed_comparison": freight.mode_speed_comparison(transport),
            "monthly_freight_variance": _month_variance(src, sel, orders, settings),
            "hub_map_filled": freight.hub_map(orders, src.hubs(), "filled", settings),
            "carrier_mode_recommendation": freight.carrier_mode_recommendation(orders, settings),
            "shipment_inspector": delivery.shipment_inspector(orders, "tower", settings),
            "action_plan": executive.action_plan(stock, orders, settings, ribbon, card_b, stock_kpis),
        },
    )


#: The report that each page's headline equals over the selected rows.
HEADLINES = {
    "inventory_analytics_page": "inventory_kpis",
    "delivery_operations_page": "delivery_kpis",
    "executive_logistics_page": "supplier_scorecard_a",
    "executive_summary_page": "executive_summary",
    "control_tower_page": "kpi_ribbon",
}

PAGES = {
    "inventory_analytics_page": inventory_analytics_page,
    "delivery_operations_page": delivery_operations_page,
    "executive_logistics_page": executive_logistics_page,
    "executive_summary_page": executive_summary_page,
    "control_tower_page": control_tower_page,
}


def write_page(page: Page, out_dir: str, parallelism: int = 8) -> dict[str, str]:
    """Write every side output of ``page`` below ``out_dir`` (a new folder)."""

    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        df.write.option("compression", "zstd").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(write, page.outputs.items()))


def run_page(
    spark: SparkSession,
    data_dir: str,
    page: str,
    sel: Selection = Selection(),
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run page job ``page`` over ``data_dir``: write its side outputs and
    return its headline result.

    ``out_dir`` defaults to a fresh folder under the shared folder.
    """
    result = PAGES[page](Sources(spark, data_dir), sel, settings)
    target = out_dir or os.path.join(shared_root(spark), "pages", f"{page}-{uuid.uuid4().hex}")
    write_page(result, target)
    return result.headline


def publish_pages(src: Sources, out_dir: str, sel: Selection = Selection(), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish all pages below ``out_dir``, one Parquet table per output at ``PAGE/OUTPUT``.

    All tables are written beside their places first.  Then each page's folder moves in as a whole, and an
    earlier one moves to ``_replaced/<run>``, from where nothing is deleted.  So a run that
    stops while it computes leaves the published pages as they were.
    Returns one row per table: Page, Output, Location (below ``out_dir``) and Rows.
    """
    spark, run = src.spark, uuid.uuid4().hex
    staging = os.path.join(out_dir, "_staged", run)

    def write(item: tuple[str, str, DataFrame]) -> tuple[str, str, str, int]:
        page, output, rows = item
        path = os.path.join(staging, page, output)
        counted = Observation()
        rows.observe(counted, F.count(F.lit(1)).alias("n")).write.option("compression", "zstd").parquet(path)
        return page, output, f"{page}/{output}", counted.get["n"]

    _both(src, sel, settings)  # stored before the first page asks for them
    tables = []
    for name, build in PAGES.items():
        page = build(src, sel, settings)
        tables += [(name, output, rows) for output, rows in ({HEADLINES[name]: page.headline} | page.outputs).items()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        delivered = list(pool.map(write, tables))
    for name in PAGES:
        move_folder(spark, os.path.join(out_dir, name), os.path.join(out_dir, "_replaced", run, name))
        if not move_folder(spark, os.path.join(staging, name), os.path.join(out_dir, name)):
            raise OSError(f"{name} stays in {staging}")
    return spark.createDataFrame(delivered, "Page string, Output string, Location string, Rows long")
