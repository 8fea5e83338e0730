"""Runnable reports: each function reads a data folder and returns one result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the source
tables as ``<name>.parquet``.  They build only the fact columns they need:
reports that use no product column read orders and shipments only (the
product join never changes the number of order rows).
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS
from depotline.operators import delivery, executive, finance, freight, inventory, order_history, purchasing, selection, supplier, transfers
from depotline.plans import facts, pages
from depotline.plans.storage import materialize, new_table_path, shared_root
from depotline.sources import names, reconcile
from depotline.sources.readers import ExportSources, Sources, table_path, typed_orders, typed_products
from depotline.sources.validate import validate_sources as _validate
from depotline.streaming import live


def stock_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.stock_fact(Sources(spark, data_dir))


def order_fact(spark: SparkSession, data_dir: str, with_products: bool = True) -> DataFrame:
    return facts.order_fact(Sources(spark, data_dir), with_products)


def hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).hubs()


# -- facts and sources -------------------------------------------------------


def build_inventory_fact(spark, data_dir):
    """Stock fact, stored in the shared folder, where later reports over the same sources read it."""
    return facts.stored_stock(Sources(spark, data_dir))


def build_order_fact(spark, data_dir):
    """Order fact, stored in the shared folder, where later reports over the same sources read it."""
    return facts.stored_orders(Sources(spark, data_dir))


def read_csv_exports(spark, data_dir):
    """Both facts from CSV exports, whose text lines are in the table ``export_lines``.

    Returns the order fact; the stock fact is written to the shared folder as well.
    """
    src = ExportSources(spark.read.parquet(table_path(data_dir, "export_lines")))
    materialize(facts.build_inventory_fact(src.inventory(), src.products()), "exported_stock")
    orders = facts.build_order_fact(src.orders(), src.shipments(), src.products(), src.inventory())
    return materialize(orders, "exported_orders")


def primary_warehouse(spark, data_dir):
    return facts.primary_warehouse(Sources(spark, data_dir).inventory())


def validate_sources(spark, data_dir):
    src = Sources(spark, data_dir)
    return _validate({t: src.raw(t) for t in ("products", "inventory", "supplier_orders", "transportation")})


def reconcile_sources(spark, data_dir, out_dir=None):
    """Number of contradictory lines per check; the lines themselves go to a table per export in ``out_dir``."""
    tables = (Sources(spark, data_dir).raw(t) for t in ("supplier_orders", "transportation", "inventory", "products"))
    return reconcile.set_aside(reconcile.contradictions(*tables), out_dir or new_table_path(spark, "contradictions"))


def month_restatements(spark, data_dir):
    """Months that each landed order file restated; the months' present sales go to the shared folder."""
    lines = spark.read.parquet(table_path(data_dir, "export_lines"))
    files = order_history.number_files(lines.where(F.col("ExportName") == "supplier_orders"))
    orders = typed_orders(ExportSources(lines).listed("supplier_orders"), "FileName", "LineNo")
    restated = materialize(order_history.month_restatements(orders, files), "month_restatements")
    materialize(order_history.monthly_units(restated), "monthly_units")
    return restated


def profit_at_order_price(spark, data_dir):
    src = ExportSources(spark.read.parquet(table_path(data_dir, "export_lines")))
    orders = typed_orders(src.listed("supplier_orders"), "LineNo")
    return order_history.profit_at_order_price(orders, typed_products(src.listed("products"), "LineNo"))


def standardise_names(spark, data_dir, out_dir=None):
    """Every spelling of a name with its standard one; the four tables in standard spelling go to ``out_dir``.

    ``out_dir`` is a new folder, by default in the shared folder, and can be read like ``data_dir``.
    """
    src = Sources(spark, data_dir)
    tables = {name: src.raw(name) for name in names.NAMED}
    known = materialize(names.spellings(tables), "spellings")
    out_dir = out_dir or new_table_path(spark, "standard_names")
    for name, lines in tables.items():
        names.in_standard_spelling(lines, name, known).write.parquet(table_path(out_dir, name))
    return known


# -- inventory ---------------------------------------------------------------


def replenishment_plan(spark, data_dir):
    return transfers.replenishment_plan(Sources(spark, data_dir).inventory())


def draft_purchase_orders(spark, data_dir):
    src, orders = Sources(spark, data_dir), order_fact(spark, data_dir)
    card = supplier.supplier_scorecard(orders, "a")
    return purchasing.draft_purchase_orders(transfers.replenishment_plan(src.inventory()), src.orders(), orders, card, src.products())


def inventory_kpis(spark, data_dir):
    return inventory.inventory_kpis(stock_fact(spark, data_dir))


def inventory_health(spark, data_dir):
    return inventory.inventory_health(stock_fact(spark, data_dir))


def inventory_status_distribution(spark, data_dir):
    return inventory.inventory_status_distribution(stock_fact(spark, data_dir))


def stock_by_product(spark, data_dir):
    return inventory.stock_by_product(stock_fact(spark, data_dir))


def receipts_by_product(spark, data_dir):
    return inventory.receipts_by_product(order_fact(spark, data_dir, with_products=False))


def turnover_by_product(spark, data_dir):
    return inventory.turnover_by_product(stock_fact(spark, data_dir), order_fact(spark, data_dir, False))


def holding_cost_by_product(spark, data_dir, rate=None):
    settings = DEFAULT_SETTINGS if rate is None else replace(DEFAULT_SETTINGS, holding_rate=str(rate))
    return inventory.holding_cost_by_product(stock_fact(spark, data_dir), settings)


def low_stock_alerts(spark, data_dir, limit=None):
    return inventory.low_stock_alerts(stock_fact(spark, data_dir), limit)


def replenishment_list(spark, data_dir, limit=10):
    return inventory.replenishment_list(stock_fact(spark, data_dir), limit)


def warehouse_inventory(spark, data_dir):
    return inventory.warehouse_inventory(stock_fact(spark, data_dir))


def warehouse_value(spark, data_dir):
    return inventory.warehouse_value(stock_fact(spark, data_dir))


def inventory_insight(spark, data_dir):
    return inventory.inventory_insight(stock_fact(spark, data_dir))


def inventory_detail(spark, data_dir, warehouse=None, category=None, product=None):
    inv = selection.select_stock(stock_fact(spark, data_dir), warehouse, category, product)
    return inventory.inventory_detail(inv)


def slicer_options(spark, data_dir, source="orders", column="SupplierName", upstream=None):
    df = stock_fact(spark, data_dir) if source == "stock" else order_fact(spark, data_dir)
    return selection.slicer_options(df, column, upstream)


# -- delivery ----------------------------------------------------------------


def delivery_kpis(spark, data_dir):
    return delivery.delivery_kpis(order_fact(spark, data_dir, False))


def otd_gauge(spark, data_dir, high=None, low=None):
    high, low = (None if bound is None else float(bound) for bound in (high, low))
    return delivery.otd_gauge(order_fact(spark, data_dir, False), high, low)


def delivery_reliability(spark, data_dir):
    return delivery.delivery_reliability(order_fact(spark, data_dir, False))


def quality_rate(spark, data_dir):
    return delivery.quality_rate(order_fact(spark, data_dir, False))


def monthly_sales(spark, data_dir):
    return delivery.monthly_sales(order_fact(spark, data_dir, False))


def monthly_lead_time(spark, data_dir):
    return delivery.monthly_lead_time(order_fact(spark, data_dir, False))


def carrier_audit(spark, data_dir):
    return delivery.carrier_audit(order_fact(spark, data_dir, False))


def late_deliveries(spark, data_dir):
    return delivery.late_deliveries(order_fact(spark, data_dir))


def shipment_inspector(spark, data_dir, warehouse=None, supplier=None, product=None, order=None, labels="logistics"):
    orders = selection.drill_down(order_fact(spark, data_dir), warehouse, supplier, product, order)
    return delivery.shipment_inspector(orders, labels)


def order_transport_detail(spark, data_dir, category=None, product=None):
    return delivery.order_transport_detail(selection.select_orders(order_fact(spark, data_dir), category, product))


# -- sales and profit -----------------------------------------------------------


def financial_kpis(spark, data_dir):
    return finance.financial_kpis(order_fact(spark, data_dir))


def sales_by_product(spark, data_dir):
    return finance.sales_by_product(order_fact(spark, data_dir))


def profit_by_product(spark, data_dir):
    return finance.profit_by_product(order_fact(spark, data_dir))


def product_performance(spark, data_dir):
    return finance.product_performance(order_fact(spark, data_dir))


def category_sales(spark, data_dir):
    return finance.category_sales(order_fact(spark, data_dir))


def category_profit(spark, data_dir):
    return finance.category_profit(order_fact(spark, data_dir))


def category_financials(spark, data_dir):
    return finance.category_financials(order_fact(spark, data_dir))


def executive_detail(spark, data_dir):
    return finance.executive_detail(order_fact(spark, data_dir))


# -- freight -------------------------------------------------------------------


def transport_kpis(spark, data_dir):
    return freight.transport_kpis(order_fact(spark, data_dir, False))


def freight_summary(spark, data_dir):
    return freight.freight_summary(order_fact(spark, data_dir, False))


def freight_savings(spark, data_dir):
    return freight.freight_savings(order_fact(spark, data_dir, False), permissive=False)


def freight_savings_permissive(spark, data_dir):
    return freight.freight_savings(order_fact(spark, data_dir, False), permissive=True)


def monthly_freight(spark, data_dir):
    return freight.monthly_freight(order_fact(spark, data_dir, False))


def monthly_freight_variance(spark, data_dir, rate=None):
    settings = DEFAULT_SETTINGS if rate is None else replace(DEFAULT_SETTINGS, freight_rate_per_mile=str(rate))
    return freight.monthly_freight_variance(order_fact(spark, data_dir, False), settings)


def freight_variance_total(spark, data_dir):
    return freight.freight_variance_total(order_fact(spark, data_dir, False))


def freight_by_hub(spark, data_dir):
    return freight.freight_by_hub(order_fact(spark, data_dir))


def freight_by_mode(spark, data_dir):
    return freight.freight_by_mode(order_fact(spark, data_dir, False))


def mode_freight_ranking(spark, data_dir):
    return freight.mode_freight_ranking(order_fact(spark, data_dir, False))


def carrier_freight_ranking(spark, data_dir):
    return freight.carrier_freight_ranking(order_fact(spark, data_dir, False))


def mode_efficiency(spark, data_dir):
    return freight.mode_efficiency(order_fact(spark, data_dir, False))


def mode_speed_comparison(spark, data_dir):
    return freight.mode_speed_comparison(order_fact(spark, data_dir, False))


def carrier_mode_cost(spark, data_dir):
    return freight.carrier_mode_cost(order_fact(spark, data_dir, False))


def route_performance(spark, data_dir):
    return freight.route_performance(order_fact(spark, data_dir))


def hub_map_inner(spark, data_dir):
    return freight.hub_map(order_fact(spark, data_dir), hubs(spark, data_dir), "inner")


def hub_map_filled(spark, data_dir):
    return freight.hub_map(order_fact(spark, data_dir), hubs(spark, data_dir), "filled")


def air_vs_road(spark, data_dir):
    return freight.air_vs_road(order_fact(spark, data_dir, False))


def mode_recommendation_by_category(spark, data_dir):
    return freight.mode_recommendation_by_category(order_fact(spark, data_dir))


def carrier_mode_recommendation(spark, data_dir):
    return freight.carrier_mode_recommendation(order_fact(spark, data_dir, False))


def freight_extremes(spark, data_dir):
    return freight.freight_extremes(order_fact(spark, data_dir, False))


def approx_shipments_by_carrier(spark, data_dir):
    src = Sources(spark, data_dir)
    return freight.approx_shipments_by_carrier(src.orders(), src.shipments())


# -- suppliers -----------------------------------------------------------------


def supplier_scorecard_a(spark, data_dir):
    return supplier.supplier_scorecard(order_fact(spark, data_dir), "a")


def supplier_scorecard_selected(spark, data_dir, category="Cases & Cables", product=None):
    """The logistics page's scorecard over the orders of one category or product (None for all)."""
    return supplier.supplier_scorecard(selection.select_orders(order_fact(spark, data_dir), category, product), "a")


def supplier_scorecard_b(spark, data_dir):
    return supplier.supplier_scorecard(order_fact(spark, data_dir), "b")


def supplier_summary(spark, data_dir):
    return supplier.supplier_summary(order_fact(spark, data_dir, False))


def supplier_kpis(spark, data_dir):
    return supplier.supplier_kpis(order_fact(spark, data_dir, False))


def best_and_worst_supplier(spark, data_dir):
    return supplier.best_and_worst_supplier(supplier.supplier_summary(order_fact(spark, data_dir, False)))


def supplier_rates_long(spark, data_dir):
    return supplier.supplier_rates_long(supplier.supplier_scorecard(order_fact(spark, data_dir), "b"))


# -- executive -----------------------------------------------------------------


def executive_summary(spark, data_dir):
    return executive.executive_summary(stock_fact(spark, data_dir), order_fact(spark, data_dir))


def kpi_ribbon(spark, data_dir):
    return executive.kpi_ribbon(stock_fact(spark, data_dir), order_fact(spark, data_dir))


def performance_vs_target(spark, data_dir):
    return executive.performance_vs_target(executive_summary(spark, data_dir))


def sla_benchmark(spark, data_dir):
    return executive.sla_benchmark(kpi_ribbon(spark, data_dir))


def risk_summary(spark, data_dir):
    return executive.risk_summary(executive_summary(spark, data_dir))


def decision_summary(spark, data_dir):
    return executive.decision_summary(executive_summary(spark, data_dir))


def action_plan(spark, data_dir):
    return executive.action_plan(stock_fact(spark, data_dir), order_fact(spark, data_dir))


def top_performers(spark, data_dir):
    delivered = facts.order_rows(Sources(spark, data_dir), executive.LEADER_COLUMNS, "Delivered")
    return executive.top_performers(delivered)


# -- continuously updated figures ---------------------------------------------------


def _landing_place(spark, data_dir, table):
    """The folder whose files make up a table, and the pattern of their names."""
    location = table_path(data_dir, table)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (location, "*.parquet") if status.isDirectory() else (data_dir, path.getName())


def live_delivery_kpis(spark, data_dir):
    """Process every order line not yet seen, then return the current figures."""
    location = live.stream_location(spark, "live_delivery_kpis", table_path(data_dir, "supplier_orders"))
    shipments = Sources(spark, data_dir).shipments()
    folder, pattern = _landing_place(spark, data_dir, "supplier_orders")
    job = live.start_live_delivery_kpis(spark, folder, shipments, location, file_pattern=pattern)
    job.wait()
    return live.live_delivery_kpis_result(spark, location)


def live_freight_by_mode(spark, data_dir):
    """Process every shipment line not yet seen, then return the current figures."""
    location = live.stream_location(spark, "live_freight_by_mode", table_path(data_dir, "transportation"))
    orders = Sources(spark, data_dir).raw("supplier_orders").select("OrderID")
    folder, pattern = _landing_place(spark, data_dir, "transportation")
    job = live.start_live_freight_by_mode(spark, folder, orders, location, file_pattern=pattern)
    job.wait()
    return live.live_freight_by_mode_result(spark, location)


# -- page jobs -------------------------------------------------------------------------


def inventory_analytics_page(spark, data_dir, warehouse=None, category=None, product=None):
    """Stock page: writes its side outputs, returns the stock KPIs."""
    return pages.run_page(spark, data_dir, "inventory_analytics_page", pages.Selection(warehouse, category, product))


def delivery_operations_page(spark, data_dir, category=None, product=None):
    """Delivery page: writes its side outputs, returns the delivery KPIs."""
    return pages.run_page(spark, data_dir, "delivery_operations_page", pages.Selection(None, category, product))


def executive_logistics_page(spark, data_dir, category=None, product=None):
    """Logistics page: writes its side outputs, returns supplier scorecard A."""
    return pages.run_page(spark, data_dir, "executive_logistics_page", pages.Selection(None, category, product))


def executive_summary_page(spark, data_dir, warehouse=None, category=None, product=None):
    """Executive page: writes its side outputs, returns the executive summary."""
    return pages.run_page(spark, data_dir, "executive_summary_page", pages.Selection(warehouse, category, product))


def control_tower_page(spark, data_dir, warehouse=None, category=None, product=None):
    """Control tower: writes its side outputs, returns the KPI ribbon."""
    return pages.run_page(spark, data_dir, "control_tower_page", pages.Selection(warehouse, category, product))


def page_outputs(spark, data_dir, out_dir=None, warehouse=None, category=None, product=None):
    """Publish every output of all pages below ``out_dir``, by default ``pages/published`` in the shared folder."""
    out_dir = out_dir or os.path.join(shared_root(spark), "pages", "published")
    return pages.publish_pages(Sources(spark, data_dir), out_dir, pages.Selection(warehouse, category, product))
