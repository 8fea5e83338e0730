"""The two shared facts: stock lines and order rows.

* Stock fact: one row per inventory line, with the product's name, category
  and money columns and the line's stock value.
* Order fact: one row per (supplier order line, matching shipment line)
  pair – an order line without a shipment keeps one row – with the product
  columns, the product's primary warehouse and the delivery and money
  measures.

Both are lazy plans.  ``stored_stock`` and ``stored_orders`` keep them written for all
reports over the same sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.config import DEFAULT_SETTINGS, Settings
from depotline.functions.derive import (
    VALUE_TYPE,
    delay,
    lead_time,
    money_or_zero,
    on_time,
    product_cost,
    revenue,
    stock_value,
    transit_days,
    units_for_cost,
)
from depotline.functions.parsing import MONEY_TYPE
from depotline.plans.storage import StoredFacts, materialize
from depotline.sources.readers import Sources, is_status

INVENTORY_FACT_COLUMNS = [
    "LineNo",
    "ProductID",
    "WarehouseLocation",
    "CurrentStock",
    "SafetyStock",
    "ReorderPoint",
    "MaxCapacity",
    "ProductName",
    "Category",
    "UnitCost",
    "UnitPrice",
    "StockValue",
]

ORDER_FACT_COLUMNS = [
    "OrderID",
    "ProductID",
    "SupplierName",
    "OrderStatus",
    "OrderDate",
    "ExpectedDeliveryDate",
    "ActualDeliveryDate",
    "QuantityOrdered",
    "QuantityReceived",
    "DefectQuantity",
    "ProductName",
    "Category",
    "UnitCost",
    "UnitPrice",
    "CarrierName",
    "TransitMode",
    "ShippingCost",
    "DistanceMiles",
    "ShipDate",
    "WarehouseLocation",
    "LeadTime",
    "Delay",
    "TransitDays",
    "OnTime",
    "Revenue",
    "ProductCost",
    "Profit",
    "UnitsForCost",
]

#: Up to so many products Spark may broadcast, which spares moving the order lines to them.
BROADCAST_PRODUCTS = 100_000

# Columns of the order fact that need the product dimension.
PRODUCT_COLUMNS = {"ProductName", "Category", "UnitCost", "UnitPrice", "WarehouseLocation", "Revenue", "ProductCost", "Profit"}


def build_inventory_fact(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock fact from typed inventory lines and the typed catalog.

    Lines of unknown products keep a null name and category and 0 money.
    The catalog holds one row per ProductID.
    """
    joined = inventory.join(products, "ProductID", "left")
    return joined.select(
        "LineNo",
        "ProductID",
        "WarehouseLocation",
        "CurrentStock",
        "SafetyStock",
        "ReorderPoint",
        "MaxCapacity",
        "ProductName",
        "Category",
        money_or_zero("UnitCost").alias("UnitCost"),
        money_or_zero("UnitPrice").alias("UnitPrice"),
        stock_value().alias("StockValue"),
    )


def primary_warehouse(inventory: DataFrame) -> DataFrame:
    """Warehouse of each product's inventory line with the smallest LineNo.

    An aggregate (``min_by``) rather than a window: partial aggregation
    keeps the work balanced however many lines a product has.
    """
    return inventory.groupBy("ProductID").agg(
        F.min_by("WarehouseLocation", "LineNo").alias("WarehouseLocation")
    )


def product_dimension(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per ProductID seen in the catalog or in stock.

    Catalog columns and the primary warehouse come from a single aggregate
    over the union of both tables, so the dimension costs one shuffle and
    Spark knows it is unique on ProductID.
    """
    catalog_rows = products.select(
        "ProductID",
        "ProductName",
        "Category",
        "UnitCost",
        "UnitPrice",
        F.lit(None).cast("string").alias("WarehouseLocation"),
        F.lit(None).cast("bigint").alias("LineNo"),
    )
    stock_rows = inventory.select(
        "ProductID",
        F.lit(None).cast("string").alias("ProductName"),
        F.lit(None).cast("string").alias("Category"),
        F.lit(None).cast(MONEY_TYPE).alias("UnitCost"),
        F.lit(None).cast(MONEY_TYPE).alias("UnitPrice"),
        "WarehouseLocation",
        "LineNo",
    )
    return (
        catalog_rows.unionByName(stock_rows)
        .groupBy("ProductID")
        .agg(
            F.max("ProductName").alias("ProductName"),
            F.max("Category").alias("Category"),
            F.max("UnitCost").alias("UnitCost"),
            F.max("UnitPrice").alias("UnitPrice"),
            F.min_by("WarehouseLocation", "LineNo").alias("WarehouseLocation"),
        )
    )


def _delivery_measures() -> dict[str, Column]:
    """Measures of an order row that follow from its dates and quantities."""
    return {
        "LeadTime": lead_time(),
        "Delay": delay(),
        "TransitDays": transit_days(),
        "OnTime": on_time(),
        "UnitsForCost": units_for_cost(),
    }


def _money_measures() -> dict[str, Column]:
    """Measures of an order row that follow from its quantity and the product's money columns."""
    return {
        "Revenue": revenue(),
        "ProductCost": product_cost(),
        "Profit": (revenue() - product_cost()).cast(VALUE_TYPE),
    }


def _order_columns(joined: DataFrame, settings: Settings | None) -> DataFrame:
    """Typed order and shipment columns plus derived measures.

    ``settings`` is None for a fact without product columns.
    """
    head = [
        "OrderID",
        "ProductID",
        "SupplierName",
        "OrderStatus",
        "OrderDate",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
        "QuantityOrdered",
        "QuantityReceived",
        "DefectQuantity",
    ]
    shipment = [
        "CarrierName",
        "TransitMode",
        money_or_zero("ShippingCost").alias("ShippingCost"),
        money_or_zero("DistanceMiles").alias("DistanceMiles"),
        "ShipDate",
    ]
    *delivery, units = [measure.alias(name) for name, measure in _delivery_measures().items()]
    if settings is None:
        return joined.select(*head, *shipment, *delivery, units)
    product = [
        "ProductName",
        "Category",
        money_or_zero("UnitCost").alias("UnitCost"),
        money_or_zero("UnitPrice").alias("UnitPrice"),
    ]
    money = [measure.alias(name) for name, measure in _money_measures().items()]
    hub = F.coalesce(F.col("WarehouseLocation"), F.lit(settings.default_hub)).alias("WarehouseLocation")
    return joined.select(*head, *product, *shipment, hub, *delivery, *money, units)


def order_lines(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order lines paired with their shipment lines (left join on OrderID),
    without product columns.

    A line without a shipment has null carrier, mode and ship date and 0
    cost and distance.
    """
    return _order_columns(orders.join(shipments, "OrderID", "left"), None)


def build_order_fact(
    orders: DataFrame,
    shipments: DataFrame,
    products: DataFrame | None = None,
    inventory: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    hash_products: bool = False,
) -> DataFrame:
    """The order fact.

    With ``products`` the product columns, the primary warehouse
    (``settings.default_hub`` for products without stock) and the money
    measures are added; without them the fact keeps only order and shipment
    columns, which is all the delivery and freight figures need (the product
    join never changes the number of rows).

    A single product may hold a large share of all lines.  Adaptive execution
    splits such a product's lines over several tasks, whatever their number,
    but only where both sides of the join come straight from a shuffle.  The
    product dimension is the result of an aggregate, so it is rebalanced
    first; it has one row per product and is small beside the order lines.

    With ``hash_products`` each task keeps its products in a hash table.  So the
    wide order lines need no sorting, which would spill them to disk where they
    outgrow the memory.  This rules out a broadcast of few products.
    """
    if products is None:
        return order_lines(orders, shipments)
    if inventory is None:
        inventory = products.sparkSession.createDataFrame(
            [], "ProductID string, WarehouseLocation string, LineNo bigint"
        )
    dim = product_dimension(products, inventory)
    lines, dim = orders.join(shipments, "OrderID", "left"), dim.hint("rebalance")
    return _order_columns(lines.join(dim.hint("shuffle_hash") if hash_products else dim, "ProductID", "left"), settings)


#: Part of the stored facts' names.  Raise it with every change of a reading rule or a fact's columns, so
#: that facts stored by an earlier version aren't read any more.
_VERSION = 2
_STOCK_FACT = f"stock_fact-{_VERSION}"
_STOCK_SOURCES = ("inventory", "products")
_ORDER_SOURCES = ("supplier_orders", "transportation", "products", "inventory")


def _order_fact_name(settings: Settings) -> str:
    """The default hub is the one setting that the order fact depends on."""
    return f"order_fact-{_VERSION}-{settings.default_hub}".replace(" ", "_")


def _stored_columns(fact: DataFrame) -> DataFrame:
    """The order fact without its measures, which would take a third of the space and are cheap to compute again."""
    return fact.drop(*_delivery_measures(), *_money_measures())


def _with_measures(stored: DataFrame) -> DataFrame:
    """The whole order fact from its stored columns."""
    return stored.withColumns(_delivery_measures() | _money_measures()).select(*ORDER_FACT_COLUMNS)


def _find_orders(src: Sources) -> DataFrame | None:
    """The stored order fact with the default settings, or None."""
    stored = StoredFacts(src.spark).find(_order_fact_name(DEFAULT_SETTINGS), src.paths(*_ORDER_SOURCES))
    return None if stored is None else _with_measures(stored)


def stored_stock(src: Sources) -> DataFrame:
    """The stock fact of some sources, built once for as long as they don't change."""
    build = lambda: build_inventory_fact(src.inventory(), src.products())
    return StoredFacts(src.spark).get(_STOCK_FACT, src.paths(*_STOCK_SOURCES), build)


def stored_orders(src: Sources, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The order fact of some sources, built once for as long as they don't change."""

    def build() -> DataFrame:
        many = src.products().count() > BROADCAST_PRODUCTS
        return _stored_columns(
            build_order_fact(src.orders(), src.shipments(), src.products(), src.inventory(), settings, hash_products=many)
        )

    return _with_measures(StoredFacts(src.spark).get(_order_fact_name(settings), src.paths(*_ORDER_SOURCES), build))


def stock_fact(src: Sources) -> DataFrame:
    """The stored stock fact if there is one, else a lazy one."""
    stored = StoredFacts(src.spark).find(_STOCK_FACT, src.paths(*_STOCK_SOURCES))
    return build_inventory_fact(src.inventory(), src.products()) if stored is None else stored


def order_fact(src: Sources, with_products: bool = True) -> DataFrame:
    """The stored order fact if there is one, else a lazy one, which may do without product columns."""
    stored = _find_orders(src)
    if stored is not None:
        return stored
    return build_order_fact(src.orders(), src.shipments(), *((src.products(), src.inventory()) if with_products else ()))


def order_rows(src: Sources, columns: list[str], status: str) -> DataFrame:
    """Some columns of the order rows of one status, for reports that pass over them more than once.

    Without a stored order fact they are written once, so that the joins run once and not in every pass.
    """
    choose = lambda fact: fact.where(is_status(status)).select(*columns)
    stored = _find_orders(src)
    if stored is not None:
        return choose(stored)
    return materialize(choose(build_order_fact(src.orders(), src.shipments(), src.products(), src.inventory())), "order_rows")
