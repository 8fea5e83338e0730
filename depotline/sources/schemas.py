"""Fixed schemas of the source exports.

Every source column is read as text (except the numeric line number of the
stock export and the hub coordinates), so a malformed value never fails a
scan or silently changes a column type; the jobs interpret text with the
rules in :mod:`depotline.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


PRODUCTS = StructType(_text("ProductID", "ProductName", "Category", "UnitCost", "UnitPrice"))

INVENTORY = StructType(
    _text("ProductID", "WarehouseLocation", "CurrentStock", "SafetyStock", "ReorderPoint", "MaxCapacity")
    + [StructField("LineNo", LongType(), True)]
)

SUPPLIER_ORDERS = StructType(
    _text(
        "OrderID",
        "ProductID",
        "SupplierName",
        "OrderDate",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
        "QuantityOrdered",
        "QuantityReceived",
        "DefectQuantity",
        "OrderStatus",
    )
)

TRANSPORTATION = StructType(
    _text("OrderID", "CarrierName", "TransitMode", "ShippingCost", "DistanceMiles", "ShipDate")
)

HUBS = StructType(
    _text("Warehouse", "Region")
    + [StructField("lat", DoubleType(), True), StructField("lon", DoubleType(), True)]
)

SCHEMAS = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "supplier_orders": SUPPLIER_ORDERS,
    "transportation": TRANSPORTATION,
    "hubs": HUBS,
}

# Columns holding number or date text, with the rule that reads them.
TYPED_COLUMNS = {
    "products": [("UnitCost", "money"), ("UnitPrice", "money")],
    "inventory": [
        ("CurrentStock", "integer"),
        ("SafetyStock", "integer"),
        ("ReorderPoint", "integer"),
        ("MaxCapacity", "integer"),
    ],
    "supplier_orders": [
        ("OrderDate", "date"),
        ("ExpectedDeliveryDate", "date"),
        ("ActualDeliveryDate", "date"),
        ("QuantityOrdered", "integer"),
        ("QuantityReceived", "integer"),
        ("DefectQuantity", "integer"),
    ],
    "transportation": [("ShippingCost", "money"), ("DistanceMiles", "money"), ("ShipDate", "date")],
}
