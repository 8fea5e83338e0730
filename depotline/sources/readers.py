"""Scans of the source tables with their fixed schemas, and typed views.

``read_*`` return the raw text columns exactly as exported; ``typed_*``
interpret number and date text.  Both are lazy: Catalyst prunes unused
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.parsing import parse_date, parse_integer, parse_money
from depotline.sources.exports import by_header, latest_products, text_lines
from depotline.sources.schemas import SCHEMAS

TABLES = ("products", "inventory", "supplier_orders", "transportation", "hubs")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its fixed schema.

    ``fmt`` is ``parquet`` or ``csv``: a file or a folder of files, read by the rules of
    :mod:`depotline.sources.exports`, with columns found by the names in each file's header.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        found = by_header(text_lines(spark, path), schema.names)
        return found.select(*[F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema])
    return spark.read.schema(schema).format(fmt).load(path)


class Sources:
    """The five source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._kept: dict[tuple, DataFrame] = {}

    def once(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` returned for this key at first."""
        if key not in self._kept:
            self._kept[key] = build()
        return self._kept[key]

    def paths(self, *names: str) -> list[str]:
        return [table_path(self.data_dir, name, self.fmt) for name in names]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name, self.fmt), name, self.fmt)

    def products(self) -> DataFrame:
        return typed_products(self.raw("products"))

    def inventory(self) -> DataFrame:
        return typed_inventory(self.raw("inventory"))

    def orders(self) -> DataFrame:
        return typed_orders(self.raw("supplier_orders"))

    def shipments(self) -> DataFrame:
        return typed_shipments(self.raw("transportation"))

    def hubs(self) -> DataFrame:
        return self.raw("hubs")


class ExportSources(Sources):
    """The source tables as CSV exports deliver them, from a table of the files' text lines.

    ``export_lines`` has ExportName, FileName, LineNo and Line; all files of one name form that table.
    There is no hub table among them.
    """

    def __init__(self, export_lines: DataFrame):
        super().__init__(export_lines.sparkSession, "")
        self.lines = export_lines

    def listed(self, name: str) -> DataFrame:
        """Every line of an export, with FileName and LineNo; products may be listed again."""
        return read_export(self.lines, name)

    def raw(self, name: str) -> DataFrame:
        lines = self.listed(name)
        return (latest_products(lines) if name == "products" else lines).select(*SCHEMAS[name].names)


def read_export(export_lines: DataFrame, name: str) -> DataFrame:
    """Text columns of all lines of export ``name``, with FileName and LineNo."""
    columns = [column for column in SCHEMAS[name].names if column != "LineNo"]
    return by_header(export_lines.where(F.col("ExportName") == name), columns)


def typed_products(raw: DataFrame, *more: str) -> DataFrame:
    return raw.select(
        *more,
        "ProductID",
        "ProductName",
        "Category",
        parse_money("UnitCost").alias("UnitCost"),
        parse_money("UnitPrice").alias("UnitPrice"),
    )


def typed_inventory(raw: DataFrame) -> DataFrame:
    return raw.select(
        "LineNo",
        "ProductID",
        "WarehouseLocation",
        parse_integer("CurrentStock").alias("CurrentStock"),
        parse_integer("SafetyStock").alias("SafetyStock"),
        parse_integer("ReorderPoint").alias("ReorderPoint"),
        parse_integer("MaxCapacity").alias("MaxCapacity"),
    )


def typed_orders(raw: DataFrame, *more: str) -> DataFrame:
    return raw.select(
        *more,
        "OrderID",
        "ProductID",
        "SupplierName",
        "OrderStatus",
        parse_date("OrderDate").alias("OrderDate"),
        parse_date("ExpectedDeliveryDate").alias("ExpectedDeliveryDate"),
        parse_date("ActualDeliveryDate").alias("ActualDeliveryDate"),
        parse_integer("QuantityOrdered").alias("QuantityOrdered"),
        parse_integer("QuantityReceived").alias("QuantityReceived"),
        parse_integer("DefectQuantity").alias("DefectQuantity"),
    )


def typed_shipments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "OrderID",
        "CarrierName",
        "TransitMode",
        parse_money("ShippingCost").alias("ShippingCost"),
        parse_money("DistanceMiles").alias("DistanceMiles"),
        parse_date("ShipDate").alias("ShipDate"),
    )


def is_status(status: str):
    """Exact match on OrderStatus (other spellings and nulls never match)."""
    return F.coalesce(F.col("OrderStatus") == F.lit(status), F.lit(False))
