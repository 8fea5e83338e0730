"""The order book: one current row per purchase order, kept up to date while export files land.

Files arrive in a folder as a stream.  Each micro-batch takes in whole files, reads their lines by
the rules for CSV exports and appends one row per order that it mentions: the order's last line in
these files and the number of its lines.  Reading the book merges these rows by line number, so its
content doesn't depend on the order of arrival or on how many files came together.  A batch that runs
again after a stop appends the same rows under the same batch number, and they count once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotline.operators.order_history import current_orders
from depotline.sources.exports import by_header
from depotline.sources.readers import typed_orders
from depotline.sources.schemas import SUPPLIER_ORDERS

#: Text lines of landed files: one file per export file, its header included.
LANDED = "FileName string, LineNo long, Line string"


def read_orders(lines: DataFrame) -> DataFrame:
    """Typed order lines of export files, with LineNo."""
    return typed_orders(by_header(lines, SUPPLIER_ORDERS.names), "LineNo")


def start_order_book(spark: SparkSession, landing: str, location: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Take in the files that have landed in folder ``landing`` since the last run, ``max_files`` at a time.

    ``location`` holds the book and the stream's state.  With ``available_now`` the run ends when all files are
    read; else it goes on waiting for more.
    """
    files = spark.readStream.schema(LANDED)
    files = files.option("maxFilesPerTrigger", max_files) if max_files else files

    def take_in(lines: DataFrame, batch: int) -> None:
        found = current_orders(read_orders(lines)).withColumn("batch", F.lit(batch))
        found.write.mode("append").partitionBy("batch").parquet(os.path.join(location, "orders"))

    stream = files.parquet(landing).writeStream.foreachBatch(take_in).option("checkpointLocation", os.path.join(location, "checkpoint"))
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def read_order_book(spark: SparkSession, location: str) -> DataFrame:
    """The current row of every order, with the number of its last line and of all its lines."""
    try:
        found = spark.read.parquet(os.path.join(location, "orders"))
    except AnalysisException:  # no file has landed yet
        found = current_orders(read_orders(spark.createDataFrame([], LANDED))).withColumn("batch", F.lit(0))
    once = found.dropDuplicates(["batch", "OrderID"])
    columns = [name for name in found.columns if name not in ("OrderID", "Lines", "FirstLineNo", "batch")]
    merged = once.groupBy("OrderID").agg(F.max_by(F.struct(*columns), "LastLineNo").alias("last"), F.sum("Lines").alias("Lines"))
    status = ["ProductID", "SupplierName", "OrderStatus"]
    return merged.select("OrderID", *[f"last.{name}" for name in (*status, *(c for c in columns if c not in status))], "Lines")
