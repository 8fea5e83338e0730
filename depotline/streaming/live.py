"""Continuously updated delivery and freight figures.

Order lines (or shipment lines) arrive as files in a folder; the other tables
are fixed.  Each job is a Structured Streaming query:

* the fixed side is reduced to one row per OrderID with the number of its
  lines, so every arriving line joins many-to-one and carries a weight (the
  number of fact rows it stands for) instead of multiplying rows.  That
  reduced table is cached, hash-partitioned by OrderID, for the life of a
  run, so micro-batches only shuffle their own new lines;
* a global streaming aggregate keeps additive counters (counts and sums) in
  Spark's state store, checkpointed in the shared folder, so a restarted job
  resumes after the last committed micro-batch without losing or
  re-counting lines;
* every micro-batch appends the full counter snapshot to its own partition
  ``batch_id=N`` of a result folder.  A replayed batch writes an identical
  snapshot under the same id, so readers take the newest id (found from the
  file listing, without reading data) and drop duplicates; nothing is ever
  overwritten or deleted.

The final figures are computed from the newest snapshot with the same
expressions as the batch reports.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from depotline.functions.derive import lead_time, on_time
from depotline.operators.delivery import delivery_kpis_from_totals, is_delivered
from depotline.plans.storage import file_states, shared_root
from depotline.sources.readers import typed_orders, typed_shipments
from depotline.sources.schemas import SUPPLIER_ORDERS, TRANSPORTATION

_BATCH = "batch_id"
# Version of the state and snapshot layout; a new layout starts new folders
# instead of resuming state written in an older one.
_LAYOUT = "v2"


class LiveJob:
    """A running live job: its streaming query and the cached fixed side."""

    def __init__(self, query: StreamingQuery, fixed: DataFrame):
        self.query = query
        self._fixed = fixed

    def wait(self) -> None:
        """Block until the query ends (an available-now run ends by itself)."""
        try:
            self.query.awaitTermination()
        finally:
            self._fixed.unpersist()

    def stop(self) -> None:
        try:
            self.query.stop()
        finally:
            self._fixed.unpersist()


def _cached_counts(df: DataFrame, name: str) -> DataFrame:
    """Line counts per OrderID, partitioned by OrderID and kept for the run."""
    counts = df.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(F.count(F.lit(1)).alias(name))
    return counts.persist(StorageLevel.MEMORY_AND_DISK)


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the state of ``job`` reading ``source``, the same on every restart.

    A stream reads each file once.  If a file that an earlier run took in was replaced or removed since, its
    figures can't be corrected, so the job gets a new folder and reads everything again.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    digest = hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:16]
    present = file_states(spark, [source])
    for generation in itertools.count():
        location = os.path.join(shared_root(spark), "streams", f"{job}-{_LAYOUT}-{digest}-{generation}")
        taken = os.path.join(location, "files")
        try:
            changed = not spark.read.parquet(taken).join(present, present.columns, "left_anti").isEmpty()
        except AnalysisException:  # a new folder
            changed = False
        if not changed:
            present.write.mode("append").parquet(taken)
            return location


def _snapshot_writer(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
            .coalesce(1)
            .write.mode("append")
            .partitionBy(_BATCH)
            .parquet(result_dir)
        )

    return write


_BATCH_DIR = re.compile(_BATCH + r"=(\d+)")


def latest_snapshot(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """Rows of the newest committed snapshot (empty before the first one)."""
    try:
        rows = spark.read.parquet(result_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    ids = [int(m.group(1)) for m in map(_BATCH_DIR.search, rows.inputFiles()) if m]
    if not ids:
        return spark.createDataFrame([], schema)
    return rows.where(F.col(_BATCH) == max(ids)).drop(_BATCH).dropDuplicates()


def _file_stream(spark, schema, folder, max_files_per_trigger, file_pattern) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def _start(counters: DataFrame, location: str, available_now: bool) -> StreamingQuery:
    writer = (
        counters.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(location, "checkpoint"))
        .foreachBatch(_snapshot_writer(os.path.join(location, "result")))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- delivery figures ----------------------------------------------------------

_DELIVERY_COUNTERS = (
    "rows long, delivered long, cancelled long, in_transit long, on_time long, "
    "lead_sum double, lead_n long, received long, defects long"
)


def delivery_counters(order_lines: DataFrame, shipment_counts: DataFrame) -> DataFrame:
    """Weighted delivery counters of order lines against fixed shipments.

    ``shipment_counts`` holds the number ``_k`` of shipment lines per
    OrderID; an order line stands for that many fact rows (at least one).
    """
    lines = order_lines.join(shipment_counts, "OrderID", "left").withColumn(
        "_w", F.coalesce(F.col("_k"), F.lit(1)).cast("bigint")
    )
    w = F.col("_w")
    lead = F.when(is_delivered(), lead_time())

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")

    return lines.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("rows"),
        weighted(is_delivered()).alias("delivered"),
        weighted(F.coalesce(F.col("OrderStatus") == "Cancelled", F.lit(False))).alias("cancelled"),
        weighted(F.coalesce(F.col("OrderStatus") == "In Transit", F.lit(False))).alias("in_transit"),
        weighted(is_delivered() & on_time()).alias("on_time"),
        F.coalesce(F.sum(lead.cast("double") * w), F.lit(0.0)).alias("lead_sum"),
        weighted(lead.isNotNull()).alias("lead_n"),
        F.coalesce(F.sum(F.when(is_delivered(), F.col("QuantityReceived") * w)), F.lit(0)).cast("bigint").alias(
            "received"
        ),
        F.coalesce(F.sum(F.when(is_delivered(), F.col("DefectQuantity") * w)), F.lit(0)).cast("bigint").alias(
            "defects"
        ),
    )


def start_live_delivery_kpis(
    spark: SparkSession,
    orders_source: str,
    shipments: DataFrame,
    location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> LiveJob:
    """Start the stream over order-line files arriving in folder ``orders_source``.

    ``file_pattern`` (a glob on file names) restricts which files count.
    """
    lines = typed_orders(_file_stream(spark, SUPPLIER_ORDERS, orders_source, max_files_per_trigger, file_pattern))
    counts = _cached_counts(shipments, "_k")
    return LiveJob(_start(delivery_counters(lines, counts), location, available_now), counts)


def live_delivery_kpis_result(spark: SparkSession, location: str) -> DataFrame:
    """Delivery figures from the newest snapshot (zeros before any line)."""
    snap = latest_snapshot(spark, os.path.join(location, "result"), _DELIVERY_COUNTERS)
    totals = snap.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in snap.columns])
    return delivery_kpis_from_totals(totals)


# -- freight by mode ------------------------------------------------------------

_FREIGHT_COUNTERS = "TransitMode string, Shipments long, cost decimal(38,4), miles decimal(38,4)"


def freight_mode_counters(shipment_lines: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Shipment lines weighted by the number ``_w`` of order lines of their order.

    Shipment lines of unknown orders have no weight and add nothing.
    """
    lines = shipment_lines.where(F.col("TransitMode").isNotNull()).join(order_counts, "OrderID", "inner")
    w = F.col("_w")
    return lines.groupBy("TransitMode").agg(
        F.sum(w).cast("bigint").alias("Shipments"),
        F.sum(F.col("ShippingCost") * w).cast("decimal(38,4)").alias("cost"),
        F.sum(F.col("DistanceMiles") * w).cast("decimal(38,4)").alias("miles"),
    )


def start_live_freight_by_mode(
    spark: SparkSession,
    shipments_source: str,
    orders: DataFrame,
    location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> LiveJob:
    """Start the stream over shipment-line files arriving in folder ``shipments_source``."""
    raw = _file_stream(spark, TRANSPORTATION, shipments_source, max_files_per_trigger, file_pattern)
    lines = typed_shipments(raw).select(
        "OrderID",
        "TransitMode",
        F.coalesce(F.col("ShippingCost"), F.lit(0)).alias("ShippingCost"),
        F.coalesce(F.col("DistanceMiles"), F.lit(0)).alias("DistanceMiles"),
    )
    counts = _cached_counts(orders, "_w")
    return LiveJob(_start(freight_mode_counters(lines, counts), location, available_now), counts)


def live_freight_by_mode_result(spark: SparkSession, location: str) -> DataFrame:
    """Freight per mode from the newest snapshot."""
    snap = latest_snapshot(spark, os.path.join(location, "result"), _FREIGHT_COUNTERS)
    return snap.select(
        "TransitMode",
        F.col("Shipments").cast("bigint").alias("Shipments"),
        F.col("cost").cast("double").alias("TotalShippingCost"),
        F.col("miles").cast("double").alias("TotalDistance"),
    )
