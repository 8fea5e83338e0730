"""Row numbering by a total order.

Two strategies, chosen by what is being numbered:

* ``number_small`` – for results already reduced to a reporting key with few
  values (transit modes, carriers, suppliers, months).  One window over the
  whole result; the rows fit one task by construction.
* ``number_rows`` – for outputs whose size grows with the data (stock lines,
  product names, slicer values).  Rows are range-partitioned by the order,
  numbered within each partition, and shifted by the row count of all earlier
  partitions.  The numbered partitions are checkpointed to the shared folder
  so both passes see the same partitioning.  No task ever holds more than one
  range partition.
* ``top_rows`` – the first ``n`` rows only: a distributed top-k (each task
  keeps ``n`` rows), then numbering of at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.plans.storage import shared_root


def number_small(df: DataFrame, order: list[Column], name: str = "Position") -> DataFrame:
    """Number a small result by ``order`` (a total order) with one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "Position") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1."""
    return number_small(df.orderBy(*order).limit(int(n)), order, name)


def number_rows(df: DataFrame, order: list[Column], name: str = "Position") -> DataFrame:
    """Number every row by ``order`` (a total order) without a single-task sort."""
    spark = df.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = (partition index << 33) + row index in partition.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.col("_offset") + F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1).cast("int"),
    )
    return numbered.drop("_part", "_seq", "_offset")


def number_or_top(df: DataFrame, order: list[Column], limit: int | None, name: str = "Position") -> DataFrame:
    """All rows numbered when ``limit`` is None, else the first ``limit``."""
    if limit is None:
        return number_rows(df, order, name)
    return top_rows(df, order, limit, name)
