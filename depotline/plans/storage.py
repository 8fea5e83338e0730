"""Where intermediate tables and stream state live, and how they are written.

All durable intermediate data goes under the shared folder named by the
session setting ``spark.checkpoint.dir``, so it survives the loss of any
executor.  Only a local-mode session without that setting gets a private
scratch folder (that is the case of tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; on a local-mode session without it, a
    scratch folder is created once per session.  A cluster session without
    the setting is an error: a machine-local folder is not reachable from
    the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="depotline-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one written table."""
    return os.path.join(shared_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used for facts that several outputs share: the work runs once, lineage
    is cut, and later reads get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder within its file system, creating the folders above its new place; False if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(source)):
        return False
    files.mkdirs(path(target).getParent())
    return files.rename(path(source), path(target))


def file_states(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, length and time of change of every file below ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file below ``paths`` is added, removed, resized or written again."""
    state = F.xxhash64("path", "length", "modificationTime")
    row = file_states(spark, paths).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(state).alias("state")).first()
    return f"{row.n}-{(row.state or 0) % 2**64:016x}"


class StoredFacts:
    """Facts written once to the shared folder and read again by later reports and sessions.

    A fact is known by its name and by the state of the source files it was built from, so changed
    sources lead to a new one.  An index table lists the complete ones; a fact enters it
    after its last row is written, and a run that was stopped leaves no trace there.
    Two sessions that build the same fact at once write a copy each, and either is right.
    """

    _INDEX = "fact string, location string"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = os.path.join(shared_root(spark), "facts")

    def find(self, name: str, paths: list[str]) -> DataFrame | None:
        """The stored fact, or None if there is none for the present sources."""
        try:  # without an index, this asks for no job
            index = self.spark.read.schema(self._INDEX).parquet(os.path.join(self.root, "index"))
            found = index.where(F.col("fact") == self._key(name, paths)).agg(F.max("location")).first()[0]
            return found and self.spark.read.parquet(found)
        except AnalysisException:  # nothing stored yet, or its files are gone
            return None

    def get(self, name: str, paths: list[str], build: Callable[[], DataFrame]) -> DataFrame:
        """The stored fact; built and stored first where there is none for the present sources."""
        known = self.find(name, paths)
        if known is not None:
            return known
        key = self._key(name, paths)  # before reading: sources that change meanwhile make the fact outdated
        location = os.path.join(self.root, f"{name}-{uuid.uuid4().hex}")
        build().write.option("compression", "zstd").parquet(location)
        entry = self.spark.range(1).select(F.lit(key).alias("fact"), F.lit(location).alias("location"))
        entry.write.mode("append").parquet(os.path.join(self.root, "index"))
        return self.spark.read.parquet(location)

    def _key(self, name: str, paths: list[str]) -> str:
        return f"{name}-{fingerprint(self.spark, paths)}"
