"""Source validation: missing and unreadable values per typed column.

For each number or date column of the four exports, one row with the number
of lines, the values that are missing (null, empty, only blanks) and the
values present but rejected by the reading rules.  Each table is scanned once
with all its counts computed in a single aggregate, then the wide row is
unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.parsing import PARSERS_OR_NULL, is_missing
from depotline.sources.schemas import TYPED_COLUMNS


def column_quality(raw: DataFrame, table: str) -> DataFrame:
    """Lines, Missing, Invalid and Readable for the typed columns of ``table``."""
    cols = TYPED_COLUMNS[table]
    aggs = [F.count(F.lit(1)).alias("_lines")]
    for name, kind in cols:
        missing = is_missing(name)
        invalid = ~missing & PARSERS_OR_NULL[kind](name).isNull()
        aggs.append(F.count_if(missing).alias(f"m_{name}"))
        aggs.append(F.count_if(invalid).alias(f"i_{name}"))
    wide = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("ColumnName"),
            F.col(f"m_{name}").alias("Missing"),
            F.col(f"i_{name}").alias("Invalid"),
        )
        for name, _ in cols
    ]
    return (
        wide.select("_lines", F.inline(F.array(*entries)))
        .select(
            F.lit(table).alias("TableName"),
            "ColumnName",
            F.col("_lines").cast("bigint").alias("Lines"),
            F.col("Missing").cast("bigint").alias("Missing"),
            F.col("Invalid").cast("bigint").alias("Invalid"),
            (F.col("_lines") - F.col("Missing") - F.col("Invalid")).cast("bigint").alias("Readable"),
        )
    )


def validate_sources(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Union of :func:`column_quality` over the four text-typed exports."""
    out = None
    for table in ("products", "inventory", "supplier_orders", "transportation"):
        part = column_quality(raw_tables[table], table)
        out = part if out is None else out.unionByName(part)
    return out
