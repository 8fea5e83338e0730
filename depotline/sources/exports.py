"""CSV exports read line by line, each file by the column names of its own header.

The exporting systems change the order of columns, add columns, start a file with a byte
order mark or quote every field, and now and then cut a line short.  So a file's lines are
split here by fixed rules and its columns are found by name:

* Commas separate fields.  A field is either wholly in double quotes, within which commas are
  text and a doubled quote is one quote, or has no quotes.
* Empty fields and missing last fields are null; blanks stay.
* Empty lines, lines with broken quoting and lines with more fields than the header are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A comma and the field after it.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
BYTE_ORDER_MARK = "﻿"


def split_line(line: Column) -> Column:
    """The fields of a CSV line, empty ones as null; null if its quoting is broken."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    inner = lambda field: F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = lambda field: F.when(F.startswith(field, F.lit('"')), inner(field)).otherwise(field)
    return F.when(F.array_join(raw, ",") == line, F.transform(raw, lambda field: F.nullif(value(field), F.lit(""))))


def by_header(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns of CSV lines, found by name in the first line of each file.

    ``lines`` has FileName, LineNo (ascending within each file) and Line.  Returns FileName, LineNo and
    ``columns``; a column that a file doesn't have is null there.  Where ``columns`` name LineNo and a file has
    such a column, its numbers replace those of the text lines.
    """
    first = lines.groupBy("FileName").agg(F.min_by("Line", "LineNo").alias("Header"), F.min("LineNo").alias("HeaderNo"))
    names = split_line(F.regexp_replace("Header", f"^{BYTE_ORDER_MARK}", ""))
    places = F.array(*[F.array_position("names", F.lit(name)).cast("int") for name in columns])
    headers = first.select("FileName", "HeaderNo", names.alias("names")).select("FileName", "HeaderNo", F.size("names").alias("width"), places.alias("places"))
    # One file may hold most lines; a rebalanced small side lets adaptive execution split them.
    body = lines.where(F.col("Line") != "").join(headers.hint("rebalance"), "FileName").where(F.col("LineNo") > F.col("HeaderNo"))
    fields = body.select("FileName", "LineNo", "places", "width", split_line(F.col("Line")).alias("fields")).where(F.size("fields") <= F.col("width"))
    value = lambda at: F.when(F.col("places")[at] > 0, F.get("fields", F.col("places")[at] - 1))
    found = {name: value(at) for at, name in enumerate(columns)}
    own = found.pop("LineNo", F.lit(None)).try_cast("bigint")
    return fields.select("FileName", F.coalesce(own, "LineNo").alias("LineNo"), *[column.alias(name) for name, column in found.items()])


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, or of all files in a folder, numbered through in file order.

    Lines are counted per file split and the counts summed up, so no line is shuffled: Spark numbers
    the rows of a partition in the order in which it reads them.
    """
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    read = spark.read.text(path).select("value", *place, F.monotonically_increasing_id().alias("at"))
    splits = read.groupBy("file_path", "file_block_start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.orderBy("file_path", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "file_block_start", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return read.join(offsets, ["file_path", "file_block_start"]).select(F.col("file_path").alias("FileName"), number.alias("LineNo"), F.col("value").alias("Line"))


def latest_products(lines: DataFrame) -> DataFrame:
    """The last listed line of each product."""
    rest = [name for name in lines.columns if name != "ProductID"]
    return lines.groupBy("ProductID").agg(F.max_by(F.struct(*rest), "LineNo").alias("last")).select("ProductID", "last.*")
