"""Reading rules for number and date text, on hand-made values."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from depotline.functions.parsing import parse_date, parse_integer, parse_money
from depotline.sources.validate import column_quality


def _one(spark, fn, values, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_integer_text(spark):
    values = ["250", " 250 ", "-5", "1,000", "n/a", "", None, "1.5", "+5", "99999999999999999999", "1e2"]
    assert _one(spark, parse_integer, values, "bigint") == [250, 250, -5, 0, 0, 0, 0, 0, 0, 0, 0]


def test_money_text(spark):
    values = ["1299.00", " 845.5 ", "1,299.00", "N/A", "TBD", "-3.25", "1.00005", "1.", ".5", None, "1e3"]
    expected = ["1299.0000", "845.5000", "0.0000", "0.0000", "0.0000", "-3.2500", "1.0001", "0.0000", "0.0000",
                "0.0000", "0.0000"]
    assert _one(spark, parse_money, values, "decimal") == [Decimal(x) for x in expected]


def test_date_text(spark):
    values = ["2025-03-07", " 2025-03-07 ", "2025-02-30", "2026-13-01", "2025-06-31", "31/12/2025", "2025-1-5",
              "", None, "TBD", "0000-01-01"]
    day = datetime.date(2025, 3, 7)
    assert _one(spark, parse_date, values, "date") == [day, day] + [None] * 9


def test_validation_counts(spark):
    raw = spark.createDataFrame(
        [("1.00", "2"), ("  ", "x"), (None, "3.5"), ("N/A", " 4 ")], "UnitCost string, UnitPrice string"
    )
    rows = {r.ColumnName: r for r in column_quality(raw, "products").collect()}
    assert (rows["UnitCost"].Lines, rows["UnitCost"].Missing, rows["UnitCost"].Invalid, rows["UnitCost"].Readable) == (
        4, 2, 1, 1)
    assert (rows["UnitPrice"].Missing, rows["UnitPrice"].Invalid, rows["UnitPrice"].Readable) == (0, 1, 3)


def test_empty_table_validation(spark):
    raw = spark.createDataFrame([], "UnitCost string, UnitPrice string")
    rows = column_quality(raw, "products").collect()
    assert [(r.Lines, r.Missing, r.Invalid, r.Readable) for r in rows] == [(0, 0, 0, 0), (0, 0, 0, 0)]
