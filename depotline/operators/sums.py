"""Order rows added up once for all reports that only sum and count.

The sum of some sums is the sum of all rows.  So the rows that ``summed`` returns, one per combination of its keys,
can take the place of the order rows in a report that filters and groups by these keys only.  Their measures hold
sums.  ``Rows`` says how many order rows each stands for, ``LeadTimes`` and ``TransitTimes`` how many known values its
``LeadTime`` and ``TransitDays`` add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.expr import sum_or_zero

_KNOWN = {"LeadTime": "LeadTimes", "TransitDays": "TransitTimes"}


def with_counts(orders: DataFrame) -> DataFrame:
    """Order rows with what each adds to the counts; rows that are summed already have that."""
    if "Rows" in orders.columns:
        return orders
    known = {count: F.col(days).isNotNull().cast("bigint") for days, count in _KNOWN.items() if days in orders.columns}
    return orders.withColumns({"Rows": F.lit(1).cast("bigint")} | known)


def summed(orders: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The measures and counts of the order rows added up per combination of the keys; null is a key of its own."""
    counts = ["Rows", *[count for days, count in _KNOWN.items() if days in measures]]
    return with_counts(orders).groupBy(*keys).agg(*[F.sum(column).alias(column) for column in [*measures, *counts]])


def rows_where(condition: Column) -> Column:
    """Number of order rows where the condition is true, over rows ``with_counts``."""
    return sum_or_zero(F.when(condition, F.col("Rows")))


def mean_days(days: str, condition: Column | None = None) -> Column:
    """Mean of the known values of ``LeadTime`` or ``TransitDays``, over rows ``with_counts``; null if none is known."""
    chosen = lambda column: F.col(column) if condition is None else F.when(condition, F.col(column))
    return F.sum(chosen(days).cast("double")) / F.sum(chosen(_KNOWN[days]))
