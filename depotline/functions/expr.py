"""Small column helpers for the reports' arithmetic conventions.

The reports use a few recurring rules: a zero denominator replaced by one, a
ratio that is 0 when its denominator is not positive, sums of nothing that
are 0, values clipped to a range while nulls stay null, and month labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonzero(c: str | Column) -> Column:
    """The value with 0 replaced by 1 (nulls stay null)."""
    c = _col(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE when den > 0, else 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def ratio_nonzero(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE with a zero denominator replaced by 1."""
    return _col(num).cast("double") / nonzero(_col(den).cast("double"))


def sum_or_zero(c: str | Column, zero_type: str = "bigint") -> Column:
    """Sum that is 0 (not null) over no rows or only null values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(zero_type))


def mean(c: str | Column) -> Column:
    """Mean of the non-null values as DOUBLE (null when there are none).

    Written as sum/count over DOUBLE so the value does not depend on the
    decimal precision rules of ``avg``.
    """
    c = _col(c)
    return F.sum(c.cast("double")) / F.count(c)


def mean_or_zero(c: str | Column) -> Column:
    return F.coalesce(mean(c), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; a null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def month_text(c: str | Column) -> Column:
    """'yyyy-MM' label of a date (null for a null date)."""
    return F.date_format(_col(c), "yyyy-MM")


def band(value: Column, bands, fallback: str) -> Column:
    """First label whose lower bound the value reaches, else ``fallback``.

    ``bands`` is a sequence of (lower bound, label) from the highest down.
    A null value gets ``fallback``.
    """
    out = None
    for bound, label in bands:
        cond = F.coalesce(value >= F.lit(bound), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(fallback) if out is None else out.otherwise(F.lit(fallback))


def display_round(df, digits: int = 2):
    """Round every DOUBLE and DECIMAL column half-to-even for display.

    Reports return unrounded values; this is only for presenting them.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType, DecimalType)):
            cols.append(F.bround(F.col(field.name), digits).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
