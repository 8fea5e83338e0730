"""Reading rules for the number and date text of the source exports.

All source columns arrive as text.  These expressions turn them into typed
values inside the JVM (no Python per row), and the same predicates drive the
source validation report, so "readable" means the same thing everywhere.

* integer text: after trimming blanks, an optional minus sign and digits;
  anything else (empty, ``n/a``, ``1,000``, fractions, out of BIGINT range)
  is unreadable.
* money text: after trimming, an optional minus, digits and an optional
  point with digits; rounded half up to 4 decimals.
* date text: after trimming, exactly ``yyyy-MM-dd`` naming a real calendar
  day (``2025-02-30`` and ``31/12/2025`` are unreadable).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of trimmed text, one per kind of value; \z, unlike $, allows no line feed at the end.
INTEGER_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY_TYPE = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is null, empty or only blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def integer_or_null(c: str | Column) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def money_or_null(c: str | Column) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def date_or_null(c: str | Column) -> Column:
    t = F.trim(_col(c))
    # Year 0000 is not a calendar year; Spark would still accept it.
    return F.when(t.rlike(DATE_PATTERN) & (F.substring(t, 1, 4) != "0000"), t.try_cast("date"))


def parse_integer(c: str | Column) -> Column:
    """Integer text as BIGINT; unreadable or missing text gives 0."""
    return F.coalesce(integer_or_null(c), F.lit(0).cast("bigint"))


def parse_money(c: str | Column) -> Column:
    """Money text as DECIMAL(18,4); unreadable or missing text gives 0."""
    return F.coalesce(money_or_null(c), F.lit(0).cast(MONEY_TYPE))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as DATE; anything else gives null."""
    return date_or_null(c)


PARSERS_OR_NULL = {
    "integer": integer_or_null,
    "money": money_or_null,
    "date": date_or_null,
}
