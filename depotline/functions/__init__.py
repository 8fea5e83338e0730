"""Column-level functions: text reading rules and arithmetic conventions."""

from depotline.functions.expr import (
    as_double,
    band,
    clip,
    count_where,
    display_round,
    mean,
    mean_or_zero,
    month_text,
    nonzero,
    ratio_nonzero,
    ratio_or_zero,
    sum_or_zero,
)
from depotline.functions.parsing import (
    is_missing,
    parse_date,
    parse_integer,
    parse_money,
)

__all__ = [
    "as_double",
    "band",
    "clip",
    "count_where",
    "display_round",
    "is_missing",
    "mean",
    "mean_or_zero",
    "month_text",
    "nonzero",
    "parse_date",
    "parse_integer",
    "parse_money",
    "ratio_nonzero",
    "ratio_or_zero",
    "sum_or_zero",
]
