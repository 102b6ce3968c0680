"""Column-expression helpers shared by the operators."""

from scrubframe.functions.columns import (
    col,
    contains_any,
    empty_to_null,
    fold,
    is_token,
    null_if_token,
    percent_text,
    read_double,
    read_iso_date,
    regex_group,
    round_half_away,
    shortest_text,
    utc_date,
    year_month,
)

__all__ = [
    "col",
    "contains_any",
    "empty_to_null",
    "fold",
    "is_token",
    "null_if_token",
    "percent_text",
    "read_double",
    "read_iso_date",
    "regex_group",
    "round_half_away",
    "shortest_text",
    "utc_date",
    "year_month",
]
