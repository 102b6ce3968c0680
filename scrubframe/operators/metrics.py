"""Aggregation and report operators: group totals, shares, period comparisons.

Groupings use Spark's partial aggregation, so only one row per group and map task crosses the
shuffle. Windows without a partition key are applied only to already-aggregated results (one row
per month or per category), never to raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubframe.functions import fold, percent_text, year_month


def exclude_periods(df: DataFrame, date_col: str, months: Iterable[str]) -> DataFrame:
    """Drop rows whose yyyy-MM month is listed, and rows without a date."""
    d = F.col(date_col)
    return df.filter(d.isNotNull() & ~year_month(d).isin(list(months)))


def monthly_totals(df: DataFrame, date_col: str, measure: str, output: str) -> DataFrame:
    """Sum of a measure per yyyy-MM month; months without rows get no row."""
    return df.groupBy(year_month(date_col).alias("month")).agg(F.sum(measure).alias(output))


def totals_by(df: DataFrame, key: str, sums: dict[str, str], counts: dict[str, str] | None = None) -> DataFrame:
    """Group rows whose key is equal ignoring case and trailing spaces.

    The group shows its smallest spelling by code points; a NULL key is a group of its own.
    `sums` maps output name to a summed column, `counts` output name to a counted column.
    """
    first = [F.sum(c).alias(out) for out, c in sums.items()]
    first += [F.count(c).alias(out) for out, c in (counts or {}).items()]
    return fold_groups(df.groupBy(key).agg(*first), [], key, list(sums) + list(counts or {}))


def fold_groups(exact: DataFrame, keys: Sequence[str], text_key: str, additive: Sequence[str]) -> DataFrame:
    """Merge groups whose `text_key` is equal ignoring case and trailing spaces.

    `exact` is already aggregated per exact spelling (a hash aggregation with fixed-width
    buffers), so this second grouping, which keeps the smallest spelling, only sees one row per
    distinct spelling. `additive` columns are summed.
    """
    return (
        exact.groupBy(*keys, fold(text_key).alias("_group"))
        .agg(F.min(text_key).alias(text_key), *[F.sum(c).alias(c) for c in additive])
        .drop("_group")
    )


def count_by(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Rows per case-blind key group, shown by the group's smallest spelling."""
    return totals_by(df, key, {}, {count_name: F.lit(1)})


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Largest measure first, ties by key ascending with NULL last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key))


def share_of_total(value: str | Column, partition_by: Sequence[str] = ()) -> Column:
    """value / sum of value over the partition (the whole aggregated result by default)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(v, F.sum(v).over(Window.partitionBy(*partition_by)))


def percent_of_total(value: str) -> Column:
    """Share of the grand total as report text: divide, then multiply by 100."""
    return percent_text(share_of_total(value) * F.lit(100.0))


def deviation_from_mean(value: str) -> Column:
    """(x - mean) / mean * 100 over the whole aggregated result; NULL for a zero mean."""
    mean = F.avg(value).over(Window.partitionBy())
    return F.try_divide(F.col(value) - mean, F.nullif(mean, F.lit(0.0))) * F.lit(100.0)


def period_change(value: str, period: str) -> Column:
    """(x - previous) / previous * 100, the previous row in period order even across gaps."""
    prev = F.lag(value).over(Window.orderBy(period))
    return F.try_divide(F.col(value) - prev, F.nullif(prev, F.lit(0.0))) * F.lit(100.0)


def month_index(month: str | Column) -> Column:
    """Months since year 0 for a yyyy-MM text, so calendar gaps keep their distance."""
    m = F.col(month) if isinstance(month, str) else month
    return F.substring(m, 1, 4).cast("int") * F.lit(12) + F.substring(m, 6, 2).cast("int") - F.lit(1)
