"""Keyword rule compiler: ordered substring rules become one `CASE WHEN` expression.

A rule is `(field, substrings, label)`. The first rule with any substring found in its field wins.
Fields are named columns prepared once (e.g. a normalised title and a lower-cased description),
so the lower-casing is not repeated for every one of the many substring tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubframe.functions import contains_any


def compile_rules(rules: Sequence[tuple], fields: Mapping[str, Column], default: str | None = None) -> Column:
    expr = None
    for field, needles, label in rules:
        cond = contains_any(fields[field], needles)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = F.lit(default).cast("string")
    return default_col if expr is None else expr.otherwise(default_col)


def tag_keywords(text: Column, keywords: Sequence[tuple], separator: str) -> Column:
    """Names of all keywords found in the text, in keyword order, joined; NULL when none match."""
    found = [F.when(text.contains(needle), F.lit(name)) for needle, name in keywords]
    return F.nullif(F.concat_ws(separator, *found), F.lit(""))


def classify(df, rules: Sequence[tuple], fields: Mapping[str, Column], output: str, default: str | None = None):
    """Add a label column from ordered keyword rules (first match wins)."""
    return df.withColumn(output, compile_rules(rules, fields, default))


def tag_skills(df, column: str, keywords: Sequence[tuple], separator: str = " - ", output: str = "job_requirements"):
    """Add the joined list of keywords found in a column of lower-cased text."""
    return df.withColumn(output, tag_keywords(F.col(column), keywords, separator))
