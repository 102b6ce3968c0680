"""Text extraction and normalisation for scraped job postings.

Every function returns native column expressions (regular expressions, replacements, trims), so
parsing a posting never leaves the JVM. Patterns use `\\z` for "end of text": a plain `$` would
also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubframe.config import HOME_COUNTRY, NO_VALUE_OR_UNKNOWN, TITLE_PUNCTUATION, TITLE_REPLACEMENTS
from scrubframe.functions import col, empty_to_null, is_token, regex_group

# Salary bounds in thousands: '$137K-$171K (Payscope est.)'.
MIN_SALARY_PATTERN = r"(?i)^\$([0-9]+(?:\.[0-9]+)?)k"
MAX_SALARY_PATTERN = r"(?i)-\s*\$([0-9]+(?:\.[0-9]+)?)k"
# Estimator inside the parentheses: '(Payscope est.)'.
SALARY_SOURCE_PATTERN = r"(?i)\(([^)]*) est\.\)"
# Company name followed by one white-space character and a d.d rating.
COMPANY_RATING_PATTERN = r"(?s)^(.*)[ \t\n\r]([0-9]\.[0-9])\z"
# City, an optional comma, one space and a two-character state.
LOCATION_PATTERN = r"(?s)^(.*?),? (\S{2})\z"
# Headquarters city before the first comma and the region after it.
HQ_PATTERN = r"(?s)^([^,]*),\s*(.*)\z"
# Company size text before 'employees'.
SIZE_PATTERN = r"(?is)^(.*?)employees"
# Revenue band before '(USD)'.
REVENUE_PATTERN = r"(?is)^(.*?)\(usd\)"


def salary_min(estimate: str | Column) -> Column:
    return regex_group(F.trim(col(estimate)), MIN_SALARY_PATTERN).cast("double")


def salary_max(estimate: str | Column) -> Column:
    return regex_group(F.trim(col(estimate)), MAX_SALARY_PATTERN).cast("double")


def salary_source(estimate: str | Column) -> Column:
    return regex_group(F.trim(col(estimate)), SALARY_SOURCE_PATTERN)


def company_name(raw: str | Column) -> Column:
    """The company without an appended rating."""
    text = F.trim(col(raw))
    return F.when(text.rlike(COMPANY_RATING_PATTERN), F.regexp_extract(text, COMPANY_RATING_PATTERN, 1)).otherwise(text)


def company_rating(raw: str | Column) -> Column:
    """The d.d rating appended to the company name, as a double."""
    return regex_group(F.trim(col(raw)), COMPANY_RATING_PATTERN, 2).cast("double")


def location_city(location: str | Column) -> Column:
    text = F.trim(col(location))
    return F.when(text.rlike(LOCATION_PATTERN), F.regexp_extract(text, LOCATION_PATTERN, 1)).otherwise(text)


def location_state(location: str | Column) -> Column:
    return regex_group(F.trim(col(location)), LOCATION_PATTERN, 2)


def hq_city(headquarters: str | Column) -> Column:
    return regex_group(F.trim(col(headquarters)), HQ_PATTERN, 1)


def hq_region(headquarters: str | Column) -> Column:
    return regex_group(F.trim(col(headquarters)), HQ_PATTERN, 2)


def hq_country(region: str | Column, home: str = HOME_COUNTRY) -> Column:
    """A region longer than two characters is a country; a shorter one is a home-country state."""
    r = col(region)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(F.length(F.rtrim(r)) > 2, r).otherwise(F.lit(home))


def hq_state(region: str | Column) -> Column:
    r = col(region)
    return F.when(F.length(F.rtrim(r)) <= 2, r)


def company_size(size: str | Column) -> Column:
    """'51 to 200 employees' -> '51-200'; placeholders and texts without 'employees' are NULL."""
    s = col(size)
    before = F.regexp_extract(F.trim(s), SIZE_PATTERN, 1)
    compact = F.replace(F.regexp_replace(before, r"\s+\z", ""), F.lit(" to "), F.lit("-"))
    return F.when(~is_token(s, NO_VALUE_OR_UNKNOWN), empty_to_null(compact))


def revenue_band(revenue: str | Column) -> Column:
    """'$1 to $2 billion (USD)' -> '1 to 2 billion'; NULL without '(USD)'."""
    before = F.regexp_extract(col(revenue), REVENUE_PATTERN, 1)
    cleaned = F.regexp_replace(F.replace(before, F.lit("$"), F.lit("")), r"^\s+|\s+\z", "")
    return empty_to_null(cleaned)


def normalize_title(title: str | Column) -> Column:
    """Lower-case title with punctuation as spaces and seniority words shortened.

    Double spaces are collapsed exactly twice, so long runs of spaces may survive.
    """
    t = F.translate(F.lower(col(title)), TITLE_PUNCTUATION, " " * len(TITLE_PUNCTUATION))
    for search, repl in TITLE_REPLACEMENTS:
        t = F.replace(t, F.lit(search), F.lit(repl))
    for _ in range(2):
        t = F.replace(t, F.lit("  "), F.lit(" "))
    return F.trim(t)


# --- DataFrame-level forms: each adds its output columns to the rows --------------------------


def parse_salary_range(df, column: str = "salary_estimate"):
    return df.withColumns({"min_salary": salary_min(column), "max_salary": salary_max(column)})


def parse_salary_source(df, column: str = "salary_estimate"):
    return df.withColumn("salary_estimation_method", salary_source(column))


def split_company_rating(df, column: str = "company_name"):
    return df.withColumns({"company": company_name(column), "company_rating": company_rating(column)})


def split_location(df, column: str = "location"):
    return df.withColumns({"location_city": location_city(column), "location_state": location_state(column)})


def split_headquarters(df, column: str = "headquarters"):
    return df.withColumns({"hq_city": hq_city(column), "hq_region": hq_region(column)})


def resolve_country(df, region: str = "hq_region", home: str = HOME_COUNTRY):
    return df.withColumns({"hq_country": hq_country(region, home), "hq_state": hq_state(region)})


def normalize_size(df, column: str = "size"):
    return df.withColumn("company_size", company_size(column))


def normalize_revenue(df, column: str = "revenue"):
    return df.withColumn("revenue_usd", revenue_band(column))


def normalize_job_title(df, column: str = "job_title"):
    return df.withColumn("title_normalized", normalize_title(column))
