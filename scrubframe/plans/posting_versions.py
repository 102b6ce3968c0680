"""The history of each posting across its repeated scrapes: what it said from when to when.

Scrapes of one posting are first merged within each day, then across days. So the scrapes of a posting that holds
a large part of the table are spread over tasks, and only its daily versions meet in one. Descriptions
travel as digests; the stored history gets its texts from the scrape that began each version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.functions import utc_date
from scrubframe.operators.parsing import split_company_rating
from scrubframe.plans.postings import KEY_NAMES, PARSED_POSTINGS_CTE_SQL, duplicate_key_columns
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_job_postings

# What a scrape says about a posting; a change in any of these begins a new version.
CONTENT = ("salary_estimate", "job_description", "size", "founded", "type_of_ownership", "industry", "sector", "revenue", "competitors")


def merge_equal_neighbours(scrapes: DataFrame, keys: list[str]) -> DataFrame:
    """Scrapes that follow each other with equal content as one row: the first of them, numbered by time as `version`."""
    in_time = Window.partitionBy(*keys).orderBy("scraped_at", "posting_id")
    begins = ~F.col("content").eqNullSafe(F.lag("content").over(in_time))
    numbered = scrapes.withColumn("begins", begins.cast("long"))
    numbered = numbered.withColumn("version", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy(*keys, "version").agg(F.min(F.struct("scraped_at", "posting_id", "content")).alias("first"), F.sum("scrapes").alias("scrapes"))
    return merged.select(*keys, "version", "first.*", "scrapes")


def posting_versions(raw: DataFrame) -> DataFrame:
    """One row per version of each posting. Content that returns after a change is a new version."""
    postings = split_company_rating(raw)
    content = F.struct(*[F.sha2(c, 256).alias(c) if c == "job_description" else F.col(c) for c in CONTENT])
    scrapes = postings.select(
        "posting_id", "scraped_at", *duplicate_key_columns(postings), utc_date("scraped_at").alias("day"), content.alias("content"), F.lit(1).alias("scrapes")
    )
    keys = list(KEY_NAMES)
    versions = merge_equal_neighbours(merge_equal_neighbours(scrapes, [*keys, "day"]).drop("version"), keys)

    in_time = Window.partitionBy(*keys).orderBy("version")
    versions = versions.withColumns(
        {
            "first_posting_id": F.first("posting_id").over(in_time),
            "valid_to": F.lead("scraped_at").over(in_time),
            "previous": F.lag("content").over(in_time),
        }
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"content.{c}").eqNullSafe(F.col(f"previous.{c}")), c) for c in CONTENT]))
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(differing)
    return versions.select("first_posting_id", "version", "posting_id", F.col("scraped_at").alias("valid_from"), "valid_to", "scrapes", changed.alias("changed"))


def posting_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store every version with its content as a new table; return the versions without it."""
    raw = read_job_postings(spark, data_dir)
    path = output or work_dir(spark, "posting_history")
    versions = posting_versions(raw)
    create_table(versions.join(raw.select("posting_id", *CONTENT), "posting_id").select(*versions.columns, *CONTENT), path)
    return spark.read.parquet(path).select(*versions.columns)


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_CONTENT_SQL = ", ".join(f"r.{c}" for c in CONTENT)
_CHANGED_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER v THEN '{c}' END" for c in CONTENT)

POSTING_HISTORY_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + f""",
keyed AS (
    SELECT r.posting_id, r.scraped_at, {_CONTENT_SQL}, row({_CONTENT_SQL}) AS content, dense_rank() OVER (
        ORDER BY lower(rtrim(p.job_title, ' ')), lower(rtrim(p.company, ' ')), p.company_rating, lower(rtrim(p.location, ' ')), lower(rtrim(p.headquarters, ' '))) AS posting
    FROM parsed_postings p JOIN job_postings r USING (posting_id)
),
marked AS (
    SELECT *, row_number() OVER w AS n, first_value(posting_id) OVER w AS first_posting_id, n = 1 OR content IS DISTINCT FROM lag(content) OVER w AS begins
    FROM keyed WINDOW w AS (PARTITION BY posting ORDER BY scraped_at, posting_id)
),
sized AS (SELECT *, COUNT(*) OVER (PARTITION BY posting) AS total FROM marked)
SELECT first_posting_id, row_number() OVER v AS version, posting_id, scraped_at AS valid_from, lead(scraped_at) OVER v AS valid_to,
    coalesce(lead(n) OVER v, total + 1) - n AS scrapes,
    CASE WHEN n = 1 THEN [] ELSE list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL) END AS changed
FROM sized WHERE begins WINDOW v AS (PARTITION BY posting ORDER BY n)
"""
