"""Loading raw store CSV exports and exporting cleaned tables as CSV for review and hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.config import CLEANED_POSTING_COLUMNS
from scrubframe.plans.postings import clean_postings
from scrubframe.plans.sales import clean_sales
from scrubframe.session import work_dir
from scrubframe.sources import read_cafe_csv_lines, read_cafe_transactions, read_job_postings
from scrubframe.sources.csv_files import read_csv, store_csv_lines, write_csv

TRANSACTION_FIELDS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)

# Rows per role drawn for manual review, and the default seed of the draw.
REVIEW_SAMPLE_SIZE = 50
REVIEW_SEED = 20240101


def load_cafe_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse raw store export lines into all-text transaction rows.

    One pass stores both the parsed rows (`<output_dir>/well_formed=true`) and the lines with a wrong
    field count (`well_formed=false`). Returns the parsed rows.
    """
    out = output_dir or work_dir(spark, "cafe_csv")
    return store_csv_lines(read_cafe_csv_lines(spark, data_dir), TRANSACTION_FIELDS, out)[0]


def export_sales_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the cleaned sales table as CSV with a header; returns the rows read back from it."""
    path = target or work_dir(spark, "sales_csv")
    cleaned = clean_sales(read_cafe_transactions(spark, data_dir))
    write_csv(cleaned, path)
    return read_csv(spark, path, cleaned.schema)


def export_postings_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the cleaned postings as CSV; multi-line descriptions stay one quoted record."""
    path = target or work_dir(spark, "postings_csv")
    cleaned = clean_postings(read_job_postings(spark, data_dir))
    write_csv(cleaned, path)
    return read_csv(spark, path, cleaned.schema)


def sample_per_group(df: DataFrame, group: str, size: int, seed: int) -> DataFrame:
    """Exactly min(size, group rows) rows per group, every subset of that size equally likely.

    Each row gets a pseudo-random key from the seed and its content, so the same input and seed
    give the same sample regardless of partitioning. Spark limits each group to `size` rows
    before the shuffle, so a very large group is never moved or sorted as a whole.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    order = [key] + [F.col(c).asc_nulls_first() for c in df.columns]
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= size).drop("_rank")


def review_sample_postings(
    spark: SparkSession, data_dir: str, target: str | None = None, size: int = REVIEW_SAMPLE_SIZE, seed: int = REVIEW_SEED
) -> DataFrame:
    """Per-role random sample of cleaned postings, written as CSV for manual review."""
    path = target or work_dir(spark, "postings_review_sample")
    cleaned = clean_postings(read_job_postings(spark, data_dir))
    sample = sample_per_group(cleaned, "job_role", size, seed).select(*CLEANED_POSTING_COLUMNS)
    write_csv(sample, path)
    return read_csv(spark, path, sample.schema)
