"""Streaming posting cleaning: the cleaned table is updated in place as scrapes arrive.

A later scrape of a posting can widen the salary band of rows emitted earlier, and equal rows must
appear once, so each micro-batch recomputes the cleaned rows of the duplicate groups it touches.
Rows are spread over hash buckets of (title, company, rating): every duplicate group and every set
of rows that collapse into one cleaned row share these values, so both stay inside one bucket.

Per micro-batch the parsed rows are appended under `rows/batch=<id>/attempt=<a>/bucket=<b>`, the
affected buckets (at most the bucket count) are re-cleaned from all their rows, and only those
bucket partitions of `cleaned/` are replaced (dynamic partition overwrite). A replayed batch adds
identical rows, which change neither the widened bands nor the distinct result, and rewrites the
same buckets with the same content, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import CLEANED_POSTING_COLUMNS
from scrubframe.functions import fold
from scrubframe.plans.postings import cleaned_posting_rows, distinct_ignoring_case, parse_postings, widen_salary_range
from scrubframe.session import work_dir
from scrubframe.sources import JOB_POSTINGS_SCHEMA, table_path
from scrubframe.streaming.sources import file_stream, read_stored, run_until_caught_up

# Hash buckets of the cleaned table; a micro-batch rewrites only the buckets it touches. Choose more for
# a larger table, so that a batch of new scrapes touches a small share, and keep the number for its life.
POSTING_BUCKETS = 64


def posting_bucket(buckets: int = POSTING_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(fold("job_title"), fold("company"), F.col("company_rating")), F.lit(buckets)).cast("int")


def clean_bucket_rows(parsed: DataFrame, buckets: int = POSTING_BUCKETS) -> DataFrame:
    """Cleaned rows of whole buckets of parsed postings, with their bucket."""
    widened = widen_salary_range(parsed).withColumn("bucket", posting_bucket(buckets))
    cleaned = cleaned_posting_rows(widened, keep=("bucket",))
    return distinct_ignoring_case(cleaned, CLEANED_POSTING_COLUMNS + ("bucket",))


def stream_clean_postings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = POSTING_BUCKETS,
) -> DataFrame:
    out = output.rstrip("/")
    parsed = parse_postings(file_stream(spark, source, JOB_POSTINGS_SCHEMA, max_files_per_trigger))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("bucket", posting_bucket(buckets))
        # Each attempt of a batch appends to a fresh folder; a replay only adds identical rows,
        # which neither the min/max widening nor the final distinct can change.
        attempt = f"a{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{out}/rows/batch={batch_id}/attempt={attempt}")
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        history = spark.read.parquet(f"{out}/rows").filter(F.col("bucket").isin(touched)).drop("batch", "attempt", "bucket")
        (
            clean_bucket_rows(history, buckets)
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{out}/cleaned")
        )

    run_until_caught_up(parsed.writeStream.foreachBatch(per_batch), checkpoint)
    empty = parse_postings(spark.createDataFrame([], JOB_POSTINGS_SCHEMA))
    return read_stored(spark, f"{out}/cleaned", clean_bucket_rows(empty, buckets).schema).select(*CLEANED_POSTING_COLUMNS)


def stream_clean_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_dir(spark, "stream_clean_postings")
    return stream_clean_postings(spark, table_path(data_dir, "job_postings"), f"{run}/out", f"{run}/checkpoint")
