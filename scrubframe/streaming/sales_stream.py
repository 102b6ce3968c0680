"""Streaming café jobs: continuous cleaning, daily store revenue with late rows set aside, and load
monitoring.

Raw rows arrive as files, roughly in load order. Exact double loads are dropped by comparing each
micro-batch with what is stored for the same load months: a copy carries the load time of its original,
so the comparison reads a few partitions and finds copies however late they come. No row is dropped
for arriving late. All progress lives in the checkpoint folder; a stopped job resumes where it left
off, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import SALES_NUMERIC_COLUMNS, SALES_SENTINELS, SALES_TEXT_COLUMNS, SalesConfig
from scrubframe.functions import is_token, read_double, read_iso_date, utc_date
from scrubframe.operators.cleaning import impute_sales
from scrubframe.session import work_dir
from scrubframe.sources import CAFE_TRANSACTIONS_SCHEMA, table_path
from scrubframe.streaming.sources import append_new_rows, file_stream, read_stored, run_until_caught_up

# A row loaded more than this many days after its sales day is late.
LATE_AFTER_DAYS = 7
# What is stored of rows that came on time: their revenue, and what recognises copies.
REVENUE_COLUMNS = ("store_id", "transaction_date", "total_spent", "row_key", "load_month", "late")


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add the UTC load month and a digest of all columns, equal for rows that are exact copies."""
    values = F.to_json(F.array(*(F.col(c).cast("string") for c in CAFE_TRANSACTIONS_SCHEMA.fieldNames())))
    return rows.withColumns({"row_key": F.unhex(F.sha2(values, 256)), "load_month": F.date_format(utc_date("ingested_at"), "yyyyMM").cast("int")})


def clean_rows(rows: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Row-by-row cleaning as in the batch job, with the date typed and identifying columns kept."""
    return impute_sales(rows, cfg).select(
        "transaction_id",
        "store_id",
        F.col("new_item").alias("item"),
        "item_price",
        F.col("new_quantity").alias("quantity"),
        F.col("new_total_spent").alias("total_spent"),
        F.col("new_payment_method").alias("payment_method"),
        F.col("new_location").alias("location"),
        read_iso_date("new_transaction_date").alias("transaction_date"),
        "source_file",
        "ingested_at",
        *(c for c in ("row_key", "load_month") if c in rows.columns),
    )


def stream_clean_sales(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean raw rows as they arrive and append them to a Parquet sink table, partitioned by load month.

    Returns the sink table without the columns that only serve to recognise copies.
    """
    cleaned = clean_rows(with_row_key(file_stream(spark, source, CAFE_TRANSACTIONS_SCHEMA, max_files_per_trigger)))
    writer = cleaned.writeStream.foreachBatch(lambda batch, _: append_new_rows(batch, sink, "row_key", "load_month", ["load_month"]))
    run_until_caught_up(writer, checkpoint)
    return read_stored(spark, sink, cleaned.schema).drop("row_key", "load_month")


def stream_store_daily_revenue(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Revenue per store and sales day from on-time rows; rows more than 7 days late are set aside.

    One pass writes both: dated rows are stored under `output`, on-time ones in its `late=false` and
    late ones, with all their columns, in its `late=true` partitions. On-time rows keep only what the
    revenue is made of; their other columns are NULL. Returns the revenue table.
    """
    stream = with_row_key(file_stream(spark, source, CAFE_TRANSACTIONS_SCHEMA, max_files_per_trigger))
    dated = clean_rows(stream).filter(F.col("transaction_date").isNotNull())
    marked = dated.withColumn("late", F.datediff(utc_date("ingested_at"), F.col("transaction_date")) > F.lit(LATE_AFTER_DAYS))
    marked = marked.withColumns({c: F.when(F.col("late"), F.col(c)) for c in marked.columns if c not in REVENUE_COLUMNS})
    writer = marked.writeStream.foreachBatch(lambda batch, _: append_new_rows(batch, output, "row_key", "load_month", ["late", "load_month"]))
    run_until_caught_up(writer, checkpoint)
    on_time = read_stored(spark, output, marked.schema).filter(~F.col("late"))
    return on_time.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_spent").alias("revenue")
    )


def load_quality_flags(rows: DataFrame) -> DataFrame:
    """Per raw row: missing, unreadable and bad-date flags used by the load monitor."""
    sentinel = {c: F.coalesce(is_token(c, SALES_SENTINELS), F.lit(False)) for c in SALES_TEXT_COLUMNS}
    missing = F.lit(False)
    for c in SALES_TEXT_COLUMNS:
        missing = missing | F.col(c).isNull() | sentinel[c]
    unreadable = F.lit(False)
    for c in SALES_NUMERIC_COLUMNS:
        unreadable = unreadable | (F.col(c).isNotNull() & ~sentinel[c] & read_double(F.col(c)).isNull())
    d = "transaction_date"
    bad_date = F.col(d).isNotNull() & ~sentinel[d] & read_iso_date(d).isNull()
    return rows.select(
        utc_date("ingested_at").alias("load_date"),
        "source_file",
        missing.alias("_missing"),
        unreadable.alias("_unreadable"),
        bad_date.alias("_bad_date"),
    )


def stream_quality_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per UTC load day: rows, rows with missing, unreadable or bad-date values, and files seen.

    The stream appends one small flag row per raw row (load day, file, three flags) through the
    file sink, which commits each micro-batch exactly once; the daily counts are aggregated from
    that table, so a file spanning several batches is still counted once.
    """
    out = output.rstrip("/")
    flags = load_quality_flags(file_stream(spark, source, CAFE_TRANSACTIONS_SCHEMA, max_files_per_trigger))
    run_until_caught_up(flags.writeStream.format("parquet").outputMode("append"), checkpoint, f"{out}/flags")
    return read_stored(spark, f"{out}/flags", flags.schema).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_missing").alias("missing_rows"),
        F.count_if("_unreadable").alias("unreadable_rows"),
        F.count_if("_bad_date").alias("bad_date_rows"),
        F.count_distinct("source_file").alias("files"),
    )


# --- jobs over a data folder ------------------------------------------------------------------


def stream_clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_dir(spark, "stream_clean_sales")
    return stream_clean_sales(spark, table_path(data_dir, "cafe_transactions"), f"{run}/sink", f"{run}/checkpoint")


def stream_store_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_dir(spark, "stream_store_daily_revenue")
    return stream_store_daily_revenue(spark, table_path(data_dir, "cafe_transactions"), f"{run}/out", f"{run}/checkpoint")


def stream_quality_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_dir(spark, "stream_quality_counts")
    return stream_quality_counts(spark, table_path(data_dir, "cafe_transactions"), f"{run}/out", f"{run}/checkpoint")


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_DISTINCT_RAW = "(SELECT DISTINCT * FROM cafe_transactions)"


def _stream_sales_sql() -> str:
    from scrubframe.plans.sales import cleaned_sales_cte

    return (
        "WITH distinct_raw AS " + _DISTINCT_RAW + "," + cleaned_sales_cte("distinct_raw") + """,
stream_sales AS (
    SELECT transaction_id, store_id, new_item AS item, item_price, new_quantity AS quantity, new_total_spent AS total_spent,
        new_payment_method AS payment_method, new_location AS location,
        CASE WHEN regexp_full_match(new_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(try_strptime(new_transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
        source_file, ingested_at
    FROM cleaned_sales
)
"""
    )


STREAM_SALES_CTE_SQL = _stream_sales_sql()

STREAM_CLEAN_SALES_SQL = STREAM_SALES_CTE_SQL + "SELECT * FROM stream_sales"

STREAM_STORE_DAILY_REVENUE_SQL = STREAM_SALES_CTE_SQL + """
SELECT store_id, transaction_date, COUNT(*) AS transactions, SUM(total_spent) AS revenue
FROM stream_sales
WHERE transaction_date IS NOT NULL AND date_diff('day', transaction_date, CAST(ingested_at AS DATE)) <= 7
GROUP BY 1, 2
"""


def _quality_sql() -> str:
    num = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    sent = {c: f"COALESCE(lower(rtrim({c}, ' ')) IN ('error', 'unknown'), false)" for c in SALES_TEXT_COLUMNS}
    missing = " OR ".join(f"{c} IS NULL OR {sent[c]}" for c in SALES_TEXT_COLUMNS)
    unread = " OR ".join(
        f"({c} IS NOT NULL AND NOT {sent[c]} AND NOT COALESCE(regexp_full_match(trim({c}, ' '), '{num}') "
        f"AND isfinite(TRY_CAST(trim({c}, ' ') AS DOUBLE)), false))"
        for c in SALES_NUMERIC_COLUMNS
    )
    bad = (
        f"transaction_date IS NOT NULL AND NOT {sent['transaction_date']} AND NOT COALESCE("
        "regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL, false)"
    )
    return f"""
SELECT CAST(ingested_at AS DATE) AS load_date, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE {missing}) AS missing_rows,
    COUNT(*) FILTER (WHERE {unread}) AS unreadable_rows,
    COUNT(*) FILTER (WHERE {bad}) AS bad_date_rows,
    COUNT(DISTINCT source_file) AS files
FROM cafe_transactions GROUP BY 1
"""


STREAM_QUALITY_COUNTS_SQL = _quality_sql()
