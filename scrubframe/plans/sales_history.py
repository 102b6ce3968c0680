"""How café revenue looks over time: restated months as late rows come in, and days out of the ordinary.

`revenue_restatement` answers what was known at each month end. A version of a transaction counts from the
month it was loaded in until the month that brings a newer one. Versions are summed once by these two
months, and only the small sums are spread over the months they hold for.

`unusual_store_days` compares each day with the days around it. Days without sales are part of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.config import SalesConfig
from scrubframe.functions import null_if_token, read_iso_date, utc_date, year_month
from scrubframe.operators.cleaning import impute_sales
from scrubframe.operators.versions import latest_versions
from scrubframe.plans.sales import cleaned_sales_cte
from scrubframe.plans.sales_analytics import LATEST_VERSIONS_CTE_SQL, RAW_COLUMNS, VERSION_ORDER
from scrubframe.sources import read_cafe_transactions

# Days before and after a day that it is compared with, and weeks for days of the same weekday.
NEARBY_DAYS = 14
NEARBY_WEEKS = 8


def sales_day(cfg: SalesConfig = SalesConfig()) -> Column:
    """The day a raw row was sold on, NULL if it states none that can be read."""
    return read_iso_date(null_if_token("transaction_date", cfg.sentinels))


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Per load month and sales month: transactions and revenue known by then, and their share of today's revenue."""
    loaded = raw.select(*RAW_COLUMNS, year_month(utc_date("ingested_at")).alias("load_month"))
    versions = latest_versions(loaded, ("transaction_id", "load_month"), VERSION_ORDER, None)
    following = F.lead("load_month").over(Window.partitionBy("transaction_id").orderBy("load_month"))
    held = impute_sales(versions.withColumn("replaced_in", following)).select(
        "load_month", "replaced_in", year_month(sales_day()).alias("sales_month"), F.col("new_total_spent").alias("revenue")
    )
    sums = held.filter("sales_month is not null").groupBy("load_month", "replaced_in", "sales_month").agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))

    month_ends = loaded.select(F.col("load_month").alias("as_of_month")).distinct()
    valid = (F.col("load_month") <= F.col("as_of_month")) & (F.col("replaced_in").isNull() | (F.col("replaced_in") > F.col("as_of_month")))
    known = sums.join(F.broadcast(month_ends), valid).groupBy("as_of_month", "sales_month").agg(F.sum("n").alias("transactions"), F.sum("revenue").alias("revenue"))
    # The last month end has every version that was never replaced.
    final = sums.filter("replaced_in is null").groupBy("sales_month").agg(F.sum("revenue").alias("final"))
    return known.join(final, "sales_month", "left").select(
        "as_of_month", "sales_month", "transactions", "revenue", F.try_divide("revenue", F.nullif("final", F.lit(0.0))).alias("share_of_final")
    )


def store_days(raw: DataFrame) -> DataFrame:
    """Transactions and revenue of every store and calendar day from its first to its last sales day."""
    latest = latest_versions(raw.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, None)
    sold = impute_sales(latest).select("store_id", sales_day().alias("sales_date"), "new_total_spent").filter("sales_date is not null")
    days = sold.groupBy("store_id", "sales_date").agg(F.count("*").alias("transactions"), F.sum("new_total_spent").alias("revenue"))
    calendar = days.groupBy("store_id").agg(F.explode(F.sequence(F.min("sales_date"), F.max("sales_date"))).alias("sales_date"))
    return calendar.join(days, ["store_id", "sales_date"], "left").fillna({"transactions": 0, "revenue": 0.0})


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return F.when(n > 0, middle)


def _around(value: str, days: Window, reach: int) -> Column:
    """Values of the rows before and after a row, without its own."""
    return F.concat(F.collect_list(value).over(days.rowsBetween(-reach, -1)), F.collect_list(value).over(days.rowsBetween(1, reach)))


def unusual_store_days(raw: DataFrame) -> DataFrame:
    """What every store took each day, what the days around it suggest, and how far the two lie apart.

    Expected is the middle between the medians of the nearby days and of the same weekday in nearby weeks.
    The surprise is the difference in multiples of the store's average difference.
    """
    store = Window.partitionBy("store_id")
    same_weekday = Window.partitionBy("store_id", F.dayofweek("sales_date")).orderBy("sales_date")
    nearby = _median(_around("revenue", store.orderBy("sales_date"), NEARBY_DAYS))
    weekly = _median(_around("revenue", same_weekday, NEARBY_WEEKS))
    days = store_days(raw).withColumns({"nearby": nearby, "weekly": weekly})
    days = days.withColumn("expected_revenue", (F.col("nearby") + F.coalesce("weekly", "nearby")) / 2)
    gap = F.abs(F.col("revenue") - F.col("expected_revenue"))
    surprise = F.when(gap == 0, 0.0).otherwise(gap / F.avg(gap).over(store))
    return days.withColumn("surprise", surprise).select("store_id", "sales_date", "transactions", "revenue", "expected_revenue", "surprise")


def revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatement(read_cafe_transactions(spark, data_dir))


def unusual_store_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_store_days(read_cafe_transactions(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

# Works out every past month end anew from all rows loaded by then. The cleaning steps keep the id and the
# source file of a row, so these carry the month end and the recorded date.
REVENUE_RESTATEMENT_SQL = "WITH month_ends AS (SELECT DISTINCT strftime(ingested_at, '%Y-%m') AS as_of_month FROM cafe_transactions)," + LATEST_VERSIONS_CTE_SQL.replace(
    "PARTITION BY transaction_id", "PARTITION BY as_of_month, transaction_id"
).replace("FROM cafe_transactions", "FROM cafe_transactions JOIN month_ends ON strftime(ingested_at, '%Y-%m') <= as_of_month") + """,
states AS (SELECT * REPLACE (as_of_month AS transaction_id, transaction_date AS source_file) FROM latest_raw),""" + cleaned_sales_cte("states") + """,
known AS (
    SELECT transaction_id AS as_of_month, strftime(CASE WHEN regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(try_strptime(source_file, '%Y-%m-%d') AS DATE) END, '%Y-%m') AS sales_month, COUNT(*) AS transactions, SUM(new_total_spent) AS revenue
    FROM cleaned_sales GROUP BY 1, 2 HAVING sales_month IS NOT NULL
)
SELECT k.as_of_month, k.sales_month, k.transactions, k.revenue, k.revenue / NULLIF(f.revenue, 0) AS share_of_final
FROM known k LEFT JOIN known f ON f.sales_month = k.sales_month AND f.as_of_month = (SELECT MAX(as_of_month) FROM month_ends)
"""
