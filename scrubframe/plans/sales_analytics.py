"""Café analytics over de-duplicated deliveries: the keyed sales table and the reports built on it.

Raw deliveries contain double loads and re-sends. `latest_transaction_versions` keeps the latest
delivered row of each transaction id, and `KeyedSalesTable` merges daily deliveries into a table
keyed by transaction id with the same rule. The reports then answer per store, day, weekday and
month how much was sold, how late rows arrive and how tickets are distributed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.config import SalesConfig
from scrubframe.functions import fold, null_if_token, read_iso_date, utc_date, year_month
from scrubframe.operators.cleaning import impute_sales
from scrubframe.operators.metrics import fold_groups, month_index
from scrubframe.operators.versions import latest_versions, merge_latest
from scrubframe.plans.sales import cleaned_sales_cte
from scrubframe.session import work_dir
from scrubframe.sources import CAFE_TRANSACTIONS_SCHEMA, read_cafe_transactions
from scrubframe.sources.tables import path_exists

# Order that decides which delivered version of a transaction is the latest.
VERSION_ORDER = (
    "ingested_at",
    "source_file",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "store_id",
)

RAW_COLUMNS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "store_id",
    "source_file",
    "ingested_at",
)

# Sketch size (log2 of the register count) for distinct counts; 2^14 registers give about 0.8 %
# relative standard error, so a 5 % bound is six standard errors away.
DISTINCT_SKETCH_LG_K = 14
# Relative accuracy parameter of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def latest_transaction_versions(raw: DataFrame) -> DataFrame:
    """The latest delivered row of each transaction id, with the number of deliveries."""
    return latest_versions(raw.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, "versions")


def clean_keyed_rows(latest_raw: DataFrame, cfg: SalesConfig = SalesConfig(), keep: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Clean latest raw rows as the sales cleaning does and type the date; the raw columns in `keep` stay."""
    cleaned = impute_sales(latest_raw, cfg)
    return cleaned.select(
        "transaction_id",
        "store_id",
        F.col("new_item").alias("item"),
        "item_price",
        F.col("new_quantity").alias("quantity"),
        F.col("new_total_spent").alias("total_spent"),
        F.col("new_payment_method").alias("payment_method"),
        F.col("new_location").alias("location"),
        read_iso_date("new_transaction_date").alias("transaction_date"),
        *keep,
    )


def keyed_sales(raw: DataFrame) -> DataFrame:
    """Final content of the keyed sales table: one cleaned row per transaction id."""
    return clean_keyed_rows(latest_versions(raw.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, None))


class KeyedSalesTable:
    """Daily deliveries merged into a table keyed by transaction id, newest version winning.

    Layout under `path`: `snapshots/<id>/` holds complete versions of the raw latest rows and
    `applied/` a record of merged batch days with the snapshot each merge produced. Every delivered
    row is merged, also for a day that came before; the newest version of an id wins, so repeating
    a delivery changes nothing and the order of deliveries does not matter. Several days can be
    merged in one job, which equals applying them one after another.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        path = f"{self.path}/applied"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def last_applied(self) -> tuple[str | None, str | None]:
        """(latest batch day applied, snapshot holding the current table)."""
        log = self._log()
        if log is None:
            return None, None
        row = log.agg(F.max(F.struct("applied_seq", "snapshot")).alias("s"), F.max("batch_day").alias("d")).first()
        if row is None or row.s is None:
            return None, None
        return str(row.d), row.s.snapshot

    def current_raw(self) -> DataFrame | None:
        _, snapshot = self.last_applied()
        if snapshot is None:
            return None
        return self.spark.read.parquet(f"{self.path}/snapshots/{snapshot}")

    def merge(self, deliveries: DataFrame) -> int:
        """Merge all rows of `deliveries` (raw rows); returns the number of batch days among them."""
        log = self._log()
        pending = deliveries.select(*RAW_COLUMNS).withColumn("batch_day", utc_date("ingested_at")).persist()
        try:
            days = pending.select("batch_day").distinct()
            n_days = days.count()
            if n_days == 0:
                return 0
            seq = 0
            if log is not None:
                seq = (log.agg(F.max("applied_seq")).first()[0] or 0) + 1
            snapshot = f"{seq:06d}-{uuid.uuid4().hex[:8]}"
            merged = merge_latest(self.current_raw(), pending.drop("batch_day"), "transaction_id", VERSION_ORDER)
            merged.write.mode("errorifexists").parquet(f"{self.path}/snapshots/{snapshot}")
            days.select(
                "batch_day", F.lit(seq).alias("applied_seq"), F.lit(snapshot).alias("snapshot")
            ).write.mode("append").parquet(f"{self.path}/applied")
            return n_days
        finally:
            pending.unpersist()

    def table(self) -> DataFrame:
        """The cleaned keyed table; empty before the first delivery."""
        current = self.current_raw()
        return clean_keyed_rows(self.spark.createDataFrame([], CAFE_TRANSACTIONS_SCHEMA) if current is None else current)


def upsert_cleaned_sales(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every day's deliveries into the keyed sales table and return the cleaned table."""
    table = KeyedSalesTable(spark, table_path or work_dir(spark, "keyed_sales"))
    table.merge(read_cafe_transactions(spark, data_dir))
    return table.table()


# --- reports over the keyed table --------------------------------------------------------------


def dated(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("transaction_date").isNotNull())


def store_monthly_revenue(sales: DataFrame) -> DataFrame:
    return (
        dated(sales)
        .groupBy("store_id", year_month("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"), F.sum("total_spent").alias("revenue"))
        .withColumn("avg_ticket", F.col("revenue") / F.col("transactions"))
    )


def item_mix_by_store(sales: DataFrame) -> DataFrame:
    exact = sales.groupBy("store_id", "item").agg(F.sum("quantity").alias("units"), F.sum("total_spent").alias("revenue"))
    items = fold_groups(exact, ["store_id"], "item", ["units", "revenue"])
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return items.select(
        "store_id", "item", "units", "revenue", F.try_divide(F.col("revenue"), F.nullif(store_total, F.lit(0.0))).alias("store_share")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    return dated(sales).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("store_id").alias("stores"), F.sum("total_spent").alias("revenue")
    )


def weekday_sales(sales: DataFrame) -> DataFrame:
    return (
        dated(sales)
        .groupBy((F.weekday("transaction_date") + F.lit(1)).alias("weekday"))
        .agg(
            F.count_distinct("transaction_date").alias("days"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum("total_spent").alias("revenue"),
        )
        .withColumn("avg_daily_revenue", F.col("revenue") / F.col("days"))
    )


def _monthly_revenue(sales: DataFrame) -> DataFrame:
    return (
        dated(sales)
        .groupBy(year_month("transaction_date").alias("month"))
        .agg(F.sum("total_spent").alias("revenue"))
        .withColumn("_idx", month_index("month"))
    )


def rolling_three_month_sales(sales: DataFrame) -> DataFrame:
    w = Window.orderBy("_idx").rangeBetween(-2, 0)
    return _monthly_revenue(sales).select(
        "month", "revenue", F.sum("revenue").over(w).alias("rolling_revenue"), F.count(F.lit(1)).over(w).cast("int").alias("months_in_window")
    )


def year_over_year_monthly(sales: DataFrame) -> DataFrame:
    prior = F.first("revenue").over(Window.orderBy("_idx").rangeBetween(-12, -12))
    monthly = _monthly_revenue(sales).withColumn("prior_revenue", prior)
    return monthly.select(
        "month",
        "revenue",
        "prior_revenue",
        F.try_divide(F.col("revenue") - F.col("prior_revenue"), F.nullif(F.col("prior_revenue"), F.lit(0.0))).alias("yoy_change"),
    )


def top_stores_by_revenue(sales: DataFrame, top: int = 10) -> DataFrame:
    per_store = dated(sales).groupBy(F.year("transaction_date").alias("year"), "store_id").agg(F.sum("total_spent").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("revenue"), F.asc("store_id")))
    return per_store.withColumn("rank", rank).filter(F.col("rank") <= top).select("year", F.col("rank").cast("int"), "store_id", "revenue")


def payment_mix_by_month(sales: DataFrame) -> DataFrame:
    exact = dated(sales).groupBy(year_month("transaction_date").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    groups = fold_groups(exact, ["month"], "payment_method", ["transactions"])
    return groups.select(
        "month", "payment_method", "transactions", (F.col("transactions") / F.sum("transactions").over(Window.partitionBy("month"))).alias("share")
    )


def store_ticket_quantiles(sales: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_spent", [0.5, 0.9], QUANTILE_ACCURACY)
    return sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q")).select(
        "store_id", "transactions", F.col("_q")[0].alias("p50_ticket"), F.col("_q")[1].alias("p90_ticket")
    )


def approx_distinct(c) -> F.Column:
    """Mergeable HyperLogLog estimate of distinct values, exact for small counts."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_SKETCH_LG_K))


def distinct_transactions_approx(raw: DataFrame) -> DataFrame:
    return raw.groupBy("store_id", year_month(utc_date("ingested_at")).alias("load_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"), approx_distinct("transaction_id").alias("approx_ids")
    )


def late_arrival_report(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    latest = latest_transaction_versions(raw)
    d = read_iso_date(null_if_token("transaction_date", cfg.sentinels))
    rows = latest.select("store_id", d.alias("_date"), utc_date("ingested_at").alias("_loaded")).filter(F.col("_date").isNotNull())
    rows = rows.withColumn("delay", F.datediff("_loaded", "_date").cast("long"))
    return (
        rows.groupBy("store_id", year_month("_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("delay") > 1).alias("late_transactions"),
            F.max("delay").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_transactions") / F.col("transactions"))
    )


# --- jobs over a data folder ------------------------------------------------------------------


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_sales(read_cafe_transactions(spark, data_dir))


def latest_transaction_versions_job(spark, data_dir):
    return latest_transaction_versions(read_cafe_transactions(spark, data_dir))


def store_monthly_revenue_job(spark, data_dir):
    return store_monthly_revenue(_keyed(spark, data_dir))


def item_mix_by_store_job(spark, data_dir):
    return item_mix_by_store(_keyed(spark, data_dir))


def daily_sales_job(spark, data_dir):
    return daily_sales(_keyed(spark, data_dir))


def weekday_sales_job(spark, data_dir):
    return weekday_sales(_keyed(spark, data_dir))


def rolling_three_month_sales_job(spark, data_dir):
    return rolling_three_month_sales(_keyed(spark, data_dir))


def year_over_year_monthly_job(spark, data_dir):
    return year_over_year_monthly(_keyed(spark, data_dir))


def top_stores_by_revenue_job(spark, data_dir):
    return top_stores_by_revenue(_keyed(spark, data_dir))


def payment_mix_by_month_job(spark, data_dir):
    return payment_mix_by_month(_keyed(spark, data_dir))


def store_ticket_quantiles_job(spark, data_dir):
    return store_ticket_quantiles(_keyed(spark, data_dir))


def distinct_transactions_approx_job(spark, data_dir):
    return distinct_transactions_approx(read_cafe_transactions(spark, data_dir))


def late_arrival_report_job(spark, data_dir):
    return late_arrival_report(read_cafe_transactions(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

LATEST_VERSIONS_CTE_SQL = """
latest_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY transaction_id) AS versions,
            row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                item DESC NULLS LAST, quantity DESC NULLS LAST, price_per_unit DESC NULLS LAST, total_spent DESC NULLS LAST,
                payment_method DESC NULLS LAST, location DESC NULLS LAST, transaction_date DESC NULLS LAST,
                store_id DESC NULLS LAST) AS rn
        FROM cafe_transactions
    ) WHERE rn = 1
)
"""

LATEST_TRANSACTION_VERSIONS_SQL = "WITH " + LATEST_VERSIONS_CTE_SQL + """
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
    store_id, source_file, ingested_at, versions
FROM latest_raw
"""

KEYED_SALES_CTE_SQL = LATEST_VERSIONS_CTE_SQL + "," + cleaned_sales_cte("latest_raw") + """,
keyed_sales AS (
    SELECT transaction_id, store_id, new_item AS item, item_price, new_quantity AS quantity, new_total_spent AS total_spent,
        new_payment_method AS payment_method, new_location AS location,
        CASE WHEN regexp_full_match(new_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(try_strptime(new_transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
        ingested_at
    FROM cleaned_sales
)
"""

UPSERTED_SALES_SQL = "WITH " + KEYED_SALES_CTE_SQL + "SELECT * FROM keyed_sales"

STORE_MONTHLY_REVENUE_SQL = "WITH " + KEYED_SALES_CTE_SQL + """
SELECT store_id, strftime(transaction_date, '%Y-%m') AS month, COUNT(*) AS transactions, SUM(quantity) AS units,
    SUM(total_spent) AS revenue, SUM(total_spent) / COUNT(*) AS avg_ticket
FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

ITEM_MIX_BY_STORE_SQL = "WITH " + KEYED_SALES_CTE_SQL + """,
items AS (
    SELECT store_id, MIN(item) AS item, SUM(quantity) AS units, SUM(total_spent) AS revenue
    FROM keyed_sales GROUP BY store_id, lower(rtrim(item, ' '))
)
SELECT store_id, item, units, revenue, revenue / NULLIF(SUM(revenue) OVER (PARTITION BY store_id), 0) AS store_share FROM items
"""

DAILY_SALES_SQL = "WITH " + KEYED_SALES_CTE_SQL + """
SELECT transaction_date, COUNT(*) AS transactions, COUNT(DISTINCT store_id) AS stores, SUM(total_spent) AS revenue
FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1
"""

WEEKDAY_SALES_SQL = "WITH " + KEYED_SALES_CTE_SQL + """
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, COUNT(DISTINCT transaction_date) AS days, COUNT(*) AS transactions,
    SUM(total_spent) AS revenue, SUM(total_spent) / COUNT(DISTINCT transaction_date) AS avg_daily_revenue
FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1
"""

_MONTHLY_CTE = """,
monthly AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, SUM(total_spent) AS revenue,
        year(transaction_date) * 12 + month(transaction_date) - 1 AS idx
    FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 3
)
"""

ROLLING_THREE_MONTH_SALES_SQL = "WITH " + KEYED_SALES_CTE_SQL + _MONTHLY_CTE + """
SELECT a.month, a.revenue, SUM(b.revenue) AS rolling_revenue, CAST(COUNT(*) AS INTEGER) AS months_in_window
FROM monthly a JOIN monthly b ON b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.month, a.revenue
"""

YEAR_OVER_YEAR_MONTHLY_SQL = "WITH " + KEYED_SALES_CTE_SQL + _MONTHLY_CTE + """
SELECT a.month, a.revenue, b.revenue AS prior_revenue, (a.revenue - b.revenue) / NULLIF(b.revenue, 0) AS yoy_change
FROM monthly a LEFT JOIN monthly b ON b.idx = a.idx - 12
"""

TOP_STORES_BY_REVENUE_SQL = "WITH " + KEYED_SALES_CTE_SQL + """
SELECT year, CAST(rank AS INTEGER) AS rank, store_id, revenue FROM (
    SELECT year, store_id, revenue, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, store_id) AS rank
    FROM (
        SELECT CAST(year(transaction_date) AS INTEGER) AS year, store_id, SUM(total_spent) AS revenue
        FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
    )
) WHERE rank <= 10
"""

PAYMENT_MIX_BY_MONTH_SQL = "WITH " + KEYED_SALES_CTE_SQL + """,
groups AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, MIN(payment_method) AS payment_method, COUNT(*) AS transactions
    FROM keyed_sales WHERE transaction_date IS NOT NULL GROUP BY 1, lower(rtrim(payment_method, ' '))
)
SELECT month, payment_method, transactions, transactions / SUM(transactions) OVER (PARTITION BY month) AS share FROM groups
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + LATEST_VERSIONS_CTE_SQL + """,
rows AS (
    SELECT store_id, d, date_diff('day', d, CAST(ingested_at AS DATE)) AS delay FROM (
        SELECT store_id, ingested_at,
            CASE WHEN lower(rtrim(transaction_date, ' ')) IN ('error', 'unknown') THEN NULL
                 WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d
        FROM latest_raw
    ) WHERE d IS NOT NULL
)
SELECT store_id, strftime(d, '%Y-%m') AS month, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE delay > 1) AS late_transactions,
    MAX(delay) AS max_delay_days, COUNT(*) FILTER (WHERE delay > 1) / COUNT(*) AS late_share
FROM rows GROUP BY 1, 2
"""


# --- price drift ------------------------------------------------------------------------------

# Recorded unit prices further than this from the menu price count as stale.
PRICE_TOLERANCE = 0.005


def store_item_price_drift(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Per store and sales month: how often recorded unit prices of menu items miss the menu price.

    Reads the latest version of each transaction; rows need a menu item, a readable recorded price
    and a valid sales date. `stale_rows` counts prices off the menu price by more than half a cent,
    `avg_drift` is the mean of recorded minus menu price.
    """
    from scrubframe.operators.cleaning import menu_price, parse_sales_fields

    latest = latest_versions(raw.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, None)
    parsed = parse_sales_fields(latest, cfg).select(
        "store_id",
        read_iso_date("_date").alias("sales_date"),
        menu_price(F.col("_item"), cfg).alias("menu_price"),
        F.col("_price").alias("recorded_price"),
    ).filter(F.col("menu_price").isNotNull() & F.col("recorded_price").isNotNull() & F.col("sales_date").isNotNull())
    drift = F.col("recorded_price") - F.col("menu_price")
    return (
        parsed.groupBy("store_id", year_month("sales_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("priced_rows"),
            F.count_if(F.abs(drift) > F.lit(PRICE_TOLERANCE)).alias("stale_rows"),
            F.avg(drift).alias("avg_drift"),
        )
        .withColumn("stale_share", F.col("stale_rows") / F.col("priced_rows"))
    )


def store_item_price_drift_job(spark, data_dir):
    return store_item_price_drift(read_cafe_transactions(spark, data_dir))


STORE_ITEM_PRICE_DRIFT_SQL = "WITH " + KEYED_SALES_CTE_SQL + """,
priced AS (
    SELECT store_id, d, _price - menu AS drift FROM (
        SELECT store_id, _price,
            CASE lower(rtrim(_item, ' '))
                WHEN 'cookie' THEN 1.0::DOUBLE WHEN 'tea' THEN 1.5::DOUBLE WHEN 'coffee' THEN 2.0::DOUBLE
                WHEN 'cake' THEN 3.0::DOUBLE WHEN 'juice' THEN 3.0::DOUBLE WHEN 'smoothie' THEN 4.0::DOUBLE
                WHEN 'sandwich' THEN 4.0::DOUBLE WHEN 'salad' THEN 5.0::DOUBLE END AS menu,
            CASE WHEN regexp_full_match(_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(try_strptime(_date, '%Y-%m-%d') AS DATE) END AS d
        FROM priced_sales
    ) WHERE menu IS NOT NULL AND _price IS NOT NULL AND d IS NOT NULL
)
SELECT store_id, strftime(d, '%Y-%m') AS month, COUNT(*) AS priced_rows,
    COUNT(*) FILTER (WHERE abs(drift) > 0.005) AS stale_rows, AVG(drift) AS avg_drift,
    COUNT(*) FILTER (WHERE abs(drift) > 0.005) / COUNT(*) AS stale_share
FROM priced GROUP BY 1, 2
"""
