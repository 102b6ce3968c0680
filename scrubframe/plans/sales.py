"""Café sales: cleaning, the conformed sales table and the four sales reports.

The cleaning job turns raw point-of-sale rows (all text, with placeholder tokens and junk numbers)
into one cleaned row per input row, numbered by date. `conform_sales` gives those rows the report
schema, and the reports answer: how revenue moves per month, which items bring it in, and how
transactions split by location and payment method.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import INCOMPLETE_MONTHS, SalesConfig
from scrubframe.functions import null_if_token, percent_text, read_iso_date
from scrubframe.operators.cleaning import CLEANED_SALES_COLUMNS, impute_sales
from scrubframe.operators.metrics import (
    deviation_from_mean,
    exclude_periods,
    monthly_totals,
    percent_of_total,
    period_change,
    totals_by,
)
from scrubframe.operators.sequence import sequence_rows
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_cafe_transactions
from scrubframe.sources.tables import move_path, path_exists

# Order of the cleaned rows: by date text, then the columns that identify a delivered row.
SALES_ORDER = ("new_transaction_date", "transaction_id", "ingested_at", "source_file")

CONFORMED_COLUMNS = (
    "id",
    "item",
    "item_price",
    "quantity",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)


def clean_sales(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Cleaned and imputed café rows, numbered 1..n by date (`order_id`)."""
    order = [SALES_ORDER[0]] + [c for c in SALES_ORDER[1:] if c in raw.columns]
    cleaned = impute_sales(raw, cfg).select(*order[1:], *CLEANED_SALES_COLUMNS)
    numbered = sequence_rows(cleaned, order)
    return numbered.select("order_id", *CLEANED_SALES_COLUMNS)


def conform_sales(cleaned: DataFrame) -> DataFrame:
    """Rename cleaned rows to the report schema and read the date strictly as yyyy-MM-dd.

    Works with or without `order_id`; without it the `id` column is left out.
    """
    renames = {
        "order_id": "id",
        "new_item": "item",
        "new_quantity": "quantity",
        "new_total_spent": "total_spent",
        "new_payment_method": "payment_method",
        "new_location": "location",
    }
    out = cleaned.withColumnsRenamed({k: v for k, v in renames.items() if k in cleaned.columns})
    out = out.withColumn("transaction_date", read_iso_date("new_transaction_date")).drop("new_transaction_date")
    return out.select(*[c for c in CONFORMED_COLUMNS if c in out.columns], *[c for c in out.columns if c not in CONFORMED_COLUMNS])


def report_monthly_sales(sales: DataFrame, exclude: tuple = INCOMPLETE_MONTHS) -> DataFrame:
    """Revenue per month, its deviation from the mean month and its change from the month before."""
    monthly = monthly_totals(exclude_periods(sales, "transaction_date", exclude), "transaction_date", "total_spent", "total_monthly_sales")
    return monthly.select(
        "month",
        "total_monthly_sales",
        percent_text(deviation_from_mean("total_monthly_sales")).alias("avg_difference"),
        percent_text(period_change("total_monthly_sales", "month")).alias("monthly_change"),
    )


def report_item_contribution(sales: DataFrame) -> DataFrame:
    """Quantity and revenue per item with the item's share of revenue, highest revenue first."""
    items = totals_by(sales, "item", {"item_quantity": "quantity", "item_total_sales": "total_spent"})
    return items.select(
        "item",
        "item_quantity",
        "item_total_sales",
        percent_of_total("item_total_sales").alias("percentage_of_total"),
    ).orderBy(F.desc("item_total_sales"), F.asc_nulls_last("item"))


def _count_mix(sales: DataFrame, key: str, count_name: str) -> DataFrame:
    counts = totals_by(sales, key, {}, {count_name: F.lit(1)})
    return counts.select(key, count_name, percent_of_total(count_name).alias("percent_of_total"))


def report_location_mix(sales: DataFrame) -> DataFrame:
    """Transactions per location and the location's share of all transactions."""
    return _count_mix(sales, "location", "total_location")


def report_payment_mix(sales: DataFrame) -> DataFrame:
    """Transactions per payment method and the method's share of all transactions."""
    return _count_mix(sales, "payment_method", "total_method")


def report_input(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Conformed sales rows for the reports, without the order number they do not use."""
    return conform_sales(impute_sales(raw, cfg).select(*CLEANED_SALES_COLUMNS))


def sequence_sales_rows(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Gap-free order number by sales date, with the columns that identify each raw row."""
    dated = raw.select(
        "transaction_id",
        "ingested_at",
        "source_file",
        F.coalesce(null_if_token("transaction_date", cfg.sentinels), F.lit(cfg.missing_date)).alias("sales_date"),
    )
    numbered = sequence_rows(dated, ["sales_date", "transaction_id", "ingested_at", "source_file"])
    return numbered.select("order_id", "transaction_id", "ingested_at", "sales_date")


# --- jobs over a data folder ------------------------------------------------------------------


def clean_sales_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean every raw café row into a new cleaned sales table and return that table."""
    raw = read_cafe_transactions(spark, data_dir)
    path = output or work_dir(spark, "cleaned_sales")
    create_table(clean_sales(raw), path)
    return spark.read.parquet(path)


def conform_sales_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean raw café rows and store them under the report schema."""
    raw = read_cafe_transactions(spark, data_dir)
    path = output or work_dir(spark, "sales")
    create_table(conform_sales(clean_sales(raw)), path)
    return spark.read.parquet(path)


def sequence_sales_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_sales_rows(read_cafe_transactions(spark, data_dir))


def report_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_monthly_sales(report_input(read_cafe_transactions(spark, data_dir)))


def report_item_contribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_item_contribution(report_input(read_cafe_transactions(spark, data_dir)))


def report_location_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_location_mix(report_input(read_cafe_transactions(spark, data_dir)))


def report_payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_payment_mix(report_input(read_cafe_transactions(spark, data_dir)))


REPORT_OUTPUTS = ("sales", "monthly_report", "location_report", "payment_report", "item_report")


def run_cafe_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Clean raw café rows once, store them, and build all four reports from the stored table.

    Writes `sales`, `monthly_report`, `location_report`, `payment_report` and `item_report` under
    `output_dir` and returns the item report in report order. Everything is written to a staging
    folder beside `output_dir`, which becomes `output_dir` by one rename after all outputs
    succeeded. Existing outputs make the run fail unless `replace` is set; the old folder is then
    kept as `<output_dir>-replaced-<run>`, and put back if the new one can't take its place.
    """
    out = (output_dir or work_dir(spark, "cafe_reports")).rstrip("/")
    existing = [name for name in REPORT_OUTPUTS if path_exists(spark, f"{out}/{name}")]
    if existing and not replace:
        raise FileExistsError(f"outputs already exist under {out}: {', '.join(existing)}")
    run = uuid.uuid4().hex[:12]
    staging = f"{out}-staging-{run}"
    raw = read_cafe_transactions(spark, data_dir)
    create_table(conform_sales(clean_sales(raw)), f"{staging}/sales")
    sales = spark.read.parquet(f"{staging}/sales")
    create_table(report_monthly_sales(sales), f"{staging}/monthly_report")
    create_table(report_location_mix(sales), f"{staging}/location_report")
    create_table(report_payment_mix(sales), f"{staging}/payment_report")
    create_table(report_item_contribution(sales), f"{staging}/item_report")
    replaced = f"{out}-replaced-{run}" if path_exists(spark, out) else None
    if replaced:
        move_path(spark, out, replaced)
    try:
        move_path(spark, staging, out)
    except Exception:
        if replaced:
            move_path(spark, replaced, out)
        raise
    return spark.read.parquet(f"{out}/item_report").orderBy(F.desc("item_total_sales"), F.asc_nulls_last("item"))


# --- reference SQL (DuckDB) over the raw `cafe_transactions` view -------------------------------
# These state the same results independently of the Spark code and are used by the tests.

CLEANED_SALES_CTE_SQL = r"""
parsed_sales AS (
    SELECT
        transaction_id, store_id, source_file, ingested_at,
        CASE WHEN lower(rtrim(item, ' ')) IN ('error', 'unknown') THEN NULL ELSE item END AS _item,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(quantity, ' ') AS DOUBLE)) THEN TRY_CAST(trim(quantity, ' ') AS DOUBLE) END AS _quantity,
        CASE WHEN regexp_full_match(trim(price_per_unit, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(price_per_unit, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price_per_unit, ' ') AS DOUBLE) END AS _price,
        CASE WHEN regexp_full_match(trim(total_spent, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(total_spent, ' ') AS DOUBLE)) THEN TRY_CAST(trim(total_spent, ' ') AS DOUBLE) END AS _total,
        CASE WHEN lower(rtrim(payment_method, ' ')) IN ('error', 'unknown') THEN NULL ELSE payment_method END AS _payment,
        CASE WHEN lower(rtrim(location, ' ')) IN ('error', 'unknown') THEN NULL ELSE location END AS _location,
        CASE WHEN lower(rtrim(transaction_date, ' ')) IN ('error', 'unknown') THEN NULL ELSE transaction_date END AS _date
    FROM cafe_transactions
),
priced_sales AS (
    SELECT *,
        COALESCE(
            CASE lower(rtrim(_item, ' '))
                WHEN 'cookie' THEN 1.0::DOUBLE WHEN 'tea' THEN 1.5::DOUBLE WHEN 'coffee' THEN 2.0::DOUBLE
                WHEN 'cake' THEN 3.0::DOUBLE WHEN 'juice' THEN 3.0::DOUBLE WHEN 'smoothie' THEN 4.0::DOUBLE
                WHEN 'sandwich' THEN 4.0::DOUBLE WHEN 'salad' THEN 5.0::DOUBLE END,
            _total / NULLIF(_quantity, 0),
            _price,
            2.9::DOUBLE) AS item_price
    FROM parsed_sales
),
cleaned_sales AS (
    SELECT transaction_id, store_id, source_file, ingested_at, _item, _quantity, _price, _total,
        COALESCE(_item, CASE item_price
            WHEN 1.0::DOUBLE THEN 'Cookie' WHEN 1.5::DOUBLE THEN 'Tea' WHEN 2.0::DOUBLE THEN 'Coffee'
            WHEN 2.9::DOUBLE THEN 'AVGpro' WHEN 3.0::DOUBLE THEN 'JuORCa' WHEN 4.0::DOUBLE THEN 'SmORSa'
            WHEN 5.0::DOUBLE THEN 'Salad' END) AS new_item,
        item_price,
        COALESCE(_quantity, _total / NULLIF(item_price, 0), 1.0::DOUBLE) AS new_quantity,
        COALESCE(_total, item_price * COALESCE(_quantity, 1.0::DOUBLE)) AS new_total_spent,
        COALESCE(_payment, 'N/A') AS new_payment_method,
        COALESCE(_location, 'N/A') AS new_location,
        COALESCE(_date, '2025-01-01') AS new_transaction_date
    FROM priced_sales
),
report_sales AS (
    SELECT new_item AS item, item_price, new_quantity AS quantity, new_total_spent AS total_spent,
        new_payment_method AS payment_method, new_location AS location,
        CASE WHEN regexp_full_match(new_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(try_strptime(new_transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date
    FROM cleaned_sales
)
"""

# Percent text: half away from zero to one decimal, no trailing .0, no minus on zero, then ' %'.
_PERCENT_SQL = "COALESCE(regexp_replace(CAST(CAST(sign({x}) * floor(abs({x}) * 10 + 0.5) / 10 AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', ''), '') || ' %'"

CLEAN_SALES_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """
SELECT row_number() OVER (ORDER BY new_transaction_date, transaction_id, ingested_at, source_file) AS order_id,
    new_item, item_price, new_quantity, new_total_spent, new_payment_method, new_location, new_transaction_date
FROM cleaned_sales
"""
)

CONFORMED_SALES_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """
SELECT row_number() OVER (ORDER BY new_transaction_date, transaction_id, ingested_at, source_file) AS id,
    new_item AS item, item_price, new_quantity AS quantity, new_total_spent AS total_spent,
    new_payment_method AS payment_method, new_location AS location,
    CASE WHEN regexp_full_match(new_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(try_strptime(new_transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date
FROM cleaned_sales
"""
)

MONTHLY_SALES_REPORT_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """,
monthly AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, SUM(total_spent) AS total_monthly_sales
    FROM report_sales
    WHERE transaction_date IS NOT NULL AND strftime(transaction_date, '%Y-%m') <> '2025-01'
    GROUP BY 1
),
measured AS (
    SELECT month, total_monthly_sales,
        (total_monthly_sales - AVG(total_monthly_sales) OVER ()) / NULLIF(AVG(total_monthly_sales) OVER (), 0) * 100 AS dev,
        (total_monthly_sales - LAG(total_monthly_sales) OVER (ORDER BY month))
            / NULLIF(LAG(total_monthly_sales) OVER (ORDER BY month), 0) * 100 AS chg
    FROM monthly
)
SELECT month, total_monthly_sales, """
    + _PERCENT_SQL.format(x="dev")
    + " AS avg_difference, "
    + _PERCENT_SQL.format(x="chg")
    + """ AS monthly_change
FROM measured
"""
)

ITEM_CONTRIBUTION_REPORT_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """,
items AS (
    SELECT MIN(item) AS item, SUM(quantity) AS item_quantity, SUM(total_spent) AS item_total_sales
    FROM report_sales GROUP BY lower(rtrim(item, ' '))
)
SELECT item, item_quantity, item_total_sales, """
    + _PERCENT_SQL.format(x="(item_total_sales / NULLIF(SUM(item_total_sales) OVER (), 0) * 100)")
    + """ AS percentage_of_total
FROM items
ORDER BY item_total_sales DESC, item ASC NULLS LAST
"""
)

LOCATION_MIX_REPORT_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """,
groups AS (SELECT MIN(location) AS location, COUNT(*) AS total_location FROM report_sales GROUP BY lower(rtrim(location, ' ')))
SELECT location, total_location, """
    + _PERCENT_SQL.format(x="(total_location / SUM(total_location) OVER () * 100)")
    + """ AS percent_of_total
FROM groups
"""
)

PAYMENT_MIX_REPORT_SQL = (
    "WITH " + CLEANED_SALES_CTE_SQL + """,
groups AS (SELECT MIN(payment_method) AS payment_method, COUNT(*) AS total_method FROM report_sales GROUP BY lower(rtrim(payment_method, ' ')))
SELECT payment_method, total_method, """
    + _PERCENT_SQL.format(x="(total_method / SUM(total_method) OVER () * 100)")
    + """ AS percent_of_total
FROM groups
"""
)

SEQUENCED_SALES_ROWS_SQL = """
WITH dated AS (
    SELECT transaction_id, ingested_at, source_file,
        COALESCE(CASE WHEN lower(rtrim(transaction_date, ' ')) IN ('error', 'unknown') THEN NULL ELSE transaction_date END,
                 '2025-01-01') AS sales_date
    FROM cafe_transactions
)
SELECT row_number() OVER (ORDER BY sales_date, transaction_id, ingested_at, source_file) AS order_id,
    transaction_id, ingested_at, sales_date
FROM dated
"""


def cleaned_sales_cte(source: str) -> str:
    """The cleaning CTEs over another relation with the raw café columns."""
    return CLEANED_SALES_CTE_SQL.replace("FROM cafe_transactions", f"FROM {source}")
