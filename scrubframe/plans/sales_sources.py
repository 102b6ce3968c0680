"""One sales table from two sources: point-of-sale deliveries and the stores' CSV exports.

Both sources describe the same transactions, and both repeat themselves: deliveries are loaded twice and
re-sent, exports overlap. Point-of-sale rows count more, so an export row only stands for a transaction
that was never delivered. Every transaction is decided by its own rows alone: loading a file again, or in
another order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions import regex_group
from scrubframe.operators.versions import latest_versions
from scrubframe.plans.exports import TRANSACTION_FIELDS
from scrubframe.plans.sales import cleaned_sales_cte
from scrubframe.plans.sales_analytics import LATEST_VERSIONS_CTE_SQL, RAW_COLUMNS, VERSION_ORDER, clean_keyed_rows
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_cafe_csv_lines, read_cafe_transactions
from scrubframe.sources.csv_files import store_csv_lines

# Folder and number of the store that dropped an export file.
STORE_FOLDER = r"^drop/store_([0-9]+)/"

UNIFIED_COLUMNS = (
    "transaction_id",
    "source",
    "store_id",
    "item",
    "item_price",
    "quantity",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)


def is_blank(text: str | Column) -> Column:
    """NULL, empty, or nothing but white space."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"^(?U:\s)*\z")


def unify_sales(deliveries: DataFrame, exported: DataFrame) -> DataFrame:
    """Latest raw row of each transaction id from either source, with `source` pos or csv.

    `deliveries` are raw café rows, `exported` parsed export rows with their file name and line number.
    Of several export rows the one from the greatest file name, then line number, is taken.
    """
    pos = latest_versions(deliveries.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, None)
    csv = latest_versions(exported.select("file_name", "line_number", *TRANSACTION_FIELDS), "transaction_id", ("file_name", "line_number"), None)
    csv = csv.withColumn("store_id", regex_group("file_name", STORE_FOLDER).try_cast("long"))
    both = pos.withColumn("source", F.lit("pos")).unionByName(csv.drop("file_name", "line_number").withColumn("source", F.lit("csv")), allowMissingColumns=True)
    # 'pos' sorts after 'csv', so the greatest row is the delivered one.
    return latest_versions(both, "transaction_id", ("source",), None)


def unify_sales_sources(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the unified, cleaned sales table and set unusable export lines aside.

    Writes the parsed export lines to `<output_dir>/exported`, with those of a wrong field count in its
    `well_formed=false`, rows without an id to `<output_dir>/without_id`, and the result, which is
    returned, to `<output_dir>/sales`.
    """
    out = (output_dir or work_dir(spark, "unified_sales")).rstrip("/")
    exported, _ = store_csv_lines(read_cafe_csv_lines(spark, data_dir), TRANSACTION_FIELDS, f"{out}/exported")
    create_table(exported.filter(is_blank("transaction_id")), f"{out}/without_id")
    latest = unify_sales(read_cafe_transactions(spark, data_dir), exported.filter(~is_blank("transaction_id")))
    cleaned = clean_keyed_rows(latest, keep=("source",))
    create_table(cleaned.select(*UNIFIED_COLUMNS), f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


# --- reference SQL (DuckDB) --------------------------------------------------------------------

# Expects the parsed export rows as `exported`.
UNIFIED_SALES_SQL = "WITH " + LATEST_VERSIONS_CTE_SQL + r""",
latest_exported AS (
    SELECT * FROM exported WHERE regexp_matches(transaction_id, '\S')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_number DESC) = 1
),
both_sources AS (
    SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date, store_id, 'pos' AS source_file, ingested_at
    FROM latest_raw
    UNION ALL
    SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
        TRY_CAST(regexp_extract(file_name, '^drop/store_([0-9]+)/', 1) AS BIGINT), 'csv', NULL
    FROM latest_exported WHERE transaction_id NOT IN (SELECT transaction_id FROM latest_raw)
),""" + cleaned_sales_cte("both_sources") + """
SELECT transaction_id, source_file AS source, store_id, new_item AS item, item_price, new_quantity AS quantity, new_total_spent AS total_spent,
    new_payment_method AS payment_method, new_location AS location,
    CASE WHEN regexp_full_match(new_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(try_strptime(new_transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date
FROM cleaned_sales
"""
