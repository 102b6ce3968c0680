"""Controlled names for café categories, and the menu prices that recorded sales show.

Registers and exports spell the same item, payment method or location in many ways. Spellings are counted
first, so only one row per spelling is compared in Python, whatever the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import MENU, SALES_SENTINELS, SalesConfig
from scrubframe.functions import null_if_token, read_double
from scrubframe.functions.spelling import spelling_key, spelling_key_column
from scrubframe.operators.cleaning import lookup_value
from scrubframe.plans.sales_analytics import LATEST_VERSIONS_CTE_SQL, latest_transaction_versions
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_cafe_transactions

CONTROLLED_NAMES = {
    "item": tuple(name for name, _ in MENU),
    "payment_method": ("Cash", "Credit Card", "Digital Wallet"),
    "location": ("In-store", "Takeaway"),
}


def is_missing(key: str | Column) -> Column:
    """Whether the spelling key of a value stands for no value."""
    return F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit("")).isin("", *map(spelling_key, SALES_SENTINELS))


def sales_category_spellings(raw: DataFrame) -> DataFrame:
    """One row per column and raw spelling: its status, its controlled name and how many rows have it."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CONTROLLED_NAMES)))
    spellings = raw.select(values.alias("v")).groupBy("v.column_name", "v.raw_value").agg(F.count("*").alias("rows"))
    keyed = spellings.withColumn("key", spelling_key_column("raw_value"))
    name = F.coalesce(*(F.when(F.col("column_name") == c, lookup_value(F.col("key"), [(spelling_key(n), n) for n in names])) for c, names in CONTROLLED_NAMES.items()))
    status = F.when(is_missing("key"), "missing").when(name.isNotNull(), "mapped").otherwise("unmapped")
    return keyed.select("column_name", "raw_value", status.alias("status"), name.alias("standard_value"), "rows")


def with_standard_names(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Raw rows with every mapped spelling replaced by its controlled name; all other values stay."""
    out = raw
    for column in CONTROLLED_NAMES:
        changed = spellings.filter((F.col("column_name") == column) & (F.col("standard_value") != F.col("raw_value")))
        out = out.join(changed.select(F.col("raw_value").alias(column), F.col("standard_value").alias("_name")), column, "left")
        out = out.withColumn(column, F.coalesce("_name", column)).drop("_name")
    return out.select(*raw.columns)


def standardize_sales_categories(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the spelling table (`spellings`) and all café rows under controlled names (`sales`); returns the former."""
    out = (output_dir or work_dir(spark, "standard_categories")).rstrip("/")
    raw = read_cafe_transactions(spark, data_dir)
    create_table(sales_category_spellings(raw), f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")
    create_table(with_standard_names(raw, spellings), f"{out}/sales")
    return spellings


def derive_menu_prices(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Per item the price most of its sales were made at, beside the one on the menu.

    Sales are counted per spelling and price first; both most frequent values are picked from these counts.
    """
    price = read_double(null_if_token("price_per_unit", cfg.sentinels)).alias("price")
    counted = latest_transaction_versions(raw).select("item", price).filter("price > 0").groupBy("item", "price").agg(F.count("*").alias("n"))
    counted = counted.withColumn("key", spelling_key_column("item")).filter(~is_missing("key"))
    spelled = counted.groupBy("key", "item").agg(F.sum("n").alias("n"))
    # The smallest of the most frequent: greatest count first, then smallest value.
    most = lambda value: F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value")))
    names = spelled.groupBy("key").agg(most("item").alias("name"), F.sum("n").alias("sales"))
    prices = counted.groupBy("key", "price").agg(F.sum("n").alias("n")).groupBy("key").agg(most("price").alias("price"))
    return names.join(prices, "key").select(
        F.col("name.value").alias("item"),
        "sales",
        F.col("price.value").alias("menu_price"),
        (-F.col("price.n") / F.col("sales")).alias("price_share"),
        lookup_value(F.col("key"), [(spelling_key(name), listed) for name, listed in cfg.menu]).alias("listed_price"),
    )


def derive_menu_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_menu_prices(read_cafe_transactions(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_KEY_SQL = r"lower(strip_accents(regexp_replace({}, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')))"

CATEGORY_SPELLINGS_SQL = f"""
WITH names(column_name, name) AS (VALUES {", ".join(f"('{c}', '{n}')" for c, names in CONTROLLED_NAMES.items() for n in names)}),
spellings AS (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows FROM cafe_transactions GROUP BY {c}" for c in CONTROLLED_NAMES)}
)
SELECT s.column_name, raw_value,
    CASE WHEN COALESCE({_KEY_SQL.format("raw_value")}, '') IN ('', 'error', 'unknown') THEN 'missing' WHEN name IS NULL THEN 'unmapped' ELSE 'mapped' END AS status,
    name AS standard_value, rows
FROM spellings s LEFT JOIN names n ON n.column_name = s.column_name AND lower(name) = {_KEY_SQL.format("raw_value")}
"""

MENU_PRICES_SQL = "WITH " + LATEST_VERSIONS_CTE_SQL + f""",
menu(name, listed) AS (VALUES {", ".join(f"('{n.lower()}', {p}::DOUBLE)" for n, p in MENU)}),
priced AS (
    SELECT {_KEY_SQL.format("item")} AS key, item, TRY_CAST(trim(price_per_unit, ' ') AS DOUBLE) AS price FROM latest_raw
    WHERE regexp_full_match(trim(price_per_unit, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
),
sold AS (SELECT * FROM priced WHERE price > 0 AND isfinite(price) AND key NOT IN ('', 'error', 'unknown')),
names AS (SELECT key, item FROM sold GROUP BY key, item QUALIFY row_number() OVER (PARTITION BY key ORDER BY COUNT(*) DESC, item) = 1),
prices AS (SELECT key, price, COUNT(*) AS n FROM sold GROUP BY key, price QUALIFY row_number() OVER (PARTITION BY key ORDER BY COUNT(*) DESC, price) = 1),
sales AS (SELECT key, COUNT(*) AS sales FROM sold GROUP BY key)
SELECT item, sales, price AS menu_price, n / sales AS price_share, listed AS listed_price
FROM sales JOIN names USING (key) JOIN prices USING (key) LEFT JOIN menu ON name = key
"""
