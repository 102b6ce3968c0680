"""How far imputed café values can be trusted, and likely sales days for transactions that state none.

`backtest_imputation` hides known values, cleans the rows again and compares. Every row is tried with each set
of hidden fields within its task; only the sums per set are shuffled.

`restore_sales_dates` first reads days written in other forms. Otherwise it takes the day that an earlier
delivery of the transaction stated, or counts back from the first load by the delay usual for the store.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions import fold, read_iso_date, utc_date
from scrubframe.operators.cleaning import CLEANED_SALES_COLUMNS, impute_sales, menu_price, price_label
from scrubframe.operators.versions import latest_versions
from scrubframe.plans.sales import cleaned_sales_cte, conform_sales, report_monthly_sales
from scrubframe.plans.sales_analytics import LATEST_VERSIONS_CTE_SQL, RAW_COLUMNS, VERSION_ORDER
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_cafe_transactions

# Raw fields that can be hidden, and the cleaned columns that restore them.
RESTORED_BY = {"item": "new_item", "quantity": "new_quantity", "price_per_unit": "item_price", "total_spent": "new_total_spent"}
HIDDEN_SETS = tuple("+".join(s) for n in range(1, len(RESTORED_BY) + 1) for s in combinations(RESTORED_BY, n))
SAME_NUMBER = 0.0001

# A store's own delay counts if this many dated transactions show it and at least half of them agree.
STORE_EVIDENCE = 20
# Days from sale to load where no transaction has a date to learn from.
DEFAULT_DELAY = 1


def latest_sales(raw: DataFrame) -> DataFrame:
    return latest_versions(raw.select(*RAW_COLUMNS), "transaction_id", VERSION_ORDER, None)


def backtest_imputation(raw: DataFrame) -> DataFrame:
    """Per set of hidden fields and field in it: how many known values cleaning restores, and the mean error."""
    known = impute_sales(latest_sales(raw), keep_parsed=True).filter(
        menu_price(F.col("_item")).isNotNull() & F.col("_quantity").isNotNull() & F.col("_price").isNotNull() & F.col("_total").isNotNull()
    )
    tried = known.select(
        *RAW_COLUMNS, F.struct(*RESTORED_BY.values()).alias("before"), F.explode(F.array(*map(F.lit, HIDDEN_SETS))).alias("hidden")
    )
    is_hidden = {field: F.array_contains(F.split("hidden", r"\+"), field) for field in RESTORED_BY}
    again = impute_sales(tried.withColumns({field: F.when(~is_hidden[field], F.col(field)) for field in RESTORED_BY}))

    true_item = F.col("before.new_item")
    shared_label = menu_price(F.col("new_item")).isNull() & (F.col("new_item") == price_label(menu_price(true_item)))
    compared = []
    for field, column in RESTORED_BY.items():
        if field == "item":
            same, narrowed, error = fold(column) == fold(true_item), shared_label, F.lit(None).cast("double")
        else:
            error = F.abs(F.col(column) - F.col(f"before.{column}"))
            same, narrowed = error < SAME_NUMBER, F.lit(False)
        sums = F.struct(F.count("*").alias("rows"), F.count_if(same).alias("restored"), F.count_if(narrowed).alias("narrowed"), F.avg(error).alias("mean_abs_error"))
        compared.append(sums.alias(field))
    sums = again.groupBy("hidden").agg(*compared)
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("sums")) for f in RESTORED_BY]))
    return sums.select("hidden", fields.alias("f")).filter(F.array_contains(F.split("hidden", r"\+"), F.col("f.field"))).select("hidden", "f.field", "f.sums.*")


def read_written_day(text: str | Column) -> Column:
    """A day written yyyy-MM-dd, yyyy/MM/dd or dd.MM.yyyy, spaces at both ends ignored; NULL if there is no such day."""
    iso = F.regexp_replace(F.trim(text), r"^(\d{4})/(\d{2})/(\d{2})$", "$1-$2-$3")
    return read_iso_date(F.regexp_replace(iso, r"^(\d{2})\.(\d{2})\.(\d{4})$", "$3-$2-$1"))


def usual_delays(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent number of days from sale to load per key (the shortest of equals), and the counts behind it."""
    delays = counts.groupBy(*keys, "delay").agg(F.sum("n").alias("n"))
    usual = F.max(F.struct("n", (-F.col("delay")).alias("earlier"))).alias("usual")
    return delays.groupBy(*keys).agg(usual, F.sum("n").alias("all")).select(*keys, (-F.col("usual.earlier")).alias("delay"), F.col("usual.n").alias("agree"), "all")


def date_sales(raw: DataFrame) -> DataFrame:
    """The latest version of every transaction with its `sales_date` and `basis`: stated, text or estimate.

    An estimate is never after the day of the first load.
    """
    day = read_iso_date("transaction_date")
    loads = raw.withColumns({"loaded": utc_date("ingested_at"), "day": day}).groupBy("transaction_id").agg(
        F.min("loaded").alias("first_load"), F.max(F.when(F.col("day").isNotNull(), F.struct("ingested_at", "day"))).alias("earlier")
    )
    sales = latest_sales(raw).join(loads, "transaction_id").withColumns({"stated": day, "written": read_written_day("transaction_date")})
    delay = F.date_diff("first_load", "stated").alias("delay")
    counts = sales.groupBy("store_id", delay).agg(F.count("*").alias("n")).filter("delay >= 0")
    by_store = usual_delays(counts, ["store_id"]).filter(f"all >= {STORE_EVIDENCE} and 2 * agree >= all").select(F.col("store_id").alias("_store"), F.col("delay").alias("store_delay"))
    overall = usual_delays(counts, []).agg(F.coalesce(F.max("delay"), F.lit(DEFAULT_DELAY)).alias("delay"))
    sales = sales.join(by_store, sales.store_id.eqNullSafe(F.col("_store")), "left").join(F.broadcast(overall))  # a single row
    estimate = F.least("first_load", F.coalesce("earlier.day", F.date_sub("first_load", F.coalesce("store_delay", "delay"))))
    basis = F.when(F.col("stated").isNotNull(), "stated").when(F.col("written").isNotNull(), "text").otherwise("estimate")
    return sales.select(*RAW_COLUMNS, basis.alias("basis"), F.coalesce("stated", "written", estimate).alias("sales_date"))


def backtest_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_imputation(read_cafe_transactions(spark, data_dir))


def restore_sales_dates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the cleaned sales with restored days and the monthly report over them; return the restored days.

    The table `sales` says in `date_basis` where each day comes from.
    """
    out = output or work_dir(spark, "dated_sales")
    dated = date_sales(read_cafe_transactions(spark, data_dir)).withColumn("transaction_date", F.col("sales_date").cast("string"))
    cleaned = impute_sales(dated).select("transaction_id", *CLEANED_SALES_COLUMNS, F.col("basis").alias("date_basis"))
    create_table(conform_sales(cleaned), f"{out}/sales")
    sales = spark.read.parquet(f"{out}/sales")
    create_table(report_monthly_sales(sales), f"{out}/monthly_report")
    return sales.filter("date_basis <> 'stated'").select("transaction_id", F.col("date_basis").alias("basis"), F.col("transaction_date").alias("sales_date"))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

# The cleaning steps keep a row's source file, so it carries the names of the hidden fields.
IMPUTATION_BACKTEST_SQL = "WITH " + LATEST_VERSIONS_CTE_SQL + """,
fields AS (SELECT unnest(['item', 'quantity', 'price_per_unit', 'total_spent']) AS field, unnest([1, 2, 4, 8]) AS bit),
sets AS (SELECT s, string_agg(field, '+' ORDER BY bit) AS hidden FROM range(0, 16) r(s) LEFT JOIN fields ON s & bit > 0 GROUP BY s),
tried AS (
    SELECT l.* REPLACE (coalesce(hidden, '') AS source_file, CASE WHEN s & 1 = 0 THEN item END AS item, CASE WHEN s & 2 = 0 THEN quantity END AS quantity,
        CASE WHEN s & 4 = 0 THEN price_per_unit END AS price_per_unit, CASE WHEN s & 8 = 0 THEN total_spent END AS total_spent)
    FROM latest_raw l CROSS JOIN sets
),""" + cleaned_sales_cte("tried") + """,
known AS (
    SELECT * FROM cleaned_sales
    WHERE source_file = '' AND _quantity IS NOT NULL AND _price IS NOT NULL AND _total IS NOT NULL
        AND lower(rtrim(_item, ' ')) IN ('cookie', 'tea', 'coffee', 'cake', 'juice', 'smoothie', 'sandwich', 'salad')
),
compared AS (
    SELECT c.source_file AS hidden, field, lower(rtrim(k.new_item, ' ')) AS was, c.new_item AS now,
        CASE field WHEN 'quantity' THEN abs(c.new_quantity - k.new_quantity) WHEN 'price_per_unit' THEN abs(c.item_price - k.item_price)
            WHEN 'total_spent' THEN abs(c.new_total_spent - k.new_total_spent) END AS error
    FROM cleaned_sales c JOIN known k USING (transaction_id) JOIN fields ON list_contains(string_split(c.source_file, '+'), field)
)
SELECT hidden, field, COUNT(*) AS rows,
    COUNT(*) FILTER (CASE WHEN field = 'item' THEN lower(rtrim(now, ' ')) = was ELSE error < 0.0001 END) AS restored,
    COUNT(*) FILTER (field = 'item' AND (now = 'JuORCa' AND was IN ('juice', 'cake') OR now = 'SmORSa' AND was IN ('smoothie', 'sandwich'))) AS narrowed,
    AVG(error) AS mean_abs_error
FROM compared GROUP BY hidden, field
"""
