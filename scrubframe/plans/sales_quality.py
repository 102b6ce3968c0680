"""Data-quality jobs for raw café rows: profiles, monthly placeholder trends, rule audits, quarantine.

They make the state of the raw feed visible before and after cleaning: how many values are
missing or unreadable per column and load month, which imputation fallback produced each cleaned
value, and which rows break basic checks (those are written to a quarantine table for review while
cleaning still receives every row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.config import MENU, SALES_NUMERIC_COLUMNS, SALES_SENTINELS, SALES_TEXT_COLUMNS, SalesConfig
from scrubframe.functions import fold, is_token, read_double, read_iso_date, utc_date, year_month
from scrubframe.operators.cleaning import imputation_sources, impute_sales
from scrubframe.plans.sales import CLEANED_SALES_CTE_SQL
from scrubframe.session import work_dir
from scrubframe.sources import read_cafe_transactions

PROFILED_COLUMNS = ("transaction_id",) + SALES_TEXT_COLUMNS + ("source_file",)
# Difference between a recorded total and price x quantity still accepted as equal.
TOTAL_TOLERANCE = 0.005
# Texts of more characters are grouped by digest.
LONG_TEXT = 64


def _sentinel(c: str) -> F.Column:
    return F.coalesce(is_token(c, SALES_SENTINELS), F.lit(False))


def _blank(c: str) -> F.Column:
    return F.coalesce(F.trim(F.col(c)) == F.lit(""), F.lit(False))


def _unreadable(c: str) -> F.Column:
    """Present, not a placeholder, not blank, yet not a finite number."""
    col = F.col(c)
    return col.isNotNull() & ~_sentinel(c) & ~_blank(c) & read_double(col).isNull()


def profile_text_columns(df: DataFrame, columns, placeholder, numeric=(), blank=None) -> DataFrame:
    """Per column: rows, NULLs, placeholders, blanks, unreadable numbers and distinct values.

    The table is unpivoted to (column, value) pairs and counted per distinct value first, a
    partial aggregation that collapses repeated values map-side; every statistic is then a
    function of the value and its count, so one small second aggregation finishes the profile.
    A long text is judged where it is read, and only its digest and the findings are grouped.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    v = F.col("value")
    is_placeholder = F.coalesce(placeholder(v), F.lit(False))
    is_blank = F.coalesce(blank(v) if blank is not None else F.trim(v) == F.lit(""), F.lit(False))
    unreadable = ~is_placeholder & ~is_blank & read_double(v).isNull() & F.col("column_name").isin(list(numeric))
    findings = F.struct(
        is_placeholder.alias("sentinel"), is_blank.alias("empty"), unreadable.alias("unreadable"), F.length(v).alias("chars")
    )
    is_long = F.length(v) > LONG_TEXT
    values = pairs.groupBy(
        "column_name",
        F.when(~is_long, v).alias("value"),
        F.when(is_long, F.sha2(v.cast("binary"), 256)).alias("digest"),
        F.when(is_long, findings).alias("found"),
    ).agg(F.count(F.lit(1)).alias("n"))
    is_null = v.isNull() & F.col("digest").isNull()
    judged = values.select("column_name", "n", is_null.alias("is_null"), F.when(~is_null, F.coalesce("found", findings)).alias("found"))
    return judged.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("found.sentinel"), F.col("n")).otherwise(0)).alias("sentinels"),
        F.sum(F.when(F.col("found.empty"), F.col("n")).otherwise(0)).alias("empties"),
        F.sum(F.when(F.col("found.unreadable"), F.col("n")).otherwise(0)).alias("unreadable"),
        F.count_if(~F.col("is_null")).alias("distinct_values"),
        F.max("found.chars").cast("long").alias("max_chars"),
    )


def profile_sales_quality(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, placeholders, blanks, unreadable numbers and distinct texts per raw column."""
    return profile_text_columns(
        raw, PROFILED_COLUMNS, lambda v: is_token(v, SALES_SENTINELS), SALES_NUMERIC_COLUMNS
    ).select("column_name", "rows", "nulls", "sentinels", "empties", "unreadable", "distinct_values")


def sentinel_trend_by_month(raw: DataFrame) -> DataFrame:
    """Per load month and raw column: rows, and rows missing (NULL, blank or a placeholder)."""
    month = year_month(utc_date("ingested_at")).alias("load_month")
    missing = {c: F.col(c).isNull() | _blank(c) | _sentinel(c) for c in SALES_TEXT_COLUMNS}
    per_month = raw.groupBy(month).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(m).alias(c) for c, m in missing.items()]
    )
    long = per_month.select(
        "load_month",
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in SALES_TEXT_COLUMNS])).alias("m"),
    )
    return long.select("load_month", "m.column_name", "rows", "m.missing", (F.col("m.missing") / F.col("rows")).alias("share"))


def imputation_rule_audit(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """How often each imputation fallback produced the cleaned value, per field."""
    audited = imputation_sources(impute_sales(raw, cfg, keep_parsed=True), cfg)
    fields = ("item_price", "new_item", "new_quantity", "new_total_spent")
    long = audited.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_source").alias("source")) for f in fields])).alias("a")
    )
    counts = long.groupBy("a.field", "a.source").agg(F.count(F.lit(1)).alias("rows"))
    # Every input row has exactly one source per field, so a field's counts sum to all input rows.
    all_rows = F.sum("rows").over(Window.partitionBy("field"))
    return counts.select("field", "source", "rows", (F.col("rows") / all_rows).alias("share"))


def flag_invalid_sales(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Raw rows with the names of the checks they fail; rows passing every check are left out."""
    menu = [name.lower() for name, _ in MENU]
    item_present = F.col("item").isNotNull() & ~_sentinel("item")
    numbers = {c: read_double(F.col(c)) for c in SALES_NUMERIC_COLUMNS}
    date_present = F.col("transaction_date").isNotNull() & ~_sentinel("transaction_date")
    unreadable = F.lit(False)
    for c in SALES_NUMERIC_COLUMNS:
        unreadable = unreadable | (F.col(c).isNotNull() & ~_sentinel(c) & numbers[c].isNull())
    checks = [
        ("missing_item", ~item_present),
        ("unreadable_number", unreadable),
        ("bad_date", date_present & read_iso_date("transaction_date").isNull()),
        ("off_menu", item_present & ~fold("item").isin(menu)),
        ("total_mismatch", F.abs(numbers["total_spent"] - numbers["price_per_unit"] * numbers["quantity"]) > F.lit(TOTAL_TOLERANCE)),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    flagged = raw.withColumn("failed_checks", failed)
    return flagged.filter(F.size("failed_checks") > 0)


def validate_sales(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write flagged raw rows (all raw columns plus the failed checks) to a quarantine table.

    The raw table itself is not changed, so cleaning still receives every row.
    """
    path = quarantine_path or work_dir(spark, "sales_quarantine")
    flag_invalid_sales(read_cafe_transactions(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("transaction_id", "ingested_at", "source_file", "failed_checks")


def profile_sales_quality_job(spark, data_dir):
    return profile_sales_quality(read_cafe_transactions(spark, data_dir))


def sentinel_trend_by_month_job(spark, data_dir):
    return sentinel_trend_by_month(read_cafe_transactions(spark, data_dir))


def imputation_rule_audit_job(spark, data_dir):
    return imputation_rule_audit(read_cafe_transactions(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_NUM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _readable_sql(c: str) -> str:
    return f"(regexp_full_match(trim({c}, ' '), '{_NUM}') AND isfinite(TRY_CAST(trim({c}, ' ') AS DOUBLE)))"


def _sentinel_sql(c: str) -> str:
    return f"COALESCE(lower(rtrim({c}, ' ')) IN ('error', 'unknown'), false)"


def _blank_sql(c: str) -> str:
    return f"COALESCE(trim({c}, ' ') = '', false)"


def _profile_sql() -> str:
    parts = []
    for c in PROFILED_COLUMNS:
        unread = (
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_sentinel_sql(c)} AND NOT {_blank_sql(c)} AND NOT COALESCE({_readable_sql(c)}, false))"
            if c in SALES_NUMERIC_COLUMNS
            else "0"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"COUNT(*) FILTER (WHERE {_sentinel_sql(c)}) AS sentinels, COUNT(*) FILTER (WHERE {_blank_sql(c)}) AS empties, "
            f"CAST({unread} AS BIGINT) AS unreadable, COUNT(DISTINCT {c}) AS distinct_values FROM cafe_transactions"
        )
    return "\nUNION ALL\n".join(parts)


SALES_QUALITY_PROFILE_SQL = _profile_sql()

SENTINEL_TREND_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT strftime(ingested_at, '%Y-%m') AS load_month, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR {_blank_sql(c)} OR {_sentinel_sql(c)}) AS missing, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR {_blank_sql(c)} OR {_sentinel_sql(c)}) / COUNT(*) AS share "
    f"FROM cafe_transactions GROUP BY 1"
    for c in SALES_TEXT_COLUMNS
)


def _validate_sql() -> str:
    menu = ", ".join(f"'{name.lower()}'" for name, _ in MENU)
    num = {c: f"CASE WHEN {_readable_sql(c)} THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END" for c in SALES_NUMERIC_COLUMNS}
    unread = " OR ".join(f"({c} IS NOT NULL AND NOT {_sentinel_sql(c)} AND ({num[c]}) IS NULL)" for c in SALES_NUMERIC_COLUMNS)
    return f"""
SELECT transaction_id, ingested_at, source_file, failed_checks FROM (
    SELECT transaction_id, ingested_at, source_file, list_filter([
        CASE WHEN item IS NULL OR {_sentinel_sql('item')} THEN 'missing_item' END,
        CASE WHEN {unread} THEN 'unreadable_number' END,
        CASE WHEN transaction_date IS NOT NULL AND NOT {_sentinel_sql('transaction_date')}
             AND NOT COALESCE(regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
        CASE WHEN item IS NOT NULL AND NOT {_sentinel_sql('item')} AND lower(rtrim(item, ' ')) NOT IN ({menu}) THEN 'off_menu' END,
        CASE WHEN abs(({num['total_spent']}) - ({num['price_per_unit']}) * ({num['quantity']})) > {TOTAL_TOLERANCE} THEN 'total_mismatch' END
    ], lambda x: x IS NOT NULL) AS failed_checks
    FROM cafe_transactions
) WHERE len(failed_checks) > 0
"""


INVALID_SALES_SQL = _validate_sql()

IMPUTATION_RULE_AUDIT_SQL = "WITH " + CLEANED_SALES_CTE_SQL + """,
sources AS (
    SELECT
        CASE WHEN lower(rtrim(_item, ' ')) IN (""" + ", ".join(f"'{n.lower()}'" for n, _ in MENU) + """) THEN 'menu'
             WHEN _total / NULLIF(_quantity, 0) IS NOT NULL THEN 'ratio'
             WHEN _price IS NOT NULL THEN 'recorded' ELSE 'default' END AS item_price,
        CASE WHEN _item IS NOT NULL THEN 'given' WHEN new_item IS NOT NULL THEN 'label' ELSE 'none' END AS new_item,
        CASE WHEN _quantity IS NOT NULL THEN 'given' WHEN _total / NULLIF(item_price, 0) IS NOT NULL THEN 'ratio'
             ELSE 'default' END AS new_quantity,
        CASE WHEN _total IS NOT NULL THEN 'given' ELSE 'computed' END AS new_total_spent
    FROM cleaned_sales
),
long AS (
    SELECT 'item_price' AS field, item_price AS source FROM sources
    UNION ALL SELECT 'new_item', new_item FROM sources
    UNION ALL SELECT 'new_quantity', new_quantity FROM sources
    UNION ALL SELECT 'new_total_spent', new_total_spent FROM sources
)
SELECT field, source, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM cafe_transactions) AS share
FROM long GROUP BY 1, 2
"""
