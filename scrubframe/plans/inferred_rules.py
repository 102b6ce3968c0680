"""Cleaning rules found in the data: the placeholder values and column types of a raw text table.

A value that turns up in several unrelated columns says nothing about any of them, so it is taken for a placeholder.
All columns are counted in one grouping by value. Repeated values shrink before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions import read_double, read_iso_date
from scrubframe.session import work_dir
from scrubframe.sources.tables import SCHEMAS, create_table, scan_table

# A text found in this many columns of a table is a placeholder.
PLACEHOLDER_COLUMNS = 4
RAW_TABLES = ("cafe_transactions", "job_postings")
READERS = {"double": read_double, "date": read_iso_date}


def comparable(column: str) -> Column:
    """Text in lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def infer_rules(table: DataFrame) -> DataFrame:
    """Per text column: its type, its placeholders, and how many rows are missing or do not fit the type."""
    names = [name for name, kind in table.dtypes if kind == "string"]
    if not names:
        return table.sparkSession.createDataFrame([], "column_name string, inferred_type string, placeholders array<string>, missing bigint, unfit bigint")
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(i).alias("column"), comparable(c).alias("text")) for i, c in enumerate(names)])).alias("cell"))
    values = cells.groupBy("cell.text").agg(*[F.count_if(F.col("cell.column") == i).alias(f"n{i}") for i in range(len(names))])
    spread = sum(((F.col(f"n{i}") > 0).cast("int") for i in range(len(names))), F.lit(0))
    values = values.withColumns(
        {
            "placeholder": F.col("text").isNotNull() & (spread >= PLACEHOLDER_COLUMNS),
            "double": read_double("text").isNotNull(),
            "date": read_iso_date("text").isNotNull(),
        }
    ).withColumn("missing", F.col("text").isNull() | F.col("placeholder"))

    def rows(i: int, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(f"n{i}"))), F.lit(0))

    found = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.array_sort(F.collect_list(F.when(F.col("placeholder") & (F.col(f"n{i}") > 0), F.col("text")))).alias("placeholders"),
            rows(i, F.col("missing")).alias("missing"),
            rows(i, ~F.col("missing")).alias("other"),
            *[rows(i, ~F.col("missing") & F.col(kind)).alias(kind) for kind in READERS],
        ).alias(f"c{i}")
        for i, name in enumerate(names)
    ]
    columns = values.agg(*found).select(F.explode(F.array(*[f"c{i}" for i in range(len(names))])).alias("c")).select("c.*")
    kind = F.when(2 * F.col("double") > F.col("other"), "double").when(2 * F.col("date") > F.col("other"), "date").otherwise("string")
    unfit = F.when(kind == "double", F.col("other") - F.col("double")).when(kind == "date", F.col("other") - F.col("date")).otherwise(0)
    return columns.select("column_name", kind.alias("inferred_type"), "placeholders", "missing", unfit.alias("unfit"))


def apply_rules(table: DataFrame, rules: list[Row]) -> DataFrame:
    """The table with its text columns in their inferred types; missing and unfit values are NULL."""
    typed = {}
    for rule in rules:
        text = comparable(rule.column_name)
        value = READERS[rule.inferred_type](text) if rule.inferred_type in READERS else F.col(rule.column_name)
        typed[rule.column_name] = F.when(text.isNotNull() & ~text.isin(rule.placeholders), value)
    return table.withColumns(typed)


def infer_cleaning_rules(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Find the rules of both raw tables, store the tables cleaned by them, and return the rules."""
    out = output or work_dir(spark, "inferred")
    found = []
    for name in RAW_TABLES:
        table = scan_table(spark, name, data_dir)
        create_table(infer_rules(table).select(F.lit(name).alias("table_name"), "*"), f"{out}/rules/{name}")
        rules = spark.read.parquet(f"{out}/rules/{name}")
        create_table(apply_rules(table, rules.collect()), f"{out}/{name}")  # one row for each column
        found.append(rules)
    return reduce(DataFrame.unionByName, found)


# --- reference SQL (DuckDB) --------------------------------------------------------------------


def _cells_sql(table: str) -> str:
    names = [f.name for f in SCHEMAS[table] if f.dataType.typeName() == "string"]
    return f"SELECT '{table}' AS table_name, unnest({names}) AS column_name, unnest([{', '.join(names)}]) AS raw FROM {table}"


INFERRED_RULES_SQL = "WITH cells AS (" + " UNION ALL ".join(map(_cells_sql, RAW_TABLES)) + r"""),
texts AS (SELECT table_name, column_name, nullif(lower(trim(raw, ' ')), '') AS text FROM cells),
placeholders AS (SELECT table_name, text FROM texts WHERE text IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT column_name) >= 4),
kinds AS (
    SELECT t.*, t.text IS NULL OR p.text IS NOT NULL AS missing, p.text AS placeholder,
        regexp_full_match(t.text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?') AND isfinite(TRY_CAST(t.text AS DOUBLE)) AS is_number,
        regexp_full_match(t.text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(t.text, '%Y-%m-%d') IS NOT NULL AS is_date
    FROM texts t LEFT JOIN placeholders p USING (table_name, text)
),
counted AS (
    SELECT table_name, column_name, coalesce(list_sort(list(DISTINCT placeholder) FILTER (placeholder IS NOT NULL)), []) AS placeholders,
        COUNT(*) FILTER (missing) AS missing, COUNT(*) FILTER (NOT missing) AS other,
        COUNT(*) FILTER (NOT missing AND is_number) AS numbers, COUNT(*) FILTER (NOT missing AND is_date) AS dates
    FROM kinds GROUP BY ALL
)
SELECT table_name, column_name, CASE WHEN 2 * numbers > other THEN 'double' WHEN 2 * dates > other THEN 'date' ELSE 'string' END AS inferred_type,
    placeholders, missing, CASE WHEN 2 * numbers > other THEN other - numbers WHEN 2 * dates > other THEN other - dates ELSE 0 END AS unfit
FROM counted
"""
