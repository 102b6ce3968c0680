"""Cleaned tables under catalog names, for analysts who query by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.plans.postings import clean_postings
from scrubframe.plans.sales import clean_sales, conform_sales
from scrubframe.session import work_dir
from scrubframe.sources import create_table, scan_table, table_path
from scrubframe.sources.tables import SCHEMAS

SALES_TABLE = "cafe_sales_clean"
POSTINGS_TABLE = "cleaned_datajobs"


def name_raw_tables(spark: SparkSession, data_dir: str, schema: str) -> None:
    """Give the raw tables under `data_dir` catalog names in `schema`; the files stay where they are."""
    for name in ("cafe_transactions", "job_postings"):
        spark.catalog.createTable(f"{schema}.{name}", path=table_path(data_dir, name), source="parquet", schema=SCHEMAS[name])


def describe_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Per column of a named table: its place, type, and the table's rows and the column's NULLs."""
    table = scan_table(spark, f"{schema}.{name}")
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(table.columns)]
    columns = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_{i}").alias("nulls"))
        for i, (c, t) in enumerate(table.dtypes)
    ]
    counted = table.agg(F.count(F.lit(1)).alias("rows"), *nulls).select("rows", F.explode(F.array(*columns)).alias("c"))
    return counted.select(F.lit(name).alias("table_name"), "c.position", "c.column_name", "c.data_type", "rows", "c.nulls")


def build_named_tables(spark: SparkSession, schema: str, raw_schema: str | None = None) -> DataFrame:
    """Clean both raw tables into new tables of `schema` and describe what was stored.

    The raw tables are read by name from `raw_schema` (by default the same). If one of the new names
    is taken, nothing is written.
    """
    taken = [n for n in (SALES_TABLE, POSTINGS_TABLE) if spark.catalog.tableExists(f"{schema}.{n}")]
    if taken:
        raise ValueError(f"already in {schema}: {', '.join(taken)}")
    source = raw_schema or schema
    create_table(conform_sales(clean_sales(scan_table(spark, f"{source}.cafe_transactions"))), f"{schema}.{SALES_TABLE}")
    create_table(clean_postings(scan_table(spark, f"{source}.job_postings")), f"{schema}.{POSTINGS_TABLE}")
    return describe_table(spark, schema, SALES_TABLE).unionByName(describe_table(spark, schema, POSTINGS_TABLE))


def build_named_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_named_tables` in a schema of its own that names the raw tables under `data_dir`."""
    schema = f"scrubframe_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{work_dir(spark, 'named-tables')}'")
    name_raw_tables(spark, data_dir, schema)
    return build_named_tables(spark, schema)
