"""Reading raw tables with declared schemas and storing results as new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw café transactions: every business column is text exactly as exported.
CAFE_TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("price_per_unit", T.StringType()),
        T.StructField("total_spent", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Scraped job postings, as the scraper exports them.
JOB_POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("salary_estimate", T.StringType()),
        T.StructField("job_description", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("headquarters", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("founded", T.StringType()),
        T.StructField("type_of_ownership", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("revenue", T.StringType()),
        T.StructField("competitors", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

# Raw store CSV exports, one row per physical line.
CAFE_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "cafe_transactions": CAFE_TRANSACTIONS_SCHEMA,
    "job_postings": JOB_POSTINGS_SCHEMA,
    "cafe_csv_lines": CAFE_CSV_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_path(name_or_path: str) -> bool:
    """Whether a table is meant by its place in storage rather than by its catalog name."""
    return "/" in name_or_path or name_or_path.endswith(".parquet")


def scan_table(spark: SparkSession, name_or_path: str, data_dir: str | None = None) -> DataFrame:
    """Read a whole table: a catalog table by name, or Parquet under `data_dir` or at a path.

    Known raw tables are read with their declared schema, so a file whose columns drift fails
    loudly instead of silently changing types.
    """
    if data_dir is not None:
        path = table_path(data_dir, name_or_path)
        schema = SCHEMAS.get(name_or_path)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if is_path(name_or_path):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def read_cafe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, "cafe_transactions", data_dir)


def read_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, "job_postings", data_dir)


def read_cafe_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, "cafe_csv_lines", data_dir)


def create_table(df: DataFrame, name_or_path: str, partition_by: list[str] | None = None) -> None:
    """Store a result as a new Parquet table, by catalog name or at a path; fails if it exists already.

    Spark's file commit protocol writes into a staging folder first, so a failed job leaves no
    partial table visible.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(name_or_path):
        writer.parquet(name_or_path)
    else:
        writer.format("parquet").saveAsTable(name_or_path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, as the file system that holds it says."""
    fs, p = _filesystem(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the cluster file system (creating the target's parent)."""
    fs, src = _filesystem(spark, source)
    _, dst = _filesystem(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
