"""Streaming sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from scrubframe.sources.tables import is_folder, path_exists


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of arriving files, or over one table file.

    New files are picked up in arrival order; `max_files_per_trigger` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has stored under `path` so far; no rows if that is nothing yet, or only an aborted write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append_new_rows(batch: DataFrame, path: str, key: str, period: str, partition_by: list[str]) -> None:
    """Append the rows of a micro-batch whose key is not stored yet for the same period.

    Equal rows carry the same period, so only that period's partitions are compared, however late a
    copy comes. A batch that runs again after a failure adds nothing twice.
    """
    spark = batch.sparkSession
    # Dealt out first: rows are then sorted by key once, in shuffle partitions, not in whole file splits too.
    new = batch.repartition(key).dropDuplicates([key])
    periods = [r[0] for r in batch.select(period).distinct().collect()]
    stored = read_stored(spark, path, batch.schema).filter(F.col(period).isin(periods)).select(key)
    new = new.join(stored, key, "left_anti")
    # Few files per partition; large partitions are still split over tasks.
    new.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source limits allow.

    Progress and operator state live in `checkpoint`; running again later resumes from there and
    processes only what arrived since.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
