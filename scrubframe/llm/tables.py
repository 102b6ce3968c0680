"""Reading the text tables and moving bounded values between Spark and Python tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns a text operator reads, under fixed names, so other columns cannot clash."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def id_bucket(key: Column, modulus: int) -> Column:
    """crc32 of an id written as decimal text, modulo `modulus`; splits rows the same way everywhere."""
    return F.crc32(key.cast("string")) % F.lit(modulus)


# A lookup table of up to this many rows of a few short columns is sent to every executor.
BROADCAST_ROWS = 50_000
# Parts that the rows of one key are dealt over when the lookup table is larger.
KEY_PARTS = 64


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a table of one row per `key`, null included, however unevenly `rows` spread over the keys.

    The table is broadcast if it has been counted and is small. Otherwise each key's rows are dealt
    over `KEY_PARTS` parts and the table is repeated for each, so no task gets all rows of a key.
    """
    lookup = lookup.withColumnRenamed(key, "_key")
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), rows[key].eqNullSafe(lookup["_key"]), "left").drop("_key")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(KEY_PARTS)))
    parts = lookup.withColumn("_part_of", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    same = dealt[key].eqNullSafe(parts["_key"]) & (dealt["_part"] == parts["_part_of"])
    return dealt.join(parts, same, "left").drop("_key", "_part", "_part_of")
