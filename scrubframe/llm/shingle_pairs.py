"""Deciding on whole shingle sets which documents are as similar as asked.

Only the sets of documents that occur in a pair are computed. Which those are is sent to the tasks as a
table of bits, whose size does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.shingles import ShingleHasher, mix64
from scrubframe.llm.worker_memory import frugal

# Values are looked up in a table of 2 ** TABLE_BITS bits, however many there are.
TABLE_BITS = 22


def as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def table_slot(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - TABLE_BITS)


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets."""
    if not len(shingles):
        return 0, 0
    return int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def _sets_of(size: int, wanted):
    """Shingle sets of the documents whose id falls on a marked slot of the table `wanted`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        marked = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            slots = table_slot(mix64(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)))
            batch = batch.filter(pa.array(marked[slots]))
            sets = [s.view(np.int64) for s in hasher.sets(batch.column("text"))]
            lengths = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(lengths), pa.array(values))], names=["node", "shingles"]
            )

    return run


def marked_slots(spark: SparkSession, values: DataFrame, mixed: bool):
    """Broadcast a table of 2 ** TABLE_BITS bits with the slots of all `values` (one long column) set."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.RecordBatch.from_arrays([as_long(np.unique(table_slot(mix64(x) if mixed else x)))], names=["slot"])

    table = np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    table[values.mapInArrow(slots, "slot long").distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = 1
    return spark.sparkContext.broadcast(np.packbits(table))


def linked_pairs(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of `pairs (a, b)` whose shingle sets reach the similarity."""
    spark = pairs.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = marked_slots(spark, ends, mixed=True)
    sets = texts.mapInArrow(frugal(_sets_of(size, wanted)), "node long, shingles array<long>")
    sets = sets.join(ends.distinct(), "node", "left_semi")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return both.filter(shared * 100 >= union * percent).select("a", "b").distinct()
