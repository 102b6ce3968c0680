"""Groups of documents linked by the Jaccard similarity of their word shingles, found exactly.

Two documents link when `100 * shared >= percent * union` over their distinct shingles; groups are
the connected components of those links. Steps:

1. Documents with equal shingle sets are one node from here on, so copies cost nothing further.
2. Shingles are put in one order for the whole corpus: by hash, widespread ones last. Two linked
   sets always share one of their first `size - ceil(percent * size) + 1` shingles in that order,
   so only documents that meet at such a shingle are compared.
3. Each document is first compared with the smallest document it meets at each shingle. That links
   large groups of near copies with a number of comparisons in proportion to their size.
4. The documents that still meet someone from another group go through signature trees (see
   `signature_tree`), one per shingle, cut into blocks so that no task holds an unbounded group.
5. Every pair the bitmaps leave possible is decided on the real shingle sets, hashed to 64 bits.

Defined results: null and wordless texts have no shingles and link with nothing. Rows that share an
id count as one document that links through any of its texts. Rows without an id take the group of
equal texts, or none. Every input row gives one output row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm import signature_tree as trees
from scrubframe.llm.shingle_pairs import as_long, linked_pairs, marked_slots, set_digest, table_slot
from scrubframe.llm.shingles import ShingleHasher
from scrubframe.llm.tables import id_and_text, read_table
from scrubframe.llm.worker_memory import frugal
from scrubframe.operators.components import connected_components
from scrubframe.session import checkpoint_dir

# A shingle in more than this share of the documents goes last in the order. Only speed depends on it.
WIDESPREAD_SHARE = 0.001
# Members of one shingle that a tree holds; larger groups are compared block by block.
BLOCK_ROWS = 4096
# Candidate pairs that a task holds before it passes them on.
PAIRS_HELD = 1_000_000


def _summaries(size: int):
    """Per document its number of shingles and their digest; per batch the shingles many documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        for batch in batches:
            rows, seen, sets = [], set(), []
            for s in hasher.sets(batch.column("text")):
                digest = set_digest(s)
                rows.append((len(s), *digest))
                if digest not in seen:
                    seen.add(digest)
                    sets.append(s)
            n, low, high = (pa.array([r[i] for r in rows], pa.int64()) for i in range(3))
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, low, high, none, none], names=_SUMMARY_NAMES)
            if not rows:
                continue
            together = np.concatenate(sets)
            together.sort()
            start = np.flatnonzero(np.r_[True, together[1:] != together[:-1]]) if len(together) else np.zeros(0, np.int64)
            count = np.diff(np.r_[start, len(together)])
            often = count >= max(4, WIDESPREAD_SHARE * len(rows) / 2)
            none = pa.nulls(int(often.sum()), pa.int64())
            found = [none, none, none, none, as_long(together[start[often]]), pa.array(count[often])]
            yield pa.RecordBatch.from_arrays(found, names=_SUMMARY_NAMES)

    return run


_SUMMARY_NAMES = ["doc_id", "n_shingles", "digest_low", "digest_high", "shingle", "documents"]


def _prefixes(size: int, percent: int, widespread):
    """Per document with shingles: digest, size, bitmap and the first shingles in the corpus order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        last = np.unpackbits(widespread.value).astype(bool)
        for batch in batches:
            ids, low, high, sizes, bits, first = [], [], [], [], [], []
            for doc_id, s in zip(batch.column("doc_id").to_pylist(), hasher.sets(batch.column("text"))):
                if not len(s) or doc_id is None:
                    continue
                late = last[table_slot(s)]
                ordered = np.concatenate([s[~late], s[late]])
                a, b = set_digest(s)
                ids.append(doc_id), low.append(a), high.append(b), sizes.append(len(s))
                bits.append(trees.signature(s))
                first.append(ordered[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64))
            lengths = np.cumsum([0, *map(len, first)], dtype=np.int32)
            values = np.concatenate(first) if first else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(x, pa.int64()) for x in (ids, low, high, sizes)),
                    pa.array(bits, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(values)),
                ],
                names=["node", "digest_low", "digest_high", "size", "bits", "first"],
            )

    return run


def _bitmaps_allow(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                maps_a, maps_b = (batch.column(c).to_pylist() for c in ("bits_a", "bits_b"))
                size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
                keep = trees.possible_pairs(trees.signatures(maps_a), size_a, trees.signatures(maps_b), size_b, percent)
                for i in np.flatnonzero(keep).tolist():
                    keep[i] = trees.possible_in_full(maps_a[i], int(size_a[i]), maps_b[i], int(size_b[i]), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _tree_pairs(percent: int):
    """Candidate pairs of each (shingle, block) group; rows arrive ordered by group and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = _group_numbers(batch)
            last = int(np.searchsorted(group, group[-1]))
            if last or (held and not _same_group(held[-1], batch)):
                yield from pairs(held + [batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        yield from pairs(held)

    def pairs(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        node, size, label = (rows.column(c).to_numpy() for c in ("node", "size", "label"))
        bitmaps = rows.column("bits").to_pylist()

        def distinct(ends: list[np.ndarray]) -> pa.RecordBatch:
            i, j = np.concatenate([np.zeros((2, 0), np.int64), *ends], axis=1)
            low, high = np.minimum(node[i], node[j]), np.maximum(node[i], node[j])
            order = np.lexsort((high, low))
            new = np.r_[True, (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)][: len(order)]
            one = order[new]
            keep = np.ones(len(one), dtype=bool)
            for k in np.flatnonzero(np.minimum(size[i[one]], size[j[one]]) > trees.WIDTH).tolist():
                a, b = i[one[k]], j[one[k]]
                keep[k] = trees.possible_in_full(bitmaps[a], int(size[a]), bitmaps[b], int(size[b]), percent)
            return pa.RecordBatch.from_arrays([pa.array(low[one[keep]]), pa.array(high[one[keep]])], names=["a", "b"])

        ends, held = [], 0
        for left, right in trees.similar_candidates(_group_numbers(rows), size, label, trees.signatures(bitmaps), percent):
            ends.append(np.stack([left, right]))
            held += len(left)
            if held >= PAIRS_HELD:
                yield distinct(ends)
                ends, held = [], 0
        yield distinct(ends)

    return run


_GROUP = ("shingle", "block_a", "block_b")


def _group_numbers(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch.column(c).to_numpy() for c in _GROUP])
    return np.cumsum(np.r_[False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _same_group(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
    return all(before.column(c)[before.num_rows - 1] == after.column(c)[0] for c in _GROUP)


def similarity_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """`(doc_id, n_shingles, component_id)`: `component_id` is the smallest id reachable by links."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = id_and_text(docs, id_col, text_col)

    summary = texts.mapInArrow(frugal(_summaries(size)), ", ".join(f"{c} long" for c in _SUMMARY_NAMES)).checkpoint()
    members = summary.filter("n_shingles is not null").select("doc_id", "n_shingles", "digest_low", "digest_high")
    frequent = summary.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    least = WIDESPREAD_SHARE * members.count()
    widespread = marked_slots(spark, frequent.filter(F.col("documents") >= least).select("shingle"), mixed=False)

    digest = ["digest_low", "digest_high"]
    nodes = (
        texts.mapInArrow(
            frugal(_prefixes(size, percent, widespread)),
            "node long, digest_low long, digest_high long, size long, bits binary, first array<long>",
        )
        .groupBy(*digest)
        .agg(F.min_by(F.struct("node", "size", "bits", "first"), "node").alias("x"))
        .select("x.*")
        .checkpoint()
    )
    bitmaps = nodes.select("node", "size", "bits")

    # At the first shingle that two linked sets share, all earlier ones of either set are missing from
    # the other. That bounds the sum of their places, so documents too far down the list are left out.
    at_shingle = Window.partitionBy("shingle")
    meetings = (
        nodes.select("node", "size", F.posexplode("first").alias("at", "shingle"))
        .withColumn("late", F.col("at") - F.col("size") * ((100 - percent) / (100 + percent)))
        .withColumn("earliest", F.min("late").over(at_shingle))
        .filter(F.col("late") + F.col("earliest") <= 1e-6)
        .drop("at", "late", "earliest")
        .withColumn("smallest", F.min("node").over(at_shingle))
        .withColumn("place", F.row_number().over(at_shingle.orderBy("size", "node")))
        .withColumn("members", F.count("*").over(at_shingle))
        .filter("members > 1")
        .checkpoint()
    )

    to_smallest = meetings.filter("node != smallest").select(F.col("smallest").alias("a"), F.col("node").alias("b")).distinct()
    to_smallest = (
        to_smallest.join(bitmaps.toDF("a", "size_a", "bits_a"), "a")
        .join(bitmaps.toDF("b", "size_b", "bits_b"), "b")
        .mapInArrow(frugal(_bitmaps_allow(percent)), "a long, b long")
        .checkpoint()
    )
    links = linked_pairs(texts, to_smallest, size, percent).checkpoint()
    labels = connected_components(links, "a", "b").toDF("node", "label")

    apart = (
        meetings.filter("members > 2")
        .select("shingle", "node", "place", "members")
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .withColumn("low", F.min("label").over(at_shingle))
        .withColumn("high", F.max("label").over(at_shingle))
        .filter("low != high")
    )
    block = F.floor((F.col("place") - 1) / BLOCK_ROWS)
    blocks = F.floor((F.col("members") - 1) / BLOCK_ROWS)
    crossing = (
        apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
        .select("shingle", F.least(block, "other").alias("block_a"), F.greatest(block, "other").alias("block_b"), "node", "label")
        .join(bitmaps, "node")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        crossing.repartition(partitions, *_GROUP)
        .sortWithinPartitions(*_GROUP, "size")
        .mapInArrow(frugal(_tree_pairs(percent)), "a long, b long")
        .distinct()
        .checkpoint()
    )
    more = linked_pairs(texts, candidates, size, percent)
    labels = connected_components(links.union(more), "a", "b").toDF("node", "component_id")

    classes = members.filter("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    classes = classes.join(labels, "node", "left").select(*digest, F.coalesce("component_id", "node").alias("component_id"))
    return members.join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents over the whole `documents` table."""
    return similarity_groups(read_table(spark, data_dir, "documents"))
