"""Near copies of documents by SuperMinHash signatures: banding, check on full shingle sets, grouping.

Two documents link when `100 * shared >= percent * union` over their distinct word shingles. Groups are
the connected components of the links, and the smallest id of each is kept. Steps:

1. Documents with equal shingle sets are one node from here on, so copies cost nothing further.
2. Nodes whose signatures agree in a whole band meet. Each is compared with the smallest one it meets,
   which already joins most near copies with one comparison per document and band.
3. Where nodes of different groups still meet, those outside the largest group are compared with all
   others there. Large meetings are cut into blocks, so no task holds an unbounded one.
4. Signatures only name pairs. Those whose bitmaps prove them too different are dropped on the spot, so
   that a large family of fairly similar texts yields few pairs; the rest is decided on the full sets.

With `BANDS` bands of `PLACES / BANDS` places, a pair at 85 % similarity never meets with a probability of
about 2e-8; more similar pairs are missed still less often.

Defined results: null and wordless texts have no shingles, link with nothing and are kept. Rows that share
an id count as one document that links through any of its texts. Rows without an id take the group of equal
texts and are kept only if no equal text has an id. Every input row gives one output row; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm import signature_tree as bitmaps
from scrubframe.llm.shingle_pairs import linked_pairs, set_digest
from scrubframe.llm.shingles import ShingleHasher
from scrubframe.llm.super_minhash import band_keys, signatures
from scrubframe.llm.tables import id_and_text, read_table
from scrubframe.operators.components import connected_components
from scrubframe.session import checkpoint_dir

PLACES = 96
BANDS = 24
# Signatures of linked sets agree in fewer places than the similarity, less this margin, once in ten million pairs.
MARGIN = 0.225
# Documents of one meeting that are compared in one task, on either side.
BLOCK_ROWS = 4096
# Shingle sets whose signatures are computed together.
SETS_AT_ONCE = 256
# Bytes of signatures compared at a time.
COMPARED_BYTES = 1 << 24

_DIGEST = ["digest_low", "digest_high"]


def _signed(size: int):
    """Per text its number of shingles, their digest, band keys, one byte of each signature place, and a bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(size)
        for batch in batches:
            sets, sizes, digests, keys, marks, bits = [], [], [], [], [], []

            def sign():
                rows = signatures(sets, PLACES)
                keys.append(band_keys(rows, BANDS).view(np.int64))
                marks.extend(row.tobytes() for row in rows.astype(np.uint8))
                sets.clear()

            for shingles in hasher.sets(batch.column("text")):
                sets.append(shingles)
                sizes.append(len(shingles))
                digests.append(set_digest(shingles))
                bits.append(bitmaps.signature(shingles) if len(shingles) else None)
                if len(sets) == SETS_AT_ONCE:
                    sign()
            sign()
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, (len(sizes) + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(np.concatenate(keys).reshape(-1)))
            low, high = (pa.array([d[i] for d in digests], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), low, high, bands, pa.array(marks, pa.binary()), pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", *_DIGEST, "bands", "marks", "bits"],
            )

    return run


class _Sets:
    """Sizes, signatures and bitmaps of some sets."""

    def __init__(self, rows: pa.RecordBatch, suffix: str = ""):
        self.size = rows.column(f"size{suffix}").to_numpy()
        self.marks = np.frombuffer(b"".join(rows.column(f"marks{suffix}").to_pylist()), dtype=np.uint8).reshape(-1, PLACES)
        self._bits = rows.column(f"bits{suffix}").to_pylist()
        self._narrow = bitmaps.signatures(self._bits)

    def linkable(self, a: np.ndarray, other: _Sets, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of the own sets `a` and the other's `b` the bitmaps leave possible."""
        keep = bitmaps.possible_pairs(self._narrow[a], self.size[a], other._narrow[b], other.size[b], percent)
        for i in np.flatnonzero(keep & (np.minimum(self.size[a], other.size[b]) > bitmaps.WIDTH)).tolist():
            keep[i] = bitmaps.possible_in_full(self._bits[a[i]], int(self.size[a[i]]), other._bits[b[i]], int(other.size[b[i]]), percent)
        return keep


def _near(size_a: np.ndarray, size_b: np.ndarray, equal: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, with so many equal places in their signatures, can be similar enough."""
    return (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)) & (equal >= (percent / 100 - MARGIN) * PLACES)


def _likely(percent: int):
    """Those of `(a, b)` whose signatures don't rule a link out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, row = _Sets(batch, "_a"), _Sets(batch, "_b"), np.arange(batch.num_rows)
            keep = _near(a.size, b.size, (a.marks == b.marks).sum(axis=1), percent) & a.linkable(row, b, row, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


_MEETING = ("band", "guests", "hosts")


def _likely_across(percent: int):
    """Likely pairs of a guest and a host from different groups; rows arrive ordered by meeting."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _starts(batch)
            if held and any(held[-1].column(c)[held[-1].num_rows - 1] != batch.column(c)[0] for c in _MEETING):
                yield pairs(held)
                held = []
            if starts[-1]:
                yield pairs([*held, batch.slice(0, int(starts[-1]))])
                held = []
            held.append(batch.slice(int(starts[-1])))
        if held:
            yield pairs(held)

    def pairs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        node, label, guest = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "label", "guest"))
        sets = _Sets(rows)
        starts = _starts(rows)
        found = [np.zeros((2, 0), np.int64)]
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            guests, hosts = start + np.flatnonzero(guest[start:stop]), start + np.flatnonzero(~guest[start:stop])
            at_once = max(1, COMPARED_BYTES // (PLACES * max(len(hosts), 1)))
            for i in range(0, len(guests), at_once):
                g = guests[i : i + at_once, None]
                equal = (sets.marks[g] == sets.marks[hosts]).sum(axis=2)
                a, b = np.nonzero(_near(sets.size[g], sets.size[hosts], equal, percent) & (label[g] != label[hosts]))
                a, b = g[a, 0], hosts[b]
                keep = sets.linkable(a, sets, b, percent)
                found.append(np.stack([node[a[keep]], node[b[keep]]]))
        ends = np.sort(np.concatenate(found, axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])

    return run


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows.column(c).to_numpy() for c in _MEETING])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _across_groups(meetings: DataFrame, labels: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Likely pairs `(a, b)` among nodes that meet but belong to different groups."""
    placed = meetings.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    by_label = placed.groupBy("band", "label").agg(F.count("*").alias("n"))
    mixed = by_label.groupBy("band").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("groups")).filter("groups > 1")
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    mixed = mixed.select("band", F.col("most.label").alias("home"), blocks(F.col("n") - F.col("most.n")).alias("guest_blocks"), blocks(F.col("n")).alias("host_blocks"))

    def dealt(rows: DataFrame, own: str, other: str, guest: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other[:-1]}_blocks") - 1)).alias(other)
        one = F.pmod(F.xxhash64("node"), F.col(f"{own[:-1]}_blocks")).cast("int").alias(own)
        return rows.select("band", one, every, "node", "label", F.lit(guest).alias("guest")).select(*_MEETING, "node", "label", "guest")

    placed = placed.join(mixed, "band")
    sides = dealt(placed.filter("label != home"), "guests", "hosts", True).union(dealt(placed, "hosts", "guests", False))
    partitions = int(meetings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sides.join(nodes.select("node", "size", "marks", "bits"), "node")
        .repartition(partitions, *_MEETING)
        .sortWithinPartitions(*_MEETING)
        .mapInArrow(_likely_across(percent), "a long, b long")
        .distinct()
    )


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """`(doc_id, n_shingles, component_id, kept)`: `component_id` is the smallest id reachable by links."""
    checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    schema = "doc_id long, n_shingles long, digest_low long, digest_high long, bands array<long>, marks binary, bits binary"
    signed = texts.mapInArrow(_signed(size), schema).checkpoint()

    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*_DIGEST)
    nodes = classes.agg(F.min_by(F.struct(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "bands", "marks", "bits"), "doc_id").alias("x")).select(*_DIGEST, "x.*").checkpoint()
    placed = nodes.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("node").alias("smallest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    meetings = placed.join(shared, "band").checkpoint()

    ends = nodes.select("node", "size", "marks", "bits")
    pairs = meetings.filter("node != smallest").select(F.col("smallest").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(ends.toDF("a", "size_a", "marks_a", "bits_a"), "a").join(ends.toDF("b", "size_b", "marks_b", "bits_b"), "b")
    pairs = pairs.mapInArrow(_likely(percent), "a long, b long").checkpoint()
    links = linked_pairs(texts, pairs, size, percent).checkpoint()
    labels = connected_components(links, "a", "b").toDF("node", "label")

    more = _across_groups(meetings, labels, nodes, percent).join(pairs, ["a", "b"], "left_anti").checkpoint()
    links = links.union(linked_pairs(texts, more, size, percent))
    # An id with several texts ties them together.
    worded = signed.filter("n_shingles > 0 and doc_id is not null").select("doc_id", *_DIGEST)
    several = worded.groupBy("doc_id").agg((F.min("digest_low") != F.max("digest_low")).alias("several")).filter("several").select("doc_id")
    tied = worded.join(several, "doc_id", "left_semi").join(nodes.select(*_DIGEST, "node"), _DIGEST).select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    labels = connected_components(links.union(tied), "a", "b").toDF("node", "component")

    groups = nodes.select(*_DIGEST, "node").join(labels, "node", "left").select(*_DIGEST, F.coalesce("component", "node").alias("component"))
    found = signed.select("doc_id", "n_shingles", *_DIGEST).join(groups, _DIGEST, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return found.select("doc_id", "n_shingles", component).withColumn("kept", kept)


def documents_without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies over the whole `documents` table, and the one document of each group that stays."""
    return near_copies(read_table(spark, data_dir, "documents"))
