"""Ranked search: the documents whose words match a query best, by a BM25-like score in whole numbers.

The terms of a text are its longest stretches of ASCII letters and digits and of all characters beyond
ASCII; only A-Z are lower-cased. Rare terms weigh more, and a document's length dampens how much a
repeated term adds (`term_weight`, `_gains`).

All queries of a block go to every task. The documents are read twice: to count how many hold each query
term, then to score. A task indexes a few megabytes of text at a time and answers every query on them:

1. Short posting lists are added up term by term. The sums then act as one more posting list.
2. That list and the long ones are walked together in document order, a window of documents at a time.
   Lists that cannot lift a document into the best `k` by themselves name no candidates; they are only
   looked into at the places of candidates that could still get there.

The best `k` so far go on to the task's next texts, so ever more is skipped. A task returns `k` rows per
query at most, whatever it reads.

Defined results: null texts and texts without terms are no documents here: they are neither counted nor
found. Repeated rows are documents of their own, also under one id. Documents without an id come last
among equal scores and are returned with a null id (so 2**63 - 1 is no valid id). Queries that share an
id, or have none, are one query with the terms of all their texts; queries without terms find nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm.tables import id_and_text, read_table
from scrubframe.session import checkpoint_dir

# Terms of queries that are sent to the tasks together; more queries are answered block by block.
TERMS_AT_ONCE = 1_000_000
# Bytes of text indexed at a time; a longer text is indexed alone.
SEGMENT_BYTES = 8 << 20
# A posting list is short if it names at most this share of the indexed documents.
SHORT_SHARE = 1 / 16
# Documents that are walked through together.
WINDOW = 2048

_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_TO_TERMS = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b for b in _TERM_BYTES)
_NO_ID = np.iinfo(np.int64).max

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM sizes),
uses AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // terms))))::BIGINT AS score
    FROM wanted JOIN uses USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in the order they stand."""
    return (text or b"").translate(_TO_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that `holding` of all `documents` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _gains(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What `tf` uses of a term add to a document's score for each point of the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * damping)


def _count_terms(numbers):
    """Rows `(term, n)`: documents holding each query term; under -1 all documents, under -2 all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = numbers.value.get
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                if found := terms_of(text):
                    holding.update(set(map(number_of, found)))
                    holding[-1] += 1
                    holding[-2] += len(found)
        holding.pop(None, None)
        yield pa.RecordBatch.from_arrays([pa.array(list(holding), pa.int64()), pa.array(list(holding.values()), pa.int64())], names=["term", "n"])

    return run


class Segment:
    """An inverted index of some documents over the terms of the queries."""

    def __init__(self, texts: list[list[bytes]], ids: list[int | None], number_of: dict[bytes, int], documents: int, terms: int):
        self.ids = np.array([_NO_ID if i is None else i for i in ids], dtype=np.int64)
        numbers, uses, found = [], [], []
        for text in texts:
            counts = Counter(map(number_of.get, text))
            counts.pop(None, None)
            numbers.extend(counts)
            uses.extend(counts.values())
            found.append(len(counts))
        number, tf = np.array(numbers, dtype=np.int64), np.array(uses, dtype=np.int64)
        place = np.repeat(np.arange(len(texts)), found)
        length = np.array([len(t) for t in texts], dtype=np.int64)
        gain = _gains(tf, (10 + 90 * length * documents // max(terms, 1))[place])
        order = np.argsort(number, kind="stable")
        self._places, self._gain = place[order], gain[order]
        present, start = np.unique(number[order], return_index=True)
        self._range = dict(zip(present.tolist(), zip(start.tolist(), [*start[1:].tolist(), len(order)])))

    def postings(self, term: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents that hold a term, ascending, and what it adds to their scores."""
        start, stop = self._range.get(term, (0, 0))
        return self._places[start:stop], self._gain[start:stop] * weight


class Best:
    """The `k` best documents of one query so far."""

    def __init__(self, k: int):
        self._k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Documents with a lower score are not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self._k]
        self.scores, self.ids = scores[order], ids[order]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]], documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Several posting lists as one: the sum of what they add to each document."""
    sums = np.zeros(documents, dtype=np.int64)
    for places, values in lists:
        sums[places] += values
    places = np.flatnonzero(sums)
    return places, sums[places]


def _kth_largest(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 1


def search_segment(segment: Segment, query: list[tuple[int, int]], best: Best, k: int) -> None:
    """Add a segment's best documents for a query, given as `(term, weight)` pairs, to `best`."""
    documents = len(segment.ids)
    lists = [p for p in (segment.postings(*t) for t in query) if len(p[0])]
    short = [p for p in lists if len(p[0]) <= SHORT_SHARE * documents]
    walked = [p for p in lists if len(p[0]) > SHORT_SHARE * documents]
    if short:
        walked.append(_summed(short, documents))
    walked.sort(key=lambda p: int(p[1].max()))
    reach = np.cumsum([int(values.max()) for _, values in walked]).tolist()

    # A document scores at least what its part in a single list is, so the k-th largest part is a floor.
    floor = max([best.least, *(_kth_largest(values, k) for _, values in walked)])
    start = 0
    while start < documents:
        # Lists before `first` together stay below the floor: they name no candidates.
        first = next((i for i, r in enumerate(reach) if r >= floor), len(walked))
        ahead = [(places, values, int(np.searchsorted(places, start))) for places, values in walked[first:]]
        ahead = [x for x in ahead if x[2] < len(x[0])]
        if not ahead:
            return
        start = min(int(places[at]) for places, _, at in ahead)
        score = np.zeros(min(WINDOW, documents - start), dtype=np.int64)
        for places, values, at in ahead:
            stop = int(np.searchsorted(places, start + len(score)))
            score[places[at:stop] - start] += values[at:stop]
        rest = reach[first - 1] if first else 0
        found = np.flatnonzero(score >= max(floor - rest, 1))
        score = score[found]
        for i in range(first - 1, -1, -1):
            places, values = walked[i]
            at = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            score = score + np.where(places[at] == found + start, values[at], 0)
            keep = score >= floor - (reach[i - 1] if i else 0)
            found, score = found[keep], score[keep]
        if len(found):
            best.add(score, segment.ids[found + start])
            floor = max(floor, best.least)
        start += WINDOW


def _search(shared, k: int):
    """The best `k` documents among a task's rows for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of, queries, documents, terms = shared.value
        best = {item: Best(k) for item in queries}
        for texts, ids in _segments(batches):
            segment = Segment(texts, ids, number_of, documents, terms)
            for item, query in queries.items():
                search_segment(segment, query, best[item], k)
        items = pa.array([item for item, b in best.items() for _ in b.ids], pa.int64())
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(b, name) for b in best.values())]) for name in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([items, pa.array(columns[0], mask=columns[0] == _NO_ID), pa.array(columns[1])], names=["item_id", "doc_id", "score"])

    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[list[bytes]], list[int | None]]]:
    texts, ids, held = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py()
            if found := terms_of(text):
                texts.append(found)
                ids.append(i)
                held += len(text)
            if held >= SEGMENT_BYTES:
                yield texts, ids
                texts, ids, held = [], [], 0
    if texts:
        yield texts, ids


def _blocks(queries: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """The terms of each query, as many queries at a time as the tasks should hold."""
    block, held = {}, 0
    for item, texts in queries.groupBy("doc_id").agg(F.collect_set("text")).toLocalIterator():
        block[item] = {t for text in texts for t in terms_of(text.encode())}
        held += len(block[item])
        if held >= TERMS_AT_ONCE:
            yield block
            block, held = {}, 0
    if block:
        yield block


def _first(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """`(item_id, rank, doc_id, score)`: the `k` best documents for each query, best first."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = id_and_text(docs, id_col, text_col)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _blocks(id_and_text(queries, item_col, item_text_col)):
        number_of = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        counts = texts.select("text").mapInArrow(_count_terms(spark.sparkContext.broadcast(number_of)), "term long, n long")
        counted = dict(map(tuple, counts.groupBy("term").agg(F.sum("n")).collect()))
        documents, terms = counted.get(-1, 0), counted.get(-2, 0)
        weighed = {item: [(i, term_weight(documents, counted[i])) for i in map(number_of.get, sorted(ts)) if i in counted] for item, ts in block.items()}
        shared = spark.sparkContext.broadcast((number_of, weighed, documents, terms))
        found = found.union(texts.mapInArrow(_search(shared, k), "item_id long, doc_id long, score long").checkpoint())
        shared.unpersist()
    # Every task has up to k rows for a query; they are thinned out side by side before they meet.
    parted = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    best = _first(_first(parted, k, "item_id", "part").drop("rank"), k, "item_id")
    return best.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see which texts may leak its answers."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
