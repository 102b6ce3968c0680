"""Passages that repeat one phrase over and over, found exactly, and texts with the repeats taken out.

A run is a stretch of words in which each word equals the one `period` words before it, for the smallest
such period, and which no neighbouring word continues. Runs of at least `max(LEAST_WORDS, TIMES * period)`
words are found in whole texts, for every period:

1. A phrase can only repeat where groups of 1, 2, 4, ... words come again soon after. `repetitive` marks
   stretches that hold every run whole; most texts have none and are done.
2. For each such stretch, suffix trees of it and of its reversal tell how far two places agree to the
   right and to the left. One period of every run is the longest Lyndon word from its first word on, by
   the order of the words or by the opposite one. So the two Lyndon words from each word are extended both
   ways, and those that stay periodic for long enough are the runs.

Memory grows with the longest repetitive stretch of one text, by about 1 KB a word.

Defined results: null, empty and wordless texts have no runs and collapse to an empty text. Every input
row gives one output row, also rows with equal or no ids; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubframe.llm.suffix_tree import SuffixTree
from scrubframe.llm.tables import id_and_text

LEAST_WORDS = 6
TIMES = 4
# Bytes of text per output batch.
BYTES_OUT = 4_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repetitive(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches `(start, stop)`, apart from each other, of which one holds each run whole.

    A run with a period from `size` to `2 * size - 1` has over `2 * size` places in a row where the next
    `size` words come again less than `2 * size` words later. Groups of words are named by the pair of
    names of their halves, and only groups that occur twice are looked at further.
    """
    n, size = len(words), 1
    name, places = words.astype(np.int64), np.arange(n)
    marks = np.zeros(n + 1, dtype=np.int64)
    while len(places) and max(LEAST_WORDS, TIMES * size) <= n:
        order = np.argsort(name, kind="stable")
        name, places = name[order], places[order]
        again = name[1:] == name[:-1]
        near = np.sort(places[:-1][again & (np.diff(places) < 2 * size)])
        if len(near):
            first = np.flatnonzero(np.r_[True, np.diff(near) > 1])
            last = np.r_[first[1:], len(near)] - 1
            enough = last - first + 1 >= max(LEAST_WORDS - 1, 2 * size + 1)
            np.add.at(marks, near[first[enough]], 1)
            np.add.at(marks, np.minimum(near[last[enough]] + 3 * size - 1, n), -1)
        twice = np.r_[again, False] | np.r_[False, again]
        names = np.full(n + size, -1)
        names[places[twice]] = np.cumsum(np.r_[True, ~again])[twice]
        places = np.flatnonzero(names[:n] >= 0)
        places = places[names[places + size] >= 0]
        name = names[places] * (n + 1) + names[places + size]
        size *= 2
    inside = np.r_[False, np.cumsum(marks)[:n] > 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank. The last place has the smallest and none after it."""
    out, open_places, ranks = [0] * len(rank), [], rank.tolist()
    for i, r in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out[:-1], dtype=np.int64)


def runs_in(words: np.ndarray) -> np.ndarray:
    """Rows `(start, length, period)` of all runs in a sequence of word numbers, by start, then period."""
    symbols = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    n = len(symbols)
    tree, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (tree.rank, tree.reverse_rank()):
        begin, end = np.arange(n), _next_smaller(rank)
        start = begin - back.common(n - begin, n - end)
        found.append(np.stack([start, end + tree.common(begin, end) - start, end - begin], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, TIMES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(text: bytes | None) -> tuple[np.ndarray, bytes]:
    """The runs of a UTF-8 text, and the text with one period left of each, its words joined by spaces."""
    words = (text or b"").split()
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    parts = [runs_in(numbers[a:b]) + (a, 0, 0) for a, b in repetitive(numbers)]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *parts])
    if len(runs):
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
    return runs, b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, runs, texts, held = [], [], [], 0
        for i, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
            found, collapsed = text_runs(text.as_py())
            ids.append(i.as_py()), runs.append(found), texts.append(collapsed)
            held += len(collapsed)
            if held >= BYTES_OUT:
                yield _as_batch(ids, runs, texts)
                ids, runs, texts, held = [], [], [], 0
        yield _as_batch(ids, runs, texts)


def _as_batch(ids: list, runs: list[np.ndarray], texts: list[bytes]) -> pa.RecordBatch:
    ends = pa.array(np.cumsum([0, *map(len, runs)], dtype=np.int32))
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(_RUN))
    columns = [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, structs), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(doc_id, runs, collapsed)`: all runs of each text by start, then period, and the text without the repeats."""
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # Of equally long runs the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
