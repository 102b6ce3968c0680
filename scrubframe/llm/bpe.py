"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The encoder keeps an index from each mergeable pair to all its positions in the distinct words of a
batch. It takes the pair of lowest rank that occurs, joins it everywhere, and adds the pairs that the
new symbols form to the index. Words never influence each other, so this gives each word the merges
it would get alone.

Defined results: a null text is encoded like an empty one, to no ids, and decodes to an empty text.
Every input row gives one output row. Ids are stored as little-endian 32-bit integers in a binary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.word_cache import ROWS_OUT, WordCache, WordSplitter, byte_symbols, tokenizer_file
from scrubframe.llm.worker_memory import frugal
from scrubframe.llm.tables import id_and_text, read_table

_BREAK = -1
_JOINED = -2
_SHIFT = 20
# Words indexed together; an index of this size stays in the processor's cache.
WORDS_AT_ONCE = 10_000


class PairIndexEncoder:
    """Encodes words that `WordSplitter` made."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self._inner = [vocabulary[c] for c in byte_symbols()]
        self._last = [vocabulary[c + suffix] for c in byte_symbols()]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._pairs = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        self._joined = [vocabulary[a + b] for a, b in merges]
        self._rank = {a << _SHIFT | b: rank for rank, (a, b) in reversed(list(enumerate(self._pairs)))}

    def encode(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), WORDS_AT_ONCE):
            yield from self._encode_together(words[i : i + WORDS_AT_ONCE])

    def _encode_together(self, words: list[str]) -> list[bytes]:
        symbols = [_BREAK]
        for word in words:
            data = word.encode()
            symbols.extend(map(self._inner.__getitem__, data[:-1]))
            symbols.append(self._last[data[-1]])
            symbols.append(_BREAK)
        self._merge(symbols)
        left = np.array(symbols, dtype=np.int32)
        left = left[left != _JOINED]
        ends = (np.flatnonzero(left == _BREAK) * 4).tolist()
        data = left.astype("<u4").tobytes()
        return [data[a + 4 : b] for a, b in zip(ends, ends[1:])]

    def _merge(self, symbols: list[int]) -> None:
        rank_of, after, before = self._rank.get, list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        where: dict[int, list[int]] = {}
        for i, (a, b) in enumerate(zip(symbols, symbols[1:])):
            if (rank := rank_of(a << _SHIFT | b)) is not None:
                where.setdefault(rank, []).append(i)
        active = list(where)
        heapify(active)
        while active:
            rank = heappop(active)
            places = sorted(where.pop(rank))
            (left, right), joined = self._pairs[rank], self._joined[rank]
            for k, i in enumerate(places):
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                symbols[i], symbols[j] = joined, _JOINED
                follower = after[i] = after[j]
                before[follower] = i
                lower = False
                for p, q in ((before[i], i), (i, follower)):
                    formed = rank_of(symbols[p] << _SHIFT | symbols[q])
                    if formed is None:
                        continue
                    if formed in where:
                        where[formed].append(p)
                    else:
                        where[formed] = [p]
                        heappush(active, formed)
                    lower |= formed < rank
                if lower:  # this word has a pair that comes first; go on with the present one after it
                    if rest := places[k + 1 :]:
                        if rank not in where:
                            heappush(active, rank)
                        where.setdefault(rank, []).extend(rest)
                    break


def encode(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(doc_id, ids)`: the token ids of each whole text, without special tokens added."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(WordSplitter(tokenizer.value), PairIndexEncoder(tokenizer.value).encode)
        for batch in batches:
            for start, ids in cache.encode(batch.column("text")):
                rows = batch.column("doc_id").slice(start, len(ids))
                yield pa.RecordBatch.from_arrays([rows, pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(frugal(run), "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """`(doc_id, ids, text)`: adds the text that the ids spell, special tokens included.

    The tokenizer has no decoding rules of its own, so its tokens are joined with single spaces.
    """
    tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(tokenizer.value)
        names = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        token = [names.get(i, "").encode() for i in range(max(names) + 1)].__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                texts = [b" ".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in part.column("ids").to_pylist()]
                text = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(frugal(run), "doc_id long, ids binary, text string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for every document of `documents`."""
    decoded = decode(encode(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
