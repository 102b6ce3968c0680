"""Token ids of a corpus in grammar-compressed files, in ascending document order.

`write_token_files` encodes every text with the tokenizers library, ends it with `END_ID` and writes
a Parquet table with one row per block of documents: the documents' ids and lengths, the grammar's
rules with the number of ids that each expands to, and its symbols (see `grammar`). `read_token_files`
gives the ids back by document. `read_documents` finds the blocks of a few documents by the ids that
each block spans and expands only the symbols that cover them.

Defined results: a null text counts as empty and holds only the end id. Documents without an id come
first. Documents that share an id keep a row each. A document longer than a block fills one alone.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Collection, Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubframe.llm.word_cache import ROWS_OUT, WordCache, WordSplitter, byte_symbols, tokenizer_file
from scrubframe.llm.grammar import Grammar, compress
from scrubframe.llm.tables import id_and_text, read_table
from scrubframe.llm.worker_memory import frugal
from scrubframe.session import work_dir

END_ID = 2
BLOCK_IDS = 1_000_000
# Bytes of text encoded together; a longer text is encoded alone.
TEXT_AT_ONCE = 8_000_000

_SCHEMA = pa.schema(
    [
        ("part", pa.int64()),
        ("block", pa.int64()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("terminals", pa.int64()),
        ("rules", pa.binary()),
        ("expanded", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


class _WordEncoder:
    """Encodes words that `WordSplitter` made, with the model of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        self._model = Tokenizer.from_str(tokenizer_json).model
        self.n_ids = max(json.loads(tokenizer_json)["model"]["vocab"].values()) + 1
        self._symbol = dict(enumerate(byte_symbols()))

    def encode(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            # Printable ASCII characters stand for themselves; of all others each byte has its own.
            plain = word.isascii() and word.isprintable()
            tokens = self._model.tokenize(word if plain else word.encode().decode("latin-1").translate(self._symbol))
            yield struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])


class _TextEncoder:
    """Encodes columns of texts; words never reach over a space, so what stands between spaces is encoded once a part."""

    def __init__(self, tokenizer_json: str):
        splitter, encoder = WordSplitter(tokenizer_json), _WordEncoder(tokenizer_json)
        self._cache = WordCache(splitter, encoder.encode)
        self._apart = not any(" " in token for token in splitter.special)
        self.terminals = max(encoder.n_ids, END_ID + 1, *(i + 1 for i in splitter.special.values()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        if not self._apart:
            yield from (ids for _, part in self._cache.encode(texts) for ids in part)
            return
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + TEXT_AT_ONCE, side="right")), start + 1)
            yield from self._encode_part(texts.slice(start, stop - start))
            start = stop

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        pieces = pc.split_pattern(texts.fill_null(""), " ")
        named = pieces.flatten().dictionary_encode()
        ids = pa.array([x for _, part in self._cache.encode(named.dictionary) for x in part], pa.large_binary()).take(named.indices)
        places = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        bounds = places[np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])].tolist()
        data = b"".join([ids.buffers()[2] or b""])
        yield from (data[a:b] for a, b in zip(bounds, bounds[1:]))


@lru_cache(maxsize=1)
def _text_encoder(tokenizer_json: str) -> _TextEncoder:
    """Made once in each worker process, so a task knows the words that earlier tasks there have met."""
    return _TextEncoder(tokenizer_json)


def _block(part: int, number: int, doc_ids: list, ids: list[bytes], terminals: int) -> pa.RecordBatch:
    grammar = compress(np.frombuffer(b"".join(ids), "<u4"), terminals, END_ID)
    lengths = [len(x) // 4 for x in ids]
    known = [x for x in doc_ids if x is not None]
    packed = (x.astype("<u4").tobytes() for x in (grammar.rules, grammar.expanded, grammar.symbols))
    row = (part, number, min(known, default=None), max(known, default=None), doc_ids, lengths, terminals, *packed)
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SCHEMA)], schema=_SCHEMA)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every document and write the id blocks to the new folder `path`."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder, end = _text_encoder(shipped.value), END_ID.to_bytes(4, "little")
        part, number, doc_ids, ids, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, x in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                if ids and held + len(x) > 4 * BLOCK_IDS:
                    yield _block(part, number, doc_ids, ids, encoder.terminals)
                    doc_ids, ids, held, number = [], [], 0, number + 1
                doc_ids.append(doc_id), ids.append(x + end)
                held += len(x) + 4
        if ids:
            yield _block(part, number, doc_ids, ids, encoder.terminals)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    columns = "part long, block long, first_doc long, last_doc long, doc_ids array<long>, lengths array<long>, terminals long"
    ordered.mapInArrow(frugal(run), f"{columns}, rules binary, expanded binary, symbols binary").write.parquet(path)


_DOCUMENT = "part long, block long, doc_id long, start long, ids binary"


def _documents(block: dict, rows: list[int], starts: np.ndarray, ids: list[bytes]) -> pa.RecordBatch:
    columns = [[block["part"]] * len(rows), [block["block"]] * len(rows), [block["doc_ids"][i] for i in rows], starts[rows]]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names=["part", "block", "doc_id", "start", "ids"]
    )


def _read_blocks(wanted: frozenset[int] | None = None):
    """Read all documents of the blocks, or the wanted ones alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {f.name: batch.column(f.name)[row].as_py() for f in _SCHEMA}
                rules, expanded, symbols = (np.frombuffer(x[c], "<u4").astype(np.int64) for c in ("rules", "expanded", "symbols"))
                grammar, starts = Grammar(x["terminals"], rules.reshape(-1, 2), expanded, symbols), np.cumsum([0, *x["lengths"]])
                if wanted is not None:
                    rows, ends = [i for i, doc_id in enumerate(x["doc_ids"]) if doc_id in wanted], grammar.ends()
                    for i in rows:
                        yield _documents(x, [i], starts, [grammar.ids(starts[i], starts[i + 1], ends).tobytes()])
                    continue
                data = grammar.expand(symbols).tobytes()
                for i in range(0, len(x["doc_ids"]), ROWS_OUT):
                    rows = list(range(i, min(i + ROWS_OUT, len(x["doc_ids"]))))
                    yield _documents(x, rows, starts, [data[4 * starts[i] : 4 * starts[i + 1]] for i in rows])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`(part, block, doc_id, start, ids)`: each document's ids; `start` counts from its block's first id."""
    return spark.read.parquet(path).mapInArrow(frugal(_read_blocks()), _DOCUMENT)


def read_documents(spark: SparkSession, path: str, doc_ids: Collection[int]) -> DataFrame:
    """The same rows for a few documents; ids that are not in the files give none."""
    spans = [(F.col("first_doc") <= i) & (F.col("last_doc") >= i) for i in doc_ids]
    blocks = spark.read.parquet(path).filter(reduce(or_, spans, F.lit(False)))
    return blocks.mapInArrow(frugal(_read_blocks(frozenset(doc_ids))), _DOCUMENT)


def with_corpus_positions(docs: DataFrame, path: str) -> DataFrame:
    """Turn the `start` of rows read from `path` into the number of ids all documents before it have.

    Lengths are added up in two steps, within a file and over the files, so no task sees all blocks.
    Drop or digest the ids first: rows are joined with the sums.
    """
    blocks = docs.sparkSession.read.parquet(path)
    sizes = blocks.select("part", "block", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("n"))

    def before(*part: str, order: str):
        earlier = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(order="part").alias("before_part"))
    offsets = sizes.join(parts, "part").select("part", "block", (F.col("before_part") + before("part", order="block")).alias("before"))
    placed = docs.join(offsets, ["part", "block"]).withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("part", "block", "before")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of `documents` to files and report position, length and checksum of each from them."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    digests = read_token_files(spark, path).select("part", "block", "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
    return with_corpus_positions(digests, path)
