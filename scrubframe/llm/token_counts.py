"""Token counts under a unigram model, with one forward pass over a trie of distinct words.

A word costs the sum of its pieces' log-probabilities, and its tokens are the pieces of the cheapest
split. Words that begin alike share that work: each trie node keeps the best score and the number of
pieces of the text that leads to it, worked out once from the nodes above. The count at a word's last
node is the word's count, and a text's count is the sum over its words.

Piece probabilities follow the order of the public vocabulary by Zipf's law. White space ends a word,
and every word begins with the vocabulary's space mark.

Defined results: null, empty and blank texts have no tokens. A character without a piece counts as
its UTF-8 bytes. Of equally good splits the one with the shorter last piece counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from scrubframe.llm.tables import id_and_text, read_table

SPACE_MARK = "▁"
# A trie is dropped, and words still to come start a new one, when it has this many nodes.
MOST_NODES = 300_000
REMEMBERED = 400_000
_CODE_POINTS = 0x110000


def piece_scores(model_path: str | None = None) -> dict[str, float]:
    """Log-probability of every ordinary piece of a SentencePiece vocabulary, by its place in it."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [
        model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
    ]
    total = sum(1 / r for r in range(1, len(ordinary) + 1))
    return {piece: -log(r * total) for r, piece in enumerate(ordinary, 1)}


class ForwardTrie:
    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - 10.0
        self._clear()

    def _clear(self) -> None:
        self._child: dict[int, int] = {}
        self._best, self._tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Insert a word and return its number of tokens."""
        if len(self._best) > MOST_NODES:
            self._clear()
        child, best, tokens, score_of = self._child, self._best, self._tokens, self._scores.get
        node, path = 0, [0]
        for end, character in enumerate(word, 1):
            key = node * _CODE_POINTS + ord(character)
            node = child.get(key, -1)
            if node < 0:
                node = child[key] = len(best)
                above = path[-1]
                top, pieces = best[above] + self._unknown, tokens[above] + len(character.encode("utf-8", "surrogatepass"))
                for start in range(end - 1, max(-1, end - self._longest - 1), -1):
                    score = score_of(word[start:end])
                    if score is not None and best[path[start]] + score > top:
                        top, pieces = best[path[start]] + score, tokens[path[start]] + 1
                best.append(top), tokens.append(pieces)
            path.append(node)
        return tokens[node]


def count_tokens(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(doc_id, n_words, n_tokens)` for every whole text."""
    shipped = docs.sparkSession.sparkContext.broadcast(piece_scores(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = ForwardTrie(shipped.value), {}
        for batch in batches:
            if len(known) > REMEMBERED:
                known = {}
            new: set[str] = set()
            for text in batch.column("text"):
                new.update((text.as_py() or "").split())
            for word in sorted(new - known.keys()):
                known[word] = trie.count(SPACE_MARK + word)
            words, tokens = [], []
            for text in batch.column("text"):
                counts = list(map(known.__getitem__, (text.as_py() or "").split()))
                words.append(len(counts)), tokens.append(sum(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"]
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document of `documents`."""
    return count_tokens(read_table(spark, data_dir, "documents"))
