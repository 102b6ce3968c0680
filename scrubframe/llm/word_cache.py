"""Token ids of whole texts, put together from the ids of their words.

The tokenizer splits a text into words and encodes each alone, so a text's ids are those of its words
laid end to end. A task remembers the ids of words it has met lately, up to a number of bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Bytes of words and their ids in one generation; a task remembers two.
GENERATION_BYTES = 32_000_000
# What a word takes beside its text and ids.
_ENTRY_BYTES = 180
# Bytes of text taken apart together; a longer text is taken alone.
TEXT_AT_ONCE = 1_000_000
# Rows per output batch; a row holds all ids of a text.
ROWS_OUT = 1_000

# Below U+0180 all characters are composed Latin letters and signs that every Unicode version treats alike.
_SURE = [chr(i) for i in range(0x180)]
_UNSURE = re.compile(f"[^{_SURE[0]}-{_SURE[-1]}]")
_CHUNK = regex.compile(r"\S+")


def _spelled_out(pattern: str) -> str:
    """A pattern for sure characters that names each letter and number, which the faster `re` can match."""
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(name, "".join(c for c in _SURE if regex.match(name, c)))
    return pattern


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default `word_bpe_49k.json` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordSplitter:
    """Splits texts into the lower-cased words that the tokenizer encodes one by one."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if spec["model"]["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("only byte-level BPE tokenizers that lower-case and drop white space are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._word = re.compile(_spelled_out(steps[0]["pattern"]["Regex"]))
        # Words are only split here, which takes no vocabulary.
        self._library = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self._byte = {c: b for b, c in enumerate(byte_symbols())}

    def words(self, text: str) -> list[str | int]:
        """Words of a text in the order they stand; special tokens as their ids."""
        if self.special and "<" in text and self._at_special.search(text):
            out: list[str | int] = []
            for part in self._at_special.split(text):
                out.extend([self.special[part]] if part in self.special else self._plain_words(part))
            return out
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or not _UNSURE.search(text):
            return self._word.findall(text.lower())
        return [word for chunk in _CHUNK.findall(text) for word in self._chunk_words(chunk)]

    def _chunk_words(self, chunk: str) -> list[str]:
        if not _UNSURE.search(chunk):
            return self._word.findall(chunk.lower())
        # Classes, cases and compositions of other characters depend on the library's Unicode version.
        words = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(chunk))
        return [bytes(map(self._byte.__getitem__, word)).decode() for word, _ in words]


class WordCache:
    """`encode_words` turns a list of distinct words into their ids as little-endian 32-bit integers.

    Words are kept in two generations. A full one becomes the older one, and what is still in use moves on
    from there, so frequent words stay while the many that occur once are forgotten.
    """

    def __init__(self, splitter: WordSplitter, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._splitter, self._encode_words = splitter, encode_words
        self._known: dict[str | int, bytes] = {}
        self._next_generation()

    def _next_generation(self) -> None:
        self._older = self._known
        self._known = {i: i.to_bytes(4, "little") for i in self._splitter.special.values()}
        self._held = 0

    def _learn(self, words: set[str | int]) -> None:
        """Make sure that all of these words are known."""
        if self._held > GENERATION_BYTES:
            self._next_generation()
        unknown = words.difference(self._known)
        found = {word: self._older[word] for word in unknown if word in self._older}
        new = list(unknown.difference(found))
        found.update(zip(new, self._encode_words(new), strict=True))
        self._known.update(found)
        self._held += _ENTRY_BYTES * len(found) + sum(map(len, found)) + sum(map(len, found.values()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        """`(first row, ids of each text from there)` for parts of a column; a null text has no ids."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            fitting = int(np.searchsorted(ends, before + TEXT_AT_ONCE, side="right"))
            stop = min(max(fitting, start + 1), start + ROWS_OUT)
            split = [self._splitter.words(text or "") for text in texts.slice(start, stop - start).to_numpy(zero_copy_only=False)]
            self._learn(set().union(*split))
            yield start, [b"".join(map(self._known.__getitem__, words)) for words in split]
            start = stop
