"""Text between spaces is taken apart and encoded once, and pairs are grouped alike however many positions there are."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scrubframe.llm import grammar, token_files
from scrubframe.llm.word_cache import WordSplitter, tokenizer_file


def test_pieces_are_encoded_once(monkeypatch):
    taken, words = [], WordSplitter.words
    monkeypatch.setattr(WordSplitter, "words", lambda self, text: taken.append(text) or words(self, text))
    # Made-up texts for the test.
    texts = ["it's a test, it's  a test,", None, "", " ", "Été a\x85test,\x1cΣΑΣ ́x", "a<|endoftext|>test,"] * 50
    encoder = token_files._TextEncoder(tokenizer_file())
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))]
    library = Tokenizer.from_str(tokenizer_file())
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(taken) == len(set(taken)) == len({piece for t in texts for piece in (t or "").split(" ")})


def test_a_process_makes_one_encoder():
    assert token_files._text_encoder(tokenizer_file()) is token_files._text_encoder(tokenizer_file())


def test_pairs_too_large_to_sort_with_their_positions():
    pair, at = np.array([7, 3, 7, 3, 7]), np.arange(5)
    small, large = grammar._by_pair(pair, at), grammar._by_pair(pair + (1 << 61), at)
    assert small[0].tolist() == (large[0] - (1 << 61)).tolist() == [3, 3, 7, 7, 7]
    assert small[1].tolist() == large[1].tolist() == [1, 3, 0, 2, 4]
