"""Runs of words against a search by every period. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from scrubframe.llm import periodic_runs
from scrubframe.llm.suffix_tree import SuffixTree


def _all_runs(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(6, 4 * period) and not any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period)):
                out.append((start, length, period))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    words = []
    for _ in range(rng.randrange(5)):
        phrase = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 9))]
        words += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 50)]
    return [f"w{w}" for w in words]


def test_runs_match_every_period():
    rng = random.Random(1)
    for _ in range(2_000):
        words = _repetitive(rng)
        runs, collapsed = periodic_runs.text_runs("\t".join(words).encode())
        expected = _all_runs(words)
        assert list(map(tuple, runs.tolist())) == expected
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in expected)]
        assert collapsed.decode() == " ".join(kept)


@pytest.mark.parametrize("kinds", [1, 2, 50])
def test_suffix_tree_order_and_extensions(kinds):
    rng = random.Random(kinds)
    text = [rng.randrange(1, kinds + 1) for _ in range(60)]
    tree = SuffixTree(text)
    suffixes = [[*text, 0][i:] for i in range(61)]
    assert np.argsort(tree.rank).tolist() == sorted(range(61), key=suffixes.__getitem__)
    opposite = [[-x if x else -kinds - 1 for x in s] for s in suffixes]
    assert np.argsort(tree.reverse_rank()).tolist() == sorted(range(61), key=opposite.__getitem__)
    a, b = np.array([(i, j) for i in range(61) for j in range(61) if i != j]).T
    shared = [next(k for k, (x, y) in enumerate(zip(suffixes[i], suffixes[j])) if x != y) for i, j in zip(a, b)]
    assert tree.common(a, b).tolist() == shared


def test_summary_of_odd_texts(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    phrase = " ".join(f"p{i}" for i in range(300))
    texts = {
        1: (None, (0, None, None, None, None, sha(""), sha(""))),
        2: (" \n", (0, None, None, None, None, sha(""), sha(""))),
        3: ("a b a b a", (0, None, None, None, None, sha(""), sha("a b a b a"))),
        4: ("x A b\tA b A  b A b y", (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x A b y"))),
        5: ("a a a a a a b b b b b b", (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("a b"))),
        6: (f"{phrase} " * 40, (1, 0, 12_000, 300, 40_000, sha("0,12000,300\n"), sha(phrase))),
        7: ("é é " * 6, (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("é é"))),  # a non-breaking space is part of a word
    }
    rows = [(i, text, "clash") for i, (text, _) in texts.items()] + [(None, "a", "clash"), (4, texts[4][0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [tuple(r) for r in periodic_runs.run_summary(docs).collect()]
    expected = [(i, *result) for i, (_, result) in texts.items()] + [(None, 0, None, None, None, None, sha(""), sha("a")), (4, *texts[4][1])]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0
