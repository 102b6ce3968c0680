"""Near copies against comparing every pair of documents. All texts are made up."""

import random
import re

import numpy as np
import pytest

from scrubframe.llm import near_copies
from scrubframe.llm.super_minhash import signatures


def _groups(rows, percent):
    """Number of shingles and smallest reachable id of each row; `rows` are `(id, text)` with distinct ids."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    find = lambda i: i if group[i] == i else find(group[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_root, b_root = sorted((find(a), find(b)))
                group[b_root] = a_root
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [85, 75])
def test_groups_match_comparing_all_pairs(spark, percent):
    rng = random.Random(percent)
    stock = [f"w{i}" for i in range(500)]
    shared = " ".join(rng.choices(stock, k=40))  # a passage of many otherwise different texts
    texts = [None, "", " \t\n", "one", "One", "a b c", "A\x1cb\u0085c d", "x " * 50_000]
    for _ in range(12):
        words = rng.choices(stock, k=rng.choice([4, 12, 80, 400]))
        texts += [" ".join(words), "\n".join(words).upper(), f"{shared} {' '.join(words[:9])}"]
        for changes in (1, 1, 2, 3, 5, 8):
            edited = list(words)
            for _ in range(changes):
                edited[rng.randrange(len(edited))] = rng.choice("pqrs")
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1, "n", True) for i, t in enumerate(texts)], "doc_id long, text string, size int, node string, kept boolean")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs.repartition(3), percent=percent).collect()}
    assert got == _groups(enumerate(texts), percent)


def test_rows_with_equal_and_missing_ids(spark):
    a, b = ("one two three four five six seven", "other words that are quite unlike the first ones")
    rows = [(5, a), (5, a), (3, b), (5, b), (7, a), (None, a), (None, "alone and without any id"), (None, None), (8, None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=str)
    expected = [(5, 3, 3, False), (5, 3, 3, False), (3, 5, 3, True), (5, 5, 3, False), (7, 3, 3, False), (None, 3, 3, False)]
    assert got == sorted([*expected, (None, 1, None, True), (None, 0, None, True), (8, 0, 8, True)], key=str)
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 7, 50, 2_000])
def test_signatures_keep_the_smallest_offers(n):
    """Signatures agree in about the share of places that the sets have in common, and don't depend on the other sets."""
    rng = np.random.default_rng(n)
    shift = max(1, n // 10)
    errors = []
    for _ in range(40):
        x = np.unique(rng.integers(0, 1 << 63, n + shift).astype(np.uint64))
        a, b = x[shift:], x[:-shift]
        both = signatures([a, np.zeros(0, np.uint64), b], 96)
        assert (both[[0]] == signatures([a], 96)).all() and len(set(both[0].tolist())) == 96
        errors.append((both[0] == both[2]).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
