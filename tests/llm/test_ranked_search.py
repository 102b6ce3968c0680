"""Ranked search against reference SQL and against scoring every document. All texts are made up."""

import os
import random
import re

import pytest
from oracle import assert_same_rows

from scrubframe.llm import ranked_search


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_benchmark_documents_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(ranked_search.documents_for_benchmark(spark, folder), ranked_search.RANKED_DOCUMENTS_SQL, folder)


def _score_all(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(i, terms(text)) for i, text in docs if terms(text)]
    total = sum(len(t) for _, t in texts)
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(terms(text))
    out = {}
    for item, wanted in items.items():
        weight = {t: ranked_search.term_weight(len(texts), sum(t in words for _, words in texts)) for t in wanted}
        scores = []
        for i, words in texts:
            m = 10 + 90 * len(words) * len(texts) // total
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in wanted)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        if scores:
            out[item] = [(i, -s) for s, _, _, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("k", [1, 3, 500])
def test_best_documents_match_scoring_all(spark, monkeypatch, k):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 10)  # several blocks of queries
    rng = random.Random(k)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}"
    docs = [(i, rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.choice([1, 8, 60])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,!"), (7, "W1 w2"), (7, "W1 w2"), (None, "w1 w2 w3"), (303, "é日本 É w1"), (304, "w1 " * 20_000)]
    queries = [(1, "w1 w2 w250"), (1, "W250 w7"), (2, "é w5 É"), (3, None), (4, "none of these"), (None, "w3"), (5, " ".join(f"w{i}" for i in range(300)))]
    # Other columns share names with the operator's own.
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, score int, part int").repartition(3)
    found = ranked_search.rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
    assert got == _score_all(docs, queries, k)
    assert ranked_search.rank_documents(table.limit(0), table.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0


def test_skipping_loses_nothing(monkeypatch):
    """Small windows and every split into short and long lists give the same best documents."""
    rng = random.Random(3)
    texts = [[b"%d" % min(int(rng.paretovariate(0.5)), 40) for _ in range(rng.randrange(1, 30))] for _ in range(400)]
    numbers = {b"%d" % i: i for i in range(41)}
    segment = ranked_search.Segment(texts, list(range(400)), numbers, 400, sum(map(len, texts)))
    for query in ([(i, 1 + i * i) for i in range(41)], [(1, 5), (40, 900)], [(3, 1)], [(39, 7), (1, 0)]):
        results = set()
        for window, share in [(2048, 0), (2048, 1), (7, 0.05), (1, 0.2), (50, 0)]:
            monkeypatch.setattr(ranked_search, "WINDOW", window)
            monkeypatch.setattr(ranked_search, "SHORT_SHARE", share)
            best = ranked_search.Best(5)
            ranked_search.search_segment(segment, query, best, 5)
            results.add((*best.ids.tolist(), *best.scores.tolist()))
        assert len(results) == 1 and results != {()}
