"""The corpus operators against brute force, the libraries they follow, exact round trips and held-out rows.

All texts, URLs and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from scrubframe.llm import bpe, fingerprints, grammar, language, mixing, neighbours, similarity_groups, token_counts, token_files, toxicity, url_filter

ODD_TEXTS = [None, "", " \t\n", "one", "One", "a b c", "Ünïcödé ΑΣ 日本 é <|endoftext|>x", "don't " * 3000, "A\x1cb\u0085c d"]


def _words(rng, n, stock=400):
    return [f"w{rng.randrange(stock)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, shared passages and odd ones; an extra column has a name that operators use too."""
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = _words(rng, rng.choice([4, 5, 30, 200]))
        texts += [" ".join(words), " ".join(words).upper()]
        for share in (0.02, 0.05, 0.4):
            edited = [rng.choice("pqrs") if rng.random() < share else w for w in words]
            texts.append(" ".join(edited))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int").repartition(3)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_similarity_groups_match_brute_force(docs):
    sets = {}
    for i, text in _texts(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups.similarity_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similarity_groups.similarity_groups(docs.limit(0)).count() == 0


def test_bpe_matches_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = _texts(docs)
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    path = f"{tmp_path}/ids"
    token_files.write_token_files(docs, path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = token_files.read_token_files(spark, path)
    got = token_files.with_corpus_positions(got.withColumn("crc", F.crc32("ids")).drop("ids"), path)
    at, expected = 0, {}
    for i, text in sorted(_texts(docs).items()):
        ids = library.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        expected[i] = (at, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert {r.doc_id: (r.start, r.crc) for r in got.collect()} == expected
    chosen = sorted(expected)[3::40]
    alone = token_files.read_documents(spark, path, [*chosen, -5]).select("doc_id", F.crc32("ids").alias("crc")).collect()
    assert {r.doc_id: r.crc for r in alone} == {i: expected[i][1] for i in chosen}
    assert token_files.read_documents(spark, path, []).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 60, 20_000])
def test_grammar_reads_any_range(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 999)
    ids[n // 3 : n // 2] = 7
    packed = grammar.compress(ids, 1000, 2)
    assert packed.ids().tolist() == ids.tolist()
    for a, b in [(0, 5), (n // 4, n // 2), (n - 1, n + 3)]:
        assert packed.ids(max(a, 0), b).tolist() == ids[max(a, 0) : b].tolist()
    assert n < 20_000 or len(packed.symbols) < n


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(5)
    passage = rng.integers(3, 900, 700)
    parts = [x for _ in range(30) for x in (rng.integers(3, 60, 300), passage, [2])]
    ids = np.concatenate([*parts, np.full(999, 7)])
    packed = grammar.compress(ids, 1000, 2)
    assert packed.ids().tolist() == ids.tolist()
    assert packed.expanded.max() >= 500 and 2 not in packed.rules
    uses, last = defaultdict(int), {}
    for i, pair in enumerate(zip(packed.symbols.tolist(), packed.symbols[1:].tolist())):
        if 2 not in pair and last.get(pair) != i - 1:
            uses[pair], last[pair] = uses[pair] + 1, i
    assert max(uses.values()) < grammar.LEAST_USES


def test_token_counts_match_a_unigram_tokenizer(docs):
    scores = token_counts.piece_scores()
    unigram = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    texts = _texts(docs)
    for r in token_counts.count_tokens(docs).collect():
        words = [unigram.encode(token_counts.SPACE_MARK + w).ids for w in texts[r.doc_id].split()]
        assert r.n_words == len(words)
        if not any(0 in w for w in words):
            assert r.n_tokens == sum(map(len, words))


def test_fingerprints_of_edits_and_neighbours(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.select("doc_id", "text")).collect()}
    texts = _texts(docs)
    ids = sorted(texts)
    assert sorted(rows) == ids
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    by_text = defaultdict(set)
    for place, i in enumerate(ids):
        text, following, r = texts[i], ids[(place + 1) % len(ids)], rows[i]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + texts[following][:quarter]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == 1 - apart(r.fingerprint, rows[following].fingerprint) / 128
        assert r.near_edited == 1 - apart(r.fingerprint, r.edited_fingerprint) / 128
        near = sum(apart(r.fingerprint, x.fingerprint) <= fingerprints.RADIUS for x in rows.values()) - 1
        assert r.near_documents == (near if i % 20 == 0 else None)
        by_text[text].add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_fingerprint_search_names_near_copies(spark):
    rng = random.Random(1)
    words = _words(rng, 80)
    texts = [" ".join(words), " ".join([*words[:40], "changed", *words[41:]]), " ".join(_words(rng, 80))]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].near_documents == 1 and rows[0].near_fingerprints == [rows[1].fingerprint] != [rows[0].fingerprint]

    flipped = [(n, sum(1 << b for b in rng.sample(range(128), n))) for n in (1, 9, 26, 27, 28, 29) for _ in range(30)]
    halves = lambda x: [h - (h >> 63 << 64) for h in (x >> 64, x & (1 << 64) - 1)]
    stored = spark.createDataFrame([halves(x) for _, x in flipped], "bits0 long, bits1 long")
    found = fingerprints.near_fingerprints(stored, spark.createDataFrame([(0, 0)], "bits0 long, bits1 long"), 27).first()
    assert found.near == 4 * 30 and found.found == sorted({f"{x:032x}" for n, x in flipped if n <= 27})


def test_fingerprints_keep_identical_rows(spark):
    rows = [(20, "a b c")] * 4 + [(None, "d e")] * 3 + [(21, "a b c")]
    got = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0] * 3 + [20] * 4 + [21]
    assert {r.near_documents for r in got if r.doc_id == 20} == {4}


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == docs.count()
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        s = sums[r.source]
        s[0], s[1], s[2], s[3] = s[0] + r["size"], r.target, s[2] + r["size"] * r.copies, max(s[3], r["size"])
        assert 0 <= r.copies <= 2
    total = sum(s[0] for s in sums.values())
    assert sum(s[1] for s in sums.values()) == pytest.approx(min(1.5 * total, 2 * total))
    for size, target, taken, largest in sums.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= largest
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 8)) * rng.random((300, 1))
    points[40:70] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (920, []), (940, [0.0] * 8), (960, [float("nan")] * 8), (980, [1.0, None] * 4), (None, [1.0] * 8), (1000, [1.0, 2.0]), (1001, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(neighbours.build_index(table, 5).checkpoint(), table.filter("vec_id % 20 = 0"), 5).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {*range(0, 300, 20), 1000} and got[1000] == [(1001, 5.0)]
    hits = 0
    for q in range(0, 300, 20):
        scores = (points * points[q]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        hits += len({i for i, _ in got[q]} & {i for _, i in best})
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in got[q])
    assert hits >= 0.9 * 5 * 15


def test_url_verdicts(spark):
    urls = {
        1: ("https://www.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("http://m.example.com/en/2", "m.example.com", "/en/2", "example.com/en/", "block"),
        3: ("http://notexample.com/en/#a", "notexample.com", "/en/", "com/", "allow"),
        4: ("http://a.net/fr/9", "a.net", "/fr/9", "net/fr/", "block"),
        5: ("http://bigcasino.org/en/1", "bigcasino.org", "/en/1", None, "block"),
        6: ("http://gardenhouse.org/en/1", "gardenhouse.org", "/en/1", None, "allow"),
        7: (None, "", "", None, "allow"),
        8: ("no address", "", "", None, "allow"),
    }
    rows = [(i, u[0], "<p>big garden house big garden house</p>") for i, u in urls.items()]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: u[1:] for i, u in urls.items()}
    words = {r.page_id: r.host_words for r in got}
    assert words[5] == ["big", "casino"] and words[6] == ["garden", "house"]


@pytest.mark.parametrize("times", [1, 10, 100, 10_000])
def test_names_split_alike_however_many_pages(spark, times):
    seen = {"be": 5132, "t": 2592, "por": 825, "n": 5014, "best": 78, "the": 1_137_186}
    counts = spark.createDataFrame([(w, n * times) for w, n in seen.items()], "word string, n long")
    hosts = spark.createDataFrame([("bet.com",), ("bestporn.com",), ("qube.com",)], "host string")
    got = dict(map(tuple, url_filter.segment_hosts(hosts, counts, ["bet", "porn"]).collect()))
    assert got == {"bet.com": ["bet"], "bestporn.com": ["best", "porn"], "qube.com": ["qube"]}


def test_language_and_toxicity_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    marked = toxicity.document_toxicity(spark, sf001).filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = dict(map(tuple, marked))
    assert rates[1] > 0.5 and rates[0] < 0.05


def test_only_wanted_languages_are_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    german = docs.filter("lang = 'de' and n_chars > 500").select("text").first().text
    added = [
        (-1, "Il governo ha annunciato ieri nuove misure per sostenere le famiglie e le piccole imprese del paese.", None),
        (-2, "Правительство объявило вчера о новых мерах поддержки семей.", "en"),
        (-3, german, "en"),
        (-4, "12 + 30", "en"),
    ]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(added, "doc_id long, text string, lang string"))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_wanted_languages(spark, rows, sf001).collect()}
    assert {i: lang for i, lang in kept.items() if i < 0} == {-3: "de"}
    assert len(kept) - 1 >= 0.995 * docs.count()
    some = corpus_pipeline.keep_wanted_languages(spark, rows, sf001, wanted=["fr"]).select("lang").distinct().collect()
    assert [r.lang for r in some] == ["fr"]


def test_classifiers_on_odd_texts(spark, docs):
    model = language.fit_languages(docs)
    found = {r.doc_id: r.x for r in docs.select("doc_id", language.language_column(model, spark)(F.col("text")).alias("x")).collect()}
    assert [tuple(found[i]) for i in range(3)] == [("und", 0.0)] * 3 and found[3].lang == "en"
    assert language.fit_languages(docs.limit(0)).predict("text") == ("und", 0.0)
    empty = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.score(None) == empty.score("") < 0.3
    aimed = toxicity.ToxicityModel({"oaf": 6.0})
    assert aimed.score("you oaf") > aimed.score("an oaf") > aimed.score("he said oaf") > aimed.score("a friend")
    assert aimed.score("not an oaf") < aimed.score("an oaf")


@pytest.mark.parametrize("lengths", ["equal", "normal", "unequal"])
def test_neighbours_recall_on_full_shards(spark, lengths):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2 * neighbours.SHARD_VECTORS, 48))
    if lengths == "equal":
        points /= np.linalg.norm(points, axis=1)[:, None]
    if lengths == "unequal":
        points *= np.exp(rng.normal(size=(len(points), 1)))
    table = spark.createDataFrame(enumerate(points.tolist()), "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(neighbours.build_index(table, 20).checkpoint(), table.filter("vec_id % 100 = 0"), 20).collect():
        found[r.query_id].add(r.vec_id)
    right = 0
    for i in range(0, len(points), 100):
        scores = points @ points[i]
        scores[i] = -np.inf
        right += len(found[i] & set(np.argsort(-scores)[:20].tolist()))
    assert right >= 0.9 * 20 * len(found)
