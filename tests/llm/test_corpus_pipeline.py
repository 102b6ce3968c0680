"""The steps of the corpus pipeline. All texts and labels are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_toxic_documents_go_and_clean_ones_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rates = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect()
    rates = dict(map(tuple, rates))
    assert rates[1] < 0.5 and rates[0] > 0.95


def test_one_row_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "changed"])
    other, third = " ".join(reversed(words)), " ".join(words[::2] + words[1::2])
    rows = [(7, text, "a"), (7, text, "b"), (9, near, "a"), (None, text, "a"), (12, other, "a"), (12, other, "a"), (None, third, "b"), (None, third, "a")]
    rows += [(20, None, "a"), (21, "", "a"), (22, "", "a")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), "").select("doc_id", "text", "source").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, text, "a"), (12, other, "a"), (None, third, "a"), (20, None, "a"), (21, "", "a"), (22, "", "a")], key=str)


def test_mix_repeats_whole_documents(spark):
    docs = _docs(spark, [(i, "some words " * (1 + i % 5), "abc"[i % 3]) for i in range(300)])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = mixed.groupBy("doc_id", "text").count().collect()
    assert max(r["count"] for r in counts) == 2 and len(counts) <= 300
    total = lambda rows: rows.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert total(mixed) == pytest.approx(1.5 * total(docs), rel=0.05)


def test_tokens_are_the_librarys(spark):
    rows = [(1, "Some words, and more.", "a"), (2, None, "a"), (3, "ünï日本", "a"), (3, "again", "a")]
    found = corpus_pipeline.tokenize(spark, _docs(spark, rows), "").collect()
    expected = [(i, _library().encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(expected)
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_run_and_empty_tables(spark, tmp_path):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, small)
    assert 0 < result.count() and result.filter("n_tokens > 0").count() > 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
