"""Corpus preparation: from raw documents to a mixed, tokenized training corpus.

`STAGES` lists the steps in order. Each takes `(spark, docs, sf_dir)` and returns a DataFrame with the
columns of `documents`; the last returns token ids instead. `run` stores every step's result as
Parquet and reads it back, so a failure later on repeats nothing before it.

Defined results: null and empty texts are not toxic, but have no language, so the second step drops them. Rows
that share an id, or have none, are dealt with as `keep_one_of_each_group` says; the other steps judge every row
alone. Without labels nothing is toxic, without stated languages none is wanted, and empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm import bpe, language, mixing, similarity_groups, toxicity
from scrubframe.llm.tables import BROADCAST_ROWS, read_table
from scrubframe.session import work_dir

TOXIC_FROM = 0.3
LANGUAGES = ("de", "en", "es", "fr")
LEAST_PROBABILITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar, learned from `labels`, scores as toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    toxic = toxicity.toxicity_column(model, spark)(F.col("text")) >= TOXIC_FROM
    return docs.filter(~toxic)


def keep_wanted_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Sequence[str] = LANGUAGES, least_probability: float = LEAST_PROBABILITY
) -> DataFrame:
    """Keep documents whose text is in a wanted language, whatever language they state, and store the one found.

    Texts in a language that no document states fit none of the known ones and get a low probability.
    """
    texts = docs.withColumn("_letters", language.letters(F.col("text")))
    model = language.fit_languages(texts, text_col="_letters")
    found = texts.withColumn("_found", language.language_column(model, spark, language.OUTSIDE)(F.col("_letters")))
    kept = found.filter(F.col("_found.lang").isin(*wanted) & (F.col("_found.score") >= least_probability))
    return kept.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Rows that share an id are one document. Rows without an id are known by their text instead; of their
    group, a document with an id stays if there is one.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("long"), by_text))
    copies = similarity_groups.similarity_groups(keyed, "_document").filter("doc_id != component_id").select(F.col("doc_id").alias("_document")).distinct().checkpoint()
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    kept = keyed.join(copies, "_document", "left_anti")
    repeated = kept.groupBy("_document").count().filter("count > 1").select("_document").checkpoint()
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    one_each = kept.join(repeated, "_document", "left_semi").groupBy("_document").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "_document", "left_anti").select(*docs.columns).union(one_each.select("row.*"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its weight."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return bpe.encode(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_wanted_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
