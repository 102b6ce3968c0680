"""Language identification: multinomial naive Bayes over hashed character n-grams.

Lower-cased texts are read as code points; every run of 1 to 3 of them falls on one of `BUCKETS`
slots. The matrix of log-probabilities, one column per language, is broadcast (its size depends on
the number of languages alone), and the counts of a batch of texts are multiplied with it in numpy.

Defined results: a text that is null or has no letter is `und` with score 0, as is every text when
no row has a language to learn from. Long texts are read whole, in slices. Ties go to the language
that sorts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.samples import bounded_sample
from scrubframe.llm.tables import id_bucket, read_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Rows of each language that the model is fitted on.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
# Mean log-probability of an n-gram in a language that the model doesn't know, for texts reduced to their
# letters. Of 2,413 held-out texts all fit their own language better; with that language left out of
# the model, 25 did so with another.
OUTSIDE = -7.4
_SLICE_CHARS = 1 << 18
_LETTER = regex.compile(r"\p{L}")


def _slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of a text, in slices that overlap so that no n-gram is lost or repeated."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for n in ORDERS:
        for start in range(0, len(codes) - n + 1, _SLICE_CHARS):
            part = codes[start : start + _SLICE_CHARS + n - 1]
            mixed = np.full(len(part) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                mixed = (mixed ^ part[k : len(part) - n + 1 + k]) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(17)).astype(np.int32)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            counts = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for slots in _slots(text.as_py() or ""):
                counts += np.bincount(slots, minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], names=["lang", "slot", "n"])


class LanguageModel:
    def __init__(self, languages: list[str], priors: np.ndarray, weights: np.ndarray):
        self.languages, self.priors, self.weights = languages, priors, weights

    def scores(self, text: str) -> np.ndarray:
        total = self.priors.copy()
        for slots in _slots(text):
            used = np.bincount(slots, minlength=BUCKETS) if len(slots) > BUCKETS else None
            total += self.weights[slots].sum(axis=0) if used is None else used @ self.weights
        return total

    def predict(self, text: str | None, outside: float | None = None) -> tuple[str, float]:
        """The likeliest language and its probability; `outside` makes an unknown language one of the choices for the latter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        scores = self.scores(text)
        best = int(scores.argmax())
        odds = np.exp(scores - scores[best]).sum()
        if outside is not None:
            ngrams = sum(max(0, len(text) - n + 1) for n in ORDERS)
            odds += np.exp(min(700.0, outside * ngrams - scores[best]))
        return self.languages[best], float(1 / odds)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most about `rows_per_language` rows of each language; priors come from all rows."""
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang"))
    sample, counts = bounded_sample(rows, "lang", "doc_id", rows_per_language)
    languages = sorted(counts)
    table = np.zeros((BUCKETS, len(languages)))
    if languages:
        found = sample.select("text", "lang").mapInArrow(_count_slots, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
        column = {lang: i for i, lang in enumerate(languages)}
        table[found["slot"].to_numpy(dtype=np.int64), found["lang"].map(column).to_numpy(dtype=np.int64)] = found["n"]
    priors = np.log(np.array([counts[x] for x in languages], dtype=float) / max(1, sum(counts.values())))
    return LanguageModel(languages, priors, np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * BUCKETS)))


def letters(text: Column) -> Column:
    """The text with all between its letters reduced to a space, so numbers, keys and marks don't count as language."""
    return F.regexp_replace(text, r"[^\p{L}]+", " ")


def language_column(model: LanguageModel, spark: SparkSession, outside: float | None = None) -> Callable[[Column], Column]:
    """A column function from text to a struct of its likeliest language `lang` and that one's probability `score`."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shipped.value.predict(t, outside) for t in texts], columns=["lang", "score"])

    return identify


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return id_bucket(doc_id, 5) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_column(model, spark)(F.col("text")).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")
