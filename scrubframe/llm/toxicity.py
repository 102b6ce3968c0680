"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target ("you"), negation, reporting verb, other. Small
transducers rewrite the symbols of a clause one after another: negation marks what follows within a
few words, a reporting verb marks the rest of the clause, and a target marks the whole clause. They
are composed into one table before any text is read. What a clause adds to a document's score
depends on how its insults come out: plain, aimed at someone, negated or reported.

Insults and their weights are learned from labelled documents: words, and beginnings of words, that
mark toxic documents. So is how much each reading counts, by a logistic regression that starts from
hand-set values and is fitted on documents the weights were not taken from.

Defined results: null and empty texts get the score of a text without matches. Without labelled rows
of both kinds nothing counts as an insult and threats alone decide. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.samples import bounded_sample
from scrubframe.llm.tables import id_bucket, read_table

# Labelled rows of each kind that the model is fitted on.
TRAINING_ROWS = 10_000
# Most terms in the lexicon; it is broadcast.
LEXICON_SIZE = 20_000
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 3.0
# How surprising a term's share of toxic documents must be, as the log of its odds against chance.
LEAST_SURPRISE = 11.0
STEM_LETTERS = 5

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, NEGATED, REPORTED, END = range(9)
FUNCTION_WORDS = {
    TARGET: "you your yourself du dich dir dein euch tu te toi ton vous tú ti usted ustedes",
    NEGATION: "not never no isn aren nicht kein keine nie pas jamais ne nunca jamás ni",
    REPORT: "said says wrote called quoted sagte schrieb nannte disait écrit appelé dijo escribió llamó",
    THREAT: "kill hurt destroy töten umbringen verletzen tuer frapper détruire matar golpear destruir",
}
SYMBOL = {word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()}

_WORD = regex.compile(r"\p{L}+")
_CLAUSE_END = regex.compile(r"[.!?;:\n]+")
_REMEMBERED = 300_000


@dataclass
class Transducer:
    """`table[state][symbol]` is the next state and the symbol written; it starts in state 0."""

    table: list[list[tuple[int, int]]]

    def then(self, other: Transducer) -> Transducer:
        """One transducer that writes what `other` writes when it reads what this one writes."""
        width = len(other.table)
        rows = []
        for mine in self.table:
            for b in range(width):
                steps = [(to, *other.table[b][out]) for to, out in mine]
                rows.append([(to * width + to_b, out) for to, to_b, out in steps])
        return Transducer(rows)

    def read(self, symbols: list[int]) -> list[int]:
        state, written = 0, []
        for symbol in symbols:
            state, out = self.table[state][symbol]
            written.append(out)
        return written


def _negation(reach: int = 3) -> Transducer:
    """Marks insults and threats up to `reach` words after a negation. State: words still in reach."""
    rows = []
    for left in range(reach + 1):
        row = [(max(0, left - 1), NEGATED if left and s in (INSULT, THREAT) else s) for s in range(END + 1)]
        row[NEGATION], row[END] = (reach, NEGATION), (0, END)
        rows.append(row)
    return Transducer(rows)


def _reported_speech() -> Transducer:
    """Marks insults and threats after a reporting verb, to the end of the clause."""
    before = [(int(s == REPORT), s) for s in range(END + 1)]
    after = [(int(s != END), REPORTED if s in (INSULT, THREAT, NEGATED) else s) for s in range(END + 1)]
    return Transducer([before, after])


def _target() -> Transducer:
    """Writes TARGET at the end of a clause that has one."""
    unseen = [(int(s == TARGET), s) for s in range(END + 1)]
    seen = [(int(s != END), TARGET if s == END else s) for s in range(END + 1)]
    return Transducer([unseen, seen])


GRAMMAR = _negation().then(_reported_speech()).then(_target())

# How an insult or threat may come out of a clause, and how much it counts before any fitting.
READINGS = ("plain", "aimed", "negated", "reported", "threat")
START_WEIGHTS = np.array([1.0, 1.3, 0.6, 0.6, 0.8])
START_BIAS = -4.0


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    weights: np.ndarray = field(default_factory=START_WEIGHTS.copy)
    bias: float = START_BIAS

    def __post_init__(self):
        self._seen: set[str] = set()
        self._matches: dict[str, float] = {}

    def _matching(self, words: set[str]) -> bool:
        """Whether some of the words are insults or threats; each distinct word is looked up once."""
        if len(self._seen) > _REMEMBERED:
            self._seen.clear(), self._matches.clear()
        for word in words - self._seen:
            weight = max(self.lexicon.get(word, 0.0), self.lexicon.get(word[:STEM_LETTERS] + "*", 0.0) if len(word) > STEM_LETTERS else 0.0)
            if weight or SYMBOL.get(word) == THREAT:
                self._matches[word] = weight
        self._seen |= words
        return not self._matches.keys().isdisjoint(words)

    def readings(self, text: str | None) -> np.ndarray:
        """The heaviest clause of a text for each way of reading it."""
        out = np.zeros(len(READINGS))
        text = (text or "").lower()
        if not self._matching(set(_WORD.findall(text))):
            return out
        for clause in _CLAUSE_END.split(text):
            words = _WORD.findall(clause)
            if self._matches.keys().isdisjoint(words):
                continue
            symbols = [INSULT if self._matches.get(w) else SYMBOL.get(w, OTHER) for w in words]
            written = GRAMMAR.read([*symbols, END])
            aimed, found = written[-1] == TARGET, np.zeros(len(READINGS))
            for word, symbol in zip(words, written):
                if symbol == THREAT:
                    found[4] += 3.0 * aimed
                elif symbol in (INSULT, NEGATED, REPORTED):
                    reading = {INSULT: int(aimed), NEGATED: 2, REPORTED: 3}[symbol]
                    found[reading] = max(found[reading], self._matches[word])
            out = np.maximum(out, found)
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.readings(text) @ self.weights, -30, 30))))


def _lexicon(counts, toxic_docs: int, clean_docs: int, toxic: str, clean: str) -> dict[str, float]:
    if not toxic_docs or not clean_docs:
        return {}
    seen = counts[counts[toxic] >= LEAST_DOCUMENTS]
    weight = np.log((seen[toxic] + 0.5) / (toxic_docs + 1)) - np.log((seen[clean] + 0.5) / (clean_docs + 1))
    base, share = toxic_docs / (toxic_docs + clean_docs), seen[toxic] / (seen[toxic] + seen[clean])
    surprise = seen[toxic] * np.log(share / base) + seen[clean] * np.log(np.maximum(1 - share, 1e-9) / (1 - base))
    best = weight[(weight >= LEAST_WEIGHT) & (surprise >= LEAST_SURPRISE)].sort_values(ascending=False, kind="stable").head(LEXICON_SIZE)
    return dict(zip(seen.loc[best.index, "term"], best))


def _fit_readings(x: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, held near the starting weights by a quadratic penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    start = w = np.append(START_WEIGHTS, START_BIAS)
    penalty = np.append(np.full(len(START_WEIGHTS), 2.0), 0.5)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty * (w - start)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return np.maximum(w[:-1], 0.0), float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on `(doc_id, text)` and `(doc_id, toxic)`, at most about `rows_per_label` rows of each kind."""
    sample, _ = bounded_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)"), "toxic", "doc_id", rows_per_label)
    # The sample holds two bounded sets of ids, so it may be broadcast whatever the corpus size.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    rows = rows.checkpoint()
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM_LETTERS), lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
    kinds = {f"{kind}{half}": (F.col("toxic") == kind) & (F.col("half") == half) for kind in (0, 1) for half in (0, 1)}
    tally = [F.count(F.when(condition, 1)).alias(f"n{name}") for name, condition in kinds.items()]
    terms = rows.select("toxic", "half", F.explode(F.array_distinct(F.concat(words, stems))).alias("term")).groupBy("term").agg(*tally)
    # A term of the lexicon is in several toxic documents, which bounds what is collected.
    counts = terms.filter(F.col("n10") + F.col("n11") >= LEAST_DOCUMENTS).filter("(n10 + n11) * 2 > n00 + n01").orderBy("term").toPandas()
    total = rows.agg(*tally).first()
    if not (total["n10"] + total["n11"]) or not (total["n00"] + total["n01"]):
        return ToxicityModel({})
    counts["n1"], counts["n0"] = counts["n10"] + counts["n11"], counts["n00"] + counts["n01"]

    first = rows.sparkSession.sparkContext.broadcast(ToxicityModel(_lexicon(counts, total["n10"], total["n00"], "n10", "n00")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [first.value.readings(t.as_py()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], names=["readings", "toxic"])

    other_half = rows.filter("half = 1").select("text", "toxic").mapInArrow(read, "readings array<double>, toxic int").toPandas()
    model = ToxicityModel(_lexicon(counts, total["n10"] + total["n11"], total["n00"] + total["n01"], "n1", "n0"))
    if len(other_half):
        model.weights, model.bias = _fit_readings(np.stack(other_half["readings"]), other_half["toxic"].to_numpy(dtype=float))
    return model


def toxicity_column(model: ToxicityModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A column function from text to how likely it is to be marked toxic."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shipped.value.score).astype(float)

    return score


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return id_bucket(doc_id, 4) == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity_column(model, spark)(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
