"""URL filter: list rules first, then a classifier over the words of host and path.

Host names often run words together. They are split by the Viterbi algorithm: of all ways to cut a
name, the one whose words are likeliest by their frequency in the pages' own text. Multinomial naive
Bayes then scores the words of host and path.

The classifier learns from the pages themselves: those whose host holds one of `BLOCKED_WORDS` as a
word stand for the unwanted class, all others for the wanted one, so words that go along with the
listed ones come to count as well. Word counts cover all pages. Names meet word counts in a join on
the names' own substrings, and the classifier's table has `SLOTS` places whatever the corpus holds.

Defined results: a null URL or one without `://` has an empty host and path; without words the verdict
is `allow`. Host and path are taken as written, but for A-Z in the host. Rows keep their number.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.tables import join_lookup, read_table
from scrubframe.session import checkpoint_dir

# Verdict and rule; a rule is a host, which also stands for its subdomains, and the start of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "jackpot", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
# Share of all words that a listed word has besides its own, so that names are split at it even if no
# page uses it, and that of an unseen word before its length counts. Being shares, they split a name
# the same way however many pages there are.
LISTED_SHARE = 1e-4
UNSEEN_SHARE = 1e-5
LONGEST_WORD = 20
SLOTS = 1 << 16
# Added to every count; small, since most of the table's places stay unused.
SMOOTHING = 0.001


def split_url(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, lower), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """`(verdict, rule)` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def word_counts(texts: DataFrame, html_col: str) -> DataFrame:
    """`(word, n)` over the visible text of all pages."""
    text = F.regexp_replace(F.coalesce(F.col(html_col), F.lit("")), r"<[^>]*>", " ")
    words = texts.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).filter("word != ''")
    return words.groupBy("word").agg(F.count("*").alias("n"))


def cut_name(name: str, counts: dict[str, int], total: int, listed: Collection[str]) -> list[str]:
    """The likeliest words of a name. An unseen word is the less likely the longer it is."""
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for at in range(max(0, end - LONGEST_WORD), end):
            word = name[at:end]
            share = counts.get(word, 0) / total + (LISTED_SHARE if word in listed else 0)
            score = log(share) if share else log(UNSEEN_SHARE) - (end - at) * log(10)
            options.append((best[at] + score, at))
        top = max(options)
        best.append(top[0]), start.append(top[1])
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def _cut_names(total: int, listed: Collection[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name").to_pylist()
            words = [cut_name(n, {w["word"]: w["n"] for w in found}, total, listed) for n, found in zip(names, batch.column("found").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return run


def segment_hosts(hosts: DataFrame, counts: DataFrame, listed: Collection[str]) -> DataFrame:
    """`(host, host_words)` for distinct hosts: their names, without the last label, cut into words."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    labels = F.regexp_replace("host", r"\.?[^.]*$", "")
    parts = hosts.select("host", F.posexplode(F.split(labels, "[^a-z]+")).alias("place", "name")).filter("name != ''")
    ends = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1))
    pieces = (
        parts.select("name")
        .distinct()
        .select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
        .select("name", "at", F.explode(ends).alias("length"))
        .select("name", F.col("name").substr(F.col("at"), F.col("length")).alias("word"))
        .distinct()
    )
    known = pieces.join(counts, "word", "left").groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("found"))
    words = known.mapInArrow(_cut_names(total, frozenset(listed)), "name string, words array<string>")
    cut = parts.join(words, "name").groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "words"))).alias("x"))
    return cut.select("host", F.flatten("x.words").alias("host_words"))


def _slot(words: Column, kind: str) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(F.lit(kind), w), F.lit(SLOTS)).cast("int"))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior, weights = model.value
        for batch in batches:
            slots = batch.column("slots")
            row = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
            scores = prior + np.bincount(row, weights[slots.flatten().to_numpy()], minlength=len(slots))
            yield batch.drop_columns(["slots"]).append_column("score", pa.array(scores))

    return run


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """`(page_id, host, path, rule, verdict, host_words, score)`; a score above 0 means unwanted."""
    spark = pages.sparkSession
    checkpoint_dir(spark)
    host, path = split_url(pages[url_col])
    urls = pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"))
    counts = word_counts(pages, html_col).checkpoint()
    hosts = segment_hosts(urls.select("host").distinct(), counts, blocked_words).checkpoint()

    none = F.array().cast("array<string>")
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "/0/"), "[^a-z0-9]+"), lambda w: w != "")
    rows = join_lookup(urls, hosts, "host").withColumn("host_words", F.coalesce("host_words", none))
    rows = rows.withColumn("slots", F.concat(_slot(F.col("host_words"), "host"), _slot(path_words, "path")))

    unwanted = F.arrays_overlap("host_words", F.array(*map(F.lit, blocked_words)))
    classes = rows.groupBy("host", "slots", unwanted.alias("unwanted")).count()
    pages_of = {r[0]: r[1] for r in classes.groupBy("unwanted").agg(F.sum("count")).collect()}
    seen = classes.select("unwanted", "count", F.explode("slots").alias("slot")).groupBy("slot", "unwanted").agg(F.sum("count").alias("n")).toPandas()
    table = np.full((2, SLOTS), SMOOTHING)
    table[seen["unwanted"].to_numpy(dtype=int), seen["slot"].to_numpy(dtype=int)] += seen["n"].to_numpy(dtype=float)
    table /= table.sum(axis=1, keepdims=True)
    prior = log((pages_of.get(True, 0) + 1) / (pages_of.get(False, 0) + 1))
    model = spark.sparkContext.broadcast((prior, np.log(table[1] / table[0])))

    ids = rows.schema["page_id"].dataType.simpleString()
    scored = rows.select("page_id", "host", "path", "host_words", "slots").mapInArrow(
        _score(model), f"page_id {ids}, host string, path string, host_words array<string>, score double"
    )
    listed = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.withColumn("listed", listed).select(
        "page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", learned).alias("verdict"), "host_words", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of `pages`."""
    return judge_urls(read_table(spark, data_dir, "pages"))
