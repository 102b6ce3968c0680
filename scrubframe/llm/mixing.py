"""Mix sources to target weights by capped water-filling, with whole and fractional repetitions.

The mix gets `share` times all words. Sources share that by weight, but none may be repeated more
than `max_epochs` times; what a capped source can't use goes to the others by weight, until none is
above its cap. A source whose target is 1.4 times its size gives every document once, and a seeded
choice of documents that adds up to 0.4 of its size once more.

The choice goes by a hash of seed and id: a source's documents are taken in hash order up to the
wanted sum, so reruns agree and the sum misses its target by at most half a document. Hashes are cut
into `SLICES` ranges first, and only the range where the sum is reached is put in order, so a source
that holds most of the corpus is never sorted in one task.

Defined results: a null text has no words. Documents without a source form a source of their own,
which comes last. Documents that share an id are chosen or left together. An empty corpus gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm.tables import join_lookup, read_table
from scrubframe.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024
_HASH_RANGE = float(1 << 64)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add `target` to `(source, source_size)`; weights repeat over the sources in code point order.

    Each turn clamps the sources above their cap and shares out the rest anew; it ends when no source
    is newly clamped. Only two sums per turn reach the driver.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    table = table.withColumn("cap", F.col("source_size") * float(max_epochs)).checkpoint()
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        free = F.col("weight") * level < F.col("cap")
        total = table.agg(
            F.count(F.when(~free, 1)), F.sum(F.when(~free, F.col("cap")).otherwise(0.0)), F.sum(F.when(free, F.col("weight")).otherwise(0.0))
        ).first()
        if total[0] == clamped or not total[2]:
            break
        clamped, level = total[0], (wanted - total[1]) / total[2]
    return table.withColumn("target", F.least("cap", F.col("weight") * level)).drop("weight", "cap")


def mix_plan(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """`(source, source_size, target, whole, last_hash)` for `(source, size, hash)` rows.

    Every document is taken `whole` times, and once more if its hash is at most `last_hash`.
    """
    slices = sizes.groupBy("source", _slice().alias("slice")).agg(F.sum("size").alias("size")).checkpoint()
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sources, weights, share, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    same_source = slices["source"].eqNullSafe(plan["source"])
    in_order = Window.partitionBy("source").orderBy("slice")
    reached = (
        slices.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
        .join(plan.select("source", "rest"), same_source)
        .select(slices["source"], "slice", "before", "rest")
        .filter("before < rest")
        .groupBy("source")
        .agg(F.max_by(F.struct("slice", "before", "rest"), "slice").alias("x"))
        .select(F.col("source").alias("s"), "x.*")
    )
    by_hash = Window.partitionBy("source").orderBy("hash")
    last = (
        sizes.join(reached, sizes["source"].eqNullSafe(reached["s"]) & (_slice() == reached["slice"]))
        .groupBy("source", "hash", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("before") + F.sum("size").over(by_hash) - F.col("size") / 2)
        .groupBy("source", "before", "rest")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("hash"))).alias("last"), F.min("hash").alias("first"))
        .select(F.col("source").alias("s"), F.coalesce("last", F.col("first") - 1).alias("last_hash"))
    )
    return plan.join(last, plan["source"].eqNullSafe(last["s"]), "left").drop("s", "rest").checkpoint()


def _slice():
    return F.floor((F.col("hash") / _HASH_RANGE + 0.5) * SLICES)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """All input columns in a struct `doc`, with `size`, `source_size`, `target` and `copies` (0 or more)."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        docs[source_col].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col]).alias("hash"),
    )
    plan = mix_plan(rows.select("source", "size", "hash").checkpoint(), weights, share, max_epochs)
    extra = F.when(F.col("hash") <= F.col("last_hash"), 1).otherwise(0)
    return join_lookup(rows, plan, "source").select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document of `documents`, in words, with its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "doc.source", "copies"
    )
