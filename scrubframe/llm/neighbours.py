"""Approximate nearest neighbours by largest inner product, with one small-world graph per shard.

Distinct vectors are dealt over shards by hash; each shard's graph is built by one task and stored as
one row of flat arrays. Every query visits every shard, rows of a shard following its graph in one
stream, and the shards' finds are merged. There are as many shards as the counted vectors fill, so a
shard takes the same memory and finds its vectors equally well in tables of any size.

Equal vectors are one node that keeps as many of their smallest ids as an answer can need, so a
vector shared by many rows neither hides others in the graph nor crowds a task.

Defined results: rows without an id and vectors that are null, empty or zero or hold a null or
non-finite component take no part. Vectors are only compared with those of equal length. Rows equal
in id and vector count once. Scores are double-precision products of the original components; ties
go to the smaller id. A query with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm.small_world import SmallWorld, scaled
from scrubframe.llm.tables import read_table
from scrubframe.session import checkpoint_dir

EF_SEARCH = 64
# Vectors in a shard, about.
SHARD_VECTORS = 5_000

_INDEX = "dimension int, shard int, vectors binary, ids array<array<long>>, sizes array<int>, neighbours array<binary>"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`(vec_id, vector)` in double precision, without rows that take no part."""
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("vector", F.transform("vector", lambda x: x + 0.0))  # -0.0 and 0.0 are one value


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last-plus-one position of each run of equal values."""
    cuts = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else []
    yield from zip(cuts[:-1], cuts[1:])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One graph for each dimension among the rows of a shard."""
    rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    rows = rows.combine_chunks()
    for a, b in _runs(rows["dimension"].to_numpy()):
        part = rows.slice(a, b - a).to_batches()[0]
        dimension, shard = part.column("dimension")[0].as_py(), part.column("shard")[0].as_py()
        vectors = _matrix(part.column("vector"), dimension)
        graph, order = SmallWorld.build(vectors)
        ids = part.column("ids").take(pa.array(order)).to_pylist()
        row = (dimension, shard, vectors[order].tobytes(), ids, graph.sizes, [x.tobytes() for x in graph.neighbours])
        types = (pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int32()), pa.list_(pa.binary()))
        names = ["dimension", "shard", "vectors", "ids", "sizes", "neighbours"]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)


def build_index(
    vectors: DataFrame, most: int, id_col: str = "vec_id", vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The stored index: a row of flat arrays per shard and dimension, for answers of up to `most` rows."""
    shards = max(1, -(-vectors.count() // shard_vectors))
    same_vector = Window.partitionBy("vector").orderBy("vec_id")
    nodes = (
        usable(vectors, id_col, vector_col)
        .distinct()
        .withColumn("copy", F.row_number().over(same_vector))
        .filter(F.col("copy") <= most + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select("vector", "ids", F.size("vector").alias("dimension"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    )
    return nodes.repartitionById(shards, F.col("shard")).sortWithinPartitions("dimension", "vector").mapInArrow(_build, _INDEX)


class _Shard:
    def __init__(self, row: dict):
        dimension = row["dimension"]
        self.key = (dimension, row["shard"])
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, dimension)
        self.ids = row["ids"]
        links = [np.frombuffer(x, np.int32).reshape(size, -1) for x, size in zip(row["neighbours"], row["sizes"])]
        self.graph = SmallWorld(scaled(self.vectors), row["sizes"], links)

    def answer(self, query_id: int, vector: np.ndarray, most: int) -> list[tuple[int, int, float]]:
        nodes = self.graph.nearest(vector, max(EF_SEARCH, most + 1))
        scores = (self.vectors[nodes] * vector).sum(axis=1).tolist()
        found = [(-s, i) for s, node in zip(scores, nodes) for i in self.ids[node] if i != query_id]
        return [(query_id, i, -s) for s, i in sorted(found)[:most]]


def _search(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                index = batch.column("index")[row]
                if index.is_valid:
                    shard = _Shard(index.as_py())
                elif shard and shard.key == (batch.column("dimension")[row].as_py(), batch.column("shard")[row].as_py()):
                    vector = batch.column("vector")[row].values.to_numpy()
                    found.extend(shard.answer(batch.column("query_id")[row].as_py(), vector, most))
            columns = zip(*found) if found else ([], [], [])
            types = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    return run


def nearest(index: DataFrame, queries: DataFrame, most: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`(query_id, rank, vec_id, score)`: up to `most` nearest rows of each query, itself left out.

    `index` is read twice, so it should be stored or checkpointed.
    """
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    stored = index.select("dimension", "shard", F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("array<double>").alias("vector"), F.struct(*index.columns).alias("index"))
    asked = usable(queries, id_col, vector_col).distinct().select(
        F.size("vector").alias("dimension"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").alias("query_id"),
        "vector",
        F.lit(None).cast(stored.schema["index"].dataType).alias("index"),
    )
    # Null query ids sort first, so a shard's index comes before its queries.
    stream = stored.union(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("dimension", "query_id")
    found = stream.mapInArrow(_search(most), "query_id long, vec_id long, score double")
    by_nearness = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_nearness)).filter(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every row whose id is divisible by 20."""
    checkpoint_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors, 20).checkpoint()
    return nearest(index, vectors.filter("vec_id % 20 = 0"), 20)
