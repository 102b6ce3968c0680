"""Connected components of a graph given as an edge DataFrame.

Edges are rewritten until every component is a star around its smallest node. Each round does two
steps. First every node offers its smallest neighbour to its larger neighbours; then every node
keeps only its smallest smaller neighbour and passes that on to the others. Path lengths shrink
geometrically, so a chain of thousands of nodes takes about a dozen rounds, and there is no limit on
the number of rounds. The smallest neighbour of each node is a map-side combined aggregate and is
joined back, so a node that holds a large share of the edges is split by the adaptive skew join.
Each round is checkpointed to the session's checkpoint folder: lineage stays short and a lost
executor recomputes at most one round. Only an edge count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubframe.session import checkpoint_dir


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """`(u, v, m)` for each pair `(u, v)`: `m` is the smallest `v` of the same `u`."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u")


def _offer_to_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest among the node and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_smallest(both).filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _keep_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point to the smaller node."""
    linked = _with_smallest(edges)
    others = linked.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(linked.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """`(node, component)` for every node on an edge; `component` is the smallest node of its component.

    Edges with a null end are ignored; an edge from a node to itself keeps the node in the result.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a is not null and b is not null")
    ends = ends.distinct().checkpoint()
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    stars = ends.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()

    before = None
    while True:
        stars = _keep_smallest(_offer_to_larger(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.toDF("node", "smallest"), "node", "left").select(
        "node", F.coalesce("smallest", "node").alias("component")
    )
