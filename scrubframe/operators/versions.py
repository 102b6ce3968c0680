"""Keeping the latest delivered version of each record, and merging deliveries into a keyed table.

Raw feeds deliver the same record several times: a file loaded twice, or a re-send that repairs
or spoils one field. The latest version wins under a total order on the delivered columns, so the
result never depends on the order in which deliveries are processed. Picking the greatest row per
key is `max(struct(...))`, which sorts its input. Rows are dealt out by key first, so they are sorted
once, in shuffle partitions, and not also in file splits, whose rows need many times the split's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, key: str | Sequence[str], version_order: Sequence[str], count_as: str | None = "versions"
) -> DataFrame:
    """One row per key (one or more columns): the greatest row under `version_order` (NULL smallest, text by code point).

    Exact copies collapse into one; `count_as` counts all input rows of the key, copies included.
    Rows are dealt out by the first key column, so versions that share it can be followed up where they are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in version_order]
    ordered = list(version_order) + rest
    aggs = [F.max(F.struct(*ordered)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.repartition(keys[0]).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return picked.select(*cols)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, version_order: Sequence[str]) -> DataFrame:
    """Upsert a batch into a keyed table: new keys are inserted, existing keys take the later version.

    Both inputs have the same columns. Applying a batch twice, or batches in any order, gives the
    same table, since a version never beats itself or a later one.
    """
    stacked = batch if current is None else current.unionByName(batch)
    return latest_versions(stacked, key, version_order, count_as=None)
