"""Gap-free row numbering without funnelling all rows through one task.

`row_number()` over an unpartitioned window sends every row to a single task. Here the rows are
range-partitioned on the sort key instead, so each bucket holds a contiguous slice of the order:

1. Exact copies are collapsed first, so a hot group of identical rows never skews the sort. Rows are
   dealt out before that: a hash table over a whole file split would need many times the split's size.
2. The distinct rows are range-partitioned on the full key and the bucket of each row is stored in
   a reliable checkpoint, which fixes bucket membership for the rest of the job and cuts lineage.
3. Per bucket, a running sum over the row multiplicities gives numbers local to the bucket; the
   bucket totals (one row per bucket, bounded by the partition count) give each bucket's offset
   and are broadcast back.
4. Each distinct row expands into its copies with consecutive numbers. Large groups of copies were
   cut into chunks before step 2, so their expansion is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubframe.session import checkpoint_dir

# Copies expanded by one task at most; larger copy groups are split into chunks of this size.
EXPANSION_CHUNK_ROWS = 1_000_000
# Buckets are dealt to tasks by hash; with several per task the tasks come out even.
BUCKETS_PER_TASK = 4


def _sort_column(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def sequence_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output: str = "order_id",
    num_buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..n, ascending by `order_by` (NULL first), then by the remaining columns.

    Rows equal in every column are interchangeable copies and take consecutive numbers.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    columns = list(df.columns)
    keys = list(order_by) + [c for c in columns if c not in order_by]
    n = num_buckets or BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))

    chunk = F.lit(EXPANSION_CHUNK_ROWS)
    distinct = (
        df.repartition(*columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk))))
        .withColumn("_copies", F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk))
    )
    keys.append("_chunk")
    bucketed = (
        distinct.repartitionByRange(n, *[_sort_column(k) for k in keys])
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    totals = bucketed.groupBy("_bucket").agg(F.sum("_copies").alias("_bucket_rows"))
    offsets = totals.select(
        "_bucket",
        (F.sum("_bucket_rows").over(Window.orderBy("_bucket")) - F.col("_bucket_rows")).alias("_offset"),
    )
    running = Window.partitionBy("_bucket").orderBy(*[_sort_column(k) for k in keys]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        bucketed.withColumn("_end", F.sum("_copies").over(running))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("_first", F.col("_offset") + F.col("_end") - F.col("_copies") + F.lit(1))
    )

    return numbered.select(
        F.explode(F.sequence(F.col("_first").cast("long"), (F.col("_first") + F.col("_copies") - F.lit(1)).cast("long"))).alias(output),
        *columns,
    )
