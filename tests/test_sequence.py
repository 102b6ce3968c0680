"""Gap-free numbering: order, gaps, copies, and the chunked expansion of very large copy groups."""

from pyspark.sql import functions as F

from scrubframe.operators import sequence as Q


def _rows(spark):
    # Made-up rows for the test: a large group of exact copies plus a few distinct rows.
    data = [("2023-01-02", "b", 1)] * 10 + [("2023-01-01", "z", 2), ("2023-01-03", "a", 3), (None, "n", 4), ("2023-01-02", "a", 5)]
    return spark.createDataFrame(data, "d string, k string, v int")


def _check(df):
    rows = sorted(df.collect(), key=lambda r: r.order_id)
    assert [r.order_id for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.d or "", r.k, r.v) for r in rows]
    assert keys == sorted(keys)
    return rows


def test_sequence_rows_orders_and_numbers(spark):
    rows = _check(Q.sequence_rows(_rows(spark), ["d", "k"], num_buckets=3))
    assert rows[0].d is None and len(rows) == 14


def test_sequence_rows_splits_huge_copy_groups(spark, monkeypatch):
    monkeypatch.setattr(Q, "EXPANSION_CHUNK_ROWS", 3)
    rows = _check(Q.sequence_rows(_rows(spark), ["d", "k"], num_buckets=4))
    copies = [r.order_id for r in rows if r.k == "b"]
    assert copies == list(range(copies[0], copies[0] + 10))


def test_sequence_rows_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).cast("string").alias("d"), (F.col("id") * 13 % 101).alias("v"))
    a = {(r.d, r.v, r.order_id) for r in Q.sequence_rows(df, ["d", "v"], num_buckets=2).collect()}
    b = {(r.d, r.v, r.order_id) for r in Q.sequence_rows(df.repartition(9), ["d", "v"], num_buckets=11).collect()}
    assert a == b
