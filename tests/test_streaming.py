"""Streaming jobs: same result as the batch definition for any batch size and across restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrubframe.plans import postings as J
from scrubframe.plans.sales_analytics import upsert_cleaned_sales
from scrubframe.streaming import postings_stream as PS
from scrubframe.streaming import sales_stream as SS


def _split_into_files(folder, table_file, time_col, src):
    tab = pq.read_table(os.path.join(folder, table_file)).sort_by(time_col)
    months = pc.strftime(tab[time_col], "%Y-%m")
    names = sorted(set(months.to_pylist()))

    def put(selected):
        for m in selected:
            pq.write_table(tab.filter(pc.equal(months, m)), os.path.join(src, f"part-{m}.parquet"))

    return names, put


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_streams_whole_table(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(SS.stream_clean_sales_job(spark, d), SS.STREAM_CLEAN_SALES_SQL, d)
    assert_same_rows(SS.stream_store_daily_revenue_job(spark, d), SS.STREAM_STORE_DAILY_REVENUE_SQL, d)
    assert_same_rows(SS.stream_quality_counts_job(spark, d), SS.STREAM_QUALITY_COUNTS_SQL, d)


def test_sales_streams_restart_with_other_batch_sizes(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    names, put = _split_into_files(sf001, "cafe_transactions.parquet", "ingested_at", str(src))
    run = str(tmp_path / "run")
    put(names[: len(names) // 2])
    SS.stream_store_daily_revenue(spark, str(src), run + "/rev", run + "/rev_ck", max_files_per_trigger=3)
    SS.stream_quality_counts(spark, str(src), run + "/q", run + "/q_ck", max_files_per_trigger=5)
    SS.stream_clean_sales(spark, str(src), run + "/sink", run + "/sink_ck", max_files_per_trigger=4)
    put(names[len(names) // 2:])
    rev = SS.stream_store_daily_revenue(spark, str(src), run + "/rev", run + "/rev_ck", max_files_per_trigger=7)
    q = SS.stream_quality_counts(spark, str(src), run + "/q", run + "/q_ck", max_files_per_trigger=2)
    sink = SS.stream_clean_sales(spark, str(src), run + "/sink", run + "/sink_ck", max_files_per_trigger=9)
    assert_same_rows(rev, SS.STREAM_STORE_DAILY_REVENUE_SQL, sf001)
    assert_same_rows(q, SS.STREAM_QUALITY_COUNTS_SQL, sf001)
    assert_same_rows(sink, SS.STREAM_CLEAN_SALES_SQL, sf001)
    late = spark.read.parquet(run + "/rev/late=true")
    assert late.count() > 0 and "item" in late.columns


def test_sales_streams_keep_files_that_arrive_weeks_late(spark, sf001, tmp_path):
    src = tmp_path / "raw.parquet"  # a folder table
    src.mkdir()
    names, put = _split_into_files(sf001, "cafe_transactions.parquet", "ingested_at", str(src))
    run = str(tmp_path / "run")
    for part in (names[20:], names[:20]):
        put(part)
        sink = SS.stream_clean_sales(spark, str(src), run + "/sink", run + "/sink_ck", max_files_per_trigger=6)
        revenue = SS.stream_store_daily_revenue(spark, str(src), run + "/rev", run + "/rev_ck", max_files_per_trigger=10)
    assert_same_rows(sink, SS.STREAM_CLEAN_SALES_SQL, sf001)
    assert_same_rows(revenue, SS.STREAM_STORE_DAILY_REVENUE_SQL, sf001)


def test_postings_stream_restart(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    names, put = _split_into_files(sf001, "job_postings.parquet", "scraped_at", str(src))
    run = str(tmp_path / "run")
    put(names[:5])
    PS.stream_clean_postings(spark, str(src), run + "/out", run + "/ck", max_files_per_trigger=2)
    put(names[5:])
    result = PS.stream_clean_postings(spark, str(src), run + "/out", run + "/ck", max_files_per_trigger=3)
    assert_same_rows(result, J.CLEANED_POSTINGS_SQL, sf001)


def test_postings_stream_whole_table(spark, odd):
    assert_same_rows(PS.stream_clean_postings_job(spark, odd), J.CLEANED_POSTINGS_SQL, odd)


def test_postings_stream_replayed_batches_change_nothing(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    names, put = _split_into_files(sf001, "job_postings.parquet", "scraped_at", str(src))
    put(names)
    run = str(tmp_path / "run")
    PS.stream_clean_postings(spark, str(src), run + "/out", run + "/ck_first", max_files_per_trigger=4)
    # A fresh checkpoint makes every batch run again into the same output, as after a lost commit.
    again = PS.stream_clean_postings(spark, str(src), run + "/out", run + "/ck_second", max_files_per_trigger=6)
    assert_same_rows(again, J.CLEANED_POSTINGS_SQL, sf001)


def test_empty_tables_give_empty_results(spark, sf001, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    for table in ("cafe_transactions", "job_postings"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{table}.parquet")).slice(0, 0), folder / f"{table}.parquet")
    full = {job: job(spark, sf001).schema.simpleString() for job in (SS.stream_clean_sales_job, PS.stream_clean_postings_job)}
    jobs = [SS.stream_store_daily_revenue_job, SS.stream_quality_counts_job, upsert_cleaned_sales, *full]
    for job in jobs:
        result = job(spark, str(folder))
        assert result.count() == 0
        assert job not in full or result.schema.simpleString() == full[job]


@pytest.mark.parametrize("leftover", [None, "_temporary/0/_temporary/attempt_0/part-0.parquet"])
def test_sales_streams_go_on_after_storing_nothing(spark, sf001, tmp_path, leftover):
    """A first batch without readable dates stores no revenue rows, and a first write can be cut off."""
    rows = pq.read_table(os.path.join(sf001, "cafe_transactions.parquet"))
    undated = pc.fill_null(pc.match_substring_regex(rows["transaction_date"], "[/.]"), False)
    src, run = tmp_path / "src", tmp_path / "run"
    src.mkdir()
    parts = [rows.filter(undated), rows.filter(pc.invert(undated))]
    for number, part in enumerate(parts):
        pq.write_table(part, src / f"part-{number}.parquet")
        if leftover and not number:
            for sink in ("rev", "sink"):
                (run / sink / leftover).parent.mkdir(parents=True)
                (run / sink / leftover).write_bytes(b"PAR1")
        revenue = SS.stream_store_daily_revenue(spark, str(src), f"{run}/rev", f"{run}/rev_ck")
        sink = SS.stream_clean_sales(spark, str(src), f"{run}/sink", f"{run}/sink_ck")
        assert (revenue.count() > 0) == bool(number)
    assert_same_rows(revenue, SS.STREAM_STORE_DAILY_REVENUE_SQL, sf001)
    assert_same_rows(sink, SS.STREAM_CLEAN_SALES_SQL, sf001)


def test_daily_revenue_stores_no_unused_columns_of_rows_on_time(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    SS.stream_store_daily_revenue(spark, os.path.join(sf001, "cafe_transactions.parquet"), out, str(tmp_path / "checkpoint"))
    stored = spark.read.parquet(out)
    kept = {str(r.late).lower(): (r.items, r.totals == r.rows) for r in stored.groupBy("late").agg(
        F.count("item").alias("items"), F.count("total_spent").alias("totals"), F.count("*").alias("rows")).collect()}
    assert kept["false"] == (0, True) and kept["true"][0] > 0 and kept["true"][1]
