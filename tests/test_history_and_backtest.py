"""Posting versions, the backtest of imputed values, and restored sales days. Small rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, normalized
from scrubframe.plans import posting_versions, sales_imputation
from scrubframe.sources import JOB_POSTINGS_SCHEMA, read_cafe_transactions, read_job_postings


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(posting_versions.posting_history(spark, d), posting_versions.POSTING_HISTORY_SQL, d)
    assert_same_rows(sales_imputation.backtest_imputation_job(spark, d), sales_imputation.IMPUTATION_BACKTEST_SQL, d)


def test_content_that_returns_is_a_new_version(spark):
    def scrape(posting_id, day, hour, **content):
        return {f.name: None for f in JOB_POSTINGS_SCHEMA} | {"posting_id": posting_id, "job_title": "Analyst", "scraped_at": dt.datetime(2024, 5, day, hour)} | content

    a, b = {"size": "1 to 50 employees"}, {"size": "51 to 200 employees", "revenue": "-1"}
    rows = [scrape(5, 1, 1, **a), scrape(4, 1, 2, **a), scrape(3, 2, 1, **a), scrape(2, 2, 2, **b), scrape(1, 3, 1, **a)]
    history = posting_versions.posting_versions(spark.createDataFrame(rows[::-1], JOB_POSTINGS_SCHEMA)).orderBy("version").collect()
    assert [(r.first_posting_id, r.version, r.posting_id, r.scrapes, r.changed) for r in history] == [
        (5, 1, 5, 3, []), (5, 2, 2, 1, ["size", "revenue"]), (5, 3, 1, 1, ["size", "revenue"])
    ]
    assert [r.valid_to for r in history] == [history[1].valid_from, history[2].valid_from, None]


def test_stored_history_holds_the_content(spark, odd, tmp_path):
    posting_versions.posting_history(spark, odd, str(tmp_path / "history"))
    stored, raw = spark.read.parquet(str(tmp_path / "history")), read_job_postings(spark, odd)
    columns = ["posting_id", *posting_versions.CONTENT]
    assert stored.select(*columns).exceptAll(raw.select(*columns)).count() == 0
    assert stored.agg(F.sum("scrapes")).first()[0] == raw.count()


@pytest.mark.parametrize(
    "text, day",
    [("2024-02-29", "2024-02-29"), (" 2024/02/28 ", "2024-02-28"), ("28.02.2024", "2024-02-28"), ("30.02.2024", None), ("2023-02-29", None), ("02/03/2024", None), ("", None), (None, None)],
)
def test_days_in_other_forms(spark, text, day):
    got = spark.createDataFrame([(text,)], "t string").select(sales_imputation.read_written_day("t").cast("string")).first()[0]
    assert got == day


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_are_stored_with_restored_days(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    restored = sales_imputation.restore_sales_dates(spark, d, str(tmp_path / "out"))
    raw = read_cafe_transactions(spark, d)
    sales = spark.read.parquet(f"{tmp_path}/out/sales")
    assert sales.count() == raw.select("transaction_id").distinct().count()
    assert sales.filter("transaction_date is null").count() == 0
    first = raw.groupBy("transaction_id").agg(F.min("ingested_at").cast("date").alias("first"))
    assert restored.count() > 0 and restored.filter("basis = 'estimate'").join(first, "transaction_id").filter("sales_date > first").count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/monthly_report").count() > 0


def test_estimated_days_are_no_worse_than_the_day_before_the_first_load(spark, sf001):
    raw = read_cafe_transactions(spark, sf001)
    true = sales_imputation.date_sales(raw).filter("basis = 'stated' and transaction_id like '%0'").select("transaction_id", F.col("sales_date").alias("true_day"))
    hidden = raw.join(true, "transaction_id", "left").withColumn("transaction_date", F.when(F.col("true_day").isNull(), F.col("transaction_date"))).drop("true_day")
    first = raw.groupBy("transaction_id").agg(F.min("ingested_at").cast("date").alias("first"))
    found = sales_imputation.date_sales(hidden).join(true, "transaction_id").join(first, "transaction_id")
    right, baseline, n = found.agg(F.count_if(F.col("sales_date") == F.col("true_day")), F.count_if(F.date_sub("first", 1) == F.col("true_day")), F.count("*")).first()
    assert n > 1000 and right >= baseline


def test_an_earlier_delivery_tells_the_day(spark, sf001):
    raw = read_cafe_transactions(spark, sf001).filter("store_id = 17 and transaction_date like '2023-%'").limit(40)
    spoiled = raw.withColumns({"transaction_date": F.lit("ERROR"), "ingested_at": F.col("ingested_at") + F.expr("interval 9 days")})
    before, after = (sales_imputation.date_sales(t).select("transaction_id", "sales_date").collect() for t in (raw, raw.union(spoiled)))
    assert normalized(map(tuple, before)) == normalized(map(tuple, after))
    assert sales_imputation.date_sales(raw.limit(0)).count() == 0
