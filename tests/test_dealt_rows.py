"""Rows are dealt to shuffle partitions before they are sorted or hashed, so no task holds a whole file split."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scrubframe.operators.sequence import sequence_rows
from scrubframe.operators.versions import latest_versions
from scrubframe.plans import sales_analytics, sales_history, sales_imputation
from scrubframe.sources import CAFE_TRANSACTIONS_SCHEMA
from scrubframe.streaming.sources import append_new_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_first(plan):
    """Whether the step nearest to the input is an exchange, not an aggregate (plans print the input last)."""
    return plan.rindex("Exchange") > plan.rindex("Aggregate")


@pytest.fixture
def rows(spark):
    # Made-up deliveries for the test: 20 ids, five versions each.
    return spark.range(100).select((F.col("id") % 20).alias("key"), F.col("id").cast("string").alias("version"))


def test_latest_versions(rows):
    latest = latest_versions(rows, "key", ["version"])
    assert _dealt_first(_plan(latest))
    assert {(r.key, r.versions) for r in latest.collect()} == {(k, 5) for k in range(20)}


@pytest.fixture
def sale(spark):
    # A made-up sale for the test.
    row = ("T1", "Tea", "2", "1.5", "3.0", "Cash", "Takeaway", "2024-01-31", 1, "a.csv", datetime(2024, 2, 1))
    return spark.createDataFrame([row], CAFE_TRANSACTIONS_SCHEMA)


def test_store_ticket_quantiles(sale):
    tickets = sales_analytics.store_ticket_quantiles(sales_analytics.keyed_sales(sale))
    assert _dealt_first(_plan(tickets))
    assert [tuple(r) for r in tickets.collect()] == [(1, 1, 3.0, 3.0)]


def test_backtest_imputation(sale):
    tried = sales_imputation.backtest_imputation(sale)
    assert _dealt_first(_plan(tried))
    assert {r.hidden: (r.rows, r.restored) for r in tried.collect()}["quantity"] == (1, 1)


def test_payment_mix_by_month(sale):
    mix = sales_analytics.payment_mix_by_month(sales_analytics.keyed_sales(sale))
    assert _dealt_first(_plan(mix))
    assert [tuple(r) for r in mix.collect()] == [("2024-01", "Cash", 1, 1.0)]


def test_rolling_three_month_sales(sale):
    months = sales_analytics.rolling_three_month_sales(sales_analytics.keyed_sales(sale))
    assert _dealt_first(_plan(months))
    assert [tuple(r) for r in months.collect()] == [("2024-01", 3.0, 3.0, 1)]


def test_revenue_restatement(sale):
    known = sales_history.revenue_restatement(sale)
    plan = _plan(known)
    assert _dealt_first(plan)
    # Versions are dealt out by transaction once, for both picking and following them.
    versions = plan[plan.rindex("Window"):]
    assert versions.count("Exchange") == 1
    assert [tuple(r) for r in known.collect()] == [("2024-02", "2024-01", 1, 3.0, 1.0)]


def test_sequence_rows(rows, monkeypatch):
    plans, keep = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, eager=True: plans.append(_plan(df)) or keep(df, eager))
    numbered = sequence_rows(rows, ["key"])
    assert _dealt_first(plans[0])
    assert sorted(r.order_id for r in numbered.collect()) == [*range(1, 101)]


def test_append_new_rows(spark, rows, monkeypatch, tmp_path):
    plans, hint = [], type(rows).hint
    monkeypatch.setattr(type(rows), "hint", lambda df, *names: plans.append(_plan(df)) or hint(df, *names))
    batch = rows.withColumn("period", F.lit(1))
    append_new_rows(batch, str(tmp_path / "stored"), "key", "period", ["period"])
    aggregates = plans[0][plans[0].index("Aggregate"):]
    assert "Exchange" in aggregates and "Aggregate" not in aggregates[aggregates.index("Exchange"):]
    assert spark.read.parquet(str(tmp_path / "stored")).count() == 20
