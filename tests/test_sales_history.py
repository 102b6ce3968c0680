"""Sales from several sources and over time. Altered rows are made up for the tests."""

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, normalized
from scrubframe.functions.spelling import spelling_key
from scrubframe.plans import exports, sales_history, sales_sources, sales_spellings
from scrubframe.sources import read_cafe_transactions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(sales_history.revenue_restatement_job(spark, d), sales_history.REVENUE_RESTATEMENT_SQL, d)
    assert_same_rows(sales_spellings.standardize_sales_categories(spark, d), sales_spellings.CATEGORY_SPELLINGS_SQL, d)
    assert_same_rows(sales_spellings.derive_menu_prices_job(spark, d), sales_spellings.MENU_PRICES_SQL, d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unified_sales_match_sql(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    got = sales_sources.unify_sales_sources(spark, d, str(tmp_path / "out"))
    con = duckdb.connect()
    con.register("exported", exports.load_cafe_csv(spark, d).toPandas())
    con.execute(f"CREATE VIEW cafe_transactions AS SELECT * FROM read_parquet('{os.path.join(d, 'cafe_transactions.parquet')}')")
    expected = con.execute(sales_sources.UNIFIED_SALES_SQL)
    assert got.columns == [c[0] for c in expected.description]
    assert normalized(map(tuple, got.collect())) == normalized(expected.fetchall())
    assert spark.read.parquet(f"{tmp_path}/out/exported/well_formed=false").count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/without_id").filter(F.trim("transaction_id") != "").count() == 0


def test_loading_again_changes_nothing(spark, sf001):
    raw = read_cafe_transactions(spark, sf001)
    exported = exports.load_cafe_csv(spark, sf001)
    some = exported.filter("transaction_id is not null").limit(50)
    once, twice = (sales_sources.unify_sales(r, e).collect() for r, e in ((raw, exported), (raw.union(raw.limit(99)), exported.union(some))))
    assert normalized(once) == normalized(twice)


def test_a_days_own_rows_leave_its_expectation_alone(spark, sf001):
    raw = read_cafe_transactions(spark, sf001).filter("store_id = 17")
    before = sales_history.unusual_store_days(raw).toPandas().set_index("sales_date")
    day = before[before.transactions > 0].index[100]
    extra = raw.filter(F.col("transaction_date") == str(day)).limit(1).withColumns({"transaction_id": F.lit("TXN_made_up"), "total_spent": F.lit("9000")})
    after = sales_history.unusual_store_days(raw.union(extra)).toPandas().set_index("sales_date")
    assert after.revenue[day] == before.revenue[day] + 9000
    assert after.expected_revenue[day] == before.expected_revenue[day]
    assert after.surprise[day] == after.surprise.max()


def test_expected_revenue_beats_the_mean_of_other_days(spark, sf001):
    days = sales_history.unusual_store_days_job(spark, sf001).toPandas()
    assert (pd.to_datetime(days.sales_date).groupby(days.store_id).agg(lambda d: (d.max() - d.min()).days + 1 == len(d))).all()
    store = days.groupby("store_id").revenue
    single = store.transform("size") == 1
    assert days[single][["expected_revenue", "surprise"]].isna().all(axis=None) and days[~single].notna().all(axis=None)
    mean = (store.transform("sum") - days.revenue) / (store.transform("size") - 1)
    assert (days.revenue - days.expected_revenue)[~single].abs().mean() <= (days.revenue - mean)[~single].abs().mean()
    assert (days.surprise[days.revenue == days.expected_revenue] == 0).all()


def test_spellings_compare_without_accents_and_outer_space():
    assert {spelling_key(t) for t in ("Takéaway", "Takéaway", " TAKEAWAY", " takeaway \t")} == {"takeaway"}
    assert spelling_key("Take away") != "takeaway" and spelling_key("In­store") != spelling_key("In-store")


def test_rows_are_stored_under_controlled_names(spark, odd, tmp_path):
    sales_spellings.standardize_sales_categories(spark, odd, str(tmp_path / "out"))
    stored, raw = spark.read.parquet(f"{tmp_path}/out/sales"), read_cafe_transactions(spark, odd)
    assert stored.columns == raw.columns and stored.count() == raw.count()
    again = sales_spellings.sales_category_spellings(stored).filter("status = 'mapped' and raw_value <> standard_value")
    assert again.count() == 0
