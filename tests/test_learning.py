"""Learning jobs: laws of the outputs and held-out quality against the simple baselines."""

import pytest
from pyspark.sql import functions as F

from scrubframe.config import MENU, ROLE_LABELS
from scrubframe.operators.cleaning import impute_sales
from scrubframe.plans import learning as L
from scrubframe.plans.postings import parse_postings
from scrubframe.plans.sales_analytics import keyed_sales, latest_transaction_versions
from scrubframe.sources import read_cafe_transactions, read_job_postings


MENU_PRICE = dict(MENU)


def test_missing_items_follow_price_law(spark, sf001):
    pred = L.predict_missing_item(spark, sf001)
    latest = latest_transaction_versions(read_cafe_transactions(spark, sf001))
    prices = {r.transaction_id: r.item_price for r in impute_sales(latest).select("transaction_id", "item_price").collect()}
    missing = latest.filter(F.col("item").isNull() | F.lower(F.rtrim("item")).isin("error", "unknown"))
    rows = pred.collect()
    assert len(rows) == missing.count() == len({r.transaction_id for r in rows})
    menu_prices = set(MENU_PRICE.values())
    for r in rows:
        assert r.predicted_item in MENU_PRICE and 0.0 <= r.confidence <= 1.0
        if prices[r.transaction_id] in menu_prices:
            assert MENU_PRICE[r.predicted_item] == prices[r.transaction_id]


def test_item_model_not_worse_than_price_majority(spark, sf001):
    rows = L.item_training_rows(latest_transaction_versions(read_cafe_transactions(spark, sf001)))
    held = L.held_out_item(F.col("transaction_id"))
    train, test = rows.filter(~held), rows.filter(held)
    ctx = L.choose_item_context(train, spark)
    acc = L.item_accuracy(test.withColumn("context", L.item_context(ctx)), train.withColumn("context", L.item_context(ctx)), spark)
    majority = train.groupBy("item_price", "label").count().groupBy("item_price").agg(
        F.max(F.struct("count", "label")).alias("m")
    ).select("item_price", F.col("m.label").alias("base"))
    base = test.join(majority, "item_price", "left").agg(F.avg((F.col("base") == F.col("label")).cast("double"))).first()[0]
    assert acc >= base - 1e-12


def test_salary_predictions(spark, sf001):
    pred = L.predict_salary_range(spark, sf001).collect()
    feats = L.salary_feature_rows(read_job_postings(spark, sf001))
    incomplete = {r.posting_id for r in feats.filter(F.col("min_salary").isNull() | F.col("max_salary").isNull()).collect()}
    assert {r.posting_id for r in pred} == incomplete
    assert all(0 < r.predicted_min <= r.predicted_max for r in pred)


def test_salary_model_not_worse_than_group_means(spark, sf001):
    feats = L.salary_feature_rows(read_job_postings(spark, sf001))
    complete = feats.filter(F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull())
    train, test = complete.filter(F.col("posting_id") % 10 != 0), complete.filter(F.col("posting_id") % 10 == 0)
    mae = L._mae(L.fit_and_predict_salary(train, test), test)
    means = train.groupBy("job_role", "job_level").agg(F.avg("max_salary").alias("b"))
    overall = train.agg(F.avg("max_salary")).first()[0]
    base = test.join(means, ["job_role", "job_level"], "left").agg(
        F.avg(F.abs(F.coalesce("b", F.lit(overall)) - F.col("max_salary")))
    ).first()[0]
    assert mae <= base + 1e-9


def test_roles_from_descriptions(spark, sf001):
    parsed = parse_postings(read_job_postings(spark, sf001))
    unlabelled = {r.posting_id for r in parsed.filter(F.col("job_role").isNull()).collect()}
    pred = L.classify_role_from_description(spark, sf001).collect()
    assert {r.posting_id for r in pred} == unlabelled
    assert all(r.predicted_role in ROLE_LABELS and 0 <= r.confidence <= 1 for r in pred)
    labelled = parsed.filter(F.col("job_role").isNotNull()).select("posting_id", "job_description", F.col("job_role").alias("label"))
    train, test = labelled.filter(F.col("posting_id") % 10 != 0), labelled.filter(F.col("posting_id") % 10 == 0)
    got = L.predict_roles(test, L.fit_role_model(train)).join(test, "posting_id")
    acc = got.agg(F.avg((F.col("predicted_role") == F.col("label")).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()[0]
    base = test.agg(F.avg((F.col("label") == F.lit(top)).cast("double"))).first()[0]
    assert acc >= base


def test_forecast_backtest(spark, sf001):
    history = L.store_month_history(keyed_sales(read_cafe_transactions(spark, sf001)))
    last = history.agg(F.max("t")).first()[0]
    train, future = history.filter(F.col("t") <= last - 3), history.filter(F.col("t") > last - 3)
    fc = L.forecast_revenue(train, 3).withColumn("t", L.month_index("month"))
    joined = fc.join(future, ["store_id", "t"])
    err = joined.agg(F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue")))).first()[0]
    # Naive baseline: each store's mean monthly revenue over its history.
    means = train.groupBy("store_id").agg(F.avg("revenue").alias("m"))
    naive = future.join(means, "store_id").agg(F.avg(F.abs(F.col("m") - F.col("revenue")))).first()[0]
    assert err <= naive
    rows = L.forecast_store_revenue(spark, sf001).collect()
    assert rows and all(r.forecast_revenue >= 0 for r in rows)


def test_missing_items_are_predicted_from_one_pass_over_the_raw_rows(spark, sf001):
    plan = L.predict_missing_item(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
