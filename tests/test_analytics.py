"""Café and posting analytics against reference SQL; approximate ones against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrubframe.plans import postings as J
from scrubframe.plans import postings_analytics as PA
from scrubframe.plans import sales_analytics as SA
from scrubframe.plans import sales_quality as SQ
from scrubframe.sources import read_cafe_transactions, read_job_postings

CASES = [
    (SA.latest_transaction_versions_job, SA.LATEST_TRANSACTION_VERSIONS_SQL),
    (SA.store_monthly_revenue_job, SA.STORE_MONTHLY_REVENUE_SQL),
    (SA.item_mix_by_store_job, SA.ITEM_MIX_BY_STORE_SQL),
    (SA.daily_sales_job, SA.DAILY_SALES_SQL),
    (SA.weekday_sales_job, SA.WEEKDAY_SALES_SQL),
    (SA.rolling_three_month_sales_job, SA.ROLLING_THREE_MONTH_SALES_SQL),
    (SA.year_over_year_monthly_job, SA.YEAR_OVER_YEAR_MONTHLY_SQL),
    (SA.top_stores_by_revenue_job, SA.TOP_STORES_BY_REVENUE_SQL),
    (SA.payment_mix_by_month_job, SA.PAYMENT_MIX_BY_MONTH_SQL),
    (SA.late_arrival_report_job, SA.LATE_ARRIVAL_REPORT_SQL),
    (SA.store_item_price_drift_job, SA.STORE_ITEM_PRICE_DRIFT_SQL),
    (SQ.profile_sales_quality_job, SQ.SALES_QUALITY_PROFILE_SQL),
    (SQ.sentinel_trend_by_month_job, SQ.SENTINEL_TREND_BY_MONTH_SQL),
    (SQ.imputation_rule_audit_job, SQ.IMPUTATION_RULE_AUDIT_SQL),
    (SQ.validate_sales, SQ.INVALID_SALES_SQL),
    (PA.skill_pair_counts_job, PA.SKILL_PAIR_COUNTS_SQL),
    (PA.postings_by_state_job, PA.POSTINGS_BY_STATE_SQL),
    (PA.rating_by_sector_job, PA.RATING_BY_SECTOR_SQL),
    (PA.top_hiring_companies_job, PA.TOP_HIRING_COMPANIES_SQL),
    (PA.salary_by_hq_country_job, PA.SALARY_BY_HQ_COUNTRY_SQL),
    (PA.salary_by_role_level_job, PA.SALARY_BY_ROLE_LEVEL_SQL),
    (PA.frequent_title_terms_job, PA.FREQUENT_TITLE_TERMS_SQL),
    (PA.level_by_company_size_job, PA.LEVEL_BY_COMPANY_SIZE_SQL),
    (PA.salary_by_skill_job, PA.SALARY_BY_SKILL_SQL),
    (PA.skill_demand_by_role_job, PA.SKILL_DEMAND_BY_ROLE_SQL),
    (PA.profile_postings_quality_job, PA.POSTINGS_QUALITY_PROFILE_SQL),
    (PA.posting_salary_by_month_job, PA.POSTING_SALARY_BY_MONTH_SQL),
    (PA.validate_postings, PA.INVALID_POSTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def _within_rank(values, got, q, n):
    values = sorted(values)
    assert got in values
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert any(abs(r - target) <= tol for r in ranks), (got, target, ranks[:3])


def test_store_ticket_quantiles(spark, sf001):
    sales = SA.keyed_sales(read_cafe_transactions(spark, sf001))
    by_store = {}
    for r in sales.select("store_id", "total_spent").collect():
        by_store.setdefault(r.store_id, []).append(r.total_spent)
    for r in SA.store_ticket_quantiles(sales).collect():
        vals = by_store[r.store_id]
        assert r.transactions == len(vals)
        _within_rank(vals, r.p50_ticket, 0.5, len(vals))
        _within_rank(vals, r.p90_ticket, 0.9, len(vals))


def test_salary_quantiles_by_role(spark, sf001):
    cleaned = J.cleaned_postings(spark, sf001)
    by_role = {}
    for r in cleaned.filter(F.col("max_salary").isNotNull()).select("job_role", "max_salary").collect():
        by_role.setdefault(r.job_role, []).append(r.max_salary)
    for r in PA.salary_quantiles_by_role(cleaned).collect():
        vals = by_role[r.job_role]
        assert r.postings == len(vals) and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            _within_rank(vals, v, q, len(vals))


def test_distinct_transactions_approx(spark, sf001):
    raw = read_cafe_transactions(spark, sf001)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in raw.groupBy("store_id", F.date_format("ingested_at", "yyyy-MM")).agg(
            F.count(F.lit(1)), F.count_distinct("transaction_id")
        ).collect()
    }
    got = SA.distinct_transactions_approx(raw).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, ids = exact[(r.store_id, r.load_month)]
        assert r.raw_rows == rows
        assert abs(r.approx_ids - ids) <= 0.05 * ids


def test_distinct_companies_approx(spark, sf001):
    raw = read_job_postings(spark, sf001)
    company = F.lower(F.rtrim(J.P.company_name("company_name")))
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in raw.groupBy("sector", "industry").agg(F.count(F.lit(1)), F.count_distinct(company)).collect()
    }
    for r in PA.distinct_companies_approx(raw).collect():
        rows, n = exact[(r.sector, r.industry)]
        assert r.postings == rows
        if n < 100:
            assert r.approx_companies == n
        else:
            assert abs(r.approx_companies - n) <= 0.05 * n


def test_keyed_table_batches_in_any_order_and_twice(spark, sf001, tmp_path):
    raw = read_cafe_transactions(spark, sf001)
    day = F.to_date("ingested_at")
    cut1, cut2 = "2023-01-01", "2024-01-01"
    table = SA.KeyedSalesTable(spark, str(tmp_path / "keyed"))
    # Later deliveries first, then earlier ones, then a repeat: the result must not change.
    assert table.merge(raw.filter(day >= F.lit(cut2))) > 0
    table.merge(raw.filter(day < F.lit(cut1)))
    table.merge(raw.filter(day < F.lit(cut1)))
    table.merge(raw.filter((day >= F.lit(cut1)) & (day < F.lit(cut2))))
    table.merge(raw)
    assert_same_rows(table.table(), SA.UPSERTED_SALES_SQL, sf001)


def test_keyed_table_takes_a_day_in_two_deliveries(spark, sf001, tmp_path):
    day = read_cafe_transactions(spark, sf001).filter(F.to_date("ingested_at") == F.lit("2024-03-05"))
    first = day.filter(F.pmod(F.xxhash64("transaction_id", "ingested_at"), F.lit(2)) == 0)
    second = day.exceptAll(first)
    table = SA.KeyedSalesTable(spark, str(tmp_path / "keyed"))
    for delivery in (first, second, second, first):
        table.merge(delivery)
    assert first.count() and second.count()
    assert sorted(table.table().collect()) == sorted(SA.keyed_sales(day).collect())
