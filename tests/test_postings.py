"""Posting field extraction, classification and cleaning against reference SQL and hand-checked rows."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrubframe.operators import parsing as P
from scrubframe.plans import postings as J
from scrubframe.sources import JOB_POSTINGS_SCHEMA

CASES = [
    (J.parse_salary_range_job, J.SALARY_RANGE_SQL),
    (J.parse_salary_source_job, J.SALARY_SOURCE_SQL),
    (J.split_company_rating_job, J.COMPANY_RATING_SPLIT_SQL),
    (J.split_location_job, J.LOCATION_SPLIT_SQL),
    (J.split_headquarters_job, J.HEADQUARTERS_SPLIT_SQL),
    (J.resolve_hq_country_job, J.HQ_COUNTRY_SQL),
    (J.normalize_company_size_job, J.COMPANY_SIZE_SQL),
    (J.normalize_revenue_job, J.REVENUE_BAND_SQL),
    (J.normalize_job_title_job, J.NORMALIZED_TITLE_SQL),
    (J.classify_job_level_job, J.JOB_LEVEL_SQL),
    (J.classify_job_role_job, J.JOB_ROLE_SQL),
    (J.tag_job_skills_job, J.JOB_SKILLS_SQL),
    (J.widen_salary_range_job, J.WIDENED_SALARY_SQL),
    (J.duplicate_posting_groups_job, J.DUPLICATE_POSTING_GROUPS_SQL),
    (J.current_postings_job, J.CURRENT_POSTINGS_SQL),
    (J.cleaned_postings, J.CLEANED_POSTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_salary_examples(spark):
    vals = ["$137K-$171K (Payscope est.)", "$50K - $70K (x est.)", "Employer Provided Salary:$80K-$120K",
            "$20-$30 Per Hour (x est.)", "-1", None, "$75K-$131K(Employer est.)"]
    assert _one_col(spark, vals, P.salary_min) == [137, 50, None, None, None, None, 75]
    assert _one_col(spark, vals, P.salary_max) == [171, 70, 120, None, None, None, 131]
    assert _one_col(spark, vals, P.salary_source) == ["Payscope", "x", None, "x", None, None, "Employer"]


def test_company_examples(spark):
    vals = ["Acme Labs\n3.8", "Acme Labs 4.0", "Studio 2000", "Acme Labs", None, "Acme 3.1\n"]
    assert _one_col(spark, vals, P.company_name) == ["Acme Labs", "Acme Labs", "Studio 2000", "Acme Labs", None, "Acme 3.1\n"]
    assert _one_col(spark, vals, P.company_rating) == [3.8, 4.0, None, None, None, None]


def test_location_examples(spark):
    vals = ["New York, NY", "Lakemont, Orr County, MD", "Capitol DC", "Remote", "United States", "-1", None]
    assert _one_col(spark, vals, P.location_city) == ["New York", "Lakemont, Orr County", "Capitol", "Remote", "United States", "-1", None]
    assert _one_col(spark, vals, P.location_state) == ["NY", "MD", "DC", None, None, None, None]


def test_headquarters_examples(spark):
    vals = ["Mountain Vale, CA", "Basel, Switzerland", "Lakemont", "-1", "A, B, C", "London, UK", None]
    assert _one_col(spark, vals, P.hq_city) == ["Mountain Vale", "Basel", None, None, "A", "London", None]
    assert _one_col(spark, vals, P.hq_region) == ["CA", "Switzerland", None, None, "B, C", "UK", None]
    countries = _one_col(spark, vals, lambda c: P.hq_country(P.hq_region(c)))
    assert countries == ["United state", "Switzerland", None, None, "B, C", "United state", None]


def test_size_revenue_examples(spark):
    sizes = ["51 to 200 employees", "10000+ employees", "Unknown", "-1", "200", None, "unknown  "]
    assert _one_col(spark, sizes, P.company_size) == ["51-200", "10000+", None, None, None, None, None]
    revs = ["$10+ billion (USD)", "$1 to $2 billion (USD)", "Less than $1 million (USD)", "Unknown / Non-Applicable", "-1", None]
    assert _one_col(spark, revs, P.revenue_band) == ["10+ billion", "1 to 2 billion", "Less than 1 million", None, None, None]


TITLES = [
    ("Senior Data Scientist", "sr data scientist", "Senior", "Data Scientist / Applied Scientist"),
    ("Data Analyst II", "data analyst mid", "Mid-Level", "Data Analyst"),
    ("Data Engineer III", "data engineer sr", "Senior", "Data Engineer"),
    ("Scientist I - Oncology", "scientist jr oncology", "Entry / junior", "Research / Scientific"),
    ("Data Scientist I", "data scientist i", "Mid-Level", "Data Scientist / Applied Scientist"),
    ("Software Engineer", "software engineer", "Mid-Level", "Data Engineer"),
    ("Retail Analyst", "retail analyst", "Mid-Level", "ML / AI Engineer or Scientist / Director"),
    ("Analytics Manager", "analytics manager", "Mid-Level", "Data Analyst"),
    ("VP, Operations", "vp operations", "Manager / Director", "Executive / Management"),
    ("Lead Developer (Remote)", "lead developer remote", "Lead / Principal", "Software / Engineering"),
    ("Machine Learning Intern – Summer", "machine learning intern summer", "Entry / junior", "ML / AI Engineer or Scientist / Director"),
    ("Computational Biologist", "computational biologist", "Mid-Level", "Data Analyst"),
    ("Actuary", "actuary", "Mid-Level", None),
]

DESCRIPTIONS = [
    ("Reports to the Director of data", "Manager / Director", "N/A"),
    ("Our staff use Tableau and Python", "Lead / Principal", "python - tableau"),
    ("Senior role in Big Data", "Senior", "big-data"),
    ("Junior role, excellent grasp of laws", "Entry / junior", "excel - aws"),
    (None, "Mid-Level", "N/A"),
]


def _postings(spark, rows):
    full = []
    for i, (title, desc, salary) in enumerate(rows):
        full.append((i, title, salary, desc, -1.0, "Acme Labs 4.0", "New York, NY", "Basel, Switzerland",
                     "-1", "-1", "Unknown", "-1", "Unknown", "-1", "-1", None))
    return spark.createDataFrame(full, JOB_POSTINGS_SCHEMA)


def test_title_rules(spark):
    raw = _postings(spark, [(t[0], "nothing relevant", "-1") for t in TITLES])
    got = {r.posting_id: r for r in J.parse_postings(raw).collect()}
    for i, (_, norm, level, role) in enumerate(TITLES):
        assert (got[i].title_normalized, got[i].job_level, got[i].job_role) == (norm, level, role), i


def test_description_rules_and_cleaned_fill(spark):
    raw = _postings(spark, [("Actuary", d[0], "-1") for d in DESCRIPTIONS])
    parsed = {r.posting_id: r for r in J.parse_postings(raw).collect()}
    for i, (_, level, _) in enumerate(DESCRIPTIONS):
        assert parsed[i].job_level == level, i
    cleaned = {r.job_description: r for r in J.clean_postings(raw).collect()}
    for desc, _, skills in DESCRIPTIONS:
        r = cleaned[desc]
        assert r.job_requirements == skills
        assert (r.company_name, r.company_rating, r.hq_country, r.hq_state, r.type_of_ownership, r.sector) == (
            "Acme Labs", "4", "Switzerland", "N/A", "N/A", "Unknown")


def test_duplicates_widen_then_collapse(spark):
    raw = _postings(
        spark,
        [("Data Analyst", "same text", "$50K-$70K (x est.)"), ("data analyst ", "same text", "$60K-$90K (x est.)"),
         ("Data Analyst", "other text", "$55K-$80K (x est.)")],
    )
    rows = J.clean_postings(raw).collect()
    assert len(rows) == 2
    assert {(r.min_salary, r.max_salary) for r in rows} == {(50.0, 90.0)}
    assert {r.job_title for r in rows} == {"Data Analyst"}
