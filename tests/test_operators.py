"""Small operators composed with DataFrame.transform."""

from pyspark.sql import functions as F

from scrubframe.config import LEVEL_RULES, PRICE_LABELS, SKILLS
from scrubframe.operators import cleaning as C
from scrubframe.operators import metrics as M
from scrubframe.operators import parsing as P
from scrubframe.operators import rules as R


def test_cleaning_operators_compose(spark):
    df = spark.createDataFrame([("ERROR", " 2 ", None), ("tea", "x", "a")], "item string, q string, pay string")
    out = (
        df.transform(lambda d: C.null_sentinels(d, {"item": ["ERROR", "UNKNOWN"]}))
        .transform(lambda d: C.cast_numeric(d, ["q"]))
        .transform(lambda d: C.fill_defaults(d, {"pay": "N/A"}))
        .transform(lambda d: C.project_columns(d, {"name": "item", "qty": "q", "payment": F.col("pay")}))
        .collect()
    )
    assert [tuple(r) for r in out] == [(None, 2.0, "N/A"), ("tea", None, "a")]


def test_infer_category_and_fill_display(spark):
    df = spark.createDataFrame([(None, 1.5), ("Cake", 3.0), (None, 2.5)], "item string, price double")
    got = [r.item for r in C.infer_category(df, "item", "price", PRICE_LABELS).collect()]
    assert got == ["Tea", "Cake", None]
    shown = C.fill_display(df, ["item"]).collect()
    assert [r.item for r in shown] == ["N/A", "Cake", "N/A"]


def test_count_and_sort(spark):
    df = spark.createDataFrame([("Cash",), ("cash ",), ("Card",)], "pay string")
    got = M.sort_by_measure(M.count_by(df, "pay", "n"), "n", "pay").collect()
    assert [(r.pay, r.n) for r in got] == [("Cash", 2), ("Card", 1)]


def test_dataframe_parsers(spark):
    df = spark.createDataFrame(
        [("$50K-$70K (Payscope est.)", "Acme 4.1", "Austin, TX", "Basel, Switzerland", "51 to 200 employees", "$1 to $2 billion (USD)", "Senior Data Engineer")],
        "salary_estimate string, company_name string, location string, headquarters string, size string, revenue string, job_title string",
    )
    out = (
        df.transform(P.parse_salary_range).transform(P.parse_salary_source).transform(P.split_company_rating)
        .transform(P.split_location).transform(P.split_headquarters).transform(P.resolve_country)
        .transform(P.normalize_size).transform(P.normalize_revenue).transform(P.normalize_job_title)
        .transform(lambda d: R.classify(d, LEVEL_RULES, {"title": F.col("title_normalized"), "description": F.lit(None).cast("string")}, "job_level", "Mid-Level"))
        .transform(lambda d: R.tag_skills(d, "job_title", SKILLS))
    ).first()
    assert (out.min_salary, out.max_salary, out.salary_estimation_method) == (50.0, 70.0, "Payscope")
    assert (out.company, out.company_rating, out.location_city, out.location_state) == ("Acme", 4.1, "Austin", "TX")
    assert (out.hq_city, out.hq_country, out.hq_state) == ("Basel", "Switzerland", None)
    assert (out.company_size, out.revenue_usd, out.title_normalized, out.job_level) == ("51-200", "1 to 2 billion", "sr data engineer", "Senior")
    assert out.job_requirements is None
