"""Reports over cleaned job postings, plus quality profiles and a quarantine of unparsable postings.

The reports answer where and for which roles postings are published, what they pay, which skills
they ask for and which companies hire most. They read the cleaned postings, so repeated scrapes
are already collapsed and placeholders normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.config import NO_VALUE_OR_UNKNOWN, SKILL_NAMES, SKILL_SEPARATOR
from scrubframe.functions import fold, is_token, utc_date
from scrubframe.operators import parsing as P
from scrubframe.operators.metrics import fold_groups
from scrubframe.plans.postings import PARSED_POSTINGS_CTE_SQL, cleaned_postings, latest_scrapes, parse_postings
from scrubframe.plans.sales_analytics import QUANTILE_ACCURACY, approx_distinct
from scrubframe.plans.sales_quality import profile_text_columns
from scrubframe.session import work_dir
from scrubframe.sources import read_job_postings

POSTING_TEXT_COLUMNS = (
    "job_title",
    "salary_estimate",
    "job_description",
    "company_name",
    "location",
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
    "competitors",
)


def skills_of(requirements: str | Column = "job_requirements") -> Column:
    """Tracked skills named in a cleaned skill list ('N/A' names none)."""
    r = F.col(requirements) if isinstance(requirements, str) else requirements
    return F.when(r.isNotNull() & (r != F.lit("N/A")), F.split(r, SKILL_SEPARATOR)).otherwise(F.array().cast("array<string>"))


def _both_salaries() -> Column:
    return F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull()


def skill_pair_counts(cleaned: DataFrame) -> DataFrame:
    """Postings per unordered pair of skills asked for together (pairs come from one row's list)."""
    s = F.array_distinct(skills_of())
    pairs = F.flatten(F.transform(s, lambda a: F.transform(F.filter(s, lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return cleaned.select(F.explode(pairs).alias("p")).groupBy("p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("postings"))


def postings_by_state(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("location_state").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct(fold("company_name")).alias("companies"),
        F.avg("min_salary").alias("avg_min_salary"),
        F.avg("max_salary").alias("avg_max_salary"),
    )


def rating_by_sector(cleaned: DataFrame) -> DataFrame:
    rating = F.when(F.col("company_rating") != F.lit("N/A"), F.col("company_rating").try_cast("double"))
    return cleaned.groupBy("sector").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct(fold("company_name")).alias("companies"), F.avg(rating).alias("avg_rating")
    )


def top_hiring_companies(raw: DataFrame, top: int = 20) -> DataFrame:
    """Companies with the most current postings (repeated scrapes count once), ranked."""
    companies = latest_scrapes(P.split_company_rating(raw), "company")
    exact = companies.filter(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("postings"))
    counts = fold_groups(exact, [], "company", ["postings"])
    best = counts.orderBy(F.desc("postings"), F.asc("company")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("company"))).cast("int").alias("rank"), "company", "postings"
    )


def salary_by_group(cleaned: DataFrame, *keys: str) -> DataFrame:
    both = _both_salaries()
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(both).alias("with_salary"),
        F.avg(F.when(both, F.col("min_salary"))).alias("avg_min_salary"),
        F.avg(F.when(both, F.col("max_salary"))).alias("avg_max_salary"),
    )


def salary_by_hq_country(cleaned: DataFrame) -> DataFrame:
    return salary_by_group(cleaned, "hq_country")


def salary_by_role_level(cleaned: DataFrame) -> DataFrame:
    return salary_by_group(cleaned, "job_role", "job_level")


def salary_quantiles_by_role(cleaned: DataFrame) -> DataFrame:
    q = F.percentile_approx("max_salary", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return cleaned.filter(F.col("max_salary").isNotNull()).groupBy("job_role").agg(
        F.count(F.lit(1)).alias("postings"), q.alias("_q")
    ).select("job_role", "postings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def distinct_companies_approx(raw: DataFrame) -> DataFrame:
    company = fold(P.company_name("company_name"))
    return raw.groupBy("sector", "industry").agg(F.count(F.lit(1)).alias("postings"), approx_distinct(company).alias("approx_companies"))


def frequent_title_terms(raw: DataFrame, top: int = 50) -> DataFrame:
    words = F.array_distinct(F.filter(F.split(P.normalize_title("job_title"), " "), lambda w: w != F.lit("")))
    counts = raw.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("postings"))
    best = counts.orderBy(F.desc("postings"), F.asc("word")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("word"))).cast("int").alias("rank"), "word", "postings")


def level_by_company_size(cleaned: DataFrame) -> DataFrame:
    counts = cleaned.groupBy("company_size", "job_level").agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("size_share", F.col("postings") / F.sum("postings").over(Window.partitionBy("company_size")))


def salary_by_skill(cleaned: DataFrame) -> DataFrame:
    rows = cleaned.select(F.explode(F.array_distinct(skills_of())).alias("skill"), "min_salary", "max_salary")
    return rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("min_salary").alias("avg_min_salary"), F.avg("max_salary").alias("avg_max_salary")
    )


def skill_demand_by_role(cleaned: DataFrame) -> DataFrame:
    """Per role and skill: postings asking for it, all postings of the role, and the share.

    One aggregation per role counts every skill at once, so no join back to role totals is needed.
    """
    s = skills_of()
    per_role = cleaned.groupBy("job_role").agg(
        F.count(F.lit(1)).alias("role_postings"), *[F.count_if(F.array_contains(s, k)).alias(f"_s{i}") for i, k in enumerate(SKILL_NAMES)]
    )
    long = per_role.select(
        "job_role",
        "role_postings",
        F.explode(F.array(*[F.struct(F.lit(k).alias("skill"), F.col(f"_s{i}").alias("postings")) for i, k in enumerate(SKILL_NAMES)])).alias("x"),
    )
    return long.filter(F.col("x.postings") > 0).select(
        "job_role", "x.skill", "x.postings", "role_postings", (F.col("x.postings") / F.col("role_postings")).alias("share")
    )


def profile_postings_quality(raw: DataFrame) -> DataFrame:
    return profile_text_columns(
        raw, POSTING_TEXT_COLUMNS, lambda v: is_token(v, NO_VALUE_OR_UNKNOWN), (), blank=lambda v: v.rlike(r"^\s*\z")
    ).select(
        "column_name", "rows", "nulls", F.col("sentinels").alias("placeholders"), "empties", "distinct_values", "max_chars"
    )


def flag_invalid_postings(raw: DataFrame) -> DataFrame:
    lo, hi = P.salary_min("salary_estimate"), P.salary_max("salary_estimate")
    d = F.col("job_description")
    checks = [
        ("salary_unparsed", lo.isNull() | hi.isNull()),
        ("salary_inverted", lo > hi),
        ("no_rating", P.company_rating("company_name").isNull()),
        ("no_description", d.isNull() | d.rlike(r"^\s*\z") | (F.regexp_replace(d, r"^\s+|\s+\z", "") == F.lit("-1"))),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return raw.withColumn("failed_checks", failed).filter(F.size("failed_checks") > 0)


def validate_postings(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write postings that fail a parse check, with their raw columns, to a quarantine table."""
    path = quarantine_path or work_dir(spark, "postings_quarantine")
    flag_invalid_postings(read_job_postings(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("posting_id", "failed_checks")


# --- jobs over a data folder ------------------------------------------------------------------


def skill_pair_counts_job(spark, data_dir):
    return skill_pair_counts(cleaned_postings(spark, data_dir))


def postings_by_state_job(spark, data_dir):
    return postings_by_state(cleaned_postings(spark, data_dir))


def rating_by_sector_job(spark, data_dir):
    return rating_by_sector(cleaned_postings(spark, data_dir))


def top_hiring_companies_job(spark, data_dir):
    return top_hiring_companies(read_job_postings(spark, data_dir))


def salary_by_hq_country_job(spark, data_dir):
    return salary_by_hq_country(cleaned_postings(spark, data_dir))


def salary_quantiles_by_role_job(spark, data_dir):
    return salary_quantiles_by_role(cleaned_postings(spark, data_dir))


def distinct_companies_approx_job(spark, data_dir):
    return distinct_companies_approx(read_job_postings(spark, data_dir))


def frequent_title_terms_job(spark, data_dir):
    return frequent_title_terms(read_job_postings(spark, data_dir))


def level_by_company_size_job(spark, data_dir):
    return level_by_company_size(cleaned_postings(spark, data_dir))


def salary_by_skill_job(spark, data_dir):
    return salary_by_skill(cleaned_postings(spark, data_dir))


def salary_by_role_level_job(spark, data_dir):
    return salary_by_role_level(cleaned_postings(spark, data_dir))


def skill_demand_by_role_job(spark, data_dir):
    return skill_demand_by_role(cleaned_postings(spark, data_dir))


def profile_postings_quality_job(spark, data_dir):
    return profile_postings_quality(read_job_postings(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_SKILLS_CTE = """,
posting_skills AS (
    SELECT *, CASE WHEN job_requirements = 'N/A' THEN []::VARCHAR[] ELSE string_split(job_requirements, ' - ') END AS skills
    FROM cleaned_postings
),
skill_rows AS (SELECT *, unnest(list_distinct(skills)) AS skill FROM posting_skills)
"""

SKILL_PAIR_COUNTS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + _SKILLS_CTE + """
SELECT a.skill AS skill_a, b.skill AS skill_b, COUNT(*) AS postings
FROM (SELECT row_number() OVER () AS rid, skills FROM posting_skills) p,
     LATERAL (SELECT unnest(list_distinct(p.skills)) AS skill) a,
     LATERAL (SELECT unnest(list_distinct(p.skills)) AS skill) b
WHERE a.skill < b.skill
GROUP BY 1, 2
"""

POSTINGS_BY_STATE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """
SELECT location_state, COUNT(*) AS postings, COUNT(DISTINCT lower(rtrim(company_name, ' '))) AS companies,
    AVG(min_salary) AS avg_min_salary, AVG(max_salary) AS avg_max_salary
FROM cleaned_postings GROUP BY 1
"""

RATING_BY_SECTOR_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """
SELECT sector, COUNT(*) AS postings, COUNT(DISTINCT lower(rtrim(company_name, ' '))) AS companies,
    AVG(CASE WHEN company_rating <> 'N/A' THEN TRY_CAST(company_rating AS DOUBLE) END) AS avg_rating
FROM cleaned_postings GROUP BY 1
"""

TOP_HIRING_COMPANIES_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """,
current AS (
    SELECT company FROM (
        SELECT company, row_number() OVER (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
            lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' ')) ORDER BY scraped_at DESC, posting_id DESC) AS rn
        FROM parsed_postings
    ) WHERE rn = 1 AND company IS NOT NULL
),
counts AS (SELECT MIN(company) AS company, COUNT(*) AS postings FROM current GROUP BY lower(rtrim(company, ' ')))
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company) AS INTEGER) AS rank, company, postings
FROM counts ORDER BY postings DESC, company LIMIT 20
"""

_SALARY_GROUP = """ COUNT(*) AS postings, COUNT(*) FILTER (WHERE min_salary IS NOT NULL AND max_salary IS NOT NULL) AS with_salary,
    AVG(CASE WHEN min_salary IS NOT NULL AND max_salary IS NOT NULL THEN min_salary END) AS avg_min_salary,
    AVG(CASE WHEN min_salary IS NOT NULL AND max_salary IS NOT NULL THEN max_salary END) AS avg_max_salary
FROM cleaned_postings """

SALARY_BY_HQ_COUNTRY_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT hq_country," + _SALARY_GROUP + "GROUP BY 1"
SALARY_BY_ROLE_LEVEL_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT job_role, job_level," + _SALARY_GROUP + "GROUP BY 1, 2"

FREQUENT_TITLE_TERMS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """,
words AS (SELECT posting_id, unnest(list_distinct(list_filter(string_split(title_normalized, ' '), lambda w: w <> ''))) AS word FROM parsed_postings),
counts AS (SELECT word, COUNT(*) AS postings FROM words GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, word) AS INTEGER) AS rank, word, postings
FROM counts ORDER BY postings DESC, word LIMIT 50
"""

LEVEL_BY_COMPANY_SIZE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """
SELECT company_size, job_level, COUNT(*) AS postings, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY company_size) AS size_share
FROM cleaned_postings GROUP BY 1, 2
"""

SALARY_BY_SKILL_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + _SKILLS_CTE + """
SELECT skill, COUNT(*) AS postings, AVG(min_salary) AS avg_min_salary, AVG(max_salary) AS avg_max_salary
FROM skill_rows GROUP BY 1
"""

SKILL_DEMAND_BY_ROLE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + _SKILLS_CTE + """,
roles AS (SELECT job_role, COUNT(*) AS role_postings FROM cleaned_postings GROUP BY 1),
demand AS (SELECT job_role, skill, COUNT(*) AS postings FROM skill_rows GROUP BY 1, 2)
SELECT d.job_role, d.skill, d.postings, r.role_postings, d.postings / r.role_postings AS share
FROM demand d JOIN roles r ON d.job_role IS NOT DISTINCT FROM r.job_role
"""


def _profile_postings_sql() -> str:
    parts = []
    for c in POSTING_TEXT_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"COUNT(*) FILTER (WHERE lower(rtrim({c}, ' ')) IN ('-1', 'unknown')) AS placeholders, "
            f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS empties, "
            f"COUNT(DISTINCT {c}) AS distinct_values, CAST(MAX(length({c})) AS BIGINT) AS max_chars FROM job_postings"
        )
    return "\nUNION ALL\n".join(parts)


POSTINGS_QUALITY_PROFILE_SQL = _profile_postings_sql()

INVALID_POSTINGS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + r"""
SELECT posting_id, failed_checks FROM (
    SELECT posting_id, list_filter([
        CASE WHEN min_salary IS NULL OR max_salary IS NULL THEN 'salary_unparsed' END,
        CASE WHEN min_salary > max_salary THEN 'salary_inverted' END,
        CASE WHEN company_rating IS NULL THEN 'no_rating' END,
        CASE WHEN job_description IS NULL OR regexp_full_match(job_description, '\s*')
             OR regexp_replace(job_description, '^\s+|\s+$', '', 'g') = '-1' THEN 'no_description' END
    ], lambda x: x IS NOT NULL) AS failed_checks
    FROM parsed_postings
) WHERE len(failed_checks) > 0
"""


def posting_salary_by_month(raw: DataFrame) -> DataFrame:
    """Per scrape month and job role: current postings and their average salary band.

    Repeated scrapes count once (the latest scrape of each posting); means skip missing bounds.
    """
    current = latest_scrapes(parse_postings(raw), "job_role", "min_salary", "max_salary")
    return current.groupBy(F.date_format(utc_date("scraped_at"), "yyyy-MM").alias("month"), "job_role").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("min_salary").alias("avg_min_salary"), F.avg("max_salary").alias("avg_max_salary")
    )


def posting_salary_by_month_job(spark, data_dir):
    return posting_salary_by_month(read_job_postings(spark, data_dir))


POSTING_SALARY_BY_MONTH_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """,
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
            lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' ')) ORDER BY scraped_at DESC, posting_id DESC) AS rn
        FROM parsed_postings
    ) WHERE rn = 1
)
SELECT strftime(scraped_at, '%Y-%m') AS month, job_role, COUNT(*) AS postings,
    AVG(min_salary) AS avg_min_salary, AVG(max_salary) AS avg_max_salary
FROM current GROUP BY 1, 2
"""
