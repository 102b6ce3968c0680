"""Job postings: field extraction, duplicate handling, classification and the cleaned table.

Scraped postings arrive with composite text fields (a salary band with its estimator, a company
name with its rating appended, 'City, ST' locations), placeholder values and repeated scrapes.
The operators here split those fields, classify each posting by keyword rules, give repeated
scrapes of one posting the widest salary band seen, and produce the 22-column cleaned table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import (
    CLEANED_POSTING_COLUMNS,
    NO_VALUE,
    NO_VALUE_OR_UNKNOWN,
    SKILL_SEPARATOR,
    PostingsConfig,
)
from scrubframe.functions import fold, null_if_token, shortest_text
from scrubframe.operators import parsing as P
from scrubframe.operators.cleaning import fill_display, project_columns
from scrubframe.operators.rules import classify, tag_skills
from scrubframe.session import work_dir
from scrubframe.sources import create_table, read_job_postings

# Columns whose values identify repeated scrapes of one posting. Text compares ignoring case and
# trailing spaces; the description is deliberately not part of the key.
DUPLICATE_KEY = ("job_title", "company", "company_rating", "location", "headquarters")


def duplicate_key_columns(df: DataFrame) -> list[Column]:
    """Comparison columns of the duplicate key for rows that carry `company` and `company_rating`."""
    return [
        fold("job_title").alias("_k_title"),
        fold("company").alias("_k_company"),
        F.col("company_rating").alias("_k_rating"),
        fold("location").alias("_k_location"),
        fold("headquarters").alias("_k_hq"),
    ]


KEY_NAMES = ("_k_title", "_k_company", "_k_rating", "_k_location", "_k_hq")


def parse_postings(raw: DataFrame, cfg: PostingsConfig = PostingsConfig()) -> DataFrame:
    """Add every extracted, normalised and classified field to the raw posting columns."""
    parsed = (
        raw.transform(P.split_company_rating)
        .transform(P.parse_salary_range)
        .transform(P.parse_salary_source)
        .transform(P.split_location)
        .transform(P.split_headquarters)
        .transform(P.resolve_country, home=cfg.home_country)
        .transform(P.normalize_size)
        .transform(P.normalize_revenue)
        .transform(P.normalize_job_title)
        .withColumn("_description_lower", F.lower("job_description"))
    )
    fields = {"title": F.col("title_normalized"), "description": F.col("_description_lower")}
    return (
        parsed.transform(classify, cfg.level_rules, fields, "job_level", cfg.default_level)
        .transform(classify, cfg.role_rules, fields, "job_role")
        .transform(tag_skills, "_description_lower", cfg.skills, SKILL_SEPARATOR)
        .drop("_description_lower")
    )


def widen_salary_range(parsed: DataFrame) -> DataFrame:
    """Give every posting the lowest minimum and highest maximum salary of its duplicate group.

    The group bounds are a partial aggregation (one small row per key and task); they are joined
    back null-safely on the key, so no row is dropped and NULL keys match each other.
    """
    keyed = parsed.select("*", *duplicate_key_columns(parsed))
    bounds = keyed.groupBy(*KEY_NAMES).agg(
        F.min("min_salary").alias("min_salary_final"), F.max("max_salary").alias("max_salary_final")
    )
    b = bounds.select(*[F.col(k).alias(k + "_b") for k in KEY_NAMES], "min_salary_final", "max_salary_final")
    cond = [keyed[k].eqNullSafe(b[k + "_b"]) for k in KEY_NAMES]
    return keyed.join(b, cond, "inner").drop(*KEY_NAMES, *[k + "_b" for k in KEY_NAMES])


def company_attributes() -> dict[str, Column]:
    """What a parsed posting says about its company, besides name, rating and headquarters; NULL if unknown."""
    return {
        "company_size": F.col("company_size"),
        "founded_year": null_if_token("founded", NO_VALUE),
        "type_of_ownership": null_if_token("type_of_ownership", NO_VALUE_OR_UNKNOWN),
        "industry": null_if_token("industry", NO_VALUE),
        "sector": null_if_token("sector", NO_VALUE),
        "revenue_usd": F.col("revenue_usd"),
    }


def cleaned_posting_rows(parsed_widened: DataFrame, cfg: PostingsConfig = PostingsConfig(), keep: tuple = ()) -> DataFrame:
    """The 22 output columns per posting (plus `keep` columns), before copies are collapsed."""
    values = {
        "job_title": F.col("job_title"),
        "job_role": F.col("job_role"),
        "job_level": F.col("job_level"),
        "job_requirements": F.col("job_requirements"),
        "min_salary": F.col("min_salary_final"),
        "max_salary": F.col("max_salary_final"),
        "salary_estimation_method": F.col("salary_estimation_method"),
        "company_name": F.col("company"),
        "company_rating": shortest_text("company_rating"),
        "location_city": F.col("location_city"),
        "location_state": F.col("location_state"),
        "hq_country": F.col("hq_country"),
        "hq_state": F.col("hq_state"),
        "hq_city": F.col("hq_city"),
        **company_attributes(),
        "competitors": null_if_token("competitors", NO_VALUE),
        "job_description": F.col("job_description"),
    }
    rows = project_columns(parsed_widened, values | {c: c for c in keep})
    return fill_display(rows, [c for c in values if c not in cfg.kept_null], cfg.display_token)


def distinct_ignoring_case(df: DataFrame, columns: tuple = CLEANED_POSTING_COLUMNS) -> DataFrame:
    """Collapse rows equal in all columns, ignoring case and trailing spaces, into the smallest one.

    Rows are grouped by a digest of what they compare by, so long texts are no keys. The aggregation
    is partial: a large group of copies is reduced map-side before the shuffle.
    """
    types = dict(df.dtypes)
    compared = F.struct(*[(fold(c) if types[c] == "string" else F.col(c)).alias(c) for c in columns])
    # JSON names each value that is present, so different rows never read alike.
    digest = F.sha2(F.to_json(compared).cast("binary"), 256)
    smallest = df.groupBy(digest.alias("_digest")).agg(F.min(F.struct(*columns)).alias("_row"))
    return smallest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def clean_postings(raw: DataFrame, cfg: PostingsConfig = PostingsConfig()) -> DataFrame:
    """Parse, widen, classify and fill raw postings into the cleaned 22-column table."""
    widened = widen_salary_range(parse_postings(raw, cfg))
    return distinct_ignoring_case(cleaned_posting_rows(widened, cfg))


def duplicate_posting_groups(raw: DataFrame) -> DataFrame:
    """Groups of postings scraped more than once, with how often and how far their bands differ."""
    parsed = raw.transform(P.split_company_rating).transform(P.parse_salary_range)
    keyed = parsed.select("*", *duplicate_key_columns(parsed))
    groups = keyed.groupBy(*KEY_NAMES).agg(
        F.min("job_title").alias("job_title"),
        F.min("company").alias("company"),
        F.max("company_rating").alias("company_rating"),
        F.min("location").alias("location"),
        F.min("headquarters").alias("headquarters"),
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("min_salary", "max_salary").alias("salary_bands"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )
    return groups.filter(F.col("postings") >= 2).drop(*KEY_NAMES)


def latest_scrapes(postings: DataFrame, *carried: str) -> DataFrame:
    """The latest scrape of each posting (ties: largest id), its `carried` columns and the number of scrapes.

    `postings` are rows with `company` and `company_rating`.
    """
    keyed = postings.select("posting_id", "scraped_at", *carried, *duplicate_key_columns(postings))
    latest = keyed.groupBy(*KEY_NAMES).agg(
        F.max(F.struct("scraped_at", "posting_id", *carried)).alias("_latest"), F.count(F.lit(1)).alias("scrapes")
    )
    return latest.select(*[f"_latest.{c}" for c in ("posting_id", "scraped_at", *carried)], "scrapes")


def current_postings(raw: DataFrame) -> DataFrame:
    """The latest scrape of each posting (ties: largest id), with the number of scrapes."""
    return latest_scrapes(P.split_company_rating(raw))


# --- per-posting field jobs --------------------------------------------------------------------


def _fields(spark: SparkSession, data_dir: str, **exprs: Column) -> DataFrame:
    raw = read_job_postings(spark, data_dir)
    return raw.select("posting_id", *[e.alias(n) for n, e in exprs.items()])


def parse_salary_range_job(spark, data_dir):
    return _fields(spark, data_dir, min_salary=P.salary_min("salary_estimate"), max_salary=P.salary_max("salary_estimate"))


def parse_salary_source_job(spark, data_dir):
    return _fields(spark, data_dir, salary_estimation_method=P.salary_source("salary_estimate"))


def split_company_rating_job(spark, data_dir):
    return _fields(spark, data_dir, company=P.company_name("company_name"), company_rating=P.company_rating("company_name"))


def split_location_job(spark, data_dir):
    return _fields(spark, data_dir, location_city=P.location_city("location"), location_state=P.location_state("location"))


def split_headquarters_job(spark, data_dir):
    return _fields(spark, data_dir, hq_city=P.hq_city("headquarters"), hq_region=P.hq_region("headquarters"))


def resolve_hq_country_job(spark, data_dir):
    region = P.hq_region("headquarters")
    return _fields(spark, data_dir, hq_country=P.hq_country(region), hq_state=P.hq_state(region))


def normalize_company_size_job(spark, data_dir):
    return _fields(spark, data_dir, company_size=P.company_size("size"))


def normalize_revenue_job(spark, data_dir):
    return _fields(spark, data_dir, revenue_usd=P.revenue_band("revenue"))


def normalize_job_title_job(spark, data_dir):
    return _fields(spark, data_dir, title_normalized=P.normalize_title("job_title"))


def classify_job_level_job(spark, data_dir):
    return parse_postings(read_job_postings(spark, data_dir)).select("posting_id", "job_level")


def classify_job_role_job(spark, data_dir):
    return parse_postings(read_job_postings(spark, data_dir)).select("posting_id", "job_role")


def tag_job_skills_job(spark, data_dir):
    return parse_postings(read_job_postings(spark, data_dir)).select("posting_id", "job_requirements")


def widen_salary_range_job(spark, data_dir):
    raw = read_job_postings(spark, data_dir)
    parsed = raw.transform(P.split_company_rating).transform(P.parse_salary_range)
    return widen_salary_range(parsed).select("posting_id", "min_salary_final", "max_salary_final")


def duplicate_posting_groups_job(spark, data_dir):
    return duplicate_posting_groups(read_job_postings(spark, data_dir))


def current_postings_job(spark, data_dir):
    return current_postings(read_job_postings(spark, data_dir))


def clean_postings_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean raw postings into a new table (fails if it exists) and return the stored table."""
    path = output or work_dir(spark, "cleaned_postings")
    create_table(clean_postings(read_job_postings(spark, data_dir)), path)
    return spark.read.parquet(path)


def cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned postings of a data folder, computed on the fly (input of the posting reports)."""
    return clean_postings(read_job_postings(spark, data_dir))


# --- reference SQL (DuckDB) over the raw `job_postings` view -----------------------------------
# States the same results independently of the Spark code; used by the tests.


def _sql_rules(rules, fields: dict, default: str | None) -> str:
    parts = []
    for field, needles, label in rules:
        cond = " OR ".join(f"contains({fields[field]}, '{n}')" for n in needles)
        parts.append(f"WHEN COALESCE({cond}, false) THEN '{label}'")
    dflt = "NULL" if default is None else f"'{default}'"
    return "CASE " + " ".join(parts) + f" ELSE {dflt} END"


def _sql_skills(text: str) -> str:
    from scrubframe.config import SKILLS

    found = ", ".join(f"CASE WHEN contains({text}, '{needle}') THEN '{name}' END" for needle, name in SKILLS)
    return f"NULLIF(concat_ws(' - ', {found}), '')"


def _parsed_postings_cte() -> str:
    from scrubframe.config import DEFAULT_LEVEL, LEVEL_RULES, ROLE_RULES

    fields = {"title": "title_normalized", "description": "lower(job_description)"}
    return rf"""
split_postings AS (
    SELECT *,
        NULLIF(regexp_extract(trim(salary_estimate, ' '), '(?i)^\$([0-9]+(?:\.[0-9]+)?)k', 1), '')::DOUBLE AS min_salary,
        NULLIF(regexp_extract(trim(salary_estimate, ' '), '(?i)-\s*\$([0-9]+(?:\.[0-9]+)?)k', 1), '')::DOUBLE AS max_salary,
        NULLIF(regexp_extract(trim(salary_estimate, ' '), '(?i)\(([^)]*) est\.\)', 1), '') AS salary_estimation_method,
        CASE WHEN regexp_matches(trim(company_name, ' '), '(?s)^(.*)[ \t\n\r]([0-9]\.[0-9])\z')
             THEN regexp_extract(trim(company_name, ' '), '(?s)^(.*)[ \t\n\r]([0-9]\.[0-9])\z', 1)
             ELSE trim(company_name, ' ') END AS company,
        NULLIF(regexp_extract(trim(company_name, ' '), '(?s)^(.*)[ \t\n\r]([0-9]\.[0-9])\z', 2), '')::DOUBLE AS company_rating,
        CASE WHEN regexp_matches(trim(location, ' '), '(?s)^(.*?),? (\S{{2}})\z')
             THEN regexp_extract(trim(location, ' '), '(?s)^(.*?),? (\S{{2}})\z', 1)
             ELSE trim(location, ' ') END AS location_city,
        NULLIF(regexp_extract(trim(location, ' '), '(?s)^(.*?),? (\S{{2}})\z', 2), '') AS location_state,
        NULLIF(regexp_extract(trim(headquarters, ' '), '(?s)^([^,]*),\s*(.*)\z', 1), '') AS hq_city,
        NULLIF(regexp_extract(trim(headquarters, ' '), '(?s)^([^,]*),\s*(.*)\z', 2), '') AS hq_region,
        CASE WHEN lower(rtrim(size, ' ')) IN ('-1', 'unknown') THEN NULL
             ELSE NULLIF(replace(regexp_replace(regexp_extract(trim(size, ' '), '(?is)^(.*?)employees', 1), '\s+\z', ''), ' to ', '-'), '') END AS company_size,
        NULLIF(regexp_replace(replace(regexp_extract(revenue, '(?is)^(.*?)\(usd\)', 1), '$', ''), '^\s+|\s+\z', '', 'g'), '') AS revenue_usd,
        trim(replace(replace(replace(replace(replace(replace(replace(
            translate(lower(job_title), '-,./()–', '       '),
            'senior', 'sr'), ' iii', ' sr'), ' ii', ' mid'), ' i ', ' jr '), ' 1 ', ' jr '), '  ', ' '), '  ', ' '), ' ') AS title_normalized
    FROM job_postings
),
parsed_postings AS (
    SELECT *,
        CASE WHEN hq_region IS NULL THEN NULL WHEN length(rtrim(hq_region, ' ')) > 2 THEN hq_region ELSE 'United state' END AS hq_country,
        CASE WHEN length(rtrim(hq_region, ' ')) <= 2 THEN hq_region END AS hq_state,
        {_sql_rules(LEVEL_RULES, fields, DEFAULT_LEVEL)} AS job_level,
        {_sql_rules(ROLE_RULES, fields, None)} AS job_role,
        {_sql_skills("lower(job_description)")} AS job_requirements
    FROM split_postings
),
widened_postings AS (
    SELECT *,
        MIN(min_salary) OVER (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
                                           lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' '))) AS min_salary_final,
        MAX(max_salary) OVER (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
                                           lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' '))) AS max_salary_final
    FROM parsed_postings
),
cleaned_posting_rows AS (
    SELECT job_title, job_role, job_level, COALESCE(job_requirements, 'N/A') AS job_requirements,
        min_salary_final AS min_salary, max_salary_final AS max_salary, salary_estimation_method,
        company AS company_name,
        COALESCE(regexp_replace(CAST(company_rating AS VARCHAR), '\.0$', ''), 'N/A') AS company_rating,
        location_city, COALESCE(location_state, 'N/A') AS location_state,
        COALESCE(hq_country, 'N/A') AS hq_country, COALESCE(hq_state, 'N/A') AS hq_state, COALESCE(hq_city, 'N/A') AS hq_city,
        COALESCE(company_size, 'N/A') AS company_size,
        COALESCE(CASE WHEN lower(rtrim(founded, ' ')) = '-1' THEN NULL ELSE founded END, 'N/A') AS founded_year,
        COALESCE(CASE WHEN lower(rtrim(type_of_ownership, ' ')) IN ('-1', 'unknown') THEN NULL ELSE type_of_ownership END, 'N/A') AS type_of_ownership,
        COALESCE(CASE WHEN lower(rtrim(industry, ' ')) = '-1' THEN NULL ELSE industry END, 'N/A') AS industry,
        COALESCE(CASE WHEN lower(rtrim(sector, ' ')) = '-1' THEN NULL ELSE sector END, 'N/A') AS sector,
        COALESCE(revenue_usd, 'N/A') AS revenue_usd,
        COALESCE(CASE WHEN lower(rtrim(competitors, ' ')) = '-1' THEN NULL ELSE competitors END, 'N/A') AS competitors,
        job_description
    FROM widened_postings
),
cleaned_postings AS (
    SELECT {", ".join(CLEANED_POSTING_COLUMNS)}
    FROM cleaned_posting_rows
    QUALIFY row_number() OVER (
        PARTITION BY {", ".join(f"lower(rtrim({c}, ' '))" if c not in ("min_salary", "max_salary") else c for c in CLEANED_POSTING_COLUMNS)}
        ORDER BY {", ".join(CLEANED_POSTING_COLUMNS)}) = 1
)
"""


PARSED_POSTINGS_CTE_SQL = _parsed_postings_cte()

CLEANED_POSTINGS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT * FROM cleaned_postings"

SALARY_RANGE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, min_salary, max_salary FROM parsed_postings"
SALARY_SOURCE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, salary_estimation_method FROM parsed_postings"
COMPANY_RATING_SPLIT_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, company, company_rating FROM parsed_postings"
LOCATION_SPLIT_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, location_city, location_state FROM parsed_postings"
HEADQUARTERS_SPLIT_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, hq_city, hq_region FROM parsed_postings"
HQ_COUNTRY_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, hq_country, hq_state FROM parsed_postings"
COMPANY_SIZE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, company_size FROM parsed_postings"
REVENUE_BAND_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, revenue_usd FROM parsed_postings"
NORMALIZED_TITLE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, title_normalized FROM parsed_postings"
JOB_LEVEL_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, job_level FROM parsed_postings"
JOB_ROLE_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, job_role FROM parsed_postings"
JOB_SKILLS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, job_requirements FROM parsed_postings"
WIDENED_SALARY_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + "SELECT posting_id, min_salary_final, max_salary_final FROM widened_postings"

DUPLICATE_POSTING_GROUPS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """
SELECT MIN(job_title) AS job_title, MIN(company) AS company, ANY_VALUE(company_rating) AS company_rating,
    MIN(location) AS location, MIN(headquarters) AS headquarters, COUNT(*) AS postings,
    COUNT(DISTINCT CASE WHEN min_salary IS NOT NULL AND max_salary IS NOT NULL THEN (min_salary, max_salary) END) AS salary_bands,
    MIN(min_salary) AS min_salary, MAX(max_salary) AS max_salary,
    MIN(scraped_at) AS first_scraped, MAX(scraped_at) AS last_scraped
FROM parsed_postings
GROUP BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating, lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' '))
HAVING COUNT(*) >= 2
"""

CURRENT_POSTINGS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + """
SELECT posting_id, scraped_at, scrapes FROM (
    SELECT posting_id, scraped_at,
        COUNT(*) OVER w AS scrapes,
        row_number() OVER (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
                                        lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' '))
                           ORDER BY scraped_at DESC, posting_id DESC) AS rn
    FROM parsed_postings
    WINDOW w AS (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company, ' ')), company_rating,
                              lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' ')))
) WHERE rn = 1
"""
