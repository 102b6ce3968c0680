"""What postings tell about companies, about the role keywords, and about skills nobody tracks yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import ROLE_RULES, SKILLS
from scrubframe.functions import contains_any, fold
from scrubframe.plans.postings import PARSED_POSTINGS_CTE_SQL, company_attributes, parse_postings
from scrubframe.sources import read_job_postings

# Sentences end at a full stop or the like before white space, at line breaks and at bullets.
SENTENCE_END = r"[.!?]+(?=\s|\z)|[\n\r•]+"
# Items of an enumeration are set apart by these; brackets end one too.
ITEM_END = r"\s*[,;()\[\]]\s*(?:(?:and|or)\s+)?|\s+(?:and|or)\s+"
# One to three words, the first of which starts with a letter.
PHRASE = r"^\p{L}\S*( \S+){0,2}\z"
# Log-likelihood ratio that chance reaches for one phrase in a hundred million.
LEAST_ASSOCIATION = 32.8


def company_profiles(raw: DataFrame) -> DataFrame:
    """One record per company, each attribute from its newest posting that knows it.

    Every attribute is the greatest by scrape time in one aggregation, so no company's postings are sorted
    or brought together. The headquarters fields are taken from one posting.
    """
    parsed = parse_postings(raw).filter("company is not null")
    newest = F.struct("scraped_at", "posting_id")
    headquarters = [F.col(c) for c in ("hq_city", "hq_state", "hq_country")]
    attributes = {"company_rating": F.col("company_rating"), **company_attributes()}
    latest = lambda value, known: F.max_by(value, F.when(known, newest))
    profiles = parsed.groupBy(fold("company").alias("_company")).agg(
        F.min("company").alias("company"),
        F.count("*").alias("postings"),
        F.max("scraped_at").alias("last_seen"),
        latest(F.struct(*headquarters), F.coalesce(*headquarters).isNotNull()).alias("hq"),
        *(latest(value, value.isNotNull()).alias(name) for name, value in attributes.items()),
    )
    rest = [name for name in attributes if name != "company_rating"]
    return profiles.select("company", "postings", "last_seen", "company_rating", "hq.hq_city", "hq.hq_state", "hq.hq_country", *rest)


def role_keyword_audit(raw: DataFrame, rules: tuple = ROLE_RULES) -> DataFrame:
    """Per role keyword: postings with it in the title, those it helps decide, and those where it only hits inside a word."""
    titles = parse_postings(raw).select(F.col("title_normalized").alias("title"), "job_role")
    audited = []
    for _, keywords, role in rules:
        for keyword in keywords:
            found = F.col("title").contains(keyword)
            decided = found & (F.col("job_role") == role)
            as_word = F.concat(F.lit(" "), "title", F.lit(" ")).contains(f" {keyword.strip()} ")
            counts = {"postings": found, "decided": decided, "inside_word": decided & ~as_word}
            audited.append(F.struct(F.lit(role).alias("job_role"), F.lit(keyword).alias("keyword"), *(F.count_if(c).alias(n) for n, c in counts.items())))
    return titles.agg(F.array(*audited).alias("keywords")).select(F.inline("keywords"))


def _association(both: Column, phrase: Column, tracked: Column, everything: Column) -> Column:
    """Dunning's log-likelihood ratio for a phrase to stand beside tracked skills more often than by chance."""
    cells = [
        (both, phrase * tracked),
        (phrase - both, phrase * (everything - tracked)),
        (tracked - both, (everything - phrase) * tracked),
        (everything - phrase - tracked + both, (everything - phrase) * (everything - tracked)),
    ]
    return 2 * sum(F.when(seen > 0, seen * F.log(seen * everything / expected)).otherwise(0.0) for seen, expected in cells)


def discover_untracked_skills(raw: DataFrame, skills: tuple = SKILLS, least: float = LEAST_ASSOCIATION) -> DataFrame:
    """Phrases that postings enumerate together with tracked skills, far more often than other phrases are.

    A skill rarely stands alone: descriptions list it beside others. So the items of every enumeration are
    counted, and those that keep company with tracked keywords beyond chance are likely skills. Equal
    descriptions count once. Columns: the phrase, its descriptions, the share of its mentions beside a
    tracked skill, and the strength of the association.
    """
    keywords = [needle for needle, _ in skills]
    texts = raw.select(F.lower("job_description").alias("text")).filter("text is not null").withColumn("text_id", F.sha2("text", 256)).dropDuplicates(["text_id"])
    sentences = texts.select("text_id", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    # What comes before the first separator is the start of a sentence, not an item.
    items = F.slice(F.split("sentence", ITEM_END), 2, F.greatest(F.size(F.split("sentence", ITEM_END)) - 1, F.lit(0)))
    listed = sentences.select("text_id", contains_any(F.col("sentence"), keywords).alias("tracked"), F.explode(items).alias("phrase"))
    listed = listed.withColumn("phrase", F.trim("phrase")).filter(F.col("phrase").rlike(PHRASE) & ~contains_any(F.col("phrase"), keywords))
    # Per description first, so that a phrase in every text is summed up before it is brought together.
    per_text = listed.groupBy("phrase", "text_id").agg(F.count_if("tracked").alias("both"), F.count("*").alias("n"))
    phrases = per_text.groupBy("phrase").agg(F.count("*").alias("postings"), F.sum("both").cast("double").alias("both"), F.sum("n").cast("double").alias("n"))
    totals = phrases.agg(F.sum("both").alias("tracked"), F.sum("n").alias("everything"))
    scored = phrases.crossJoin(F.broadcast(totals)).withColumn("association", _association(*map(F.col, ("both", "n", "tracked", "everything"))))
    more_often = F.col("both") * F.col("everything") > F.col("n") * F.col("tracked")
    return scored.filter(more_often & (F.col("association") >= least)).select("phrase", "postings", (F.col("both") / F.col("n")).alias("beside_tracked"), "association")


def company_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_profiles(read_job_postings(spark, data_dir))


def role_keyword_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_keyword_audit(read_job_postings(spark, data_dir))


def discover_untracked_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_untracked_skills(read_job_postings(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_ATTRIBUTES_SQL = {
    "company_rating": "company_rating",
    "company_size": "company_size",
    "founded_year": "CASE WHEN lower(rtrim(founded, ' ')) <> '-1' THEN founded END",
    "type_of_ownership": "CASE WHEN lower(rtrim(type_of_ownership, ' ')) NOT IN ('-1', 'unknown') THEN type_of_ownership END",
    "industry": "CASE WHEN lower(rtrim(industry, ' ')) <> '-1' THEN industry END",
    "sector": "CASE WHEN lower(rtrim(sector, ' ')) <> '-1' THEN sector END",
    "revenue_usd": "revenue_usd",
}


def _newest_sql(value: str, known: str) -> str:
    return f"(array_agg({value} ORDER BY scraped_at DESC, posting_id DESC) FILTER (WHERE ({known}) IS NOT NULL))[1]"


_HQ_SQL = {c: f"{_newest_sql(c, 'COALESCE(hq_city, hq_state, hq_country)')} AS {c}" for c in ("hq_city", "hq_state", "hq_country")}
_NEWEST_SQL = {name: f"{_newest_sql(value, value)} AS {name}" for name, value in _ATTRIBUTES_SQL.items()}

COMPANY_PROFILES_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + f"""
SELECT MIN(company) AS company, COUNT(*) AS postings, MAX(scraped_at) AS last_seen, {_NEWEST_SQL.pop("company_rating")}, {", ".join([*_HQ_SQL.values(), *_NEWEST_SQL.values()])}
FROM parsed_postings WHERE company IS NOT NULL GROUP BY lower(rtrim(company, ' '))
"""

ROLE_KEYWORDS_SQL = "WITH " + PARSED_POSTINGS_CTE_SQL + f""",
keywords(role, keyword) AS (VALUES {", ".join(f"('{role}', '{k}')" for _, ks, role in ROLE_RULES for k in ks)})
SELECT role AS job_role, keyword, COUNT(*) FILTER (WHERE contains(title_normalized, keyword)) AS postings,
    COUNT(*) FILTER (WHERE contains(title_normalized, keyword) AND job_role = role) AS decided,
    COUNT(*) FILTER (WHERE contains(title_normalized, keyword) AND job_role = role
        AND NOT contains(' ' || title_normalized || ' ', ' ' || trim(keyword) || ' ')) AS inside_word
FROM keywords, parsed_postings GROUP BY role, keyword
"""
