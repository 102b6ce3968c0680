"""Company records, the keyword audit and the search for skills."""

import pytest

from oracle import assert_same_rows
from scrubframe.config import SKILLS
from scrubframe.plans import posting_insights as insights
from scrubframe.sources import JOB_POSTINGS_SCHEMA, read_job_postings


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(insights.company_profiles_job(spark, d), insights.COMPANY_PROFILES_SQL, d)
    assert_same_rows(insights.role_keyword_audit_job(spark, d), insights.ROLE_KEYWORDS_SQL, d)


def test_keywords_inside_other_words(spark):
    # A made-up posting; all keywords but two are missing from its title.
    row = {f.name: None for f in JOB_POSTINGS_SCHEMA} | {"posting_id": 1, "job_title": "Retail Data Analyst"}
    audit = {r.keyword: tuple(r)[2:] for r in insights.role_keyword_audit(spark.createDataFrame([row], JOB_POSTINGS_SCHEMA)).collect()}
    assert len(audit) == 43
    assert {k: v for k, v in audit.items() if any(v)} == {"ai": (1, 1, 1), "data analyst": (1, 0, 0)}


@pytest.mark.parametrize("hidden", [name for name, _ in SKILLS if name != "big data"])
def test_hidden_skills_are_found_again(spark, sf001, hidden):
    others = tuple(s for s in SKILLS if s[0] != hidden)
    found = {r.phrase for r in insights.discover_untracked_skills(read_job_postings(spark, sf001), others).collect()}
    assert hidden in found and not found & {name for name, _ in others}
    assert not found & {"experience", "with", "years", "risk", "metrics"}
