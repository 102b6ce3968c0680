"""Cleaned tables written and read by catalog name."""

import uuid

import pytest

from scrubframe.plans import named_tables as N
from scrubframe.plans.postings import clean_postings
from scrubframe.sources import create_table, read_job_postings, scan_table


def test_named_tables(spark, sf001, tmp_path):
    schema = f"named_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/tables'")
    N.name_raw_tables(spark, sf001, schema)
    rows = N.build_named_tables(spark, schema).collect()
    sales = [r for r in rows if r.table_name == N.SALES_TABLE]
    assert [r.column_name for r in sorted(sales, key=lambda r: r.position)][:3] == ["id", "item", "item_price"]
    assert {r.rows for r in sales} == {scan_table(spark, f"{schema}.cafe_transactions").count()}
    postings = [r for r in rows if r.table_name == N.POSTINGS_TABLE]
    assert len(postings) == 22 and {r.rows for r in postings} == {clean_postings(read_job_postings(spark, sf001)).count()}
    with pytest.raises(ValueError):
        N.build_named_tables(spark, schema)


def test_a_taken_name_stops_the_run_before_it_writes(spark, sf001, tmp_path):
    schema = f"named_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/tables'")
    N.name_raw_tables(spark, sf001, schema)
    create_table(spark.range(3), f"{schema}.{N.POSTINGS_TABLE}")
    with pytest.raises(ValueError):
        N.build_named_tables(spark, schema)
    assert not spark.catalog.tableExists(f"{schema}.{N.SALES_TABLE}")
    assert scan_table(spark, f"{schema}.{N.POSTINGS_TABLE}").count() == 3
