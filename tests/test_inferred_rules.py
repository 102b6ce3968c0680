"""Placeholders and column types found in raw tables. Small rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrubframe.plans import inferred_rules
from scrubframe.sources import read_cafe_transactions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rules_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(inferred_rules.infer_cleaning_rules(spark, d), inferred_rules.INFERRED_RULES_SQL, d)


def test_tables_are_stored_in_inferred_types(spark, sf001, tmp_path):
    rules = {r.column_name: r for r in inferred_rules.infer_cleaning_rules(spark, sf001, str(tmp_path / "out")).filter("table_name = 'cafe_transactions'").collect()}
    stored = spark.read.parquet(f"{tmp_path}/out/cafe_transactions")
    assert "error" in rules["item"].placeholders and "unknown" in rules["quantity"].placeholders
    types = dict(stored.dtypes)
    assert types["quantity"] == "double" and types["transaction_date"] == "date" and types["item"] == "string"
    nulls = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rules]).first()
    assert {c: nulls[c] for c in rules} == {c: r.missing + r.unfit for c, r in rules.items()}
    assert stored.count() == read_cafe_transactions(spark, sf001).count()


def test_small_tables(spark):
    rows = [("n/a", " N/A", "n/a ", "N/a", 1), ("1", "2024-01-01", "x", None, 2), ("2", "2024-02-30", "x", "", 3), ("2.5", "2024-01-03", "x", "  ", 4)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e int")
    rules = inferred_rules.infer_rules(table).collect()
    assert [tuple(r) for r in rules] == [("a", "double", ["n/a"], 1, 0), ("b", "date", ["n/a"], 1, 1), ("c", "string", ["n/a"], 1, 0), ("d", "string", ["n/a"], 4, 0)]
    assert inferred_rules.apply_rules(table, rules).filter("a is null and b is null and c is null and d is null").count() == 1
    assert [tuple(r)[1:] for r in inferred_rules.infer_rules(table.limit(0)).collect()] == [("string", [], 0, 0)] * 4
    assert inferred_rules.infer_rules(table.select("e")).count() == 0
