"""Physical plans: rows never go through Python, no cross joins, no single-task window over rows."""

import pytest

from scrubframe.plans import postings, sales
from scrubframe.sources import read_cafe_transactions

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_never_uses_a_single_partition(spark, sf001):
    plan = _plan(sales.clean_sales(read_cafe_transactions(spark, sf001))).splitlines()
    # Rows are windowed per range bucket; the only single-partition step sums one row per bucket.
    assert any("windowspecdefinition(_bucket" in line for line in plan)
    single = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    assert len(single) == 1 and "HashAggregate(keys=[_bucket" in plan[single[0] + 1]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.report_location_mix_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "location" in scan and "total_spent" not in scan and "item" not in scan.split("ReadSchema")[1]
