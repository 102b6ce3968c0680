"""Café cleaning and the four reports against reference SQL, plus hand-checked rows."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrubframe.plans import sales as S
from scrubframe.sources import CAFE_TRANSACTIONS_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_sales_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = S.read_cafe_transactions(spark, d)
    cleaned = S.clean_sales(raw)
    assert cleaned.count() == raw.count()
    if folder == "odd":
        # The odd table repeats (date, id, load time, file) with different values, so numbers
        # among such rows are arbitrary; compare the rows without them.
        sql = "SELECT * EXCLUDE (order_id) FROM (" + S.CLEAN_SALES_SQL + ")"
        assert_same_rows(cleaned.drop("order_id"), sql, d)
    else:
        assert_same_rows(cleaned, S.CLEAN_SALES_SQL, d)


def test_order_ids_are_gap_free(spark, sf001):
    ids = S.clean_sales(S.read_cafe_transactions(spark, sf001)).agg(
        F.min("order_id"), F.max("order_id"), F.count("order_id"), F.count_distinct("order_id")
    ).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (S.report_monthly_sales_job, S.MONTHLY_SALES_REPORT_SQL, False),
        (S.report_item_contribution_job, S.ITEM_CONTRIBUTION_REPORT_SQL, True),
        (S.report_location_mix_job, S.LOCATION_MIX_REPORT_SQL, False),
        (S.report_payment_mix_job, S.PAYMENT_MIX_REPORT_SQL, False),
        (S.sequence_sales_rows_job, S.SEQUENCED_SALES_ROWS_SQL, False),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder, job, sql, ordered):
    d = request.getfixturevalue(folder)
    df = job(spark, d)
    if folder == "odd" and "order_id" in df.columns:
        df, sql = df.drop("order_id"), "SELECT * EXCLUDE (order_id) FROM (" + sql + ")"
    assert_same_rows(df, sql, d, ordered)


def test_conform_sales_matches_sql(spark, sf001):
    assert_same_rows(S.conform_sales_job(spark, sf001), S.CONFORMED_SALES_SQL, sf001)


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        item, qty, price, total = r[:4]
        date = r[4] if len(r) > 4 else "2023-05-01"
        full.append((f"T{i}", item, qty, price, total, "Cash", "In-store", date, 1, "f.csv", None))
    return spark.createDataFrame(full, CAFE_TRANSACTIONS_SCHEMA)


GOLDEN = [
    # item, quantity, price, total -> item, price, quantity, total
    (("Coffee", "2", "2.0", "4.0"), ("Coffee", 2.0, 2.0, 4.0)),
    (("UNKNOWN", "ERROR", "2.0", "6.0"), ("Coffee", 2.0, 3.0, 6.0)),
    (("UNKNOWN", "ERROR", None, "6.0"), ("AVGpro", 2.9, 6.0 / 2.9, 6.0)),
    (("Tea", "2", None, "UNKNOWN"), ("Tea", 1.5, 2.0, 3.0)),
    ((None, "2", "5.0", "6.0"), ("JuORCa", 3.0, 2.0, 6.0)),
    (("ERROR", "3", None, "12.0"), ("SmORSa", 4.0, 3.0, 12.0)),
    (("Cake", "2", "9.0", "18.0"), ("Cake", 3.0, 2.0, 18.0)),
    ((None, "2", None, "5.0"), (None, 2.5, 2.0, 5.0)),
    ((None, "0", "1.0", "0.0"), ("Cookie", 1.0, 0.0, 0.0)),
    ((None, None, "0", "4.0"), (None, 0.0, 1.0, 4.0)),
    ((None, None, None, None), ("AVGpro", 2.9, 1.0, 2.9)),
    (("Muffin", "2", None, "5.0"), ("Muffin", 2.5, 2.0, 5.0)),
    (("tea", "error ", None, "3.0"), ("tea", 1.5, 2.0, 3.0)),
    (("Salad", "abc", None, "10.0"), ("Salad", 5.0, 2.0, 10.0)),
    (("2", "1", None, "7.0"), ("2", 7.0, 1.0, 7.0)),
    (("Tea", " 2", "NaN", "inf"), ("Tea", 1.5, 2.0, 3.0)),
    (("Tea", "3d", "1.5", "1e1"), ("Tea", 1.5, 10.0 / 1.5, 10.0)),
]


def test_golden_imputation(spark):
    raw = _raw(spark, [g[0] for g in GOLDEN])
    got = {r.transaction_id: r for r in S.impute_sales(raw).collect()}
    for i, (_, (item, price, qty, total)) in enumerate(GOLDEN):
        r = got[f"T{i}"]
        assert r.new_item == item, (i, r)
        assert r.item_price == pytest.approx(price), (i, r)
        assert r.new_quantity == pytest.approx(qty), (i, r)
        assert r.new_total_spent == pytest.approx(total), (i, r)


def test_numbering_by_date_then_id(spark):
    raw = spark.createDataFrame(
        [
            ("T3", "Tea", "1", "1.5", "1.5", None, "x", "2023-05-01", 1, "a", None),
            ("T1", "Tea", "1", "1.5", "1.5", "Cash", None, "ERROR", 1, "a", None),
            ("T2", "Tea", "1", "1.5", "1.5", "Cash", "x", "2023-05-01", 1, "a", None),
        ],
        CAFE_TRANSACTIONS_SCHEMA,
    )
    rows = sorted(S.clean_sales(raw).collect(), key=lambda r: r.order_id)
    assert [r.new_transaction_date for r in rows] == ["2023-05-01", "2023-05-01", "2025-01-01"]
    assert rows[0].new_payment_method == "Cash" and rows[1].new_payment_method == "N/A"
    assert rows[2].new_location == "N/A"


def test_monthly_report_text(spark):
    sales = spark.createDataFrame(
        [
            Row(total_spent=100.0, transaction_date="2023-01-10"),
            Row(total_spent=150.0, transaction_date="2023-02-10"),
            Row(total_spent=50.0, transaction_date="2023-04-10"),
            Row(total_spent=999.0, transaction_date="2025-01-01"),
            Row(total_spent=5.0, transaction_date=None),
        ]
    ).withColumn("transaction_date", F.to_date("transaction_date"))
    got = {r.month: r for r in S.report_monthly_sales(sales).collect()}
    assert set(got) == {"2023-01", "2023-02", "2023-04"}
    assert (got["2023-01"].avg_difference, got["2023-01"].monthly_change) == ("0 %", " %")
    assert (got["2023-02"].avg_difference, got["2023-02"].monthly_change) == ("50 %", "50 %")
    assert (got["2023-04"].avg_difference, got["2023-04"].monthly_change) == ("-50 %", "-66.7 %")


def test_location_mix_merges_case_and_trailing_space(spark):
    sales = spark.createDataFrame([Row(location=v) for v in ["Takeaway", "takeaway ", "N/A", " Takeaway"]])
    got = {r.location: (r.total_location, r.percent_of_total) for r in S.report_location_mix(sales).collect()}
    assert got == {"Takeaway": (2, "50 %"), "N/A": (1, "25 %"), " Takeaway": (1, "25 %")}


def test_item_report_order_null_last(spark):
    sales = spark.createDataFrame(
        [Row(item="Tea", quantity=1.0, total_spent=30.0), Row(item=None, quantity=1.0, total_spent=10.0),
         Row(item="Cake", quantity=1.0, total_spent=10.0)],
        "item string, quantity double, total_spent double",
    )
    got = [(r.item, r.percentage_of_total) for r in S.report_item_contribution(sales).collect()]
    assert got == [("Tea", "60 %"), ("Cake", "20 %"), (None, "20 %")]


def test_run_cafe_reports_replaces_all_or_nothing(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "reports")
    items = S.run_cafe_reports(spark, sf001, out)
    assert_same_rows(items, S.ITEM_CONTRIBUTION_REPORT_SQL, sf001, ordered=True)
    assert_same_rows(spark.read.parquet(out + "/monthly_report"), S.MONTHLY_SALES_REPORT_SQL, sf001)
    with pytest.raises(FileExistsError):
        S.run_cafe_reports(spark, sf001, out)
    again = S.run_cafe_reports(spark, sf001, out, replace=True)
    assert_same_rows(again, S.ITEM_CONTRIBUTION_REPORT_SQL, sf001, ordered=True)
    assert (tmp_path / "reports" / "location_report").is_dir()
    assert any(p.name.startswith("reports-replaced-") for p in tmp_path.iterdir())

    move, tried = S.move_path, []

    def fails_once(spark, source, target):
        if "-staging-" in source and not tried:
            tried.append(source)
            raise OSError("could not move")
        move(spark, source, target)

    monkeypatch.setattr(S, "move_path", fails_once)
    with pytest.raises(OSError):
        S.run_cafe_reports(spark, sf001, out, replace=True)
    assert {p.name for p in (tmp_path / "reports").iterdir()} == set(S.REPORT_OUTPUTS)


def test_run_cafe_reports_failure_leaves_no_report(spark, sf001, tmp_path, monkeypatch):
    def broken(sales):
        raise RuntimeError("report failed")

    monkeypatch.setattr(S, "report_payment_mix", broken)
    out = tmp_path / "reports"
    with pytest.raises(RuntimeError):
        S.run_cafe_reports(spark, sf001, str(out))
    visible = [p.name for p in out.iterdir() if not p.name.startswith("_")] if out.exists() else []
    assert visible == []
