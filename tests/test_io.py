"""CSV loading and exports: brute-force parser comparison, exact round trips, refusal to overwrite."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import normalized
from scrubframe.plans import exports as X
from scrubframe.plans import postings as J
from scrubframe.plans import sales as S
from scrubframe.sources.csv_files import store_csv_lines, read_csv, write_csv

FIELDS = X.TRANSACTION_FIELDS


def _split(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def _strip(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def brute_force_parse(lines):
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    rows, bad = [], []
    for f, items in by_file.items():
        items.sort()
        header = _strip(items[0][1])
        names = [_unquote(h).replace(" ", "").replace("_", "").lower() for h in _split(header)]
        pos = [names.index(x.replace("_", "")) if x.replace("_", "") in names else None for x in FIELDS]
        for n, line in items:
            text = _strip(line)
            if text == "" or text.startswith("#") or text == header:
                continue
            parts = _split(text)
            if len(parts) != len(FIELDS):
                bad.append((f, n, line))
                continue
            rows.append((f, n, *[_unquote(parts[p]) if p is not None else None for p in pos]))
    return rows, bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_cafe_csv_matches_brute_force(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_name, line_number, line FROM read_parquet('{os.path.join(d, 'cafe_csv_lines.parquet')}')").fetchall()
    want_rows, want_bad = brute_force_parse(lines)
    rows, bad = store_csv_lines(X.read_cafe_csv_lines(spark, d), FIELDS, str(tmp_path / "lines"))
    assert Counter(tuple(r) for r in rows.collect()) == Counter(want_rows)
    assert Counter(tuple(r) for r in bad.collect()) == Counter(want_bad)


def test_csv_edge_lines(spark, tmp_path):
    # Made-up export lines for the test: BOM header in another order, quotes, CR, comments, junk.
    lines = [
        ("f1", 1, '﻿Transaction Date,item,Quantity,price_per_unit,Total Spent,PAYMENT_METHOD,Location,Transaction ID\r'),
        ("f1", 2, '2023-01-01,"Tea, hot",2,1.5,3.0,Cash," In-store ",T1\r'),
        ("f1", 3, ""),
        ("f1", 4, "# end of export"),
        ("f1", 5, "Transaction Date,item,Quantity,price_per_unit,Total Spent,PAYMENT_METHOD,Location,Transaction ID"),
        ("f1", 6, '2023-01-02,"Say ""hi""",,1.5,3.0,Cash,,T2'),
        ("f1", 7, "2023-01-03,Tea,2,1.5,3.0,Cash,In-store"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    rows, bad = store_csv_lines(df, FIELDS, str(tmp_path / "lines"))
    got = {r.line_number: r for r in rows.collect()}
    assert set(got) == {2, 6}
    assert (got[2].item, got[2].location, got[2].transaction_id, got[2].transaction_date) == ("Tea, hot", " In-store ", "T1", "2023-01-01")
    assert (got[6].item, got[6].quantity, got[6].location) == ('Say "hi"', "", "")
    assert [r.line_number for r in bad.collect()] == [7]


def test_csv_round_trip_keeps_null_empty_quotes_newlines(spark, tmp_path):
    # Made-up rows for the test.
    rows = [(1, None, "", 'a "quoted", text', "line one\nline two\r\nthree", " padded ", 2.0689655172413794)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, e string, x double")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == rows
    with pytest.raises(Exception):
        write_csv(df, path)


def test_export_sales_csv_round_trip(spark, sf001, tmp_path):
    back = X.export_sales_csv(spark, sf001, str(tmp_path / "sales"))
    expected = S.clean_sales(S.read_cafe_transactions(spark, sf001))
    assert normalized([tuple(r) for r in back.collect()]) == normalized([tuple(r) for r in expected.collect()])
    with open(next(p for p in (tmp_path / "sales").iterdir() if p.name.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(expected.columns)
    with pytest.raises(Exception):
        X.export_sales_csv(spark, sf001, str(tmp_path / "sales"))


def test_export_postings_csv_round_trip(spark, odd, tmp_path):
    back = X.export_postings_csv(spark, odd, str(tmp_path / "postings"))
    expected = J.cleaned_postings(spark, odd)
    assert normalized([tuple(r) for r in back.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_review_sample(spark, sf001, tmp_path):
    cleaned = J.cleaned_postings(spark, sf001)
    sizes = {r[0]: r[1] for r in cleaned.groupBy("job_role").count().collect()}
    s1 = X.review_sample_postings(spark, sf001, str(tmp_path / "s1"), size=50, seed=7)
    s2 = X.review_sample_postings(spark, sf001, str(tmp_path / "s2"), size=50, seed=7)
    got = {r[0]: r[1] for r in s1.groupBy("job_role").count().collect()}
    assert got == {k: min(50, v) for k, v in sizes.items()}
    assert normalized([tuple(r) for r in s1.collect()]) == normalized([tuple(r) for r in s2.collect()])
    inputs = normalized([tuple(r) for r in cleaned.collect()])
    assert not (normalized([tuple(r) for r in s1.collect()]) - inputs)


def test_sample_is_uniform(spark):
    df = spark.range(0, 20).withColumn("g", F.lit("a"))
    counts = Counter()
    for seed in range(300):
        for r in X.sample_per_group(df, "g", 5, seed).collect():
            counts[r.id] += 1
    # Each of 20 rows is drawn with probability 1/4: about 75 of 300 draws.
    assert all(40 <= c <= 115 for c in counts.values()) and len(counts) == 20
