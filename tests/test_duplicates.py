"""Near-duplicate pairs, clusters and competitor markets against brute-force answers."""

import itertools
import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from scrubframe.operators import components
from scrubframe.operators.components import connected_components


def _postings(folder):
    path = os.path.join(folder, "job_postings.parquet")
    return duckdb.connect().execute(f"SELECT posting_id, job_description, company_name, competitors FROM read_parquet('{path}')").fetchall()


def _shingles(text):
    if text is None:
        return set()
    w = text.lower().split()
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}


def _brute_pairs(rows, threshold=0.8):
    sets = {pid: s for pid, s in ((r[0], _shingles(r[1])) for r in rows) if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        A, B = sets[a], sets[b]
        j = len(A & B) / len(A | B)
        if j >= threshold:
            out[(a, b)] = j
    return out


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        while self.parent.setdefault(x, x) != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)

    def groups(self):
        out = {}
        for x in list(self.parent):
            out.setdefault(self.find(x), []).append(x)
        return list(out.values())


@pytest.mark.parametrize("order", ["falling", "random"])
def test_connected_components_long_chain(spark, order, monkeypatch):
    nodes = list(range(1000, 0, -1)) if order == "falling" else random.Random(3).sample(range(1, 1001), 1000)
    rounds = []
    step = components._keep_smallest
    monkeypatch.setattr(components, "_keep_smallest", lambda edges: rounds.append(1) or step(edges))
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (2000, 2000), (2001, 2002), (None, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: 1 for n in nodes} | {2000: 2000, 2001: 2001, 2002: 2001}
    assert len(rounds) < 20


def _company(c):
    if c is None:
        return None
    t = c.strip(" ")
    m = re.match(r"(?s)^(.*)[ \t\n\r]([0-9]\.[0-9])\Z", t)
    return m.group(1) if m else t


def _copied_postings(spark):
    # Made-up descriptions for the test: 40 texts, each posted five times.
    text = F.concat_ws(" ", *(F.concat(F.lit(f"word{i} "), (F.col("id") % 40).cast("string")) for i in range(20)))
    return spark.range(200).select(F.col("id").alias("posting_id"), text.alias("job_description"))
