"""Reusable operators, each checked against a brute-force computation on built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coopaudit.operators import (
    connected_components,
    drop_where,
    latest_version,
    one_to_one_join,
    previous_in_key,
    sequence_number,
)


def test_sequence_number_is_gap_free_and_ordered(spark):
    rng = random.Random(7)
    # A hot leading key (a third of the rows share day 1) and exact ties on the full key.
    rows = [(i, 1 if i % 3 == 0 else rng.randint(2, 40), rng.randint(0, 5)) for i in range(3000)]
    rows += [(3000, 5, 1), (3001, 5, 1)]
    df = spark.createDataFrame(rows, "id long, d int, t int")
    numbered = sequence_number(df, ["d", "t", "id"], partitions=7).collect()
    assert sorted(r.seq for r in numbered) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    by_seq = sorted(numbered, key=lambda r: r.seq)
    assert [r.id for r in by_seq] == [r[0] for r in expected]


def test_sequence_number_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, d int")
    assert sequence_number(df, ["d", "id"]).count() == 0


def test_previous_in_key_matches_plain_lag(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # key 1 is hot
        rows.append((i, key, rng.randint(1, 20), rng.randint(0, 3), rng.choice([None, rng.randint(0, 99)])))
    df = spark.createDataFrame(rows, "id long, k long, d int, t int, v int")
    got = previous_in_key(df, "k", ["d", "t", "id"], ["id", "v"]).select("id", "previous_id", "previous_v")
    w = Window.partitionBy("k").orderBy("d", "t", "id")
    want = df.select("id", F.lag("id").over(w).alias("previous_id"), F.lag("v").over(w).alias("previous_v"))
    assert sorted(got.collect()) == sorted(want.collect())


def _components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: (len(s), s))] = min(ra, rb, key=lambda s: (len(s), s))
    nodes = {n for e in edges for n in e if n is not None and e[0] != e[1] and None not in e}
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    ids = [str(rng.randint(1, 10 ** rng.randint(1, 9))) for _ in range(300)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(250)]
    edges += [("5", None), ("7", "7"), ("100", "99"), ("99", "1000"), ("1000", "100")]  # odd links and a cycle
    # A long chain, so labels need several rounds to settle.
    edges += [(str(10_000 + i), str(10_001 + i)) for i in range(40)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df, "a", "b", order_key=lambda c: F.struct(F.length(c), c)).collect()}
    assert got == _components_brute_force(edges)


def test_latest_version_keeps_latest_and_counts_versions(spark):
    rows = [(1, "2024-07-31", 1, 10), (1, "2024-07-31", 3, 30), (1, "2024-07-31", 3, 30), (2, "2024-07-31", 1, 5)]
    df = spark.createDataFrame(rows, "k long, d string, at int, v int")
    got = sorted(latest_version(df, ["k", "d"], "at", versions_alias="n").collect())
    assert [(r.k, r.at, r.v, r.n) for r in got] == [(1, 3, 30, 2), (2, 1, 5, 1)]


def test_one_to_one_join_fails_on_repeated_key(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, x string")
    right_ok = spark.createDataFrame([(1, 10), (3, 30), (None, 0), (None, 1)], "k long, y int")
    assert one_to_one_join(left, right_ok, ["k"]).count() == 3
    right_bad = spark.createDataFrame([(1, 10), (1, 11)], "k long, y int")
    with pytest.raises(Exception, match="repeats"):
        one_to_one_join(left, right_bad, ["k"]).collect()


def test_drop_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([("No Procesado",), ("Procesado",), (None,), ("no procesado",)], "s string")
    kept = [r.s for r in drop_where(df, F.col("s") == "No Procesado").collect()]
    assert sorted(kept, key=str) == sorted(["Procesado", None, "no procesado"], key=str)
