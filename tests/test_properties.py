"""Properties: ID normalization agrees with a plain statement of the rule, semi and anti
joins split their input, and report results do not depend on the shuffle partitioning."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coopaudit import jobs
from coopaudit.functions import normalize_id
from coopaudit.operators import membership_flag
from tests.conftest import data_root


def expected_id(raw: str | None) -> str | None:
    if raw is None:
        return None
    trimmed = raw.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.0+)?", trimmed):
        return None
    return trimmed.split(".")[0].lstrip("0") or "0"


ID_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.AN/-", max_size=12),
    st.from_regex(r"\A ?0{0,3}[0-9]{1,10}(\.0{0,2})? ?\Z"),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ID_TEXT, min_size=1, max_size=40))
def test_normalize_id_matches_the_rule(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [row[0] for row in df.select(normalize_id(F.col("raw"))).collect()]
    assert got == [expected_id(r) for r in raws]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 30), max_size=60), st.lists(st.one_of(st.none(), st.integers(0, 30)), max_size=30))
def test_semi_and_anti_join_split_the_input(spark, left, right):
    l = spark.createDataFrame([(i, v) for i, v in enumerate(left)], "id int, k int")
    r = spark.createDataFrame([(v,) for v in right], "k int")
    semi = {row.id for row in l.join(r, "k", "left_semi").collect()}
    anti = {row.id for row in l.join(r, "k", "left_anti").collect()}
    assert semi | anti == set(range(len(left))) and not semi & anti
    flagged = {row.id: row.hit for row in membership_flag(l, F.col("k"), r, "k", "hit").collect()}
    assert len(flagged) == len(left) and {i for i, hit in flagged.items() if hit} == semi


@pytest.mark.parametrize("name", ["unexplained_deposits", "account_balance_continuity", "member_activity",
                                  "movement_sequence_numbers", "card_fee_batch", "third_party_link_groups"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(getattr(jobs, name)(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_every_large_deposit_is_either_unexplained_or_matched(spark):
    from coopaudit.plans import deposit_reviews
    from coopaudit.sources import Tables
    from tests.compare import duckdb_over

    root = f"{data_root()}/odd"
    t = Tables.parquet(spark, root)
    unexplained = {r.movement_id for r in deposit_reviews.unexplained_deposits(t).collect()}
    matched = {r.movement_id for r in deposit_reviews.deposit_disbursement_matches(t).collect()}
    candidates = {row[0] for row in duckdb_over(root).sql("""
        SELECT DISTINCT m.movement_id FROM movements m
        JOIN deposit_accounts a ON a.account_id = m.account_id
        JOIN products p ON p.product_id = a.product_id AND p.product_name = 'APORTES ORDINARIOS'
        WHERE m.movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
          AND m.channel <> 'Capitalización Aportes' AND m.amount > 64000
    """).fetchall()}
    assert matched and not unexplained & matched
    assert unexplained | matched == candidates
