"""Reports without exact reference SQL, checked against brute force or held-out outcomes."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from coopaudit import jobs
from coopaudit.plans import delinquency
from coopaudit.plans.movement_reports import distinct_depositors_approx, deposit_amount_quantiles
from coopaudit.plans.views import current_positions
from tests.compare import duckdb_over
from tests.conftest import data_root
from tests.rows import  day


@pytest.fixture(scope="module")
def sf001():
    return f"{data_root()}/sf0.01"


def test_distinct_depositors_within_five_percent(spark, sf001):
    got = {(r.branch_id, r.month): (r.approx_members, r.deposits) for r in jobs.distinct_depositors_approx(spark, sf001).collect()}
    con = duckdb_over(sf001)
    exact = con.sql("""
        SELECT m.branch_id, date_trunc('month', m.movement_date)::DATE AS month, count(DISTINCT a.member_id), count(DISTINCT m.movement_id)
        FROM movements m JOIN deposit_accounts a ON a.account_id = m.account_id
        WHERE m.movement_type = 'C' GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for branch, month, members, deposits in exact:
        approx, counted = got[(branch, month)]
        assert counted == deposits
        assert abs(approx - members) <= 0.05 * members


def test_deposit_quantiles_rank_error(spark, sf001):
    got = {r.product_name: r for r in jobs.deposit_amount_quantiles(spark, sf001).collect()}
    con = duckdb_over(sf001)
    amounts = con.sql("""
        SELECT p.product_name, list(m.amount ORDER BY m.amount)
        FROM (SELECT DISTINCT movement_id, account_id, amount FROM movements WHERE movement_type = 'C') m
        JOIN deposit_accounts a ON a.account_id = m.account_id JOIN products p ON p.product_id = a.product_id
        GROUP BY p.product_name
    """).fetchall()
    assert set(got) == {name for name, _ in amounts}
    for name, values in amounts:
        row = got[name]
        n = len(values)
        assert row.deposits == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_delinquency_model_scores_and_auc(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    scores = delinquency.loan_delinquency_model(t, str(tmp_path / "model"))
    assert (tmp_path / "model").exists()
    rows = scores.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    outcome = current_positions(t, day("2024-12-31")).select(
        "loan_id", (F.col("days_overdue") > 30).cast("double").alias("label")
    )
    judged = scores.join(outcome, "loan_id")
    known = current_positions(t, day("2024-09-30")).select("loan_id").collect()
    assert sorted(r.loan_id for r in rows) == sorted(r.loan_id for r in known)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(judged)
    assert auc >= 0.65


def test_later_positions_change_no_score(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    earlier = t.with_table("loan_positions", t.loan_positions.where("position_date <= '2024-10-31'"))
    scores = [delinquency.loan_delinquency_model(x, str(tmp_path / str(n))).collect() for n, x in enumerate((t, earlier))]
    first, second = ({r.loan_id: round(r.probability, 6) for r in found} for found in scores)
    assert first == second


def test_scoring_features_never_read_later_positions(spark, sf001):
    t = jobs.tables(spark, sf001)
    plan = delinquency.loan_features(t, day("2024-09-30"))._jdf.queryExecution().optimizedPlan().toString()
    assert "2024-09-30" in plan and "2024-12-31" not in plan
