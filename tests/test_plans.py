"""Physical plans: filters reach the scan, no Python in the relational reports, no
cartesian products, and non-equi joins only where declared."""

from __future__ import annotations

import pytest

from coopaudit import jobs
from tests.conftest import data_root

PYTHON_FREE = [
    "unexplained_deposits", "unexplained_deposits_by_dates", "early_cancellations", "movement_exceptions",
    "onboarding_exceptions", "member_activity", "member_movements", "loan_report", "contribution_backed_loans",
    "card_fee_batch", "account_balance_continuity", "monthly_deposit_totals", "loan_arrears", "member_summary",
    "daily_movement_calendar", "arrears_transition_matrix", "busiest_accounts", "deposit_amount_quantiles",
    "distinct_depositors_approx", "raw_identifier_audit", "guarantee_template", "branch_hierarchy_rollup",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_reports_stay_in_the_jvm(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} uses {node}"
    assert "BroadcastNestedLoopJoin" not in plan


def test_window_filter_reaches_the_movement_scan(spark):
    plan = physical_plan(jobs.unexplained_deposits(spark, f"{data_root()}/sf0.001"))
    scan = [line for line in plan.splitlines() if "movements.parquet" in line or "FileScan" in line and "movement_date" in line]
    assert any("PushedFilters" in line and "movement_date" in line and "amount" in line for line in scan), plan


def test_movement_scan_reads_only_needed_columns(spark):
    plan = physical_plan(jobs.daily_movement_calendar(spark, f"{data_root()}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "movement" in line)
    read_schema = scan.split("ReadSchema:")[1]
    assert "description" not in read_schema and "voucher" not in read_schema


def test_no_window_holds_a_whole_account(spark):
    plan = physical_plan(jobs.account_balance_continuity(spark, f"{data_root()}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("account_id" in w.split("windowspecdefinition(")[1].split(",")[0] for w in windows), plan


@pytest.mark.parametrize("name", [
    "unexplained_deposits", "unexplained_deposits_by_dates", "early_cancellations", "deposit_disbursement_matches",
    "deposit_amount_quantiles", "monthly_deposit_totals",
])
def test_copies_are_removed_apart_from_the_account_join(spark, name):
    """Without broadcasts, rows are spread by movement between the join on accounts and the
    removal of copies, so a hot account does not keep its rows in one task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [account_id" in plan
    assert "Exchange hashpartitioning(movement_id" in plan.split("SortMergeJoin [account_id")[0], plan


def test_gap_free_numbering_uses_range_partitions_not_a_single_task(spark):
    plan = physical_plan(jobs.movement_sequence_numbers(spark, f"{data_root()}/sf0.001"))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "row_number()" not in plan
