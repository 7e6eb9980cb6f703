"""Loads are repeatable: validation, quarantine, idempotent re-runs and order-free merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from coopaudit.plans import ingest
from coopaudit.sources.schemas import LOAN_POSITIONS
from tests.rows import D, day, frame, ts


def _movement(mid, account, mtype="C", amount=10, date="2024-05-01"):
    return {"movement_id": mid, "account_id": account, "branch_id": 200, "voucher": "V", "document_number": "1",
            "movement_date": day(date), "recorded_at": ts(date + "T08:00:00"), "movement_type": mtype,
            "amount": D(amount), "opening_balance": D(0), "closing_balance": D(amount), "frozen_amount": D(0)}


def test_movement_ingest_quarantines_dedups_and_reruns(spark, tmp_path):
    export = tmp_path / "export"
    rows = [_movement(1, 10), _movement(1, 10), _movement(2, 10, date="2024-05-02"), _movement(3, 99),
            _movement(4, 10, mtype="X"), _movement(5, 10, amount=0), _movement(6, 10, amount=-5)]
    frame(spark, "movements", rows).write.parquet(str(export))
    accounts = frame(spark, "deposit_accounts", [{"account_id": 10, "account_number": "10", "member_id": 1,
                                                  "product_id": 11, "opened_by": "u", "frozen_amount": D(0)}])
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    first = sorted(r.movement_id for r in ingest.ingest_movement_export(spark, str(export), accounts, table, quarantine).collect())
    second = sorted(r.movement_id for r in ingest.ingest_movement_export(spark, str(export), accounts, table, quarantine).collect())
    assert first == second == [1, 2]
    reasons = {r.movement_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {3: "unknown account", 4: "movement type not C or D", 5: "amount not positive", 6: "amount not positive"}
    assert sorted(p.name for p in (tmp_path / "table").iterdir() if p.is_dir()) == ["movement_date=2024-05-01", "movement_date=2024-05-02"]


def test_later_exports_add_to_the_movement_table(spark, tmp_path):
    accounts = frame(spark, "deposit_accounts", [{"account_id": 10, "account_number": "10", "member_id": 1,
                                                  "product_id": 11, "opened_by": "u", "frozen_amount": D(0)}])
    first = [_movement(1, 10), _movement(2, 10), _movement(8, 99)]
    second = [_movement(3, 10), _movement(2, 10), _movement(4, 10, date="2024-05-02"), _movement(9, 99)]
    for name, rows in (("first", first), ("second", second)):
        frame(spark, "movements", rows).write.parquet(str(tmp_path / name))
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for name in ("first", "second", "second", "first"):
        loaded = ingest.ingest_movement_export(spark, str(tmp_path / name), accounts, table, quarantine)
    assert sorted(r.movement_id for r in loaded.collect()) == [1, 2, 3, 4]
    assert sorted(r.movement_id for r in spark.read.parquet(quarantine).collect()) == [8, 9]


def test_later_ledger_exports_keep_earlier_lines(spark, tmp_path):
    line = lambda i, date: {"line_id": i, "identification": "7", "account_code": 42300501, "document_number": "D",
                            "posting_date": day(date), "debit": D(0), "credit": D(1), "description": "x"}
    frame(spark, "ledger_lines", [line(1, "2024-05-01")]).write.parquet(str(tmp_path / "may"))
    frame(spark, "ledger_lines", [line(1, "2024-05-01"), line(2, "2024-06-01")]).write.parquet(str(tmp_path / "june"))
    for name in ("may", "june", "june"):
        clean = ingest.ingest_ledger_export(spark, str(tmp_path / name), str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(r.line_id for r in clean.collect()) == [1, 2]


def test_ledger_ingest_quarantines_unreadable_ids(spark, tmp_path):
    export = tmp_path / "ledger"
    lines = [{"line_id": i, "identification": raw, "account_code": 42300501, "document_number": "D",
              "posting_date": day("2024-05-01"), "debit": D(0), "credit": D(1), "description": "x"}
             for i, raw in enumerate([" 0012.0 ", "12.5", "AB1", "", "N/A", None, "7"])]
    frame(spark, "ledger_lines", lines + lines[:1]).write.parquet(str(export))
    clean = ingest.ingest_ledger_export(spark, str(export), str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted((r.line_id, r.identification) for r in clean.collect()) == [(0, "12"), (6, "7")]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 5


def _position(loan, date, at, days):
    return {"loan_id": loan, "position_date": day(date), "days_overdue": days, "overdue_instalments": 0,
            "balance": D(100), "amount_to_current": D(days), "recorded_at": ts(at)}


def test_position_merge_is_order_free_and_keeps_newest(spark, tmp_path):
    rows = [_position(1, "2024-07-31", "2024-08-01T00:00:00", 5), _position(1, "2024-07-31", "2024-08-09T00:00:00", 9),
            _position(1, "2024-07-31", "2024-08-09T00:00:00", 9), _position(2, "2024-07-31", "2024-08-01T00:00:00", 0),
            _position(1, "2024-08-31", "2024-09-01T00:00:00", 40)]
    newest_first = str(tmp_path / "a")
    ingest.merge_loan_positions(spark, frame(spark, "loan_positions", rows[1:2]), newest_first)
    ingest.merge_loan_positions(spark, frame(spark, "loan_positions", rows), newest_first)
    again = ingest.merge_loan_positions(spark, frame(spark, "loan_positions", rows), newest_first)
    oldest_first = str(tmp_path / "b")
    ingest.merge_loan_positions(spark, frame(spark, "loan_positions", rows[:1]), oldest_first)
    other = ingest.merge_loan_positions(spark, frame(spark, "loan_positions", rows[1:]), oldest_first)
    assert sorted(again.collect()) == sorted(other.collect())
    current = {(r.loan_id, str(r.position_date)): (r.days_overdue, r.versions) for r in again.collect()}
    assert current == {(1, "2024-07-31"): (9, 2), (2, "2024-07-31"): (0, 1), (1, "2024-08-31"): (40, 1)}
    assert spark.read.schema(LOAN_POSITIONS).parquet(newest_first).where(F.col("loan_id") == 1).count() == 3


def test_reports_over_the_clean_movement_table_skip_collapsing(spark, tmp_path):
    from coopaudit.plans import deposit_reviews, movement_reports
    from coopaudit.sources import Tables
    from tests.conftest import data_root

    root = f"{data_root()}/odd"
    raw = Tables.parquet(spark, root)
    table = str(tmp_path / "movements")
    # The same rows with copies collapsed once, stored by date as the movement load stores them.
    raw.movements.distinct().write.partitionBy("movement_date").parquet(table)
    clean = Tables.parquet(spark, root, paths={"movements": table}, unique={"movements"})
    for report in (deposit_reviews.unexplained_deposits, movement_reports.daily_movement_calendar,
                   movement_reports.monthly_deposit_totals):
        assert sorted(report(clean).collect()) == sorted(report(raw).collect())
    plan = deposit_reviews.unexplained_deposits(clean)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "SortAggregate" not in plan
    pruned = deposit_reviews.unexplained_deposits(clean)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(movement_date" in pruned
