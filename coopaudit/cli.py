"""Command-line entry points: run a review over stored tables and write its output.

    python -m coopaudit unexplained-deposits --tables DIR --out DIR --start 2024-10-01 --end 2024-12-31
    python -m coopaudit member-activity      --tables DIR --out DIR --start 2024-10-01 --end 2024-12-31
    python -m coopaudit loan-leverage        --tables DIR --out DIR --start 2024-01-01 --end 2024-12-31
    python -m coopaudit card-fee-batch       --tables DIR --out DIR --fee-month 2024-12-01 --as-of 2024-12-31
    python -m coopaudit guarantee-template   --tables DIR --out DIR --start 2024-10-01 --end 2024-12-31
    python -m coopaudit periodic-reviews     --tables DIR --out DIR --as-of 2024-12-31
    python -m coopaudit new-member-checks    --tables DIR --out DIR --start 2024-10-01 --end 2024-12-31
    python -m coopaudit ingest-movements     --tables DIR --out DIR
    python -m coopaudit ingest-ledger        --tables DIR --out DIR
    python -m coopaudit merge-positions      --tables DIR --out DIR

``--tables`` holds one ``<table>.parquet`` per table; ``--out`` is a shared folder that all
executors can reach. Reports are written to ``<out>/<report>/<window>`` and replace an
earlier run for the same window.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.plans import card_reports, deposit_reviews, ingest, loan_reports, member_reports, review_bundle
from coopaudit.plans.new_member_reports import new_member_review_reports
from coopaudit.session import build_session
from coopaudit.sources import Tables
from coopaudit.sources.reports import window_name, write_posting_batch, write_report


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def unexplained_deposits(t: Tables, out: str, start: dt.date, end: dt.date, min_amount: int = 64000) -> str:
    rows = deposit_reviews.unexplained_deposits(t, start, end, min_amount)
    return write_report(rows, out, "unexplained_deposits", window_name(start, end))


def loan_leverage(t: Tables, out: str, start: dt.date, end: dt.date, multiple: int = 5) -> str:
    rows = loan_reports.loan_leverage_breaches(t, start, end, multiple)
    return write_report(rows, out, "loan_leverage_breaches", window_name(start, end))


def member_activity(t: Tables, out: str, start: dt.date, end: dt.date, thresholds=(1, 4)) -> list[str]:
    """One report per movement threshold, from one computation of the activity table."""
    spark = t.spark
    staged = write_report(
        member_reports.member_activity(t, start, end, thresholds=thresholds), out, "member_activity", window_name(start, end)
    )
    table = spark.read.parquet(staged)
    return [
        write_report(table.where(F.col("min_movements") == n), out, f"member_activity_min_{n}_movements", window_name(start, end))
        for n in thresholds
    ]


def card_fee_batch(t: Tables, out: str, fee_month: dt.date, as_of: dt.date, amount: int = 3500) -> str:
    rows = card_reports.card_fee_batch(t, fee_month, as_of, amount)
    return write_posting_batch(rows, f"{out.rstrip('/')}/card_fee_batch/{as_of}")


def guarantee_template(t: Tables, out: str, start: dt.date, end: dt.date, as_of: dt.date) -> str:
    rows = loan_reports.guarantee_upload(t, start, end, as_of)
    return write_report(rows, out, "guarantee_template", window_name(start, end), fmt="csv")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coopaudit", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=[
        "unexplained-deposits", "member-activity", "loan-leverage", "card-fee-batch", "guarantee-template",
        "periodic-reviews", "new-member-checks", "ingest-movements", "ingest-ledger", "merge-positions",
    ])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--start", type=_date, default=config.REVIEW_START)
    parser.add_argument("--end", type=_date, default=config.REVIEW_END)
    parser.add_argument("--as-of", type=_date, default=config.REVIEW_END)
    parser.add_argument("--fee-month", type=_date, default=dt.date(2024, 12, 1))
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    t = Tables.parquet(spark, args.tables)
    out = args.out.rstrip("/")
    if args.command == "unexplained-deposits":
        print(unexplained_deposits(t, out, args.start, args.end))
    elif args.command == "member-activity":
        print("\n".join(member_activity(t, out, args.start, args.end)))
    elif args.command == "loan-leverage":
        print(loan_leverage(t, out, args.start, args.end))
    elif args.command == "card-fee-batch":
        print(card_fee_batch(t, out, args.fee_month, args.as_of))
    elif args.command == "guarantee-template":
        print(guarantee_template(t, out, args.start, args.end, args.as_of))
    elif args.command == "periodic-reviews":
        review_bundle.periodic_review_bundle(t, f"{out}/periodic_reviews", args.as_of).show(truncate=False)
    elif args.command == "new-member-checks":
        new_member_review_reports(t, [(args.start, args.end)], f"{out}/new_member_checks").show(truncate=False)
    elif args.command == "ingest-movements":
        ingest.ingest_movement_export(spark, f"{args.tables}/movements.parquet", t.deposit_accounts,
                                      f"{out}/tables/movements", f"{out}/quarantine/movements")
    elif args.command == "ingest-ledger":
        ingest.ingest_ledger_export(spark, f"{args.tables}/ledger_lines.parquet", f"{out}/tables/ledger_lines",
                                    f"{out}/quarantine/ledger_lines")
    elif args.command == "merge-positions":
        ingest.merge_loan_positions(spark, t.loan_positions, f"{out}/tables/loan_position_history")


if __name__ == "__main__":
    main()
