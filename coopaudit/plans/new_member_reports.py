"""The two new-member checks written as reports, one dataset per check and review window."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit.functions import as_date
from coopaudit.plans.common import conform
from coopaudit.plans.onboarding_reviews import admission_ledger_check, minimum_contribution_check
from coopaudit.sources import Tables
from coopaudit.sources.reports import window_name, write_report

NEW_MEMBER_REVIEW_REPORTS = (
    "window_start date, window_end date, report string, member_count bigint, row_count bigint, finding_count bigint"
)

Window = tuple[dt.date, dt.date]


def months_of(year: int) -> list[Window]:
    """First and last day of each calendar month."""
    return [(dt.date(year, m, 1), dt.date(year, m, calendar.monthrange(year, m)[1])) for m in range(1, 13)]


def new_member_review_reports(t: Tables, windows: Sequence[Window], output_root: str) -> DataFrame:
    """Write both checks for the members who joined in each window under
    ``<output_root>/<check>/<window>``, empty reports included, and return their counts.

    Each check runs once over the whole span of the windows; the reports are cut from its
    written rows by joining date.
    """
    span = {"start": min(start for start, _ in windows), "end": max(end for _, end in windows)}
    checks = {
        "minimum_contribution_check": (minimum_contribution_check(t, **span), F.col("below_minimum")),
        "admission_ledger_check": (admission_ledger_check(t, **span), F.col("fee_finding") | F.col("vat_finding")),
    }
    counts = []
    for name, (rows, is_finding) in checks.items():
        whole = t.spark.read.parquet(write_report(rows, output_root, name, "all_windows"))
        for start, end in windows:
            joined = whole.where(F.col("entry_date").between(as_date(start), as_date(end)))
            report = t.spark.read.parquet(write_report(joined, output_root, name, window_name(start, end)))
            counts.append(
                report.agg(
                    F.count_distinct("member_id").alias("member_count"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(is_finding).alias("finding_count"),
                ).select(as_date(start).alias("window_start"), as_date(end).alias("window_end"), F.lit(name).alias("report"), "*")
            )
    return conform(reduce(DataFrame.unionByName, counts), NEW_MEMBER_REVIEW_REPORTS)
