"""The periodic review run: all movement, onboarding and account reviews together.

Each review's rows are written as their own dataset under a folder named after the
review date (an empty review is written too, with its full schema), the finding counts
are taken from the written datasets — so no review is computed twice — and a status
table is written beside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.plans.common import conform
from coopaudit.plans.deposit_reviews import early_cancellations, stack_movement_reviews, unexplained_deposits_by_dates
from coopaudit.plans.onboarding_reviews import (
    onboarding_exceptions,
    pending_or_unfunded_accounts,
    third_party_membership,
)
from coopaudit.sources import Tables
from coopaudit.sources.reports import status_rows, write_report

PERIODIC_REVIEW_BUNDLE = "review string, finding_count bigint, note string"

NO_FINDINGS = "No findings for this review."


def periodic_review_bundle(t: Tables, output_root: str, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Write every periodic review under ``<output_root>/<as_of>/`` and return (and write) one
    status row per review: its finding count and a note when it found nothing.

    The stacked movement exception list is built from the two movement reviews as written,
    so neither review is computed twice.
    """
    folder = f"{output_root.rstrip('/')}/{as_of}"
    spark = t.spark
    written: dict[str, DataFrame] = {}

    def write(review: str, rows: DataFrame) -> None:
        written[review] = spark.read.parquet(write_report(rows, folder, review, "rows"))

    write("unexplained_deposits_by_dates", unexplained_deposits_by_dates(t))
    write("early_cancellations", early_cancellations(t))
    write("movement_exceptions", stack_movement_reviews(written["unexplained_deposits_by_dates"], written["early_cancellations"]))
    write("onboarding_exceptions", onboarding_exceptions(t, as_of=as_of))
    write("pending_or_unfunded_accounts", pending_or_unfunded_accounts(t, as_of=as_of))
    write("third_party_membership", third_party_membership(t, as_of=as_of))

    counts = {}
    for review, rows in written.items():
        if review == "third_party_membership":
            rows = rows.where(~F.col("is_member"))
        counts[review] = rows.agg(F.count(F.lit(1)).alias("finding_count"))
    status = conform(status_rows(counts, NO_FINDINGS), PERIODIC_REVIEW_BUNDLE)
    status_path = write_report(status.coalesce(1), folder, "review_status", "rows")
    return spark.read.parquet(status_path)
