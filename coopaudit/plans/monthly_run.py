"""The month's whole review in one run: load the exports, review them, gather the cases, log it.

Every step writes its result before the next one reads it, so nothing is computed twice. A run
that stopped is resumed by running it again for the same date: loads add only rows that their
tables lack, and reports replace their own earlier version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.plans.case_list import gather_by_member, review_findings
from coopaudit.plans.common import conform
from coopaudit.plans.ingest import ingest_ledger_export, ingest_movement_export, quarantine_folder
from coopaudit.sources import Tables
from coopaudit.sources.reports import write_report

MONTHLY_REVIEW_RUN = "job string, rows_read bigint, rows_rejected bigint, rows_returned bigint"


def monthly_review_run(t: Tables, exports: dict[str, str], folder: str, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Run everything below ``folder`` and return the log, one row per job.

    ``exports`` holds the paths of the ``movements`` and ``ledger_lines`` exports; the other
    tables come from ``t``. Loaded tables and quarantined rows lie under ``tables`` and
    ``quarantine``, reports, case list and log under the date."""
    spark, folder = t.spark, folder.rstrip("/")
    place = {name: (f"{folder}/tables/{name}", f"{folder}/quarantine/{name}") for name in exports}
    loaded = {
        "movements": ingest_movement_export(spark, exports["movements"], t.deposit_accounts, *place["movements"]),
        "ledger_lines": ingest_ledger_export(spark, exports["ledger_lines"], *place["ledger_lines"]),
    }
    counted = lambda rows, job, name: rows.agg(F.count(F.lit(1)).alias(name)).withColumn("job", F.lit(job))
    log = []
    for name, job, key in (("movements", "movement_export_ingest", "movement_id"), ("ledger_lines", "ledger_export_ingest", "line_id")):
        rejected = spark.read.parquet(quarantine_folder(place[name][1], exports[name])).select(key).distinct()
        counts = [counted(spark.read.parquet(exports[name]), job, "rows_read"), counted(rejected, job, "rows_rejected"), counted(loaded[name], job, "rows_returned")]
        log.append(reduce(lambda a, b: a.join(b, "job"), counts))
        t = t.with_table(name, loaded[name], unique=True)

    write = lambda rows, name: spark.read.parquet(write_report(rows, f"{folder}/{as_of}", name, "rows"))
    reports = {name: write(rows, name) for name, rows in review_findings(t).items()}
    reports["findings_by_member"] = write(gather_by_member(t, dict(reports)), "findings_by_member")
    log += [counted(rows, name, "rows_returned") for name, rows in reports.items()]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), log)
    return write(conform(whole, MONTHLY_REVIEW_RUN).coalesce(1), "run_log")
