"""Reports over the sub-ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit.functions import normalize_id
from coopaudit.operators import one_copy
from coopaudit.plans.common import conform
from coopaudit.sources import Tables

LEDGER_TOTALS = "identification string, account_code bigint, line_count bigint, debit_total decimal(18,2), credit_total decimal(18,2)"


def ledger_totals_by_member(t: Tables) -> DataFrame:
    """Debits and credits per member ID and ledger account.

    Spellings of one ID are added up together; lines with an unreadable ID are totalled per
    account under a NULL ID."""
    lines = one_copy(t.ledger_lines.select("line_id", "identification", "account_code", "debit", "credit"), "line_id")
    totals = lines.groupBy(normalize_id("identification").alias("identification"), "account_code").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("debit").alias("debit_total"), F.sum("credit").alias("credit_total")
    )
    return conform(totals, LEDGER_TOTALS)
