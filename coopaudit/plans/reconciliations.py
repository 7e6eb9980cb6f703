"""Reconciliations: what members paid or owed against what was posted for it.

The totals stack both sides and add them up in one aggregation, so keys found on one side only
stay, a NULL key forms one group, and hot keys combine before the shuffle. The matches pair
single deposits with single postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import month_start, normalize_id
from coopaudit.operators import match_one_to_one
from coopaudit.plans.common import collapse_copies, conform, contribution_accounts, movements_once
from coopaudit.sources import Tables

LEDGER_CONTRIBUTION_RECONCILIATION = (
    "identification string, month date, deposit_count bigint, deposited decimal(18,2), "
    "posting_count bigint, posted decimal(18,2), difference decimal(18,2)"
)


def deposits_by_id(t: Tables) -> DataFrame:
    """Credits on contribution accounts, once each, with the raw national ID of the holder."""
    holders = contribution_accounts(t).select("account_id", "member_id").join(
        t.members.select("member_id", "identification"), "member_id", "left"
    )
    columns = ["movement_id", "account_id", "movement_date", "document_number", "amount"]
    return movements_once(t, F.col("movement_type") == "C", cols=columns).join(holders, "account_id")


def contribution_postings(t: Tables) -> DataFrame:
    """Postings of the contributions ledger account, once each, with the raw national ID."""
    postings = t.contribution_postings.where(F.col("account_code") == config.CONTRIBUTIONS_ACCOUNT)
    columns = ["posting_id", "identification", "document_number", "posting_date", "debit", "credit"]
    return collapse_copies(t, "contribution_postings", postings.select(*columns), "posting_id")


def ledger_contribution_reconciliation(t: Tables) -> DataFrame:
    """Credits on contribution accounts against the postings of the contributions ledger
    account, per national ID and month; ``difference`` is posted less deposited. IDs that
    cannot be read, of either side, share one row per month."""
    deposits = deposits_by_id(t).select("identification", F.col("movement_date").alias("day"), F.col("amount").alias("deposited"))
    postings = contribution_postings(t).select(
        "identification",
        F.col("posting_date").alias("day"),
        (F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))).alias("posted"),
    )
    both = deposits.withColumn("is_deposit", F.lit(1)).unionByName(
        postings.withColumn("is_posting", F.lit(1)), allowMissingColumns=True
    )
    rows = (
        both.groupBy(normalize_id("identification").alias("identification"), month_start(F.col("day")).alias("month"))
        .agg(
            F.count("is_deposit").alias("deposit_count"),
            F.coalesce(F.sum("deposited"), F.lit(0)).alias("deposited"),
            F.count("is_posting").alias("posting_count"),
            F.coalesce(F.sum("posted"), F.lit(0)).alias("posted"),
        )
        .withColumn("difference", F.col("posted") - F.col("deposited"))
    )
    return conform(rows, LEDGER_CONTRIBUTION_RECONCILIATION)


CARD_FEE_RECONCILIATION = (
    "card_number string, fee_month date, fee_rows bigint, due_amount decimal(18,2), charges bigint, "
    "charged_total decimal(18,2), difference decimal(18,2), finding string"
)


def card_fee_reconciliation(t: Tables) -> DataFrame:
    """The card-fee file against the charges applied for it, per card and month: each fee is
    matched, missing, doubled, of another amount, or was never due."""
    fees = t.card_fees.where(~F.col("status").eqNullSafe(config.FEE_NOT_PROCESSED)).select(
        "card_number", "fee_month", F.col("amount").alias("due"), F.lit(1).alias("is_fee")
    )
    charges = (
        collapse_copies(
            t,
            "card_fee_postings",
            t.card_fee_postings.select("posting_id", "card_number", "fee_month", "amount", "result"),
            "posting_id",
        )
        .where(F.lower(F.trim("result")) == config.CHARGE_APPLIED)
        .select("card_number", "fee_month", F.col("amount").alias("charged"), F.lit(1).alias("is_charge"))
    )
    rows = (
        fees.unionByName(charges, allowMissingColumns=True)
        .groupBy("card_number", "fee_month")
        .agg(
            F.count("is_fee").alias("fee_rows"),
            F.coalesce(F.max("due"), F.lit(0)).alias("due_amount"),
            F.count("is_charge").alias("charges"),
            F.coalesce(F.sum("charged"), F.lit(0)).alias("charged_total"),
        )
        .withColumn("difference", F.col("charged_total") - F.col("due_amount"))
        .withColumn(
            "finding",
            F.when(F.col("fee_rows") == 0, "undue")
            .when(F.col("charges") == 0, "missing")
            .when(F.col("charges") > 1, "doubled")
            .when(F.col("difference") != 0, "amount")
            .otherwise("matched"),
        )
    )
    return conform(rows, CARD_FEE_RECONCILIATION)


DEPOSIT_POSTING_MATCHES = (
    "movement_id bigint, posting_id bigint, identification string, amount decimal(18,2), credit decimal(18,2), finding string"
)


def deposit_posting_matches(t: Tables, days: int = 15, tolerance: int = 1000) -> DataFrame:
    """Each contribution deposit with the one posting that books it, and what is left over.

    A posting may book a deposit of the same national ID up to ``days`` earlier whose amount
    differs by at most ``tolerance``. An equal document number counts most, then the nearer
    amount, the nearer date and the lower ids.

    Pairs with equal document numbers rank before all others, so they are settled first. Only
    the few rows they leave are compared by date and amount, in cells of ``days`` and
    ``tolerance``, so an ID with very many deposits doesn't meet all of its postings.
    """
    deposits = deposits_by_id(t).select(
        "movement_id", normalize_id("identification").alias("identification"), "movement_date", "amount",
        F.col("document_number").alias("deposit_document"),
    ).checkpoint()
    postings = contribution_postings(t).where(F.col("credit") > 0).select(
        "posting_id", normalize_id("identification").alias("identification"), "posting_date", "credit",
        F.col("document_number").alias("posting_document"),
    ).checkpoint()
    gap, apart = F.datediff("posting_date", "movement_date"), F.abs(F.col("credit") - F.col("amount"))
    columns = ["movement_id", "posting_id", "apart", "gap"]

    def settle(pairs: DataFrame) -> DataFrame:
        fitting = pairs.where(gap.between(0, days) & (apart <= tolerance)).withColumns({"gap": gap, "apart": apart})
        return match_one_to_one(fitting.select(*columns), "movement_id", "posting_id", ["apart", "gap"])

    same_document = deposits.join(
        postings.withColumnRenamed("posting_document", "deposit_document"), ["identification", "deposit_document"]
    )
    first = settle(same_document).select("movement_id", "posting_id").checkpoint()

    day = lambda c: F.floor(F.unix_date(c) / (days + 1))
    cell = lambda c: F.floor(F.col(c) / (tolerance + 1))
    near = lambda c, *steps: F.explode(F.array(*[c + step for step in steps]))
    open_deposits = (
        deposits.join(first, "movement_id", "left_anti").where("identification IS NOT NULL")
        .withColumn("_day", near(day("movement_date"), 0, 1)).withColumn("_cell", near(cell("amount"), -1, 0, 1))
    )
    open_postings = postings.join(first, "posting_id", "left_anti").withColumns({"_day": day("posting_date"), "_cell": cell("credit")})
    second = settle(open_deposits.join(open_postings, ["identification", "_day", "_cell"]))
    matched = first.unionByName(second.select("movement_id", "posting_id"))

    booked = deposits.join(matched, "movement_id", "left").join(postings.select("posting_id", "credit"), "posting_id", "left").withColumn(
        "finding", F.when(F.col("posting_id").isNull(), "unposted").otherwise("matched")
    )
    undeposited = postings.join(matched, "posting_id", "left_anti").withColumn("finding", F.lit("undeposited"))
    return conform(booked.unionByName(undeposited, allowMissingColumns=True), DEPOSIT_POSTING_MATCHES)
