"""Loans in arrears: what their borrowers paid in, what they could pay, and when arrears begin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import month_start
from coopaudit.operators import last_marked_in_key
from coopaudit.plans.common import accounts_of_products, conform, movements_once
from coopaudit.plans.views import current_positions, member_channel_filter
from coopaudit.sources import Tables

LAST_DEPOSIT_BEFORE_ARREARS = (
    "loan_id bigint, position_date date, member_id bigint, days_overdue int, movement_id bigint, "
    "movement_date date, amount decimal(18,2), days_since int"
)


def last_deposit_before_arrears(t: Tables, min_days: int = 30) -> DataFrame:
    """Each month-end position over ``min_days`` overdue with the borrower's last deposit before
    that day, on any account and through a member-facing channel.

    Positions and deposits are stacked and sorted by member and day; each position then takes
    the last deposit above it. Only deposits of members with such positions are read on.
    """
    late = current_positions(t).where(F.col("days_overdue") > min_days).select("loan_id", "position_date", "days_overdue")
    late = late.join(t.loans.select("loan_id", "member_id"), "loan_id").checkpoint()
    accounts = t.deposit_accounts.select("account_id", "member_id").join(late.select("member_id"), "member_id", "left_semi")
    deposits = movements_once(
        t, F.col("movement_type") == "C", member_channel_filter(),
        cols=["movement_id", "account_id", "movement_date", "recorded_at", "amount"],
    ).join(accounts, "account_id")
    # On one day positions come before deposits: a deposit must be dated strictly earlier.
    stacked = late.withColumns({"day": F.col("position_date"), "is_deposit": F.lit(0)}).unionByName(
        deposits.drop("account_id").withColumns({"day": F.col("movement_date"), "is_deposit": F.lit(1)}), allowMissingColumns=True
    )
    order = ["day", "is_deposit", "recorded_at", "movement_id", "loan_id"]
    values = ["movement_id", "movement_date", "amount"]
    rows = last_marked_in_key(stacked, "member_id", order, F.col("is_deposit") == 1, values).where("is_deposit = 0")
    found = rows.drop(*values).withColumnsRenamed({f"last_{c}": c for c in values})
    return conform(found.withColumn("days_since", F.datediff("position_date", "movement_date")), LAST_DEPOSIT_BEFORE_ARREARS)


ARREARS_SURVIVAL = "product_id bigint, age_months int, at_risk bigint, entered bigint, free_share double"


def arrears_survival(t: Tables, min_days: int = 30) -> DataFrame:
    """Share of loans still free of arrears by months since disbursement, per product.

    Loans that are still running, or whose positions end, count as long as they are followed:
    at each age, only the loans at risk there tell how many enter arrears."""
    loans = t.loans.where(F.col("disbursement_date").isNotNull()).select("loan_id", "product_id", "disbursement_date")
    lent, seen = month_start(F.col("disbursement_date")), month_start(F.col("position_date"))
    positions = (
        current_positions(t).where(F.col("position_date") == F.last_day("position_date"))
        .select("loan_id", "position_date", (F.col("days_overdue") > min_days).cast("int").alias("late"))
        .join(loans, "loan_id").where(seen >= lent)
        .withColumn("age_months", F.months_between(seen, lent).cast("int"))
    )
    by_loan = Window.partitionBy("loan_id").orderBy("position_date")
    earlier = by_loan.rowsBetween(Window.unboundedPreceding, -1)
    followed = F.lag("position_date").over(by_loan) == F.last_day(F.add_months("position_date", -1))
    at_risk = positions.withColumns({"followed": followed, "was_late": F.max("late").over(earlier)}).where("followed AND was_late = 0")
    ages = at_risk.groupBy("product_id", "age_months").agg(F.count(F.lit(1)).alias("at_risk"), F.sum("late").alias("entered"))
    up_to_here = Window.partitionBy("product_id").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return conform(ages.withColumn("free_share", F.product(1 - F.col("entered") / F.col("at_risk")).over(up_to_here)), ARREARS_SURVIVAL)


ARREARS_DEDUCTIONS = "loan_id bigint, account_id bigint, member_id bigint, amount decimal(18,2)"


def arrears_deductions(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Which savings account pays how much towards which overdue loan of its member, and what
    stays unpaid (``account_id`` NULL).

    Debts, the longest overdue first, and accounts are laid end to end along one line of money
    per member. Where a debt or an account begins, a new payment begins, so a member has no more
    payments than debts and accounts."""
    debts = (
        current_positions(t, as_of).where("amount_to_current > 0").select("loan_id", "days_overdue", F.col("amount_to_current").alias("size"))
        .join(t.loans.where(F.col("status") == config.LOAN_ACTIVE).select("loan_id", "member_id"), "loan_id")
    )
    savings = accounts_of_products(t, F.col("classification") == config.SAVINGS_CLASS).where(F.col("status") == config.ACTIVE)
    funds = (
        savings.select("account_id", "member_id", (F.col("current_balance") - F.col("frozen_amount")).alias("size")).where("size > 0")
        .join(debts.select("member_id"), "member_id", "left_semi")
    )

    def line(rows: DataFrame, item: str, *order: Column) -> DataFrame:
        """Where each item begins, and where the last one ends (an item of NULL)."""
        before = Window.partitionBy("member_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        placed = rows.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
        ends = rows.groupBy("member_id").agg(F.sum("size").alias("at")).withColumn(item, F.lit(None).cast("bigint"))
        return placed.select("member_id", item, "at").unionByName(ends).select("member_id", F.struct(item).alias(item), F.col("at").cast("decimal(28,2)").alias("at"))

    marks = line(debts, "loan_id", F.desc("days_overdue"), F.col("loan_id")).unionByName(
        line(funds, "account_id", F.col("account_id")), allowMissingColumns=True
    )
    # Several marks at one place leave parts of no length, which drop out.
    along = Window.partitionBy("member_id").orderBy("at", F.col("loan_id").isNull(), F.col("loan_id.loan_id").isNotNull(), F.col("account_id.account_id").isNotNull())
    latest = along.rowsBetween(Window.unboundedPreceding, 0)
    parts = marks.select(
        "member_id", F.last("loan_id", True).over(latest)["loan_id"].alias("loan_id"), F.last("account_id", True).over(latest)["account_id"].alias("account_id"),
        (F.lead("at").over(along) - F.col("at")).alias("amount"),
    )
    return conform(parts.where("loan_id IS NOT NULL AND amount > 0"), ARREARS_DEDUCTIONS)
