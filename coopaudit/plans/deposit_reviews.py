"""Reviews of deposits into contribution accounts and of early term-deposit cancellations.

A large deposit into a member's contributions is expected when the member just received
a loan (part of it is paid into contributions). Deposits without such an explanation
are reported so the branch can confirm their origin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date, render_message
from coopaudit.operators import holds
from coopaudit.plans.common import collapse_copies, conform, movements_once
from coopaudit.sources import Tables

UNEXPLAINED_DEPOSITS = (
    "movement_id bigint, account_number string, identification string, full_name string, branch_id bigint, "
    "channel string, movement_date date, description string, amount decimal(18,2), "
    "closing_balance decimal(18,2), message string"
)

CONFIRM_DEPOSIT = "Confirm the origin of the deposit of %s by member %s (%s) on %s through %s."


def unexplained_deposits(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    end: dt.date = config.REVIEW_END,
    min_amount: int | str = 64000,
) -> DataFrame:
    """Ordinary-contribution deposits above ``min_amount`` in ``[start, end]`` by members
    with no loan disbursed in that window."""
    ordinary = t.products.where(F.col("product_name") == config.ORDINARY_CONTRIBUTIONS).select("product_id")
    accounts = t.deposit_accounts.join(ordinary, "product_id", "left_semi").select("account_id", "account_number", "member_id")
    window = F.col("movement_date").between(as_date(start), as_date(end))
    candidates = collapse_copies(
        t,
        "movements",
        t.movements.where(
            window
            & F.col("channel").isNotNull()
            & (F.col("channel") != config.CAPITALIZATION_CHANNEL)
            & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)"))
        )
        .select("movement_id", "account_id", "branch_id", "channel", "movement_date", "description", "amount",
                "closing_balance")
        .join(accounts, "account_id"),
        "movement_id",
        after_join=True,
    )
    disbursed = t.loans.where(F.col("disbursement_date").between(as_date(start), as_date(end))).select("member_id")
    rows = (
        candidates.join(disbursed, "member_id", "left_anti")
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .withColumn(
            "message",
            render_message(CONFIRM_DEPOSIT, F.col("amount"), F.col("full_name"), F.col("identification"),
                           F.col("movement_date"), F.col("channel")),
        )
    )
    return conform(rows, UNEXPLAINED_DEPOSITS)


UNEXPLAINED_DEPOSITS_BY_DATES = (
    "movement_id bigint, account_id bigint, identification string, full_name string, product_name string, "
    "channel string, movement_date date, amount decimal(18,2), closing_balance decimal(18,2), message string"
)

REPORT_DEPOSIT = "Deposit of %s by member %s (%s) on %s through %s has no loan disbursement behind it."


def unexplained_deposits_by_dates(
    t: Tables,
    min_amount: int | str = 80000,
    band: tuple[int, int] = (400000, 420000),
) -> DataFrame:
    """Contribution deposits above ``min_amount`` whose closing balance lies outside the
    exempt ``band``, by members with no loan disbursed on any date that occurs among the
    movements."""
    products = t.products.where(
        F.col("product_name").isin(config.ORDINARY_CONTRIBUTIONS, config.CAMPAIGN_CONTRIBUTIONS)
    ).select("product_id", "product_name")
    accounts = t.deposit_accounts.join(products, "product_id").select("account_id", "member_id", "product_name")
    lo, hi = (F.lit(v).cast("decimal(18,2)") for v in band)
    candidates = collapse_copies(
        t,
        "movements",
        t.movements.where(
            ~F.col("channel").eqNullSafe(config.CAPITALIZATION_CHANNEL)
            & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)"))
            & ((F.col("closing_balance") < lo) | (F.col("closing_balance") > hi))
        )
        .select("movement_id", "account_id", "channel", "movement_date", "amount", "closing_balance")
        .join(accounts, "account_id"),
        "movement_id",
        after_join=True,
    )
    # Dates found anywhere in the movement table: a small set (one row per day).
    movement_days = t.movements.select(F.col("movement_date").alias("day")).distinct()
    excused = t.loans.join(movement_days, F.col("disbursement_date") == F.col("day"), "left_semi").select("member_id")
    rows = (
        candidates.join(excused, "member_id", "left_anti")
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .withColumn(
            "message",
            render_message(REPORT_DEPOSIT, F.col("amount"), F.col("full_name"), F.col("identification"),
                           F.col("movement_date"), F.col("channel")),
        )
    )
    return conform(rows, UNEXPLAINED_DEPOSITS_BY_DATES)


EARLY_CANCELLATIONS = (
    "movement_id bigint, account_id bigint, account_number string, identification string, full_name string, "
    "product_name string, movement_date date, start_date date, maturity_date date, amount decimal(18,2), "
    "opening_balance decimal(18,2), closing_balance decimal(18,2), message string"
)

ASK_CANCELLATION = "Was the cancellation of account %s of %s (%s) on %s, before its maturity on %s, authorized?"


def early_cancellations(t: Tables, grace_days: int = 0) -> DataFrame:
    """Movements on contractual and term-deposit accounts that look like a cancellation
    before maturity: none of the normal patterns (opening day, at or after maturity within
    ``grace_days``, a balance that grows, or a consistent credit) holds."""
    lo, hi = config.EARLY_CANCELLATION_PRODUCTS
    accounts = t.deposit_accounts.where(F.col("product_id").between(lo, hi)).select(
        "account_id", "account_number", "member_id", "product_id", "start_date", "maturity_date"
    )
    # Join to the term accounts before collapsing copies: only their movements reach the shuffle.
    rows = collapse_copies(
        t,
        "movements",
        t.movements.select("movement_id", "account_id", "movement_date", "amount", "opening_balance", "closing_balance")
        .join(accounts, "account_id"),
        "movement_id",
        after_join=True,
    )
    normal = (
        holds(F.col("movement_date") == F.col("start_date"))
        | holds(F.datediff(F.col("maturity_date"), F.col("movement_date")) <= F.lit(grace_days))
        | holds((F.col("closing_balance") > 0) & (F.col("closing_balance") >= F.col("opening_balance")))
        | holds(F.col("opening_balance") + F.col("amount") == F.col("closing_balance"))
    )
    rows = (
        rows.where(~normal)
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .withColumn(
            "message",
            render_message(ASK_CANCELLATION, F.col("account_number"), F.col("full_name"), F.col("identification"),
                           F.col("movement_date"), F.col("maturity_date")),
        )
    )
    return conform(rows, EARLY_CANCELLATIONS)


MOVEMENT_EXCEPTIONS = (
    "review string, movement_id bigint, account_id bigint, identification string, full_name string, "
    "product_name string, channel string, movement_date date, amount decimal(18,2), "
    "opening_balance decimal(18,2), closing_balance decimal(18,2), message string"
)


def stack_movement_reviews(deposits: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Stack deposit-review rows and early-cancellation rows, aligned by column name."""
    deposits = deposits.withColumn("review", F.lit("deposit"))
    cancellations = cancellations.drop("start_date", "maturity_date", "account_number").withColumn(
        "review", F.lit("early_cancellation")
    )
    return conform(deposits.unionByName(cancellations, allowMissingColumns=True), MOVEMENT_EXCEPTIONS)


def movement_exceptions(t: Tables) -> DataFrame:
    """The deposit review followed by the early-cancellation review, aligned by column name.
    A movement found by both appears once per review."""
    return stack_movement_reviews(unexplained_deposits_by_dates(t), early_cancellations(t))


DEPOSIT_DISBURSEMENT_MATCHES = (
    "movement_id bigint, account_number string, member_id bigint, movement_date date, amount decimal(18,2), "
    "loan_id bigint, loan_number bigint, disbursement_date date, amount_financed decimal(18,2), "
    "days_from_disbursement int, same_day boolean"
)


def deposit_disbursement_matches(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    end: dt.date = config.REVIEW_END,
    min_amount: int | str = 64000,
) -> DataFrame:
    """The excused side of ``unexplained_deposits``: each large ordinary-contribution deposit
    in ``[start, end]`` paired with every loan of the member disbursed in the same window,
    with the days between disbursement and deposit and whether they fell on the same day.
    A reviewer sees which loan explains a deposit, and which deposits are excused only by a
    disbursement on another day."""
    ordinary = t.products.where(F.col("product_name") == config.ORDINARY_CONTRIBUTIONS).select("product_id")
    accounts = t.deposit_accounts.join(ordinary, "product_id", "left_semi").select("account_id", "account_number", "member_id")
    window = F.col("movement_date").between(as_date(start), as_date(end))
    deposits = collapse_copies(
        t,
        "movements",
        t.movements.where(
            window
            & F.col("channel").isNotNull()
            & (F.col("channel") != config.CAPITALIZATION_CHANNEL)
            & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)"))
        )
        .select("movement_id", "account_id", "movement_date", "amount")
        .join(accounts, "account_id"),
        "movement_id",
        after_join=True,
    )
    loans = t.loans.where(F.col("disbursement_date").between(as_date(start), as_date(end))).select(
        "loan_id", "loan_number", "member_id", "disbursement_date", "amount_financed"
    )
    rows = (
        deposits.join(loans, "member_id")
        .withColumn("days_from_disbursement", F.datediff(F.col("movement_date"), F.col("disbursement_date")))
        .withColumn("same_day", F.col("days_from_disbursement") == 0)
    )
    return conform(rows, DEPOSIT_DISBURSEMENT_MATCHES)


SPLIT_DEPOSITS = "member_id bigint, day date, first_day date, deposit_count bigint, deposit_total decimal(18,2)"


def split_deposits(t: Tables, min_amount: int | str = 64000, days: int = 7) -> DataFrame:
    """Members who stay within the review threshold with each ordinary-contribution deposit
    but exceed it with their deposits of ``days`` calendar days together: one row for every
    last day of such a period.

    Deposits are added up per member and day first, so the moving sum runs over at most one
    row per day, however many deposits a member makes.
    """
    limit = F.lit(min_amount).cast("decimal(18,2)")
    ordinary = t.products.where(F.col("product_name") == config.ORDINARY_CONTRIBUTIONS).select("product_id")
    accounts = t.deposit_accounts.join(ordinary, "product_id", "left_semi").select("account_id", "member_id")
    small = movements_once(
        t,
        (F.col("movement_type") == "C") & (F.col("amount") > 0) & (F.col("amount") <= limit),
        F.col("channel").isNotNull() & (F.col("channel") != config.CAPITALIZATION_CHANNEL),
        cols=["movement_id", "account_id", "movement_date", "amount"],
    )
    per_day = (
        small.join(accounts, "account_id")
        .groupBy("member_id", F.col("movement_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    period = Window.partitionBy("member_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    rows = per_day.select(
        "member_id",
        "day",
        F.min("day").over(period).alias("first_day"),
        F.sum("n").over(period).alias("deposit_count"),
        F.sum("total").over(period).alias("deposit_total"),
    ).where(F.col("deposit_total") > limit)
    return conform(rows, SPLIT_DEPOSITS)
