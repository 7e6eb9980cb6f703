"""Movement-level reports: export quality, calendars, balances, activity and thresholds.

The movement table is the largest table and holds a hot account (a company payroll
account with a large share of all rows). Aggregations here combine map-side before the
shuffle, and per-account ordering is cut into ranges (see ``previous_in_key``) so the hot
account never sits whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date, month_start, recorded_day
from coopaudit.operators import previous_in_key, running_total, sequence_number
from coopaudit.plans.common import accounts_of_products, collapse_copies, conform, movements_once
from coopaudit.sources import Tables

REVIEW_WINDOW_BOUNDS = (
    "first_movement_date date, last_movement_date date, movement_count bigint, repeated_rows bigint, late_rows bigint"
)


def review_window_bounds(t: Tables) -> DataFrame:
    """First and last movement dates of the extract, distinct movements, repeated rows and
    movements that reached the export on a later day."""
    per_movement = t.movements.groupBy("movement_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("movement_date").alias("movement_date"),
        F.max((recorded_day(F.col("recorded_at")) > F.col("movement_date")).cast("int")).alias("late"),
    )
    rows = per_movement.agg(
        F.min("movement_date").alias("first_movement_date"),
        F.max("movement_date").alias("last_movement_date"),
        F.count(F.lit(1)).alias("movement_count"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("late_rows"),
    )
    return conform(rows, REVIEW_WINDOW_BOUNDS)


DUPLICATE_MOVEMENT_REPORT = "movement_id bigint, copies bigint, identical boolean, account_id bigint, movement_date date"


def duplicate_movement_report(t: Tables) -> DataFrame:
    """Movement ids that occur in more than one row, whether the copies agree in every
    column (NULL equal to NULL), and the earliest-recorded copy's account and date.

    Rows are counted per distinct full row (grouping treats NULLs as equal), then each id's
    distinct versions are counted: the copies agree exactly when there is one version. Both
    aggregations hash (no sort), and hash-partitioning by movement_id first lets them share
    a single shuffle.
    """
    columns = t.movements.columns
    versions = t.movements.repartition("movement_id").groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    rows = (
        versions.groupBy("movement_id")
        .agg(
            F.sum("_rows").alias("copies"),
            F.count(F.lit(1)).alias("_versions"),
            F.min_by("account_id", "recorded_at").alias("account_id"),
            F.min_by("movement_date", "recorded_at").alias("movement_date"),
        )
        .where(F.col("copies") > 1)
        .withColumn("identical", F.col("_versions") == 1)
    )
    return conform(rows, DUPLICATE_MOVEMENT_REPORT)


LATE_MOVEMENT_REPORT = (
    "movement_id bigint, account_id bigint, movement_date date, recorded_at timestamp_ntz, days_late int, crosses_year boolean"
)


def late_movement_report(t: Tables, lag_days: int = 1) -> DataFrame:
    """Movements that reached the export more than ``lag_days`` days after they happened."""
    days_late = F.datediff(recorded_day(F.col("recorded_at")), F.col("movement_date"))
    rows = movements_once(
        t, days_late > F.lit(lag_days), cols=["movement_id", "account_id", "movement_date", "recorded_at"]
    ).select(
        "*",
        days_late.alias("days_late"),
        (F.year("recorded_at") > F.year("movement_date")).alias("crosses_year"),
    )
    return conform(rows, LATE_MOVEMENT_REPORT)


MOVEMENT_SEQUENCE_NUMBERS = "movement_id bigint, seq bigint"


def movement_sequence_numbers(t: Tables) -> DataFrame:
    """Every distinct movement numbered 1..n in posting order (date, recorded time, id)."""
    distinct = movements_once(t, cols=["movement_id", "movement_date", "recorded_at"])
    rows = sequence_number(distinct, ["movement_date", "recorded_at", "movement_id"])
    return conform(rows, MOVEMENT_SEQUENCE_NUMBERS)


DAILY_MOVEMENT_CALENDAR = (
    "day date, credit_count bigint, credit_amount decimal(18,2), debit_count bigint, debit_amount decimal(18,2)"
)


def daily_movement_calendar(t: Tables, start: dt.date = config.YEAR_START, end: dt.date = config.YEAR_END) -> DataFrame:
    """Daily credit and debit counts and amounts over ``[start, end]``, with a row for every
    day, including days without movements."""
    credit, debit = F.col("movement_type") == "C", F.col("movement_type") == "D"
    per_day = (
        movements_once(
            t, F.col("movement_date").between(as_date(start), as_date(end)),
            cols=["movement_id", "movement_date", "movement_type", "amount"],
        )
        .groupBy(F.col("movement_date").alias("day"))
        .agg(
            F.count(F.when(credit, 1)).alias("credit_count"),
            F.sum(F.when(credit, F.col("amount"))).alias("credit_amount"),
            F.count(F.when(debit, 1)).alias("debit_count"),
            F.sum(F.when(debit, F.col("amount"))).alias("debit_amount"),
        )
    )
    calendar = t.spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("day"))
    zero = F.lit(0).cast("decimal(18,2)")
    rows = calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce("credit_count", F.lit(0)).alias("credit_count"),
        F.coalesce("credit_amount", zero).alias("credit_amount"),
        F.coalesce("debit_count", F.lit(0)).alias("debit_count"),
        F.coalesce("debit_amount", zero).alias("debit_amount"),
    )
    return conform(rows, DAILY_MOVEMENT_CALENDAR)


MOVEMENT_ARITHMETIC_BREAKS = (
    "movement_id bigint, account_id bigint, movement_date date, movement_type string, opening_balance decimal(18,2), "
    "amount decimal(18,2), closing_balance decimal(18,2), expected_closing decimal(18,2), difference decimal(18,2), "
    "issue string"
)


def movement_arithmetic_breaks(t: Tables) -> DataFrame:
    """Movements whose closing balance is missing or differs from opening ± amount."""
    expected = (
        F.when(F.col("movement_type") == "C", F.col("opening_balance") + F.col("amount"))
        .when(F.col("movement_type") == "D", F.col("opening_balance") - F.col("amount"))
    )
    issue = (
        F.when(F.col("closing_balance").isNull(), F.lit("missing"))
        .when(F.col("closing_balance") != expected, F.lit("mismatch"))
    )
    cols = ["movement_id", "account_id", "movement_date", "movement_type", "opening_balance", "amount", "closing_balance"]
    rows = (
        movements_once(t, issue.isNotNull(), cols=cols)
        .withColumn("expected_closing", expected)
        .withColumn("difference", F.col("closing_balance") - F.col("expected_closing"))
        .withColumn("issue", issue)
    )
    return conform(rows, MOVEMENT_ARITHMETIC_BREAKS)


DORMANT_ACCOUNTS = (
    "account_id bigint, account_number string, member_id bigint, product_name string, "
    "current_balance decimal(18,2), last_movement_date date"
)


def dormant_accounts(t: Tables, start: dt.date = dt.date(2024, 7, 1), end: dt.date = config.YEAR_END) -> DataFrame:
    """Active accounts with no movement in ``[start, end]``, with their last movement date.

    One aggregation over the movements gives each account's last date overall and its
    last date inside the window; no movement row is joined to the accounts.
    """
    in_window = F.col("movement_date").between(as_date(start), as_date(end))
    last = t.movements.groupBy("account_id").agg(
        F.max("movement_date").alias("last_movement_date"),
        F.max(F.when(in_window, F.col("movement_date"))).alias("last_in_window"),
    )
    rows = (
        t.deposit_accounts.where(F.col("status") == config.ACTIVE)
        .join(last, "account_id", "left")
        .where(F.col("last_in_window").isNull())
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
    )
    return conform(rows, DORMANT_ACCOUNTS)


MONTHLY_DEPOSIT_TOTALS = (
    "member_id bigint, month date, deposit_count bigint, deposit_amount decimal(18,2), largest_deposit decimal(18,2)"
)


def contribution_deposits(t: Tables) -> DataFrame:
    """Credits into contribution accounts other than capitalization, one row per movement."""
    accounts = accounts_of_products(t, F.col("classification") == config.CONTRIBUTIONS_CLASS).select(
        "account_id", "member_id", "product_id", F.col("branch_id").alias("account_branch_id")
    )
    return collapse_copies(
        t,
        "movements",
        t.movements.where(
            (F.col("movement_type") == "C") & ~F.col("channel").eqNullSafe(config.CAPITALIZATION_CHANNEL)
        )
        .select("movement_id", "account_id", "branch_id", "movement_date", "channel", "amount")
        .join(accounts, "account_id"),
        "movement_id",
        after_join=True,
    )


def monthly_deposit_totals(t: Tables) -> DataFrame:
    """Monthly count, sum and largest contribution deposit per member."""
    rows = (
        contribution_deposits(t)
        .groupBy("member_id", month_start(F.col("movement_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("deposit_count"),
            F.sum("amount").alias("deposit_amount"),
            F.max("amount").alias("largest_deposit"),
        )
    )
    return conform(rows, MONTHLY_DEPOSIT_TOTALS)


ACCOUNT_BALANCE_CONTINUITY = (
    "movement_id bigint, account_id bigint, movement_date date, previous_movement_id bigint, "
    "previous_closing decimal(18,2), opening_balance decimal(18,2), gap decimal(18,2)"
)


def account_balance_continuity(t: Tables) -> DataFrame:
    """Movements whose opening balance differs from the closing balance of the account's
    previous movement (ordered by date, recorded time and id)."""
    moves = movements_once(
        t,
        cols=["movement_id", "account_id", "movement_date", "recorded_at", "opening_balance", "closing_balance"],
    )
    with_prev = previous_in_key(
        moves, "account_id", ["movement_date", "recorded_at", "movement_id"], ["movement_id", "closing_balance"]
    )
    rows = (
        with_prev.where(F.col("previous_movement_id").isNotNull())
        .withColumnRenamed("previous_closing_balance", "previous_closing")
        .where(F.col("previous_closing").isNull() | (F.col("opening_balance") != F.col("previous_closing")))
        .withColumn("gap", F.col("opening_balance") - F.col("previous_closing"))
    )
    return conform(rows, ACCOUNT_BALANCE_CONTINUITY)


BUSIEST_ACCOUNTS = "position int, account_id bigint, movement_count bigint, share double"


def busiest_accounts(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct movements and their share of all movements.

    The per-account counts (one row per account) are written once with ``checkpoint``, so
    the movement table is read once for both the total and the ranking. The top-k is a
    per-partition top-k with a final merge of k rows per partition; the total is a scalar
    subquery, not a join.
    """
    counts = (
        movements_once(t, cols=["movement_id", "account_id"])
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("movement_count"))
        .checkpoint()
    )
    total = counts.agg(F.sum("movement_count")).scalar()
    top = counts.orderBy(F.col("movement_count").desc(), F.col("account_id").asc()).limit(k)
    rows = top.select(
        F.row_number().over(Window.orderBy(F.col("movement_count").desc(), F.col("account_id").asc())).alias("position"),
        "account_id",
        "movement_count",
        (F.col("movement_count").cast("double") / total.cast("double")).alias("share"),
    )
    return conform(rows, BUSIEST_ACCOUNTS).orderBy("position")


DISTINCT_DEPOSITORS_APPROX = "branch_id bigint, month date, approx_members bigint, deposits bigint"


def distinct_depositors_approx(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct depositors per branch and month, with the exact number of deposits.

    The estimate is a DataSketches HLL sketch (2^``lg_config_k`` buckets, about 0.8%
    standard error at the default): it merges map-side, keeps memory per group fixed
    however many depositors a branch has, and counts small groups exactly.
    """
    rows = (
        movements_once(t, F.col("movement_type") == "C", cols=["movement_id", "account_id", "branch_id", "movement_date"])
        .join(t.deposit_accounts.select("account_id", "member_id"), "account_id")
        .groupBy("branch_id", month_start(F.col("movement_date")).alias("month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).alias("approx_members"),
            F.count(F.lit(1)).alias("deposits"),
        )
    )
    return conform(rows, DISTINCT_DEPOSITORS_APPROX)


DEPOSIT_AMOUNT_QUANTILES = "product_name string, deposits bigint, p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)"


def deposit_amount_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposit amounts per product
    (mergeable quantile summaries, relative rank error 1/``accuracy``)."""
    deposits = collapse_copies(
        t,
        "movements",
        t.movements.where(F.col("movement_type") == "C")
        .select("movement_id", "account_id", "amount")
        .join(t.deposit_accounts.select("account_id", "product_id"), "account_id"),
        "movement_id",
        after_join=True,
    )
    rows = (
        deposits.join(t.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select("product_name", "deposits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
    return conform(rows, DEPOSIT_AMOUNT_QUANTILES)


TERM_DEPOSIT_MATURITIES = (
    "account_id bigint, account_number string, member_id bigint, identification string, product_name string, "
    "maturity_date date, days_to_maturity int, current_balance decimal(18,2)"
)


def term_deposit_maturities(t: Tables, as_of: dt.date = config.REVIEW_END, days: int = 30) -> DataFrame:
    """Active contractual and term deposits maturing after ``as_of`` and within ``days``."""
    products = t.products.where(F.col("classification") == config.TERM_DEPOSIT_CLASS).select("product_id", "product_name")
    day = as_date(as_of)
    rows = (
        t.deposit_accounts.where(
            (F.col("status") == config.ACTIVE)
            & (F.col("maturity_date") > day)
            & (F.col("maturity_date") <= F.date_add(day, days))
        )
        .join(products, "product_id")
        .join(t.members.select("member_id", "identification"), "member_id", "left")
        .withColumn("days_to_maturity", F.datediff(F.col("maturity_date"), day))
    )
    return conform(rows, TERM_DEPOSIT_MATURITIES)


INTERBRANCH_SETTLEMENT = (
    "month date, branch_a bigint, branch_b bigint, movement_count bigint, held_by_a decimal(18,2), "
    "held_by_b decimal(18,2), net_owed decimal(18,2)"
)


def interbranch_settlement(t: Tables) -> DataFrame:
    """What each pair of branches owes each other per month for cash that one's tellers took
    in or paid out on the other's accounts. A positive ``net_owed`` is owed by ``branch_a``."""
    cash = movements_once(
        t,
        (F.col("channel") == config.TELLER_CHANNEL) & F.col("movement_type").isin("C", "D"),
        cols=["movement_id", "account_id", "branch_id", "movement_date", "movement_type", "amount"],
    )
    owners = t.deposit_accounts.select("account_id", F.col("branch_id").alias("owner_id"))
    held = F.when(F.col("movement_type") == "C", F.col("amount")).otherwise(-F.col("amount"))
    by_smaller = F.col("branch_id") < F.col("owner_id")
    nothing = F.lit(0).cast("decimal(18,2)")
    rows = (
        cash.join(owners, "account_id")
        .where(F.col("branch_id") != F.col("owner_id"))
        .groupBy(
            month_start(F.col("movement_date")).alias("month"),
            F.least("branch_id", "owner_id").alias("branch_a"),
            F.greatest("branch_id", "owner_id").alias("branch_b"),
        )
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            F.sum(F.when(by_smaller, held).otherwise(nothing)).alias("held_by_a"),
            F.sum(F.when(by_smaller, nothing).otherwise(held)).alias("held_by_b"),
        )
        .withColumn("net_owed", F.col("held_by_a") - F.col("held_by_b"))
    )
    return conform(rows, INTERBRANCH_SETTLEMENT)


VOUCHER_AUDIT_SAMPLE = (
    "movement_id bigint, account_id bigint, movement_date date, voucher string, document_number string, "
    "amount decimal(18,2), running_total decimal(28,2), points bigint"
)


def voucher_audit_sample(t: Tables, interval: int = 10_000_000, first_point: int = 5_000_000) -> DataFrame:
    """Monetary-unit sample of the movements whose vouchers an auditor checks.

    Amounts are added up in movement order, and every ``interval`` pesos from ``first_point``
    on a point draws the movement that reaches it. Every peso has the same chance, and a
    movement of ``interval`` or more is always drawn.
    """
    moves = movements_once(t, F.col("amount") > 0, cols=["movement_id", "account_id", "movement_date", "voucher",
                                                         "document_number", "amount"])

    def points_up_to(total):
        past = total - F.lit(first_point)
        return F.when(past >= 0, F.call_function("div", past, F.lit(interval)) + 1).otherwise(0)

    rows = running_total(moves, "movement_id", "amount").withColumn(
        "points", points_up_to(F.col("running_total")) - points_up_to(F.col("running_total") - F.col("amount"))
    )
    return conform(rows.where(F.col("points") > 0), VOUCHER_AUDIT_SAMPLE)
