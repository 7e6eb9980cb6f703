"""Balances of accounts over time, and first digits of the amounts moved."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopaudit.functions import as_date, month_start
from coopaudit.plans.common import conform, movements_once
from coopaudit.sources import Tables

ACCOUNT_MONTH_BALANCES = (
    "account_id bigint, month date, closing_balance decimal(18,2), average_balance double, lowest_balance decimal(18,2)"
)


def account_month_balances(t: Tables, year: int = 2024) -> DataFrame:
    """Month-end, average daily and lowest balance of every account with movements, for each month
    of ``year``.

    Only the last movement of a day counts, so even the busiest account is down to a row a day
    before its days are put in order. A month is reported by the day whose balance still held at
    its end: the days in order are all that a task keeps, never the months of all its accounts."""
    change = F.when(F.col("movement_type") == "C", F.col("amount")).otherwise(-F.col("amount"))
    balance = F.coalesce("closing_balance", F.col("opening_balance") + change).cast("decimal(18,2)")
    order = F.struct("recorded_at", "movement_id")
    # A repeated copy changes neither the first nor the last movement of a day.
    days = t.movements.groupBy("account_id", F.col("movement_date").alias("day")).agg(
        F.max_by(balance, order).alias("balance"), F.min_by("opening_balance", order).alias("opening")
    )
    days = days.withColumn("of_month", month_start(F.col("day")))
    # Both windows use one sort: by account, month and day.
    by_day = Window.partitionBy("account_id").orderBy("of_month", "day")
    so_far = Window.partitionBy("account_id", "of_month").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"until": F.lead("day").over(by_day), "last_month": F.lag("of_month").over(by_day), "before": F.lag("balance").over(by_day)})
    # Before its first movement, an account held what that movement found.
    is_first, before = F.col("last_month").isNull(), F.coalesce("before", "opening")
    unmoved = F.when(is_first | (F.col("last_month") < F.col("of_month")), F.datediff("day", "of_month")).otherwise(0)
    held = F.datediff(F.least("until", F.add_months("of_month", 1)), "day")
    days = days.withColumns({
        "total": F.sum(F.col("balance") * held + before * unmoved).over(so_far),
        "lowest": F.min(F.least("balance", F.when(unmoved > 0, before))).over(so_far),
    })
    first_month, last_month = as_date(dt.date(year, 1, 1)), as_date(dt.date(year, 12, 1))
    days = days.withColumns({
        "from": F.when(is_first, first_month).otherwise(F.greatest("of_month", first_month)),
        "to": F.least(F.add_months(month_start(F.col("until")), -1), last_month),
    }).where(F.col("from") <= F.col("to"))
    ended = days.withColumn("month", F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))))
    closing = F.when(F.col("month") < F.col("of_month"), F.col("opening")).otherwise(F.col("balance"))
    moved, length = F.col("month") == F.col("of_month"), F.dayofmonth(F.last_day("month"))
    rows = ended.select(
        "account_id", "month", closing.alias("closing_balance"),
        (F.when(moved, F.col("total")).otherwise(closing * length).cast("double") / length).alias("average_balance"),
        F.when(moved, F.col("lowest")).otherwise(closing).alias("lowest_balance"),
    )
    return conform(rows, ACCOUNT_MONTH_BALANCES)


FIRST_DIGIT_REVIEW = "branch_id bigint, movement_count bigint, digit_counts array<bigint>, statistic double, flagged boolean"


def chi_square_tail(value: float, freedom: int) -> float:
    """Chance that a chi-square variable with ``freedom`` degrees of freedom reaches ``value``."""
    if freedom <= 0:
        return 1.0
    half = value / 2
    odd = freedom % 2
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    for step in range(1, (freedom + 1) // 2):
        power = step - 0.5 if odd else step
        tail += math.exp(power * math.log(half) - half - math.lgamma(power + 1)) if half else 0.0
    return tail


def least_significant(freedom: int, chance: float) -> float:
    """The least statistic whose tail is at most ``chance``."""
    if freedom <= 0:
        return math.inf
    low, high = 0.0, 10_000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, freedom) > chance else (low, middle)
    return high


def first_digit_review(t: Tables, min_movements: int = 110, error_rate: float = 0.05) -> DataFrame:
    """Branches whose amounts begin with other digits than those of all other branches.

    ``statistic`` is the chi-square of the branch's digits against the rest. A branch is flagged
    so rarely by chance that, over all tested branches, it happens in ``error_rate`` of the runs."""
    digit = F.regexp_extract(F.col("amount").cast("string"), "[1-9]", 0)
    moved = movements_once(t, F.col("amount") > 0, cols=["movement_id", "branch_id", "amount"])
    names = [f"d{n}" for n in range(1, 10)]
    counts = moved.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("movement_count"), *[F.count_if(digit == name[1]).alias(name) for name in names]
    ).checkpoint()
    every = counts.agg(*[F.sum(c).alias(c) for c in ("movement_count", *names)]).first()
    if not every["movement_count"]:
        return conform(counts.withColumns({"digit_counts": F.array(*names), "statistic": F.lit(None), "flagged": F.lit(False)}), FIRST_DIGIT_REVIEW)
    total, occurring = every["movement_count"], [name for name in names if every[name]]
    others = F.lit(total) - F.col("movement_count")
    # Of a table with two rows, both differ from what is expected by the same amount.
    expected = {name: F.col("movement_count") * (every[name] / total) for name in occurring}
    parts = [F.pow(F.col(name) - e, F.lit(2.0)) * (1 / e + 1 / (F.lit(float(every[name])) - e)) for name, e in expected.items()]
    tested = (F.col("movement_count") >= min_movements) & (others > 0)
    least = least_significant(len(occurring) - 1, error_rate / max(1, counts.where(tested).count()))
    statistic = F.when(tested, sum(parts[1:], parts[0]))
    rows = counts.withColumns({"digit_counts": F.array(*names), "statistic": statistic})
    return conform(rows.withColumn("flagged", F.coalesce(F.col("statistic") >= least, F.lit(False))), FIRST_DIGIT_REVIEW)
