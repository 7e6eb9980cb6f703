"""Weeks in which the usual flow of an account changes for good.

An account's year becomes 52 weekly values, cut into runs that each keep near their own mean. A
cut must save more than the usual jump from week to week would. Runs last a quarter at least,
so a year has few ways to be cut, and all of them are compared at once for many accounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date
from coopaudit.plans.common import conform, movements_once
from coopaudit.sources import Tables

ACCOUNT_CHANGE_POINTS = "account_id bigint, week_start date, mean_before double, mean_after double"

WEEKS = 52
LEAST_RUN = 13
#: What a cut costs, in units of half the mean squared difference between neighbouring weeks.
CUT_COST = 12
#: Costs that differ by less are equal; the fewest cuts then win.
SAME = 5e-7

#: Every way to cut the year, the fewest cuts first.
CUTS = [
    cuts
    for count in range(WEEKS // LEAST_RUN)
    for cuts in combinations(range(LEAST_RUN, WEEKS - LEAST_RUN + 1), count)
    if all(b - a >= LEAST_RUN for a, b in zip(cuts, cuts[1:]))
]


def best_cuts(values: np.ndarray) -> list[tuple[int, ...]]:
    """The cheapest cuts for each row of weekly values."""
    values = values - values.mean(1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((len(values), 1)), np.cumsum(v, 1)], 1) for v in (values, values**2))
    spread = lambda a, b: squares[:, b] - squares[:, a] - (sums[:, b] - sums[:, a]) ** 2 / (b - a)
    price = CUT_COST * (np.diff(values, axis=1) ** 2).mean(1) / 2
    costs = np.stack([sum(spread(a, b) for a, b in zip((0, *cuts), (*cuts, WEEKS))) + len(cuts) * price for cuts in CUTS], 1)
    sizes = np.array([len(cuts) for cuts in CUTS])
    cheap = costs <= costs.min(1, keepdims=True) * (1 + SAME) + 1e-9
    fewest = np.where(cheap, sizes, WEEKS).min(1, keepdims=True)
    return [CUTS[n] for n in np.where(sizes == fewest, costs, np.inf).argmin(1)]


def _change_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        if batch.num_rows:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, WEEKS)
            for account, weeks, cuts in zip(batch.column(0).to_pylist(), values, best_cuts(values)):
                edges = (0, *cuts, WEEKS)
                means = [float(weeks[a:b].mean()) for a, b in zip(edges, edges[1:])]
                rows += [(account, cut, before, after) for cut, before, after in zip(cuts, means, means[1:])]
        kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64())
        columns = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["account_id", "week", "mean_before", "mean_after"])


def account_change_points(t: Tables, start: dt.date = config.YEAR_START) -> DataFrame:
    """One row per account and week in which its flow changes, with the mean weekly values (the
    logarithm of 1 plus the money moved) of the runs on either side."""
    first = as_date(start)
    week = F.floor(F.datediff("movement_date", first) / 7).cast("int")
    moved = movements_once(t, F.col("amount") > 0, week.between(0, WEEKS - 1), cols=["movement_id", "account_id", "movement_date", "amount"])
    weekly = moved.groupBy("account_id", week.alias("week")).agg(F.sum("amount").cast("double").alias("moved"))
    by_week = weekly.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "moved"))).alias("held"))
    every_week = F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda n: F.log1p(F.coalesce(F.element_at("held", n), F.lit(0.0))))
    found = by_week.select("account_id", every_week.alias("values")).mapInArrow(_change_points, "account_id long, week int, mean_before double, mean_after double")
    return conform(found.withColumn("week_start", F.date_add(first, F.col("week") * 7)), ACCOUNT_CHANGE_POINTS)
