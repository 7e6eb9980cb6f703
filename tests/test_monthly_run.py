"""The monthly run and the change points of accounts. Accounts and amounts are made up."""

from __future__ import annotations

import datetime as dt
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from coopaudit import jobs
from coopaudit.plans import account_flows, monthly_run
from coopaudit.plans.case_list import findings_by_member
from tests.conftest import data_root
from tests.rows import D, catalog, day


@pytest.mark.parametrize("scale", ["odd"])
def test_the_monthly_run_can_be_repeated(spark, tmp_path, scale):
    root = f"{data_root()}/{scale}"
    t = jobs.tables(spark, root)
    exports = {name: f"{root}/{name}.parquet" for name in ("movements", "ledger_lines")}
    first, second = (monthly_run.monthly_review_run(t, exports, str(tmp_path)).collect() for _ in range(2))
    assert sorted(first) == sorted(second) and len(first) == 9
    log = {r.job: r for r in first}
    raw = t.movements
    assert log["movement_export_ingest"].rows_read == raw.count()
    good, bad = log["movement_export_ingest"].rows_returned, log["movement_export_ingest"].rows_rejected
    assert good + bad == raw.select("movement_id").distinct().count() and log["ledger_export_ingest"].rows_rejected > 0
    cases = spark.read.parquet(str(tmp_path / "2024-12-31" / "findings_by_member" / "rows"))
    reviews = [r.rows_returned for r in first if r.job not in ("movement_export_ingest", "ledger_export_ingest", "findings_by_member")]
    assert len(reviews) == 6 and sum(reviews) == cases.agg(F.sum("finding_count")).first()[0]
    assert cases.count() == log["findings_by_member"].rows_returned > 0
    assert cases.columns == findings_by_member(t).columns


def cheapest(values):
    """Cost and cuts by dynamic programming over the end of the last run."""
    price = 12 * np.mean(np.diff(values) ** 2) / 2

    @cache
    def upto(end):
        own = lambda a: float(((values[a:end] - values[a:end].mean()) ** 2).sum())
        ways = [(own(0), ())] + [(upto(a)[0] + own(a) + price, (*upto(a)[1], a)) for a in range(13, end - 12)]
        return min(ways)

    return upto(52)


def test_cuts_equal_dynamic_programming():
    draw = np.random.default_rng(3)
    rows = np.stack([draw.normal(0, 1, 52) + step * (np.arange(52) >= at) - step * (np.arange(52) >= back) for step in (0, 2, 5) for at in (13, 20) for back in (33, 39, 60)])
    found = account_flows.best_cuts(rows)
    assert found == [cheapest(row)[1] for row in rows] and {len(cuts) for cuts in found} >= {0, 1, 2}
    assert account_flows.best_cuts(np.full((1, 52), 11.3)) == [()]


def test_planted_changes_are_found_and_steady_accounts_are_not(spark):
    def weekly(account, amount, weeks):
        return [{"movement_id": 100 * account + w, "account_id": account, "movement_type": "CD"[w % 2], "amount": D(amount + w % 3),
                 "movement_date": day("2024-01-01") + dt.timedelta(days=7 * w + w % 7)} for w in weeks]

    rows = weekly(1, 100, range(52)) + weekly(2, 100, range(20)) + weekly(2, 9000, range(20, 52)) + weekly(3, 50, range(30))
    rows += [rows[0], {**rows[0], "movement_id": 9999, "amount": D(0)}, {**rows[0], "movement_id": 9998, "movement_date": day("2024-12-31"), "amount": D(10**9)}]
    found = account_flows.account_change_points(catalog(spark, movements=rows)).collect()
    assert {(r.account_id, str(r.week_start)) for r in found} == {(2, "2024-05-20"), (3, "2024-07-29")}
    assert next(r.mean_after for r in found if r.account_id == 3) == 0
