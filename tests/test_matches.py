"""One-to-one matches, as-of lookups, export differences and record links on small rows.

All members, IDs, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from coopaudit import jobs
from coopaudit.functions import normalize_id
from coopaudit.operators import last_marked_in_key, match_one_to_one
from coopaudit.plans import arrears_reports, export_differences, reconciliations
from tests.conftest import data_root
from tests.rows import PRODUCTS, D, catalog, day, ts


def matched_serially(pairs):
    """Down the ranking, each pair whose sides are both free."""
    left, right, found = set(), set(), set()
    for *rank, a, b in sorted(pairs):
        if a not in left and b not in right:
            left.add(a)
            right.add(b)
            found.add((a, b))
    return found


def test_matching_in_rounds_equals_matching_down_the_ranking(spark):
    draw = random.Random(4)
    pairs = {(a, b): draw.randint(0, 3) for a in range(40) for b in range(40) if draw.random() < 0.2}
    pairs |= {(100 + n, 100 + n + step): 2 * n + step for n in range(12) for step in (0, 1)}  # each match frees the next
    df = spark.createDataFrame([(a, b, r) for (a, b), r in pairs.items()], "a long, b long, r int")
    found = match_one_to_one(df, "a", "b", ["r"]).collect()
    assert {(r.a, r.b) for r in found} == matched_serially([(r, a, b) for (a, b), r in pairs.items()])
    assert len(found) == len({r.a for r in found}) == len({r.b for r in found})
    assert match_one_to_one(df.limit(0), "a", "b", ["r"]).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_deposit_meets_the_posting_that_ranks_first(spark, scale):
    t = jobs.tables(spark, f"{data_root()}/{scale}")
    known = lambda df: df.withColumn("identification", normalize_id("identification")).collect()
    deposits = {r.movement_id: r for r in known(reconciliations.deposits_by_id(t))}
    postings = {r.posting_id: r for r in known(reconciliations.contribution_postings(t).where("credit > 0"))}
    by_id = {}
    for p in postings.values():
        by_id.setdefault(p.identification, []).append(p)
    pairs = []
    for d in deposits.values():
        for p in by_id.get(d.identification, []) if d.identification else []:
            gap, apart = (p.posting_date - d.movement_date).days, abs(p.credit - d.amount)
            if 0 <= gap <= 15 and apart <= 1000:
                other = d.document_number is None or p.document_number != d.document_number
                pairs.append((other, apart, gap, d.movement_id, p.posting_id))
    expected = matched_serially(pairs)
    rows = reconciliations.deposit_posting_matches(t).collect()
    assert {(r.movement_id, r.posting_id) for r in rows if r.finding == "matched"} == expected
    assert sorted(r.movement_id for r in rows if r.finding != "undeposited") == sorted(deposits)
    assert sorted(r.posting_id for r in rows if r.finding != "unposted") == sorted(postings)
    assert all(r.credit == (postings[r.posting_id].credit if r.posting_id else None) for r in rows)


def test_the_last_marked_row_is_found_across_ranges(spark):
    draw = random.Random(8)
    rows = [(key, n, draw.random() < 0.03) for key, size in ((1, 300), (2, 5), (3, 40)) for n in range(size)]
    df = spark.createDataFrame(rows, "k long, n long, marked boolean")
    found = last_marked_in_key(df, "k", ["n"], F.col("marked"), ["n"]).collect()
    for row in found:
        assert row.last_n == max((n for k, n, marked in rows if k == row.k and marked and n < row.n), default=None)
    assert len(found) == len(rows)


def test_a_hot_member_spreads_over_several_ranges(spark):
    t = catalog(
        spark, products=PRODUCTS,
        deposit_accounts=[{"account_id": 101, "account_number": "1", "member_id": 1, "product_id": 21, "opened_by": "u"}],
        loans=[{"loan_id": 5, "loan_number": 5, "member_id": 1, "product_id": 61, "status": "0"}],
        loan_positions=[{"loan_id": 5, "position_date": day(d), "days_overdue": 31, "recorded_at": ts(d + "T00:00:00")} for d in ("2024-07-31", "2024-12-31")],
        movements=[{"movement_id": n, "account_id": 101, "channel": "Caja", "movement_type": "C", "amount": D(n + 1),
                    "movement_date": day("2024-07-30" if n % 2 else "2024-07-31"), "recorded_at": ts("2024-08-01T00:00:00")} for n in range(400)],
    )
    found = {str(r.position_date): (r.movement_id, r.days_since) for r in arrears_reports.last_deposit_before_arrears(t).collect()}
    assert found == {"2024-07-31": (399, 1), "2024-12-31": (398, 153)}


def test_planted_changes_between_exports(spark):
    def movement(mid, **more):
        return {"movement_id": mid, "account_id": 1, "movement_date": day("2024-11-05"), "recorded_at": ts("2024-11-05T10:00:00"),
                "movement_type": "C", "amount": D(10), "channel": None, "document_type": "a", **more}

    same, again = [movement(1), movement(1)], [movement(1, recorded_at=ts("2025-03-01T00:00:00"))]
    first = [*same, movement(2), movement(3), movement(4), movement(5, movement_date=day("2024-09-30")), movement(6)]
    second = [*again, movement(3, amount=D(11), description="x "), movement(4, channel="a", document_type=None), movement(5), movement(7), movement(7)]
    t = catalog(spark, movements=first, movements_reexport=second)
    found = {r.movement_id: (r.change, r.changed_columns, r.amount_before, r.amount_after) for r in export_differences.export_differences(t).collect()}
    assert found == {
        2: ("removed", None, D(10), None), 3: ("changed", ["amount", "description"], D(10), D(11)),
        4: ("changed", ["channel", "document_type"], D(10), D(10)), 5: ("added", None, None, D(10)), 6: ("removed", None, D(10), None),
        7: ("added", None, None, D(10)),
    }
    assert export_differences.movement_differences(t.movements, t.movements).collect() == []
    swapped = export_differences.movement_differences(t.movements_reexport, t.movements).collect()
    assert {r.movement_id for r in swapped if r.change == "added"} == {2, 6}
