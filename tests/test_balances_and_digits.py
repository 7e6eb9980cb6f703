"""Month balances and first digits against plain Python, and the laws of deductions and survival.

All branches and amounts of the small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from coopaudit import jobs
from coopaudit.plans import arrears_reports, balance_reports
from tests.conftest import data_root
from tests.rows import PRODUCTS, D, catalog, day, ts


def test_chi_square_tails():
    # Known 5% and 1% points of the distribution.
    for freedom, value, chance in ((1, 3.841459, 0.05), (2, 5.991465, 0.05), (7, 14.06714, 0.05), (8, 20.09024, 0.01)):
        assert balance_reports.chi_square_tail(value, freedom) == pytest.approx(chance, rel=1e-5)
        assert balance_reports.least_significant(freedom, chance) == pytest.approx(value, rel=1e-5)


def moved(mid, branch, amount):
    return {"movement_id": mid, "branch_id": branch, "account_id": 1, "movement_date": day("2024-01-05"), "amount": D(amount), "movement_type": "C"}


def test_invented_amounts_are_flagged_and_honest_ones_are_not(spark):
    draw = random.Random(12)
    honest = lambda: round(10 ** draw.uniform(0, 5), 2)
    rows = [moved(1000 * b + n, b, honest()) for b in range(1, 9) for n in range(300)]
    rows += [moved(50_000 + n, 20, draw.choice([5000, 700.5, 6100, 1200])) for n in range(200)] + [moved(60_000 + n, 21, 9) for n in range(50)]
    rows += [moved(70_000, 22, "0.70"), moved(70_001, 23, 0), rows[0]]
    found = {r.branch_id: r for r in balance_reports.first_digit_review(catalog(spark, movements=rows)).collect()}
    assert [b for b, r in found.items() if r.flagged] == [20] and 23 not in found
    assert found[21].statistic is None and found[22].digit_counts == [0, 0, 0, 0, 0, 0, 1, 0, 0]
    counts = {b: Counter() for b in found}
    for r in {r["movement_id"]: r for r in rows}.values():
        if r["amount"] > 0:
            counts[r["branch_id"]][str(r["amount"]).lstrip("0.")[0]] += 1
    everything = sum(counts.values(), Counter())
    for branch in (1, 20):
        own, rest = counts[branch], everything - counts[branch]
        expected = lambda side, d: side.total() * everything[d] / everything.total()
        statistic = sum((side[d] - expected(side, d)) ** 2 / expected(side, d) for side in (own, rest) for d in everything)
        assert found[branch].statistic == pytest.approx(statistic)
    assert balance_reports.first_digit_review(catalog(spark)).collect() == []


def test_month_balances_hold_each_day_and_sort_only_the_days(spark):
    draw, rows, held = random.Random(5), [], {}
    for account, days in {1: ["2023-11-30", "2024-02-29"], 2: ["2025-01-03", "2025-01-09"], 3: ["2024-03-01", "2024-03-31", "2024-06-15", "2025-02-01"],
                          4: ["2024-12-31"], 5: ["2024-01-01", "2024-01-02"], 6: ["2023-05-05"]}.items():
        balance = held[account, dt.date.min] = D(draw.randint(100, 900))
        for n, on in enumerate(days):
            for hour in (9, 8):  # the later movement of a day comes first in the table
                opening, closing = (balance, D(draw.randint(1, 99))) if hour == 8 else (D(5000), D(draw.randint(100, 900)))
                rows.append({"movement_id": account * 100 + 2 * n + hour % 2, "account_id": account, "movement_date": day(on), "recorded_at": ts(f"{on}T0{hour}:00:00"),
                             "movement_type": "D", "amount": opening - closing, "opening_balance": opening, "closing_balance": None if n else closing})
                held.update({(account, day(on)): closing} if hour == 9 else {})
            balance = held[account, day(on)]
    report = balance_reports.account_month_balances(catalog(spark, movements=rows + rows[:3]))
    found = {(r.account_id, r.month.month): (r.closing_balance, r.average_balance, r.lowest_balance) for r in report.collect()}
    assert len(found) == report.count() == 6 * 12
    for (account, month), values in found.items():
        first = dt.date(2024, month, 1)
        dates = [d for n in range(31) if (d := first + dt.timedelta(n)).month == month]
        own = [held[max(k for k in held if k[0] == account and k[1] <= d)] for d in dates]
        assert values == (own[-1], pytest.approx(float(sum(own)) / len(own)), min(own)), (account, month)
    # Months are never gathered in memory: nothing is aggregated once the days are in order.
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan.split("Window")[0] and plan.count("Window [") <= 2


def test_savings_pay_the_longest_overdue_loan_first(spark):
    loan = lambda n: {"loan_id": n, "loan_number": n, "member_id": 1 + n // 10, "product_id": 61, "status": "0"}
    due = lambda n, late, amount: {"loan_id": n, "position_date": day("2024-12-31"), "days_overdue": late, "amount_to_current": D(amount), "recorded_at": ts("2025-01-01T00:00:00")}
    account = lambda n, member, held, frozen=0: {"account_id": n, "account_number": str(n), "member_id": member, "product_id": 21, "status": "Activo", "opened_by": "u", "current_balance": held and D(held), "frozen_amount": D(frozen)}
    t = catalog(
        spark, products=PRODUCTS, loans=[loan(1), loan(2), loan(11), loan(21), loan(22)],
        loan_positions=[due(1, 5, 100), due(2, 40, 50), due(11, 9, 70), due(21, 3, 10), due(22, 3, 10)],
        deposit_accounts=[account(1, 1, 30), account(2, 1, 60, 20), account(3, 1, None), account(4, 3, 10), account(5, 3, 10), account(6, 9, 99)],
    )
    found = {(r.loan_id, r.account_id): r.amount for r in arrears_reports.arrears_deductions(t).collect()}
    assert found == {(2, 1): D(30), (2, 2): D(20), (1, 2): D(20), (1, None): D(80), (11, None): D(70), (21, 4): D(10), (22, 5): D(10)}


def test_survival_never_rises(spark):
    rows = jobs.arrears_survival(spark, f"{data_root()}/sf0.01").orderBy("product_id", "age_months").collect()
    assert rows and all(0 <= r.free_share <= 1 and 0 <= r.entered <= r.at_risk for r in rows)
    assert all(b.free_share <= a.free_share for a, b in zip(rows, rows[1:]) if a.product_id == b.product_id)
