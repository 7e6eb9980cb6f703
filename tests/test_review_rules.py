"""Review rules on hand-built rows: thresholds, NULL handling, message presence and laws.

All members, IDs and amounts below are made up for the tests.
"""

from __future__ import annotations

from coopaudit.plans import deposit_reviews, member_reports, onboarding_reviews
from tests.rows import BRANCHES, PRODUCTS, D, catalog, day, ts

MEMBERS = [
    {"member_id": 1, "identification": "0012.0", "full_name": "ANA PRUEBA", "id_type": "CEDULA DE CIUDADANIA",
     "legal_type": "01", "gender": "Femenino", "branch_id": 200, "entry_date": day("2024-11-02"),
     "linkage": "Socio , Cliente", "updated_by": "u"},
    {"member_id": 2, "identification": "34", "full_name": "LUIS PRUEBA", "id_type": "CEDULA DE CIUDADANIA",
     "legal_type": "01", "gender": "Masculino", "branch_id": 200, "entry_date": day("2024-10-15"),
     "linkage": "Cliente , Socio", "updated_by": "u"},
    {"member_id": 3, "identification": "N/A", "full_name": "SIN ID", "id_type": "NIT", "legal_type": "02",
     "branch_id": 201, "entry_date": day("2020-01-01"), "linkage": "Socio", "updated_by": "u"},
]


def movement(mid, account, amount, channel="Caja", date="2024-11-05", closing=None, opening=None, mtype="C"):
    return {"movement_id": mid, "account_id": account, "branch_id": 200, "channel": channel, "voucher": "V",
            "document_number": "1", "movement_date": day(date), "recorded_at": ts(date + "T10:00:00"),
            "movement_type": mtype, "amount": D(amount), "opening_balance": D(opening or 0),
            "closing_balance": None if closing is None else D(closing), "frozen_amount": D(0)}


ACCOUNTS = [
    {"account_id": 101, "account_number": "0000000101", "member_id": 1, "product_id": 11, "status": "Activo",
     "opened_by": "u", "current_balance": D(60000), "frozen_amount": D(0), "start_date": day("2024-11-02")},
    {"account_id": 102, "account_number": "0000000102", "member_id": 2, "product_id": 11, "status": "Activo",
     "opened_by": "u", "current_balance": D(10000), "frozen_amount": D(0), "start_date": day("2024-10-15")},
    {"account_id": 103, "account_number": "0000000103", "member_id": 3, "product_id": 12, "status": "Cancelado",
     "opened_by": "u", "current_balance": None, "frozen_amount": D(0)},
]


def test_unexplained_deposit_threshold_channel_and_loan_window(spark):
    t = catalog(
        spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS,
        movements=[
            movement(1, 101, "64000.00"),                    # at the threshold: not reported
            movement(2, 101, "64000.01"),                    # just above: reported
            movement(2, 101, "64000.01"),                    # repeated copy: reported once
            movement(3, 101, 90000, channel=None),           # NULL channel: not reported
            movement(4, 101, 90000, channel="Capitalización Aportes"),
            movement(5, 101, 90000, date="2024-09-30"),      # outside the window
            movement(6, 102, 90000),                         # member 2 has a loan in the window
            movement(7, 999, 90000),                         # unknown account: not reported
        ],
        loans=[{"loan_id": 1, "loan_number": 1, "member_id": 2, "product_id": 61, "status": "7",
                "disbursement_date": day("2024-12-31"), "start_date": day("2024-12-31")},
               {"loan_id": 2, "loan_number": 2, "member_id": 1, "product_id": 61, "status": "0",
                "disbursement_date": day("2024-09-30"), "start_date": day("2024-09-30")}],
    )
    rows = deposit_reviews.unexplained_deposits(t).collect()
    assert [r.movement_id for r in rows] == [2]
    assert rows[0].identification == "0012.0" and rows[0].message


def test_deposits_by_dates_band_and_null_channel(spark):
    t = catalog(
        spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS,
        movements=[
            movement(1, 101, 90000, closing=400000),          # band end: not reported
            movement(2, 101, 90000, closing="399999.99"),     # below the band
            movement(3, 101, 90000, closing=None),            # NULL closing: not reported
            movement(4, 103, 90000, channel=None, closing=420001),  # NULL channel kept
            movement(5, 101, 80000, closing=1),               # at the amount threshold
        ],
        loans=[],
    )
    got = sorted(r.movement_id for r in deposit_reviews.unexplained_deposits_by_dates(t).collect())
    assert got == [2, 4]


def test_deposit_excused_by_loan_on_any_movement_date(spark):
    t = catalog(
        spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS,
        movements=[movement(1, 101, 90000, closing=1, date="2024-03-01"), movement(2, 102, 5, date="2024-06-01")],
        loans=[{"loan_id": 1, "loan_number": 1, "member_id": 1, "product_id": 61, "status": "5",
                "disbursement_date": day("2024-06-01"), "start_date": day("2024-06-01")}],
    )
    assert deposit_reviews.unexplained_deposits_by_dates(t).count() == 0


def test_early_cancellation_rules_and_grace_law(spark):
    term = {"account_id": 201, "account_number": "0000000201", "member_id": 1, "product_id": 41, "status": "Activo",
            "opened_by": "u", "frozen_amount": D(0), "start_date": day("2024-01-10"), "maturity_date": day("2024-12-10")}
    moves = [
        movement(1, 201, 100, date="2024-01-10", opening=0, closing=0, mtype="D"),   # opening day: normal
        movement(2, 201, 100, date="2024-12-10", opening=500, closing=400, mtype="D"),  # at maturity: normal
        movement(3, 201, 100, date="2024-12-08", opening=500, closing=400, mtype="D"),  # 2 days early
        movement(4, 201, 100, date="2024-06-01", opening=500, closing=600),          # growing balance: normal
        movement(5, 201, 100, date="2024-06-02", opening=500, closing=None, mtype="D"),  # NULL closing: reported
        movement(6, 201, 500, date="2024-06-03", opening=500, closing=0, mtype="D"),    # emptied early
    ]
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=[term], movements=moves)
    strict = {r.movement_id for r in deposit_reviews.early_cancellations(t).collect()}
    assert strict == {3, 5, 6}
    lenient = {r.movement_id for r in deposit_reviews.early_cancellations(t, grace_days=3).collect()}
    assert lenient <= strict and lenient == {5, 6}


def test_onboarding_finding_priority_and_vat_band(spark):
    ledger = [
        # Member 1: fee ok, VAT inside the band -> only the balance matters (60000 passes).
        {"line_id": 1, "identification": " 12 ", "account_code": 42300501, "document_number": "D1",
         "posting_date": day("2024-11-02"), "debit": D(0), "credit": D(7315), "description": "x"},
        {"line_id": 2, "identification": "12.0", "account_code": 2440100101, "document_number": "D1",
         "posting_date": day("2024-11-02"), "debit": D(0), "credit": D("1369.85"), "description": "x"},
        # Member 2: fee ok, balance low, VAT low -> 'balance' comes first.
        {"line_id": 3, "identification": "034", "account_code": 42300501, "document_number": "D2",
         "posting_date": day("2024-10-15"), "debit": D(0), "credit": D(7400), "description": "x"},
        {"line_id": 4, "identification": "34", "account_code": 2440100101, "document_number": "D2",
         "posting_date": day("2024-10-15"), "debit": D(0), "credit": D(100), "description": "x"},
    ]
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS, ledger_lines=ledger)
    rows = {r.member_id: r for r in onboarding_reviews.onboarding_exceptions(t).collect()}
    assert set(rows) == {2}
    assert rows[2].finding == "balance" and rows[2].message

    # Without any ledger line the fee is unknown and fails first.
    bare = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS, ledger_lines=[])
    findings = {r.member_id: r.finding for r in onboarding_reviews.onboarding_exceptions(bare).collect()}
    assert findings == {1: "fee", 2: "fee"}


def test_onboarding_high_vat_is_reported_without_message(spark):
    ledger = [
        {"line_id": 1, "identification": "12", "account_code": 42300501, "document_number": "D1",
         "posting_date": day("2024-11-02"), "debit": D(0), "credit": D(7315), "description": "x"},
        {"line_id": 2, "identification": "12", "account_code": 2440100101, "document_number": "D1",
         "posting_date": day("2024-11-02"), "debit": D(0), "credit": D("1409.85"), "description": "x"},
    ]
    t = catalog(spark, products=PRODUCTS, members=MEMBERS[:1], deposit_accounts=ACCOUNTS[:1], ledger_lines=ledger)
    rows = onboarding_reviews.onboarding_exceptions(t).collect()
    assert len(rows) == 1 and rows[0].finding is None and rows[0].message is None


def test_third_party_positions_skip_empty_items(spark):
    deposit = {"account_id": 301, "account_number": "0000000301", "member_id": 2, "product_id": 46,
               "status": "Activo", "opened_by": "u", "frozen_amount": D(0), "start_date": day("2024-11-01"),
               "third_party_ids": " 012 , ,N/A,34.0 ,"}
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS + [deposit])
    got = sorted((r.position, r.third_party_id, r.is_member) for r in onboarding_reviews.third_party_membership(t).collect())
    assert got == [(1, "012", True), (3, "N/A", False), (4, "34.0", True)]
    cols = onboarding_reviews.third_party_columns(t).collect()
    assert [(r.third_party_1, r.third_party_2, r.third_party_3, r.item_count) for r in cols] == [("012", "N/A", "34.0", 3)]


def test_member_activity_law_and_null_counts(spark):
    accounts = [dict(ACCOUNTS[0], current_balance=D(100)), dict(ACCOUNTS[1], current_balance=D(52669))]
    moves = [movement(i, 101, 10, date="2024-11-0%d" % (i % 9 + 1)) for i in range(1, 4)]
    moves.append(movement(9, 101, 10, channel="Traslados Internos"))  # NULL document type: not counted
    members = [dict(m, entry_date=day("2024-01-01")) for m in MEMBERS]
    t = catalog(spark, products=PRODUCTS, members=members, deposit_accounts=accounts, movements=moves,
                branches=BRANCHES, loans=[])
    rows = {(r.member_id, r.min_movements): r for r in member_reports.member_activity(t).collect()}
    assert rows[(1, 1)].movement_count == 3 and rows[(1, 1)].member_status == "Activo"
    assert rows[(1, 4)].member_status == "Inactivo"
    assert rows[(2, 4)].movement_count is None and rows[(2, 4)].loan_count is None
    assert rows[(2, 4)].balance_flag == 1 and rows[(2, 4)].member_status == "Activo"
    for (member, level), row in rows.items():
        if level == 4 and row.member_status == "Activo":
            assert rows[(member, 1)].member_status == "Activo"


def test_pending_or_unfunded(spark):
    def acc(aid, status, cur, wd):
        return {"account_id": aid, "account_number": str(aid), "member_id": 1, "product_id": 21, "status": status,
                "opened_by": "u", "frozen_amount": D(0), "start_date": day("2024-11-01"),
                "current_balance": None if cur is None else D(cur), "withdrawal_balance": None if wd is None else D(wd)}

    accounts = [acc(1, "Pendiente", 5, 5), acc(2, "Activo", 0, 0), acc(3, "Activo", 0, None), acc(4, "activo", 0, 0),
                acc(5, None, 0, 0)]
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=accounts)
    got = sorted((r.account_id, r.finding) for r in onboarding_reviews.pending_or_unfunded_accounts(t).collect())
    assert got == [(1, "pending"), (2, "unfunded")]
    assert all(r.message for r in onboarding_reviews.pending_or_unfunded_accounts(t).collect())


def test_admission_ledger_findings_are_independent(spark):
    ledger = [
        {"line_id": 1, "identification": "12", "account_code": 42300501, "document_number": "D", "posting_date": day("2024-11-02"),
         "debit": D(0), "credit": None, "description": "x"},
        {"line_id": 2, "identification": "12", "account_code": 2440100101, "document_number": "D", "posting_date": day("2024-11-02"),
         "debit": D(0), "credit": D(1437), "description": "x"},
        {"line_id": 3, "identification": "12", "account_code": 42300501, "document_number": "E", "posting_date": day("2024-11-02"),
         "debit": D(0), "credit": D(7571), "description": "x"},
    ]
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS, ledger_lines=ledger)
    rows = {(r.member_id, r.line_id): (r.fee_finding, r.vat_finding) for r in onboarding_reviews.admission_ledger_check(t).collect()}
    assert rows == {(1, 1): (True, False), (1, 2): (False, True), (1, 3): (False, False), (2, None): (False, False)}
    below = {r.member_id: r.below_minimum for r in onboarding_reviews.minimum_contribution_check(t).collect()}
    assert below == {1: False, 2: True}


def test_ledger_totals_add_up_all_spellings_of_an_id(spark):
    from coopaudit.plans.ledger_reports import ledger_totals_by_member
    from coopaudit.sources import Tables
    from tests.rows import D, day, frame

    line = lambda i, raw, credit: {"line_id": i, "identification": raw, "account_code": 1, "document_number": "D", "posting_date": day("2024-05-01"),
                                   "debit": D(1), "credit": credit, "description": "x"}
    rows = [line(1, "12", D(5)), line(2, "12.0", D(6)), line(3, " 012", None), line(3, " 012", None), line(4, "N/A", None), line(5, "12\n", None)]
    totals = ledger_totals_by_member(Tables.of(spark, ledger_lines=frame(spark, "ledger_lines", rows))).collect()
    assert sorted(map(tuple, totals), key=str) == [("12", 1, 3, D(3), D(11)), (None, 1, 2, D(2), None)]
