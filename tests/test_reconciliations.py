"""Reconciliations, case list, new-member reports and the upload file on hand-built rows.

All members, IDs, vouchers and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from coopaudit import jobs
from coopaudit.plans import case_list, deposit_reviews, loan_reports, movement_reports, new_member_reports, reconciliations
from tests.conftest import data_root
from tests.rows import BRANCHES, PRODUCTS, D, catalog, day, ts

MEMBERS = [{"member_id": 1, "identification": " 0012.0", "full_name": "ANA PRUEBA", "id_type": "CEDULA DE CIUDADANIA",
            "legal_type": "01", "gender": "Femenino", "birth_date": day("1990-05-01"), "industry_code": 10, "updated_by": "u"}]
ACCOUNTS = [{"account_id": 101, "account_number": "0101", "member_id": 1, "product_id": 11, "branch_id": 201, "opened_by": "u"}]


def deposit(mid, amount, date, **more):
    return {"movement_id": mid, "account_id": 101, "branch_id": 200, "channel": "Caja", "movement_date": day(date),
            "recorded_at": ts(date + "T10:00:00"), "movement_type": "C", "amount": D(amount), **more}


def test_deposits_meet_their_postings_whatever_the_id_spelling(spark):
    t = catalog(spark, products=PRODUCTS, members=MEMBERS, deposit_accounts=ACCOUNTS,
                movements=[deposit(1, 100, "2024-03-05"), deposit(1, 100, "2024-03-05"), deposit(2, 50, "2024-04-01")],
                contribution_postings=[
                    {"posting_id": 7, "identification": "12", "account_code": 31050501, "posting_date": day("2024-03-06"), "credit": D(130)},
                    {"posting_id": 8, "identification": "012", "account_code": 31050501, "posting_date": day("2024-03-09"), "debit": D(30)},
                    {"posting_id": 9, "identification": "N/A", "account_code": 31050501, "posting_date": day("2024-03-09"), "credit": D(5)},
                ])
    rows = {(r.identification, str(r.month)): tuple(r)[2:] for r in reconciliations.ledger_contribution_reconciliation(t).collect()}
    assert rows == {
        ("12", "2024-03-01"): (1, D(100), 2, D(100), D(0)),
        ("12", "2024-04-01"): (1, D(50), 0, D(0), D(-50)),
        (None, "2024-03-01"): (0, D(0), 1, D(5), D(5)),
    }


def test_card_fee_findings(spark):
    month = day("2024-07-01")

    def fee(card, status="Procesado"):
        return {"card_number": card, "fee_month": month, "amount": D(3500), "status": status}

    def charge(pid, card, amount=3500, result=" aplicado "):
        return {"posting_id": pid, "card_number": card, "fee_month": month, "amount": D(amount), "result": result}

    t = catalog(spark, card_fees=[fee("A"), fee("A"), fee("B"), fee("C", None), fee("D", "No Procesado"), fee("E")],
                card_fee_postings=[charge(1, "A"), charge(1, "A"), charge(2, "B"), charge(3, "B"), charge(4, "C", result="Rechazado"),
                                   charge(5, "D"), charge(6, "E", 3000)])
    found = {r.card_number: r.finding for r in reconciliations.card_fee_reconciliation(t).collect()}
    assert found == {"A": "matched", "B": "doubled", "C": "missing", "D": "undue", "E": "amount"}


def test_split_deposits_and_interbranch_cash(spark):
    t = catalog(spark, products=PRODUCTS, deposit_accounts=ACCOUNTS,
                movements=[deposit(1, 40000, "2024-03-01"), deposit(2, 24000, "2024-03-07"), deposit(3, 1, "2024-03-07"),
                           deposit(4, 39999, "2024-03-08"), deposit(5, 90000, "2024-03-08", movement_type="D")])
    assert [tuple(r) for r in deposit_reviews.split_deposits(t).collect()] == [
        (1, dt.date(2024, 3, 7), dt.date(2024, 3, 1), 3, D(64001)),
    ]
    assert [tuple(r) for r in movement_reports.interbranch_settlement(t).collect()] == [
        (dt.date(2024, 3, 1), 200, 201, 5, D(14000), D(0), D(14000)),
    ]


def test_voucher_sample_draws_by_amount(spark):
    t = catalog(spark, movements=[deposit(1, 4, "2024-03-01"), deposit(2, 1, "2024-03-01"), deposit(3, 25, "2024-03-01"),
                                  deposit(4, 4, "2024-03-01")])
    drawn = movement_reports.voucher_audit_sample(t, interval=10, first_point=5).orderBy("movement_id").collect()
    assert [(r.movement_id, r.running_total, r.points) for r in drawn] == [(2, D(5), 1), (3, D(30), 2)]


def test_every_finding_reaches_one_member(spark):
    t = jobs.tables(spark, f"{data_root()}/odd")
    cases = case_list.findings_by_member(t).collect()
    assert len({r.member_id for r in cases}) == len(cases)
    assert all(r.reviews == sorted(set(r.reviews)) for r in cases)
    findings = (
        jobs.movement_exceptions, jobs.onboarding_exceptions, jobs.pending_or_unfunded_accounts, jobs.loan_leverage_breaches,
    )
    total = sum(review(spark, f"{data_root()}/odd").count() for review in findings)
    total += jobs.minimum_contribution_check(spark, f"{data_root()}/odd").where("below_minimum").count()
    total += jobs.plan_payment_status(spark, f"{data_root()}/odd").where("plan_status = 'Atrasado'").count()
    assert sum(r.finding_count for r in cases) == total


def test_new_member_reports_are_written_per_window(spark, tmp_path):
    t = jobs.tables(spark, f"{data_root()}/odd")
    windows = [(day("2024-10-01"), day("2024-10-31")), (day("2024-11-01"), day("2024-12-31")), (day("2050-01-01"), day("2050-01-31"))]
    counts = new_member_reports.new_member_review_reports(t, windows, str(tmp_path)).collect()
    assert len(counts) == 6
    for name, check in (("minimum_contribution_check", jobs.minimum_contribution_check), ("admission_ledger_check", jobs.admission_ledger_check)):
        whole = check(spark, f"{data_root()}/odd")
        assert sum(r.row_count for r in counts if r.report == name) == whole.count()
        empty = spark.read.parquet(str(tmp_path / name / "2050-01-01_2050-01-31"))
        assert empty.count() == 0 and empty.columns == whole.columns
    for window in windows:
        assert len({r.member_count for r in counts if r.window_start == window[0]}) == 1


def test_guarantee_upload_row(spark):
    loan = {"loan_id": 5, "loan_number": 900, "member_id": 1, "product_id": 61, "branch_id": 200, "disbursement_date": day("2024-11-03"),
            "principal": D(1000), "instalment": D(100), "periodicity": 30, "term_months": 12, "grace_months": 0, "monthly_rate": 1.0,
            "final_maturity_date": day("2025-11-03")}
    contacts = [{"contact_id": 1, "member_id": 1, "contact_class": "TM", "is_main": "Y", "contact_value": "300"},
                {"contact_id": 2, "member_id": 1, "contact_class": "DF", "is_main": "Y", "address_type": "RESIDENCIA",
                 "contact_value": "CALLE 1", "city_code": "63-001"}]
    t = catalog(spark, loans=[loan], members=MEMBERS, products=PRODUCTS, branches=BRANCHES, contacts=contacts)
    row = loan_reports.guarantee_upload(t).first().asDict()
    assert {k: v for k, v in row.items() if v is not None} == {
        "Tipo de identificación": "1",
        "Identificación del cliente (C.C / DNI / NIT / RUC)": " 0012.0",
        "Género del cliente": 2,
        "Edad": 3,
        "Nombre Persona Natural / Jurídica": "ANA PRUEBA",
        "Teléfono del cliente": "300",
        "Celular del cliente": "300",
        "Dirección del cliente": "CALLE 1",
        "Ciudad/Provincia/Municipio": "001",
        "CIUU": 10,
        "Departamento/Región": "63",
        "Número/Referencia del crédito": 900,
        "Sucursal de desembolso": "SUCURSAL UNO",
        "Mes de desembolso": 11,
        "Valor/ Importe del crédito": D(1000),
        "Fecha de desembolso": dt.date(2024, 11, 3),
        "Fecha vencimiento": dt.date(2025, 11, 3),
        "Tipo_crédito": "CREDITO CONSUMO LIBRE INVERSION",
        "Valor/ Importe cuota": D(100),
        "Plazo": 12,
        "Tasa interés efectiva anual": 12.6825,
        "Periodo Gracia": 0,
        "Amortización cuota": 30,
    }
