"""Declared schemas of the cooperative's tables.

Exports are read with these schemas instead of inferring types, so a changed export
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DB = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()

BRANCHES = _schema(("branch_id", L), ("branch_code", S), ("branch_name", S), ("parent_id", L), ("city_code", S))

PRODUCTS = _schema(("product_id", L), ("product_name", S), ("product_type", S), ("classification", S))

MEMBERS = _schema(
    ("member_id", L), ("identification", S), ("id_type", S), ("full_name", S), ("legal_type", S),
    ("gender", S), ("birth_date", D), ("branch_id", L), ("entry_date", D), ("reentry_date", D),
    ("linkage", S), ("stratum", I), ("industry_code", L), ("updated_by", S),
)

DEPOSIT_ACCOUNTS = _schema(
    ("account_id", L), ("account_number", S), ("member_id", L), ("product_id", L), ("branch_id", L),
    ("status", S), ("lock_status", S), ("opened_by", S), ("start_date", D), ("renewal_date", D),
    ("maturity_date", D), ("cancel_date", D), ("current_balance", MONEY), ("withdrawal_balance", MONEY),
    ("frozen_amount", MONEY), ("periodic_instalment", MONEY), ("tax_exempt", S),
    ("third_party_ids", S), ("third_party_names", S),
)

MOVEMENTS = _schema(
    ("movement_id", L), ("account_id", L), ("branch_id", L), ("channel", S), ("document_type", S),
    ("voucher", S), ("document_number", S), ("movement_date", D), ("recorded_at", TS),
    ("description", S), ("movement_type", S), ("amount", MONEY), ("opening_balance", MONEY),
    ("closing_balance", MONEY), ("frozen_amount", MONEY),
)

LOANS = _schema(
    ("loan_id", L), ("loan_number", L), ("member_id", L), ("product_id", L), ("branch_id", L),
    ("adviser", S), ("status", S), ("loan_type", S), ("start_date", D), ("disbursement_date", D),
    ("principal", MONEY), ("amount_financed", MONEY), ("balance", MONEY), ("instalment", MONEY),
    ("periodicity", L), ("term_months", I), ("grace_months", I), ("monthly_rate", DB),
    ("payment_method", S), ("restructured", S), ("final_maturity_date", D),
)

LOAN_POSITIONS = _schema(
    ("loan_id", L), ("position_date", D), ("days_overdue", I), ("overdue_instalments", I),
    ("balance", MONEY), ("amount_to_current", MONEY), ("recorded_at", TS),
)

LEDGER_LINES = _schema(
    ("line_id", L), ("identification", S), ("account_code", L), ("document_number", S),
    ("posting_date", D), ("debit", MONEY), ("credit", MONEY), ("description", S),
)

CARDS = _schema(("card_number", S), ("identification", S), ("savings_account", S), ("issued_date", D), ("card_status", S))

CARD_FEES = _schema(("card_number", S), ("fee_month", D), ("amount", MONEY), ("status", S))

CONTACTS = _schema(
    ("contact_id", L), ("member_id", L), ("contact_class", S), ("is_main", S), ("address_type", S),
    ("contact_value", S), ("city_code", S),
)

CONTRIBUTION_POSTINGS = _schema(
    ("posting_id", L), ("identification", S), ("account_code", L), ("document_number", S),
    ("posting_date", D), ("debit", MONEY), ("credit", MONEY),
)

CARD_FEE_POSTINGS = _schema(
    ("posting_id", L), ("process_date", D), ("fee_month", D), ("card_number", S), ("account_number", S),
    ("amount", MONEY), ("result", S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "branches": BRANCHES,
    "products": PRODUCTS,
    "members": MEMBERS,
    "deposit_accounts": DEPOSIT_ACCOUNTS,
    "movements": MOVEMENTS,
    "loans": LOANS,
    "loan_positions": LOAN_POSITIONS,
    "ledger_lines": LEDGER_LINES,
    "cards": CARDS,
    "card_fees": CARD_FEES,
    "contacts": CONTACTS,
    "contribution_postings": CONTRIBUTION_POSTINGS,
    "card_fee_postings": CARD_FEE_POSTINGS,
    "movements_reexport": MOVEMENTS,
}
