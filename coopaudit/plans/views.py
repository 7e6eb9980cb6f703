"""Analytical views over the base tables.

Each view is a lazy DataFrame: reports compose them and Catalyst prunes the columns and
pushes the filters of the composed plan down to the table scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import (
    age_in_years,
    as_date,
    contact_class,
    loan_type_label,
)
from coopaudit.operators import latest_version
from coopaudit.plans.common import accounts_of_products, collapse_copies, conform, contribution_accounts
from coopaudit.sources import Tables

CONTRIBUTION_BALANCES = "member_id bigint, identification string, entry_date date, balance decimal(18,2)"


def contribution_balance_detail(t: Tables) -> DataFrame:
    """Contribution balance per member with the member's own columns.

    Accounts are summed per member first (partial aggregation before the shuffle), and
    only the per-member totals are joined to the member table.
    """
    totals = contribution_accounts(t).groupBy("member_id").agg(F.sum("current_balance").alias("balance"))
    return t.members.join(totals, "member_id")


def contribution_balances(t: Tables) -> DataFrame:
    """Total contribution balance per member over contribution accounts of any status."""
    return conform(contribution_balance_detail(t), CONTRIBUTION_BALANCES)


CONTRIBUTION_BALANCES_BY_BRANCH = (
    "member_id bigint, identification string, full_name string, branch_name string, "
    "agency_name string, balance decimal(18,2), entry_date date"
)


def contribution_balances_by_branch(t: Tables, end: dt.date = config.REVIEW_END) -> DataFrame:
    """Contribution balances of members who joined strictly before ``end``, with their branch
    and the branch's parent agency; members without a branch or an agency are left out."""
    branch = t.branches.select("branch_id", "branch_name", "parent_id")
    agency = t.branches.select(F.col("branch_id").alias("parent_id"), F.col("branch_name").alias("agency_name"))
    rows = (
        contribution_balance_detail(t)
        .where(F.col("entry_date") < as_date(end))
        .join(branch, "branch_id")
        .join(agency, "parent_id")
    )
    return conform(rows, CONTRIBUTION_BALANCES_BY_BRANCH)


MEMBER_MOVEMENTS = (
    "movement_id bigint, movement_date date, account_id bigint, account_number string, product_name string, "
    "member_id bigint, identification string, channel string, document_type string, voucher string, "
    "movement_type string, amount decimal(18,2), movement_branch string, account_branch string, member_branch string"
)


def member_channel_filter() -> Column:
    """Member-facing channels, plus internal transfers of a known, non-excluded document type.
    Channel and document type are compared without case."""
    channel = F.lower(F.col("channel"))
    document = F.lower(F.col("document_type"))
    return channel.isin([c.lower() for c in config.MEMBER_CHANNELS]) | (
        (channel == config.INTERNAL_TRANSFER_CHANNEL.lower())
        & document.isNotNull()
        & ~document.isin([d.lower() for d in config.EXCLUDED_TRANSFER_DOCUMENTS])
    )


def member_movements(t: Tables, start: dt.date = config.REVIEW_START, end: dt.date = config.REVIEW_END) -> DataFrame:
    """Movements in ``[start, end]`` through member-facing channels, with account, product,
    member and the three branches involved (where posted, the account's, the member's)."""
    mv = collapse_copies(
        t,
        "movements",
        t.movements.where(F.col("movement_date").between(as_date(start), as_date(end)))
        .where(member_channel_filter())
        .select("movement_id", "movement_date", "account_id", "branch_id", "channel", "document_type",
                "voucher", "movement_type", "amount"),
        "movement_id",
    )
    accounts = t.deposit_accounts.select(
        "account_id", "account_number", "product_id", "member_id", F.col("branch_id").alias("account_branch_id")
    )
    members = t.members.select("member_id", "identification", F.col("branch_id").alias("member_branch_id"))
    names = t.branches.select("branch_id", "branch_name")
    rows = (
        mv.join(accounts, "account_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .join(members, "member_id", "left")
        .join(names.withColumnsRenamed({"branch_id": "b1", "branch_name": "movement_branch"}),
              F.col("branch_id") == F.col("b1"), "left")
        .join(names.withColumnsRenamed({"branch_id": "b2", "branch_name": "account_branch"}),
              F.col("account_branch_id") == F.col("b2"), "left")
        .join(names.withColumnsRenamed({"branch_id": "b3", "branch_name": "member_branch"}),
              F.col("member_branch_id") == F.col("b3"), "left")
    )
    return conform(rows, MEMBER_MOVEMENTS)


LOAN_REPORT = (
    "loan_id bigint, loan_number bigint, member_id bigint, identification string, full_name string, "
    "branch_name string, product_name string, status string, loan_type_label string, disbursement_date date, "
    "principal decimal(18,2), amount_financed decimal(18,2), balance decimal(18,2), instalment decimal(18,2), "
    "term_months int, monthly_rate double, payment_method string, restructured string, adviser string"
)


def loan_report(t: Tables, start: dt.date = config.REVIEW_START, end: dt.date = config.REVIEW_END) -> DataFrame:
    """Active or closed loans disbursed in ``[start, end]`` with member, branch, product and
    the decoded loan type."""
    loans = t.loans.where(
        F.col("status").isin(config.LOAN_ACTIVE, config.LOAN_CLOSED)
        & F.col("disbursement_date").between(as_date(start), as_date(end))
    )
    rows = (
        loans.join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .join(t.branches.select("branch_id", "branch_name"), "branch_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .withColumn("loan_type_label", loan_type_label(F.col("loan_type")))
    )
    return conform(rows, LOAN_REPORT)


CONTRIBUTION_BACKED_LOANS = (
    "member_id bigint, identification string, full_name string, financed_total decimal(18,2), loan_count bigint, "
    "branch_id bigint, principal decimal(18,2), disbursement_date date, loan_balance decimal(18,2)"
)


def contribution_backed_loans(t: Tables, start: dt.date = config.YEAR_START, end: dt.date = config.YEAR_END) -> DataFrame:
    """Amount financed per borrower over active loans started in ``[start, end]`` whose
    product name mentions contributions, with the details of the borrower's loan with the
    lowest loan_id. Loans of an unknown member, branch or product are left out."""
    loans = (
        t.loans.where((F.col("status") == config.LOAN_ACTIVE) & F.col("start_date").between(as_date(start), as_date(end)))
        .join(t.products.where(F.col("product_name").ilike("%APORTES%")).select("product_id"), "product_id", "left_semi")
        .join(t.branches.select("branch_id"), "branch_id", "left_semi")
    )
    per_member = loans.groupBy("member_id").agg(
        F.sum("amount_financed").alias("financed_total"),
        F.count(F.lit(1)).alias("loan_count"),
        F.min_by(
            F.struct("branch_id", "principal", "disbursement_date", F.col("balance").alias("loan_balance")),
            F.col("loan_id"),
        ).alias("first_loan"),
    )
    rows = per_member.join(t.members.select("member_id", "identification", "full_name"), "member_id").select(
        "*", "first_loan.*"
    )
    return conform(rows, CONTRIBUTION_BACKED_LOANS)


ACTIVE_PLANS = (
    "account_id bigint, identification string, full_name string, start_date date, "
    "periodic_instalment decimal(18,2), current_balance decimal(18,2)"
)


def active_plans(t: Tables, cutoff: dt.date = config.REVIEW_END) -> DataFrame:
    """Active monthly contribution-plan accounts started strictly before ``cutoff``."""
    plans = accounts_of_products(t, F.col("product_name") == config.MONTHLY_PLAN).where(
        (F.lower(F.col("status")) == config.ACTIVE.lower()) & (F.col("start_date") < as_date(cutoff))
    )
    rows = plans.join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
    return conform(rows, ACTIVE_PLANS)


MEMBER_CONTACT_DIRECTORY = (
    "member_id bigint, identification string, mobile string, email string, address string, address_city_code string"
)


def main_contacts(t: Tables) -> DataFrame:
    """Per member, the main contact of each class (lowest contact_id among main ones)."""
    cls = contact_class(F.col("contact_class"))
    main = t.contacts.where(F.col("is_main") == "Y")

    def pick(code: str, *cols: str):
        return F.min_by(F.struct(*cols), F.when(cls == code, F.col("contact_id")))

    return main.groupBy("member_id").agg(
        pick("TM", "contact_value").alias("tm"),
        pick("CE", "contact_value").alias("ce"),
        pick("DF", "contact_value", "city_code").alias("df"),
    ).select(
        "member_id",
        F.col("tm.contact_value").alias("mobile"),
        F.col("ce.contact_value").alias("email"),
        F.col("df.contact_value").alias("address"),
        F.col("df.city_code").alias("address_city_code"),
    )


def member_contact_directory(t: Tables) -> DataFrame:
    """One line per member with the main mobile, e-mail and street address."""
    rows = t.members.select("member_id", "identification").join(main_contacts(t), "member_id", "left")
    return conform(rows, MEMBER_CONTACT_DIRECTORY)


MEMBER_PROFILES = (
    "member_id bigint, id_type string, identification string, gender string, birth_date date, age int, "
    "home_phone string, home_city_code string, business_city_code string, industry_code bigint"
)


def member_profiles(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """One coded profile per member: ID type, gender, age, home phone, home and business
    city, industry. Among several matching contacts the main one, then the lowest id, wins."""
    cls = contact_class(F.col("contact_class"))
    kind = F.upper(F.trim(F.col("address_type")))
    rank = F.struct(F.when(F.col("is_main") == "Y", 0).otherwise(1), F.col("contact_id"))

    def pick(col: str, cond):
        return F.min_by(F.col(col), F.when(cond, rank))

    contacts = t.contacts.groupBy("member_id").agg(
        pick("contact_value", (cls == "TF") & (kind == "RESIDENCIA")).alias("home_phone"),
        pick("city_code", (cls == "DF") & (kind == "RESIDENCIA")).alias("home_city_code"),
        pick("city_code", (cls == "DF") & (kind == "COMERCIAL")).alias("business_city_code"),
    )
    gender = (
        F.when(F.col("legal_type") == "01", F.col("gender"))
        .when(F.col("legal_type") == "02", F.lit(""))
    )
    rows = (
        t.members.join(contacts, "member_id", "left")
        .withColumn("gender", gender)
        .withColumn("age", age_in_years(F.col("birth_date"), as_date(as_of)))
    )
    return conform(rows, MEMBER_PROFILES)


def current_positions(t: Tables, position_date: dt.date | None = None) -> DataFrame:
    """Loan positions in their current version: the latest ``recorded_at`` per loan and month end.

    With ``position_date`` only that month end is read (the filter is on a grouping key,
    so it runs before the aggregation and reaches the scan).
    """
    # The keys are never NULL; saying so up front keeps both sides of a self-join of the
    # positions identical, so Spark reads and aggregates them once and reuses the shuffle.
    pos = t.loan_positions.where(F.col("loan_id").isNotNull() & F.col("position_date").isNotNull())
    if position_date is not None:
        pos = pos.where(F.col("position_date") == as_date(position_date))
    return latest_version(pos, ["loan_id", "position_date"], "recorded_at")


LOAN_ARREARS = (
    "branch_code string, member_id bigint, identification string, full_name string, mobile string, "
    "loan_number bigint, days_overdue int, amount_to_current decimal(18,2), savings_account_number string"
)


def loan_arrears_rows(t: Tables, as_of: dt.date) -> DataFrame:
    """Active loans with a position at ``as_of``, repeated per savings account of the borrower."""
    positions = current_positions(t, as_of).select("loan_id", "days_overdue", "amount_to_current")
    loans = t.loans.where(F.col("status") == config.LOAN_ACTIVE).select("loan_id", "loan_number", "member_id", "branch_id")
    savings = accounts_of_products(t, F.col("classification") == config.SAVINGS_CLASS).select(
        "member_id",
        F.col("account_id").alias("savings_account_id"),
        F.col("account_number").alias("savings_account_number"),
        F.col("current_balance").alias("savings_balance"),
        F.col("tax_exempt").alias("savings_tax_exempt"),
    )
    return (
        loans.join(positions, "loan_id")
        .join(savings, "member_id")
        .join(t.branches.select("branch_id", "branch_code"), "branch_id", "left")
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .join(main_contacts(t).select("member_id", "mobile"), "member_id", "left")
    )


def loan_arrears(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Active loans with their arrears position at ``as_of``, branch, main mobile and each
    savings account of the borrower, ordered by identification."""
    return conform(loan_arrears_rows(t, as_of), LOAN_ARREARS).orderBy(
        F.col("identification").asc_nulls_first(), "loan_number", "savings_account_number"
    )


BORROWER_SAVINGS = (
    "member_id bigint, identification string, branch_code string, savings_account_number string, "
    "current_balance decimal(18,2), tax_exempt string"
)


def borrower_savings(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Distinct savings accounts of the borrowers in the arrears report, per loan branch."""
    rows = (
        loan_arrears_rows(t, as_of)
        .select("member_id", "identification", "branch_code", "savings_account_id", "savings_account_number",
                F.col("savings_balance").alias("current_balance"), F.col("savings_tax_exempt").alias("tax_exempt"))
        .distinct()
    )
    return conform(rows, BORROWER_SAVINGS).orderBy(
        F.col("identification").asc_nulls_first(), "savings_account_number", F.col("branch_code").asc_nulls_first()
    )
