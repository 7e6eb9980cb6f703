"""Reviews of new members and newly opened accounts.

New members pay an admission fee (with VAT on it) and a joining contribution; accounts
opened in the period must be funded and approved; term deposits list third-party
co-holders who should themselves be members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date, month_start, non_empty_items, normalize_id, render_message, split_items
from coopaudit.operators import first_failed, holds
from coopaudit.plans.common import accounts_of_products, conform, ledger_once, ordinary_holders
from coopaudit.plans.views import contribution_balance_detail
from coopaudit.sources import Tables

ONBOARDING_EXCEPTIONS = (
    "member_id bigint, identification string, full_name string, entry_date date, linkage string, "
    "fee_line_id bigint, fee_credit decimal(18,2), document_number string, vat_line_id bigint, "
    "vat_credit decimal(18,2), account_id bigint, current_balance decimal(18,2), finding string, message string"
)

ONBOARDING_MESSAGES = {
    "fee": "Member %s (%s), joined on %s: the admission fee %s is below the required amount.",
    "balance": "Member %s (%s), joined on %s: pay in the joining contribution.",
    "vat": "Member %s (%s), joined on %s: VAT %s is below 19%% of the admission fee %s.",
}


def vat_band(fee: Column, vat: Column) -> Column:
    """VAT within the tolerance band around 19% of the fee: ``[0.19·fee − 20, 0.19·fee + 20)``."""
    expected = fee * F.lit(config.VAT_RATE).cast("decimal(3,2)")
    tol = F.lit(config.VAT_TOLERANCE)
    return (vat >= expected - tol) & (vat < expected + tol)


def onboarding_exceptions(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    as_of: dt.date = config.REVIEW_END,
    min_balance: int = 49687,
    min_fee: int = 7315,
) -> DataFrame:
    """New members (member and client) whose admission fee, its VAT or their joining
    contribution fails, with the first failed rule (fee, then balance, then VAT)."""
    people = t.members.where(
        F.col("entry_date").between(as_date(start), as_date(as_of))
        & F.col("linkage").contains("Socio")
        & F.col("linkage").contains("Cliente")
    ).select("member_id", "identification", "full_name", "entry_date", "linkage",
             normalize_id("identification").alias("person_id"))
    ledger = ledger_once(t, "account_code", "document_number", "credit")
    fees = ledger.where(F.col("account_code") == config.ADMISSION_FEE_ACCOUNT).select(
        F.col("norm_id").alias("fee_id"), F.col("line_id").alias("fee_line_id"),
        F.col("credit").alias("fee_credit"), "document_number",
    )
    vats = ledger.where(F.col("account_code") == config.ADMISSION_VAT_ACCOUNT).select(
        F.col("norm_id").alias("vat_id"), F.col("line_id").alias("vat_line_id"),
        F.col("credit").alias("vat_credit"), F.col("document_number").alias("vat_document"),
    )
    accounts = accounts_of_products(t, F.col("product_name") == config.ORDINARY_CONTRIBUTIONS).where(
        F.col("status") == config.ACTIVE
    ).select("member_id", "account_id", "current_balance")
    rows = (
        people.join(fees, F.col("person_id") == F.col("fee_id"), "left")
        .join(vats, (F.col("vat_id") == F.col("person_id")) & (F.col("vat_document") == F.col("document_number")), "left")
        .join(accounts, "member_id", "left")
    )
    fee, bal, vat = F.col("fee_credit"), F.col("current_balance"), F.col("vat_credit")
    fee_ok = fee >= F.lit(min_fee)
    balance_ok = bal >= F.lit(min_balance)
    passes = holds(balance_ok & fee_ok & vat_band(fee, vat))
    low_vat = vat < fee * F.lit(config.VAT_RATE).cast("decimal(3,2)") - F.lit(config.VAT_TOLERANCE)
    finding = first_failed([(fee_ok, "fee"), (balance_ok, "balance")])
    finding = F.coalesce(finding, F.when(holds(low_vat), F.lit("vat")))
    who = [F.col("full_name"), F.col("identification"), F.col("entry_date")]
    message = (
        F.when(F.col("finding") == "fee", render_message(ONBOARDING_MESSAGES["fee"], *who, fee))
        .when(F.col("finding") == "balance", render_message(ONBOARDING_MESSAGES["balance"], *who))
        .when(F.col("finding") == "vat", render_message(ONBOARDING_MESSAGES["vat"], *who, vat, fee))
    )
    rows = rows.where(~passes).withColumn("finding", finding).withColumn("message", message)
    return conform(rows, ONBOARDING_EXCEPTIONS)


PENDING_OR_UNFUNDED = (
    "account_id bigint, account_number string, member_id bigint, identification string, full_name string, "
    "product_name string, status string, start_date date, current_balance decimal(18,2), "
    "withdrawal_balance decimal(18,2), finding string, message string"
)

RESOLVE_PENDING = "Account %s of %s (%s), opened on %s, is still pending: resolve it."
FUND_EMPTY = "Account %s of %s (%s), opened on %s, is active with no balance: fund it."


def pending_or_unfunded_accounts(
    t: Tables, start: dt.date = config.REVIEW_START, as_of: dt.date = config.REVIEW_END
) -> DataFrame:
    """Accounts opened in ``[start, as_of]`` that are still pending, or active with neither
    a current nor a withdrawable balance."""
    finding = (
        F.when(F.col("status") == config.PENDING, F.lit("pending"))
        .when(
            holds((F.col("status") == config.ACTIVE) & (F.col("current_balance") == 0) & (F.col("withdrawal_balance") == 0)),
            F.lit("unfunded"),
        )
    )
    who = [F.col("account_number"), F.col("full_name"), F.col("identification"), F.col("start_date")]
    rows = (
        t.deposit_accounts.where(F.col("start_date").between(as_date(start), as_date(as_of)))
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .withColumn(
            "message",
            F.when(F.col("finding") == "pending", render_message(RESOLVE_PENDING, *who)).otherwise(
                render_message(FUND_EMPTY, *who)
            ),
        )
    )
    return conform(rows, PENDING_OR_UNFUNDED)


THIRD_PARTY_MEMBERSHIP = "account_id bigint, identification string, position int, third_party_id string, is_member boolean"


def third_party_membership(
    t: Tables, start: dt.date = config.REVIEW_START, as_of: dt.date = config.REVIEW_END
) -> DataFrame:
    """Each third party listed on a term deposit opened in ``[start, as_of]``, tested for
    membership through an active ordinary-contribution account."""
    lo, hi = config.THIRD_PARTY_DEPOSIT_PRODUCTS
    deposits = t.deposit_accounts.where(
        F.col("product_id").between(lo, hi)
        & F.col("start_date").between(as_date(start), as_date(as_of))
        & F.col("third_party_ids").isNotNull()
    )
    items = (
        deposits.select("account_id", "member_id", F.posexplode(split_items(F.col("third_party_ids"))).alias("pos", "third_party_id"))
        .where(F.col("third_party_id") != "")
        .withColumn("position", F.col("pos") + 1)
        .withColumn("item_id", normalize_id("third_party_id"))
    )
    holders = ordinary_holders(t)
    rows = (
        items.join(holders, F.col("item_id") == F.col("holder_id"), "left")
        .withColumn("is_member", F.col("holder_id").isNotNull())
        .join(t.members.select("member_id", "identification"), "member_id", "left")
    )
    return conform(rows, THIRD_PARTY_MEMBERSHIP)


THIRD_PARTY_COLUMNS = (
    "account_id bigint, third_party_1 string, third_party_2 string, third_party_3 string, item_count int"
)


def third_party_columns(t: Tables, width: int = 3) -> DataFrame:
    """Each account's third-party list spread over ``width`` columns, with the item count."""
    items = non_empty_items(F.col("third_party_ids"))
    rows = t.deposit_accounts.where(F.col("third_party_ids").isNotNull()).select(
        "account_id",
        *[F.get(items, i).alias(f"third_party_{i + 1}") for i in range(width)],
        F.size(items).alias("item_count"),
    )
    return conform(rows, THIRD_PARTY_COLUMNS)


MINIMUM_CONTRIBUTION_CHECK = (
    "member_id bigint, identification string, balance decimal(18,2), entry_date date, "
    "below_minimum boolean, message string"
)

PAY_MINIMUM = "Contributions of %s are below the minimum: pay in the difference."
NO_FINDING = "No finding."


def minimum_contribution_check(
    t: Tables, start: dt.date = config.REVIEW_START, end: dt.date = config.REVIEW_END, minimum: int = 54512
) -> DataFrame:
    """Members who joined in ``[start, end]``, flagged when their contribution balance is
    below ``minimum``."""
    below = holds(F.col("balance") < F.lit(minimum))
    rows = (
        contribution_balance_detail(t)
        .where(F.col("entry_date").between(as_date(start), as_date(end)))
        .withColumn("below_minimum", below)
        .withColumn("message", F.when(below, render_message(PAY_MINIMUM, F.col("balance"))).otherwise(F.lit(NO_FINDING)))
    )
    return conform(rows, MINIMUM_CONTRIBUTION_CHECK)


ADMISSION_LEDGER_CHECK = (
    "member_id bigint, identification string, balance decimal(18,2), entry_date date, below_minimum boolean, "
    "line_id bigint, account_code bigint, debit decimal(18,2), credit decimal(18,2), "
    "fee_finding boolean, vat_finding boolean"
)


def admission_ledger_check(t: Tables, fee: int = 7571, min_vat: int = 1438, **window) -> DataFrame:
    """New members joined to each of their ledger lines; an admission fee line whose credit
    is not ``fee`` and a VAT line below ``min_vat`` are flagged independently."""
    members = minimum_contribution_check(t, **window).withColumn("person_id", normalize_id("identification"))
    lines = ledger_once(t, "account_code", "debit", "credit").drop("identification")
    rows = members.join(lines, F.col("person_id") == F.col("norm_id"), "left")
    fee_finding = holds((F.col("account_code") == config.ADMISSION_FEE_ACCOUNT) & ~F.col("credit").eqNullSafe(F.lit(fee)))
    vat_finding = holds((F.col("account_code") == config.ADMISSION_VAT_ACCOUNT) & (F.col("credit") < F.lit(min_vat)))
    rows = rows.withColumn("fee_finding", fee_finding).withColumn("vat_finding", vat_finding)
    return conform(rows, ADMISSION_LEDGER_CHECK)


ADMISSION_VAT_BY_DOCUMENT = (
    "line_id bigint, identification string, document_number string, fee_credit decimal(18,2), "
    "vat_lines bigint, vat_total decimal(18,2), vat_ok boolean"
)


def admission_vat_by_document(t: Tables) -> DataFrame:
    """Every admission-fee line with the VAT posted under the same ID and document, tested
    against 19% of the fee."""
    ledger = ledger_once(t, "account_code", "document_number", "credit").drop("identification")
    vat = (
        ledger.where((F.col("account_code") == config.ADMISSION_VAT_ACCOUNT) & F.col("norm_id").isNotNull())
        .groupBy(F.col("norm_id").alias("vat_id"), F.col("document_number").alias("vat_document"))
        .agg(F.count(F.lit(1)).alias("vat_lines"), F.sum("credit").alias("vat_total"))
    )
    rows = (
        ledger.where(F.col("account_code") == config.ADMISSION_FEE_ACCOUNT)
        .select("line_id", F.col("norm_id").alias("identification"), "document_number", F.col("credit").alias("fee_credit"))
        .join(vat, (F.col("identification") == F.col("vat_id")) & (F.col("document_number") == F.col("vat_document")), "left")
        .withColumn("vat_lines", F.coalesce(F.col("vat_lines"), F.lit(0)))
        .withColumn("vat_ok", holds(vat_band(F.col("fee_credit"), F.col("vat_total"))))
    )
    return conform(rows, ADMISSION_VAT_BY_DOCUMENT)


NEW_MEMBER_COHORTS = "month date, branch_id bigint, joined bigint, funded bigint, fee_paid bigint"


def new_member_cohorts(t: Tables, year: int = 2024, minimum: int = 54512) -> DataFrame:
    """Per joining month and branch: members who joined, those who funded their
    contributions to ``minimum``, and those with a paid admission fee."""
    joined = t.members.where(F.year("entry_date") == year).select(
        "member_id", "branch_id", month_start(F.col("entry_date")).alias("month"),
        normalize_id("identification").alias("person_id"),
    )
    funded = contribution_balance_detail(t).where(F.col("balance") >= F.lit(minimum)).select("member_id")
    payers = (
        ledger_once(t, "account_code", "credit")
        .where((F.col("account_code") == config.ADMISSION_FEE_ACCOUNT) & (F.col("credit") > 0) & F.col("norm_id").isNotNull())
        .select(F.col("norm_id").alias("payer_id"))
        .distinct()
    )
    rows = (
        joined.join(funded.withColumn("is_funded", F.lit(1)), "member_id", "left")
        .join(payers, F.col("person_id") == F.col("payer_id"), "left")
        .groupBy("month", "branch_id")
        .agg(
            F.count(F.lit(1)).alias("joined"),
            F.count("is_funded").alias("funded"),
            F.count("payer_id").alias("fee_paid"),
        )
    )
    return conform(rows, NEW_MEMBER_COHORTS)
