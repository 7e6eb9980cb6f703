"""Loan reviews: leverage against contributions, portfolio, arrears aging and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import (
    age_band,
    arrears_bucket,
    as_date,
    city_part,
    department_code,
    gender_code,
    id_type_code,
    previous_month_end,
    render_message,
)
from coopaudit.plans.common import accounts_of_products, conform
from coopaudit.plans.guarantee_layout import upload_layout
from coopaudit.plans.views import (
    contribution_backed_loans,
    contribution_balance_detail,
    current_positions,
    loan_arrears_rows,
    main_contacts,
    member_profiles,
)
from coopaudit.sources import Tables

LOAN_LEVERAGE_BREACHES = (
    "member_id bigint, identification string, contribution_balance decimal(18,2), entry_date date, "
    "branch_id bigint, full_name string, principal decimal(18,2), disbursement_date date, "
    "loan_balance decimal(18,2), financed_total decimal(18,2), gap decimal(18,2), message string"
)

PAY_DIFFERENCE = "Pay %s into contributions to cover the loans financed."


def loan_leverage_breaches(
    t: Tables, start: dt.date = config.YEAR_START, end: dt.date = config.YEAR_END, multiple: int = 5
) -> DataFrame:
    """Borrowers whose contribution-backed loans started in ``[start, end]`` exceed
    ``multiple`` times their contribution balance. Borrowers without a contribution
    account do not appear (see ``borrowers_without_contributions``)."""
    balances = contribution_balance_detail(t).select(
        "member_id", "identification", F.col("balance").alias("contribution_balance"), "entry_date"
    )
    loans = contribution_backed_loans(t, start, end).drop("identification")
    gap = F.lit(multiple) * F.col("contribution_balance") - F.col("financed_total")
    rows = (
        balances.join(loans, "member_id")
        .withColumn("gap", gap)
        .where(F.col("gap") < 0)
        .withColumn("message", render_message(PAY_DIFFERENCE, -F.col("gap")))
    )
    return conform(rows, LOAN_LEVERAGE_BREACHES)


BORROWERS_WITHOUT_CONTRIBUTIONS = (
    "member_id bigint, identification string, loan_count bigint, financed_total decimal(18,2), balance_total decimal(18,2)"
)


def borrowers_without_contributions(t: Tables) -> DataFrame:
    """Members with active loans and no contribution account of any status."""
    holders = accounts_of_products(t, F.col("classification") == config.CONTRIBUTIONS_CLASS).select("member_id")
    rows = (
        t.loans.where(F.col("status") == config.LOAN_ACTIVE)
        .join(holders, "member_id", "left_anti")
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.sum("amount_financed").alias("financed_total"),
            F.sum("balance").alias("balance_total"),
        )
        .join(t.members.select("member_id", "identification"), "member_id", "left")
    )
    return conform(rows, BORROWERS_WITHOUT_CONTRIBUTIONS)


LOAN_PORTFOLIO_BY_BRANCH = (
    "branch_id bigint, branch_name string, loan_type string, loan_count bigint, "
    "principal_total decimal(18,2), balance_total decimal(18,2)"
)


def loan_portfolio_by_branch(t: Tables) -> DataFrame:
    """Active loan portfolio per branch and (lower-cased) loan type."""
    rows = (
        t.loans.where(F.col("status") == config.LOAN_ACTIVE)
        .groupBy("branch_id", F.lower(F.col("loan_type")).alias("loan_type"))
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.sum("principal").alias("principal_total"),
            F.sum("balance").alias("balance_total"),
        )
        .join(t.branches.select("branch_id", "branch_name"), "branch_id", "left")
    )
    return conform(rows, LOAN_PORTFOLIO_BY_BRANCH)


BORROWER_ARREARS = "member_id bigint, identification string, loan_number bigint, amount_to_current decimal(18,2)"


def borrower_arrears(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """One loan per borrower of the arrears report: the highest loan number, and among its
    rows the highest amount to get current."""
    rows = (
        loan_arrears_rows(t, as_of)
        .groupBy("member_id")
        .agg(
            F.first("identification").alias("identification"),
            F.max(F.struct("loan_number", "amount_to_current")).alias("kept"),
        )
        .select("member_id", "identification", "kept.*")
    )
    return conform(rows, BORROWER_ARREARS)


ARREARS_AGING_BUCKETS = (
    "position_date date, branch_id bigint, bucket string, loan_count bigint, "
    "balance_total decimal(18,2), to_current_total decimal(18,2)"
)


def arrears_aging_buckets(t: Tables) -> DataFrame:
    """Loans and balances per month end, branch and days-overdue bucket."""
    rows = (
        current_positions(t)
        .join(t.loans.select("loan_id", "branch_id"), "loan_id")
        .groupBy("position_date", "branch_id", arrears_bucket(F.col("days_overdue")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.sum("balance").alias("balance_total"),
            F.sum("amount_to_current").alias("to_current_total"),
        )
    )
    return conform(rows, ARREARS_AGING_BUCKETS)


def with_previous_position(t: Tables) -> DataFrame:
    """Current positions joined to the same loan's current position one month end earlier."""
    current = current_positions(t).select("loan_id", "position_date", "days_overdue", "balance")
    previous = current.select(
        "loan_id",
        F.col("position_date").alias("previous_date"),
        F.col("days_overdue").alias("previous_days_overdue"),
        F.col("balance").alias("previous_balance"),
    )
    return current.withColumn("previous_date", previous_month_end(F.col("position_date"))).join(
        previous, ["loan_id", "previous_date"], "left"
    )


ARREARS_TRANSITION_MATRIX = "position_date date, from_bucket string, to_bucket string, loan_count bigint"


def arrears_transition_matrix(t: Tables) -> DataFrame:
    """Loans moving between arrears buckets from one month end to the next."""
    rows = (
        with_previous_position(t)
        .where(F.col("previous_days_overdue").isNotNull())
        .groupBy(
            "position_date",
            arrears_bucket(F.col("previous_days_overdue")).alias("from_bucket"),
            arrears_bucket(F.col("days_overdue")).alias("to_bucket"),
        )
        .agg(F.count(F.lit(1)).alias("loan_count"))
    )
    return conform(rows, ARREARS_TRANSITION_MATRIX)


LOAN_POSITION_MONTH_CHANGE = (
    "loan_id bigint, position_date date, days_overdue int, previous_days_overdue int, "
    "balance decimal(18,2), previous_balance decimal(18,2), days_change int"
)


def loan_position_month_change(t: Tables) -> DataFrame:
    """Each month-end position beside the loan's position one month earlier."""
    rows = with_previous_position(t).withColumn("days_change", F.col("days_overdue") - F.col("previous_days_overdue"))
    return conform(rows, LOAN_POSITION_MONTH_CHANGE)


ARREARS_SAVINGS_COVERAGE = (
    "member_id bigint, loans_in_arrears bigint, arrears_total decimal(18,2), savings_total decimal(18,2), covered boolean"
)


def arrears_savings_coverage(t: Tables, as_of: dt.date = config.REVIEW_END) -> DataFrame:
    """Per borrower in arrears at ``as_of``: the amount to get current against the
    borrower's available savings (balance minus frozen amount on active savings accounts)."""
    arrears = (
        current_positions(t, as_of)
        .join(t.loans.where(F.col("status") == config.LOAN_ACTIVE).select("loan_id", "member_id"), "loan_id")
        .groupBy("member_id")
        .agg(
            F.count(F.when(F.col("amount_to_current") > 0, 1)).alias("loans_in_arrears"),
            F.sum("amount_to_current").alias("arrears_total"),
        )
        .where(F.col("arrears_total") > 0)
    )
    savings = (
        accounts_of_products(t, F.col("classification") == config.SAVINGS_CLASS)
        .where(F.col("status") == config.ACTIVE)
        .groupBy("member_id")
        .agg(F.sum(F.col("current_balance") - F.col("frozen_amount")).alias("savings_total"))
    )
    rows = (
        arrears.join(savings, "member_id", "left")
        .withColumn("savings_total", F.coalesce(F.col("savings_total"), F.lit(0).cast("decimal(18,2)")))
        .withColumn("covered", F.col("savings_total") >= F.col("arrears_total"))
    )
    return conform(rows, ARREARS_SAVINGS_COVERAGE)


POSITION_RESTATEMENTS = (
    "loan_id bigint, position_date date, versions bigint, first_days_overdue int, first_recorded_at timestamp_ntz, "
    "last_days_overdue int, last_recorded_at timestamp_ntz"
)


def position_restatements(t: Tables) -> DataFrame:
    """Month-end positions restated by later rows, with their first and last figures."""
    rows = (
        t.loan_positions.groupBy("loan_id", "position_date")
        .agg(
            F.count_distinct("recorded_at").alias("versions"),
            F.min_by("days_overdue", "recorded_at").alias("first_days_overdue"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max_by("days_overdue", "recorded_at").alias("last_days_overdue"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .where(F.col("versions") > 1)
    )
    return conform(rows, POSITION_RESTATEMENTS)


GUARANTEE_TEMPLATE = (
    "loan_number bigint, identification string, full_name string, id_type_code string, gender_code int, age int, "
    "age_band int, phone string, department string, city string, industry_code bigint, branch_name string, "
    "principal decimal(18,2), disbursement_date date, term_months int, monthly_rate double"
)


def guarantee_template(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    end: dt.date = config.REVIEW_END,
    as_of: dt.date = config.REVIEW_END,
) -> DataFrame:
    """Guarantee-fund rows for loans disbursed in ``[start, end]``, each with the borrower's
    coded profile (ID type, gender, age band, mobile, department and city)."""
    return conform(_guarantee_rows(t, start, end, as_of), GUARANTEE_TEMPLATE)


def guarantee_upload(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    end: dt.date = config.REVIEW_END,
    as_of: dt.date = config.REVIEW_END,
) -> DataFrame:
    """The same loans in the columns and headings of the fund's upload file. The effective
    annual rate, in percent, compounds the monthly rate over twelve months."""
    products = t.products.select("product_id", F.col("product_name").alias("credit_line"))
    rows = (
        _guarantee_rows(t, start, end, as_of)
        .join(products, "product_id", "left")
        .withColumn("disbursement_month", F.month("disbursement_date"))
        .withColumn("effective_annual_rate", F.round((F.pow(1 + F.col("monthly_rate") / 100, F.lit(12)) - 1) * 100, 4))
    )
    return upload_layout(rows)


def _guarantee_rows(t: Tables, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    profiles = member_profiles(t, as_of).select("member_id", "id_type", "gender", "age", "home_city_code", "industry_code")
    members = t.members.select("member_id", "identification", "full_name")
    contacts = main_contacts(t).select("member_id", F.col("mobile").alias("phone"), "email", "address")
    return (
        t.loans.where(F.col("disbursement_date").between(as_date(start), as_date(end)))
        .join(members, "member_id", "left")
        .join(profiles, "member_id", "left")
        .join(contacts, "member_id", "left")
        .join(t.branches.select("branch_id", "branch_name"), "branch_id", "left")
        .withColumn("id_type_code", id_type_code(F.col("id_type")))
        .withColumn("gender_code", gender_code(F.col("gender")))
        .withColumn("age_band", age_band(F.col("age")))
        .withColumn("department", department_code(F.col("home_city_code")))
        .withColumn("city", city_part(F.col("home_city_code")))
    )
