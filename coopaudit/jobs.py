"""Entry points that run one report over tables stored as ``<root>/<table>.parquet``.

Each function takes ``(spark, root)`` and returns the report as a lazy DataFrame with the
report's default parameters; jobs that must write (ingests, merges, the review bundle,
the model) write below the cluster's shared folder (``spark.checkpoint.dir``), in a
folder of their own per source root. For other parameters call the report functions in
``coopaudit.plans`` with a :class:`~coopaudit.sources.Tables` catalog.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from coopaudit.plans import (
    account_flows,
    arrears_reports,
    balance_reports,
    card_reports,
    case_list,
    delinquency,
    deposit_anomalies,
    deposit_reviews,
    export_differences as exports,
    ingest,
    ledger_reports,
    loan_reports,
    member_reports,
    monthly_run,
    movement_reports,
    new_member_reports,
    onboarding_reviews,
    reconciliations,
    review_bundle,
    third_party_influence as influence,
    views,
)
from coopaudit.sources import Tables
from coopaudit.sources.storage import shared_path


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables.parquet(spark, root)


def work_folder(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder below the shared folder, distinct per source root."""
    name = root.rstrip("/").rsplit("/", 1)[-1]
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return shared_path(spark, "coopaudit", f"{name}-{digest}", *parts)


# Movement and deposit reviews.
def unexplained_deposits(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.unexplained_deposits(tables(spark, root))


def deposit_disbursement_matches(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.deposit_disbursement_matches(tables(spark, root))


def unexplained_deposits_by_dates(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.unexplained_deposits_by_dates(tables(spark, root))


def early_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.early_cancellations(tables(spark, root))


def movement_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.movement_exceptions(tables(spark, root))


# Onboarding and account reviews.
def onboarding_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.onboarding_exceptions(tables(spark, root))


def pending_or_unfunded_accounts(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.pending_or_unfunded_accounts(tables(spark, root))


def third_party_membership(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.third_party_membership(tables(spark, root))


def third_party_columns(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.third_party_columns(tables(spark, root))


def minimum_contribution_check(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.minimum_contribution_check(tables(spark, root))


def admission_ledger_check(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.admission_ledger_check(tables(spark, root))


def admission_vat_by_document(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.admission_vat_by_document(tables(spark, root))


def new_member_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_reviews.new_member_cohorts(tables(spark, root))


def periodic_review_bundle(spark: SparkSession, root: str) -> DataFrame:
    return review_bundle.periodic_review_bundle(tables(spark, root), work_folder(spark, root, "periodic_reviews"))


# Member reports.
def member_activity(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.member_activity(tables(spark, root))


def member_activity_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.member_activity_by_branch(tables(spark, root))


def member_summary(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.member_summary(tables(spark, root))


def duplicate_member_identifications(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.duplicate_member_identifications(tables(spark, root))


def raw_identifier_audit(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.raw_identifier_audit(tables(spark, root))


def branch_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.branch_hierarchy_rollup(tables(spark, root))


def third_party_link_groups(spark: SparkSession, root: str) -> DataFrame:
    return member_reports.third_party_link_groups(tables(spark, root))


# Loan reports.
def loan_leverage_breaches(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.loan_leverage_breaches(tables(spark, root))


def borrowers_without_contributions(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.borrowers_without_contributions(tables(spark, root))


def loan_portfolio_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.loan_portfolio_by_branch(tables(spark, root))


def borrower_arrears(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.borrower_arrears(tables(spark, root))


def arrears_aging_buckets(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.arrears_aging_buckets(tables(spark, root))


def arrears_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.arrears_transition_matrix(tables(spark, root))


def loan_position_month_change(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.loan_position_month_change(tables(spark, root))


def arrears_savings_coverage(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.arrears_savings_coverage(tables(spark, root))


def position_restatements(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.position_restatements(tables(spark, root))


def guarantee_template(spark: SparkSession, root: str) -> DataFrame:
    return loan_reports.guarantee_template(tables(spark, root))


def loan_delinquency_model(spark: SparkSession, root: str) -> DataFrame:
    return delinquency.loan_delinquency_model(tables(spark, root), work_folder(spark, root, "models", "loan_delinquency"))


# Plans and cards.
def plan_payment_status(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.plan_payment_status(tables(spark, root))


def plan_arrears_amounts(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.plan_arrears_amounts(tables(spark, root))


def card_fee_batch(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.card_fee_batch(tables(spark, root))


def exemption_flag_pairs(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.exemption_flag_pairs(tables(spark, root))


def duplicate_card_fees(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.duplicate_card_fees(tables(spark, root))


def card_account_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return card_reports.card_account_mismatches(tables(spark, root))


# Movement reports.
def review_window_bounds(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.review_window_bounds(tables(spark, root))


def duplicate_movement_report(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.duplicate_movement_report(tables(spark, root))


def late_movement_report(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.late_movement_report(tables(spark, root))


def movement_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.movement_sequence_numbers(tables(spark, root))


def daily_movement_calendar(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.daily_movement_calendar(tables(spark, root))


def movement_arithmetic_breaks(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.movement_arithmetic_breaks(tables(spark, root))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.dormant_accounts(tables(spark, root))


def monthly_deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.monthly_deposit_totals(tables(spark, root))


def account_balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.account_balance_continuity(tables(spark, root))


def busiest_accounts(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.busiest_accounts(tables(spark, root))


def distinct_depositors_approx(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.distinct_depositors_approx(tables(spark, root))


def deposit_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.deposit_amount_quantiles(tables(spark, root))


def term_deposit_maturities(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.term_deposit_maturities(tables(spark, root))


def deposit_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return deposit_anomalies.deposit_anomaly_scores(tables(spark, root))


# Views.
def contribution_balances(spark: SparkSession, root: str) -> DataFrame:
    return views.contribution_balances(tables(spark, root))


def contribution_balances_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return views.contribution_balances_by_branch(tables(spark, root))


def member_movements(spark: SparkSession, root: str) -> DataFrame:
    return views.member_movements(tables(spark, root))


def loan_report(spark: SparkSession, root: str) -> DataFrame:
    return views.loan_report(tables(spark, root))


def contribution_backed_loans(spark: SparkSession, root: str) -> DataFrame:
    return views.contribution_backed_loans(tables(spark, root))


def active_plans(spark: SparkSession, root: str) -> DataFrame:
    return views.active_plans(tables(spark, root))


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    return views.member_profiles(tables(spark, root))


def member_contact_directory(spark: SparkSession, root: str) -> DataFrame:
    return views.member_contact_directory(tables(spark, root))


def loan_arrears(spark: SparkSession, root: str) -> DataFrame:
    return views.loan_arrears(tables(spark, root))


def borrower_savings(spark: SparkSession, root: str) -> DataFrame:
    return views.borrower_savings(tables(spark, root))


# Ingests and merges over the stored exports.
def movement_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into a table of its own, so that it shows this export alone."""
    t, run = tables(spark, root), uuid.uuid4().hex
    return ingest.ingest_movement_export(
        spark,
        f"{root.rstrip('/')}/movements.parquet",
        t.deposit_accounts,
        work_folder(spark, root, run, "tables", "movements"),
        work_folder(spark, root, run, "quarantine", "movements"),
    )


def ledger_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into a table of its own, so that it shows this export alone."""
    run = uuid.uuid4().hex
    return ingest.ingest_ledger_export(
        spark,
        f"{root.rstrip('/')}/ledger_lines.parquet",
        work_folder(spark, root, run, "tables", "ledger_lines"),
        work_folder(spark, root, run, "quarantine", "ledger_lines"),
    )


def ledger_totals_by_member(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.ledger_totals_by_member(tables(spark, root))


def loan_position_upsert(spark: SparkSession, root: str) -> DataFrame:
    return ingest.merge_loan_positions(
        spark, tables(spark, root).loan_positions, work_folder(spark, root, "tables", "loan_position_history")
    )


def split_deposits(spark: SparkSession, root: str) -> DataFrame:
    return deposit_reviews.split_deposits(tables(spark, root))


def interbranch_settlement(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.interbranch_settlement(tables(spark, root))


def voucher_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return movement_reports.voucher_audit_sample(tables(spark, root))


def ledger_contribution_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliations.ledger_contribution_reconciliation(tables(spark, root))


def card_fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliations.card_fee_reconciliation(tables(spark, root))


def findings_by_member(spark: SparkSession, root: str) -> DataFrame:
    return case_list.findings_by_member(tables(spark, root))


def new_member_review_reports(spark: SparkSession, root: str) -> DataFrame:
    folder = work_folder(spark, root, "new_member_reviews", uuid.uuid4().hex)
    return new_member_reports.new_member_review_reports(tables(spark, root), new_member_reports.months_of(2024), folder)


def deposit_posting_matches(spark: SparkSession, root: str) -> DataFrame:
    return reconciliations.deposit_posting_matches(tables(spark, root))


def last_deposit_before_arrears(spark: SparkSession, root: str) -> DataFrame:
    return arrears_reports.last_deposit_before_arrears(tables(spark, root))


def export_differences(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_differences(tables(spark, root))


def arrears_survival(spark: SparkSession, root: str) -> DataFrame:
    return arrears_reports.arrears_survival(tables(spark, root))


def arrears_deductions(spark: SparkSession, root: str) -> DataFrame:
    return arrears_reports.arrears_deductions(tables(spark, root))


def account_month_balances(spark: SparkSession, root: str) -> DataFrame:
    return balance_reports.account_month_balances(tables(spark, root))


def first_digit_review(spark: SparkSession, root: str) -> DataFrame:
    return balance_reports.first_digit_review(tables(spark, root))


def account_change_points(spark: SparkSession, root: str) -> DataFrame:
    return account_flows.account_change_points(tables(spark, root))


def monthly_review_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run in a folder of its own, so that it shows these exports alone."""
    root = root.rstrip("/")
    folder = work_folder(spark, root, "monthly_review", uuid.uuid4().hex)
    exports = {"movements": f"{root}/movements.parquet", "ledger_lines": f"{root}/ledger_lines.parquet"}
    return monthly_run.monthly_review_run(tables(spark, root), exports, folder)


def third_party_influence(spark: SparkSession, root: str) -> DataFrame:
    return influence.third_party_influence(tables(spark, root))
