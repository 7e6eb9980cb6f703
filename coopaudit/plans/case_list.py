"""All findings of the reviews gathered per member, so that each member is contacted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.plans.card_reports import plan_payment_status
from coopaudit.plans.common import conform
from coopaudit.plans.deposit_reviews import movement_exceptions
from coopaudit.plans.loan_reports import loan_leverage_breaches
from coopaudit.plans.onboarding_reviews import (
    minimum_contribution_check,
    onboarding_exceptions,
    pending_or_unfunded_accounts,
)
from coopaudit.sources import Tables

FINDINGS_BY_MEMBER = (
    "member_id bigint, identification string, full_name string, finding_count bigint, reviews array<string>"
)


def review_findings(t: Tables) -> dict[str, DataFrame]:
    """The findings of each review; those on an account carry its ``account_id``, the others a
    ``member_id``."""
    return {
        "movement_exceptions": movement_exceptions(t),
        "pending_or_unfunded_accounts": pending_or_unfunded_accounts(t),
        "plan_payment_status": plan_payment_status(t).where(F.col("plan_status") == config.PLAN_IN_ARREARS),
        "onboarding_exceptions": onboarding_exceptions(t),
        "loan_leverage_breaches": loan_leverage_breaches(t),
        "minimum_contribution_check": minimum_contribution_check(t).where("below_minimum"),
    }


ON_ACCOUNTS = ("movement_exceptions", "pending_or_unfunded_accounts", "plan_payment_status")


def gather_by_member(t: Tables, reviews: dict[str, DataFrame]) -> DataFrame:
    """One row per member with a finding in ``reviews``. Findings on an account belong to the
    account's member."""

    def counted(names: list[str], key: str) -> DataFrame:
        found = [reviews[name].select(key, F.lit(name).alias("review")) for name in names]
        return reduce(DataFrame.unionByName, found).groupBy(key, "review").agg(F.count(F.lit(1)).alias("findings"))

    owners = t.deposit_accounts.select("account_id", "member_id")
    by_account = counted([n for n in reviews if n in ON_ACCOUNTS], "account_id").join(owners, "account_id", "left").drop("account_id")
    findings = by_account.unionByName(counted([n for n in reviews if n not in ON_ACCOUNTS], "member_id"))
    rows = (
        findings.groupBy("member_id")
        .agg(F.sum("findings").alias("finding_count"), F.sort_array(F.collect_set("review")).alias("reviews"))
        .join(t.members.select("member_id", "identification", "full_name"), "member_id", "left")
    )
    return conform(rows, FINDINGS_BY_MEMBER)


def findings_by_member(t: Tables) -> DataFrame:
    """One row per member with a finding: how many findings there are and which reviews made
    them."""
    return gather_by_member(t, review_findings(t))
