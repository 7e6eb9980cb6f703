"""Member-level reports: activity classification, summaries, identity quality and roll-ups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date, id_outcome, id_sort_key, normalize_id, non_empty_items
from coopaudit.operators import component_sizes, connected_components, flag, one_to_one_join
from coopaudit.plans.common import conform
from coopaudit.plans.views import contribution_balances_by_branch, member_channel_filter
from coopaudit.sources import Tables

MEMBER_ACTIVITY = (
    "member_id bigint, identification string, full_name string, branch_name string, balance decimal(18,2), "
    "entry_date date, movement_count bigint, loan_count bigint, balance_flag int, movement_flag int, "
    "loan_flag int, flag_sum int, member_status string, min_movements int"
)


def activity_counts(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Per member: member-facing movements and active-or-closed loans disbursed in the window.

    Both counts are aggregated per member before they meet (aggregate before the join), so
    the join that follows is one-to-one.
    """
    window = F.col("movement_date").between(as_date(start), as_date(end))
    movements = (
        t.movements.where(window & member_channel_filter())
        .select("movement_id", "account_id")
        .join(t.deposit_accounts.select("account_id", "member_id"), "account_id")
        .groupBy("member_id")
        .agg(F.count_distinct("movement_id").alias("movement_count"))
    )
    loans = (
        t.loans.where(
            F.col("status").isin(config.LOAN_ACTIVE, config.LOAN_CLOSED)
            & F.col("disbursement_date").between(as_date(start), as_date(end))
        )
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("loan_count"))
    )
    return movements.join(loans, "member_id", "full")


def member_activity(
    t: Tables,
    start: dt.date = config.REVIEW_START,
    end: dt.date = config.REVIEW_END,
    min_balance: int = 52668,
    thresholds: Sequence[int] = (1, 4),
) -> DataFrame:
    """Active / inactive classification of members who joined before ``end``: active when
    the contribution balance exceeds ``min_balance``, or the member made at least the
    threshold of movements, or received a loan in the window. One row per member and
    movement threshold. Fails when a member key repeats on either side of the join."""
    base = contribution_balances_by_branch(t, end)
    joined = one_to_one_join(base, activity_counts(t, start, end), ["member_id"], "left")
    rows = joined.withColumn("min_movements", F.explode(F.array(*[F.lit(int(n)) for n in thresholds])))
    flags = (
        rows.withColumn("balance_flag", flag(F.col("balance") > F.lit(min_balance)))
        .withColumn("movement_flag", flag(F.col("movement_count") >= F.col("min_movements")))
        .withColumn("loan_flag", flag(F.col("loan_count") > 0))
        .withColumn("flag_sum", F.col("balance_flag") + F.col("movement_flag") + F.col("loan_flag"))
        .withColumn(
            "member_status",
            F.when(F.col("flag_sum") > 0, F.lit(config.MEMBER_ACTIVE)).otherwise(F.lit(config.MEMBER_INACTIVE)),
        )
    )
    return conform(flags, MEMBER_ACTIVITY)


MEMBER_ACTIVITY_BY_BRANCH = (
    "branch_name string, min_movements int, members bigint, active bigint, inactive bigint, balance_total decimal(18,2)"
)


def member_activity_by_branch(t: Tables, **params) -> DataFrame:
    """Active and inactive members per branch and movement threshold."""
    active = F.col("member_status") == config.MEMBER_ACTIVE
    rows = member_activity(t, **params).groupBy("branch_name", "min_movements").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(~active, 1)).alias("inactive"),
        F.sum("balance").alias("balance_total"),
    )
    return conform(rows, MEMBER_ACTIVITY_BY_BRANCH)


MEMBER_SUMMARY = (
    "member_id bigint, accounts bigint, contributions decimal(18,2), savings decimal(18,2), "
    "active_loans bigint, loan_balance decimal(18,2), movements_2024 bigint"
)


def member_summary(t: Tables, year: int = 2024) -> DataFrame:
    """One line per member: accounts, contribution and savings balances, active loans and
    the number of movements in ``year``. Each figure is aggregated per member on its own
    table before the member-keyed joins."""
    classes = t.products.select("product_id", "classification")
    accounts = (
        t.deposit_accounts.join(classes, "product_id", "left")
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum(F.when(F.col("classification") == config.CONTRIBUTIONS_CLASS, F.col("current_balance"))).alias("contributions"),
            F.sum(F.when(F.col("classification") == config.SAVINGS_CLASS, F.col("current_balance"))).alias("savings"),
        )
    )
    loans = (
        t.loans.where(F.col("status") == config.LOAN_ACTIVE)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("active_loans"), F.sum("balance").alias("loan_balance"))
    )
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    movements = (
        t.movements.where(F.col("movement_date").between(as_date(first), as_date(last)))
        .select("movement_id", "account_id")
        .join(t.deposit_accounts.select("account_id", "member_id"), "account_id")
        .groupBy("member_id")
        .agg(F.count_distinct("movement_id").alias("movements_2024"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    rows = (
        t.members.select("member_id")
        .join(accounts, "member_id", "left")
        .join(loans, "member_id", "left")
        .join(movements, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("accounts", F.lit(0)).alias("accounts"),
            F.coalesce("contributions", zero).alias("contributions"),
            F.coalesce("savings", zero).alias("savings"),
            F.coalesce("active_loans", F.lit(0)).alias("active_loans"),
            F.coalesce("loan_balance", zero).alias("loan_balance"),
            F.coalesce("movements_2024", F.lit(0)).alias("movements_2024"),
        )
    )
    return conform(rows, MEMBER_SUMMARY)


DUPLICATE_MEMBER_IDENTIFICATIONS = (
    "identification string, member_count bigint, member_ids array<bigint>, raw_values array<string>"
)


def duplicate_member_identifications(t: Tables) -> DataFrame:
    """National IDs that, once normalized, belong to more than one member record."""
    rows = (
        t.members.select("member_id", "identification", normalize_id("identification").alias("norm_id"))
        .where(F.col("norm_id").isNotNull())
        .groupBy("norm_id")
        .agg(
            F.count_distinct("member_id").alias("member_count"),
            F.sort_array(F.collect_set("member_id")).alias("member_ids"),
            F.sort_array(F.collect_set("identification")).alias("raw_values"),
        )
        .where(F.col("member_count") >= 2)
        .withColumn("identification", F.col("norm_id"))
    )
    return conform(rows, DUPLICATE_MEMBER_IDENTIFICATIONS)


RAW_IDENTIFIER_AUDIT = "source string, raw_identification string, identification string, outcome string, row_count bigint"


def raw_identifier_audit(t: Tables) -> DataFrame:
    """Every raw national ID per source (members, ledger, cards): its normalized form, how
    it normalizes, and how many rows carry it. Counts are taken per source before the
    union, so each source is reduced to its distinct values first."""
    def counted(name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(F.col("identification").alias("raw_identification"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("source", F.lit(name))
        )

    rows = (
        counted("members", t.members)
        .unionByName(counted("ledger_lines", t.ledger_lines))
        .unionByName(counted("cards", t.cards))
        .withColumn("identification", normalize_id("raw_identification"))
        .withColumn("outcome", id_outcome("raw_identification"))
    )
    return conform(rows, RAW_IDENTIFIER_AUDIT)


BRANCH_HIERARCHY_ROLLUP = (
    "agency_id bigint, agency_name string, members bigint, contributions decimal(18,2), "
    "savings decimal(18,2), loan_balance decimal(18,2)"
)


def branch_hierarchy_rollup(t: Tables) -> DataFrame:
    """Members, contributions, savings and active loan balances per regional agency, over
    the branches below it; rows without a known branch or parent form a NULL agency group.

    Each source is first reduced per branch (a handful of rows), and only those per-branch
    totals are mapped to agencies and added up.
    """
    branch_to_agency = (
        t.branches.alias("b")
        .join(t.branches.alias("p"), F.col("b.parent_id") == F.col("p.branch_id"))
        .select(F.col("b.branch_id").alias("branch_id"), F.col("p.branch_id").alias("agency_id"))
    )
    classes = t.products.select("product_id", "classification")
    zero = F.lit(0).cast("decimal(18,2)")
    members = t.members.groupBy("branch_id").agg(F.count(F.lit(1)).alias("members"))
    accounts = (
        t.deposit_accounts.join(classes, "product_id", "left")
        .groupBy("branch_id")
        .agg(
            F.sum(F.when(F.col("classification") == config.CONTRIBUTIONS_CLASS, F.col("current_balance"))).alias("contributions"),
            F.sum(F.when(F.col("classification") == config.SAVINGS_CLASS, F.col("current_balance"))).alias("savings"),
        )
    )
    loans = t.loans.where(F.col("status") == config.LOAN_ACTIVE).groupBy("branch_id").agg(F.sum("balance").alias("loan_balance"))
    per_branch = (
        members.unionByName(accounts, allowMissingColumns=True)
        .unionByName(loans, allowMissingColumns=True)
        .join(branch_to_agency, "branch_id", "left")
        .groupBy("agency_id")
        .agg(
            F.coalesce(F.sum("members"), F.lit(0)).alias("members"),
            F.coalesce(F.sum("contributions"), zero).alias("contributions"),
            F.coalesce(F.sum("savings"), zero).alias("savings"),
            F.coalesce(F.sum("loan_balance"), zero).alias("loan_balance"),
        )
    )
    names = t.branches.select(F.col("branch_id").alias("agency_id"), F.col("branch_name").alias("agency_name"))
    return conform(per_branch.join(names, "agency_id", "left"), BRANCH_HIERARCHY_ROLLUP)


THIRD_PARTY_LINK_GROUPS = "identification string, group_id string, group_size bigint"


def third_party_links(t: Tables) -> DataFrame:
    """``(src, dst)``: the holder of a deposit and each third party listed on it, by normalized ID."""
    return (
        t.deposit_accounts.where(F.col("third_party_ids").isNotNull())
        .select("member_id", F.explode(non_empty_items(F.col("third_party_ids"))).alias("item"))
        .join(t.members.select("member_id", "identification"), "member_id")
        .select(normalize_id("identification").alias("src"), normalize_id("item").alias("dst"))
    )


def third_party_link_groups(t: Tables) -> DataFrame:
    """People linked through term deposits — the holder and each listed third party — grouped
    into connected groups; the group is named after its numerically smallest ID."""
    links = third_party_links(t)
    groups = component_sizes(connected_components(links, "src", "dst", order_key=id_sort_key))
    rows = groups.where(F.col("component_size") >= 2).select(
        F.col("node").alias("identification"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )
    return conform(rows, THIRD_PARTY_LINK_GROUPS)
