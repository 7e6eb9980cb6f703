"""How much term-deposit money reaches each person through shared deposits.

Everybody keeps a part of what reaches them and passes the rest on in equal shares to those they
share deposits with. The amounts that settle solve a linear system. Passing weights along the
links again and again would take some seventy rounds; Chebyshev's method, which also uses the
round before the last, takes about a third. A round is one join and one aggregation over the
links, written with ``checkpoint``; only whether the amounts have settled reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import normalize_id
from coopaudit.plans.common import conform
from coopaudit.plans.member_reports import third_party_links
from coopaudit.sources import Tables

THIRD_PARTY_INFLUENCE = "identification string, link_count bigint, own_amount decimal(18,2), influence double"

#: Largest change of any amount, as a share of it, at which all count as settled.
SETTLED = 1e-6
MOST_ROUNDS = 200
#: Rounds between two looks at whether the amounts have settled.
CHECKED = 5


def third_party_influence(t: Tables, passed_on: float = 0.85) -> DataFrame:
    """One row per ID linked to another: its links, the term deposits of its own, and the amount
    that reaches it when everybody passes on the share ``passed_on``. Within a connected group,
    both amounts have the same sum."""
    one_way = third_party_links(t).where(F.col("src") != F.col("dst"))
    links = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    deposits = t.deposit_accounts.where(F.col("product_id").between(*config.THIRD_PARTY_DEPOSIT_PRODUCTS) & (F.col("status") == config.ACTIVE))
    own = (
        deposits.groupBy("member_id").agg(F.sum("current_balance").alias("held"))
        .join(t.members.select("member_id", "identification"), "member_id")
        .groupBy(normalize_id("identification").alias("id")).agg(F.sum("held").alias("own_amount"))
    )
    kept = (1 - passed_on) * F.col("own_amount").cast("double")
    people = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("link_count")).join(own, "id", "left")
    people = people.withColumn("own_amount", F.coalesce("own_amount", F.lit(0)).cast("decimal(18,2)"))
    people = people.withColumns({"now": kept, "before": F.lit(0.0)}).checkpoint()

    weight = 0.0
    for number in range(MOST_ROUNDS):
        weight = 1 / (1 - passed_on**2 / 2) if number == 0 else 1 / (1 - passed_on**2 * weight / 4)
        shares = people.select(F.col("id").alias("src"), (F.col("now") / F.col("link_count")).alias("share"))
        reached = links.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("reached"))
        plain = passed_on * F.col("reached") + kept
        people = people.join(reached, "id").select(
            "id", "link_count", "own_amount", (weight * (plain - F.col("before")) + F.col("before")).alias("now"), F.col("now").alias("before")
        ).checkpoint()
        if number % CHECKED == CHECKED - 1 and people.where(F.abs(F.col("now") - F.col("before")) > SETTLED * F.abs("now")).isEmpty():
            break
    return conform(people.withColumnsRenamed({"id": "identification", "now": "influence"}), THIRD_PARTY_INFLUENCE)
