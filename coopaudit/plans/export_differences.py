"""What changed between two exports of the same movements.

Comparing whole rows would shuffle both exports whole. Instead every row is first reduced to
its id and a fingerprint of all its columns. Only days that hold a differing movement are read
again, in full, for the report; on a table partitioned by day, the other days stay untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit import config
from coopaudit.functions import as_date
from coopaudit.plans.common import conform
from coopaudit.sources import Tables

EXPORT_DIFFERENCES = (
    "movement_id bigint, change string, changed_columns array<string>, amount_before decimal(18,2), amount_after decimal(18,2)"
)

#: When a row reached an export tells nothing about the movement.
ARRIVAL = "recorded_at"


def movement_differences(
    first: DataFrame, second: DataFrame, start: dt.date = config.REVIEW_START, end: dt.date = config.REVIEW_END
) -> DataFrame:
    """Movements dated in ``[start, end]`` that were added, removed or changed after ``first``.

    Both exports have the columns of the movement table; repeated rows of a movement are
    copies. NULL equals NULL, and text is compared exactly.
    """
    compared = [c for c in first.columns if c not in ("movement_id", ARRIVAL)]
    window = F.col("movement_date").between(as_date(start), as_date(end))
    # NULLs leave a hash as it is, so they are told apart by flags of their own.
    fingerprint = F.xxhash64(*compared, *[F.col(c).isNull() for c in compared])
    sides = {"before": first.where(window), "after": second.where(window)}

    def marks(side: str) -> DataFrame:
        other = "after" if side == "before" else "before"
        found = {side: fingerprint, other: F.lit(None).cast("long"), f"day_{side}": F.col("movement_date"), f"day_{other}": F.lit(None).cast("date")}
        return sides[side].select("movement_id", *[c.alias(n) for n, c in found.items()])

    names = ["before", "after", "day_before", "day_after"]
    differing = (
        marks("before").unionByName(marks("after")).groupBy("movement_id").agg(*[F.max(n).alias(n) for n in names])
        .where(~F.col("before").eqNullSafe(F.col("after"))).select("movement_id", "day_before", "day_after").checkpoint()
    )

    def rows(side: str) -> DataFrame:
        # As many days as the window has at most.
        days = [r[0] for r in differing.select(f"day_{side}").distinct().collect() if r[0] is not None]
        again = sides[side].where(F.col("movement_date").isin(days)).join(differing.select("movement_id"), "movement_id", "left_semi")
        return again.select("movement_id", F.struct(*compared).alias(side)).distinct()

    both = rows("before").join(rows("after"), "movement_id", "full")
    changed = F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(compared)])
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    report = both.withColumn("change", change).withColumns({
        "changed_columns": F.when(F.col("change") == "changed", F.array_compact(changed)),
        "amount_before": F.col("before.amount"),
        "amount_after": F.col("after.amount"),
    })
    return conform(report, EXPORT_DIFFERENCES)


def export_differences(t: Tables, start: dt.date = config.REVIEW_START, end: dt.date = config.REVIEW_END) -> DataFrame:
    """:func:`movement_differences` between the movement export and its later repetition."""
    return movement_differences(t.movements, t.movements_reexport, start, end)
