"""One-to-one matching of ranked pairs, in rounds of window functions.

Going down a ranking and matching every pair whose sides are both still free is a serial
process. But a pair that ranks first for both of its sides is matched whatever happens
elsewhere, so each round matches all such pairs at once and drops the pairs they rule out.
The result is the same. At least the best pair left is matched in each round; mostly a few
rounds settle everything. Rounds are cut with ``checkpoint``, so a lost executor repeats one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_one_to_one(pairs: DataFrame, left: str, right: str, rank: Sequence[str]) -> DataFrame:
    """The matched rows of ``pairs``: each ``left`` and each ``right`` key at most once.

    Pairs are ranked by the columns ``rank`` in ascending order, ties by ``left``, then ``right``.
    No pair occurs twice, and keys are never NULL.
    """
    columns = pairs.columns
    by_left, by_right = Window.partitionBy(left), Window.partitionBy(right)
    open_pairs = pairs.withColumn("_rank", F.struct(*rank, *[c for c in (left, right) if c not in rank])).checkpoint()
    matched = open_pairs.limit(0)
    while not open_pairs.isEmpty():
        judged = (
            open_pairs.withColumn("_first_left", F.min("_rank").over(by_left))
            .withColumn("_chosen", (F.min("_rank").over(by_right) == F.col("_rank")) & (F.col("_first_left") == F.col("_rank")))
            .withColumn("_taken_right", F.max("_chosen").over(by_right))
            .withColumn("_taken", F.max("_chosen").over(by_left) | F.col("_taken_right"))
            .checkpoint()
        )
        matched = matched.unionByName(judged.where("_chosen").select(*columns, "_rank"))
        open_pairs = judged.where("NOT _taken").select(*columns, "_rank")
    return matched.select(*columns)
