"""Join helpers with explicit guarantees.

Spark chooses join algorithms itself (with adaptive execution switching to a broadcast
when a side turns out small at run time). These helpers add the guarantees a review
needs on top: uniqueness of the keys before a one-to-one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A key expected to be unique repeats."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when a non-NULL key repeats in ``df`` (NULL keys never match, so they are ignored)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    repeated = df.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if not repeated.isEmpty():
        raise DuplicateKeyError(f"key {list(keys)} repeats in {what}")


def validated_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` after checking the key is unique on both sides (one-to-one)."""
    assert_unique(left, keys, "the left side")
    assert_unique(right, keys, "the right side")
    return left.join(right, list(keys), how)


def membership_flag(df: DataFrame, on: Column, members: DataFrame, member_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``on`` occurs among ``members[member_key]``.

    The member keys are de-duplicated first, so the left join never repeats rows.
    """
    keys = members.select(F.col(member_key).alias("_member_key")).where(F.col("_member_key").isNotNull()).distinct()
    return (
        df.join(keys, on == F.col("_member_key"), "left")
        .withColumn(flag, F.col("_member_key").isNotNull())
        .drop("_member_key")
    )


def one_to_one_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` and fail the job if the key repeats on either side.

    The check runs inside the same plan: a key repeated on either side shows up as a
    repeated key in the join output, counted with a window partitioned by the key. After
    a sort-merge join the output is already partitioned and sorted by the key, so the
    check adds no shuffle; no separate pass over the inputs is needed.
    """
    from pyspark.sql import Window

    joined = left.join(right, list(keys), how)
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.concat(F.lit(f"key {list(keys)} repeats in a one-to-one join: "), F.to_json(F.struct(*keys)))
    keys_known = None
    for k in keys:
        c = F.col(k).isNotNull()
        keys_known = c if keys_known is None else keys_known & c
    return (
        joined.withColumn("_rows_per_key", per_key)
        .where(F.when(keys_known & (F.col("_rows_per_key") > 1), F.raise_error(message)).otherwise(F.lit(True)))
        .drop("_rows_per_key")
    )
