"""Previous-row lookups that stay parallel when one key is hot.

A ``lag`` over ``partitionBy(account)`` puts every row of an account into one task; a
payroll account holding a large share of all movements would then serialize the job.
Here the rows are cut into ranges of the full sort key instead, so a hot account, or even
one day of it, spreads over several ranges. Each row is compared with the previous row of
its range, and the first row of a range takes the last row of the range before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopaudit.operators.sequence import ordered_partitions


def previous_in_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: the value on the previous row of the same
    ``key`` in ``order_cols`` order; NULL on the key's first row.

    ``key`` is never NULL, and ``key`` and ``order_cols`` together are unique.
    """
    ordered = ordered_partitions(df, [key, *order_cols])
    row = F.struct(F.col(key).alias("key"), *value_cols)
    # One row per range: the last row of the nearest earlier range that has rows.
    carried = ordered.groupBy("_part").agg(F.max_by(row, "_row").alias("_last")).select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry")
    )
    previous = F.coalesce(F.lag(row).over(Window.partitionBy("_part").orderBy("_row")), F.col("_carry"))
    rows = ordered.join(F.broadcast(carried), "_part").withColumn("_previous", previous)
    same_key = F.col("_previous.key") == F.col(key)
    return rows.select(*df.columns, *[F.when(same_key, F.col(f"_previous.{c}")).alias(prefix + c) for c in value_cols])


def last_marked_in_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    marked: Column,
    value_cols: Sequence[str],
    prefix: str = "last_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: the value on the last earlier row of the same
    ``key`` for which ``marked`` is true, in ``order_cols`` order; NULL without such a row.

    Stacking two tables and marking the rows of one makes this an as-of join: each row of the
    other finds the last marked row before it, however far back and in whatever range.
    ``key`` is never NULL, and ``key`` and ``order_cols`` together are unique.
    """
    ordered = ordered_partitions(df, [key, *order_cols])
    row = F.struct(F.col(key).alias("key"), *value_cols)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the last marked row of all ranges before it.
    carried = ordered.groupBy("_part").agg(F.max_by(row, F.when(marked, F.col("_row"))).alias("_last")).select(
        "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    before = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last(F.when(marked, row), ignorenulls=True).over(before), F.col("_carry"))
    rows = ordered.join(F.broadcast(carried), "_part").withColumn("_found", found)
    same_key = F.col("_found.key") == F.col(key)
    return rows.select(*df.columns, *[F.when(same_key, F.col(f"_found.{c}")).alias(prefix + c) for c in value_cols])
