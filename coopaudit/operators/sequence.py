"""Gap-free numbering 1..n and running totals over a whole table.

``row_number()`` over an unpartitioned window moves every row into one task. Instead
the rows are range-partitioned on the full sort key (sampled boundaries, so even a
heavily repeated leading value is split across tasks as long as the full key is
unique), sorted inside each partition and materialized once with ``checkpoint`` to fix
partition boundaries. Each row's number is then its position inside its partition plus
the row count of all earlier partitions; that offset table has one row per partition,
so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def ordered_partitions(df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of the ``order_by`` key, each sorted; ``_part`` numbers the ranges
    in order. Written once with ``checkpoint``, so the ranges stay fixed when tasks are repeated."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )


def running_total(df: DataFrame, order_by: str, amount: str, total_col: str = "running_total") -> DataFrame:
    """Add the sum of ``amount`` over all rows up to and including each row, in the order of the
    unique column ``order_by``, as decimal(28,2)."""
    ordered = ordered_partitions(df, [order_by])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.withColumn("_within", F.sum(amount).over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(total_col, (F.col("_offset") + F.col("_within")).cast("decimal(28,2)"))
        .drop("_part", "_row", "_offset", "_within")
    )


def sequence_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    seq_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``seq_col`` numbering the rows 1..n in ``order_by`` order, with no gaps.

    Rows tied on the whole ``order_by`` key get distinct numbers in an arbitrary order.
    Needs a checkpoint folder (``spark.checkpoint.dir``) that every executor can reach.
    """
    ordered = ordered_partitions(df, order_by, partitions)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(seq_col, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )
