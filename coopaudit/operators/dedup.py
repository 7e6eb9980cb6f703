"""De-duplication and current-version selection.

Exports repeat rows: movements and ledger lines arrive more than once with the same
key, and loan positions are restated by later rows. Both operators are one hash
aggregation with a map-side partial step, so a key that repeats many times (or a hot
key) is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_copy(df: DataFrame, key: str | Sequence[str], after_join: bool = False) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing the key are exact copies.

    Because the copies are equal in every column, de-duplicating whole rows keeps exactly
    one row per key. Whole-row ``distinct`` runs as a hash aggregation with a map-side
    partial step; a key-only ``dropDuplicates`` would instead sort every row, since
    Spark's hash aggregation cannot buffer the ``first`` value of a text column.
    Apply it after filters and projections: every copy passes or fails a filter alike,
    and fewer, narrower rows make a cheaper shuffle.

    With ``after_join`` the rows are first spread by ``key``. Spark would otherwise remove
    copies in the partitions that a join on another column left behind, and a hot value of
    that column would keep all its rows in one task.
    """
    keys = [key] if isinstance(key, str) else key
    return df.repartition(*keys).distinct() if after_join else df.distinct()


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    versions_alias: str | None = None,
) -> DataFrame:
    """The row with the greatest ``version_col`` per key (the current version).

    Rows tied on the greatest version must be copies; any of them is returned. Each column
    is taken with its own ``max_by``: with copies on ties that is the same row, and for
    fixed-width columns (numbers, dates, timestamps) Spark can then aggregate by hashing
    instead of sorting every row. With ``versions_alias`` the number of distinct versions
    seen is added.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [
        (F.max(version_col) if c == version_col else F.max_by(c, F.col(version_col))).alias(c)
        for c in others
    ]
    if versions_alias:
        aggs.append(F.count_distinct(version_col).alias(versions_alias))
    return df.groupBy(*keys).agg(*aggs)
