"""Rule evaluation with explicit NULL handling.

A comparison with a missing operand is unknown in SQL. Review rules must decide what
unknown means — for "row passes" it means no, so a member who never paid is reported
instead of silently vanishing from a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holds(cond: Column) -> Column:
    """True only when ``cond`` is known to be true."""
    return F.coalesce(cond, F.lit(False))


def fails(cond: Column) -> Column:
    """True when ``cond`` is false or unknown."""
    return ~holds(cond)


def drop_where(df: DataFrame, cond: Column) -> DataFrame:
    """Delete rows where ``cond`` is true; rows where it is unknown stay."""
    return df.where(~holds(cond))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (unknown included)."""
    return F.when(holds(cond), F.lit(1)).otherwise(F.lit(0)).cast("int")


def first_failed(rules: list[tuple[Column, str]]) -> Column:
    """Label of the first rule, in order, that does not hold; NULL when all hold."""
    expr = None
    for cond, label in rules:
        expr = (F.when if expr is None else expr.when)(fails(cond), F.lit(label))
    return expr
