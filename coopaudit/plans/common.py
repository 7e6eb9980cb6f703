"""Building blocks shared by the reports: output conformance and common lookups."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coopaudit import config
from coopaudit.functions import normalize_id
from coopaudit.operators import one_copy
from coopaudit.sources import Tables

_FIELD = re.compile(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|array<\w+>|\w+)")


def columns_of(spec: str) -> list[tuple[str, str]]:
    """Parse ``"name type, name type"`` into pairs."""
    return _FIELD.findall(spec)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def data_type(name: str) -> T.DataType:
    """The Spark type of a type name used in column specs."""
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    array = re.fullmatch(r"array<(\w+)>", name)
    if array:
        return T.ArrayType(data_type(array.group(1)))
    return _SIMPLE_TYPES[name]


def schema_of(spec: str) -> T.StructType:
    """A ``StructType`` from ``"name type, name type"``."""
    return T.StructType([T.StructField(name, data_type(dtype), True) for name, dtype in columns_of(spec)])


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the report's columns in order, cast to their declared types.

    A report keeps a fixed schema even when no row is flagged.
    """
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns_of(spec)])


def collapse_copies(t: Tables, table: str, df: DataFrame, key: str | list[str], after_join: bool = False) -> DataFrame:
    """Collapse repeated copies of ``table``'s rows in ``df`` (derived from that table by
    filters, projections and joins that keep one row per input row), unless the catalog
    declares the table free of repeats. Set ``after_join`` when ``df`` comes out of a join on
    another column than ``key`` (see ``one_copy``)."""
    return df if t.is_unique(table) else one_copy(df, key, after_join)


def movements_once(t: Tables, *conds: Column, cols: Iterable[str] | None = None) -> DataFrame:
    """Movements matching ``conds`` with repeated copies of a movement_id collapsed.

    Filters and the projection run before the de-duplication shuffle; copies are exact,
    so every copy passes or fails a filter alike.
    """
    mv = t.movements
    for c in conds:
        mv = mv.where(c)
    if cols is not None:
        mv = mv.select(*cols)
    return collapse_copies(t, "movements", mv, "movement_id")


def ledger_once(t: Tables, *cols: str) -> DataFrame:
    """The columns ``cols`` of the ledger lines with repeated copies of a line_id collapsed,
    plus the line_id and the normalized ID. Only these columns reach the shuffle."""
    lines = t.ledger_lines.select("line_id", "identification", *cols)
    return collapse_copies(t, "ledger_lines", lines, "line_id").withColumn("norm_id", normalize_id("identification"))


def product_ids(t: Tables, cond: Column) -> DataFrame:
    """Product ids matching a condition on the product catalog."""
    return t.products.where(cond).select("product_id")


def accounts_of_products(t: Tables, cond: Column) -> DataFrame:
    """Accounts whose product matches ``cond`` (a semi join against the catalog)."""
    return t.deposit_accounts.join(product_ids(t, cond), "product_id", "left_semi")


def contribution_accounts(t: Tables) -> DataFrame:
    return accounts_of_products(t, F.col("classification") == config.CONTRIBUTIONS_CLASS)


def ordinary_holders(t: Tables) -> DataFrame:
    """Distinct normalized IDs of members with an active ordinary-contribution account."""
    holders = accounts_of_products(t, F.col("product_name") == config.ORDINARY_CONTRIBUTIONS).where(
        F.col("status") == config.ACTIVE
    )
    return (
        t.members.join(holders.select("member_id"), "member_id", "left_semi")
        .select(normalize_id("identification").alias("holder_id"))
        .where(F.col("holder_id").isNotNull())
        .distinct()
    )
