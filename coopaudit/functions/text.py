"""Text helpers: messages and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_message(template: str, *cols: Column) -> Column:
    """Fill a ``%s`` template with row values printed as Spark prints them: money with
    its two decimals, ISO dates, ``null`` for a missing value. Never a double."""
    return F.format_string(template, *[c.cast("string") for c in cols])


def split_items(list_col: Column, sep: str = ",") -> Column:
    """Items of a delimited list, trimmed, in list order, with empty items kept as ``''``."""
    return F.transform(F.split(list_col, sep), lambda item: F.trim(item))


def non_empty_items(list_col: Column, sep: str = ",") -> Column:
    """Items of a delimited list, trimmed, empty ones skipped, list order kept."""
    return F.filter(split_items(list_col, sep), lambda item: item != F.lit(""))
