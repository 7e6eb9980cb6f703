"""National-ID handling.

IDs arrive as text from several systems: with surrounding spaces, leading zeros, a
trailing ``.0`` left by a spreadsheet, or junk such as ``N/A``. Records from different
sources only match after the same normalization, applied here as one JVM-side
expression (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable ID: digits, optionally followed by a decimal point and only zeros.
READABLE_ID = r"^[0-9]+(\.0+)?\z"


def normalize_id(raw: Column | str) -> Column:
    """Trim spaces, accept ``digits[.000]``, drop leading zeros; anything else is NULL.

    ``' 0012.0 '`` gives ``'12'``, ``'000'`` gives ``'0'``; ``'12.5'``, ``'AB1'``, ``''``
    and ``'N/A'`` give NULL.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    trimmed = F.trim(raw)
    digits = F.regexp_extract(trimmed, r"^([0-9]+)", 1)
    return F.when(trimmed.rlike(READABLE_ID), F.regexp_replace(digits, r"^0+(?=[0-9])", ""))


def id_outcome(raw: Column | str) -> Column:
    """``'clean'`` when the raw value is already normal, ``'normalized'`` when it
    normalizes to something else, ``'invalid'`` when it does not normalize (NULL included)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    normal = normalize_id(raw)
    return (
        F.when(normal.isNull(), F.lit("invalid"))
        .when(raw == normal, F.lit("clean"))
        .otherwise(F.lit("normalized"))
    )


def id_sort_key(normal_id: Column | str) -> Column:
    """Numeric order of normalized IDs without a numeric cast: a shorter digit string
    is a smaller number, and equal lengths compare as text."""
    normal_id = F.col(normal_id) if isinstance(normal_id, str) else normal_id
    return F.struct(F.length(normal_id).alias("digits"), normal_id.alias("value"))
