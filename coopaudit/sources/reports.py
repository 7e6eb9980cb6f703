"""Report and batch writers.

Reports are datasets (Parquet folders) under a dated path, so a review can be re-run for
the same window and simply replaces its own output. Posting batches are headerless CSV
files in a fixed column order, as the core banking upload expects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_name(start: dt.date | str, end: dt.date | str) -> str:
    """Folder name of a review window, for example ``2024-10-01_2024-12-31``."""
    return f"{start}_{end}"


def write_report(df: DataFrame, root: str, name: str, label: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``<root>/<name>/<label>``, replacing an earlier run for the same label.
    Returns the path written."""
    path = f"{root.rstrip('/')}/{name}/{label}"
    df.write.mode("overwrite").format(fmt).option("header", "true").save(path)
    return path


def write_posting_batch(df: DataFrame, path: str, order_col: str = "seq") -> str:
    """Write a headerless comma-separated batch in the DataFrame's column order, sorted by
    ``order_col`` (a range-partitioned sort: part files follow each other in order)."""
    df.orderBy(order_col).write.mode("overwrite").option("header", "false").csv(path)
    return path


def status_rows(counts: dict[str, DataFrame], note: str) -> DataFrame:
    """One status row per review: its finding count and a note when it found nothing.

    ``counts`` maps a review name to a one-row DataFrame with a ``finding_count`` column.
    """
    rows = None
    for review, count_df in counts.items():
        row = count_df.select(F.lit(review).alias("review"), F.col("finding_count").cast("bigint"))
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn("note", F.when(F.col("finding_count") == 0, F.lit(note)))
