"""Extracts from the operational database over JDBC.

Reads are split into parallel range reads on a numeric or date column, and review
windows are applied as typed DataFrame filters, which Spark pushes into each range
query's ``WHERE`` clause. SQL run inside Spark takes named parameters bound by Spark
instead of values pasted into the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table (or an aliased subquery ``(SELECT ...) t``) as a DataFrame,
    read by ``num_partitions`` parallel range queries when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def extract_window(
    spark: SparkSession,
    url: str,
    table: str,
    date_column: str,
    start: dt.date,
    end: dt.date,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Rows of ``table`` with ``date_column`` in ``[start, end]``, read as parallel date ranges.

    The typed filter reaches the database as a pushed-down predicate of every range query.
    """
    df = read_table(spark, url, table, properties, date_column, start.isoformat(), end.isoformat(), num_partitions)
    return df.where(F.col(date_column).between(F.lit(start), F.lit(end)))


def parameterized_query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run Spark SQL with named parameters (``:start``, ``:end``) bound by Spark."""
    return spark.sql(sql, args=params)
