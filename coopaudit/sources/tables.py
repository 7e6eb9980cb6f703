"""A catalog of the cooperative's tables as lazily read DataFrames.

Every report function takes a :class:`Tables` and reads only the tables (and, through
Catalyst's column pruning, only the columns) it needs. The same catalog can be backed by
Parquet files, JDBC extracts or in-memory frames built by tests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from coopaudit.sources.schemas import TABLE_SCHEMAS


class Tables:
    """Named DataFrames, read on first use and reused afterwards.

    ``unique`` names tables known to hold each key once (for example the clean movement
    table written by the movement load). Reports skip collapsing repeated copies of those
    tables, which saves a shuffle of the largest table per report.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame], unique: Iterable[str] = ()):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self.unique = frozenset(unique)

    @classmethod
    def parquet(
        cls,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, str] | None = None,
        unique: Iterable[str] = (),
    ) -> "Tables":
        """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of files);
        ``paths`` points single tables elsewhere, such as a cleaned, date-partitioned
        movement table (whose date filters then prune whole partitions)."""
        root = root.rstrip("/")
        paths = dict(paths or {})
        return cls(spark, lambda name: spark.read.parquet(paths.get(name, f"{root}/{name}.parquet")), unique)

    @classmethod
    def jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] | None = None,
        partitioning: Mapping[str, tuple[str, int | str, int | str, int]] | None = None,
    ) -> "Tables":
        """Tables read from a database over JDBC.

        ``table_names`` maps a table to its database name (or an aliased subquery), and
        ``partitioning`` maps a table to ``(column, lower, upper, partitions)`` so it is read
        by parallel range queries. Filters of a report (review windows, statuses) are pushed
        into each range query by Spark.
        """
        from coopaudit.sources.database import read_table

        names = dict(table_names or {})
        parts = dict(partitioning or {})

        def load(name: str) -> DataFrame:
            column, lower, upper, count = parts.get(name, (None, None, None, None))
            return read_table(spark, url, names.get(name, name), dict(properties or {}), column, lower, upper, count)

        return cls(spark, load)

    def is_unique(self, name: str) -> bool:
        """Whether table ``name`` holds each key once, so repeated copies need no collapsing."""
        return name in self.unique

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables given as DataFrames, for example rows built in a test or a JDBC extract."""
        def missing(name: str) -> DataFrame:
            schema = TABLE_SCHEMAS.get(name)
            if schema is None:
                raise KeyError(f"no table named {name!r}")
            return spark.createDataFrame([], schema)

        tables = cls(spark, missing)
        tables._frames.update(frames)
        return tables

    def table(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            frame = self._loader(name)
            self._frames[name] = frame
        return frame

    def with_table(self, name: str, frame: DataFrame, unique: bool = False) -> "Tables":
        """A copy of this catalog with ``name`` replaced by ``frame``, which holds each key once if
        ``unique``."""
        copy = Tables(self.spark, self._loader, self.unique | {name} if unique else self.unique)
        copy._frames = {**self._frames, name: frame}
        return copy

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
