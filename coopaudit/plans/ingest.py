"""Loading exports into clean tables: validation, quarantine, de-duplication and merges.

Every load adds what its table does not hold yet and leaves the rest alone, so exports may
overlap, arrive in any order and be loaded again. Spark's commit protocol only publishes a
job's files when the whole job succeeds: a stopped run is resumed by running it again.
Only the partitions that an export's dates fall in are read to find out what is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopaudit.functions import normalize_id
from coopaudit.operators import latest_version, one_copy
from coopaudit.plans.common import conform
from coopaudit.sources.schemas import LEDGER_LINES, LOAN_POSITIONS, MOVEMENTS

MOVEMENT_TABLE = (
    "movement_id bigint, account_id bigint, branch_id bigint, channel string, document_type string, voucher string, "
    "document_number string, movement_date date, recorded_at timestamp_ntz, description string, movement_type string, "
    "amount decimal(18,2), opening_balance decimal(18,2), closing_balance decimal(18,2), frozen_amount decimal(18,2)"
)


def by_date_ranges(df: DataFrame, date_col: str, key: str) -> DataFrame:
    """Range-partition rows on (date, key) before a write partitioned by date.

    Each task then holds a contiguous run of dates, so a date folder gets one or two
    files instead of one per task; a date with very many rows still spreads over several
    tasks because the key breaks it into ranges.
    """
    return df.repartitionByRange(F.col(date_col), F.col(key))


def only_new(existing: DataFrame | None, rows: DataFrame, key: Sequence[str], partition_col: str) -> DataFrame:
    """The ``rows`` whose ``key`` the ``existing`` table lacks.

    Rows sharing a key share their partition, a day or a month: so the dates of ``rows``, as many as
    the calendar has at most, limit which partitions of the table are read."""
    if existing is None:
        return rows
    dates = [r[0] for r in rows.select(partition_col).distinct().collect()]
    touched = F.col(partition_col).isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col(partition_col).isNull()
    return rows.join(existing.where(touched).select(*key), list(key), "left_anti")


def first_arrival(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key, the first by ``order``, also where rows sharing a key differ."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row")).select(key, "_row.*")


def quarantine_folder(quarantine_path: str, export_path: str) -> str:
    """The part of the quarantine that belongs to one export; loading it again replaces it."""
    name = export_path.rstrip("/").rsplit("/", 1)[-1]
    return f"{quarantine_path.rstrip('/')}/export={name}-{hashlib.sha1(export_path.rstrip('/').encode()).hexdigest()[:10]}"


def movement_problems():
    """Validation of an export row: the reason it is bad, or NULL for a good row."""
    return (
        F.when(F.col("known_account").isNull(), F.lit("unknown account"))
        .when(~F.coalesce(F.col("movement_type").isin("C", "D"), F.lit(False)), F.lit("movement type not C or D"))
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("amount not positive"))
    )


def ingest_movement_export(
    spark: SparkSession,
    export_path: str,
    accounts: DataFrame,
    table_path: str,
    quarantine_path: str,
    export_format: str = "parquet",
) -> DataFrame:
    """Load a movement export into the clean movement table, partitioned by movement_date.

    The export is read with the declared schema. Rows with an unknown account, a movement
    type other than C/D or a non-positive amount go to quarantine with a reason. Good rows
    sharing a movement_id are one movement, and movements that the table holds already are not
    added again. Returns the clean table.
    """
    raw = spark.read.schema(MOVEMENTS).format(export_format).load(export_path)
    known = accounts.select(F.col("account_id").alias("known_account")).distinct()
    checked = (
        raw.join(known, F.col("account_id") == F.col("known_account"), "left")
        .withColumn("reason", movement_problems())
        .drop("known_account")
    )
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_folder(quarantine_path, export_path))
    good = first_arrival(checked.where(F.col("reason").isNull()).drop("reason"), "movement_id", "recorded_at")
    new = only_new(_read_or_none(spark, table_path, MOVEMENTS), good, ["movement_id"], "movement_date")
    by_date_ranges(new, "movement_date", "movement_id").write.mode("append").partitionBy("movement_date").parquet(table_path)
    return conform(spark.read.schema(MOVEMENTS).parquet(table_path), MOVEMENT_TABLE)


LEDGER_TABLE = (
    "line_id bigint, raw_identification string, identification string, account_code bigint, document_number string, "
    "posting_date date, debit decimal(18,2), credit decimal(18,2), description string"
)


def ingest_ledger_export(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    quarantine_path: str,
    export_format: str = "parquet",
) -> DataFrame:
    """Load the sub-ledger export with normalized member IDs.

    Lines whose ID cannot be read go to quarantine; repeated copies of a line are
    collapsed, and lines of earlier exports stay. The table is partitioned by posting month,
    since the sub-ledger has few lines a day. Returns the cleaned ledger table.
    """
    raw = spark.read.schema(LEDGER_LINES).format(export_format).load(export_path)
    lines = raw.withColumnRenamed("identification", "raw_identification").withColumn(
        "identification", normalize_id("raw_identification")
    )
    unreadable = lines.where(F.col("identification").isNull()).withColumn("reason", F.lit("unreadable identification"))
    unreadable.write.mode("overwrite").parquet(quarantine_folder(quarantine_path, export_path))
    clean = conform(one_copy(lines.where(F.col("identification").isNotNull()), "line_id"), LEDGER_TABLE)
    clean = clean.withColumn("posting_month", F.date_trunc("month", "posting_date").cast("date"))
    schema = clean.schema
    new = only_new(_read_or_none(spark, table_path, schema), clean, ["line_id"], "posting_month")
    by_date_ranges(new, "posting_month", "line_id").write.mode("append").partitionBy("posting_month").parquet(table_path)
    return conform(spark.read.schema(schema).parquet(table_path), LEDGER_TABLE)


CURRENT_POSITIONS = (
    "loan_id bigint, position_date date, days_overdue int, overdue_instalments int, balance decimal(18,2), "
    "amount_to_current decimal(18,2), recorded_at timestamp_ntz, versions bigint"
)

POSITION_VERSION_KEY = ["loan_id", "position_date", "recorded_at"]


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge_loan_positions(spark: SparkSession, updates: DataFrame, history_path: str) -> DataFrame:
    """Merge month-end positions into the position history and return the current positions.

    The history keeps each distinct version (loan, month end, recorded_at) once; a merge
    appends only versions not seen before, so merging the same rows again, or the rows in
    any split and order, leaves the same history. The current position of a loan and month
    is its latest version, so an older restatement never replaces a newer one.
    """
    versions = one_copy(conform(updates, _POSITION_COLUMNS), POSITION_VERSION_KEY)
    existing = _read_or_none(spark, history_path, LOAN_POSITIONS)
    new = only_new(existing, versions, POSITION_VERSION_KEY, "position_date")
    new.write.mode("append").partitionBy("position_date").parquet(history_path)
    history = spark.read.schema(LOAN_POSITIONS).parquet(history_path)
    current = latest_version(history, ["loan_id", "position_date"], "recorded_at", versions_alias="versions")
    return conform(current, CURRENT_POSITIONS)


_POSITION_COLUMNS = (
    "loan_id bigint, position_date date, days_overdue int, overdue_instalments int, balance decimal(18,2), "
    "amount_to_current decimal(18,2), recorded_at timestamp_ntz"
)
