"""Prepares a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before it
kept, and returns documents again; the last returns their token ids. ``root`` holds the
side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopaudit.llm import bpe, decontamination, jobs, near_duplicates, pii, toxicity
from coopaudit.sources.storage import shared_path


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the nearest labelled examples call toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~jobs.held_out(F.col("doc_id")))
    index = toxicity.fit(docs, labels)
    # Packed, the documents' own columns can't clash with those of the score.
    packed = docs.select("text", F.struct(*docs.columns).alias("document"))
    return toxicity.score(packed, index).where(F.col("score") < jobs.TOXIC_FROM).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near copies, one with the smallest id.

    Of several rows with that id, the one with the smallest row key stays; of rows that also
    repeat the text, the first by all columns, written as text."""
    rows = near_duplicates.group_near_duplicates(docs).checkpoint()
    first = rows.where("kept").groupBy("group_key", "doc_id", "row_key").agg(F.count(F.lit(1)).alias("held"))
    # Most groups have a single row with the smallest id, which stays where it is.
    several = first.groupBy("group_key").agg(F.min("row_key").alias("chosen"), F.sum("held").alias("held")).where("held > 1")
    tied = first.join(several.select("group_key", "chosen"), "group_key").checkpoint()
    keys = lambda found: found.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    own_key = near_duplicates.row_key(F.col("doc_id"), F.col("text"))
    same = (own_key == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    single = docs.join(keys(rows.where("NOT kept")).unionByName(keys(tied)), same, "left_anti")
    row = F.struct(*docs.columns)
    repeated = docs.join(keys(tied.where("row_key = chosen")), same, "left_semi")
    return single.unionByName(repeated.groupBy("doc_id", own_key).agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that contain a test item, exact or edited."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaking = leaks.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(leaking, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by surrogates and brings ``n_chars`` up to date."""
    clean = pii.replace_personal_data(docs, jobs.surrogate_key(spark))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, in place of its text."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("token_ids")).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written below the shared folder."""
    root = root.rstrip("/")
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
