"""The operators over stored tables (``<root>/<table>.parquet``), with production settings.

Each function takes ``(spark, root)`` and returns a DataFrame with one row per input row.
Digests stand for outputs that are too large to keep beside a report.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopaudit.llm import bpe, decontamination, language, near_duplicates, pii, quality, secret_scan, sharding, toxicity, vector_codes, vector_duplicates, warc
from coopaudit.sources.storage import shared_path


#: Setting of the session that holds the secret key of the surrogates.
KEY_SETTING = "spark.coopaudit.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The key set on the session, for surrogates that stay the same from run to run; without
    one, a key that nobody knows, drawn for this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text and decode it again; digests of the ids and of the decoded text."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes."""
    documents = _table(spark, root, "documents").select(
        "doc_id",
        sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    sizes = sharding.slot_sizes(documents.select(sharding.virtual_slot(F.col("doc_id")).alias("slot"), "size"))
    placed = sharding.assign(documents, sharding.plan_map(sizes, shards))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find credentials in every text; counts and positions per document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(documents).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_text(F.col("known")), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every test item of ``benchmark`` that a document contains, exact or edited."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as compressed web archives, then read the archives back."""
    folder = shared_path(spark, "web-archives", uuid.uuid4().hex)
    archives = warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, archives, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem",
    )


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates of the same type."""
    return pii.replace_personal_data(_table(spark, root, "documents"), surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose word shingles are nearly equal; one of each group is kept."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


TOXIC_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing and never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_index(spark: SparkSession, root: str) -> toxicity.ExampleIndex:
    """The labelled examples of ``documents``, without those held out."""
    labels = _table(spark, root, "labels")
    return toxicity.fit(_table(spark, root, "documents"), labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, with the nearest examples as evidence."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.score(documents, toxicity_index(spark, root)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "neighbours", "marked_terms",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; those at 0.5 or more are kept."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return quality.score(documents, quality.fit(documents)).select(
        "doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"), "weak_label",
    )


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link nearly equal embeddings of one label; one vector of each group is kept."""
    return vector_duplicates.link_vectors(_table(spark, root, "embeddings"))


#: Labels whose totals are sent to every executor; more are joined by shuffling.
BROADCAST_LABELS = 100_000


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding by learnt codebooks, with its error and that of its label."""
    embeddings = _table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.fit(embeddings)
    coded = vector_codes.encode(embeddings, codebooks).select("vec_id", "label", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")).checkpoint()
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(codebooks)).alias("codebooks_sha256"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is never learnt from."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(documents.where(~apart))
    return language.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous",
    )
