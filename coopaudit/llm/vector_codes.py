"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components become integers (``floor(SCALE * x)``), vectors are cut into equal consecutive
parts, and every part position gets a codebook of at most ``ENTRIES`` integer entries. The
codebooks start as the parts of the vectors with the smallest ids. In each round, every part
goes to its nearest entry, and every entry moves to the rounded-down mean of its parts.

All distances are exact. Dot products run as float64 matrix products over limbs, pieces of the
integers small enough to keep every sum below 2^53, and are put together again in 64-bit
integers. So ties are real ties, the first of the nearest entries wins, and results don't
depend on how the rows are dealt out. Only the codebooks travel: their sums are added up per
task and entry before a shuffle, and each round scans the vectors without moving them.

Defined results: vectors that are null or empty or hold null or non-finite components are left
out, as are those of another length than the first vector that the parts divide evenly. Ids
may repeat; null ids come last in the start order. Integers beyond the range where squared
distances fit 64 bits (about 131,000 as a component of a 64-dimensional vector) count as its
ends. With fewer vectors than entries the codebooks are shorter. An empty table gives no
codes. Input columns are kept; ``code`` and ``error`` replace columns of the same name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors compared with a codebook at once, which bounds the size of a distance table.
SLICE = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pieces of ``bits`` bits, the lowest first; the last one carries the sign."""
    pieces = []
    while values.size and np.abs(values).max() >= 1 << bits:
        pieces.append(values & ((1 << bits) - 1))
        values = values >> bits
    return [*pieces, values]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with the rows of ``b``, exact for results of 64 bits."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = [piece.astype(float).T for piece in limbs(b, bits)]
    for i, left in enumerate(limbs(a, bits)):
        for j, other in enumerate(right):
            total += (left.astype(float) @ other).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for every row, and the squared distance to it."""
    distance = (codebook * codebook).sum(1) - 2 * exact_products(parts, codebook)
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(parts)), entry] + (parts * parts).sum(1)


def integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as an array (vector, part, position) of integers."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    length = len(values) // len(vectors)
    most = float(1 << ((62 - (length - 1).bit_length()) // 2 - 1))
    return np.clip(values, -most, most).astype(np.int64).reshape(len(vectors), parts, -1)


def usable(vector: Column, length: int | None = None, parts: int = PARTS) -> Column:
    """Whether a vector can get a code."""
    fits = (F.size(vector) == length) if length is not None else (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fits & finite, F.lit(False))


def fit(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (part, entry, position)."""
    start = df.where(usable(F.col(vector), parts=parts)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    # The first vector sets the length of all.
    ordered = [F.col("id").asc_nulls_last(), "vector"]
    first = start.orderBy(*ordered).select(F.size("vector").alias("n")).first()
    if first is None:
        return np.zeros((parts, 0, 0), np.int64)
    start = start.where(F.size("vector") == first["n"])
    chosen = [r["vector"] for r in start.orderBy(*ordered).limit(entries).collect()]
    codebooks = integers(pa.array(chosen, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(start.select("vector"), codebooks)
    return codebooks


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                rows = integers(batch.column(0).slice(low, SLICE), len(books))
                for part, book in enumerate(books):
                    entry = nearest(rows[:, part], book)[0]
                    order = np.argsort(entry, kind="stable")
                    used, at = np.unique(entry[order], return_index=True)
                    sums[part, used] += np.add.reduceat(rows[order, part], at)
                    counts[part] += np.bincount(entry, minlength=len(book))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "count", "sums"],
        )

    totals = (
        vectors.mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
        .groupBy("part", "entry")
        .agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(codebooks.shape[2])]).alias("sums"))
    )
    moved = codebooks.copy()
    for row in totals.collect():  # at most one row per codebook entry
        moved[row["part"], row["entry"]] = np.array(row["sums"]) // row["count"]
    shared.unpersist()
    return moved


def encode(df: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """The rows with usable vectors, with ``code`` (two hex digits a part) and ``error``, the
    squared distance between the integers and the entries that stand for them."""
    shared = df.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code:string,error:long>")
    def coded(vectors: pa.Array) -> pa.Array:
        books, codes, errors = shared.value, [], []
        for low in range(0, len(vectors), SLICE):
            rows = integers(vectors.slice(low, SLICE), len(books))
            found = [nearest(rows[:, part], book) for part, book in enumerate(books)]
            codes += [bytes(code).hex() for code in np.stack([entry for entry, _ in found], 1).astype(np.uint8)]
            errors.append(sum(distance for _, distance in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors) if errors else [], pa.int64())], ["code", "error"])

    length = codebooks.shape[0] * codebooks.shape[2] or -1
    rows = df.where(usable(F.col(vector), length)).withColumn("_coded", coded(F.col(vector)))
    return rows.withColumns({n: F.col("_coded")[n] for n in ("code", "error")}).drop("_coded")


def decode(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, bytes.fromhex(code))]) / SCALE


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
