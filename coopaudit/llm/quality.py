"""Text quality learnt from overlapping heuristics, without any given label.

Several simple labellers each call a text good or bad, or abstain. Expectation-maximisation
estimates how often each labeller is right, from how they agree over the whole corpus, and
gives every combination of votes its probability of being good. Those probabilities train a
linear scorer over hashed word endings and shapes, which then scores every text, also where
all labellers abstain.

The corpus is reduced to one count per combination of votes (at most three to the power of
the number of labellers), so estimation costs the same at any size. The scorer learns from at
most about ``TRAINING_ROWS`` texts, chosen by a hash; documents are only scanned.

Defined results: null texts and texts without words are bad: score 0. Input columns are
kept; the new ones replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
HASHES = 1024
ROUNDS = 200
#: Weight of the presumption that labellers are right, as a share of the corpus.
PRESUMED = 0.01
GOOD, NONE, BAD = "+", "0", "-"
#: Votes of the labellers, in order: shouting, symbols, repetition, sentences, length, lines, tables, variety.
LABELLERS = 8
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
SYMBOLS = np.isin(np.arange(256), list(b"!%$&#*|<>{}[]=~^\\/_@+"))
STOPS = np.isin(np.arange(256), list(b".?!"))


def _alarm(value: float, bound: float) -> str:
    """Bad from a bound on, else good."""
    return BAD if value >= bound else GOOD


def measure(text: str | None) -> tuple[str, np.ndarray]:
    """The labellers' votes, and hashed endings and letter case of the words.

    Both work on the UTF-8 bytes: a word ends where white space follows."""
    found = np.zeros(HASHES)
    found[-1] = 1.0
    words = (text or "").split()
    count = len(words)
    if not count:
        return BAD * LABELLERS, found
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)
    space = SPACES[data]
    last = np.flatnonzero(~space[:-1] & space[1:])
    end, before, first = data[last], data[last - 1].astype(np.int64), data[np.flatnonzero(space[:-1] & ~space[1:]) + 1]
    capital = (first >= 65) & (first <= 90)
    codes = ((before * 256 + end) * 2 + capital) * 40_503 >> 4
    found[: HASHES - 2] = np.sqrt(np.bincount(codes % (HASHES - 2), minlength=HASHES - 2) / len(last))
    repeated = sum(map(eq, words, words[1:])) / count
    found[-2] = repeated

    upper = np.count_nonzero((data >= 65) & (data <= 90))
    lower = np.count_nonzero((data >= 97) & (data <= 122))
    lines = [line for line in text.split("\n") if line.strip()]
    enough = count >= 20
    stops = np.count_nonzero(STOPS[end]) / len(last)
    cast = [
        _alarm(upper / max(1, upper + lower), 0.4),
        _alarm(np.count_nonzero(SYMBOLS[end]) / len(last), 0.12),
        _alarm(repeated, 0.1) if enough else NONE,
        GOOD if 0.01 <= stops <= 0.3 else NONE,
        BAD if count < 2 else GOOD if enough else NONE,
        _alarm(1 - len(set(lines)) / len(lines), 0.4) if len(lines) >= 4 else NONE,
        _alarm(np.count_nonzero(SYMBOLS[data]) / len(data), 0.04),
        _alarm(1 - len(set(words)) / count, 0.7 if count < 2000 else 0.9) if enough else NONE,
    ]
    return "".join(cast), found


def estimate_labels(patterns: dict[str, int], rounds: int = ROUNDS) -> tuple[dict[str, float], list[dict]]:
    """Probability of good per combination of votes, and each labeller's behaviour.

    Starts from the belief that any bad vote means a bad text; then alternates between the behaviour of every labeller in
    each class and the probability of each combination. Abstaining tells nothing."""
    names = sorted(patterns)
    mass = np.array([patterns[n] for n in names], float)
    seen = np.array([[[v == k for k in (GOOD, BAD)] for v in n] for n in names], float)
    good = np.array([0.9 if BAD not in n else 0.1 for n in names])
    # A labeller is presumed right until the counts say otherwise.
    presumed = PRESUMED * mass.sum() * np.array([[0.9, 0.1], [0.1, 0.9]])
    for _ in range(rounds):
        share = (mass @ good + 1) / (mass.sum() + 2)
        rates = []
        for belief, prior in zip((good, 1 - good), presumed):
            counts = np.einsum("p,plk->lk", mass * belief, seen) + prior + 0.5
            rates.append(counts / counts.sum(1, keepdims=True))
        score = [np.log(p) + np.einsum("plk,lk->p", seen, np.log(r)) for p, r in ((share, rates[0]), (1 - share, rates[1]))]
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    behaviour = [{"good_if_good": float(a[0]), "bad_if_bad": float(b[1])} for a, b in zip(*rates)]
    return dict(zip(names, good.tolist())), behaviour


def train(rows: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic scorer on soft labels (accelerated gradient descent)."""
    rows, good = rows.astype(np.float32), good.astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    pace = np.float32(4.0 / max(1e-9, np.linalg.norm(rows, axis=1).max() ** 2))
    for step in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30)))
        moved = ahead + pace * (rows.T @ (good - chance) / np.float32(len(rows)) - np.float32(1e-5) * ahead)
        ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
        weights = moved
    return weights


def fit(df: DataFrame, text: str = "text", spread: str = "doc_id") -> tuple[np.ndarray, dict[str, float]]:
    """Weights of the scorer and the probability of each combination of votes."""

    @F.arrow_udf("string")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t)[0] for t in texts.to_pylist()], pa.string())

    counts = df.select(voted(F.col(text)).alias("votes")).groupBy("votes").count().collect()
    patterns = {r["votes"]: r["count"] for r in counts}
    if not patterns:
        return np.zeros(HASHES), {}
    beliefs, _ = estimate_labels(patterns)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t) for t in batch.column("text").to_pylist()]
            packed = [found.astype(np.float32).tobytes() for _, found in rows]
            yield pa.RecordBatch.from_arrays([pa.array([cast for cast, _ in rows], pa.string()), pa.array(packed, pa.binary())], ["votes", "features"])

    share = int(min(1.0, TRAINING_ROWS / sum(patterns.values())) * 1_000_000)
    chosen = df.where(F.pmod(F.xxhash64(spread), F.lit(1_000_000)) < max(1, share)).select(F.col(text).alias("text"))
    rows = chosen.mapInArrow(sample, "votes string, features binary").collect()
    if not rows:
        return np.zeros(HASHES), beliefs
    vectors = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    return train(vectors, np.array([beliefs.get(r["votes"], 0.5) for r in rows])), beliefs


def score(df: DataFrame, model: tuple[np.ndarray, dict[str, float]], text: str = "text") -> DataFrame:
    """Add ``quality`` (probability of good) and ``weak_label``, the labellers' own estimate."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<quality:double,weak_label:double>")
    def scored(texts: pa.Array) -> pa.Array:
        weights, beliefs = shared.value
        good, weak = [], []
        for t in texts.to_pylist():
            cast, found = measure(t)
            good.append(float(1 / (1 + np.exp(-np.clip(found @ weights, -30, 30)))) if t and t.strip() else 0.0)
            weak.append(beliefs.get(cast))
        return pa.StructArray.from_arrays([pa.array(good, pa.float64()), pa.array(weak, pa.float64())], ["quality", "weak_label"])

    return df.withColumn("_scored", scored(F.col(text))).withColumns({n: F.col("_scored")[n] for n in ("quality", "weak_label")}).drop("_scored")
