"""The language of texts by error-correcting output codes.

Every language gets a codeword of bits. For each bit, a linear classifier over hashed letter
groups (one to three bytes of the lower-case text, so every script works) predicts whether a
text's language has it. Decoding picks the language whose codeword loses least. Each bit counts
as much as its classifier could be relied on for that language: a few wrong bits are outvoted
by the others. Texts whose two nearest codewords lose almost alike are flagged as ambiguous.

The classifiers learn from at most about ``EXAMPLES`` texts, an equal share of each language,
chosen by a hash of the text, so that the model has a fixed size at any data size. Documents are
only scanned, and always whole.

Defined results: null texts and texts without a letter are ``und`` with score 0, as is every
text if nothing could be learnt. With a single known language, every other text gets that one.
Rows without a language are not learnt from. Input columns are kept; ``language``, ``score``
and ``ambiguous`` replace columns of the same name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = 6_000
HASHES = 4096
#: Up to so many languages, codewords hold every way to split the languages in two.
ALL_SPLITS = 5
#: Bits per doubling of the number of languages, above that.
BITS = 12
#: Least lead of the nearest codeword over the next, as a share of all bits.
LEAST_LEAD = 0.1
#: Characters counted at once; longer texts are counted piece by piece.
PIECE = 1 << 20
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")
#: Bytes that stay: lower-case letters and everything outside ASCII; others end a word.
KEPT = np.where((np.arange(256) >= 128) | (np.arange(256) >= 97) & (np.arange(256) <= 122), np.arange(256), 32).astype(np.int64)


def letter_groups(text: str) -> np.ndarray:
    """Hashed groups of one to three bytes, as roots of their shares; the norm is 1."""
    counts = np.zeros(HASHES)
    lower = text.lower()
    for low in range(0, len(lower), PIECE):
        data = KEPT[np.frombuffer(f" {lower[low : low + PIECE]} ".encode("utf-8", "replace"), np.uint8)]
        data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]  # one space between words
        pairs = data[:-1] * 256 + data[1:]
        for groups in (data[1:-1], pairs, pairs[:-1] * 256 + data[2:]):
            counts += np.bincount((groups * 2_654_435_761 >> 11) % HASHES, minlength=HASHES)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; all rows differ in many bits."""
    if languages <= ALL_SPLITS:
        splits = range(1 << max(0, languages - 1))
        bits = [[1 if not row or n >> (row - 1) & 1 else -1 for n in splits] for row in range(languages)]
        return np.array(bits, float).reshape(languages, len(splits))[:, :-1]  # the last split puts all on one side
    draw, best = np.random.default_rng(7), None
    length = BITS * math.ceil(math.log2(languages))
    for _ in range(200):
        code = np.where(np.argsort(draw.random((length, languages)), axis=1) < languages // 2, 1.0, -1.0).T
        likeness = (code @ code.T - 2 * length * np.eye(languages)).max()
        if best is None or likeness < best[0]:
            best = likeness, code
    return best[1]


@dataclass
class LanguageModel:
    names: list[str]
    code: np.ndarray
    #: Classifier weights (group, bit).
    weights: np.ndarray
    #: How much each bit counts for each language; rows add up to 1.
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted loss of every language for rows of bit margins."""
        return np.stack([np.logaddexp(0, -margins * word) @ trust for word, trust in zip(self.code, self.trust)], 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether another one is about as near."""
        if not self.names or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        if len(self.names) == 1:
            return self.names[0], 1.0, False
        losses = self.losses((letter_groups(text) @ self.weights)[None])[0]
        order = np.argsort(losses, kind="stable")
        chances = np.exp(-self.code.shape[1] * (losses - losses[order[0]]))
        return self.names[order[0]], float(1 / chances.sum()), bool(losses[order[1]] - losses[order[0]] < LEAST_LEAD)


def train(rows: np.ndarray, bits: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of one logistic classifier per column of ``bits`` (accelerated gradient descent)."""
    rows, wanted = rows.astype(np.float32), (bits > 0).astype(np.float32)
    weights = ahead = np.zeros((rows.shape[1], bits.shape[1]), np.float32)
    for step in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30)))
        # Rows have norm 1, so a pace of 4 is safe.
        moved = ahead + np.float32(4) * (rows.T @ (wanted - chance) / np.float32(len(rows)) - np.float32(1e-5) * ahead)
        ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
        weights = moved
    return weights


def fit(df: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages named in ``lang`` from their texts."""
    known = df.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = EXAMPLES / max(1, len(counts))
    rates = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, share / n))]) if counts else None

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, letter_groups(t).astype(np.float16).tobytes()) for t, name in zip(*[c.to_pylist() for c in batch.columns]) if LETTER.search(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "groups"])

    chosen = []
    if counts:
        drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.ceil(rates[F.col("lang")] * 1_000_000)
        # In a fixed order, since sums of floating-point numbers depend on it.
        chosen = sorted(known.where(drawn).mapInArrow(measured, "lang string, groups binary").collect())
    names = sorted({r["lang"] for r in chosen})
    code = codewords(len(names))
    if len(names) < 2:
        return LanguageModel(names, code, np.zeros((HASHES, 0)), code)
    rows = np.stack([np.frombuffer(r["groups"], np.float16) for r in chosen]).astype(np.float32)
    place = np.array([names.index(r["lang"]) for r in chosen])
    # Every third text only tells how far each classifier can be relied on.
    tests = np.arange(len(rows)) % 3 == 0
    trial = train(rows[~tests], code[place[~tests]]) if 0 < tests.sum() < len(rows) else np.zeros((HASHES, code.shape[1]))
    right = (rows[tests] @ trial) * code[place[tests]] > 0
    trust = np.stack([(right[place[tests] == n].sum(0) + 1) / ((place[tests] == n).sum() + 2) for n in range(len(names))])
    return LanguageModel(names, code, train(rows, code[place]), trust / trust.sum(1, keepdims=True))


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``, ``score`` (its probability) and ``ambiguous``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double,ambiguous:boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [shared.value.predict(t.as_py()) for t in texts]
        columns = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["language", "score", "ambiguous"])

    return df.withColumn("_found", predicted(F.col(text))).withColumns({n: F.col("_found")[n] for n in ("language", "score", "ambiguous")}).drop("_found")
