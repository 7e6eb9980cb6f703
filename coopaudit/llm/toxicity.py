"""Toxicity of texts from their nearest labelled examples.

Texts become TF-IDF vectors over the terms that mark toxic examples: words, and word
beginnings, which also catch unseen endings of a marked stem. The nearest examples by exact
cosine vote, each with its similarity as weight, and a logistic curve fitted on the examples
themselves (each scored without its own vote) turns votes into probabilities. The nearest
examples and the marked terms come along as evidence.

Examples lie in an inverted index cut into blocks. The largest weight of every term in every
block bounds the similarity a block can offer, so blocks are read from the best bound down
until none can improve the neighbours found; the result equals a full comparison.

At most ``EXAMPLES`` labelled texts are used, chosen by a hash of their id, and ``TERMS``
terms, the most telling ones. So the index has a fixed size at any data size, and documents
are only scanned. Equal texts among the examples count once.

Defined results: null and empty texts, and texts without any marked term, have no neighbours
and get the score of such examples. Without toxic examples every score is 0. Input columns
are kept; the new ones replace columns of the same name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES = 20_000
TERMS = 10_000
NEIGHBOURS = 25
BLOCK = 256
BEGINNINGS = (4, 5, 6)
#: Least log-likelihood ratio and lift of a term in toxic against clean examples.
LEAST_RATIO = 16.0
LEAST_LIFT = 4.0
#: Similarity that stands against the votes, so that few faint neighbours decide nothing.
DOUBT = 1.0

WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> Counter:
    """Words and word beginnings with their counts."""
    terms: Counter = Counter()
    for word, count in Counter(WORD.findall((text or "").lower())).items():
        terms[word] += count
        for size in BEGINNINGS:
            if len(word) > size:
                terms[word[:size] + "*"] += count
    return terms


class ExampleIndex:
    """Block-max inverted index over labelled examples ``(id, toxic, {term: count})``."""

    def __init__(self, vocabulary: dict[str, float], examples: list[tuple], unmarked: tuple[int, int]):
        self.number = {term: n for n, term in enumerate(vocabulary)}
        self.idf = np.array(list(vocabulary.values()))
        rows = [(i, toxic, *self.vector({self.number[t]: c for t, c in terms.items()})) for i, toxic, terms in examples]
        # Examples that share their strongest term lie together: their block bounds stay tight.
        rows.sort(key=lambda r: (int(r[2][np.argmax(r[3])]), r[1], r[0]))
        self.ids = [r[0] for r in rows]
        self.toxic = np.array([r[1] for r in rows], float)
        self.vectors = [(r[2], r[3]) for r in rows]
        blocks = len(rows) // BLOCK + 1
        held = np.concatenate([np.full(len(r[2]), n) for n, r in enumerate(rows)]) if rows else np.empty(0, int)
        term = np.concatenate([r[2] for r in rows]) if rows else np.empty(0, int)
        weight = np.concatenate([r[3] for r in rows]) if rows else np.empty(0)
        order = np.lexsort((held, term))
        self.held, self.weight = held[order], weight[order]
        edges = np.arange(len(vocabulary) * blocks + 1)
        self.start = np.searchsorted(term[order] * blocks + self.held // BLOCK, edges)
        self.most = np.zeros(len(vocabulary) * blocks)
        np.maximum.at(self.most, term * blocks + held // BLOCK, weight)
        self.most, self.blocks = self.most.reshape(-1, blocks), blocks
        self.curve = self._calibrate(unmarked)

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter(sorted(counts), int, len(counts))
        weights = (1 + np.log([counts[t] for t in terms])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> list[tuple[float, int]]:
        """``(similarity, example)`` of the nearest examples, the best first."""
        bounds = weights @ self.most[terms]
        found: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < found[-1][0]:
                break
            low = block * BLOCK
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.start[term * self.blocks + block], self.start[term * self.blocks + block + 1]
                scores[self.held[a:b] - low] += weight * self.weight[a:b]
            if 0 <= without - low < BLOCK:
                scores[without - low] = 0
            found += [(float(scores[n]), int(low + n)) for n in np.flatnonzero(scores)]
            found = sorted(found, key=lambda f: (-f[0], f[1]))[:NEIGHBOURS]
        return found

    def vote(self, found: list[tuple[float, int]]) -> float:
        """Share of the toxic neighbours, weighted by similarity, 0 to 1."""
        return sum(s * self.toxic[n] for s, n in found) / (DOUBT + sum(s for s, _ in found))

    def _calibrate(self, unmarked: tuple[int, int]) -> tuple[float, float]:
        """Slope and offset of the logistic curve, by Newton's method with a slight prior.

        ``unmarked`` counts the clean and toxic examples without any marked term."""
        votes = [self.vote(self.nearest(*v, without=n)) for n, v in enumerate(self.vectors)]
        x = np.array([*votes, 0.0, 0.0, 0.0, 1.0])
        y = np.array([*self.toxic, 0.0, 1.0, 0.0, 1.0])
        mass = np.array([*np.ones(len(votes)), *unmarked, 1.0, 1.0], float)
        design, at = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-design @ at))
            slope = design.T @ (mass * (y - p)) - 0.01 * at
            bend = (design * (mass * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
            step = np.linalg.solve(bend, slope)
            at = at + np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-6:
                break
        return float(at[0]), float(at[1])

    def score(self, text: str | None) -> tuple[float, list, list[str]]:
        """Probability of the toxic label, ids of the nearest examples, marked terms."""
        number, counts = self.number, {}
        for word, count in Counter(WORD.findall((text or "").lower())).items():
            for term in (word, *[word[:size] + "*" for size in BEGINNINGS if len(word) > size]):
                if term in number:
                    counts[number[term]] = counts.get(number[term], 0) + count
        found = self.nearest(*self.vector(counts)) if counts else []
        slope, offset = self.curve
        chance = 1 / (1 + np.exp(-(slope * self.vote(found) + offset)))
        names = list(number) if counts else []
        return float(chance), [self.ids[n] for _, n in found[:5]], [names[t] for t in sorted(counts, key=lambda t: -self.idf[t])[:5]]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list[int]] = {}

    def flush() -> pa.RecordBatch:
        rows = [pa.array(list(counts), pa.string())] + [pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(rows, ["term", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            for term in terms_of(text):
                counts.setdefault(term, [0, 0])[toxic] += 1
        if len(counts) > 300_000:
            yield flush()
            counts = {}
    yield flush()


def labelled_examples(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> DataFrame:
    """At most about ``EXAMPLES`` rows ``(id, text, toxic)``, each text once.

    Of equal texts the one with the smallest id stays; an id labelled both ways is toxic."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    share = min(1.0, EXAMPLES / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    return texts.groupBy(F.sha2("text", 256)).agg(F.min(F.struct("id", "text", "toxic")).alias("row")).select("row.*").checkpoint()


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ExampleIndex:
    """The example index for the labelled rows of ``documents``."""
    examples = labelled_examples(documents, labels, doc_id, text, label)
    held = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = held.get(0, 0), held.get(1, 0)
    if not toxic:
        return ExampleIndex({}, [], (clean, 0))
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    rate = (a + b) / (clean + toxic)
    ratio = 2 * (part(a, toxic * rate) + part(b, clean * rate) + part(toxic - a, toxic * (1 - rate)) + part(clean - b, clean * (1 - rate)))
    telling = (
        examples.select("text", "toxic").mapInArrow(_term_counts, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((a > 1) & (a * (clean + 1) >= LEAST_LIFT * (b + 0.5) * toxic)).withColumn("ratio", ratio)
        .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "term").limit(TERMS).collect()
    )
    vocabulary = {r["term"]: float(np.log((1 + clean + toxic) / (1 + r["clean"] + r["toxic"])) + 1) for r in telling}
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{t: c for t, c in terms_of(x).items() if t in shared.value} for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("toxic"), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.int32()))], ["id", "toxic", "terms"]
            )

    id_type = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInArrow(marked, f"id {id_type}, toxic int, terms map<string,int>").collect()
    bare = Counter(r["toxic"] for r in rows if not r["terms"])
    return ExampleIndex(vocabulary, [(r["id"], r["toxic"], r["terms"]) for r in rows if r["terms"]], (bare[0], bare[1]))


def score(df: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``neighbours`` (ids as text) and ``marked_terms``."""
    shared = df.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,neighbours:array<string>,marked_terms:array<string>>")
    def scored(texts: pa.Array) -> pa.Array:
        rows = [shared.value.score(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.float64()), pa.array([[str(i) for i in r[1]] for r in rows], pa.list_(pa.string())), pa.array([r[2] for r in rows], pa.list_(pa.string()))],
            ["score", "neighbours", "marked_terms"],
        )

    found: Column = F.col("_scored")
    return df.withColumn("_scored", scored(F.col(text))).withColumns({n: found[n] for n in ("score", "neighbours", "marked_terms")}).drop("_scored")
