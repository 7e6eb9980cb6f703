"""Near-duplicate documents by a chosen-path set similarity join over word shingles.

A document's set holds its distinct runs of ``WORDS`` words (ASCII letters lower-cased, words
split at ASCII white space). Documents are linked if their sets reach ``SIMILARITY`` (Jaccard),
and linked documents form groups.

The join grows independent trees. A tree sends a document down the path chosen by its minwise
tokens: the root branches by one token, and a node that still holds more than ``LEAF``
documents branches again by further ones. All documents of a small node are compared by their
sketches (eight bits of the token at each of ``SKETCH`` minwise positions), and pairs near or above
the threshold are confirmed on the full sets. A pair at the threshold misses one tree with a
chance of 1/4 and all ``TREES`` with two in a hundred thousand, and its sketches, which all trees
share, turn it away about as seldom. Branching loses a few more pairs, in large nodes only.

Equal sets are merged first. The first trees only confirm the best links that hold a node's
documents together. All trees are then searched for documents that may link to another group,
and those are compared on their full sets within their node. So copies are never expanded into
all pairs, only links leave a task, and one that would join two groups is not passed over.
Nodes that stay large however often they branch mostly hold nearly equal documents. The first
trees deal them into parts that share some members, which joins most of them to one group. Then
every two parts are compared, except parts of the node's largest group with each other. No task
receives more than two parts.

Defined results: texts with fewer than ``WORDS`` words have their whole word sequence as
single shingle; null texts and texts without words have an empty set and link with nothing.
Rows that repeat one id and text stay together, also as the kept ones of their group. A group
without any id has a null ``component_id`` and keeps its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from coopaudit.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.75
TREES = 8
FIRST_TREES = 4
SKETCH = 256
LEAF = 2000
DEPTH = 6
SHARED = 16
#: Sketches estimate the similarity with a deviation of 0.027 at the threshold, so about one pair
#: in a hundred thousand falls below by more than this.
SLACK = 0.12
#: Most sets whose keys, of about 60 bytes each, are sent to every executor.
BROADCAST_SETS = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(1 << 40, 1 << 63, TREES + SKETCH, np.uint64) | np.uint64(1)
_BLOCK = 4096


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(codes))
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for at in range(size):
        runs = (runs ^ runs >> np.uint64(29)) * _STEP + codes[at : len(codes) - size + 1 + at]
    return np.unique(runs * _STEP ^ runs >> np.uint64(32))


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The minwise token at every position."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), _BLOCK):
        np.minimum(least, (tokens[at : at + _BLOCK, None] * _FACTORS).min(0), out=least)
    return least


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, roots, sketches = [], [], [], []
        for text in batch.column("text"):
            tokens = shingles(text.as_py())
            counts.append(len(tokens))
            if len(tokens):
                least = minwise(tokens)
                keys.append(xxh3_128_digest(tokens.tobytes()))
                roots.append(least[:TREES].view(np.int64))
                sketches.append((least[TREES:] >> np.uint64(20)).astype(np.uint8).tobytes())
            else:
                keys.append(None), roots.append(None), sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(roots, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "row_key", "n_shingles", "set_key", "roots", "sketch"],
        )


def _grow(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Branch the large nodes of ``(tree, node, set_key)``.

    Returns the small nodes, and those that stay large with the number ``held``. Sketches only
    travel with the members of nodes that branch."""
    leaves, depth = None, 0
    while True:
        counts = members.groupBy("node").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
        counted = members.join(counts, "node").checkpoint()
        small = counted.where(F.col("held") <= LEAF).drop("held")
        leaves = small if leaves is None else leaves.unionByName(small)
        large = counted.where(F.col("held") > LEAF)
        if large.isEmpty():
            return leaves, None
        if depth == DEPTH:
            return leaves, large
        # Two positions per node, the same for all its members.
        position = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH)).cast("int")
        token = F.substring("sketch", position + 1, F.lit(1))
        members = (
            large.drop("held").join(sets.select("set_key", "sketch"), "set_key").withColumn("branch", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("node", F.xxhash64("node", "branch", token)).drop("branch", "sketch")
        )
        depth += 1


def _overlapping_parts(large: DataFrame) -> DataFrame:
    """Large nodes dealt into parts that share some members."""
    parts = F.ceil(F.col("held") / LEAF).cast("int")
    shared = F.pmod(F.xxhash64("set_key", "node"), F.ceil(F.col("held") / SHARED)) == 0
    part = F.when(shared, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_key"), parts).cast("int")))
    return large.withColumn("part", F.explode(part)).withColumn("node", F.xxhash64("node", "part")).drop("held", "part")


def _paired_parts(large: DataFrame) -> DataFrame:
    """Every two parts of each large node, of rows with a ``label``, as a node of their own.

    Members of the node's largest group have parts of their own, which do not meet each other."""
    groups = large.groupBy("node", "label").agg(F.count(F.lit(1)).alias("members"))
    nodes = groups.groupBy("node").agg(F.max(F.struct("members", "label")).alias("largest"), F.sum("members").alias("held"))
    parts = lambda count: F.ceil(count * 2 / LEAF).cast("int")
    sizes = nodes.where("held > largest.members").select(
        "node", F.col("largest.label").alias("inner"), parts(F.col("largest.members")).alias("inner_parts"), parts(F.col("held") - F.col("largest.members")).alias("outer_parts")
    )
    inside, spread = F.col("label") == F.col("inner"), F.xxhash64("set_key", "node")
    part = F.when(inside, F.col("outer_parts") + F.pmod(spread, "inner_parts")).otherwise(F.pmod(spread, "outer_parts")).cast("int")
    met = F.col("outer_parts") + F.when(inside, 0).otherwise(F.col("inner_parts"))
    return (
        large.drop("held").join(sizes, "node").withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("node", F.xxhash64("node", F.least("part", "with"), F.greatest("part", "with")))
        .drop("inner", "inner_parts", "outer_parts", "part", "with")
    )


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of one node, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node = batch.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
        for low, high in zip(cuts, cuts[1:]):
            if held and held[-1].column("node")[-1].as_py() != node[low]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def _similar(sketches: np.ndarray, sizes: np.ndarray, at: int) -> np.ndarray:
    """Estimated similarity of one member to all; 0 where the sizes rule a link out."""
    share = np.count_nonzero(sketches == sketches[at], axis=1) / SKETCH
    share[(sizes < sizes[at] * SIMILARITY) | (sizes * SIMILARITY > sizes[at])] = 0
    return share


def _spanning_pairs(sketches: np.ndarray, sizes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The most similar pairs that hold the members together (Prim's algorithm)."""
    pairs, count = [], len(sizes)
    best, partner, outside = np.full(count, -1.0), np.zeros(count, int), np.ones(count, bool)
    at = 0
    while True:
        outside[at] = False
        share = _similar(sketches, sizes, at)
        closer = outside & (share > best)
        best[closer], partner[closer] = share[closer], at
        if not outside.any():
            return pairs
        at = int(np.argmax(np.where(outside, best, -2.0)))
        if best[at] >= least:
            pairs.append((int(partner[at]), at))


def _pairs_between(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For members outside the largest group, the similar members of other groups."""
    _, number, held = np.unique(groups, return_inverse=True, return_counts=True)
    largest = int(np.argmax(held))
    for at in np.flatnonzero(number != largest):
        near = (_similar(sketches, sizes, at) >= least) & (number != number[at])
        near[:at] &= number[:at] == largest  # pairs of two smaller groups come up once
        if near.any():
            yield int(at), np.flatnonzero(near)


def _sketches(node: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(node.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)


def _labels(node: pa.Table) -> np.ndarray:
    return np.unique(np.array(node.column("label").to_pylist(), object), return_inverse=True)[1]


def _with_sketches(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each node's members in consecutive rows, with what their comparison needs."""
    return members.join(sets.select("set_key", "n_shingles", "sketch"), "set_key").repartition("node").sortWithinPartitions("node")


def _doubtful(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of each ``(node, set_key, label)`` that may link to another group there."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _nodes(batches):
            groups = _labels(node)
            chosen: set[int] = set()
            for at, near in _pairs_between(_sketches(node), node.column("n_shingles").to_numpy(), groups, SIMILARITY - SLACK):
                chosen.update([at, *near.tolist()])
            if chosen:
                yield from node.take(sorted(chosen)).combine_chunks().to_batches()

    # Nodes of a single group have nothing to compare. No node holds more than two parts here.
    group, node = F.xxhash64("label"), Window.partitionBy("node")
    mixed = labelled.withColumn("mixed", F.min(group).over(node) < F.max(group).over(node)).where("mixed")
    columns = _with_sketches(mixed, sets).select("node", "set_key", "n_shingles", "sketch", "label")
    return columns.mapInArrow(pick, "node long, set_key binary, n_shingles long, sketch binary, label binary")


def _links_between(members: DataFrame) -> DataFrame:
    """Links between groups, confirmed on the full sets; one is enough to join two groups."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _nodes(batches):
            groups, keys = _labels(node), node.column("set_key").to_pylist()
            tokens = [shingles(t.as_py()) for t in node.column("text")]
            links = []
            for at, near in _pairs_between(_sketches(node), node.column("n_shingles").to_numpy(), groups, SIMILARITY - SLACK):
                own = tokens[at]
                near = near[groups[near] != groups[at]]
                if not len(near):
                    continue
                every = np.concatenate([tokens[n] for n in near])
                place = np.minimum(np.searchsorted(own, every), len(own) - 1)
                sizes = np.array([len(tokens[n]) for n in near])
                common = np.add.reduceat((own[place] == every).astype(np.int64), np.cumsum(sizes) - sizes)
                for n in near[100 * common >= round(100 * SIMILARITY) * (len(own) + sizes - common)]:
                    if groups[n] != groups[at]:
                        links.append((keys[at], keys[n]))
                        groups[groups == groups[n]] = groups[at]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(confirm, "a binary, b binary").distinct().checkpoint()


def _spanning_candidates(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that hold the members of each node together, as ``(a, b)`` set keys."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _nodes(batches):
            keys = node.column("set_key").to_pylist()
            pairs = _spanning_pairs(_sketches(node), node.column("n_shingles").to_numpy(), SIMILARITY - SLACK)
            if pairs:
                sides = zip(*(sorted((keys[i], keys[j])) for i, j in pairs))
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in sides], ["a", "b"])

    columns = _with_sketches(leaves, sets).select("node", "set_key", "n_shingles", "sketch")
    return columns.mapInArrow(compare, "a binary, b binary").where("a <> b").distinct()


def _texts(keys: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """``(set_key, text)`` for the sets named in ``keys``.

    Few keys are sent to the texts; with more, both are shuffled."""
    wanted = keys.distinct().join(sets.select("set_key", "row_key"), "set_key").checkpoint()
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, "row_key").select("set_key", "text")


def _confirm(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs that reach the threshold on their full sets."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[str, np.ndarray] = {}

        def tokens(text: str) -> np.ndarray:
            if text not in known:
                if len(known) > 64:
                    known.clear()
                known[text] = shingles(text)
            return known[text]

        out = []
        for a, b in zip(left, right):
            a, b = tokens(a.as_py()), tokens(b.as_py())
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= round(100 * SIMILARITY) * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    pairs = pairs.checkpoint()
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), sets, rows)
    side = lambda name: texts.select(F.col("set_key").alias(name), F.col("text").alias(f"{name}_text"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(linked("a_text", "b_text")).select("a", "b").distinct().checkpoint()
    )


def group_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, row_key, n_shingles, component_id, kept, group_key)`` for every row.

    ``component_id`` is the smallest id of the row's group and ``kept`` marks the row with
    that id. ``row_key`` is :func:`row_key` of the row, to join results back. ``group_key`` tells
    groups apart, also those without any id; a row without words shares it with its repeats only."""
    rows = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), row_key(F.col(doc_id), F.col(text)).alias("row_key"))
    id_type = rows.schema["id"].dataType.simpleString()
    profiles = rows.mapInArrow(
        _profile, f"id {id_type}, row_key long, n_shingles long, set_key binary, roots array<long>, sketch binary"
    ).checkpoint()
    sets = profiles.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("roots").alias("roots"), F.first("sketch").alias("sketch")
    ).checkpoint()

    members = sets.select("set_key", F.posexplode("roots").alias("tree", "token")).select("tree", F.xxhash64("tree", "token").alias("node"), "set_key")
    leaves, large = _grow(members, sets)

    spanned = leaves if large is None else leaves.unionByName(_overlapping_parts(large))
    first = _confirm(_spanning_candidates(spanned.where(F.col("tree") < FIRST_TREES), sets), sets, rows)
    labels = connected_components(first, "a", "b").select(F.col("node").alias("set_key"), F.col("component").alias("label")).checkpoint()
    with_label = lambda nodes: nodes.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    labelled = with_label(leaves).select("node", "set_key", "label")
    if large is not None:
        labelled = labelled.unionByName(_paired_parts(with_label(large)).select("node", "set_key", "label"))
    doubtful = _doubtful(labelled, sets).checkpoint()
    more = _links_between(doubtful.join(_texts(doubtful.select("set_key"), sets, rows), "set_key"))
    label_of = lambda name: labels.select(F.col("set_key").alias(name), F.col("label").alias(f"{name}_label"))
    joined = more.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b")
    )
    merged = connected_components(joined, "a", "b").select(F.col("node").alias("label"), "component")

    grouped = (
        profiles.select("id", "row_key", "n_shingles", "set_key").join(labels, "set_key", "left")
        .withColumn("label", F.coalesce("label", "set_key")).join(merged, "label", "left")
        .withColumn("group", F.coalesce("component", "label"))
    )
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias("doc_id"), "row_key", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
        F.coalesce("group", F.col("row_key").cast("string").cast("binary")).alias("group_key"),
    )


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row's id and text."""
    return F.xxhash64(doc_id, text)
