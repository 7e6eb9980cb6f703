"""Near-duplicate vectors by NN-descent over a graph of nearest neighbours.

Vectors of one label are linked if their cosine reaches a threshold. The search keeps a short
list of the nearest vectors found so far for each vector. It starts from random-hyperplane
buckets and then joins neighbours of neighbours: the vectors that share a neighbour are
compared with each other, and each keeps the best. Rounds go on until an audit, which compares
a sample of vectors with all others, finds that the lists hold enough of the true links. If
``ROUNDS`` do not get there, all vectors of a label are compared with each other.

A list that is full of links is saturated: the vector may have more links than the list holds.
So all members of a connected component are compared with each other. A link between two
components is missing from the lists only if it is crowded out at both ends, so both have more
than ``NEIGHBOURS`` members. The parts of such components are enclosed in balls, and parts
whose balls are near enough for a link are compared too. Parts hold about ``BLOCK`` vectors and
meet in pairs, so no task holds a whole component, and only counts leave the task. That step
uses double precision and decides every link.

Equal vectors of one label are merged first and counted as often as they occur.

Defined results: rows with a null label, and vectors that are null, empty, zero or hold null or
non-finite components, link with nothing. Vectors of different lengths never link. Rows are
told apart by their id; rows that repeat one count as its first vector and all get its result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopaudit.operators.graph import connected_components

THRESHOLD = 0.98
NEIGHBOURS = 12
TABLES = 10
BLOCK = 1024
#: Most members of a bucket or neighbourhood that are compared at once.
SLICE = 512
AUDITED = 400
RECALL = 0.995
ROUNDS = 6
MARGIN = 1e-5
#: Covers the rounding of single-precision vectors, in radians.
ANGLE_MARGIN = 1e-3
#: Vectors per bucket that the number of hyperplanes aims at.
BUCKET = 100

_GROUPED = pa.schema([("id", pa.int64()), ("other", pa.int64()), ("cosine", pa.float32())])
_BALLS = pa.schema([("label", pa.string()), ("component", pa.int64()), ("part", pa.int64()), ("centre", pa.binary()), ("angle", pa.float64())])


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Consecutive rows with one ``place``, in slices of at most ``most`` rows."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        place = batch.column("place").to_numpy()
        cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
        for low, high in zip(cuts, cuts[1:]):
            if held and held[-1].column("place")[0].as_py() != place[low]:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            while low < high:
                part = batch.slice(low, min(high - low, most - size))
                held.append(part)
                size, low = size + part.num_rows, low + part.num_rows
                if size == most:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest of the vectors that meet in one place, for each of them."""
    left, right, near = [], [], []
    for group in _groups(batches, SLICE):
        ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
        if len(ids) > 1:
            vectors = group.column("unit").to_pylist()
            unit = np.stack([np.frombuffer(vectors[i], np.float32) for i in first])
            cosine = unit @ unit.T
            np.fill_diagonal(cosine, -2)
            keep = min(NEIGHBOURS, len(ids) - 1)
            best = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
            left.append(np.repeat(ids, keep)), right.append(ids[best].ravel())
            near.append(np.take_along_axis(cosine, best, 1).ravel())
        if len(left) > 2000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right, near)], schema=_GROUPED)
            left, right, near = [], [], []
    if left:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right, near)], schema=_GROUPED)


def _nearest(places: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Compare what meets in ``(place, id, unit)`` and keep the best lists."""
    found = places.repartition("place").sortWithinPartitions("place").mapInArrow(_join_locally, "id long, other long, cosine float")
    if known is not None:
        found = found.unionByName(known.select("id", F.explode("near").alias("n")).select("id", "n.other", "n.cosine"))
    ranked = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    return found.groupBy("id").agg(F.slice(ranked, 1, NEIGHBOURS).alias("near")).checkpoint()


def _buckets(vectors: DataFrame, seed: int, bits: int) -> DataFrame:
    """Random-hyperplane buckets: ``TABLES`` places per vector."""

    @F.arrow_udf("array<long>")
    def codes(units: pa.Array) -> pa.Array:
        rows = []
        for unit in units.to_pylist():
            vector = np.frombuffer(unit, np.float32)
            planes = _planes(seed, bits, len(vector))
            rows.append(((planes @ vector > 0).reshape(TABLES, bits) @ (1 << np.arange(bits))).tolist())
        return pa.array(rows, pa.list_(pa.int64()))

    placed = vectors.select("id", "label", "unit", F.posexplode(codes("unit")).alias("table", "code"))
    return placed.select(F.xxhash64("label", F.octet_length("unit"), "table", "code").alias("place"), "id", "unit")


_cached_planes: dict[tuple, np.ndarray] = {}


def _planes(seed: int, bits: int, size: int) -> np.ndarray:
    key = (seed, bits, size)
    if key not in _cached_planes:
        _cached_planes[key] = np.random.default_rng(seed).standard_normal((TABLES * bits, size)).astype(np.float32)
    return _cached_planes[key]


def _pairs(graph: DataFrame) -> DataFrame:
    return graph.select("id", F.explode("near").alias("n")).select("id", "n.other", "n.cosine")


def audit(vectors: DataFrame, graph: DataFrame) -> float:
    """Share of the links of sampled vectors, as far as a list can hold them, in the graph."""
    count = max(1, vectors.count())
    sample = vectors.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(max(1, count // AUDITED))) == 0).select("id", "label", "unit").collect()
    shared = vectors.sparkSession.sparkContext.broadcast([(r["id"], r["label"], r["unit"]) for r in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple, list[int]] = {}
        for n, (_, label, unit) in enumerate(shared.value):
            places.setdefault((label, len(unit)), []).append(n)
        asked = {k: (np.array([shared.value[n][0] for n in v]), np.stack([np.frombuffer(shared.value[n][2], np.float32) for n in v])) for k, v in places.items()}
        for batch in batches:
            linked: Counter = Counter()
            for i, label, unit in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "unit"))):
                if (label, len(unit)) in asked:
                    ids, units = asked[label, len(unit)]
                    linked.update(ids[(units @ np.frombuffer(unit, np.float32) >= THRESHOLD) & (ids != i)].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(list(side), pa.int64()) for side in (linked.keys(), linked.values())], ["id", "links"])

    true = vectors.select("id", "label", "unit").mapInArrow(compare, "id long, links long").groupBy("id").agg(F.least(F.sum("links"), F.lit(NEIGHBOURS)).alias("links"))
    known = graph.select("id", F.size(F.filter("near", lambda n: n["cosine"] >= THRESHOLD - MARGIN)).alias("known"))
    total, found = true.join(known, "id", "left").agg(F.sum("links"), F.sum(F.least("links", F.coalesce("known", F.lit(0))))).first()
    return found / total if total else 1.0


def neighbour_graph(vectors: DataFrame) -> DataFrame | None:
    """``(id, near)`` for ``(id, label, unit)``: the nearest ``NEIGHBOURS`` found.

    None if the lists still miss too many links after ``ROUNDS``."""
    bits = max(1, int(np.log2(max(2, vectors.count() / BUCKET))))
    graph = _nearest(_buckets(vectors, 0, bits))
    for round_number in range(1, ROUNDS + 1):
        # A vector and its neighbours in either direction meet at the vector.
        pairs = _pairs(graph)
        met = pairs.select(F.col("id").alias("place"), F.col("other").alias("id")).unionByName(
            pairs.select(F.col("other").alias("place"), "id")
        ).distinct()
        graph = _nearest(met.join(vectors.select("id", "unit"), "id").select("place", "id", "unit"), graph)
        if audit(vectors, graph) >= RECALL:
            return graph
        if round_number < ROUNDS:
            graph = _nearest(_buckets(vectors, round_number, bits), graph)
    return None


def _enclose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ball around each part: its centre, and the largest angle to a member."""
    for members in _groups(batches, 1 << 30):
        unit = np.stack([np.frombuffer(v, np.float32) for v in members.column("unit").to_pylist()]).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        centre = unit.sum(0)
        centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > 1e-6 else unit[0]
        row = {name: members.column(name)[0].as_py() for name in ("label", "component")}
        angle = float(np.arccos(np.clip(unit @ centre, -1, 1)).max())
        yield pa.RecordBatch.from_pylist([row | {"part": members.column("place")[0].as_py(), "centre": centre.tobytes(), "angle": angle}], _BALLS)


def _touching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of different components whose balls are near enough for a link."""
    for balls in _groups(batches, 1 << 30):
        part, component, angle = (balls.column(c).to_numpy() for c in ("part", "component", "angle"))
        centre = np.stack([np.frombuffer(c, np.float64) for c in balls.column("centre").to_pylist()])
        apart = np.arccos(np.clip(centre @ centre.T, -1, 1))
        near = apart <= angle[:, None] + angle[None, :] + np.arccos(THRESHOLD) + ANGLE_MARGIN
        left, right = np.nonzero(near & (component[:, None] != component[None, :]))
        yield pa.RecordBatch.from_arrays([pa.array(part[left]), pa.array(part[right])], ["part", "with"])


def _parts_to_compare(parts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(part, with)``, in both directions, for ``(id, component, size, part)``."""
    units = parts.select("component", "part").distinct()
    within = units.join(units.withColumnRenamed("part", "with"), "component").select("part", "with")
    crowded = parts.where(F.col("size") > NEIGHBOURS).join(vectors.select("id", "label", "unit"), "id")
    balls = (
        crowded.select(F.col("part").alias("place"), "label", "component", "unit")
        .repartition("place").sortWithinPartitions("place").mapInArrow(_enclose, "label string, component long, part long, centre binary, angle double")
        .withColumn("space", F.xxhash64("label", F.octet_length("centre"))).checkpoint()
    )
    slots = balls.groupBy("space").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("slots"))
    dealt = (
        balls.join(slots, "space").withColumn("slot", F.pmod(F.xxhash64("part"), F.col("slots")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
        .select(F.xxhash64("space", F.least("slot", "other"), F.greatest("slot", "other")).alias("place"), "part", "component", "centre", "angle")
    )
    between = dealt.repartition("place").sortWithinPartitions("place").mapInArrow(_touching, "part long, with long")
    return within.unionByName(between).distinct()


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links between two parts, or within one, and what they connect."""
    for block in _groups(batches, 1 << 30):
        ids, part, copies = (block.column(c).to_numpy() for c in ("id", "part", "copies"))
        vectors = np.stack([np.frombuffer(v, np.float64) for v in block.column("exact").to_pylist()])
        size = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        linked = vectors @ vectors.T / np.outer(size, size) >= THRESHOLD
        np.fill_diagonal(linked, False)
        counted = linked if part.min() == part.max() else linked & (part[:, None] != part[None, :])
        links, root = counted @ copies, ids.copy()
        while True:  # the smallest id reachable
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)], ["id", "links", "root"])


def link_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``df``."""

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        rows = []
        for values in lists.to_pylist():
            vector = np.array([np.nan if v is None else v for v in values or []], np.float64)
            top = np.abs(vector).max() if len(vector) else 0.0
            # Scaled so that neither squares nor sums leave the range of a double.
            rows.append((vector / top).tobytes() if np.isfinite(top) and top > 0 else None)
        return pa.array(rows, pa.binary())

    @F.arrow_udf("binary")
    def unit(exact: pa.Array) -> pa.Array:
        vectors = [np.frombuffer(v, np.float64) for v in exact.to_pylist()]
        return pa.array([(v / np.linalg.norm(v)).astype(np.float32).tobytes() for v in vectors], pa.binary())

    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(embedding).alias("embedding"))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    exact = usable.select("id", "row.label", packed("row.embedding").alias("exact")).where("exact IS NOT NULL").checkpoint()
    merged = exact.groupBy("label", "exact").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    vectors = merged.select(F.col("first").alias("id"), "label", "copies", "exact", unit("exact").alias("unit")).checkpoint()

    graph = neighbour_graph(vectors)
    if graph is None:
        clusters = vectors.select("id", F.xxhash64("label", F.octet_length("unit")).alias("component"))
    else:
        near = _pairs(graph).where(F.col("cosine") >= THRESHOLD - MARGIN)
        clusters = connected_components(near, "id", "other").select(F.col("node").alias("id"), "component").checkpoint()
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    slot = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    parts = clusters.join(sizes, "component").withColumn("part", F.xxhash64("component", slot)).checkpoint()
    blocks = (
        parts.join(_parts_to_compare(parts, vectors), "part")
        .withColumn("place", F.xxhash64(F.least("part", "with"), F.greatest("part", "with")))
        .join(vectors.select("id", "copies", "exact"), "id").select("place", "id", "part", "copies", "exact")
    )
    linked = blocks.repartition("place").sortWithinPartitions("place").mapInArrow(_count_links, "id long, links long, root long").checkpoint()
    groups = connected_components(linked.where("id <> root"), "id", "root").select(F.col("node").alias("first"), F.col("component").alias("group"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")

    members = exact.join(merged, ["label", "exact"]).select("id", "first", "copies")
    result = (
        members.join(counts, "first", "left").join(groups, "first", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "first").alias("component_id"))
    )
    return rows.select("id").join(result, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )
