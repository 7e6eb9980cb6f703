"""A trie of conversations that share their first turns, built by cutting them at half depth.

A node is a distinct sequence of first turns. Saving a shared beginning once, instead of once
a conversation, saves the text that ``saved_tokens`` counts.

The trie is built by the van Emde Boas recursion: sequences are cut at half depth, the upper
halves are named, the trie above the cut and the forests below it are built in the same way,
and the totals of the lower trees are grafted onto the trie above. Cuts lie at fixed depths
(a depth is a cut of the level given by its lowest set bit), so all levels of the recursion
run at once, as a fixed number of joins and aggregations however deep the conversations are.
A turn meets at most one cut per level, so work grows with rows times the logarithm of the
depth. A conversation of any length, and a beginning that any share of them has in common,
spreads over many tasks and is added up there before a shuffle.

Texts are read once and never shuffled: rows carry 128-bit digests of role and text instead.

Defined results: conversation ids are integers. Rows without one are left out. Null roles and
texts count as empty. Turns are ordered by number, null first, and by their digest among
equals; rows that repeat count as turns. An empty table has no nodes, not even a root.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopaudit.operators import sequence_number

#: Ids of conversations that are joined into one piece of text before hashing, at most.
PIECE = 4096

NODE = ["a", "b"]


def digest_turns(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, turn, turn_key, chars`` of every turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return df.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_key"),
        F.length(text).cast("long").alias("chars"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn_key, chars``: positions count from 1 in every conversation."""
    ordered = sequence_number(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("turn_key")], "seq")
    before = ordered.groupBy("conv_id").agg((F.min("seq") - 1).alias("before"))
    return ordered.join(before, "conv_id").select("conv_id", (F.col("seq") - F.col("before")).alias("position"), "turn_key", "chars")


def prefix_trie(df: DataFrame) -> DataFrame:
    """The trie of a table of turns; see :func:`build`."""
    turns = digest_turns(df)
    return build(number_turns(turns), turns.select("conv_id"))


def lowest_bit(cut: Column) -> Column:
    """The depth between a cut and the top of the upper half that ends there."""
    return cut.bitwiseAND(-cut)


def cuts_below(position: Column, length: Column, levels: int) -> Column:
    """The cuts up to ``length`` whose upper half holds a turn, at most one a level."""
    places = [(F.shiftright(position - 1, level), level) for level in range(levels)]
    return F.filter(F.array(*[F.when(n % 2 == 0, F.shiftleft(n + 1, level)) for n, level in places]), lambda cut: cut <= length)


def cuts_down_to(depth: Column, levels: int) -> Column:
    """The cuts whose upper halves together hold the first ``depth`` turns."""
    places = [(F.shiftright(depth, level), level) for level in range(levels)]
    return F.filter(F.array(*[F.when(n % 2 == 1, F.shiftleft(n, level)) for n, level in places]), lambda cut: cut.isNotNull())


def named_paths(turns: DataFrame, levels: int) -> DataFrame:
    """The node ``(a, b)`` that each conversation passes at each depth, and the node above it.

    An upper half is named by the digests of its turns with their positions, and a node by the
    names of the halves above it."""
    turns = turns.withColumns({n: F.xxhash64(F.lit(n), "position", "turn_key") for n in NODE})
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("length"))
    cuts = cuts_below(F.col("position"), F.col("length"), levels)
    halves = turns.join(lengths, "conv_id").select("conv_id", *NODE, F.explode(cuts).alias("cut"))
    halves = halves.groupBy("conv_id", "cut").agg(*[F.bit_xor(n).alias(f"half_{n}") for n in NODE])
    above = turns.select("conv_id", "position", "chars", *NODE, F.explode(cuts_down_to(F.col("position"), levels)).alias("cut"))
    # Joined by a digest of the cut and not by the conversation alone, a long one spreads out.
    named = above.join(halves, ["conv_id", "cut"]).groupBy("conv_id", F.col("position").alias("depth")).agg(
        F.max("chars").alias("chars"), *[F.max(n).alias(f"own_{n}") for n in NODE], *[F.bit_xor(f"half_{n}").alias(n) for n in NODE]
    )
    return named.select("conv_id", "depth", "chars", *NODE, *[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"above_{n}") for n in NODE])


def subtree_totals(values: DataFrame, paths: DataFrame, levels: int, sums: list[str]) -> DataFrame:
    """``sums`` added up over the subtree of every node below the root.

    ``values`` has a row per node: a conversation through it, its depth and its own figures.
    Every node first adds its figures to the cuts above it, which makes the totals of the
    lower trees; these are then grafted onto all depths of the upper half that ends there."""
    add = [F.sum(c).alias(c) for c in sums]
    node_at = paths.select("conv_id", "depth", *NODE)
    at_cuts = values.select("conv_id", F.explode(cuts_down_to(F.col("depth"), levels)).alias("depth"), *sums).groupBy("conv_id", "depth").agg(*add)
    trees = at_cuts.join(node_at, ["conv_id", "depth"]).groupBy(*NODE, "depth").agg(F.min("conv_id").alias("conv_id"), *add)
    upper_half = F.sequence(F.col("depth") - lowest_bit(F.col("depth")) + 1, F.col("depth"))
    grafted = trees.select("conv_id", F.explode(upper_half).alias("depth"), *sums).groupBy("conv_id", "depth").agg(*add)
    return grafted.join(node_at, ["conv_id", "depth"]).groupBy(*NODE).agg(*add)


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which come one after the other."""
    node, digest = None, None
    done: list[tuple] = []
    for batch in batches:
        for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if (a, b) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield _hashes(done)
        done = []
    if node is not None:
        yield _hashes([(*node, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)], [*NODE, "ends_sha256"])


def ending_hashes(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the hash of their ids in ascending order."""
    ends = paths.groupBy("conv_id").agg(*[F.max_by(n, "depth").alias(n) for n in NODE])
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    # Only a node's pieces meet in one task, which reads them in order and holds one at a time.
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInArrow(_hashed_lists, "a long, b long, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, the root included.

    ``turns`` has ``conv_id, position, turn_key, chars``, with positions from 1 without gaps;
    ``conversations`` may name further ids, of conversations without turns. ``conv_id`` is the
    smallest conversation through a node: its first ``depth`` turns are the node's sequence.
    ``n_leaves`` and ``saved_tokens`` (characters of last turns, counted once for every further
    conversation) cover the whole subtree; ``ends_sha256`` stands for the ids ending there."""
    turns = turns.select("conv_id", "position", "turn_key", "chars").checkpoint()
    deepest = turns.agg(F.max("position")).first()[0] or 0
    levels = int(deepest).bit_length()
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    root = {"depth": F.lit(0).cast("long"), "chars": F.lit(0).cast("long"), **{n: F.lit(0).cast("long") for n in NODE}, **{f"above_{n}": F.lit(None).cast("long") for n in NODE}}
    starts = ids.where("conv_id IS NOT NULL").distinct().withColumns(root)
    paths = (named_paths(turns, levels).unionByName(starts) if levels else starts).checkpoint()

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), *[F.max(f"above_{n}").alias(f"above_{n}") for n in NODE],
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy(*[F.col(f"above_{n}").alias(n) for n in NODE]).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
    }).checkpoint()
    sums = ["n_leaves", "saved_tokens"]
    whole = own.groupBy().agg(*[F.sum(c).alias(c) for c in sums]).select(*[F.lit(0).cast("long").alias(n) for n in NODE], *sums)
    totals = subtree_totals(own.where("depth > 0").select("conv_id", "depth", *sums), paths, levels, sums).unionByName(whole) if levels else whole
    parents = nodes.select(*[F.col(n).alias(f"above_{n}") for n in NODE], F.col("conv_id").alias("parent_conv_id"))
    return (
        own.drop(*sums).join(totals, NODE).join(ending_hashes(paths), NODE, "left")
        .join(parents, [f"above_{n}" for n in NODE], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
