"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts labelled with itself. Each round, a node takes the smallest label among
itself and its neighbours; every label in use (the root of a tree of nodes) then adopts
the smallest label that any node carrying it saw, which merges whole trees at once; and
one pointer-jumping step lets a node adopt its label's label. Rounds needed grow with the
logarithm of the component size rather than with its diameter. Each round is written
with ``checkpoint`` so the plan stays small and a lost executor recomputes at most one
round. Only whether any label changed reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(
    edges: DataFrame,
    src: str,
    dst: str,
    order_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``.

    ``component`` is the smallest node of the component under ``order_key`` (a function
    ``Column -> Column`` giving a sortable value; the node itself by default).
    """
    key = order_key or (lambda c: c)
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    )
    links = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).distinct()
    labels = nodes.select("node", F.struct(key(F.col("node")).alias("k"), F.col("node").alias("v")).alias("label"))
    labels = labels.checkpoint()

    while True:
        # Each node takes the smallest label among itself and its neighbours ...
        offered = links.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        best = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("best"))
        # ... every current label (a tree root) adopts the smallest label any of its nodes saw ...
        with_old = best.join(labels, "node")
        root_best = with_old.groupBy(F.col("label.v").alias("root")).agg(F.min("best").alias("root_best"))
        hooked = with_old.join(root_best, F.col("label.v") == F.col("root"), "left").select(
            "node", F.least(F.col("best"), F.coalesce(F.col("root_best"), F.col("best"))).alias("label")
        )
        # ... and one pointer jump: adopt the label of the node named by the label.
        parents = hooked.select(F.col("node").alias("parent"), F.col("label").alias("parent_label"))
        jumped = (
            hooked.join(parents, F.col("label.v") == F.col("parent"), "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        previous = labels.select("node", F.col("label").alias("previous_label"))
        changed = jumped.join(previous, "node").where(F.col("label") != F.col("previous_label")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label.v").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
