"""Shards of nearly equal bytes over fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, and a small versioned map says
which shard each slot lies in. The map is planned from the bytes per slot: slots are taken
from the largest down, each going to the shard with the fewest bytes so far. Rebalancing
edits the map instead of hashing records anew: a slot stays where it is while its shard is
within its share, and only the slots beyond it, smallest first, move.

The record table is aggregated to one row per slot before anything is planned, so the plan
handles ``SLOTS`` rows at any data size. A record's position in its shard is the number of
records in the shard's earlier slots plus its rank in its own slot; no task ever holds more
than a slot. Everything runs as SQL expressions.

Defined results: a null text has no bytes (every record counts ``RECORD_BYTES`` besides its
text); null ids hash like a value of their own, so rows with null or repeated ids share a
slot; an empty table gives an empty result and a map of empty slots. Input columns are kept;
new ones replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
RECORD_BYTES = 8


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, plus the fixed bytes of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_BYTES)


def virtual_slot(record_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(slot, bytes, n)`` for every slot, used or not, from ``(slot, size)`` records."""
    used = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(used, "slot", "left").fillna(0, ["bytes", "n"])


def plan_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next slot-to-shard map: ``(version, slot, shard, bytes, n)``.

    ``sizes`` is the result of :func:`slot_sizes`. Without a ``previous`` map every slot is
    dealt anew as version 1. With one, its version grows by one and slots leave a shard only
    as far as it exceeds its share of the bytes, or if the shard no longer exists.
    """
    if previous is None:
        now = sizes.withColumns({"version": F.lit(1), "home": F.lit(-1)})
    else:
        now = sizes.join(previous.select("slot", (F.col("version") + 1).alias("version"), F.col("shard").alias("home")), "slot")
        now = now.withColumn("home", F.when(F.col("home") < shards, F.col("home")).otherwise(F.lit(-1)))
    # The largest slots keep their place; those beyond the shard's share are dealt again.
    share = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    held = F.sum("bytes").over(Window.partitionBy("home").orderBy(F.desc("bytes"), "slot"))
    now = now.withColumn("home", F.when(held <= share, F.col("home")).otherwise(F.lit(-1)))

    rows = F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "slot", "home", "n", "version"))))
    packed = now.groupBy().agg(rows.alias("slots"))
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            "slots", F.lit(0).cast("long"), lambda total, s: total + F.when(s["home"] == shard, s["bytes"]).otherwise(F.lit(0))
        ),
    )
    # One pass from the largest slot down; homeless slots go to the lightest shard. Slots
    # without bytes need no place in the pass and are spread by number.
    dealt = F.aggregate(
        F.filter("slots", lambda s: (s["home"] < 0) & (s["bytes"] > 0)),
        F.struct(F.col("loads"), F.array().cast("array<int>").alias("chosen")),
        lambda state, s: F.struct(
            F.transform(
                state["loads"],
                lambda load, shard: F.when(shard + 1 == F.array_position(state["loads"], F.array_min(state["loads"])), load + s["bytes"]).otherwise(load),
            ).alias("loads"),
            F.concat(
                state["chosen"], F.array((F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int"))
            ).alias("chosen"),
        ),
    )["chosen"]
    moved = F.arrays_zip(F.filter("slots", lambda s: (s["home"] < 0) & (s["bytes"] > 0)).alias("s"), F.col("chosen"))
    kept = F.transform(
        F.filter("slots", lambda s: ~((s["home"] < 0) & (s["bytes"] > 0))),
        lambda s: F.struct(s.alias("s"), F.when(s["home"] < 0, s["slot"] % shards).otherwise(s["home"]).alias("chosen")),
    )
    return (
        packed.withColumn("loads", loads)
        .withColumn("chosen", dealt)
        .select(F.explode(F.concat(kept, moved)).alias("row"))
        .select(
            F.col("row.s.version").alias("version"),
            F.col("row.s.slot").alias("slot"),
            F.col("row.chosen").cast("int").alias("shard"),
            F.col("row.s.bytes").alias("bytes"),
            F.col("row.s.n").alias("n"),
        )
    )


def assign(df: DataFrame, slot_map: DataFrame, record_id: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` (gapless from 0 in each shard).

    The map holds one row per slot, so it is broadcast at any data size."""
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("slot")) - F.col("n")
    places = slot_map.select(F.col("slot").alias("virtual_slot"), "shard", before.alias("_before"))
    in_slot = Window.partitionBy("virtual_slot").orderBy(record_id)
    return (
        df.drop("shard", "position").withColumn("virtual_slot", virtual_slot(F.col(record_id), slots))
        .withColumn("_rank", F.row_number().over(in_slot))
        .join(F.broadcast(places), "virtual_slot")
        .withColumn("position", F.col("_before") + F.col("_rank") - 1)
        .drop("_before", "_rank")
    )
