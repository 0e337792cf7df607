"""Sharding over fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of slots once and for all.  The bytes of
each slot are summed, and a small map says which shard holds which slot.
Rebalancing, or adding a shard, edits the map: a few slots move and every
other record stays where it is.  The map has one row per slot, so its size
is fixed; each edit is stored as a new version beside the old ones.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def slot_of(*keys: Column | str, slots: int = SLOTS) -> Column:
    """Virtual slot of the record that ``keys`` identify."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of each slot before anything is known about their sizes."""
    return [slot % shards for slot in range(slots)]


def rebalanced(placed: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """An edit of ``placed`` after which shards hold nearly equal bytes.

    Slots move one at a time, or trade places, from the fullest shard to the
    emptiest, each time the move that brings the two closest to each other;
    it ends when no move helps.  Slots of shards that no longer exist go to
    the emptiest shards first.
    """
    placed = list(placed)
    loads = Counter({shard: 0 for shard in range(shards)})
    for slot, shard in enumerate(placed):
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in enumerate(placed) if shard >= shards),
                       key=lambda s: -sizes.get(s, 0)):
        placed[slot] = min(range(shards), key=lambda s: (loads[s], s))
        loads[placed[slot]] += sizes.get(slot, 0)
    for _ in range(len(placed)):
        full = max(range(shards), key=lambda s: (loads[s], -s))
        free = min(range(shards), key=lambda s: (loads[s], s))
        gap = loads[full] - loads[free]
        given = [(sizes.get(slot, 0), slot) for slot, shard in enumerate(placed) if shard == full]
        # Half the gap is the ideal to move; anything below the whole gap helps.
        size, slot = min(given, key=lambda x: (abs(2 * x[0] - gap), x[1]), default=(0, None))
        if not 0 < size < gap:
            break
        placed[slot] = free
        loads[full] -= size
        loads[free] += size
    return placed


def store_map(spark: SparkSession, placed: list[int], path: str, version: int) -> None:
    """Add ``placed`` as ``version`` to the map table at ``path``; versions are never rewritten."""
    rows = [(version, slot, shard) for slot, shard in enumerate(placed)]
    (spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1)
     .write.mode("errorifexists").parquet(f"{path}/map_version={version}"))


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/map_version={version}")


def slot_sizes(records: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Bytes of each virtual slot; at most one entry per slot reaches the driver."""
    return {row[0]: row[1] for row in records.groupBy(slot).agg(F.sum(size)).collect()}


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position of a record within its shard.

    ``records`` has a ``virtual_slot``.  Positions run through the virtual
    slots of a shard in order, and within one by ``order``, so numbering
    sorts one virtual slot at a time and never a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("slot_rows"))
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.select("virtual_slot", "shard").join(counts, "virtual_slot")
              .select("virtual_slot", "shard",
                      F.coalesce(F.sum("slot_rows").over(ahead), F.lit(0)).alias("first_position")))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    # One row per virtual slot: never more than the map has.
    return (records.withColumn("position", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("first_position") + F.col("position") - 1).cast("long"))
            .drop("first_position", "position"))
