"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand slots, and slots, not records,
are assigned to shards.  Rebalancing sums the bytes of each slot and edits the
map: slots move from the fullest to the emptiest shard until no move helps.  All
other slots stay where they were, so little data moves when shards are added or
the corpus changes.  Each edit is stored as a new version; old ones stay readable.

Records are spread by their id, text checksum and size, so a common text or a
repeated id does not fill one slot.  (Rows equal in all three share a slot.)
The driver sees one number per slot.  A record's place in its shard is its rank
within its slot plus the sizes of the shard's earlier slots: no task sorts a
whole shard.

Edge cases: a NULL text has one byte; NULL ids hash like a value of their own.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.runtime import run_folder

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each document; ``size`` is the text's UTF-8 bytes plus one."""
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def rebalanced(shard_of: list[int], slot_bytes: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard list so that the shards' bytes are as near equal as moving single slots allows.

    Slots on shards that no longer exist move first.  Then the largest slot that
    fits half the gap goes from the fullest to the emptiest shard, again and again.
    """
    edited = [s if 0 <= s < shards else -1 for s in shard_of]
    load = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(edited):
        if shard < 0:
            homeless.append(slot)
        else:
            load[shard] += slot_bytes[slot]
            held[shard].append(slot)
    for slot in sorted(homeless, key=lambda s: -slot_bytes[s]):
        shard = load.index(min(load))
        load[shard] += slot_bytes[slot]
        held[shard].append(slot)
        edited[slot] = shard
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        # Moving a slot of b bytes leaves a gap of |gap - 2b|: any b below the gap narrows it.
        fitting = [s for s in held[full] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return edited
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[full].remove(slot)
        held[empty].append(slot)
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]
        edited[slot] = empty


def _looked_up(values: list[int], slot: Column) -> Column:
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), slot)


class SlotMap:
    """The versions of one slot-to-shard map, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS):
        self.spark, self.path, self.slots = spark, path, slots

    def store(self, version: int, shard_of: list[int]) -> None:
        """Write one version; an existing version is never changed."""
        slot = F.col("id").cast("int")
        (
            self.spark.range(self.slots)
            .select(slot.alias("virtual_slot"), _looked_up(shard_of, slot).cast("int").alias("shard"))
            .coalesce(1)
            .write.parquet(f"{self.path}/version={version}")
        )

    def load(self, version: int) -> list[int]:
        """The shard of every slot in one version."""
        rows = self.spark.read.parquet(f"{self.path}/version={version}").collect()
        return [shard for _, shard in sorted((r.virtual_slot, r.shard) for r in rows)]


def assign(records: DataFrame, slot_map: SlotMap, shards: int) -> DataFrame:
    """Balance the shards' bytes and place every record: adds ``shard`` and ``slot``, its place there from 0.

    ``records`` is the result of ``with_slots``.  Version 0 of the map deals the
    slots out in turn; version 1 is rebalanced by the bytes found.
    """
    slot_map.store(0, [s % shards for s in range(slot_map.slots)])
    sizes = {
        r.virtual_slot: (r.bytes, r.rows)
        for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    }
    slot_bytes = [sizes.get(s, (0, 0))[0] for s in range(slot_map.slots)]
    slot_map.store(1, rebalanced(slot_map.load(0), slot_bytes, shards))
    shard_of = slot_map.load(1)
    first, filled = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        first.append(filled[shard])
        filled[shard] += sizes.get(slot, (0, 0))[1]
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumns(
        {
            "shard": _looked_up(shard_of, F.col("virtual_slot")).cast("int"),
            "slot": _looked_up(first, F.col("virtual_slot")) + F.row_number().over(in_slot) - 1,
        }
    )


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """All documents in ``shards`` shards of near equal bytes, under a new slot map."""
    slot_map = SlotMap(docs.sparkSession, run_folder(docs.sparkSession, "slot-map"), slots)
    return assign(with_slots(docs, slots), slot_map, shards)
