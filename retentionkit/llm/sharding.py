"""Sharding by fixed virtual slots, with a stored slot-to-shard map.

Each record hashes into one of a few thousand slots that never change.  Only
the map from slots to shards does: it is built from the bytes that each slot
holds, kept as a versioned table, and edited when shards are added or sizes
drift, so a rebalance moves whole slots and leaves the others in place.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.llm.columns import written
from retentionkit.sources.workspace import versions, write_version

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot; `version` counts the edits."""

    shards: tuple[int, ...]
    n_shards: int
    version: int = 1


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes in each slot, from rows with a `virtual_slot` and a `size`; at most as many entries as slots."""
    return {r.virtual_slot: r.total for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("total")).collect()}


def build_map(sizes: dict[int, int], n_shards: int, n_slots: int = SLOTS) -> SlotMap:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    shards = [0] * n_slots
    loads = [(0, shard) for shard in range(n_shards)]
    for slot in sorted(range(n_slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = loads[0]
        shards[slot] = shard
        heapq.heapreplace(loads, (load + sizes.get(slot, 0), shard))
    return SlotMap(tuple(shards), n_shards)


def rebalance(current: SlotMap, sizes: dict[int, int], n_shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next version of a map, for new sizes or another number of shards.

    Slots leave shards that are gone or hold more than the mean by
    `tolerance`, and go to the emptiest shards; all others stay.
    """
    held: list[list[int]] = [[] for _ in range(n_shards)]
    moving = []
    for slot, shard in enumerate(current.shards):
        (held[shard] if shard < n_shards else moving).append(slot)
    most = sum(sizes.values()) / n_shards * (1 + tolerance)
    loads = []
    for shard, slots in enumerate(held):
        load = sum(sizes.get(s, 0) for s in slots)
        for slot in sorted(slots, key=lambda s: (-sizes.get(s, 0), s)):
            if load > most and sizes.get(slot, 0) <= load - most / (1 + tolerance):
                moving.append(slot)
                load -= sizes.get(slot, 0)
        loads.append((load, shard))
    heapq.heapify(loads)
    shards = list(current.shards)
    for slot in sorted(moving, key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = loads[0]
        shards[slot] = shard
        heapq.heapreplace(loads, (load + sizes.get(slot, 0), shard))
    return replace(current, shards=tuple(shards), n_shards=n_shards, version=current.version + 1)


def map_table(spark: SparkSession, slot_map: SlotMap) -> DataFrame:
    """The map as rows: `version`, `n_shards`, `virtual_slot`, `shard`."""
    rows = [(slot_map.version, slot_map.n_shards, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    return spark.createDataFrame(rows, "version int, n_shards int, virtual_slot int, shard int")


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Add a version of the map to `folder`; earlier ones stay."""
    write_version(map_table(spark, slot_map).coalesce(1), folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap | None:
    """A stored version of the map, or the latest; None if there is none."""
    folders = versions(spark, folder)
    if not folders:
        return None
    table = spark.read.parquet(*folders).where(F.col("version") == version) if version else spark.read.parquet(folders[-1])
    rows = table.orderBy("virtual_slot").collect()
    return SlotMap(tuple(r.shard for r in rows), rows[0].n_shards, rows[0].version) if rows else None


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `shard`, and `slot`: the row's place in its shard, without gaps from 0.

    Places follow the virtual slots of a shard and are counted within each, so
    no task holds a whole shard.  `records` is read twice.
    """
    shards = map_table(records.sparkSession, slot_map).select("virtual_slot", "shard")
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(F.broadcast(shards), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    placed = records.withColumn("place", F.row_number().over(within) - 1)
    # one row per virtual slot, a few thousand at most
    return placed.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("first") + F.col("place")).drop("first", "place")


def shard_documents(
    docs: DataFrame, n_shards: int = 16, n_slots: int = SLOTS, map_folder: str | None = None
) -> DataFrame:
    """Spread documents over `n_shards` shards of nearly equal bytes.

    Returns `doc_id`, `size` (UTF-8 bytes of the text plus 1; 1 for NULL),
    `text_crc32`, `law` ('bytes'), `shard`, `slot`, `grown_shard` (always NULL:
    where rows go after growth depends on sizes) and `virtual_slot`.  Records
    hash by id and text, so copies of one text spread like other rows; rows
    that repeat both share a slot.  NULL ids are hashed by their text.

    `map_folder` keeps the slot map from run to run: the latest version there is
    edited for the present sizes, so only as many slots move as the balance needs,
    and saved as the next one if it changed.  A stored map keeps its number of
    slots.  Without a folder the map is made anew.  One run at a time may use a folder.
    """
    spark = docs.sparkSession
    stored = load_map(spark, map_folder) if map_folder else None
    n_slots = len(stored.shards) if stored else n_slots
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_slots)).cast("int"))
    records = written(records, "records")
    sizes = slot_bytes(records)
    slot_map = rebalance(stored, sizes, n_shards) if stored else build_map(sizes, n_shards, n_slots)
    if map_folder and (not stored or (slot_map.shards, n_shards) != (stored.shards, stored.n_shards)):
        save_map(spark, slot_map, map_folder)
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
