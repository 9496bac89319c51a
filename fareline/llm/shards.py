"""Shards by fixed virtual slots: a record's slot never changes, only the slot's shard does.

Records are hashed into thousands of slots. A versioned table maps slots to shards; a rebalancing edits the table and
moves whole slots, so that no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
SHARDS = 16


def with_virtual_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Append `virtual_slot`, which depends on `doc_id` alone. Null ids share one slot."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))


def slot_loads(rows: DataFrame) -> list[tuple[int, int, int]]:
    """Slot, bytes and rows of each slot in use: at most as many rows as there are slots."""
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    return [tuple(row) for row in sums.orderBy("virtual_slot").collect()]


def assign_slots(loads: dict[int, int], shards: int = SHARDS, current: dict[int, int] | None = None,
                 tolerance: float = 0.0) -> dict[int, int]:
    """Map slots to shards so that the shards' bytes are near equal.

    Without a current map the largest slots are dealt first, each to the emptiest shard. With one, slots stay where
    they are but for those that must leave a shard above the mean by more than `tolerance` (a fraction) or one that no
    longer exists; those are dealt the same way.
    """
    limit = sum(loads.values()) / shards * (1 + tolerance)
    kept: dict[int, int] = {}
    fill = dict.fromkeys(range(shards), 0)
    largest_first = sorted(loads, key=lambda slot: (-loads[slot], slot))
    for slot in largest_first if current else ():
        shard = current.get(slot, shards)
        if shard < shards and fill[shard] + loads[slot] <= limit:
            kept[slot] = shard
            fill[shard] += loads[slot]
    heap = [(size, shard) for shard, size in fill.items()]
    heapq.heapify(heap)
    for slot in largest_first:
        if slot not in kept:
            size, kept[slot] = heapq.heappop(heap)
            heapq.heappush(heap, (size + loads[slot], kept[slot]))
    return kept


def save_slot_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> DataFrame:
    """Write a version of the slot-to-shard map beside the earlier ones, and read it back."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1)
    rows.write.mode("errorifexists").parquet(f"{path}/version={version}")
    return load_slot_map(spark, path, version)


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def shard_documents(docs: DataFrame, map_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Deal all documents to shards of near equal bytes by a new slot map, stored as version 1 below `map_path`.

    Returns `doc_id`, `size` (UTF-8 bytes and one more), `text_crc32`, `virtual_slot`, `shard` and `slot`, the row's
    place in its shard, from 0 without gaps. A null text counts as empty. Rows that repeat a `doc_id` go to one shard,
    each with a place of its own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = with_virtual_slot(rows, slots).checkpoint()  # a few bytes a row: the texts are read once
    loads = slot_loads(rows)
    slot_map = assign_slots({slot: size for slot, size, _ in loads}, shards)
    stored = save_slot_map(docs.sparkSession, map_path, 1, slot_map)
    before, ends = {}, dict.fromkeys(range(shards), 0)
    for slot, _, n in loads:  # places that the shard's earlier slots take
        before[slot] = ends[slot_map[slot]]
        ends[slot_map[slot]] += n
    offsets = docs.sparkSession.createDataFrame(sorted(before.items()), "virtual_slot int, before long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = rows.withColumn("_place", in_slot).join(F.broadcast(stored.join(offsets, "virtual_slot")), "virtual_slot")  # one row for each slot
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("_place") - 1).alias("slot"))
