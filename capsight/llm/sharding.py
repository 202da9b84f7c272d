"""Shards of near-equal size through fixed virtual slots and a versioned slot map.

Records hash into a fixed number of virtual slots, bytes are added up per slot, and a small
table maps slots to shards. Rebalancing edits that table: it releases slots only from shards
above the target and gives them to the lightest ones, so most records stay where they are.
Copies of a text share a slot, and so a shard, unless together they are larger than a shard; those
are dealt over several slots by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.frames import gapless_rank, text_or_empty, written

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


def record_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size in bytes, CRC-32 of the text and a key that equal texts share."""
    text = text_or_empty()
    return docs.select(
        "doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))


def virtual_slots(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``: by text, and by document too where copies outweigh a shard.

    Fewer than ``shards`` texts can be that large, so that table may be broadcast.
    """
    by_text = records.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = by_text.agg(F.sum("bytes").alias("total"))
    large = (by_text.join(F.broadcast(total))
             .where(F.col("bytes") * shards > F.col("total"))
             .select("text_key", F.ceil(F.col("bytes") * 16 * shards / F.col("total")).alias("spread")))
    salt = F.when(F.col("spread").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("spread")))
    return (records.join(F.broadcast(large), "text_key", "left")
            .withColumn("virtual_slot", F.pmod(
                F.xxhash64("text_key", F.coalesce(salt, F.lit(0).cast("long"))), F.lit(slots)))
            .drop("spread"))


def _lightest_first(slots: Column, loads: Column) -> Column:
    """Give each slot of an array, in order, to the shard that is lightest by then."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("to"))

    def give(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        loads = F.transform(state["loads"], lambda load, i: F.when(
            i == shard - 1, load + slot["bytes"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["to"], F.array(shard - 1)).alias("to"))

    return F.aggregate(slots, start, give, lambda state: state["to"])


def rebalance(slot_bytes: DataFrame, shards: int, slot_map: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: version, virtual_slot, shard and bytes per slot.

    ``slot_bytes`` has virtual_slot and bytes. Without ``slot_map`` every slot is dealt out.
    With one, each shard keeps its slots up to the mean load, largest first; only the rest
    and the slots of shards that no longer exist move. The work is on one row per slot.
    """
    if slot_map is None:
        placed = slot_bytes.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        placed = slot_bytes.join(slot_map.drop("bytes"), "virtual_slot", "left")
    everything = Window.partitionBy()
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    stays = ((F.col("shard") < shards)
             & (F.sum("bytes").over(by_size) * shards <= F.sum("bytes").over(everything)))
    placed = placed.select(
        (F.coalesce(F.max("version").over(everything), F.lit(0)) + 1).cast("int").alias("version"),
        "virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard"))
    kept = placed.where("shard is not null")
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.coalesce(
        F.element_at("load_of", s), F.lit(0).cast("long")))
    load_of = kept.groupBy("shard").agg(F.sum("bytes").alias("load")).agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("load_of"))
    moved = (placed.where("shard is null").groupBy("version").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("slots"))
        .join(F.broadcast(load_of))
        .select("version", F.explode(F.arrays_zip("slots", _lightest_first(F.col("slots"), loads)
                                                  .alias("to"))).alias("one"))
        .select("version", "one.slots.virtual_slot", "one.slots.bytes", F.col("one.to").alias("shard")))
    return kept.unionByName(moved)


def shard_documents(docs: DataFrame, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Deal all documents to shards of near-equal bytes and number them within each shard.

    A null text has no bytes; repeated rows are separate records; an empty table gives no rows.
    Returns doc_id, size, text_crc32, law (always 'bytes'), shard, slot (the record's number in
    its shard, gapless from 0), grown_shard (null: sizes decide, not the key), virtual_slot and
    map_version.
    """
    records = written(virtual_slots(written(record_sizes(docs), "record-sizes"), shards, slots),
                      "slotted-records")
    slot_bytes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_map = written(rebalance(slot_bytes, shards), "slot-map")
    placed = records.join(F.broadcast(slot_map.drop("bytes")), "virtual_slot")
    ranked = gapless_rank(placed, "shard", ["doc_id", "text_crc32", "size"], "slot", "virtual_slot")
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        F.col("version").alias("map_version"))
