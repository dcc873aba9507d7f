"""Shards of near-equal bytes over fixed virtual slots.

Records are hashed into thousands of slots, and a small versioned table maps each
slot to a shard.  Placing a record needs its hash and that table alone; balancing
means editing the table, so only the records of moved slots change shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sinks import latest_version, next_version
from ..session import fresh_path
from .rows import quoted, stored

SLOTS = 8192        # bounds the slot tables, whatever the number of records


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row; size: bytes of the text
    plus 16.  A null text has no bytes."""
    text = F.coalesce(quoted(text_col), F.lit("")).cast("binary")
    return docs.select(quoted(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(rows: DataFrame) -> DataFrame:
    """(virtual_slot, n_rows, bytes) of the slots in use."""
    return rows.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("bytes"))


def packed(loads: DataFrame, shards: int, held: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, shard): each slot, largest first, goes to the shard with the
    fewest bytes so far.  ``held`` (shard, bytes) is what shards hold already.

    The fold runs over one row that holds all slots, at most SLOTS of them."""
    start = F.expr(f"array_repeat(0L, {shards})")
    line = loads.agg(F.sort_array(F.collect_list(F.struct(
        F.col("bytes").cast("long").alias("bytes"), "virtual_slot")), asc=False).alias("slots"))
    if held is None:
        line = line.withColumn("__held", start)
    else:
        kept = held.agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))).alias("kept"))
        line = line.withColumn("one", F.lit(1)).join(kept.withColumn("one", F.lit(1)), "one").withColumn(
            "__held", F.expr(f"transform(sequence(0, {shards - 1}), i -> coalesce(try_element_at(kept, i), 0L))"))
    return line.select(F.inline(F.expr("""
        aggregate(slots,
                  named_struct('loads', __held, 'made', cast(array() as array<struct<virtual_slot int, shard int>>)),
                  (done, slot) -> transform(
                      array(array_min(transform(done.loads, (load, i) -> struct(load, i))).i),
                      least -> named_struct(
                          'loads', transform(done.loads, (load, i) -> if(i = least, load + slot.bytes, load)),
                          'made', array_append(done.made, named_struct('virtual_slot', slot.virtual_slot,
                                                                       'shard', least))))[0],
                  done -> done.made)""")))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int, slack: float = 0.01) -> DataFrame:
    """An edited (virtual_slot, shard) for new loads or another number of shards.

    Every shard keeps its slots, largest first, up to its fair share of the bytes and
    the part ``slack`` more; slots beyond that, of shards that are gone, and new ones
    are packed into what room is left."""
    total = loads.agg(F.sum("bytes").alias("total"))
    order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    now = loads.join(slot_map.select("virtual_slot", "shard"), "virtual_slot", "left").withColumn(
        "filled", F.sum("bytes").over(order)).withColumn("one", F.lit(1)).join(
        total.withColumn("one", F.lit(1)), "one")
    stays = F.coalesce((F.col("shard") < shards) & (F.col("filled") <= F.col("total") / shards * (1 + slack)), F.lit(False))
    now = stored(now.withColumn("stays", stays), "slots")
    kept = now.filter("stays")
    moved = packed(now.filter("not stays"), shards, kept.groupBy("shard").agg(F.sum("bytes").cast("long").alias("bytes")))
    return kept.select("virtual_slot", "shard").union(moved)


def save_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Add ``slot_map`` to the map table at ``path`` as its next version; earlier ones
    stay readable.  Returns the version as stored."""
    version = next_version(slot_map.sparkSession, path)
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(slot_map.sparkSession, path, version)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """A version of the map at ``path``, by default the newest; None where there is none."""
    version = version or latest_version(spark, path)
    return version and spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def completed(slot_map: DataFrame | None, loads: DataFrame, shards: int) -> DataFrame | None:
    """``slot_map`` with the slots of ``loads`` that it lacks, packed beside the bytes that
    its shards hold; None if it lacks none."""
    if slot_map is None:
        return packed(loads, shards)
    new = loads.join(slot_map, "virtual_slot", "left_anti")
    if new.isEmpty():
        return None
    held = loads.join(slot_map, "virtual_slot").groupBy("shard").agg(F.sum("bytes").cast("long").alias("bytes"))
    return slot_map.union(packed(new, shards, held))


def rebalance(docs: DataFrame, map_path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
              slots: int = SLOTS) -> DataFrame:
    """Save and return the next version of the map at ``map_path``, edited for the bytes of
    ``docs`` and for ``shards`` shards.  Slots without rows in ``docs`` leave the map."""
    loads = stored(slot_loads(slotted(docs, id_col, text_col, slots)), "loads")
    return save_map(rebalanced(read_map(docs.sparkSession, map_path), loads, shards), map_path)


def sharded(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
            slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, place) of every row of ``docs``.

    ``place`` counts the rows of a shard from 0 without gaps.  Rows go where the newest map
    at ``map_path`` puts their slots, so later batches join the shards of earlier ones.
    Slots that it lacks are packed into ``shards`` shards and saved as its next version;
    ``rebalance`` changes the others.  Without ``map_path`` a new map is made in the shared
    folder.  Null ids and repeated rows are records like others."""
    spark = docs.sparkSession
    map_path = map_path or fresh_path(spark, "slot-map")
    rows = stored(slotted(docs, id_col, text_col, slots), "slotted")
    loads = stored(slot_loads(rows), "loads")
    slot_map = read_map(spark, map_path)
    more = completed(slot_map, loads, shards)
    slot_map = slot_map if more is None else save_map(more, map_path)
    before = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = loads.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", (F.sum("n_rows").over(before) - F.col("n_rows")).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return rows.withColumn("nth", F.row_number().over(within)).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard",
        (F.col("first") + F.col("nth") - 1).alias("place"))
