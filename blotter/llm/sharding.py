"""Shards of near equal bytes over a fixed number of virtual slots.

Each record is hashed into one of a few thousand slots. Only the bytes per slot
are added up, and a versioned table maps slots to shards. Rebalancing writes a
new version of that table; records are never hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import run_folder

SLOTS = 8192
#: Records that are numbered together inside a slot.
PARTS = 16


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes per slot, one row for every slot that holds records: ``virtual_slot, bytes``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def balance(sizes: DataFrame, shards: int, version: int = 1, loads: Column | None = None) -> DataFrame:
    """Map slots to shards so that bytes are near equal: ``version, virtual_slot, shard``.

    The slots, largest first, each go to the shard with the fewest bytes so far.
    ``sizes`` has at most one row per slot, so one expression can walk over it.
    ``loads`` are the bytes that the shards already hold, by default none.
    """
    ordered = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False)
    start = F.struct(
        (F.array_repeat(F.lit(0).cast("long"), shards) if loads is None else loads).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("map"),
    )

    def add(done, slot):
        lightest = (F.array_position(done.loads, F.array_min(done.loads)) - 1).cast("int")
        return F.struct(
            F.transform(done.loads, lambda load, k: F.when(k == lightest, load + slot.bytes).otherwise(load)).alias("loads"),
            F.concat(done.map, F.array(F.struct(slot.virtual_slot.alias("virtual_slot"), lightest.alias("shard")))).alias("map"),
        )

    walked = sizes.agg(F.aggregate(ordered, start, add).map.alias("map"))
    return walked.select(F.explode("map").alias("m")).select(F.lit(version).alias("version"), "m.virtual_slot", "m.shard")


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int, slack: float = 0.05) -> DataFrame:
    """The next version of a slot map for new ``sizes``, or for more or fewer shards.

    A shard keeps its slots, largest first, until they exceed the mean by
    ``slack``. Only the rest moves, to the shards with the fewest bytes, along
    with slots that the latest version of ``slot_map`` lacks.
    """
    newest = slot_map.groupBy("virtual_slot").agg(F.max(F.struct("version", "shard")).alias("last"))
    both = newest.join(sizes, "virtual_slot", "full").select("virtual_slot", F.col("last.shard").alias("shard"), F.coalesce("bytes", F.lit(0)).alias("bytes"))
    most = F.lit(sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)) / shards * (1 + slack)).scalar())
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    marked = both.withColumn("stays", F.coalesce((F.col("shard") < shards) & (held <= most), F.lit(False)))
    stays, moves = marked.where("stays"), marked.where("NOT stays")
    held_now = {r.shard: r.load for r in stays.groupBy("shard").agg(F.sum("bytes").alias("load")).collect()}  # a row per shard
    loads = F.array(*[F.lit(held_now.get(k, 0)).cast("long") for k in range(shards)])
    version = slot_map.agg(F.coalesce(F.max("version"), F.lit(0)) + 1).scalar()
    moved = balance(moves.select("virtual_slot", "bytes"), shards, 0, loads).drop("version")
    return stays.select("virtual_slot", "shard").unionByName(moved).select(version.alias("version"), "virtual_slot", "shard")


def shard_documents(documents: DataFrame, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Deal all documents to ``shards`` shards with near equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard,
    virtual_slot, version``. ``size`` is the text's UTF-8 bytes plus 8; a null
    text has none and the checksum of an empty one. ``slot`` is the place in the
    shard, from 0 without gaps. ``grown_shard`` is null, as the law is ``bytes``.
    Repeated rows are dealt one by one; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "sharding")
    documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part"),
    ).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    balance(slot_sizes(records, slots), shards).write.parquet(f"{folder}/slot_map")
    slot_map = spark.read.parquet(f"{folder}/slot_map").where("version = 1")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = records.groupBy("virtual_slot", "part").count().join(slot_map, "virtual_slot")
    firsts = parts.select("virtual_slot", "part", "shard", "version", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("nth", F.row_number().over(within) - 1)
        .join(firsts, ["virtual_slot", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first") + F.col("nth")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version",
        )
    )
