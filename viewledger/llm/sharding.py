"""Deal documents into shards of near equal bytes through a fixed set of slots.

A document's id is hashed into one of ``SLOTS`` slots, for good.  The bytes of each
slot are added up, and a map says which shard holds each slot; the heaviest slots
are dealt first, each to the lightest shard.  When shards are added or the slots
have grown apart, the map is edited: slots stay where they are as long as their
shard is not above the mean, and only the others move.  Each edit is stored as a
new version, so readers of an older one are not disturbed.

A slot above a ``PARTS``-th of all bytes, as a very often repeated id makes, is
divided into so many parts, which the map holds one by one.  The map thus has at
most ``SLOTS + PARTS * PARTS`` rows, whatever the number of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.session import new_run_dir
from viewledger.sources.staging import staged

SLOTS = 4096
SHARDS = 8
PARTS = 64

MAP = "virtual_slot int, part int, parts int, bytes long, shard int"


def sized_records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, the slot and a number for each row of ``docs``.

    The size is that of the text in UTF-8 plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
        F.monotonically_increasing_id().alias("row"))


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("row"), parts).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """The bytes of every slot, or of every part of a slot too heavy for one shard."""
    spark = records.sparkSession
    whole = Window.partitionBy(F.lit(0))
    slots = (spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
             .join(records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")),
                   "virtual_slot", "left")
             .withColumn("parts", F.when(F.col("bytes") * PARTS > F.sum("bytes").over(whole), PARTS)
                         .otherwise(1)))
    slots = staged(spark, slots, "slot-bytes")
    heavy = slots.where("parts > 1").select("virtual_slot", "parts")
    split = (records.join(F.broadcast(heavy), "virtual_slot")
             .groupBy("virtual_slot", _part(F.col("parts")).alias("part"))
             .agg(F.sum("size").alias("bytes")))
    parts = heavy.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (slots.where("parts = 1").select("virtual_slot", F.lit(0).alias("part"), "parts", "bytes")
            .unionByName(parts.join(split, ["virtual_slot", "part"], "left"))
            .withColumn("bytes", F.coalesce("bytes", F.lit(0))))


def balanced_map(loads: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """Which shard holds each slot, from the slots' bytes and the map used so far.

    Of each shard in ``previous``, the heaviest slots stay while their sum is within
    the mean of all shards.  What is left goes, heaviest first, to the shard that is
    lightest by then.  Empty slots count as one byte, so that they are spread as well.
    """
    weight = F.col("bytes") + 1
    if previous is None:
        known = loads.withColumn("old", F.lit(None).cast("int"))
    else:
        known = loads.join(previous.select("virtual_slot", "part", F.col("shard").alias("old")),
                           ["virtual_slot", "part"], "left")
    order = (F.col("bytes").desc(), F.col("virtual_slot"), F.col("part"))
    mean = F.sum(weight).over(Window.partitionBy(F.lit(0))) / shards
    held = F.sum(weight).over(Window.partitionBy("old").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stays = F.coalesce((F.col("old") < shards) & (held <= mean), F.lit(False))
    slot = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "part", "parts", "bytes",
                    F.when(stays, F.col("old")).alias("shard"))
    slots = known.select(slot.alias("slot")).agg(F.sort_array(F.collect_list("slot")).alias("slots"))

    staying = F.filter("slots", lambda s: s.shard.isNotNull())
    moving = F.filter("slots", lambda s: s.shard.isNull())
    kept = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("staying", lambda s: s.shard == shard), F.lit(0).cast("long"),
        lambda total, s: total + s.bytes + 1))

    def lightest(totals: Column) -> Column:
        return (F.array_position(totals, F.array_min(totals)) - 1).cast("int")

    dealt = F.aggregate(
        "moving", F.struct(F.col("kept").alias("totals"), F.array().cast("array<int>").alias("shards")),
        lambda done, s: F.struct(
            F.transform(done.totals, lambda total, shard: F.when(
                shard == lightest(done.totals), total + s.bytes + 1).otherwise(total)).alias("totals"),
            F.concat(done.shards, F.array(lightest(done.totals))).alias("shards")),
        lambda done: done.shards)
    moved = F.zip_with("moving", "dealt", lambda s, shard: s.withField("shard", shard))
    return (slots.select(staying.alias("staying"), moving.alias("moving"))
            .withColumn("kept", kept).withColumn("dealt", dealt)
            .select(F.inline(F.concat("staying", moved))).drop("order"))


def store_map(shard_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a map as a new version; an existing version is never overwritten."""
    shard_map.coalesce(1).write.parquet(os.path.join(folder, f"version={version}"))
    return stored_map(shard_map.sparkSession, folder, version)


def stored_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP).parquet(os.path.join(folder, f"version={version}"))


def in_shards(records: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Add ``part`` and ``shard`` to ``sized_records``; the map is small by construction."""
    return (records.join(F.broadcast(shard_map.drop("bytes")), "virtual_slot")
            .where(F.col("part") == _part(F.col("parts"))).drop("parts"))


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps.

    Records are numbered within a slot and moved on by the counts of the shard's
    earlier slots, so no task numbers a whole shard.
    """
    unit = ("virtual_slot", "part")
    before = Window.partitionBy("shard").orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", *unit).agg(F.count("*").alias("n")).select(
        *unit, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*unit).orderBy("doc_id", "text_crc32", "row"))
    return (placed.withColumn("place", place).join(F.broadcast(starts), [*unit])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("start", "place"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` with its size, slot, shard and place in the shard.

    An empty table gives no rows; documents without an id share a slot, and repeated
    rows are placed one by one.  Columns other than ``doc_id`` and ``text`` are ignored.
    The same files give the same shards.
    """
    spark = docs.sparkSession
    records = staged(spark, sized_records(docs), "sized-records")
    shard_map = store_map(balanced_map(slot_loads(records), shards), new_run_dir(spark, "shard-map"), 1)
    return numbered(in_shards(records, shard_map)).drop("row")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, in shards of near equal bytes."""
    return sharded_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
