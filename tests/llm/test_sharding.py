"""Shards of near equal bytes, and maps edited when shards are added."""

import collections
import zlib

from pyspark.sql import functions as F
from texts import documents, prose

from viewledger.llm import sharding


def placed(docs, **options):
    return sharding.sharded_documents(docs, **options).collect()


def spread(rows, shards):
    sizes = collections.Counter({shard: 0 for shard in range(shards)})
    for row in rows:
        sizes[row.shard] += row.size
    return max(sizes.values()) - min(sizes.values())


def test_shards_have_near_equal_bytes_and_gapless_places(spark):
    texts = [prose(n, 1 + n % 90) for n in range(900)] + [None, "", "é" * 7, prose(1, 4000)]
    rows = placed(documents(spark, texts))
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        n: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for n, t in enumerate(texts)}
    assert spread(rows, 8) < 100
    by_shard = collections.defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row.slot)
    assert sorted(by_shard) == list(range(8))
    assert all(sorted(places) == list(range(len(places))) for places in by_shard.values())


def test_an_often_repeated_id_is_spread_over_the_shards(spark):
    docs = spark.range(6000).select(
        F.when(F.col("id") < 3000, F.lit(5)).when(F.col("id") > 3100, F.col("id")).alias("doc_id"),
        F.lit("same words here").alias("text"))
    rows = placed(docs)
    assert len(rows) == 6000 and spread(rows, 8) <= 16
    assert {r.shard for r in rows if r.doc_id == 5} == set(range(8))
    assert sorted(r.slot for r in rows if r.shard == 3) == list(range(sum(r.shard == 3 for r in rows)))


def test_an_empty_table_has_no_shards(spark):
    assert placed(documents(spark, ["a"]).where("false")) == []


def test_a_new_shard_takes_slots_and_the_rest_stay(spark, scratch):
    records = sharding.sized_records(spark.range(20000).select(F.col("id").alias("doc_id"),
                                                               F.repeat(F.lit("x"), F.col("id").cast("int") % 300).alias("text")))
    loads = sharding.slot_loads(records).cache()
    first = sharding.store_map(sharding.balanced_map(loads, 8), scratch, 1)
    second = sharding.store_map(sharding.balanced_map(loads, 9, previous=first), scratch, 2)
    old, new = ({r.virtual_slot: r for r in m.collect()} for m in (first, second))
    assert len(old) == len(new) == sharding.SLOTS
    moved = [slot for slot in old if old[slot].shard != new[slot].shard]
    assert {new[slot].shard for slot in moved} >= {8}
    total = sum(r.bytes for r in new.values())
    assert sum(old[slot].bytes for slot in moved) < total / 9 * 1.1
    sizes = collections.Counter()
    for row in new.values():
        sizes[row.shard] += row.bytes
    assert max(sizes.values()) - min(sizes.values()) < total / 9 * 0.02
    unchanged = sharding.balanced_map(loads, 9, previous=second).collect()
    assert sum(r.shard != new[r.virtual_slot].shard for r in unchanged) < sharding.SLOTS * 0.01
    assert sharding.stored_map(spark, scratch, 1).count() == sharding.SLOTS
