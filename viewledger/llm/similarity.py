"""Near-duplicate documents: a chosen-path join on 5-word shingles.

Two documents are linked if their sets of shingles have a Jaccard similarity of
0.8 or more.  Texts with the same words are one set, however many copies exist.

1. *Split.*  Shared random orders of all shingles sample one shingle each from a
   set.  Sets that agree on the samples of a path share a bucket.  There are as many
   paths as a pair at the threshold needs to meet with the wanted recall.  The sets of
   crowded buckets are split anew by longer paths, of which there are more.
2. *Search.*  Inside a bucket, the sketches of all sets are compared.  One that stays
   crowded is searched in parts, and then across its parts unless its sets are
   connected already.
3. *Verify.*  Connected sets come together once with all their shingles.  Every
   pair of them is compared exactly, block by block, so a large group of near
   copies is spread over many tasks, and only counts and the links that keep the
   sets of two blocks connected leave.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.bitmaps import in_bitmap, key_bitmap
from viewledger.llm.inputs import read_table
from viewledger.llm.words import Words, mixed, word_slices
from viewledger.operators.components import components
from viewledger.session import configure
from viewledger.sources.staging import discard, staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999

#: Samples in a sketch; a path uses from two to ``DEEPEST`` of them.
SAMPLES = 64
DEEPEST = 4
#: Sets in a bucket from which it is split again, and sets compared in one go.
CROWDED = 500
BLOCK = 1000
#: Share of equal samples from which sets are compared exactly; four standard
#: deviations below the threshold.
SIMILAR_SKETCH = 0.6


def shingled(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, their documents' bounds, and a key of each word sequence.

    A text of fewer words than a shingle has one, made of all its words.  The
    key is null-like (0) for texts without words.
    """
    sums, inside = words.grams(SHINGLE_WORDS)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    place = np.arange(len(sums)) - np.repeat(words.bounds[:-1], counts)
    weighted = np.zeros(len(sums) + 1, np.uint64)
    np.cumsum(mixed(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
              out=weighted[1:])
    keys = mixed(weighted[words.bounds[1:]] - weighted[words.bounds[:-1]]
                 + counts.astype(np.uint64))
    keys[counts == 0] = 0
    sums[words.bounds[short]] = keys[short]
    inside[words.bounds[short]] = True
    kept = np.concatenate([[0], np.cumsum(inside)])
    return sums[inside], kept[words.bounds], keys


def sketches(shingles: np.ndarray, bounds: np.ndarray, samples: int) -> np.ndarray:
    """For each document (row) the lowest shingle in each of ``samples`` random orders."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, samples), np.uint32)
    if len(filled):
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        low = shingles.astype(np.uint32)
        factors = np.random.default_rng(5).integers(0, 1 << 31, (samples, 2), np.uint32) * 2 + 1
        for sample, (one, other) in enumerate(factors):
            order = high * one
            order ^= low * other
            order *= np.uint32(0x9E3779B1)
            out[filled, sample] = np.minimum.reduceat(order, bounds[filled])
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words in word_slices(batches):
        shingles, bounds, keys = shingled(words)
        values = pa.array(sketches(shingles, bounds, SAMPLES).view(np.int32).ravel())
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(keys.view(np.int64), mask=keys == 0),
             pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * SAMPLES, pa.int32()),
                                      values)],
            names=["id", "item", "sketch"])


def _by_group(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of sorted batches, one group of equal ``columns`` at a time."""
    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        keys = rows[columns].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for first, last in zip([0, *cuts[:-1]], cuts):
            yield rows.iloc[first:last]
        rest = rows.iloc[cuts[-1] if len(cuts) else 0:]
    if rest is not None and len(rest):
        yield rest


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all sets of a part that pairs with similar sketches connect."""
    for group in _by_group(batches, ["path", "part"]):
        items = group["item"].to_numpy()
        sketch = np.stack(group["sketch"].to_numpy())
        trees = np.arange(len(items))
        one, other = [], []
        for at in range(len(items)):
            near = np.flatnonzero((sketch == sketch[at]).mean(axis=1) >= SIMILAR_SKETCH)
            touched, first = np.unique(trees[near], return_index=True)
            if len(touched) > 1:
                one += [items[at]] * len(touched)
                other += items[near[first]].tolist()
                trees[np.isin(trees, touched)] = touched[0]
                if (trees == trees[0]).all():
                    break
        if one:
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], names=["a", "b"])


def _searched(items: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the similar sets of each ``part`` of a ``path``."""
    return staged(items.sparkSession, members.join(items.select("item", "sketch"), "item")
                  .repartition("path", "part").sortWithinPartitions("path", "part")
                  .select("path", "part", "item", "sketch").mapInArrow(_connected, "a long, b long"), "similar-sketches")


def _across_parts(items: DataFrame, crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Links in ``crowded`` buckets whose sets ``links`` do not connect: every two parts are compared."""
    roots = components(links).select(F.col("node").alias("item"), "root")
    apart = (crowded.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
             .groupBy("path").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("path"))
    own = F.pmod(F.xxhash64("item", "path"), F.col("parts"))
    pairs = (crowded.join(apart, "path").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return _searched(items, pairs.select(
        "item", "path", (F.least("own", "with") * F.col("parts") + F.greatest("own", "with")).alias("part")))


def _candidate_links(items: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all sets with similar sketches."""
    spark = items.sparkSession
    order = np.random.default_rng(7)
    left, links = items, None
    for depth in range(2, DEEPEST + 1):
        paths = math.ceil(math.log(1 - RECALL) / math.log(1 - THRESHOLD**depth))
        chosen = [order.permutation(SAMPLES)[:depth].tolist() for _ in range(paths)]
        path = F.array(*[F.xxhash64(F.lit(depth), F.lit(run), *[F.col("sketch")[s] for s in samples])
                         for run, samples in enumerate(chosen)])
        rows = staged(spark, left.select("item", F.explode(path).alias("path")), "paths")
        shared = staged(spark, rows.groupBy("path").count().where("count > 1"), "shared-buckets")
        members = rows.join(shared, "path").withColumn("parts", F.ceil(F.col("count") / (2 * CROWDED)))
        crowded = staged(spark, members.where(F.col("count") > CROWDED).select("item", "path", "parts", "count"),
                         "crowded-buckets")
        found = _searched(items, members.where(F.col("count") <= CROWDED).select(
            "item", "path", F.lit(0).cast("long").alias("part")))
        links = found if links is None else links.unionByName(found)
        discard(rows, shared)
        if crowded.isEmpty():
            return links
        left = items.join(crowded.select("item").distinct(), "item")
    # Some sets stand in every part and tie the parts together.
    draw = F.pmod(F.xxhash64("item", "path"), F.lit(1 << 30))
    everywhere = (F.col("parts") > 1) & (draw < F.lit(50.0 * (1 << 30)) / F.col("count"))
    links = links.unionByName(_searched(items, crowded.select(
        "item", "path", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                  .otherwise(F.array(draw % F.col("parts")))).alias("part"))))
    return links.unionByName(_across_parts(items, crowded.where("parts > 1"), links))


def _shingles_of(bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in word_slices(batches):
            shingles, bounds, keys = shingled(words)
            _, first = np.unique(keys, return_index=True)
            first = first[(keys[first] != 0) & in_bitmap(bitmap, keys[first])]
            sets = [np.unique(shingles[bounds[d]:bounds[d + 1]]).view(np.int64) for d in first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(sets, pa.list_(pa.int64()))],
                names=["item", "shingles"])
    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of two blocks (or of one with itself), all pairs.

    The links that leave connect all sets that similar pairs connect; there are
    at most as many as sets.
    """
    for group in _by_group(batches, ["cluster", "left", "right"]):
        one = group[group["block"] == group["left"]]
        other = group[group["block"] == group["right"]]
        same = group["left"].iloc[0] == group["right"].iloc[0]
        sizes = other["shingles"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(other)), sizes)
        shingles = np.concatenate([np.zeros(0, np.int64), *other["shingles"]])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        items, copies = other["item"].to_numpy(), other["copies"].to_numpy()
        links = np.zeros(len(other), np.int64)
        trees = np.arange(len(other))
        out = []
        for item, count, own in zip(one["item"], one["copies"], one["shingles"]):
            first, last = (np.searchsorted(shingles, own, side) for side in ("left", "right"))
            runs = last - first
            at = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
            common = np.bincount(owner[at], minlength=len(other))
            near = common >= THRESHOLD * (len(own) + sizes - common) - 1e-9
            near &= items != item
            found = np.flatnonzero(near)
            out.append((item, item, copies[found].sum()))
            # One link to each tree that the set touches makes them one tree.
            touched, first = np.unique(trees[found], return_index=True)
            out += [(item, end, 0) for end in items[found[first]]]
            if len(touched) > 1:
                trees[np.isin(trees, touched)] = touched[0]
            if not same:
                links[found] += count
        out += [(item, item, n) for item, n in zip(items, links) if n]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["a", "b", "links"])
                                         .astype("int64"), preserve_index=False)


def linked_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows with a similarity of ``THRESHOLD`` or more;
    ``class_id`` is the smallest id of all rows connected by such links.  A text
    without words (null, empty or punctuation only) has no links and its own id
    as class; a repeated row is a copy.  Other columns are ignored.
    """
    spark = configure(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = staged(spark, docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
                  .mapInArrow(_sketched, f"id {kind}, item long, sketch array<int>"), "sketches")
    items = staged(spark, rows.where("item is not null").groupBy("item").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"),
        F.first("sketch").alias("sketch")), "distinct-texts")

    clusters = components(_candidate_links(items)).select(
        F.col("node").alias("item"), F.col("root").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = staged(spark, clusters.join(sizes, "cluster").join(items.select("item", "copies"), "item"),
                    "clusters")
    sets = (docs.select(F.col(text).cast("string").alias("text"))
            .mapInArrow(_shingles_of(key_bitmap(placed, "item")), "item long, shingles array<long>")
            .groupBy("item").agg(F.first("shingles").alias("shingles")))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    pairs = (placed.join(sets, "item").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "with")).withColumn("right", F.greatest("block", "with"))
             .repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
             .select("cluster", "left", "right", "block", "item", "copies", "shingles"))
    links = staged(spark, pairs.mapInArrow(_compared, "a long, b long, links long"), "links")

    classes = components(links).select(F.col("node").alias("item"), "root")
    counts = links.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    known = (items.select("item", "copies", "first_id").join(classes, "item", "left")
             .join(counts, "item", "left").withColumn("root", F.coalesce("root", "item")))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = known.join(smallest, "root").select(
        "item", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("id", "item").join(found, "item", "left").select(
        F.col("id").alias(doc_id),
        F.when(F.col("item").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return linked_documents(read_table(spark, base_dir, "documents"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id.

    Of rows with the same id, all stay unless their class keeps another id.
    """
    dropped = staged(docs.sparkSession, linked_documents(docs).where("doc_id != class_id")
                     .select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
