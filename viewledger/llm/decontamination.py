"""Find benchmark text in training documents by winnowed fingerprints.

A benchmark item is broken into windows of ten consecutive words (a shorter
item is one window).  Both sides keep the smallest 5-word hash of every run of
six neighbouring ones, so any ten words that two texts share leave a
fingerprint in common.  Document fingerprints that no item has are dropped by a
bitmap of fixed size; each one left is extended to the windows around it, and
those are joined with the items' windows word for word.  The result is exact:
the fingerprints only decide where to look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.bitmaps import in_bitmap, key_bitmap
from viewledger.llm.inputs import read_table
from viewledger.llm.words import Words, word_slices
from viewledger.session import configure
from viewledger.sources.staging import staged

WINDOW_WORDS = 10
GRAM_WORDS = 5


def winnowed(words: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the ``gram``-word fingerprints such that every
    ``length`` words in a row hold one.  Equal minima are all kept."""
    sums, _ = words.grams(gram)
    run = length - gram + 1
    total = len(sums) - run + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = sums[:total].copy()
    for step in range(1, run):
        np.minimum(lowest, sums[step:step + total], out=lowest)
    whole = np.arange(total) + length <= np.repeat(words.bounds[1:], words.counts)[:total]
    keep = np.zeros(len(sums), bool)
    for step in range(run):
        keep[step:step + total] |= whole & (sums[step:step + total] == lowest)
    places = np.flatnonzero(keep)
    return places, sums[places]


def _gram(length: int) -> int:
    """Windows shorter than the full one are fingerprinted whole."""
    return GRAM_WORDS if length == WINDOW_WORDS else length


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words in word_slices(batches):
        items, lengths, prints, windows = [], [], [], []
        for item, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            length = min(WINDOW_WORDS, int(end - first))
            if length:
                items.append(item)
                lengths.append(length)
                windows.append([words.text(at, length) for at in range(first, end - length + 1)])
        for item, length in zip(items, lengths):
            places, sums = winnowed(words, length, _gram(length))
            own = (places >= words.bounds[item]) & (places < words.bounds[item + 1])
            prints.append(np.unique(sums[own].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [rows.column("item").take(pa.array(items, pa.int64())), pa.array(lengths, pa.int32()),
             pa.array(prints, pa.list_(pa.int64())), pa.array(windows, pa.list_(pa.string()))],
            names=["item", "length", "prints", "windows"])


def _candidates(lengths: list[int], bitmap: np.ndarray):
    """Per document, its number of words and the windows worth comparing."""
    def places_of(words: Words, length: int) -> np.ndarray:
        gram = _gram(length)
        places, sums = winnowed(words, length, gram)
        places = places[in_bitmap(bitmap, sums)]
        document = np.searchsorted(words.bounds, places, "right") - 1
        around = places[:, None] - np.arange(length - gram + 1)
        inside = ((around >= words.bounds[document][:, None])
                  & (around + length <= words.bounds[document + 1][:, None]))
        return np.unique(around[inside])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches):
            found = [places_of(words, length) for length in lengths]
            starts = np.concatenate([np.zeros(0, np.int64), *found])
            sizes = np.repeat(np.array(lengths, np.int64), [len(x) for x in found])
            order = np.argsort(starts, kind="stable")
            starts, sizes = starts[order], sizes[order]
            document = np.searchsorted(words.bounds, starts, "right") - 1
            windows = pa.StructArray.from_arrays(
                [pa.array(starts - words.bounds[document], pa.int64()),
                 pa.array(sizes, pa.int64()),
                 pa.array([words.text(a, n) for a, n in zip(starts, sizes)], pa.string())],
                names=["start", "length", "window"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("id"), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(
                     pa.array(np.searchsorted(starts, words.bounds), pa.int32()), windows)],
                names=["row", "id", "n_words", "windows"])
    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                      item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark text inside each document.

    Returns one row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words
    inside any window of an item) and ``items`` (sorted ids, as strings, of the
    items with a window in the document).  Null and empty texts have no words;
    repeated rows are judged one by one; an item without words matches nothing
    and one without an id counts in ``n_hit`` only.  Other columns are ignored.
    """
    configure(docs.sparkSession)
    tests = items.select(F.col(item_id).cast("string").alias("item"),
                         F.col(text).cast("string").alias("text")).mapInArrow(
        _item_windows, "item string, length int, prints array<long>, windows array<string>")
    lengths = sorted(row.length for row in tests.select("length").distinct().collect())
    bitmap = key_bitmap(tests.select(F.explode("prints").alias("print")), "print")
    known = (tests.select("item", F.explode("windows").alias("window"))
             .groupBy("window").agg(F.collect_set("item").alias("items")))

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                       F.col(text).cast("string").alias("text")).mapInArrow(
        _candidates(lengths, bitmap),
        f"row long, id {kind}, n_words long,"
        " windows array<struct<start: long, length: long, window: string>>")
    found = (rows.select("row", "id", "n_words", F.explode_outer("windows").alias("at"))
             .select("row", "id", "n_words", "at.start", "at.length", "at.window")
             .join(known, "window", "left"))
    hits = found.groupBy("row").agg(
        F.first("id").alias(doc_id), F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("items").isNotNull(),
                                           F.struct("start", "length")))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, hit: F.struct(
            F.greatest(done.end, hit.start + hit.length).alias("end"),
            (done.words + F.greatest(F.lit(0), hit.start + hit.length
                                     - F.greatest(done.end, hit.start))).alias("words")),
        lambda done: done.words)
    return hits.select(doc_id, "n_words", covered.alias("n_hit"), "items")


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items."""
    found = benchmark_overlap(read_table(spark, base_dir, "documents"),
                              read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with a benchmark item.

    Documents are told apart by id and text, so repeated and missing ids are safe.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    named = keyed.select(F.struct("doc_id", "__text_key").alias("__key"), "text")
    # Written first, so that Spark knows the size of this side when it plans the join.
    leaking = staged(docs.sparkSession, benchmark_overlap(named, items, doc_id="__key")
                     .where("n_hit > 0").select(F.col("__key.doc_id").alias("__id"),
                                                F.col("__key.__text_key").alias("__text"))
                     .distinct(), "leaking-documents")
    return keyed.join(
        leaking, keyed.doc_id.eqNullSafe(F.col("__id")) & keyed["__text_key"].eqNullSafe(F.col("__text")),
        "left_anti").select(*docs.columns)
