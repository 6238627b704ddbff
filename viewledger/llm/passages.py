"""Passages that repeat across documents: an exact similarity join on short paragraphs.

Copied passages start and end anywhere, so paragraphs are not taken from line
breaks but from the wording: each begins at a locally smallest word-triple hash
and runs for ``PARAGRAPH_WORDS`` words.  Two documents that share ``PASSAGE_WORDS``
words in a row thereby share a whole paragraph.  Paragraphs are similar if they have the
same opening and an edit distance of at most ``EDITS`` words.  Such a pair has one of the
longest words of both in common (prefix filter), so all pairs meet under a key of opening
and long word.  Similar paragraphs form classes, of which the document with the smallest
id keeps its copy.  Every other copy is followed to both ends of what it shares with the
kept one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewledger.llm.bitmaps import in_bitmap, key_bitmap
from viewledger.llm.decontamination import winnowed
from viewledger.llm.inputs import read_table
from viewledger.llm.words import Words, mixed, word_slices
from viewledger.operators.components import components
from viewledger.session import configure
from viewledger.sources.staging import discard, staged

#: Length of a shared passage that is found in any case, and of a paragraph.
PASSAGE_WORDS = 50
PARAGRAPH_WORDS = 23
OPENING_WORDS = 3
#: Paragraphs of one passage begin at most so many words apart.
STEP_WORDS = PASSAGE_WORDS - PARAGRAPH_WORDS + 1

#: Least share of its words that a paragraph has in common with a similar one.
THRESHOLD = 0.8
EDITS = math.floor((1 - THRESHOLD) * PARAGRAPH_WORDS + 1e-9)

#: So many edits leave one of a paragraph's ``EDITS + 1`` first words in any order of all words.
#: Long words come first, as they are rare.
KEYS = [f"key_{number}" for number in range(EDITS + 1)]

#: A changed word belongs to a passage if more than so many further words are alike.
CHANGED_WORD = 4

#: Words are compared as single characters, from the first one here on; ``OUTSIDE``
#: stands for places before and after a document.
FIRST_CHARACTER, CHARACTERS = 0x100, 55_000
OUTSIDE = "\x01"


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and opening hash of every paragraph."""
    starts, openings = winnowed(words, STEP_WORDS + OPENING_WORDS - 1, OPENING_WORDS)
    ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
    whole = starts + PARAGRAPH_WORDS <= ends
    return starts[whole], openings[whole]


def _units(words: Words, starts: np.ndarray) -> np.ndarray:
    """A key for the wording of each paragraph."""
    places = np.arange(1, 2 * PARAGRAPH_WORDS, 2, dtype=np.uint64)
    own = words.hashes[starts[:, None] + np.arange(PARAGRAPH_WORDS)]
    return mixed(mixed(own * places).sum(axis=1, dtype=np.uint64))


def _spelled(words: Words, starts: np.ndarray, before: int, after: int) -> pa.Array:
    """The words from ``before`` to ``after`` each start, one character for each word."""
    at = starts[:, None] + np.arange(-before, after)
    document = np.searchsorted(words.bounds, starts, "right")
    inside = (at >= words.bounds[document - 1][:, None]) & (at < words.bounds[document][:, None])
    codes = np.where(inside, FIRST_CHARACTER + words.hashes[np.where(inside, at, 0)] % CHARACTERS, ord(OUTSIDE))
    return pa.array(codes.astype(np.uint32).view(f"<U{before + after}").ravel(), pa.string())


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words in word_slices(batches):
        starts, openings = _paragraphs(words)
        document = np.searchsorted(words.bounds, starts, "right") - 1
        short = (15 - np.minimum(words.ends - words.starts, 15)).astype(np.uint64)
        order = (short << np.uint64(60)) | (words.hashes >> np.uint64(4))
        first = np.partition(order[starts[:, None] + np.arange(OPENING_WORDS, PARAGRAPH_WORDS)], EDITS, axis=1)
        keys = mixed(mixed(first[:, :EDITS + 1]) + openings[:, None]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").take(pa.array(document)), pa.array(starts - words.bounds[document], pa.int64()),
             pa.array(_units(words, starts).view(np.int64)), *[pa.array(key) for key in keys.T]],
            names=["id", "start", "unit", *KEYS])


def _wordings(bitmap: np.ndarray):
    """The words of every paragraph whose unit is in ``bitmap``, and which of 64 kinds of words it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in word_slices(batches):
            starts, _ = _paragraphs(words)
            units, first = np.unique(_units(words, starts), return_index=True)
            wanted = in_bitmap(bitmap, units)
            starts = starts[first[wanted]]
            kinds = words.hashes[starts[:, None] + np.arange(PARAGRAPH_WORDS)] % CHARACTERS % 64
            yield pa.RecordBatch.from_arrays(
                [pa.array(units[wanted].view(np.int64)), _spelled(words, starts, 0, PARAGRAPH_WORDS),
                 pa.array(np.bitwise_or.reduce(np.uint64(1) << kinds, axis=1).view(np.int64))],
                names=["unit", "words", "kinds"])
    return run


def _surroundings(bitmap: np.ndarray):
    """The words around every paragraph whose place is in ``bitmap``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches):
            starts, _ = _paragraphs(words)
            document = np.searchsorted(words.bounds, starts, "right") - 1
            within = starts - words.bounds[document]
            wanted = in_bitmap(bitmap, rows.column("key").to_numpy()[document] ^ within)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(document[wanted])), pa.array(within[wanted], pa.int64()),
                 _spelled(words, starts[wanted], PASSAGE_WORDS, PARAGRAPH_WORDS + PASSAGE_WORDS)],
                names=["id", "start", "around"])
    return run


def shared_words(own: str, other: str) -> int:
    """How many words from the first on two texts share, changed words inside included."""
    length = best = score = 0
    for at, (word, its) in enumerate(zip(own, other), 1):
        if OUTSIDE in (word, its) or score < best - 2 * CHANGED_WORD:
            break
        score += 1 if word == its else -CHANGED_WORD
        if score > best:
            best, length = score, at
    return length


@F.pandas_udf(StructType([StructField("before", LongType()), StructField("after", LongType())]))
def _reach(own: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Shared words before and from the start of two similar paragraphs."""
    at = PASSAGE_WORDS
    return pd.DataFrame(
        [(shared_words(a[at - 1::-1], b[at - 1::-1]), shared_words(a[at:], b[at:]))
         for a, b in zip(own, other)], columns=["before", "after"], dtype="int64")


def _similar(spark: SparkSession, groups: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar paragraphs (``unit``, ``words``, ``kinds``) of one ``key``.

    All are compared with the first of their key and tied to it if similar.  Those that
    are not are compared with all others; pairs of tied ones need no comparison, so
    many copies of one passage cost no more than their number.
    """
    def alike(unit_kinds: str, unit_words: str) -> F.Column:
        # An edit changes two kinds of words at most.
        few = F.bit_count(F.col("kinds").bitwiseXOR(F.col(unit_kinds))) <= 2 * EDITS
        return few & (F.levenshtein("words", unit_words, EDITS) >= 0)

    # Written first: Spark splits a skewed join only if no grouping on its key feeds it.
    groups = staged(spark, groups.select("key", "unit", "words", "kinds"), "meeting-paragraphs")
    firsts = staged(spark, groups.groupBy("key").agg(F.min("unit").alias("unit")).join(groups, ["key", "unit"]).select(
        "key", F.col("unit").alias("first"), F.col("words").alias("its_words"), F.col("kinds").alias("its_kinds")),
        "first-paragraphs")
    tied = staged(spark, groups.join(firsts, "key").where("unit != first").select(
        "key", "unit", "words", "kinds", "first", alike("its_kinds", "its_words").alias("tied")), "tied-paragraphs")
    discard(groups, firsts)
    loose = tied.where("not tied").select(
        "key", F.col("unit").alias("a"), F.col("words").alias("its_words"), F.col("kinds").alias("its_kinds"))
    # Of two loose ones, only one is compared with the other.
    found = loose.join(tied, "key").where(alike("its_kinds", "its_words") & (F.col("tied") | (F.col("a") < F.col("unit"))))
    links = staged(spark, found.select("a", F.when(F.col("tied"), F.col("first")).otherwise(F.col("unit")).alias("b"))
                   .distinct().unionByName(tied.where("tied").select(F.col("unit").alias("a"), F.col("first").alias("b"))),
                   "similar-paragraphs")
    discard(tied)
    return links


def _ranges(spark: SparkSession, texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Word ranges (``id``, ``start``, ``end``) that documents share with the keepers of their ``copies``."""
    kind = texts.schema["id"].dataType.simpleString()
    along = Window.partitionBy("id").orderBy("start")
    run = Window.partitionBy("id", "run")
    opens = F.coalesce(F.col("start") - F.lag("start").over(along) > STEP_WORDS, F.lit(True)).cast("int")
    runs = staged(spark, copies.withColumn("opens", opens).withColumn("run", F.sum("opens").over(
        along.rowsBetween(Window.unboundedPreceding, 0))).select(
        "id", "start", "keeper", "kept", F.min("start").over(run).alias("first"),
        F.max("start").over(run).alias("last")), "passage-runs")
    # More shared words can lie beside the ends of a run only.  Its outermost paragraph may be
    # kept in a document that shares less; of those within a step, one has the passage whole.
    outer = runs.where((F.col("start") <= F.col("first") + STEP_WORDS) | (F.col("start") >= F.col("last") - STEP_WORDS))
    places = outer.select("id", "start").unionByName(outer.select(
        F.col("keeper").alias("id"), F.col("kept").alias("start")))
    bitmap = key_bitmap(places.select(F.xxhash64("id").bitwiseXOR(F.col("start")).alias("key")), "key")
    around = staged(spark, texts.withColumn("key", F.xxhash64("id")).mapInArrow(
        _surroundings(bitmap), f"id {kind}, start long, around string").dropDuplicates(["id", "start"]),
        "surroundings")
    its = around.select(F.col("id").alias("keeper"), F.col("start").alias("kept"), F.col("around").alias("its"))
    reached = outer.join(around, ["id", "start"]).join(its, ["keeper", "kept"]).withColumn(
        "reach", _reach("around", "its"))
    inner = runs.where("start = first").select("id", "start", F.col("last").alias("end"))
    return inner.unionByName(reached.select(
        "id", (F.col("start") - F.col("reach.before")).alias("start"),
        (F.col("start") + F.col("reach.after")).alias("end")))


def _joined(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one, in a sorted array ``removed`` per ``id``."""
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (opens.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that shares a passage with another one.

    Returns its id, ``n_paragraphs`` (shared ones), ``kept_in`` (ids of the
    documents that keep these passages, sorted) and ``removed``: the word ranges
    (``start``, ``end``, from 0, end exclusive) that another document keeps.  A range
    holds all words in a row that both share, and changed words between them; up to
    five words between two shared passages count as changed.
    Passages that repeat only inside one document, or in rows of one id, are left
    alone, as are rows without an id.  Null reads as empty.
    """
    spark = configure(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where(
        "id is not null")
    rows = staged(spark, texts.mapInArrow(
        _keyed, f"id {kind}, start long, unit long, {', '.join(f'{key} long' for key in KEYS)}"), "paragraphs")
    units = staged(spark, rows.groupBy("unit").agg(
        (F.min("id") < F.max("id")).alias("copied"), *[F.first(key).alias(key) for key in KEYS]), "distinct-paragraphs")
    met = staged(spark, units.select("unit", F.explode(F.array_distinct(F.array(*KEYS))).alias("key"))
                 .withColumn("others", F.count("*").over(Window.partitionBy("key")) - 1)
                 .where("others > 0").drop("others"), "shared-keys")
    wordings = staged(spark, texts.select("text").mapInArrow(
        _wordings(key_bitmap(met, "unit")), "unit long, words string, kinds long")
        .dropDuplicates(["unit"]), "wordings")
    links = _similar(spark, met.join(wordings, "unit"))
    discard(met, wordings)
    classes = components(links)

    known = staged(spark, units.select("unit", "copied").join(classes.withColumnRenamed("node", "unit"), "unit", "left")
                   .where("copied or root is not null")
                   .select("unit", F.coalesce("root", "unit").alias("class")), "classes")
    placed = staged(spark, rows.select("id", "start", "unit").join(known, "unit")
                    .select("id", "start", "class").distinct(), "passages")
    discard(rows, units, links, known)
    keepers = staged(spark, placed.groupBy("class").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last")).where("first.id < last")
        .select("class", F.col("first.id").alias("keeper"), F.col("first.start").alias("kept")), "keepers")
    copies = staged(spark, placed.join(keepers, "class").select("id", "start", "keeper", "kept"), "copies")
    discard(placed, keepers)
    removed = _joined(_ranges(spark, texts, copies.where("id != keeper")))
    found = copies.groupBy("id").agg(F.countDistinct("start").alias("n_paragraphs"),
                                     F.sort_array(F.collect_set("keeper")).alias("kept_in"))
    return found.join(removed, "id", "left").select(
        F.col("id").alias(doc_id), "n_paragraphs", "kept_in",
        F.coalesce("removed", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("removed"))


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share passages, with the ranges to remove."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
