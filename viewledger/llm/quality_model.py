"""Document quality from statistics of the text, by gradient-boosted trees.

The statistics describe the whole text: its size, the kinds of its characters,
and how much its words and lines repeat.  The trees are learned from a bounded
sample of labelled documents; every document is then scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import boosted_trees
from viewledger.llm.inputs import read_table
from viewledger.llm.language import held_out
from viewledger.llm.words import Words, word_slices
from viewledger.session import configure

#: Labelled documents that the trees are learned from, at most.
SAMPLE_ROWS = 20_000

#: Score from which a document counts as good.
GOOD_SCORE = 0.3

#: Characters whose share of the text is a statistic, one group each.
CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "|", "#*$%&", ".,;:?", "<>[]{}()=/\\_~^",
              " ", "\n")

#: Statistics of a document: one for each group, for other characters, and five more.
STATISTICS = len(CHARACTERS) + 6


def _count_within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each of the ranges between ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _distinct(words: Words) -> np.ndarray:
    """Number of different words of each document."""
    document = words.documents()
    order = np.lexsort((words.hashes, document))
    hashes, document = words.hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return np.bincount(document[new], minlength=len(words.bounds) - 1)


def statistics(words: Words) -> np.ndarray:
    """One row of statistics per document; an empty text has zeros only."""
    size = np.diff(words.offsets)
    count = words.counts
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
    groups = np.zeros(256, np.uint8)
    for number, characters in enumerate(CHARACTERS, 1):
        groups[np.frombuffer(characters.encode(), np.uint8)] = number
    groups[0x80:] = len(CHARACTERS) + 1
    kinds = groups[words.data]
    repeated = np.zeros(len(words.hashes), bool)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return np.column_stack(
        [np.log1p(size), np.log1p(count), np.diff(lengths[words.bounds]) * per_word]
        + [_count_within(kinds == n, words.offsets) * per_byte
           for n in range(1, len(CHARACTERS) + 2)]
        + [_count_within(repeated, words.bounds) * per_word, _distinct(words) * per_word])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words in word_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("label"), pa.array(list(statistics(words)), pa.list_(pa.float64()))],
            names=["label", "statistics"])


def _scored(model: boosted_trees.BoostedTrees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(model.predict(statistics(words)))],
                names=["id", "score"])
    return run


def learn_quality(docs: DataFrame, labels: DataFrame) -> boosted_trees.BoostedTrees:
    """Trees learned from at most ``SAMPLE_ROWS`` labelled documents.

    The sample is drawn by a hash of the id.  Rows without an id or a label
    teach nothing; an id labelled twice counts as bad if any label says so.
    """
    configure(docs.sparkSession)
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
              .withColumnRenamed("doc_id", "labelled_id"))
    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
            .groupBy("labelled_id").agg(F.min("label").alias("label"), F.min("text").alias("text"))
            .select("label", "text").mapInArrow(_described, "label double, statistics array<double>")
            .toPandas())
    values = np.array(rows["statistics"].tolist()).reshape(len(rows), STATISTICS)
    order = np.lexsort((*values.T, rows["label"]))
    return boosted_trees.fit(values[order], rows["label"].to_numpy()[order])


def quality_scores(docs: DataFrame, model: boosted_trees.BoostedTrees, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher is better) of each row; null reads as empty."""
    configure(docs.sparkSession)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _scored(model), f"id {docs.schema[doc_id].dataType.simpleString()}, score double"
    ).withColumnRenamed("id", doc_id)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_quality(docs, read_table(spark, base_dir, "labels").where(~held_out("doc_id", 5, 0)))
    return quality_scores(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``GOOD_SCORE``, with their own columns."""
    model = learn_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches):
            yield rows.filter(pa.array(model.predict(statistics(words)) >= GOOD_SCORE))

    return docs.mapInArrow(run, docs.schema)
