"""Draw the documents that look most like a target, by hashed word features.

A document's features are its words and its pairs of neighbouring words, each
hashed into one of ``BUCKETS`` buckets by CRC-32.  A bucket gains weight as it is
more common in the target than in the documents; a document's weight is the mean
gain of its features.  Random noise added to it turns the highest scores into a
sample without replacement in proportion to the weights.

Most of a text consists of few words.  The ``HEAD_WORDS`` most frequent ones are
counted exactly, and every task gets the CRC state after each of them and the bucket
of each pair of them; any pair more frequent than the last of these words is thus in
the table.  All other features take their CRC directly, continued from the state of
their first word.  Both ways give the same buckets, so the head affects speed only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.llm.words import COUNTED_BYTES, Words, gathered, numbered, word_slices
from viewledger.operators.keys import number_rows
from viewledger.session import configure
from viewledger.sources.staging import staged

BUCKETS = 10_000

#: Words whose CRC states and pairs are sent to all tasks: at most 2 x HEAD_WORDS ** 2 bytes.
HEAD_WORDS = 2048

#: Longer words are never among them, so that the table's size is bounded.
HEAD_BYTES = 64

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Per cent of the other documents to draw, and the seed of the draw.
SHARE = 25
SEED = 7


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in word_slices(batches, size=COUNTED_BYTES):
        short = np.flatnonzero(words.ends - words.starts <= HEAD_BYTES)
        place, number = numbered(words.hashes[short])
        yield pa.RecordBatch.from_arrays([words.spelled(short[place]), pa.array(np.bincount(number))],
                                         names=["word", "n"])


def frequent_words(docs: DataFrame, size: int = HEAD_WORDS) -> list[str]:
    """The most frequent words of all texts, ties in order of the words."""
    counts = docs.select("text").mapInArrow(_word_counts, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


class Head:
    """Frequent words with their CRC states and the buckets of their pairs."""

    def __init__(self, frequent: list[str]):
        text = pa.array(["\n".join(frequent)])
        (_, words), = word_slices(iter([pa.RecordBatch.from_arrays([text], names=["text"])]))
        order = np.argsort(words.hashes, kind="stable")
        self.hashes = words.hashes[order]
        self.letters, self.offsets = gathered(words.letters, words.starts[order], words.ends[order])
        spelled = [self.letters[a:b].tobytes() for a, b in zip(self.offsets[:-1], self.offsets[1:])]
        self.states = np.array([crc32(word) for word in spelled], np.uint32)
        after = [crc32(b" ", int(state)) for state in self.states]
        self.pairs = np.fromiter((crc32(word, state) % BUCKETS for state in after for word in spelled),
                                 np.int16, len(spelled) ** 2).reshape(len(spelled), len(spelled))

    def find(self, words: Words, at: np.ndarray) -> np.ndarray:
        """The number of each word at the places ``at``, or -1; compared letter by letter."""
        if not len(self.hashes):
            return np.full(len(at), -1)
        number = np.minimum(np.searchsorted(self.hashes, words.hashes[at]), len(self.hashes) - 1)
        sizes = words.ends[at] - words.starts[at]
        alike = np.flatnonzero((self.hashes[number] == words.hashes[at])
                               & (np.diff(self.offsets)[number] == sizes))
        own, offsets = gathered(words.letters, words.starts[at[alike]], words.ends[at[alike]])
        known, _ = gathered(self.letters, self.offsets[number[alike]], self.offsets[number[alike] + 1])
        same = np.diff(np.concatenate([[0], np.cumsum(own != known)])[offsets]) == 0
        found = np.full(len(at), -1)
        found[alike[same]] = number[alike[same]]
        return found

    def buckets(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of each word; the places with a next word in the same
        document, and the bucket of each such pair."""
        first, code = numbered(words.hashes)
        head = self.find(words, first)
        letters = words.letters.tobytes()
        states = np.zeros(len(first), np.uint32)
        states[head >= 0] = self.states[head[head >= 0]]
        tail = np.flatnonzero(head < 0)
        states[tail] = [crc32(letters[a:b]) for a, b in zip(
            words.starts[first[tail]].tolist(), words.ends[first[tail]].tolist())]

        last = np.zeros(len(code) + 1, bool)
        last[words.bounds[1:]] = True
        left = np.flatnonzero(~last[1:])
        one, two = head[code[left]], head[code[left + 1]]
        pairs = np.zeros(len(left), np.int64)
        both = (one >= 0) & (two >= 0)
        pairs[both] = self.pairs[one[both], two[both]]
        rest = left[~both]
        after = np.array([crc32(b" ", state) for state in states.tolist()], np.uint32)
        pairs[~both] = [crc32(letters[a:b], state) % BUCKETS for a, b, state in zip(
            words.starts[rest + 1].tolist(), words.ends[rest + 1].tolist(), after[code[rest]].tolist())]
        return (states % BUCKETS).astype(np.int64)[code], left, pairs


def _totals_of(head: Head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for _, words in word_slices(batches):
            single, _, pairs = head.buckets(words)
            totals += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)],
                                         names=["bucket", "n"])
    return run


def bucket_totals(docs: DataFrame, head: Head) -> list[int]:
    """Features in each bucket, over all texts."""
    counts = docs.select("text").mapInArrow(_totals_of(head), "bucket long, n long")
    totals = [0] * BUCKETS
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target."""
    all_source, all_target = float(sum(source) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source, target)], np.int64)


def _weights_by(head: Head, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches):
            single, left, pairs = head.buckets(words)
            gained = gains[single]
            gained[left] += gains[pairs]
            sums = np.diff(np.concatenate([[0], np.cumsum(gained)])[words.bounds])
            features = np.maximum(2 * words.counts - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(features),
                 pa.array(sums // np.maximum(features, 1))],
                names=["doc_id", "text_key", "n_features", "weight"])
    return run


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((number + F.lit(0.5)) / F.lit(4294967296.0))))


def importance_scores(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """Weight, score and rank of each row of ``docs``; the rank is null where it isn't drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are
    ignored.  Null and empty texts have no features, weight 0 and no rank.  Repeated rows
    are ranked one by one.  With an empty target all gains are those of the smoothing.
    ``text_key`` in the result is a hash of the text.
    """
    spark = configure(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    head = Head(frequent_words(texts))
    gains = bucket_gains(bucket_totals(texts, head),
                         bucket_totals(target.select(F.col("text").cast("string")), head))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighted = texts.mapInArrow(_weights_by(head, gains),
                                f"doc_id {kind}, text_key long, n_features long, weight long")
    scored = staged(spark, weighted.withColumn("score", F.col("weight") + noise(F.col("doc_id"))),
                    "importance-scores")
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    quota = share * scored.where(long_enough).count() // 100
    ranked = number_rows(scored.where(long_enough).withColumn("descending", -F.col("score")),
                         "descending", "rank", bucket_width=1, ties=["doc_id"]).drop("descending")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))))


def resampled_documents(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """The documents drawn, with their own columns.  Rows equal in id and text are drawn together."""
    drawn = staged(docs.sparkSession, importance_scores(docs, target, share).where("rank is not null").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__text")).distinct(), "drawn-documents")
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    return keyed.join(drawn, keyed["doc_id"].eqNullSafe(F.col("__id"))
                      & (keyed["__key"] == F.col("__text")), "left_semi").select(*docs.columns)


def importance_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the draw of a quarter of them."""
    return importance_scores(read_table(spark, base_dir, "documents"),
                             read_table(spark, base_dir, "benchmark")).drop("text_key")
