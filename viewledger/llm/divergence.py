"""How far the sources of a language differ in their use of words.

The first pass over the texts counts, exactly, in how many documents of its language
each term stands, and keeps the frequent ones.  These are divided into shards, and
each shard gets a minimal perfect hash that also stores its terms.  The second pass
gets the hashes of a few shards at once and counts only kept terms, each in its slot
of a dense array for each group of language and source.  Were the kept terms ever too
many for one broadcast, the texts are read once more for every further
``ROUND_SHARDS`` shards, so the memory of a task has a fixed bound.

From the counts, every group gets smoothed shares of its language's terms in whole
billionths.  Two sources are as far apart as the sum of the differences of their
shares; a term is typical of a source by its share there above that in the language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.llm.perfect_hash import PerfectHash, perfect_hash
from viewledger.llm.words import (COUNTED_BYTES, LETTER_BYTES, Words, gathered, mixed, numbered, strings,
                                  word_slices)
from viewledger.session import configure
from viewledger.sources.staging import staged

#: A language keeps the terms that stand in so many of its documents.
LEAST_DOCS = 30

#: Typical terms listed for each source.
TOP_TERMS = 50

#: Added to every count before shares are taken.
SMOOTHING = 5

#: Bytes of terms in a shard, and shards sent to the tasks at once.
SHARD_BYTES = 8 << 20
ROUND_SHARDS = 4

#: Counters that a task holds before it hands them on.
DENSE_COUNTERS = 1 << 25

#: Shares (terms times sources) compared in one piece, or as many as it has results.
BLOCK_SHARES = 1 << 16


def _codes(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()


def _in_language(hashes: np.ndarray, codes: np.ndarray, langs: list[str]) -> np.ndarray:
    """Hashes of words that also depend on the language of each."""
    salts = mixed(np.array([crc32(lang.encode()) for lang in langs], np.uint64) + np.uint64(1))
    return mixed(hashes ^ salts[codes])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words in word_slices(batches, alphabet=LETTER_BYTES, size=COUNTED_BYTES):
        codes, langs = _codes(rows.column("lang"))
        first, term = numbered(words.hashes)
        document = words.documents()
        once, _ = numbered(document * len(first) + term)
        lang, term = codes[document[once]], term[once]
        place, number = numbered(lang * np.int64(len(first)) + term)
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()).take(pa.array(lang[place])), words.spelled(first[term[place]]),
             pa.array(np.bincount(number))], names=["lang", "term", "docs"])


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCS) -> DataFrame:
    """``lang, term`` of the terms in at least so many documents of their language."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(
        F.col("docs") >= least).select("lang", "term")


def _sharded(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_slices(batches, "term", LETTER_BYTES):
            hashes = _in_language(words.hashes, *_codes(rows.column("lang")))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array((hashes % np.uint64(shards)).astype(np.int32))],
                names=["lang", "term", "shard"])
    return run


def _hashed(table: pa.Table) -> pa.Table:
    """One row: the shard's perfect hash with the language of each slot."""
    table = table.combine_chunks()
    codes, langs = _codes(table.column("lang").combine_chunks())
    parts = [words for _, words in word_slices(iter(table.select(["term"]).to_batches()), "term", LETTER_BYTES)]
    letters = np.concatenate([part.letters for part in parts])
    moved = np.cumsum([0, *[len(part.letters) for part in parts]])
    starts = np.concatenate([part.starts + at for part, at in zip(parts, moved)])
    ends = np.concatenate([part.ends + at for part, at in zip(parts, moved)])
    hashes = _in_language(np.concatenate([part.hashes for part in parts]), codes, langs)
    made, word_of = perfect_hash(hashes, letters, starts, ends)
    return pa.table({"shard": table.column("shard").slice(0, 1),
                     "content": pa.array([pickle.dumps((vars(made), codes[word_of], langs))], pa.binary())})


class Slots:
    """The slots of all terms of a few shards, one shard after the other."""

    def __init__(self, shards: int, contents: dict[int, bytes]):
        self.shards = shards
        self.parts, self.size = [], 0
        for shard, content in contents.items():
            fields, codes, langs = pickle.loads(content)
            self.parts.append((shard, self.size, PerfectHash(**fields), codes, langs))
            self.size += len(codes)

    def find(self, words: Words, codes: np.ndarray, langs: list[str]) -> np.ndarray:
        """The slot of each word, or -1, in documents of the languages ``langs[codes]``."""
        own = codes[words.documents()]
        hashes = _in_language(words.hashes, own, langs)
        first, term = numbered(hashes)
        hashes = hashes[first]
        found = np.full(len(hashes), -1)
        for shard, start, table, slot_codes, slot_langs in self.parts:
            at = np.flatnonzero(hashes % np.uint64(self.shards) == shard)
            slots = table.slots(hashes[at], words.letters, words.starts[first[at]], words.ends[first[at]])
            known = np.array([slot_langs.index(x) if x in slot_langs else -1 for x in langs], np.int64)
            hit = slots >= 0
            hit[hit] = slot_codes[slots[hit]] == known[own[first[at[hit]]]]
            found[at[hit]] = start + slots[hit]
        return found[term]

    def terms(self, slots: np.ndarray) -> pa.Array:
        """The terms in these slots."""
        letters = np.concatenate([table.letters for _, _, table, *_ in self.parts])
        moved = np.cumsum([0, *[len(table.letters) for _, _, table, *_ in self.parts]])
        starts, ends = (np.concatenate([table.offsets[part] + at for (_, _, table, *_), at in zip(self.parts, moved)])
                        for part in (slice(None, -1), slice(1, None)))
        return strings(*gathered(letters, starts[slots], ends[slots]))


def _counted(slots: Slots):
    most_groups = max(1, DENSE_COUNTERS // max(slots.size, 1))

    def handed_on(groups: list[tuple[str, str]], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for (lang, source), row in zip(groups, counts):
            at = np.flatnonzero(row)
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at)), pa.array([source] * len(at)), pa.array(at.astype(np.int32)),
                     pa.array(row[at])], names=["lang", "source", "slot", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[tuple[str, str]] = []
        counts = np.zeros((0, slots.size), np.int64)
        for rows, words in word_slices(batches, alphabet=LETTER_BYTES):
            (lang_codes, langs), (source_codes, sources) = map(_codes, (rows.column("lang"), rows.column("source")))
            slot = slots.find(words, lang_codes, langs)
            pairs, pair = np.unique(lang_codes.astype(np.int64) * len(sources) + source_codes, return_inverse=True)
            here = [(langs[p // len(sources)], sources[p % len(sources)]) for p in pairs.tolist()]
            document = pair[words.documents()]
            for first in range(0, len(here), most_groups):
                part = here[first:first + most_groups]
                new = [group for group in part if group not in groups]
                if len(groups) + len(new) > most_groups:
                    yield from handed_on(groups, counts)
                    groups, counts, new = [], counts[:0], part
                groups = groups + new
                counts = np.concatenate([counts, np.zeros((len(new), slots.size), np.int64)])
                row_of = np.array([groups.index(group) for group in part])
                at = (slot >= 0) & (document >= first) & (document < first + len(part))
                np.add.at(counts.reshape(-1), row_of[document[at] - first] * slots.size + slot[at], 1)
        yield from handed_on(groups, counts)
    return run


def _named(slots: Slots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.set_column(2, "term", slots.terms(rows.column("slot").to_numpy()))
    return run


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, term, n``: occurrences of the given terms of each language."""
    spark = docs.sparkSession
    size = terms.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 0
    shards = int(size // SHARD_BYTES + 1)
    hashed = staged(spark, terms.mapInArrow(_sharded(shards), "lang string, term string, shard int")
                    .groupBy("shard").applyInArrow(_hashed, "shard int, content binary"), "term-hashes")
    counts = None
    for first in range(0, shards, ROUND_SHARDS):
        rows = hashed.where(F.col("shard").between(first, first + ROUND_SHARDS - 1)).collect()
        slots = Slots(shards, {row.shard: row.content for row in rows})
        part = (docs.mapInArrow(_counted(slots), "lang string, source string, slot int, n long")
                .groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))
                .mapInArrow(_named(slots), "lang string, source string, term string, n long"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all kept terms in billionths, rounded down, plus one."""
    def whole(c: Column) -> Column:
        return c.cast("decimal(20,0)")
    all_terms = whole(total + SMOOTHING * terms)
    count = whole(n + SMOOTHING) * F.lit(1_000_000_000)
    return F.when(terms > 0, F.call_function("div", count, all_terms) + 1)


def _distances(groups: pa.Table, shares: pa.Table) -> pa.Table:
    """Sums of the differences between all sources of a language, over a block of terms."""
    sources = groups.column("source").combine_chunks()
    term, terms = _codes(shares.column("term").combine_chunks())
    every = np.repeat(groups.column("base").fill_null(0).to_numpy()[None, :], len(terms), 0)
    every[term, pc.index_in(shares.column("source"), sources).to_numpy()] = shares.column("share").to_numpy()
    apart = np.array([np.abs(every - every[:, [at]]).sum(0) for at in range(len(sources))])
    one, two = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": groups.column("lang").take(pa.array(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(two)), "value": pa.array(apart[one, two], pa.int64())})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    ``docs`` needs ``text``, ``lang`` and ``source``, read as empty where null; other
    columns are ignored and repeated rows count each time.  Part ``pair`` has all other
    sources of the language, part ``term`` the ``top`` terms used more than in the whole
    language.  Where a language has no frequent term, all distances are 0.
    """
    spark = configure(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    terms = staged(spark, frequent_terms(docs, least), "frequent-terms")
    counts = staged(spark, term_counts(docs, terms), "term-counts")

    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(kept, "lang", "left").na.fill(0, ["total", "terms"]))
    per_lang = Window.partitionBy("lang")
    sources = F.count("*").over(per_lang)
    groups = staged(spark, groups.select(
        "*", share(F.lit(0), F.col("total"), F.col("terms")).alias("base"),
        F.sum("total").over(per_lang).alias("lang_total"),
        F.ceil(F.greatest(F.lit(1), F.col("terms") * sources) / F.greatest(F.lit(BLOCK_SHARES), sources * sources))
        .alias("blocks")), "source-totals")
    shares = (counts.join(groups.drop("base"), ["lang", "source"])
              .withColumn("share", share(F.col("n"), F.col("total"), F.col("terms"))))

    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    above = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = (shares.join(in_lang, ["lang", "term"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       above.alias("value")).where("value > 0"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    apart = (groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("lang", "block", "source", "base").groupBy("lang", "block")
             .cogroup(shares.select("lang", block.alias("block"), "source", "term", "share").groupBy("lang", "block"))
             .applyInArrow(_distances, "lang string, source string, item string, value long"))
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (typical.withColumn("rank", rank).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", rank)))


def divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read_table(spark, base_dir, "documents"))
