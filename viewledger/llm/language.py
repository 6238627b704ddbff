"""Language identification by cross-parsing.

For each language, labelled text is compiled into a suffix automaton, which
accepts exactly the strings that occur in it.  A new text is cut greedily into
the longest phrases that occur in a language's labelled text; text in that
language needs few of them.  The number of phrases, times the bits that name a
place in the labelled text, is the cost of the text in that language, and the
cheapest language wins.

The automata are laid out as one transition table, so that thousands of text
blocks advance by one byte with a handful of numpy calls.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.llm.words import text_slices
from viewledger.session import configure

#: Labelled text per language: whole texts of at most so many bytes in all, out of so many different ones.
SAMPLE_BYTES = 40_000
SAMPLE_TEXTS = 200

#: Texts are parsed in blocks of so many bytes; a phrase ends with its block.
BLOCK_BYTES = 256


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case ASCII, with each run of other ASCII bytes read as one blank."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0x20
    table[0x61:0x7B] = np.arange(0x61, 0x7B)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    plain = table[data]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 0x20) | (plain[:-1] != 0x20)
    kept_before = np.zeros(len(plain) + 1, np.int64)
    np.cumsum(keep, out=kept_before[1:])
    return plain[keep], kept_before[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton whose paths from state 0 spell the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] > length[at] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = split
                    at = link[at]
                link[target] = split
                target = split
            link[new] = target
        last = new
    return moves


def whole_texts(texts: list[bytes], size: int) -> list[bytes]:
    """Those of ``texts``, in the order given, that fit into ``size`` bytes as a whole.

    If each is longer, the shortest one is cut to ``size``: an automaton has to fit into memory.
    """
    chosen, room = [], size
    for text in texts:
        if len(text) <= room:
            chosen.append(text)
            room -= len(text) + 1
    return chosen or [min(texts, key=len)[:size]]


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    """The automaton of one language as three arrays: state, byte, next state."""
    texts = []
    for text in sample["text"]:
        data = np.frombuffer(text.encode(), np.uint8)
        plain, _ = letters_only(data, np.array([0, len(data)]))
        texts.append(plain.tobytes())
    # Ordered by checksum: the choice depends neither on the wording nor on the order of rows.
    joined = b" ".join(whole_texts(sorted(texts, key=lambda text: (zlib.crc32(text), text)), SAMPLE_BYTES))
    moves = suffix_automaton(joined)
    edges = np.array([(state, byte, after) for state, out in enumerate(moves)
                      for byte, after in out.items()], np.int32).reshape(-1, 3)
    return pd.DataFrame({"lang": [sample["lang"].iloc[0]], "size": [len(joined)],
                         "states": [len(moves)], "edges": [edges.tobytes()]})


class Parser:
    """All languages' automata in one table of (state, byte class) entries.

    An entry is the place of the next state's row, or its complement where the
    phrase ends there and the byte opens the next one.
    """

    def __init__(self, models: list) -> None:
        edges = [np.frombuffer(m["edges"], np.int32).reshape(-1, 3) for m in models]
        seen = np.unique(np.concatenate([e[:, 1] for e in edges]))
        self.classes = np.full(256, len(seen), np.uint8)
        self.classes[seen] = np.arange(len(seen))
        self.padding = len(seen) + 1
        width = len(seen) + 2
        tables, self.roots, base = [], [], 0
        for model, edge in zip(models, edges):
            rows = base + np.arange(model["states"]) * width
            first = np.full(width, base, np.int64)
            from_root = edge[edge[:, 0] == 0]
            first[self.classes[from_root[:, 1]]] = rows[from_root[:, 2]]
            table = np.tile(~first, (model["states"], 1))
            table[edge[:, 0], self.classes[edge[:, 1]]] = rows[edge[:, 2]]
            table[:, self.padding] = rows
            tables.append(table.ravel().astype(np.int32 if rows[-1] < 2**30 else np.int64))
            self.roots.append(base)
            base += table.size
        self.table = np.concatenate(tables)
        self.bits = np.array([math.log2(m["size"] + 1) for m in models])

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each document (column) costs in each language (row)."""
        plain, offsets = letters_only(data, offsets)
        blocks = -(-np.diff(offsets) // BLOCK_BYTES)
        first = np.concatenate([[0], np.cumsum(blocks)])
        within = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
        starts = np.repeat(offsets[:-1], blocks) + within * BLOCK_BYTES
        ends = np.minimum(starts + BLOCK_BYTES, np.repeat(offsets[1:], blocks))
        codes = np.append(self.classes[plain], np.uint8(self.padding))
        state = np.repeat(np.array(self.roots, self.table.dtype)[:, None], first[-1], 1)
        phrases = np.ones(state.shape, np.int32)
        for step in range(BLOCK_BYTES if len(starts) else 0):
            at = np.where(starts + step < ends, starts + step, len(plain))
            move = self.table[state + codes[at]]
            ended = move >> (move.dtype.itemsize * 8 - 1)
            phrases -= ended
            state = move ^ ended
        sums = np.zeros((len(self.roots), first[-1] + 1), np.int64)
        np.cumsum(phrases, axis=1, out=sums[:, 1:])
        return (sums[:, first[1:]] - sums[:, first[:-1]]) * self.bits[:, None]


def _predict(models: list, undetermined: str):
    names = np.array([m["lang"] for m in models], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(models) if models else None
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                lettered = rows.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                chosen = np.full(len(lettered), undetermined, object)
                score = np.zeros(len(lettered))
                if parser:
                    costs = parser.costs(data, offsets)
                    odds = np.exp2(np.maximum(costs.min(axis=0) - costs, -1000))
                    chosen = np.where(lettered, names[costs.argmin(axis=0)], undetermined)
                    score = np.where(lettered, 1 / odds.sum(axis=0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(chosen, pa.string()), pa.array(score)],
                    names=["id", "lang_pred", "score"])
    return run


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text") -> list:
    """One automaton per language, from a bounded sample of the labelled rows.

    Of each language's different texts, the ``SAMPLE_TEXTS`` with the lowest hashes
    are drawn, however many copies there are, and as many of them as fit into
    ``SAMPLE_BYTES`` are learned as a whole.  Rows without a language or text teach nothing.
    """
    configure(labelled.sparkSession)
    rows = labelled.select(F.col(lang).cast("string").alias("lang"),
                           F.lower(F.col(text).cast("string")).alias("text")).where(
        "lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = (rows.select("lang", "draw").distinct().withColumn("place", place)
             .where(F.col("place") <= SAMPLE_TEXTS).drop("place"))
    sample = rows.join(F.broadcast(drawn), ["lang", "draw"], "left_semi").select("lang", "text").distinct()
    learned = sample.groupBy("lang").applyInPandas(
        _learn, "lang string, size long, states long, edges binary").collect()
    return sorted((row.asDict() for row in learned), key=lambda m: m["lang"])


def predict_language(docs: DataFrame, models: list, doc_id: str = "doc_id",
                     text: str = "text", undetermined: str = "und") -> DataFrame:
    """The language of each row's whole text: id, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language, if each cost is read as the
    code length of the text.  Null texts and texts without a letter are
    undetermined, with score 0; ties go to the first language by name.
    """
    configure(docs.sparkSession)
    content = F.col(text).cast("string")
    return docs.select(
        F.col(doc_id).alias("id"), F.lower(content).alias("text"),
        F.coalesce(content.rlike("\\p{L}"), F.lit(False)).alias("lettered")).mapInArrow(
        _predict(models, undetermined),
        f"id {docs.schema[doc_id].dataType.simpleString()}, lang_pred string, score double"
    ).withColumnRenamed("id", doc_id)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row is in the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three folds in four."""
    docs = read_table(spark, base_dir, "documents")
    models = learn_languages(docs.where(~held_out("doc_id", 4, 2) & F.col("doc_id").isNotNull()))
    return predict_language(docs, models).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
