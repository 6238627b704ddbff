"""The divergence audit against plain counting."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
from texts import prose

from viewledger.llm import divergence
from viewledger.llm.perfect_hash import perfect_hash
from viewledger.llm.words import word_slices

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, term string, n int"


def plain_audit(rows, least, top):
    docs, counts, groups = collections.Counter(), collections.Counter(), set()
    for lang, source, text in ([x or "" for x in row[:3]] for row in rows):
        own = TERM.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        groups.add((lang, source))
        docs.update((lang, term) for term in set(own))
        for term in own:
            counts[lang, source, term] += 1
            counts[lang, None, term] += 1
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [term for (own, term), n in docs.items() if own == lang and n >= least]
        sources = [source for own, source in groups if own == lang]
        p = {}
        for source in [None, *sources]:
            total = sum(counts[lang, source, term] for term in kept) + 5 * len(kept)
            p[source] = {t: 1 + 10**9 * (counts[lang, source, t] + 5) // total for t in kept}
        for source in sources:
            pairs = [(-sum(abs(p[source][t] - p[x][t]) for t in kept), x.encode()) for x in sources if x != source]
            terms = [(p[None][t] - p[source][t], t.encode()) for t in kept
                     if counts[lang, source, t] and p[source][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(found, 1)}
    return out


def some_rows():
    draw = random.Random(3)
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]),
             " ".join(draw.choice(["Alpha", "beta2gamma", "É", "x@y", f"word{draw.choice('abcdefgh')}"])
                      for _ in range(draw.randrange(40))), "x", 1) for _ in range(300)]
    return rows + [("fr", "alone", "mot", "x", 1), ("xx", "a", None, "x", 1), ("xx", "b", "...", "x", 1),
                   ("en", "a", "beta " * 5000, "x", 1)]


def test_audit_matches_plain_counting(spark, monkeypatch):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_audit(rows, 30, 5)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=5).collect()} == expected
    # Many shards, rounds and blocks, and room for a single group of counters at a time.
    for name, value in {"SHARD_BYTES": 100, "ROUND_SHARDS": 2, "DENSE_COUNTERS": 8, "BLOCK_SHARES": 10}.items():
        monkeypatch.setattr(divergence, name, value)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=5).collect()} == expected


def test_an_empty_table_has_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_known_word_has_its_own_slot():
    texts = pa.array([prose(4, 5000, vocabulary=3000)])
    (_, words), = word_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
    _, first = np.unique(words.hashes, return_index=True)
    known, unknown = first[::2], first[1::2]
    table, word_of = perfect_hash(words.hashes[known], words.letters, words.starts[known], words.ends[known])
    slots = table.slots(words.hashes[known], words.letters, words.starts[known], words.ends[known])
    assert (np.sort(slots) == np.arange(len(known))).all() and (word_of[slots] == np.arange(len(known))).all()
    assert (table.slots(words.hashes[unknown], words.letters, words.starts[unknown], words.ends[unknown]) == -1).all()
