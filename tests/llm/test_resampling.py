"""The importance draw against a plain version that hashes every feature by itself."""

import collections
import hashlib
import math
import zlib

from texts import documents, prose, words

from viewledger.llm import resampling


def features(text):
    own = words(text)
    return own + [f"{a} {b}" for a, b in zip(own, own[1:])]


def plain_draw(texts, targets):
    def totals(many):
        found = collections.Counter(zlib.crc32(f.encode()) % 10000 for t in many for f in features(t))
        return found, sum(found.values())
    (s, all_s), (t, all_t) = totals(texts), totals(targets)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
             for b in range(10000)]
    rows, order = {}, []
    for doc, text in enumerate(texts):
        own = [gains[zlib.crc32(f.encode()) % 10000] for f in features(text)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [len(own), weight, score, None]
        if len(words(text)) >= 20:
            order.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(order)[:25 * len(order) // 100], 1):
        rows[doc][3] = rank
    return {doc: tuple(row) for doc, row in rows.items()}


TEXTS = ([prose(n, 5 + n % 60) for n in range(300)] + [None, "", "...", "One", "É" * 500 + " x",
         "x" * 3000 + " y " * 30, prose(1, 5000)] + [prose(3, 40)] * 20)
TARGETS = [prose(n, 30, vocabulary=40) for n in range(20)] + [None, ""]


def test_scores_and_ranks_match_a_plain_draw(spark, monkeypatch):
    expected = plain_draw(TEXTS, TARGETS)
    target = spark.createDataFrame([(t, 1) for t in TARGETS], "text string, doc_id int")
    # With a head of 50 words most features take the direct way.
    for head in (2048, 50):
        monkeypatch.setattr(resampling.frequent_words, "__defaults__", (head,))
        rows = resampling.importance_scores(documents(spark, TEXTS).repartition(5), target).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == expected
        assert len(rows) == len(TEXTS)


def test_drawn_documents_keep_their_columns(spark):
    docs = documents(spark, TEXTS)
    drawn = resampling.resampled_documents(docs, spark.createDataFrame([(t,) for t in TARGETS], "text string"))
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {
        doc for doc, row in plain_draw(TEXTS, TARGETS).items() if row[3]}


def test_empty_tables(spark):
    docs = documents(spark, ["one two", None])
    nothing = docs.where("false")
    assert resampling.importance_scores(nothing, nothing).collect() == []
    assert {r.n_features for r in resampling.importance_scores(docs, nothing).collect()} == {0, 3}
