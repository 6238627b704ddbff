"""Chat windows, host rules and mixing on small made-up tables."""

import collections
import random

from pyspark.sql import functions as F
from texts import documents, prose

from viewledger.llm import chat, host_rules, mixing


def test_chat_windows_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    tricky = ["\\### user: </turn> ok", "\\b\\e", ": ", "</turn", "### ", None, "", "a\nb"]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(tricky)]
    rows += [(2, n, "system" if n == 0 else ("user", "assistant")[n % 2], prose(n, 30 + 40 * (n % 7)))
             for n in range(60)]
    rows += [(3, 0, "assistant", prose(5, 3000)), (3, 0, "assistant", "same turn"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.training_windows(turns).cache()
    said, learned = collections.defaultdict(list), collections.defaultdict(str)
    for row in chat.read_back(windows).orderBy("conv_id", "window").collect():
        said[row.conv_id] += [tuple(t) for t in row.turns]
        learned[row.conv_id] += row.learned
    for conv in (1, 2, 3, None):
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] or 0, r[1] or "", r[2] or ""))
        assert said[conv] == [(role or "", text or "") for _, role, text in own]
        assert learned[conv] == "".join(text or "" for _, role, text in own if role == "assistant")
    long = windows.where("conv_id = 2").orderBy("window").collect()
    assert len(long) > 5 and all(w.text.startswith("### system: ") for w in long)
    assert all(w.n_repeated >= 1 for w in long[1:])
    assert all(w.n_tokens <= chat.WINDOW_TOKENS for w in long)


def test_only_a_turn_too_long_by_itself_exceeds_a_window(spark):
    # Made-up turns: a system turn of some length, then turns of many lengths.
    rows = [(size, n, "system" if n == 0 else ("user", "assistant")[n % 2],
             prose(n, size if n == 0 else 1300 if n == 7 else 5 + 83 * n % 950))
            for size in (20, 300, 900) for n in range(40)]
    windows = chat.training_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = windows.collect()
    over = [w for w in found if w.n_tokens > chat.WINDOW_TOKENS]
    assert len(over) == 3 and all(w.n_repeated == 0 for w in over)
    assert all(w.text.startswith("### system: ") for w in found if w.conv_id == 20 and w.n_tokens < 900)
    said = {r.conv_id: r.n_turns for r in chat.formatting_digests(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert said == {20: 40, 300: 40, 900: 40}


def test_measures_match_a_plain_count(spark):
    base = prose(1, 30)
    texts = [base, f"{base} {base}", "a b " * 20, f"{base}\n{base}\n\n \n{base} #$x", None, "", " \t\x0b ",
             "one word <b>", prose(2, 3000)]
    got = {r.doc_id: r for r in host_rules.judged_documents(documents(spark, texts)).collect()}
    for number, text in enumerate(texts):
        text = text or ""
        own = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        places = collections.defaultdict(list)
        for at in range(len(own) - 7):
            places[tuple(own[at:at + 8])].append(at)
        covered = {w for ats in places.values() if len(ats) > 1 for at in ats for w in range(at, at + 8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        row = got[number]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(own), sum(map(len, own)), len(covered), len(lines) - len(set(lines)),
            sum(c in "#*$%&|<>" for c in text))


def test_chance_is_no_difference_between_hosts(spark):
    draw = random.Random(1)
    rows = [(f"h{host}", draw.random() < 0.2) for host in range(300) for _ in range(5)]
    rows += [("unlucky", n > 0) for n in range(5)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    assert verdicts.where("dropped").isEmpty()


def test_bad_hosts_lose_their_documents(spark):
    rows = [(n, prose(n, 5 if host == "bad" and n % 10 else 40), host)
            for n, host in enumerate(["bad"] * 50 + ["good"] * 200 + ["new"] + [None] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.judged_documents(docs).where("kept").collect()}
    assert kept == set(range(50, 271))


def test_mix_meets_its_targets(spark):
    sizes = {"a": 10, "b": 400, "c": 300, None: 200}
    rows = [(n, prose(n, 1 + n % 50), source) for source, count in sizes.items() for n in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.sampled_copies(docs)
    by = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.max("copies").alias("most"),
        F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    total = sum(r.size for r in by.values())
    assert abs(by["a"].target - 3 * by["a"].size) < 1e-6
    rest = total - by["a"].target
    # The others share the rest by weights 2, 1 and, starting again, 5, up to 3 times their size.
    last = min(3 * by[None].size, rest * 5 / 8)
    assert abs(by[None].target - last) < 1e-6
    assert abs(by["b"].target - 2 * by["c"].target) < 1e-6
    assert abs(sum(r.target for r in by.values()) - total) < 1e-6
    assert all(r.most <= 3 and abs(r.taken - r.target) <= 150 for r in by.values())
    again = mixing.sampled_copies(docs.repartition(3)).select("doc_id", "source", "copies")
    assert mix.select("doc_id", "source", "copies").exceptAll(again).isEmpty()
    mixed = mixing.mixed_documents(docs.unionByName(docs.where("doc_id = 1")))
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "source").count().where(
        "count > 6").isEmpty()
    assert mixing.sampled_copies(docs.limit(0)).isEmpty()
