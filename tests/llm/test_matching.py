"""Operators that match text, against brute force on small made-up documents."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from texts import SCHEMA, documents, prose, words

from viewledger.llm import credentials, decontamination, licenses, passages, similarity
from viewledger.llm.words import WordSplitter
from viewledger.operators.components import components


def test_words_stay_inside_documents():
    texts = ["Ab-c", "", "dé9", "ß", "!x"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    found = WordSplitter().split(np.frombuffer(data, np.uint8), offsets)
    assert found.counts.tolist() == [2, 0, 1, 1, 1]
    assert [found.text(w, 1) for w in range(5)] == ["ab", "c", "dé9", "ß", "x"]


def test_benchmark_overlap_is_exact(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 10)), (3, "Only four short words"), (4, None), (5, "..."),
             (None, prose(3, 12)), (6, "the the the the the the the the the the the")]
    cut = " ".join(prose(1, 30).split()[4:17])
    texts = [prose(9, 500), f"{prose(8, 40)}! {cut.upper()} {prose(7, 30)}", prose(2, 10), None, "",
             "we saw only FOUR, short words; only four short words", prose(3, 12), "the " * 40,
             " ".join(prose(1, 30).split()[:9]), prose(6, 3000) + " " + prose(2, 10)]
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[at:at + size]), set()).update([] if item is None else [str(item)])
    expected = []
    for number, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for window, by in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= by
        expected.append((number, len(own), len(hit), sorted(found)))
    docs, tests = documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.benchmark_overlap(docs, tests)
    assert sorted(tuple(r) for r in got.collect()) == expected
    clean = decontamination.without_benchmark_text(docs, tests)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [e[0] for e in expected if not e[2]]
    assert decontamination.benchmark_overlap(docs.limit(0), tests).count() == 0
    assert decontamination.benchmark_overlap(docs, tests.limit(0)).where("n_hit > 0").count() == 0


def test_components_are_connected(spark):
    edges = [(n, n + 1) for n in range(20)] + [(50, 60), (61, 60), (70, 70), (62, 61), (62, 61)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {n: 0 for n in range(21)} | {50: 50, 60: 50, 61: 50, 62: 50}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    # Small blocks and buckets, so that groups are split as large ones are.
    monkeypatch.setattr(similarity, "BLOCK", 5)
    monkeypatch.setattr(similarity, "CROWDED", 8)
    base = prose(1, 120).split()
    near = [" ".join(base[:n] + ["changed"] + base[n + 1:]) for n in range(5, 115, 5)]
    texts = [*near, near[0], near[0].upper(), prose(2, 50), None, "", "two words", "Two, words!", "...",
             prose(3, 2000), prose(3, 1990), " ".join(base[:60])]
    sets = [{tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if (own := words(t)) else set()
            for t in texts]
    links = {a: {b for b in range(len(sets)) if a != b and sets[a] and sets[b]
                 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(sets))}
    root = {a: a for a in links}
    for _ in links:
        root = {a: min([root[a], *(root[b] for b in links[a])]) for a in links}
    got = similarity.linked_documents(documents(spark, texts))
    assert {r.doc_id: (r.class_id, r.n_links) for r in got.collect()} == {
        a: (root[a], len(links[a])) for a in links}
    left = similarity.one_of_each_class(documents(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root.values()))


def test_chains_and_stars_of_near_duplicates_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 4)

    def changed(text, *places):
        return " ".join("new" + w if n // 6 * 6 in places else w for n, w in enumerate(text.split()))

    # Six words changed in a row leave a similarity of 0.82, twelve in two places one of 0.67.
    chains = [[changed(base, *range(12, 12 + 24 * n, 24)) for n in range(4)]
              for base in (prose(seed, 104, 10**6) for seed in range(20, 36))]
    centre = prose(40, 104, 10**6)
    groups = [*chains, [centre, *(changed(centre, place) for place in range(6, 96, 6))]]
    texts = [text for group in groups for text in group]
    firsts = [texts.index(group[0]) for group in groups for _ in group]
    got = {r.doc_id: r for r in similarity.linked_documents(documents(spark, texts)).collect()}
    assert [got[n].class_id for n in range(len(texts))] == firsts
    assert [got[n].n_links for n in range(64)] == [1, 2, 2, 1] * 16
    assert [got[n].n_links for n in range(64, len(texts))] == [15] + [1] * 15


def test_no_link_is_lost_in_crowded_buckets(spark, monkeypatch):
    # All texts share most of their wording, so that buckets stay crowded; each has one near copy.
    monkeypatch.setattr(similarity, "CROWDED", 4)
    common = prose(1, 300, 10**6)
    texts = [f"{common} {prose(10 + n, 160, 10**6)}" for n in range(150)]
    texts += [text.rsplit(" ", 12)[0] for text in texts]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity.linked_documents(documents(spark, texts)).collect()}
    assert found == {n: (n % 150, 1) for n in range(300)}


def test_pairs_in_crowded_buckets_are_candidates(spark, monkeypatch):
    # Made-up sketches: all agree on 35 of 64 samples, the two of a pair on 18 more.
    monkeypatch.setattr(similarity, "CROWDED", 8)
    draw, rows = np.random.default_rng(3), []
    for pair in range(400):
        places = 35 + draw.permutation(29)
        for item in (2 * pair, 2 * pair + 1):
            sketch = np.full(64, 7)
            sketch[places[:18]] = 1000 + pair
            sketch[places[18:]] = 10**6 + item
            rows.append((item, sketch.tolist()))
    items = spark.createDataFrame(rows, "item long, sketch array<int>")
    roots = {r.node: r.root for r in components(similarity._candidate_links(items)).collect()}
    assert roots == {item: item // 2 * 2 for item in range(800)}


def test_passages_inside_lines_are_found(spark):
    shared = prose(1, 51)
    texts = [f"{prose(2, 80)} {shared} {prose(3, 10)}", f"{prose(4, 9)}\n{shared.replace('w', 'W')} {prose(5, 100)}",
             prose(6, 300), None, "", f"{prose(7, 30)} under the same license as before {prose(8, 60)}",
             f"{prose(9, 70)} under the same license as before {prose(10, 60)}"]
    found = {r.doc_id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert sorted(found) == [0, 1]
    assert found[0].removed == [] and found[0].kept_in == found[1].kept_in == [0]
    assert [tuple(r) for r in found[1].removed] == [(9, 60)]
    assert passages.repeated_passages(documents(spark, texts[2:])).count() == 0


def test_ranges_of_copied_passages_are_exact(spark):
    draw = random.Random(12)
    sources = [prose(100 + n, 400, 10**6).split() for n in range(6)]
    texts, expected = [" ".join(source) for source in sources], {}
    for number in range(6, 40):
        own, ranges = prose(number, draw.randrange(60), 10**6).split(), []
        for source in draw.sample(sources, 2):
            size = draw.randrange(50, 300)
            first = draw.randrange(400 - size)
            ranges.append((len(own), len(own) + size))
            own += source[first:first + size] + prose(1000 + number, 30 + draw.randrange(60), 10**6).split()
        texts.append(" ".join(own))
        expected[number] = ranges
    found = {r.doc_id: [tuple(x) for x in r.removed]
             for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert {n: ranges for n, ranges in found.items() if n >= 6} == expected
    assert not any(found[n] for n in range(6) if n in found)


def test_passages_with_changed_words_are_found(spark):
    passage = prose(1, 300, 10**6).split()
    texts = [f"{prose(2, 40)} {' '.join(passage)} {prose(3, 40)}"]
    for number in range(20):
        changed = [f"other{number}" if at % 20 == number else word for at, word in enumerate(passage)]
        texts.append(f"{prose(50 + number, 60, 10**6)} {' '.join(changed)} {prose(80 + number, 60, 10**6)}")
    found = {r.doc_id: r.removed for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert sorted(found) == list(range(21)) and found[0] == []
    removed = [sum(min(r.end, 360) - max(r.start, 60) for r in found[n]) for n in range(1, 21)]
    assert min(removed) > 200 and sum(removed) > 0.95 * 300 * 20
    assert all(60 <= r.start < r.end <= 360 for n in range(1, 21) for r in found[n])


def test_near_copies_meet_beside_other_texts_with_their_opening(spark):
    opening = prose(1, 12, 10**6)
    bodies = [prose(10 + n, 60, 10**6) for n in range(40)]
    texts = [f"{prose(200 + n, 30, 10**6)} {opening} {body}" for n, body in enumerate(bodies)]
    texts += [f"{prose(300 + n, 30, 10**6)} {opening} {body.replace(body.split()[30], 'changed')}"
              for n, body in enumerate(bodies)]
    found = {r.doc_id: r.removed for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert [[tuple(x) for x in found[n]] for n in range(40, 80)] == [[(30, 102)]] * 40


def test_all_similar_paragraphs_are_found(spark):
    draw, texts = random.Random(5), []
    for seed in range(40):
        base = prose(seed, 60, 10**6).split()
        for copy in range(3):
            texts.append(" ".join(f"x{copy}y{draw.randrange(10**6)}" if draw.random() < 0.12 else w for w in base))

    def edits(one, other):
        row = list(range(len(other) + 1))
        for n, word in enumerate(one, 1):
            last, row = row, [n]
            for at, its in enumerate(other, 1):
                row.append(min(last[at] + 1, row[-1] + 1, last[at - 1] + (word != its)))
        return row[-1]

    paragraphs = []
    for number, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        starts, _ = passages._paragraphs(WordSplitter().split(data, np.array([0, len(data)])))
        paragraphs += [(number, words(text)[at:at + 23]) for at in starts]
    expected = {a for a, own in paragraphs for b, other in paragraphs
                if a != b and own[:3] == other[:3] and edits(own, other) <= 4}
    found = {r.doc_id for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(expected) > 40 and found == expected


def test_credentials_by_pattern_and_format(spark):
    # All credentials here are made up for the test.
    keys = [hashlib.sha1(str(n).encode()).hexdigest() for n in range(60)]
    texts = [f'é Token = "{key}" and more' for key in keys] + [
        "password: abc", "secret=token=abcdef", "AKIA" + "Z9" * 9, None, "", keys[0].upper() + " alone",
        "thousands of longordinarywordsinarowwithoutend", "PASSWD='a.b-c/d'", "token=x.api_key:abcdefg"]
    docs = documents(spark, texts)
    found = {r.doc_id: [(s.start, credentials.KINDS[s.kind], s.end) for s in r.spans]
             for r in credentials.credential_spans(docs).collect()}
    assert found[0] == [(2, "assign", 51), (11, "hex", 51)]
    assert [found[n] for n in range(60, 69)] == [
        [], [(0, "assign", 19)], [(0, "access", 22)], [], [], [(0, "format", 40)], [],
        [(0, "assign", 15)], [(0, "assign", 15)]]
    clean = {r.doc_id: r for r in credentials.without_credentials(docs).collect()}
    assert clean[0].text == 'é [assign]" and more' and clean[0].n_chars == len(clean[0].text)
    assert clean[66].text == texts[66] and clean[63].text is None and len(clean) == len(texts)


def test_bare_keys_are_found_in_small_and_large_tables(spark):
    # All keys here are made up for the test.
    draw = random.Random(5)
    keys = ["SVC_" + "".join(draw.choices("0123456789ABCDEF", k=32)) for _ in range(130)]
    named, bare = [f"token = {key}" for key in keys[:30]], [f"see {key} here" for key in keys[30:]]
    path = ["at news/2019/04/some-page-title-about-the-company/index"]
    for some in (bare[:1], bare):
        found = credentials.credential_spans(documents(spark, [*some, *path, *named])).collect()
        spans = {r.doc_id: [(s.start, credentials.KINDS[s.kind], s.end) for s in r.spans] for r in found}
        assert [spans[n] for n in range(len(some) + 1)] == [[(4, "format", 40)]] * len(some) + [[]]


def test_long_bare_keys_are_found(spark):
    # All keys here are made up for the test.
    draw = random.Random(6)
    named = [f"token = {base64.b64encode(draw.randbytes(30)).decode()}" for _ in range(30)]
    key = base64.b64encode(draw.randbytes(1200)).decode()
    found = credentials.credential_spans(documents(spark, [f"see {key} here", *named])).where("doc_id = 0")
    assert [(s.start, s.end) for s in found.first().spans] == [(4, 1604)]


def test_short_bare_keys_are_told_from_ordinary_tokens(spark):
    # All keys and tokens here are made up for the test.
    draw = random.Random(8)

    def keys(size, count):
        return ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=size))
                for _ in range(count)]

    ordinary = ["news/2019/04/some-page-title-about-the-company/index", "IMG_20190401_123456", "iPhone12ProMaxCase",
                "wp-content/uploads/2019/04/header-image-1024x768", "2019-04-01T12-30-45Z", "section3/paragraph12",
                "x86_64-unknown-linux-gnu", "user_name_2020_final_v2", "python3/site-packages", "Boeing737MAX8aircraft"]
    texts = [f"token = {key}" for key in keys(24, 300)] + [f"see {token} here" for token in ordinary]
    first = len(texts)
    texts += [f"see {key} here" for size in (20, 24, 32) for key in keys(size, 200)]
    found = {r.doc_id for r in credentials.credential_spans(documents(spark, texts)).where("size(spans) > 0").collect()}
    assert not found & set(range(300, first))
    assert all(len(found & set(range(at, at + 200))) >= 180 for at in range(first, first + 600, 200))


@pytest.mark.parametrize("text, labels, places", [
    ("Released under the MIT License.", ["mit"], [1]),
    ("under the mit license, under THE MIT license", ["mit"], [0, 4]),
    ("Licensed under the Apache License, Version 2.0", ["apache-2"], [3]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], [2]),
    ("This work is licensed under the terms of the GNU General Public License, version 3.", ["gpl"], []),
    ("licensed under the GNU very General Public License", [], []),
    ("under the mit", [], []), ("", [], []), (None, [], [])])
def test_license_wording(spark, text, labels, places):
    found = licenses.license_statements(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert found.labels == labels and found.places == places


MIT_LICENSE = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""


def test_changed_license_is_no_full_match(spark):
    changed = MIT_LICENSE.replace("THE SOFTWARE IS PROVIDED", "It must not be sold. THE SOFTWARE IS PROVIDED")
    found = licenses.license_statements(documents(spark, [
        f"{prose(1, 50)} {MIT_LICENSE} {prose(2, 50)}", changed, MIT_LICENSE.replace("sublicense, ", "")])).collect()
    assert [(r.labels, r.full) for r in sorted(found)] == [(["mit"], True), (["mit"], False), (["mit"], False)]


def test_template_markup():
    automaton = licenses.TokenAutomaton("a [b|c d] <2> e")

    def accepts(text):
        return automaton.accepts(licenses.word_hashes(text).tolist())

    assert all(map(accepts, ["a e", "a b e", "a c d e", "a x y e", "a b x y e z"]))
    assert not any(map(accepts, ["a", "b e", "a x y z e", "a b", "x a e"]))
    assert re.match("^[a-z0-9 \\[\\]|<>]+$", "".join(t for _, t in licenses.TEMPLATES))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a b c d e f", "en", None, 1, 0.0, 1)] * 2 + [(5, "a b c d e f", None, "s", 1, 0.0, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.n_links for r in similarity.linked_documents(docs).collect()] == [2, 2, 2]
    assert passages.repeated_passages(docs).count() == 0
    assert credentials.without_credentials(docs).count() == 3
