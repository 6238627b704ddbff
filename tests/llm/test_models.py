"""Learned operators, by their accuracy on held-out made-up texts."""

import random

import numpy as np
import pandas as pd
from texts import documents, prose

from viewledger.llm import boosted_trees, language, quality_model

SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "un", "ge", "ß"], "cc": ["xo", "qui", "ll", "ñ"]}


def spoken(lang, seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(count))


def test_suffix_automaton_accepts_all_substrings_only():
    text = b"abcbcabba"
    moves = language.suffix_automaton(text)

    def accepted(part):
        state = 0
        for byte in part:
            state = moves[state].get(byte)
            if state is None:
                return False
        return True

    assert all(accepted(text[a:b]) for a in range(9) for b in range(a, 10))
    assert not any(accepted(part) for part in (b"aa", b"cc", b"abcc", b"abba ", b"cabc"))


def test_languages_of_unseen_texts(spark):
    known = spark.createDataFrame(
        [(spoken(lang, n, 60), lang) for lang in SYLLABLES for n in range(12)]
        + [("no language", None), (None, "aa"), ("123", "dd")], "text string, lang string")
    models = language.learn_languages(known)
    assert [m["lang"] for m in models] == list(SYLLABLES)
    texts = [spoken(lang, 100 + n, size) for lang in SYLLABLES for n, size in enumerate((5, 50, 5000))]
    docs = documents(spark, [*texts, None, "", "12 + 3 !"])
    found = {r.doc_id: r for r in language.predict_language(docs, models).collect()}
    assert [found[n].lang_pred for n in range(12)] == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 3 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    unlearned = language.predict_language(docs, language.learn_languages(known.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark):
    texts = [spoken("aa", n, 60) for n in range(31)]
    known = spark.createDataFrame([(text, "aa") for text in [*texts, *texts[:1] * 20000]], "text string, lang string")
    model, = language.learn_languages(known)
    assert model["size"] == len(" ".join(texts).encode())


def test_a_common_opening_does_not_hide_the_language():
    menu = spoken("cc", 0, 60)
    models = [language._learn(pd.DataFrame({"lang": lang, "text": [
        f"{menu} {spoken(lang, n, 300)}" for n in range(200)]})).iloc[0] for lang in ("aa", "bb")]
    bodies = [spoken(lang, 900 + n, 20).encode() for lang in ("aa", "bb") for n in range(10)]
    costs = language.Parser(models).costs(np.frombuffer(b"".join(bodies), np.uint8),
                                          np.cumsum([0, *map(len, bodies)]))
    assert costs.argmin(axis=0).tolist() == [0] * 10 + [1] * 10
    assert (costs.min(axis=0) < 0.7 * costs.max(axis=0)).all()


def test_texts_are_learned_as_a_whole():
    assert language.whole_texts([b"abcd", b"efghij", b"kl", b"m"], 8) == [b"abcd", b"kl"]
    assert language.whole_texts([b"abcdef", b"ghijk"], 4) == [b"ghij"]


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(1)
    values = draw.random((3000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.25)).astype(float)
    model = boosted_trees.fit(values[:2000], labels[:2000])
    assert ((model.predict(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert np.allclose(boosted_trees.fit(values[:0], labels[:0]).predict(values[:2]), 0.5)
    assert boosted_trees.fit(values, np.ones(3000)).predict(values[:1])[0] > 0.99


def test_quality_of_unseen_texts(spark):
    # Junk is made up: shouted words and words with symbols attached.
    texts = []
    for n in range(160):
        text = prose(n, 30 + n)
        texts.append(text if n % 4 else text.upper() if n % 8 else text.replace(" ", "$$$ "))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(100)] + [(None, 0), (7, None), (999, 1)],
                                   "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, model).collect()}
    assert len(scores) == 162 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[n] >= quality_model.GOOD_SCORE) == (n % 4 > 0) for n in range(100, 160))
    kept = quality_model.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {n for n in range(100, 160) if n % 4}
