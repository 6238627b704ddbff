"""Find license statements in texts by template matching.

A template is the wording of a license with markup: words in ``[...]`` may be
missing (or be one of several choices, ``[a|b]``), and ``<n>`` stands for up to n words of any kind, such as a name.  It is
compiled to an automaton over words; a text matches where all mandatory words
stand in order with nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.llm.words import WordSplitter, Words, word_slices
from viewledger.session import configure

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Whole license texts and complete statements, by label.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files [the software] to deal in the software without restriction"
            " including without limitation the rights to use copy modify merge publish distribute sublicense"
            " and or sell copies of the software and to permit persons to whom the software is furnished to do"
            " so subject to the following conditions [1] the above copyright notice and this permission notice"
            " [including the next paragraph] shall be included in all copies or substantial portions of the"
            " software [2] the software is provided as is without warranty of any kind express or implied"
            " including but not limited to the warranties of merchantability fitness for a particular purpose"
            " and [noninfringement|non infringement] in no event shall <10> be liable for any claim damages or"
            " other liability whether in an action of contract tort or otherwise arising from out of or in"
            " connection with the software or the use or other dealings in the software"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without"
            " fee is hereby granted provided that the above copyright notice and this permission notice"
            " appear in all copies the software is provided as is and <10> disclaims all warranties with regard"
            " to this software including all implied warranties of merchantability and fitness in no event"
            " shall <10> be liable for any special direct indirect or consequential damages or any damages"
            " whatsoever resulting from loss of use data or profits whether in an action of contract negligence"
            " or other tortious action arising out of or in connection with the use or performance of this"
            " software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met [1] redistributions of source code must retain the"
            " above copyright notice this list of conditions and the following disclaimer [2] redistributions"
            " in binary form must reproduce the above copyright notice this list of conditions and the following"
            " disclaimer in the documentation and or other materials provided with the distribution [3]"
            " [neither the name of <10> nor the names of its contributors may be used to endorse or promote"
            " products derived from this software without specific prior written permission] this software is"
            " provided by <10> as is and any express or implied warranties including but not limited to the"
            " implied warranties of merchantability and fitness for a particular purpose are disclaimed in no"
            " event shall <10> be liable for any direct indirect incidental special exemplary or consequential"
            " damages including but not limited to procurement of substitute goods or services loss of use data"
            " or profits or business interruption however caused and on any theory of liability whether in"
            " contract strict liability or tort including negligence or otherwise arising in any way out of the"
            " use of this software even if advised of the possibility of such damage"),
    ("mit", "[released|licensed|distributed|available] under the [terms of the] mit license"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license]"),
    ("gpl", "licensed under the [terms of the] gnu general public license [as published by the free software"
            " foundation] [either] [version <1>]"),
    ("lgpl", "licensed under the [terms of the] gnu lesser general public license [version <1>]"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published"
            " by the free software foundation"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under [a|the] cc by nc [<1> 0] [license]"),
    ("cc-by-nc", "licensed under [a|the] creative commons attribution noncommercial [<1> 0] [international]"
                 " license"),
    ("cc-by-sa", "licensed under [a|the] cc by sa [<1> 0] [license]"),
)

#: How license texts begin.  What follows may have been changed, so these prove less.
OPENINGS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files [the software] to deal in the software without restriction"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without"
            " fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met"),
)

#: Scores of a text with a full template, and with a phrase or an opening only.
TEMPLATE_SCORE, PHRASE_SCORE = 1.0, 0.5


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return WordSplitter().split(data, np.array([0, len(data)])).hashes


class TokenAutomaton:
    """A template as states with steps on a word (by hash), on any word, or on nothing."""

    def __init__(self, template: str) -> None:
        self.words: list[dict[int, int]] = [{}]
        self.free: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        end = 0
        for part in re.findall(r"\[[^\]]*\]|<\d+>|[^\s\[\]<>]+", template):
            if part[0] == "[":
                ends = [end, *(self._sequence(end, option) for option in part[1:-1].split("|"))]
                end = self._state()
                for last in ends:
                    self.skips[last].append(end)
            else:
                end = self._sequence(end, part)
        self.accepting = end

    def _state(self) -> int:
        self.words.append({})
        self.free.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _sequence(self, at: int, wording: str) -> int:
        for part in re.findall(r"<\d+>|[^\s<>]+", wording):
            if part[0] == "<":
                passed = [at]
                for _ in range(int(part[1:-1])):
                    self.free[passed[-1]] = self._state()
                    passed.append(self.free[passed[-1]])
                at = self._state()
                for state in passed:
                    self.skips[state].append(at)
            else:
                after = self._state()
                self.words[at].setdefault(int(word_hashes(part)[0]), after)
                at = self.words[at][int(word_hashes(part)[0])]
        return at

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in self.skips[todo.pop()]:
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def first_words(self) -> list[int]:
        """Words that a match may begin with."""
        return [word for state in self._reached({0}) for word in self.words[state]]

    def accepts(self, words: list[int]) -> bool:
        """Whether a match begins at the first of ``words``."""
        states = self._reached({0})
        for word in words:
            if self.accepting in states:
                return True
            states = self._reached(
                {self.words[s][word] for s in states if word in self.words[s]}
                | {self.free[s] for s in states if self.free[s] is not None})
            if not states:
                return False
        return self.accepting in states


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Word numbers at which ``phrase`` (hashes) begins, inside one document."""
    at = np.flatnonzero(words.hashes == phrase[0])
    ends = words.bounds[np.searchsorted(words.bounds, at, "right")]
    at = at[at + len(phrase) <= ends]
    for step in range(1, len(phrase)):
        at = at[words.hashes[at + step] == phrase[step]]
    return at


def _scanned(phrases: dict[str, str], templates: tuple, openings: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]
        automata = [(label, TokenAutomaton(template), whole) for own, whole in ((templates, True), (openings, False))
                    for label, template in own]
        first_words = np.array(sorted({w for _, a, _ in automata for w in a.first_words()}), np.uint64)
        for rows, words in word_slices(batches):
            count = len(words.counts)
            places: list[list[int]] = [[] for _ in range(count)]
            found: list[set[str]] = [set() for _ in range(count)]
            for label, phrase in wanted:
                at = phrase_places(words, phrase)
                for word, document in zip(at, np.searchsorted(words.bounds, at, "right") - 1):
                    places[document].append(int(word - words.bounds[document]))
                    found[document].add(label)
            base = [sorted(own) for own in found]
            full = np.zeros(count, bool)
            at = np.flatnonzero(np.isin(words.hashes, first_words))
            for word, document in zip(at, np.searchsorted(words.bounds, at, "right") - 1):
                rest = words.hashes[word:words.bounds[document + 1]]
                for label, automaton, whole in automata:
                    if automaton.accepts(rest[:len(automaton.words)].tolist()):
                        found[document].add(label)
                        full[document] |= whole
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(words.counts, pa.int64()),
                 pa.array([sorted(own) for own in places], pa.list_(pa.int64())),
                 pa.array(base, pa.list_(pa.string())),
                 pa.array([sorted(own) for own in found], pa.list_(pa.string())), pa.array(full)],
                names=["id", "n_words", "places", "phrase_labels", "labels", "full"])
    return run


def license_statements(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES,
                       openings: tuple = OPENINGS) -> DataFrame:
    """License statements in each row's whole text.

    Returns the id, ``n_words``, ``places`` (words, from 0, at which a phrase
    begins), ``phrase_labels``, ``labels`` (of phrases, templates and openings, sorted)
    and ``full`` (whether a whole template matched).  Null reads as empty.
    """
    configure(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _scanned(phrases, templates, openings),
        f"id {kind}, n_words long, places array<long>, phrase_labels array<string>,"
        " labels array<string>, full boolean").withColumnRenamed("id", doc_id)


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return license_statements(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.when(F.col("full"), TEMPLATE_SCORE).when(F.size("labels") > 0, PHRASE_SCORE)
        .otherwise(0.0).alias("score"))
