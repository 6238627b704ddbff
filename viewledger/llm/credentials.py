"""Find credentials in texts, by pattern and by learned format.

Patterns find assignments to names such as ``password``, cloud access keys and
long hexadecimal strings.  Their values are examples of what credentials look
like; automata inferred from them then judge every other token that mixes letters
and digits, and those that look more like a credential than like ordinary text
are added.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.format_automata import FormatAutomaton
from viewledger.llm.inputs import read_table
from viewledger.session import configure
from viewledger.sources.staging import staged

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
#: Kind of the spans that only the automata find.
LEARNED = "format"
KINDS = (*(kind for kind, *_ in PATTERNS), LEARNED)

DIGIT = re.compile("[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")
TOKEN_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

#: Shortest token to judge; longest example, and number of them, that an automaton learns from.
SHORTEST, LONGEST = 12, 512
EXAMPLES = 300
#: Bits by which a credential's automaton must beat ordinary text.  Names, paths and dates
#: stay more than ten bits below it; random keys of 20 characters exceed it by ten on average.
MARGIN_BITS = 4.0

#: Ordinary tokens, such as paths and names, are words, numbers and signs in a row.
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_=-]")
#: Bits for a piece's kind and end, for a digit, and for a letter of a word: the ten
#: letters that make up three quarters of most Latin text are cheap.
PIECE_BITS, DIGIT_BITS, COMMON_BITS, RARE_BITS = 4.0, math.log2(10), 3.7, 6.1
COMMON_LETTERS = re.compile("[etaoinsrhl]", re.IGNORECASE)

SPAN = "struct<start: long, end: long, kind: int, value: string>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end, kind and value of all pattern matches, by start, then kind."""
    return sorted((m.start(), m.end(), number, m[group])
                  for number, (_, pattern, group, least) in enumerate(PATTERNS)
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def other_tokens(text: str, spans: list) -> list[tuple[int, int, int, str]]:
    """Tokens with a letter and a digit that touch none of ``spans``."""
    found, done = [], 0
    for digit in DIGIT.finditer(text):
        start = digit.start()
        if start < done:
            continue
        while start > done and text[start - 1] in TOKEN_CHARACTERS:
            start -= 1
        token = TOKEN.match(text, start)
        done = token.end()
        if (done - start >= SHORTEST and not token[0].isdigit()
                and all(done <= s[0] or start >= s[1] for s in spans)):
            found.append((start, done, len(PATTERNS), token[0]))
    return found


def _scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame.pop("text").fillna("")
        spans = [pattern_spans(text) for text in texts]
        frame["spans"] = spans
        frame["tokens"] = [other_tokens(text, own) for text, own in zip(texts, spans)]
        yield frame


def ordinary_bits(token: str) -> float:
    """Log2 probability of ``token`` as words, numbers and signs, the same in every table."""
    digits, common = len(DIGIT.findall(token)), len(COMMON_LETTERS.findall(token))
    rare = sum(map(str.isalpha, token)) - common
    return -(PIECE_BITS * len(PIECE.findall(token)) + DIGIT_BITS * digits
             + COMMON_BITS * common + RARE_BITS * rare)


def _judged(automata: list[FormatAutomaton]):
    """Whether each token looks like a credential."""
    @F.pandas_udf("array<boolean>")
    def judge(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda own: np.array([
            max(a.bits(t["value"]) for a in automata)
            >= ordinary_bits(t["value"]) + MARGIN_BITS
            for t in own], bool))
    return judge


def credential_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id and ``spans`` (start, kind, end) of the credentials in each row of ``docs``.

    Positions are code points, ends exclusive; ``kind`` is a place in ``KINDS``.
    Null reads as empty.  Automata learn from at most ``EXAMPLES`` values of each
    kind, drawn by hash; without any match no format is known and nothing is added.
    """
    spark = configure(docs.sparkSession)
    id_type = docs.schema[doc_id].dataType.simpleString()
    scanned = staged(spark, docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
                     .mapInPandas(_scanned, f"id {id_type}, spans array<{SPAN}>, tokens array<{SPAN}>"),
                     "scanned-texts")

    def examples(kind: int) -> list[str]:
        values = scanned.select(F.explode("spans").alias("s")).where(
            (F.col("s.kind") == kind) & (F.length("s.value") <= LONGEST)).select("s.value").distinct()
        return [row.value for row in values.orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()]

    known = [e for kind in range(len(PATTERNS)) if (e := examples(kind))]
    spans = F.col("spans")
    if known:
        judge = _judged([FormatAutomaton(e) for e in known])
        scanned = scanned.withColumn("alike", judge("tokens"))
        spans = F.concat(spans, F.filter("tokens", lambda token, at: F.get("alike", at)))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return scanned.select(F.col("id").alias(doc_id), ordered.alias("spans"))


def _written(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = credential_spans(read_table(spark, base_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def without_credentials(docs: DataFrame) -> DataFrame:
    """The documents with every credential replaced by its kind in brackets.

    Overlapping spans are replaced as one.  ``n_chars``, if there, is brought up to date.
    """
    found = staged(docs.sparkSession, credential_spans(
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("row"), "text"), "row")
        .where(F.size("spans") > 0).select(F.col("row.doc_id").alias("__id"), F.col("row.key").alias("__key"),
                                           F.col("spans").alias("__spans"))
        .dropDuplicates(["__id", "__key"]), "credentials")
    kinds = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done"))
    clean = F.aggregate("__spans", start, lambda so_far, s: F.when(
        s["start"] >= so_far["done"], F.struct(
            F.concat(so_far["text"], F.substr("text", (so_far["done"] + 1).cast("int"),
                                              (s["start"] - so_far["done"]).cast("int")),
                     F.get(kinds, s["kind"])).alias("text"), s["end"].alias("done"))).otherwise(
        F.struct(so_far["text"].alias("text"), F.greatest(so_far["done"], s["end"]).alias("done"))),
        lambda so_far: F.concat(so_far["text"], F.substr("text", (so_far["done"] + 1).cast("int"))))
    joined = docs.join(found, docs.doc_id.eqNullSafe(F.col("__id"))
                       & (F.xxhash64(docs.text) == F.col("__key")), "left")
    cleaned = joined.withColumn("__text", F.when(F.col("__spans").isNotNull(), clean))
    changed = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(
            F.length("__text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return cleaned.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])
