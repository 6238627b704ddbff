"""Quality rules with a verdict on each host.

Every document is judged by rules on its own text.  Failures are then counted
by host, and each host's failure rate is drawn towards the rate of all hosts,
the more so the fewer documents it has (a beta prior fitted to the hosts).
Hosts whose rate is still high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.sources.staging import staged

#: A document fails with fewer words than this,
LEAST_WORDS = 20
#: or with more than this percentage of its words in repeated windows,
MOST_REPEATED = 30
#: which are so many words long.
WINDOW_WORDS = 8
#: Failure rate, after shrinking, from which a host is dropped.
WORST_HOST = 0.5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more.

    Windows are hashed; equal hashes are neighbours once sorted, and the places
    of those, sorted again, show how many words each adds.
    """
    windows = F.when(F.size(words) > WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
        lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeated = _with(placed, lambda all_: F.filter(all_, lambda own, at: (
            F.coalesce(F.get(all_, at - 1)["h"] == own["h"], F.lit(False))
            | F.coalesce(F.get(all_, at + 1)["h"] == own["h"], F.lit(False)))))
        places = F.array_sort(F.transform(repeated, lambda own: own["at"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
            lambda done, at: F.struct(
                (at + WINDOW_WORDS).alias("end"),
                (done["words"] + at + WINDOW_WORDS - F.greatest(done["end"], at)).alias("words")),
            lambda done: done["words"])

    return _with(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(
        F.lit(0).cast("long")))


def text_measures(text: Column) -> Column:
    """Counts of a text, as a struct; a null text counts as empty."""
    return _with(F.coalesce(text, F.lit("")), lambda text: F.struct(
        _with(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"))).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
              lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .alias("n_dup_lines")))


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Each host's ``failure_rate`` after shrinking, and whether it is ``dropped``.

    The prior has the mean of the hosts' own rates, weighted by their documents, and
    what their variance exceeds that which chance alone gives so many documents.
    Hosts that differ no more than by chance are all drawn to the mean.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("docs"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate, mean = F.col("failures") / F.col("docs"), F.sum("failures") / F.sum("docs")
    by_chance = mean * (1 - mean) * (F.count("*") - 1) / F.sum("docs")
    spread = hosts.agg(
        mean.alias("mean"),
        (F.sum(F.col("docs") * rate * rate) / F.sum("docs") - mean * mean - by_chance).alias("variance"))
    # Documents that the prior is worth: the a + b of a beta distribution.
    weight = F.when(F.col("variance") > 1e-9, F.greatest(
        F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(1.0))).otherwise(F.lit(1e6))
    shrunk = (F.col("failures") + weight * F.col("mean")) / (F.col("docs") + weight)
    return (hosts.crossJoin(F.broadcast(spread)).withColumn("failure_rate", shrunk)
            .select("host", "docs", "failures", "failure_rate",
                    (F.col("failure_rate") >= WORST_HOST).alias("dropped")))


def judged_documents(docs: DataFrame, doc_id: str = "doc_id", host: str = "source",
                     text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, host, the counts, ``base_failed`` and ``kept``.

    A document is kept if it passes the rules and its host isn't dropped.  Rows
    without a host form a host of their own.  Other columns are ignored.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"),
                           text_measures(F.col(text).cast("string")).alias("m"))
    judged = staged(docs.sparkSession, measured.select(
        "doc_id", "host", "m.words.*", "m.n_symbols", "m.n_dup_lines").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))), "judged-documents")
    verdicts = staged(docs.sparkSession, host_verdicts(judged, "host", "base_failed").select(
        F.col("host").alias("judged_host"), "failure_rate", "dropped"), "host-verdicts")
    return judged.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host"))).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("dropped"))


def document_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as host."""
    return judged_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failure_rate")
