"""Playback progress to resume pointers (sessions) and the viewing ledger.

A progress feed row reports the play head of a profile on one item.  Rows
of one key (profile, item kind, item id) apply in ``seq`` order: the first
is the insert of the session, later ones are updates.

Both outputs come from one pass: each row is paired with the row before it
in its key (``previous_in_order``), then

- a ledger entry is the forward move ``position - previous position``
  (the first row moves from 0); rewinds and repeats log nothing;
- a session is a partial-aggregatable rollup per key: the lowest seq opens
  it, the highest seq gives position and completion, and ``updated_at`` is
  the time of the last row that changed either value.

Row-level rules (required values, exactly one item, position range) are
applied before pairing.  Reference rules (known profile, known item) depend
on the key alone, so they filter whole keys after the rollup, on far fewer
rows than the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.functions.items import item_id, item_kind
from viewledger.operators.keys import previous_in_order, with_seed
from viewledger.operators.rules import any_null, outside

KEY = ["profile_id", "item_kind", "item_id"]

#: What a row's successor in its key is compared with.
HEAD = ["seq", "position_s", "completed"]


def row_valid_progress(progress: DataFrame) -> DataFrame:
    """Progress rows that pass every rule needing no other table, keyed by item.

    They are dealt out by profile, which serves pairing, the check of the profiles and
    sums by profile: none of these needs another shuffle.
    """
    one_item = F.col("movie_id").isNull() != F.col("episode_id").isNull()
    ok = (~any_null("event_ts", "profile_id", "position_s", "completed") & one_item
          & ~outside("position_s", 0, S.UINT32_MAX))
    return (progress.where(ok).withColumns({"item_kind": item_kind(), "item_id": item_id()})
            .repartition("profile_id"))


def keyed_items(movie_ids: DataFrame, episode_ids: DataFrame) -> DataFrame:
    """``item_kind, item_id`` of the accepted movies and episodes."""
    return (movie_ids.select(F.lit(S.ITEM_MOVIE).alias("item_kind"),
                             F.col("movie_id").alias("item_id"))
            .unionByName(episode_ids.select(F.lit(S.ITEM_EPISODE).alias("item_kind"),
                                            F.col("episode_id").alias("item_id"))))


def keep_known_keys(df: DataFrame, profile_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Rows whose profile and item are accepted (semi-joins on the key)."""
    return (df.join(profile_ids.select("profile_id"), "profile_id", "left_semi")
            .join(items, ["item_kind", "item_id"], "left_semi"))


def progress_steps(rows: DataFrame, seed: DataFrame | None = None,
                   chunk_rows: int | None = None, apart: Sequence[str] = ()) -> DataFrame:
    """Each row with ``prev_seq``, ``prev_position_s``, ``prev_completed``.

    ``rows`` are keyed, row-valid progress rows.  Copies of a delivered row
    (same seq) are dropped here: after the shuffle on the key they sit next
    to each other.  ``seed`` (``KEY`` plus ``seq``, ``position_s``,
    ``completed``) is a stored snapshot standing for the row before a key's
    first row; ``seeded`` rows have it already.  Rows that differ in the columns
    ``apart`` do not follow each other.
    """
    steps = previous_in_order(rows, KEY, "seq", HEAD, prefix="prev_", chunk_rows=chunk_rows, seed=seed, apart=apart)
    return steps.where(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("seq")))


def ledger_entries(steps: DataFrame) -> DataFrame:
    """One entry per forward move of the play head; ``entry_id`` is its seq."""
    inc = F.col("position_s") - F.coalesce(F.col("prev_position_s"), F.lit(0))
    return steps.where(inc > 0).select(
        F.col("seq").alias("entry_id"),
        "profile_id",
        F.when(F.col("item_kind") == S.ITEM_MOVIE, F.col("item_id")).alias("movie_id"),
        F.when(F.col("item_kind") == S.ITEM_EPISODE, F.col("item_id")).alias("episode_id"),
        inc.cast("long").alias("watched_s"),
        F.col("event_ts").alias("recorded_at"),
        "item_kind", "item_id",
    )


def session_rollup(steps: DataFrame) -> DataFrame:
    """Per key: opening seq and time, last values, time of the last change."""
    # Null, so not a change, where no row precedes.
    changed = ((F.col("position_s") != F.col("prev_position_s"))
               | (F.col("completed") != F.col("prev_completed")))
    return steps.groupBy(*KEY).agg(
        F.min("seq").alias("session_id"),
        F.min_by("event_ts", "seq").alias("started_at"),
        F.max_by("position_s", "seq").alias("_last_position_s"),
        F.max_by("completed", "seq").alias("_last_completed"),
        F.max("seq").alias("last_seq"),
        F.max_by("event_ts", F.when(changed, F.col("seq"))).alias("changed_at"),
    )


def sessions_from_rollup(rollup: DataFrame) -> DataFrame:
    """Internal session rows: ``KEY``, session columns and ``last_seq``."""
    return rollup.select(
        *KEY,
        "session_id",
        F.col("_last_position_s").alias("position_s"),
        F.col("_last_completed").alias("completed"),
        "started_at",
        F.coalesce("changed_at", "started_at").alias("updated_at"),
        "last_seq",
    )


def merge_sessions(prior: DataFrame, rollup: DataFrame) -> DataFrame:
    """Upsert a rollup of new rows into a stored snapshot by key.

    An existing key keeps its session id and start time and takes the new
    values; its ``updated_at`` moves only if a new row changed a value.
    Keys present on one side only pass through.
    """
    p = prior.select(*KEY, *[F.col(c).alias(f"p_{c}") for c in
                             ["session_id", "position_s", "completed", "started_at",
                              "updated_at", "last_seq"]])
    j = p.join(rollup, KEY, "full_outer")
    has_new = F.col("session_id").isNotNull()
    return j.select(
        *KEY,
        F.coalesce("p_session_id", "session_id").alias("session_id"),
        F.when(has_new, F.col("_last_position_s")).otherwise(F.col("p_position_s"))
        .alias("position_s"),
        F.when(has_new, F.col("_last_completed")).otherwise(F.col("p_completed"))
        .alias("completed"),
        F.coalesce("p_started_at", "started_at").alias("started_at"),
        F.coalesce("changed_at", "p_updated_at", "started_at").alias("updated_at"),
        F.greatest("p_last_seq", "last_seq").alias("last_seq"),
    )


def seed_from_sessions(prior: DataFrame) -> DataFrame:
    """The row a stored session stands for, as a seed of ``progress_steps``."""
    return prior.select(*KEY, F.col("last_seq").alias("seq"), "position_s", "completed")


def seeded(rows: DataFrame, prior: DataFrame) -> DataFrame:
    """Keyed rows, each with the values that its stored session ended on (``_seed_seq`` and so on)."""
    return with_seed(rows, KEY, HEAD, seed_from_sessions(prior))


def public_sessions(internal: DataFrame) -> DataFrame:
    """Session rows in the published column order."""
    return internal.select(
        "session_id", "profile_id",
        F.when(F.col("item_kind") == S.ITEM_MOVIE, F.col("item_id")).alias("movie_id"),
        F.when(F.col("item_kind") == S.ITEM_EPISODE, F.col("item_id")).alias("episode_id"),
        "position_s", "completed", "started_at", "updated_at",
    )


def public_ledger(entries: DataFrame) -> DataFrame:
    return entries.select(*S.LEDGER_COLUMNS)
