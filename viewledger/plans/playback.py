"""Playback jobs: sessions, the viewing ledger and per-profile lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredPlayback
from viewledger.plans.quality import VALIDATED_ROWS_SQL
from viewledger.session import new_run_dir


def stored_playback(spark: SparkSession, base_dir: str, folder: str | None = None) -> StoredPlayback:
    """The progress feed taken into the sessions and the ledger stored in ``folder``.

    Without a folder, both are new.  Rejected rows are set aside there with the rules
    they break, and a second run on the same feed adds nothing.
    """
    store = StoredPlayback(Tables(spark, base_dir), folder or new_run_dir(spark, "playback"))
    store.take_in(store.tables.raw("progress"))
    return store


def session_state(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Resume pointer per (profile, item) from the progress feed in seq order."""
    return stored_playback(spark, base_dir, folder).current_sessions()


def watch_ledger_entries(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One ledger entry per forward move of the play head."""
    return stored_playback(spark, base_dir, folder).ledger()


def ledger_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every viewing-ledger entry in entry order, for auditors."""
    return Tables(spark, base_dir).ledger.orderBy("entry_id")


def profile_sessions_of(t: Tables, profile_id: int) -> DataFrame:
    # The profile filter is on the grouping key, so Catalyst pushes it
    # through the rollup and the window down to the progress scan.
    return t.sessions.where(F.col("profile_id") == F.lit(profile_id))


def profile_sessions(spark: SparkSession, base_dir: str, profile_id: int = 1) -> DataFrame:
    """All sessions of one profile, finished or not."""
    return profile_sessions_of(Tables(spark, base_dir), profile_id)


def resume_lookup(spark: SparkSession, base_dir: str, profile_id: int = 1) -> DataFrame:
    """One profile's unfinished sessions, newest first."""
    return (profile_sessions_of(Tables(spark, base_dir), profile_id)
            .where(~F.col("completed"))
            .orderBy(F.col("updated_at").desc(), F.col("session_id")))


# Reference SQL (DuckDB): accepted progress with the previous row of its key
# from a plain lag window, then sessions and ledger entries from it.
PROGRESS_STEPS_SQL = VALIDATED_ROWS_SQL + """,
pg_acc AS (SELECT * FROM pg_v WHERE len(rules) = 0),
pg_steps AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(position_s) OVER w AS prev_position_s,
         lag(completed) OVER w AS prev_completed
  FROM pg_acc WINDOW w AS (PARTITION BY profile_id, movie_id, episode_id ORDER BY seq)),
sessions AS (
  SELECT min(seq) AS session_id, profile_id, movie_id, episode_id,
         arg_max(position_s, seq) AS position_s, arg_max(completed, seq) AS completed,
         arg_min(event_ts, seq) AS started_at,
         coalesce(arg_max(event_ts, CASE WHEN prev_seq IS NOT NULL AND (position_s <> prev_position_s
                  OR completed <> prev_completed) THEN seq END), arg_min(event_ts, seq)) AS updated_at
  FROM pg_steps GROUP BY profile_id, movie_id, episode_id),
ledger AS (
  SELECT seq AS entry_id, profile_id, movie_id, episode_id,
         position_s - coalesce(prev_position_s, 0) AS watched_s, event_ts AS recorded_at
  FROM pg_steps WHERE position_s - coalesce(prev_position_s, 0) > 0)
"""

SESSION_STATE_SQL = PROGRESS_STEPS_SQL + "SELECT * FROM sessions"
WATCH_LEDGER_ENTRIES_SQL = PROGRESS_STEPS_SQL + "SELECT * FROM ledger"
LEDGER_LISTING_SQL = PROGRESS_STEPS_SQL + "SELECT * FROM ledger ORDER BY entry_id"
PROFILE_SESSIONS_SQL = PROGRESS_STEPS_SQL + "SELECT * FROM sessions WHERE profile_id = 1"
RESUME_LOOKUP_SQL = PROGRESS_STEPS_SQL + (
    "SELECT * FROM sessions WHERE profile_id = 1 AND NOT completed "
    "ORDER BY updated_at DESC, session_id")
