"""Per-job view of the raw tables and the validated datasets derived from them.

A ``Tables`` instance reads each raw table once under its schema and builds
each validated dataset once, so a job that needs, say, accepted profiles in
three places plans them a single time.

The validated catalog and account tables are written once per job to the
job's folder under the shared checkpoint root and read back: that is where
a validation job stores its accepted rows, and it keeps the plans of the
jobs built on them short.  The feeds (progress, plays, payments) stay lazy
and are scanned by the job that needs them.  Nothing is collected.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.operators import accounts, catalog, playback, validation
from viewledger.operators.keys import bounded_broadcast, drop_copies
from viewledger.operators.rules import accepted
from viewledger.session import checkpoint_root, configure, new_run_dir
from viewledger.sources.tables import table_path, typed_scan

# Tables promised to be fixed in size (the catalog).  Their raw row counts
# are upper bounds for anything filtered from them, which is what allows a
# broadcast.
CATALOG_TABLES = ("studios", "titles", "movies", "series", "episodes")


class Tables:
    # Raw row counts of catalog tables, by table path, shared by the jobs of
    # one process (inputs are immutable files).
    _row_counts: dict[str, int] = {}

    def __init__(self, spark: SparkSession, base_dir: str, stage: bool = True):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.stage = stage
        self._raw: dict[str, DataFrame] = {}
        self._stage_dir: str | None = None

    # ---- raw inputs -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = typed_scan(self.spark, self.base_dir, name)
        return self._raw[name]

    def row_bound(self, *names: str) -> int:
        """Sum of raw row counts: an upper bound for rows derived from them."""
        total = 0
        for n in names:
            path = table_path(self.base_dir, n)
            if path not in Tables._row_counts:
                Tables._row_counts[path] = self.raw(n).count()
            total += Tables._row_counts[path]
        return total

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written under this job's folder and read back (lineage cut).

        A validated table goes by the name of its raw table and is divided by
        ``status``: the accepted rows, and the rejected ones with their rules.
        """
        if not self.stage:
            return df
        if self._stage_dir is None:
            self._stage_dir = new_run_dir(self.spark, "tables")
        path = os.path.join(self._stage_dir, name)
        writer = df.write.mode("errorifexists")
        if name in S.PRIMARY_KEYS:
            writer = writer.partitionBy("status")
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def small(self, df: DataFrame, *names: str) -> DataFrame:
        """``df`` broadcast if the tables it comes from are small enough."""
        return bounded_broadcast(df, self.row_bound(*names))

    # ---- validated catalog ----------------------------------------------
    @cached_property
    def studios_v(self) -> DataFrame:
        return self.staged("studios", validation.validate_studios(self.raw("studios")))

    @cached_property
    def titles_v(self) -> DataFrame:
        ids = self.small(accepted(self.studios_v).select("studio_id"), "studios")
        return self.staged("titles", validation.validate_titles(self.raw("titles"), ids))

    @cached_property
    def movies_v(self) -> DataFrame:
        t = self.small(accepted(self.titles_v).select("title_id", "kind_canonical"), "titles")
        return self.staged("movies", validation.validate_movies(self.raw("movies"), t))

    @cached_property
    def series_v(self) -> DataFrame:
        t = self.small(accepted(self.titles_v).select("title_id", "kind_canonical"), "titles")
        return self.staged("series", validation.validate_series(self.raw("series"), t))

    @cached_property
    def episodes_v(self) -> DataFrame:
        s = self.small(accepted(self.series_v).select("series_id"), "series")
        return self.staged("episodes", validation.validate_episodes(self.raw("episodes"), s))

    # ---- validated accounts ---------------------------------------------
    @cached_property
    def subscribers_v(self) -> DataFrame:
        checkpoint_root(self.spark)
        return self.staged("subscribers", validation.validate_subscribers(self.raw("subscribers")))

    @cached_property
    def profiles_v(self) -> DataFrame:
        subs = accepted(self.subscribers_v).select("subscriber_id")
        return self.staged("profiles", validation.validate_profiles(self.raw("profiles"), subs))

    # ---- accepted-key sets ----------------------------------------------
    @cached_property
    def accepted_profile_ids(self) -> DataFrame:
        return accepted(self.profiles_v).select("profile_id")

    @cached_property
    def accepted_movie_ids(self) -> DataFrame:
        return self.small(accepted(self.movies_v).select("movie_id"), "movies")

    @cached_property
    def accepted_episode_ids(self) -> DataFrame:
        return self.small(accepted(self.episodes_v).select("episode_id"), "episodes")

    @cached_property
    def accepted_items(self) -> DataFrame:
        items = playback.keyed_items(accepted(self.movies_v).select("movie_id"),
                                     accepted(self.episodes_v).select("episode_id"))
        return self.small(items, "movies", "episodes")

    @cached_property
    def playable(self) -> DataFrame:
        items = catalog.playable_items(
            accepted(self.titles_v), accepted(self.studios_v),
            accepted(self.movies_v), accepted(self.episodes_v))
        return self.small(items, "movies", "episodes")

    # ---- validated feeds --------------------------------------------------
    @cached_property
    def progress_v(self) -> DataFrame:
        return validation.validate_progress(
            self.raw("progress"), self.accepted_profile_ids, self.accepted_movie_ids,
            self.accepted_episode_ids)

    @cached_property
    def plays_v(self) -> DataFrame:
        return validation.validate_plays(
            self.raw("plays"), self.accepted_profile_ids, self.accepted_movie_ids,
            self.accepted_episode_ids)

    @cached_property
    def payments_v(self) -> DataFrame:
        subs = accepted(self.subscribers_v).select("subscriber_id")
        return validation.validate_payments(self.raw("payments"), subs)

    # ---- playback ----------------------------------------------------------
    @cached_property
    def progress_steps(self) -> DataFrame:
        return playback.progress_steps(playback.row_valid_progress(self.raw("progress")))

    @cached_property
    def sessions_internal(self) -> DataFrame:
        rolled = playback.sessions_from_rollup(playback.session_rollup(self.progress_steps))
        return playback.keep_known_keys(rolled, self.accepted_profile_ids, self.accepted_items)

    @cached_property
    def sessions(self) -> DataFrame:
        return playback.public_sessions(self.sessions_internal)

    @cached_property
    def ledger_internal(self) -> DataFrame:
        entries = playback.ledger_entries(self.progress_steps)
        return playback.keep_known_keys(entries, self.accepted_profile_ids, self.accepted_items)

    @cached_property
    def ledger(self) -> DataFrame:
        return playback.public_ledger(self.ledger_internal)

    # ---- access log ---------------------------------------------------------
    @cached_property
    def access_log_rows(self) -> DataFrame:
        """Accepted plays with the canonical device (no id or stamp yet)."""
        return accepted(self.plays_v).select(
            "play_id", "profile_id", "movie_id", "episode_id", "ip",
            F.col("device_canonical").alias("device"))

    # ---- payments -------------------------------------------------------------
    @cached_property
    def opening_balances(self) -> DataFrame:
        return accepted(self.subscribers_v).select("subscriber_id", "balance")

    @cached_property
    def payment_results(self) -> DataFrame:
        return accounts.apply_payments(accepted(self.payments_v), self.opening_balances)

    @cached_property
    def closing_balances(self) -> DataFrame:
        return accounts.closing_balances(self.payment_results, self.opening_balances)

    def unique(self, name: str) -> DataFrame:
        """Raw feed with delivered copies collapsed."""
        return drop_copies(self.raw(name), S.PRIMARY_KEYS[name])
