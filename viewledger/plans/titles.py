"""Reports on titles: how sessions end, viewing outside the rights, related titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.functions.numeric import exact_mean
from viewledger.operators import playback
from viewledger.operators.rules import accepted
from viewledger.plans.changes import retired_titles_of
from viewledger.plans.context import Tables
from viewledger.plans.reports import CATALOG_SQL

RELATED = 10


def session_retention_of(t: Tables) -> DataFrame:
    # Copies of a delivered row change neither the first row nor the earliest
    # completion, so the feed goes straight into one map-side aggregation.
    sessions = playback.row_valid_progress(t.raw("progress")).groupBy(*playback.KEY).agg(
        F.min_by("event_ts", "seq").alias("started_at"),
        F.min(F.when(F.col("completed"), F.col("event_ts"))).alias("completed_at"))
    month_end = F.add_months(F.trunc("started_at", "month"), 1).cast("timestamp_ntz")
    known = playback.keep_known_keys(sessions, t.accepted_profile_ids, t.accepted_items)
    per_item = known.groupBy("item_kind", "item_id").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("completed_at") < month_end).alias("completed"))
    return per_item.join(t.playable, ["item_kind", "item_id"]).groupBy(
        "title_id", "title_name", "studio_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("completed").alias("completed_sessions")).withColumn(
        "completed_share", exact_mean("completed_sessions", "sessions", 4, 5))


def session_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each title's sessions completed within the calendar month they start in."""
    return session_retention_of(Tables(spark, base_dir))


def rights_audit_of(t: Tables) -> DataFrame:
    removed = retired_titles_of(t).where(~F.col("active")).select("title_id", "removed_at")
    contracts = accepted(t.studios_v).select("studio_id", "contract_start", "contract_end")
    items = t.small(t.playable.select("item_kind", "item_id", "title_id", "title_name", "studio_id")
                    .join(contracts, "studio_id").join(removed, "title_id", "left"), "movies", "episodes")
    day = F.to_date("recorded_at")
    outside = F.coalesce(day < F.col("contract_start"), F.lit(False)) | F.coalesce(
        day > F.col("contract_end"), F.lit(False))
    late = F.col("removed_at") <= F.col("recorded_at")
    return t.ledger_internal.join(items, ["item_kind", "item_id"]).where(
        outside | F.coalesce(late, F.lit(False))).groupBy("title_id", "title_name", "studio_id").agg(
        F.sum(F.when(outside, F.col("watched_s")).otherwise(0)).alias("outside_contract_s"),
        F.sum(F.when(late, F.col("watched_s")).otherwise(0)).alias("after_removal_s"))


def rights_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds watched outside the studio's contract dates or after the title's removal."""
    return rights_audit_of(Tables(spark, base_dir))


def related_titles_of(t: Tables, related: int = RELATED) -> DataFrame:
    live = retired_titles_of(t).where("active").select("title_id")
    items = t.small(t.playable.select("item_kind", "item_id", "title_id")
                    .join(live, "title_id", "left_semi"), "movies", "episodes")
    # A profile's titles are no more than the catalog, which is fixed in size; its
    # pairs are counted where they arise, and only a count per pair is shuffled.
    watched = t.ledger_internal.join(items, ["item_kind", "item_id"]).groupBy("profile_id").agg(
        F.sort_array(F.collect_set("title_id")).alias("titles"))
    pairs = watched.select("titles", F.posexplode("titles").alias("at", "low")).select(
        "low", F.explode(F.slice("titles", F.col("at") + 2, F.size("titles"))).alias("high")).groupBy(
        "low", "high").agg(F.count("*").alias("shared_profiles"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("low").alias("title_id"), F.col("high").alias("related_title_id")),
        F.struct(F.col("high").alias("title_id"), F.col("low").alias("related_title_id")))).alias("pair"),
        "shared_profiles").select("pair.*", "shared_profiles")
    place = F.row_number().over(Window.partitionBy("title_id").orderBy(
        F.desc("shared_profiles"), "related_title_id"))
    return both.withColumn("rank", place).where(F.col("rank") <= related).select(
        "title_id", "related_title_id", "rank", "shared_profiles")


def related_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each title on offer, the ten others that most of its viewers watched too."""
    return related_titles_of(Tables(spark, base_dir))


# Reference SQL (DuckDB), over the accepted rows and the catalog of the reports.
SESSION_RETENTION_SQL = CATALOG_SQL + """,
finished AS (
  SELECT s.session_id, s.movie_id, s.episode_id,
         EXISTS (SELECT 1 FROM pg_steps g
                 WHERE g.profile_id = s.profile_id AND g.movie_id IS NOT DISTINCT FROM s.movie_id
                   AND g.episode_id IS NOT DISTINCT FROM s.episode_id AND g.completed
                   AND g.event_ts < date_trunc('month', s.started_at) + INTERVAL 1 MONTH) AS in_time
  FROM sessions s)
SELECT p.title_id, p.title_name, p.studio_id, count(*) AS sessions, count(*) FILTER (in_time) AS done,
       ((20000 * count(*) FILTER (in_time) + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(5, 4)
FROM finished f JOIN playable p
  ON p.item_id = coalesce(f.movie_id, f.episode_id) AND (p.item_kind = 'FILME') = (f.movie_id IS NOT NULL)
GROUP BY ALL
"""

RETIREMENTS_SQL = CATALOG_SQL + """,
retired AS (
  SELECT target_id AS title_id, arg_min(requested_at, request_id) AS at FROM change_requests
  WHERE target_table = 'titles' AND op = 'UPDATE' AND "columns" = ['active'] AND len(new_values) = 1
    AND lower(new_values[1]) = 'false'
  GROUP BY target_id),
offer AS (
  SELECT t.title_id, t.active AND r.at IS NULL AS active,
         CASE WHEN t.active THEN r.at ELSE t.removed_at END AS removed_at
  FROM ti_ok t LEFT JOIN retired r USING (title_id))
"""

RIGHTS_AUDIT_SQL = RETIREMENTS_SQL + """
SELECT * FROM (
  SELECT p.title_id, p.title_name, p.studio_id,
         coalesce(sum(l.watched_s) FILTER (l.recorded_at::DATE < s.contract_start
                                           OR l.recorded_at::DATE > s.contract_end), 0)::BIGINT AS outside_s,
         coalesce(sum(l.watched_s) FILTER (NOT o.active AND l.recorded_at >= o.removed_at), 0)::BIGINT AS late_s
  FROM keyed_ledger l JOIN playable p USING (item_kind, item_id)
  JOIN st_ok s ON s.studio_id = p.studio_id JOIN offer o ON o.title_id = p.title_id
  GROUP BY ALL)
WHERE outside_s + late_s > 0
"""

RELATED_TITLES_SQL = RETIREMENTS_SQL + """,
viewers AS (
  SELECT DISTINCT l.profile_id, p.title_id
  FROM keyed_ledger l JOIN playable p USING (item_kind, item_id) JOIN offer o ON o.title_id = p.title_id
  WHERE o.active)
SELECT a.title_id, b.title_id AS related,
       row_number() OVER (PARTITION BY a.title_id ORDER BY count(*) DESC, b.title_id)::INTEGER AS place,
       count(*) AS shared
FROM viewers a JOIN viewers b ON a.profile_id = b.profile_id AND a.title_id != b.title_id
GROUP BY a.title_id, b.title_id
QUALIFY place <= 10
"""
