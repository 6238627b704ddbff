"""Reports: continue watching, studio and title consumption, regional traffic,
pseudonymous engagement and regional demographics.

Shapes chosen for scale: facts are aggregated before they meet a dimension
(so a hot item or profile is combined map-side), the catalog side is
broadcast behind its size check, and month filters are half-open ranges.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.numeric import exact_mean, percent_watched, seconds_to_units
from viewledger.functions.text import collated, plain
from viewledger.functions.time import month_range
from viewledger.operators.governance import deidentified_profiles, publish_to
from viewledger.operators.rules import accepted
from viewledger.plans.context import Tables
from viewledger.plans.playback import PROGRESS_STEPS_SQL
from viewledger.session import new_run_dir

AS_OF = dt.date(2026, 6, 30)


def playable_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted movie and episode with title, studio and duration."""
    return Tables(spark, base_dir).playable


def continue_watching_of(t: Tables, profile_id: int | None = None,
                         active_only: bool = False) -> DataFrame:
    sessions = t.sessions_internal.where(~F.col("completed"))
    if profile_id is not None:
        sessions = sessions.where(F.col("profile_id") == F.lit(profile_id))
    items = t.playable
    if active_only:
        items = items.where("active")
    rows = sessions.join(items, ["item_kind", "item_id"], "inner" if active_only else "left")
    return rows.select(
        "session_id", "profile_id", "title_name", "item_kind", "season_no", "episode_no",
        "episode_name", "position_s", "duration_s",
        percent_watched("position_s", "duration_s").alias("percent_watched"),
        "updated_at",
    ).orderBy("profile_id", F.col("updated_at").desc(), "session_id")


def continue_watching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unfinished sessions of every profile with title details, newest first."""
    return continue_watching_of(Tables(spark, base_dir))


def _ledger_by_title(t: Tables, entries: DataFrame, with_month: bool) -> DataFrame:
    keys = ["item_kind", "item_id"] + (["year", "month"] if with_month else [])
    e = entries
    if with_month:
        e = e.withColumns({"year": F.year("recorded_at").cast("int"),
                           "month": F.month("recorded_at").cast("int")})
    per_item = e.groupBy(*keys).agg(F.sum("watched_s").alias("watched_s"),
                                    F.count(F.lit(1)).alias("entries"))
    return per_item.join(t.playable.select("item_kind", "item_id", "title_id", "title_name",
                                           "studio_id", "studio_name"),
                         ["item_kind", "item_id"])


def studio_consumption_of(t: Tables, year: int, month: int, min_hours: int) -> DataFrame:
    entries = t.ledger_internal.where(month_range("recorded_at", year, month))
    per_studio = (_ledger_by_title(t, entries, False)
                  .groupBy("studio_id", "studio_name")
                  .agg(F.sum("watched_s").alias("total_s")))
    return (per_studio.where(F.col("total_s") > F.lit(min_hours * 3600))
            .select("studio_id", "studio_name",
                    seconds_to_units("total_s", 60).alias("minutes"),
                    seconds_to_units("total_s", 3600).alias("hours"))
            .orderBy(F.col("hours").desc(), "studio_id"))


def studio_consumption(spark: SparkSession, base_dir: str, year: int = 2026, month: int = 6,
                       min_hours: int = 5000) -> DataFrame:
    """Minutes and hours per studio in one month, above a threshold of hours."""
    return studio_consumption_of(Tables(spark, base_dir), year, month, min_hours)


def studio_consumption_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds, minutes and hours per studio and calendar month."""
    t = Tables(spark, base_dir)
    per = (_ledger_by_title(t, t.ledger_internal, True)
           .groupBy("studio_id", "studio_name", "year", "month")
           .agg(F.sum("watched_s").cast("long").alias("watched_s")))
    return per.select("studio_id", "studio_name", "year", "month", "watched_s",
                      seconds_to_units("watched_s", 60).alias("minutes"),
                      seconds_to_units("watched_s", 3600).alias("hours"))


def title_consumption_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds and entries per title and calendar month, episodes under their series."""
    t = Tables(spark, base_dir)
    per = (_ledger_by_title(t, t.ledger_internal, True)
           .groupBy("title_id", "title_name", "year", "month")
           .agg(F.sum("watched_s").cast("long").alias("watched_s"),
                F.sum("entries").cast("long").alias("entries")))
    kinds = t.small(accepted(t.titles_v).select("title_id", F.col("kind_canonical").alias("kind")),
                    "titles")
    return per.join(kinds, "title_id").select(
        "title_id", "title_name", "kind", "year", "month", "watched_s", "entries")


def traffic_audit_of(t: Tables) -> DataFrame:
    # Plays are counted per (profile, device) before meeting the profile and
    # subscriber tables, so the joins see one row per pair, not per play.
    per_profile = t.access_log_rows.groupBy("profile_id", "device").agg(
        F.count(F.lit(1)).alias("plays"))
    owners = accepted(t.profiles_v).select("profile_id", "subscriber_id")
    states = accepted(t.subscribers_v).select("subscriber_id", "state")
    joined = per_profile.join(owners, "profile_id").join(states, "subscriber_id")
    # States that differ only in case, accents or trailing blanks form one
    # group, shown with the group's lowest stored spelling.
    counts = joined.groupBy(collated("state").alias("_state"), "device").agg(
        F.min(plain("state")).alias("state"), F.sum("plays").cast("long").alias("access_count"))
    return (counts.select("state", "device", "access_count")
            .orderBy("state", F.col("access_count").desc(), "device"))


def traffic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per subscriber state and device over all time."""
    return traffic_audit_of(Tables(spark, base_dir))


def engagement_metrics(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per profile: distinct items and seconds in the ledger, completed sessions.

    Two-level aggregation (item, then profile) keeps the distinct count exact
    and combinable map-side.
    """
    per_item = entries.groupBy("profile_id", "item_kind", "item_id").agg(
        F.sum("watched_s").alias("_s"))
    watched = per_item.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("distinct_items"), F.sum("_s").cast("long")
        .alias("total_watched_s"))
    done = sessions.where("completed").groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("completed_items"))
    return watched.join(done, "profile_id", "full_outer")


def engagement_from(base: DataFrame, metrics: DataFrame) -> DataFrame:
    return base.join(metrics, "profile_id", "left").select(
        "profile_id", "age", F.col("state").alias("region"), "is_kids",
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
        F.coalesce("total_watched_s", F.lit(0)).cast("long").alias("total_watched_s"),
        F.coalesce("completed_items", F.lit(0)).cast("long").alias("completed_items"),
    )


def profile_engagement_of(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    base = deidentified_profiles(accepted(t.profiles_v), accepted(t.subscribers_v), as_of)
    return engagement_from(base, engagement_metrics(t.ledger_internal, t.sessions_internal))


def profile_engagement(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Pseudonymous per-profile age, region and viewing totals, published to analysts only."""
    return publish_to("ANALYST", "profile_engagement", profile_engagement_of(Tables(spark, base_dir)),
                      folder or new_run_dir(spark, "published"))


def region_sums(rows: DataFrame) -> DataFrame:
    """``ages``, ``profiles`` and ``watched_s`` added up by ``region``, whatever its spelling."""
    return rows.groupBy(collated("region").alias("_region")).agg(
        F.min(plain("region")).alias("region"),
        *[F.sum(c).cast("long").alias(c) for c in ("ages", "profiles", "watched_s")]).drop("_region")


def region_means(sums: DataFrame) -> DataFrame:
    return sums.select(
        "region",
        exact_mean("ages", "profiles", 4, 10).alias("avg_age"),
        exact_mean("watched_s", F.col("profiles") * F.lit(3600), 4, 14).alias("avg_hours"),
    )


def region_demographics_of(engagement: DataFrame) -> DataFrame:
    return region_means(region_sums(engagement.select(
        "region", F.col("age").alias("ages"), F.lit(1).alias("profiles"),
        F.col("total_watched_s").alias("watched_s"))))


def region_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age and mean viewing hours per region over the engagement data."""
    return region_demographics_of(profile_engagement_of(Tables(spark, base_dir)))


def estimated_items(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct items of each profile.

    A sketch lists the items themselves while they are few, so most profiles take
    little memory; ``rsd`` is the relative standard deviation of the larger ones.
    """
    log_registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg(F.xxhash64("item_kind", "item_id"), log_registers)
    return ledger.groupBy("profile_id").agg(
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("long").alias("approx_items"))


def approx_distinct_items(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimate of distinct items per profile, for very large ledgers."""
    return estimated_items(Tables(spark, base_dir).ledger_internal, rsd)


def deidentify_profiles(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted profiles with age, state and kids flag only, published to analysts only."""
    t = Tables(spark, base_dir)
    rows = deidentified_profiles(accepted(t.profiles_v), accepted(t.subscribers_v), AS_OF)
    return publish_to("ANALYST", "deidentified_profiles", rows, folder or new_run_dir(spark, "published"))


# Reference SQL (DuckDB) for the reports, over the same accepted rows.
# Ratios are rounded half up in integers: hundredths of n / d are
# (200 * n + d) // (2 * d).
CATALOG_SQL = PROGRESS_STEPS_SQL + """,
titled AS (
  SELECT t.title_id, t.title_name, t.active, t.studio_id, s.studio_name, t.kind_c
  FROM ti_ok t JOIN st_ok s ON t.studio_id = s.studio_id),
playable AS (
  SELECT 'FILME' AS item_kind, m.movie_id AS item_id, t.title_id, t.title_name, t.active, t.studio_id,
         t.studio_name, NULL::INTEGER AS season_no, NULL::INTEGER AS episode_no,
         NULL::VARCHAR AS episode_name, m.duration_s
  FROM mo_ok m JOIN titled t ON m.movie_id = t.title_id
  UNION ALL
  SELECT 'EPISODIO', e.episode_id, t.title_id, t.title_name, t.active, t.studio_id, t.studio_name,
         e.season_no, e.episode_no, e.episode_name, e.duration_s
  FROM ep_ok e JOIN titled t ON e.series_id = t.title_id),
keyed_ledger AS (
  SELECT *, CASE WHEN movie_id IS NOT NULL THEN 'FILME' ELSE 'EPISODIO' END AS item_kind,
         coalesce(movie_id, episode_id) AS item_id
  FROM ledger),
activity AS (
  SELECT profile_id, count(DISTINCT item) AS items, sum(watched_s) AS watched_s, sum(done) AS completed
  FROM (SELECT profile_id, (item_kind, item_id) AS item, watched_s, 0 AS done FROM keyed_ledger
        UNION ALL SELECT profile_id, NULL, 0, 1 FROM sessions WHERE completed)
  GROUP BY profile_id),
engagement AS (
  SELECT p.profile_id,
         (year(DATE '2026-06-30') - year(p.birth_date)
           - CASE WHEN month(DATE '2026-06-30') < month(p.birth_date)
                    OR (month(DATE '2026-06-30') = month(p.birth_date)
                        AND day(DATE '2026-06-30') < day(p.birth_date)) THEN 1 ELSE 0 END)::INTEGER AS age,
         s.state AS region, p.is_kids,
         coalesce(a.items, 0)::BIGINT AS distinct_items,
         coalesce(a.watched_s, 0)::BIGINT AS total_watched_s,
         coalesce(a.completed, 0)::BIGINT AS completed_items
  FROM pf_ok p JOIN su_ok s USING (subscriber_id)
  LEFT JOIN activity a USING (profile_id))
"""

PLAYABLE_ITEMS_SQL = CATALOG_SQL + "SELECT * FROM playable"

CONTINUE_WATCHING_SQL = CATALOG_SQL + """
SELECT s.session_id, s.profile_id, p.title_name, p.item_kind, p.season_no, p.episode_no, p.episode_name,
       s.position_s, p.duration_s,
       CASE WHEN p.duration_s = 0 THEN NULL
            ELSE ((2000 * s.position_s + p.duration_s) // (2 * p.duration_s) * 0.1)::DECIMAL(14, 1) END
         AS percent_watched,
       s.updated_at
FROM sessions s JOIN playable p
  ON p.item_kind = CASE WHEN s.movie_id IS NOT NULL THEN 'FILME' ELSE 'EPISODIO' END
 AND p.item_id = coalesce(s.movie_id, s.episode_id)
WHERE NOT s.completed
ORDER BY s.profile_id, s.updated_at DESC, s.session_id
"""

STUDIO_CONSUMPTION_SQL = CATALOG_SQL + """
SELECT studio_id, studio_name,
       ((200 * total + 60) // 120 * 0.01)::DECIMAL(14, 2) AS minutes,
       ((200 * total + 3600) // 7200 * 0.01)::DECIMAL(14, 2) AS hours
FROM (SELECT p.studio_id, p.studio_name, sum(l.watched_s)::BIGINT AS total
      FROM keyed_ledger l JOIN playable p USING (item_kind, item_id)
      WHERE l.recorded_at >= TIMESTAMP '2026-06-01 00:00:00' AND l.recorded_at < TIMESTAMP '2026-07-01 00:00:00'
      GROUP BY p.studio_id, p.studio_name)
WHERE total > 5000 * 3600
ORDER BY hours DESC, studio_id
"""

STUDIO_CONSUMPTION_MONTHLY_SQL = CATALOG_SQL + """
SELECT studio_id, studio_name, year, month, total AS watched_s,
       ((200 * total + 60) // 120 * 0.01)::DECIMAL(14, 2) AS minutes,
       ((200 * total + 3600) // 7200 * 0.01)::DECIMAL(14, 2) AS hours
FROM (SELECT p.studio_id, p.studio_name, year(l.recorded_at)::INTEGER AS year,
             month(l.recorded_at)::INTEGER AS month, sum(l.watched_s)::BIGINT AS total
      FROM keyed_ledger l JOIN playable p USING (item_kind, item_id)
      GROUP BY p.studio_id, p.studio_name, year(l.recorded_at), month(l.recorded_at))
"""

TITLE_CONSUMPTION_MONTHLY_SQL = CATALOG_SQL + """
SELECT t.title_id, t.title_name, t.kind_c AS kind, year(l.recorded_at)::INTEGER AS year,
       month(l.recorded_at)::INTEGER AS month, sum(l.watched_s)::BIGINT AS watched_s,
       count(*)::BIGINT AS entries
FROM keyed_ledger l JOIN playable p USING (item_kind, item_id) JOIN titled t ON t.title_id = p.title_id
GROUP BY t.title_id, t.title_name, t.kind_c, year(l.recorded_at), month(l.recorded_at)
"""

TRAFFIC_AUDIT_SQL = CATALOG_SQL + """
SELECT min(s.state) AS state, g.device_c AS device, count(*)::BIGINT AS access_count
FROM pl_v g JOIN pf_ok p ON g.profile_id = p.profile_id JOIN su_ok s ON p.subscriber_id = s.subscriber_id
WHERE len(g.rules) = 0
GROUP BY strip_accents(lower(rtrim(s.state))), g.device_c
ORDER BY state, access_count DESC, device
"""

PROFILE_ENGAGEMENT_SQL = CATALOG_SQL + "SELECT * FROM engagement"

DEIDENTIFY_PROFILES_SQL = CATALOG_SQL + (
    "SELECT profile_id, age, region AS state, is_kids FROM engagement")

REGION_DEMOGRAPHICS_SQL = CATALOG_SQL + """
SELECT min(region) AS region,
       ((20000 * sum(age) + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(10, 4) AS avg_age,
       ((20000 * sum(total_watched_s)::HUGEINT + 3600 * count(*)) // (7200 * count(*)) * 0.0001)::DECIMAL(14, 4)
         AS avg_hours
FROM engagement GROUP BY strip_accents(lower(rtrim(region)))
"""
