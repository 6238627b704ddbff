"""Validation jobs: one status row per key of each raw table.

Each job returns ``<key>, status, rules``; ``quarantine`` and
``accepted_rows`` give the two halves a batch writer stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.functions.text import canonical_enum
from viewledger.operators.identity import resolve_unique_identities
from viewledger.operators.rules import accepted, given_columns, rejected, table_columns
from viewledger.operators.validation import profile_row_rules, quota_slots, subscriber_row_rules
from viewledger.plans.context import Tables
from viewledger.sources.ledgers import append_new
from viewledger.sources.sinks import write_snapshot
from viewledger.sources.staging import staged

VALIDATED_TABLES = ["subscribers", "profiles", "studios", "titles", "movies", "series",
                    "episodes", "progress", "plays", "payments"]
FEEDS = ["progress", "plays", "payments"]


def validated(t: Tables, name: str) -> DataFrame:
    return getattr(t, f"{name}_v")


def status_rows(t: Tables, name: str) -> DataFrame:
    key = S.PRIMARY_KEYS[name]
    return validated(t, name).select(key, "status", "rules")


def quarantine(t: Tables, name: str) -> DataFrame:
    """Rejected rows with every raw column and the rules they break."""
    raw_cols = [f.name for f in S.RAW_SCHEMAS[name].fields]
    rows = validated(t, name)
    return rejected(rows).select(*given_columns(rows, raw_cols), "rules")


def accepted_rows(t: Tables, name: str) -> DataFrame:
    """Accepted rows with every raw column, enums in canonical form."""
    raw_cols = [f.name for f in S.RAW_SCHEMAS[name].fields]
    rows = validated(t, name)
    return accepted(rows).select(*table_columns(rows, raw_cols))


def store_feed(t: Tables, name: str) -> None:
    """Store a validated feed, which is otherwise worked out by each job that reads it."""
    setattr(t, f"{name}_v", t.staged(name, validated(t, name)))


def append_batch(checked: DataFrame, name: str, folder: str) -> None:
    """Append a checked batch to the table stored in ``folder``, and its rejected rows to the quarantine."""
    columns, key = S.RAW_SCHEMAS[name].fieldNames(), S.PRIMARY_KEYS[name]
    checked = staged(checked.sparkSession, checked, f"checked-{name}")
    append_new(accepted(checked).select(*table_columns(checked, columns)), os.path.join(folder, name), key)
    append_new(rejected(checked).select(*given_columns(checked, columns), "rules"),
               os.path.join(folder, "quarantine", name), key)


def _job(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        t = Tables(spark, base_dir)
        if name in FEEDS:
            store_feed(t, name)
        return status_rows(t, name)
    job.__name__ = f"validate_{name}"
    job.__doc__ = (f"Status and broken rules of every {name} row (one per key); stores the "
                   "accepted rows and, apart from them, the rejected ones.")
    return job


validate_subscribers = _job("subscribers")
validate_profiles = _job("profiles")
validate_studios = _job("studios")
validate_titles = _job("titles")
validate_movies = _job("movies")
validate_series = _job("series")
validate_episodes = _job("episodes")
validate_progress = _job("progress")
validate_plays = _job("plays")
validate_payments = _job("payments")


def violation_counts_of(t: Tables) -> DataFrame:
    parts = None
    for name in VALIDATED_TABLES:
        part = rejected(validated(t, name)).select(
            F.lit(name).alias("table_name"), F.explode("rules").alias("rule"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows_broken"))


def violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows broken per table and rule across all validated tables."""
    return violation_counts_of(Tables(spark, base_dir))


def batch_gate_of(t: Tables) -> DataFrame:
    parts = None
    for name in VALIDATED_TABLES:
        part = validated(t, name).groupBy().agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("status") == "rejected").alias("rejected_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "rejected_rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts.withColumn("accepted", F.col("rejected_rows") == 0)


def strict_batch_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows validated, rows rejected, and whether the batch passes."""
    return batch_gate_of(Tables(spark, base_dir))


def store_strict_batch(t: Tables, folder: str) -> None:
    """Write each table whose rows all pass; raise naming the others, which are not written."""
    refused = []
    for row in batch_gate_of(t).collect():
        if row.accepted:
            write_snapshot(accepted_rows(t, row.table_name), os.path.join(folder, row.table_name))
        else:
            refused.append(f"{row.table_name} ({row.rejected_rows} of {row.rows} rows)")
    if refused:
        raise ValueError("refused tables: " + ", ".join(sorted(refused)))


def unique_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email and tax id clashes resolved in rounds; refused rows reserve nothing."""
    t = Tables(spark, base_dir)
    clean = subscriber_row_rules(t.raw("subscribers")).where(F.size("rules") == 0)
    return resolve_unique_identities(clean.select("subscriber_id", "email", "tax_id")).select(
        "subscriber_id", "accepted", "clash_with")


def profile_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival slot of each profile under its subscriber, and whether it fits in five."""
    t = Tables(spark, base_dir)
    subs = accepted(t.subscribers_v).select("subscriber_id")
    clean = profile_row_rules(t.raw("profiles"), subs).where(F.size("rules") == 0)
    slots = quota_slots(clean.select("profile_id", "subscriber_id", "created_at"))
    return slots.select("profile_id", "subscriber_id", "slot",
                        (F.col("slot") <= S.MAX_PROFILES_PER_SUBSCRIBER).alias("admitted"))


# The twelve foreign keys of the raw tables: (child, column, parent, parent key).
FOREIGN_KEYS = [
    ("profiles", "subscriber_id", "subscribers", "subscriber_id"),
    ("titles", "studio_id", "studios", "studio_id"),
    ("movies", "movie_id", "titles", "title_id"),
    ("series", "series_id", "titles", "title_id"),
    ("episodes", "series_id", "series", "series_id"),
    ("progress", "profile_id", "profiles", "profile_id"),
    ("progress", "movie_id", "movies", "movie_id"),
    ("progress", "episode_id", "episodes", "episode_id"),
    ("plays", "profile_id", "profiles", "profile_id"),
    ("plays", "movie_id", "movies", "movie_id"),
    ("plays", "episode_id", "episodes", "episode_id"),
    ("payments", "subscriber_id", "subscribers", "subscriber_id"),
]


def orphan_references_of(t: Tables) -> DataFrame:
    out = None
    for child, fk, parent, pk in FOREIGN_KEYS:
        rows = t.unique(child) if child in ("progress", "plays", "payments") else t.raw(child)
        # Count child rows per key value first, so a hot key is one row
        # before it meets the parent table.
        per_key = (rows.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k"))
                   .agg(F.count(F.lit(1)).alias("_n")))
        parents = t.raw(parent).select(F.col(pk).alias("_k")).distinct()
        orphans = per_key.join(parents, "_k", "left_anti")
        part = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                           F.count(F.lit(1)).cast("long").alias("orphan_keys")).select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            "orphan_rows", "orphan_keys")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct keys matching no parent row, for each foreign key."""
    return orphan_references_of(Tables(spark, base_dir))


def subtype_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie and series rows whose title is missing or of the other kind."""
    t = Tables(spark, base_dir)
    titles = t.raw("titles").select(
        F.col("title_id").alias("_tid"), F.col("kind").alias("title_kind"),
        canonical_enum("kind", S.TITLE_KINDS).alias("_kind"))
    out = None
    for table, key, kind in (("movies", "movie_id", "FILME"), ("series", "series_id", "SERIE")):
        rows = t.raw(table).select(F.col(key).alias("id"))
        j = rows.join(titles, F.col("id") == F.col("_tid"), "left")
        part = j.where(F.coalesce(F.col("_kind") != F.lit(kind), F.lit(True))).select(
            F.lit(table).alias("table_name"), "id",
            F.when(F.col("_tid").isNotNull(), F.col("title_kind")).alias("title_kind"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB, raw tables registered as views under their names):
# every raw table with its sorted list of broken rules, built the plain way
# (windows over whole groups, and uniqueness of email and tax id walked one
# subscriber at a time in id order).  Tests compare the jobs above with it.
VALIDATED_ROWS_SQL = """
WITH RECURSIVE
st_r AS (
  SELECT *, list_distinct([
    CASE WHEN studio_name IS NULL OR contract_active IS NULL THEN 'required' END,
    CASE WHEN length(studio_name) > 150 OR length(country) > 60 THEN 'too_long' END]) AS r
  FROM studios),
st_v AS (
  SELECT *, list_sort(r || CASE WHEN len(r) = 0 AND studio_id > min(studio_id) FILTER (WHERE len(r) = 0)
      OVER (PARTITION BY strip_accents(lower(rtrim(studio_name)))) THEN ['duplicate_name'] ELSE [] END) AS rules
  FROM st_r),
st_ok AS (SELECT * FROM st_v WHERE len(rules) = 0),
ti_k AS (
  SELECT *, CASE strip_accents(lower(rtrim(kind))) WHEN 'filme' THEN 'FILME' WHEN 'serie' THEN 'SERIE' END AS kind_c
  FROM titles),
ti_v AS (
  SELECT t.*, list_sort(list_distinct([
    CASE WHEN t.studio_id IS NULL OR title_name IS NULL OR kind IS NULL OR rating IS NULL
              OR release_year IS NULL OR active IS NULL THEN 'required' END,
    CASE WHEN length(title_name) > 200 THEN 'too_long' END,
    CASE WHEN kind IS NOT NULL AND kind_c IS NULL THEN 'bad_enum' END,
    CASE WHEN rating < 0 OR rating > 255 OR release_year < 0 OR release_year > 65535 THEN 'out_of_range' END,
    CASE WHEN t.studio_id IS NOT NULL AND s.studio_id IS NULL THEN 'unknown_studio' END])) AS rules
  FROM ti_k t LEFT JOIN (SELECT studio_id FROM st_ok) s ON t.studio_id = s.studio_id),
ti_ok AS (SELECT * FROM ti_v WHERE len(rules) = 0),
mo_v AS (
  SELECT m.*, list_sort(list_distinct([
    CASE WHEN duration_s IS NULL THEN 'required' END,
    CASE WHEN duration_s < 0 OR duration_s > 4294967295 THEN 'out_of_range' END,
    CASE WHEN t.kind_c IS DISTINCT FROM 'FILME' THEN 'wrong_subtype' END])) AS rules
  FROM movies m LEFT JOIN ti_ok t ON m.movie_id = t.title_id),
mo_ok AS (SELECT * FROM mo_v WHERE len(rules) = 0),
se_v AS (
  SELECT s.*, list_sort(list_distinct([
    CASE WHEN season_count IS NULL THEN 'required' END,
    CASE WHEN season_count < 0 OR season_count > 65535 THEN 'out_of_range' END,
    CASE WHEN t.kind_c IS DISTINCT FROM 'SERIE' THEN 'wrong_subtype' END])) AS rules
  FROM series s LEFT JOIN ti_ok t ON s.series_id = t.title_id),
se_ok AS (SELECT * FROM se_v WHERE len(rules) = 0),
ep_r AS (
  SELECT e.*, list_distinct([
    CASE WHEN episode_id IS NULL OR e.series_id IS NULL OR season_no IS NULL OR episode_no IS NULL
              OR episode_name IS NULL OR duration_s IS NULL THEN 'required' END,
    CASE WHEN length(episode_name) > 200 THEN 'too_long' END,
    CASE WHEN season_no < 0 OR season_no > 65535 OR episode_no < 0 OR episode_no > 65535
              OR duration_s < 0 OR duration_s > 4294967295 THEN 'out_of_range' END,
    CASE WHEN e.series_id IS NOT NULL AND s.series_id IS NULL THEN 'unknown_series' END]) AS r
  FROM episodes e LEFT JOIN (SELECT series_id FROM se_ok) s ON e.series_id = s.series_id),
ep_v AS (
  SELECT *, list_sort(r || CASE WHEN len(r) = 0 AND episode_id > min(episode_id) FILTER (WHERE len(r) = 0)
      OVER (PARTITION BY series_id, season_no, episode_no) THEN ['duplicate_number'] ELSE [] END) AS rules
  FROM ep_r),
ep_ok AS (SELECT * FROM ep_v WHERE len(rules) = 0),
su_k AS (
  SELECT *,
    CASE strip_accents(lower(rtrim(payment_method))) WHEN 'cartao_credito' THEN 'CARTAO_CREDITO'
      WHEN 'boleto' THEN 'BOLETO' WHEN 'pix' THEN 'PIX' WHEN 'paypal' THEN 'PAYPAL' END AS payment_method_c,
    CASE strip_accents(lower(rtrim(status))) WHEN 'ativa' THEN 'ATIVA' WHEN 'inadimplente' THEN 'INADIMPLENTE'
      WHEN 'cancelada' THEN 'CANCELADA' END AS status_c,
    strip_accents(lower(rtrim(email))) AS ek, strip_accents(lower(rtrim(tax_id))) AS tk
  FROM subscribers),
su_r AS (
  SELECT *, list_distinct([
    CASE WHEN subscriber_id IS NULL OR full_name IS NULL OR email IS NULL OR tax_id IS NULL OR state IS NULL
              OR payment_method IS NULL OR status IS NULL OR balance IS NULL OR created_at IS NULL THEN 'required' END,
    CASE WHEN length(full_name) > 150 OR length(email) > 150 OR length(tax_id) > 11 THEN 'too_long' END,
    CASE WHEN (payment_method IS NOT NULL AND payment_method_c IS NULL)
              OR (status IS NOT NULL AND status_c IS NULL) THEN 'bad_enum' END,
    CASE WHEN length(rtrim(state)) <> 2 THEN 'bad_state' END,
    CASE WHEN balance < 0 THEN 'negative_balance' END]) AS r
  FROM su_k),
su_clean AS (
  SELECT subscriber_id, ek, tk, row_number() OVER (ORDER BY subscriber_id) AS rn FROM su_r WHERE len(r) = 0),
su_walk(rn, subscriber_id, ok, used_e, used_t) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BOOLEAN, []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT c.rn, c.subscriber_id,
    NOT (list_contains(w.used_e, c.ek) OR list_contains(w.used_t, c.tk)),
    CASE WHEN list_contains(w.used_e, c.ek) OR list_contains(w.used_t, c.tk) THEN w.used_e
         ELSE list_append(w.used_e, c.ek) END,
    CASE WHEN list_contains(w.used_e, c.ek) OR list_contains(w.used_t, c.tk) THEN w.used_t
         ELSE list_append(w.used_t, c.tk) END
  FROM su_walk w JOIN su_clean c ON c.rn = w.rn + 1),
su_acc AS (SELECT c.subscriber_id, c.ek, c.tk FROM su_walk w JOIN su_clean c USING (subscriber_id) WHERE w.ok),
su_v AS (
  SELECT s.*, list_sort(s.r
    || CASE WHEN len(s.r) = 0 AND EXISTS (SELECT 1 FROM su_acc a WHERE a.ek = s.ek AND a.subscriber_id < s.subscriber_id)
            THEN ['duplicate_email'] ELSE [] END
    || CASE WHEN len(s.r) = 0 AND EXISTS (SELECT 1 FROM su_acc a WHERE a.tk = s.tk AND a.subscriber_id < s.subscriber_id)
            THEN ['duplicate_tax_id'] ELSE [] END) AS rules
  FROM su_r s),
su_ok AS (SELECT * FROM su_v WHERE len(rules) = 0),
pf_r AS (
  SELECT p.*, list_distinct([
    CASE WHEN p.subscriber_id IS NULL OR display_name IS NULL OR birth_date IS NULL OR is_kids IS NULL
              OR max_rating IS NULL OR p.created_at IS NULL THEN 'required' END,
    CASE WHEN length(display_name) > 80 THEN 'too_long' END,
    CASE WHEN max_rating < 0 OR max_rating > 255 THEN 'out_of_range' END,
    CASE WHEN p.subscriber_id IS NOT NULL AND s.subscriber_id IS NULL THEN 'unknown_subscriber' END]) AS r
  FROM profiles p LEFT JOIN (SELECT subscriber_id FROM su_ok) s ON p.subscriber_id = s.subscriber_id),
pf_slot AS (
  SELECT profile_id, row_number() OVER (PARTITION BY subscriber_id ORDER BY created_at, profile_id) AS slot
  FROM pf_r WHERE len(r) = 0),
pf_v AS (
  SELECT p.*, q.slot, list_sort(p.r || CASE WHEN q.slot > 5 THEN ['over_quota'] ELSE [] END) AS rules
  FROM pf_r p LEFT JOIN pf_slot q USING (profile_id)),
pf_ok AS (SELECT * FROM pf_v WHERE len(rules) = 0),
pg_v AS (
  SELECT g.*, list_sort(list_distinct([
    CASE WHEN event_ts IS NULL OR g.profile_id IS NULL OR position_s IS NULL OR completed IS NULL THEN 'required' END,
    CASE WHEN (g.movie_id IS NULL) = (g.episode_id IS NULL) THEN 'item_count' END,
    CASE WHEN position_s < 0 OR position_s > 4294967295 THEN 'out_of_range' END,
    CASE WHEN g.profile_id IS NOT NULL AND p.profile_id IS NULL THEN 'unknown_profile' END,
    CASE WHEN (g.movie_id IS NULL) <> (g.episode_id IS NULL)
              AND ((g.movie_id IS NOT NULL AND m.movie_id IS NULL) OR (g.episode_id IS NOT NULL AND e.episode_id IS NULL))
         THEN 'unknown_item' END])) AS rules
  FROM (SELECT DISTINCT * FROM progress) g
  LEFT JOIN (SELECT profile_id FROM pf_ok) p ON g.profile_id = p.profile_id
  LEFT JOIN (SELECT movie_id FROM mo_ok) m ON g.movie_id = m.movie_id
  LEFT JOIN (SELECT episode_id FROM ep_ok) e ON g.episode_id = e.episode_id),
pl_k AS (
  SELECT *, CASE strip_accents(lower(rtrim(device))) WHEN 'smart_tv' THEN 'SMART_TV' WHEN 'smartphone' THEN 'SMARTPHONE'
      WHEN 'tablet' THEN 'TABLET' WHEN 'web' THEN 'WEB' WHEN 'console' THEN 'CONSOLE' WHEN 'outro' THEN 'OUTRO' END AS device_c
  FROM (SELECT DISTINCT * FROM plays)),
pl_v AS (
  SELECT g.*, list_sort(list_distinct([
    CASE WHEN g.profile_id IS NULL OR ip IS NULL OR device IS NULL OR event_at IS NULL THEN 'required' END,
    CASE WHEN (g.movie_id IS NULL) = (g.episode_id IS NULL) THEN 'item_count' END,
    CASE WHEN length(ip) > 45 THEN 'too_long' END,
    CASE WHEN device IS NOT NULL AND device_c IS NULL THEN 'bad_enum' END,
    CASE WHEN g.profile_id IS NOT NULL AND p.profile_id IS NULL THEN 'unknown_profile' END,
    CASE WHEN (g.movie_id IS NULL) <> (g.episode_id IS NULL)
              AND ((g.movie_id IS NOT NULL AND m.movie_id IS NULL) OR (g.episode_id IS NOT NULL AND e.episode_id IS NULL))
         THEN 'unknown_item' END])) AS rules
  FROM pl_k g
  LEFT JOIN (SELECT profile_id FROM pf_ok) p ON g.profile_id = p.profile_id
  LEFT JOIN (SELECT movie_id FROM mo_ok) m ON g.movie_id = m.movie_id
  LEFT JOIN (SELECT episode_id FROM ep_ok) e ON g.episode_id = e.episode_id),
pa_k AS (
  SELECT *, CASE strip_accents(lower(rtrim(kind))) WHEN 'credito' THEN 'CREDITO' WHEN 'debito' THEN 'DEBITO' END AS kind_c
  FROM (SELECT DISTINCT * FROM payments)),
pa_v AS (
  SELECT g.*, list_sort(list_distinct([
    CASE WHEN g.subscriber_id IS NULL OR kind IS NULL OR amount IS NULL OR recorded_at IS NULL THEN 'required' END,
    CASE WHEN kind IS NOT NULL AND kind_c IS NULL THEN 'bad_enum' END,
    CASE WHEN amount <= 0 THEN 'not_positive' END,
    CASE WHEN length(description) > 200 THEN 'too_long' END,
    CASE WHEN g.subscriber_id IS NOT NULL AND s.subscriber_id IS NULL THEN 'unknown_subscriber' END])) AS rules
  FROM pa_k g LEFT JOIN (SELECT subscriber_id FROM su_ok) s ON g.subscriber_id = s.subscriber_id),
all_v AS (
  SELECT 'subscribers' AS table_name, subscriber_id AS id, rules FROM su_v UNION ALL
  SELECT 'profiles', profile_id, rules FROM pf_v UNION ALL
  SELECT 'studios', studio_id, rules FROM st_v UNION ALL
  SELECT 'titles', title_id, rules FROM ti_v UNION ALL
  SELECT 'movies', movie_id, rules FROM mo_v UNION ALL
  SELECT 'series', series_id, rules FROM se_v UNION ALL
  SELECT 'episodes', episode_id, rules FROM ep_v UNION ALL
  SELECT 'progress', seq, rules FROM pg_v UNION ALL
  SELECT 'plays', play_id, rules FROM pl_v UNION ALL
  SELECT 'payments', seq, rules FROM pa_v)
"""


def _status_sql(cte: str, key: str) -> str:
    return (VALIDATED_ROWS_SQL + f"SELECT {key}, CASE WHEN len(rules) = 0 THEN 'accepted' "
            f"ELSE 'rejected' END AS status, rules FROM {cte}")


VALIDATE_SUBSCRIBERS_SQL = _status_sql("su_v", "subscriber_id")
VALIDATE_PROFILES_SQL = _status_sql("pf_v", "profile_id")
VALIDATE_STUDIOS_SQL = _status_sql("st_v", "studio_id")
VALIDATE_TITLES_SQL = _status_sql("ti_v", "title_id")
VALIDATE_MOVIES_SQL = _status_sql("mo_v", "movie_id")
VALIDATE_SERIES_SQL = _status_sql("se_v", "series_id")
VALIDATE_EPISODES_SQL = _status_sql("ep_v", "episode_id")
VALIDATE_PROGRESS_SQL = _status_sql("pg_v", "seq")
VALIDATE_PLAYS_SQL = _status_sql("pl_v", "play_id")
VALIDATE_PAYMENTS_SQL = _status_sql("pa_v", "seq")

VIOLATION_COUNTS_SQL = VALIDATED_ROWS_SQL + """
SELECT table_name, rule, count(*) AS rows_broken
FROM (SELECT table_name, unnest(rules) AS rule FROM all_v)
GROUP BY table_name, rule
"""

STRICT_BATCH_GATE_SQL = VALIDATED_ROWS_SQL + """
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE len(rules) > 0) AS rejected_rows,
       count(*) FILTER (WHERE len(rules) > 0) = 0 AS accepted
FROM all_v GROUP BY table_name
"""

UNIQUE_IDENTITIES_SQL = VALIDATED_ROWS_SQL + """
SELECT c.subscriber_id, coalesce(w.ok, false) AS accepted,
       CASE WHEN w.ok THEN NULL ELSE (SELECT min(a.subscriber_id) FROM su_acc a
                                      WHERE a.ek = c.ek OR a.tk = c.tk) END AS clash_with
FROM su_clean c JOIN su_walk w USING (subscriber_id)
"""

PROFILE_QUOTA_SQL = VALIDATED_ROWS_SQL + """
SELECT p.profile_id, p.subscriber_id, q.slot::INTEGER AS slot, q.slot <= 5 AS admitted
FROM pf_r p JOIN pf_slot q USING (profile_id)
"""

ORPHAN_REFERENCES_SQL = """
WITH
g AS (SELECT DISTINCT * FROM progress), p AS (SELECT DISTINCT * FROM plays),
y AS (SELECT DISTINCT * FROM payments),
o AS (
  SELECT 'profiles' AS child_table, 'subscriber_id' AS fk_column, subscriber_id AS k FROM profiles
    WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM subscribers)
  UNION ALL SELECT 'titles', 'studio_id', studio_id FROM titles
    WHERE studio_id IS NOT NULL AND studio_id NOT IN (SELECT studio_id FROM studios)
  UNION ALL SELECT 'movies', 'movie_id', movie_id FROM movies
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT title_id FROM titles)
  UNION ALL SELECT 'series', 'series_id', series_id FROM series
    WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT title_id FROM titles)
  UNION ALL SELECT 'episodes', 'series_id', series_id FROM episodes
    WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series)
  UNION ALL SELECT 'progress', 'profile_id', profile_id FROM g
    WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles)
  UNION ALL SELECT 'progress', 'movie_id', movie_id FROM g
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT 'progress', 'episode_id', episode_id FROM g
    WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM episodes)
  UNION ALL SELECT 'plays', 'profile_id', profile_id FROM p
    WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles)
  UNION ALL SELECT 'plays', 'movie_id', movie_id FROM p
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT 'plays', 'episode_id', episode_id FROM p
    WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM episodes)
  UNION ALL SELECT 'payments', 'subscriber_id', subscriber_id FROM y
    WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM subscribers)),
keys(child_table, fk_column) AS (VALUES
  ('profiles', 'subscriber_id'), ('titles', 'studio_id'), ('movies', 'movie_id'), ('series', 'series_id'),
  ('episodes', 'series_id'), ('progress', 'profile_id'), ('progress', 'movie_id'), ('progress', 'episode_id'),
  ('plays', 'profile_id'), ('plays', 'movie_id'), ('plays', 'episode_id'), ('payments', 'subscriber_id'))
SELECT k.child_table, k.fk_column, count(o.k)::BIGINT AS orphan_rows, count(DISTINCT o.k)::BIGINT AS orphan_keys
FROM keys k LEFT JOIN o USING (child_table, fk_column)
GROUP BY k.child_table, k.fk_column
"""

SUBTYPE_MISMATCHES_SQL = """
SELECT 'movies' AS table_name, m.movie_id AS id, t.kind AS title_kind
FROM movies m LEFT JOIN titles t ON t.title_id = m.movie_id
WHERE t.title_id IS NULL OR strip_accents(lower(rtrim(t.kind))) IS DISTINCT FROM 'filme'
UNION ALL
SELECT 'series', s.series_id, t.kind
FROM series s LEFT JOIN titles t ON t.title_id = s.series_id
WHERE t.title_id IS NULL OR strip_accents(lower(rtrim(t.kind))) IS DISTINCT FROM 'serie'
"""
