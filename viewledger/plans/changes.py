"""Change-request jobs: guards, soft deletes, restricted deletes, id changes
and permitted updates, each producing new snapshots rather than edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, TimestampNTZType

from viewledger import schema as S
from viewledger.operators import changes as C
from viewledger.operators import governance
from viewledger.operators.access_log import RECORD_NOW, number_access_log
from viewledger.operators.accounts import transactions_ledger
from viewledger.operators.rules import accepted, table_columns
from viewledger.operators.validation import subscriber_row_rules
from viewledger.functions.text import collated
from viewledger.plans.context import Tables
from viewledger.plans.playback import stored_playback
from viewledger.plans.quality import VALIDATED_ROWS_SQL, accepted_rows, store_feed


def changes(t: Tables) -> DataFrame:
    return t.raw("change_requests")


# ---- access log ----------------------------------------------------------------
def access_log_of(t: Tables, now: dt.datetime = RECORD_NOW) -> DataFrame:
    return number_access_log(t.access_log_rows, now)


def record_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """The immutable access log: accepted plays, stamped with the ingest time."""
    t = Tables(spark, base_dir)
    store_feed(t, "plays")
    return t.staged("access_logs", access_log_of(t))


# ---- governance ------------------------------------------------------------------
def authorize_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change request with its decision under the role policy."""
    t = Tables(spark, base_dir)
    return governance.authorize(changes(t), governance.policy_table(spark)).select(
        "request_id", "decision")


def guard_append_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates and deletes aimed at the append-only ledgers, all refused."""
    return C.refuse_ledger_edits(changes(Tables(spark, base_dir)))


# ---- soft deletes ----------------------------------------------------------------
def retired_titles_of(t: Tables) -> DataFrame:
    return C.retire(accepted(t.titles_v), changes(t))


def retire_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The titles snapshot after requested retirements."""
    t = Tables(spark, base_dir)
    return t.staged("titles_after_retirements", retired_titles_of(t)).select(
        "title_id", "title_name", "active", "removed_at")


def live_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles still on offer after the requested retirements."""
    return retired_titles_of(Tables(spark, base_dir)).where("active").select(
        "title_id", "title_name", F.col("kind_canonical").alias("kind"), "studio_id")


def cancel_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subscribers snapshot after requested cancellations (rows kept)."""
    t = Tables(spark, base_dir)
    after = C.cancel(accepted(t.subscribers_v), changes(t))
    columns = [f.name for f in S.RAW_SCHEMAS["subscribers"].fields]
    return t.staged("subscribers_after_cancellations", after.select(
        *table_columns(after, columns))).select("subscriber_id", "status")


# ---- restricted deletes ---------------------------------------------------------
def _accepted_ids(t: Tables) -> dict[str, DataFrame]:
    return {
        "studios": accepted(t.studios_v).select(F.col("studio_id").alias("id")),
        "titles": accepted(t.titles_v).select(F.col("title_id").alias("id")),
        "movies": accepted(t.movies_v).select(F.col("movie_id").alias("id")),
        "series": accepted(t.series_v).select(F.col("series_id").alias("id")),
        "episodes": accepted(t.episodes_v).select(F.col("episode_id").alias("id")),
        "subscribers": accepted(t.subscribers_v).select(F.col("subscriber_id").alias("id")),
        "profiles": accepted(t.profiles_v).select(F.col("profile_id").alias("id")),
    }


def reference_edges(t: Tables) -> DataFrame:
    """``parent_table, parent_id, child_table``: one row per reference held by
    an accepted child row, each child source read once."""
    def edges(rows: DataFrame, child: str, refs: list[tuple[str, str]]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(p).alias("parent_table"), F.col(c).alias("parent_id"))
                          for p, c in refs])
        return (rows.select(F.explode(pairs).alias("_e"))
                .select("_e.parent_table", "_e.parent_id", F.lit(child).alias("child_table"))
                .where(F.col("parent_id").isNotNull()))

    facts = [("profiles", "profile_id"), ("movies", "movie_id"), ("episodes", "episode_id")]
    parts = [
        edges(accepted(t.titles_v), "titles", [("studios", "studio_id")]),
        edges(accepted(t.movies_v), "movies", [("titles", "movie_id")]),
        edges(accepted(t.series_v), "series", [("titles", "series_id")]),
        edges(accepted(t.episodes_v), "episodes", [("series", "series_id")]),
        edges(accepted(t.profiles_v), "profiles", [("subscribers", "subscriber_id")]),
        edges(t.payment_results.where(F.col("status") == "accepted"), "transactions",
              [("subscribers", "subscriber_id")]),
        edges(t.sessions, "sessions", facts),
        edges(t.ledger, "watch_ledger", facts),
        edges(t.access_log_rows, "access_logs", facts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_restricted_of(t: Tables) -> DataFrame:
    req = changes(t).where((F.col("op") == "DELETE")
                           & F.col("target_table").isin(C.DELETABLE_TABLES))
    return C.restricted_deletes(req.select("request_id", "target_table", "target_id"),
                                _accepted_ids(t), reference_edges(t))


def delete_restricted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested deletes judged against references: deleted, blocked or missing."""
    t = Tables(spark, base_dir)
    decided = t.staged("delete_decisions", delete_restricted_of(t))
    for table, rows in snapshots_after_deletes(t, decided).items():
        t.staged(f"{table}_after_deletes", rows)
    return decided


def snapshots_after_deletes(t: Tables, decided: DataFrame) -> dict[str, DataFrame]:
    """New snapshots of the deletable tables without the rows deleted."""
    gone = decided.where(F.col("status") == "deleted")
    out = {}
    for table in C.DELETABLE_TABLES:
        key = S.PRIMARY_KEYS[table]
        rows = accepted_rows(t, table)
        drop = gone.where(F.col("target_table") == table).select(F.col("target_id").alias(key))
        out[table] = rows.join(drop, key, "left_anti")
    return out


# ---- id changes ------------------------------------------------------------------
RENAMABLE = {"titles": "title_id", "subscribers": "subscriber_id", "profiles": "profile_id"}

#: For every table, the columns that hold a changeable id, and whose id it is.
_OF_A_PROFILE = {"profile_id": "profiles", "movie_id": "titles"}
RENAMED_COLUMNS = {
    "titles": {"title_id": "titles"}, "movies": {"movie_id": "titles"},
    "series": {"series_id": "titles"}, "episodes": {"series_id": "titles"},
    "subscribers": {"subscriber_id": "subscribers"},
    "profiles": {"profile_id": "profiles", "subscriber_id": "subscribers"},
    "transactions": {"subscriber_id": "subscribers"},
    "sessions": _OF_A_PROFILE, "watch_ledger": _OF_A_PROFILE, "access_logs": _OF_A_PROFILE,
}


def decided_renames(t: Tables) -> DataFrame:
    """Every requested id change, accepted or refused, with the id its row had at first."""
    cr = changes(t)
    cond = F.lit(False)
    for table, col in RENAMABLE.items():
        cond = cond | ((F.col("target_table") == table) & (F.col("columns") == F.array(F.lit(col))))
    req = cr.where((F.col("op") == "UPDATE") & cond).select(
        "request_id", "target_table", "target_id",
        C.whole_number(F.col("new_values")[0]).alias("new_id"))
    ids = _accepted_ids(t)
    return C.replay_renames(req, {k: ids[k] for k in RENAMABLE})


def renamed_rows(t: Tables, decided: DataFrame) -> DataFrame:
    """Rows that each decided id change alters, per table."""
    done = decided.where(F.col("status") == "accepted")

    # Rows renamed by each accepted request: its own row, and every child row
    # whose original key is the origin of the renamed id.  A title's id is
    # also its movie's or series' id, so its references arrive through the
    # movie and series keys as well.
    via = F.when(F.col("parent_table").isin("titles", "movies", "series"), F.lit("titles")) \
        .otherwise(F.col("parent_table"))
    edges = (reference_edges(t)
             .where(F.col("parent_table").isin("titles", "movies", "series", "subscribers",
                                               "profiles"))
             .select(via.alias("target_table"), F.col("parent_id").alias("origin_id"),
                     "child_table"))
    origins = done.select("request_id", "target_table", "origin_id")
    counts = (edges.join(origins.select("target_table", "origin_id").distinct(),
                         ["target_table", "origin_id"], "left_semi")
              .groupBy("target_table", "origin_id", "child_table")
              .agg(F.count(F.lit(1)).alias("rows_changed")))
    parts = [
        done.select("request_id", "status", F.col("target_table").alias("table_name"),
                    F.lit(1).cast("long").alias("rows_changed")),
        origins.join(counts, ["target_table", "origin_id"]).select(
            "request_id", F.lit("accepted").alias("status"),
            F.col("child_table").alias("table_name"), F.col("rows_changed").cast("long")),
    ]
    refused = decided.where(F.col("status") == "refused").select(
        "request_id", "status", F.lit(None).cast("string").alias("table_name"),
        F.lit(0).cast("long").alias("rows_changed"))
    out = refused
    for p in parts:
        out = out.unionByName(p)
    return out.where((F.col("status") == "refused") | (F.col("rows_changed") >= 1))


def cascade_key_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested id changes carried to every referring row, per request and table.

    Stores a new snapshot of every table in which an id changed.
    """
    t = Tables(spark, base_dir)
    t.progress_steps = t.staged("progress_steps", t.progress_steps)
    t.payment_results = t.staged("payment_results", t.payment_results)
    t.access_log_rows = t.staged("access_log_rows", t.access_log_rows)
    decided = t.staged("id_changes", decided_renames(t))
    counts = t.staged("renamed_rows", renamed_rows(t, decided))
    changed = counts.where("table_name is not null").select("table_name").distinct()
    for name in sorted(r.table_name for r in changed.collect()):
        t.staged(f"{name}_after_id_changes", table_after_renames(t, name, decided))
    return counts


def table_after_renames(t: Tables, name: str, decided: DataFrame) -> DataFrame:
    """A table with the accepted id changes made in every column that holds such an id."""
    derived = {"transactions": lambda: transactions_ledger(t.payment_results),
               "sessions": lambda: t.sessions, "watch_ledger": lambda: t.ledger,
               "access_logs": lambda: access_log_of(t)}
    rows = derived[name]() if name in derived else accepted_rows(t, name)
    last = decided.where("status = 'accepted'").groupBy("target_table", F.col("origin_id").alias("old_id")).agg(
        F.max_by("new_id", "request_id").alias("new_id"))
    for column, table in RENAMED_COLUMNS[name].items():
        rows = C.rename_keys(rows, column, last.where(F.col("target_table") == table))
    return rows


# ---- permitted updates -----------------------------------------------------------
SUBSCRIBER_EDITABLE = ["full_name", "email", "state", "payment_method", "status"]


def _latest_per_column(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per target: for each column, the value of the highest request setting it."""
    aggs = []
    for c in columns:
        aggs.append(F.max_by("value", F.when(F.col("column") == c, F.col("request_id")))
                    .alias(f"_new_{c}"))
        aggs.append(F.max(F.when(F.col("column") == c, F.col("request_id"))).alias(f"_req_{c}"))
    return rows.groupBy(F.col("target_id").alias(key)).agg(*aggs)


def update_subscribers_of(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(resulting accepted subscribers, refused updates with their rules)."""
    allowed = governance.allowed_changes(changes(t), governance.policy_table(t.spark),
                                         "subscribers", "UPDATE")
    base = accepted_rows(t, "subscribers")
    latest = _latest_per_column(C.exploded(allowed), "subscriber_id", SUBSCRIBER_EDITABLE)
    asked = base.join(latest, "subscriber_id").select(*[
        F.when(F.col(f"_req_{c}").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in SUBSCRIBER_EDITABLE else F.col(c) for c in base.columns])
    checked = t.staged("subscriber_changes", subscriber_row_rules(asked))
    sound = checked.where(F.size("rules") == 0)

    emails = base.select("subscriber_id", collated("email").alias("key"))
    wishes = sound.select("subscriber_id", collated("email").alias("new_key")).join(
        emails, "subscriber_id").where(F.col("new_key") != F.col("key")).drop("key")
    holders = emails.join(wishes.select(F.col("new_key").alias("key")).distinct(), "key",
                          "left_semi")
    clashing = wishes.join(C.granted_values(wishes, holders), "subscriber_id", "left_anti").select(
        "subscriber_id", F.array(F.lit("duplicate_email")).alias("rules"))
    applied = sound.join(clashing, "subscriber_id", "left_anti").select(
        "subscriber_id", F.struct(*table_columns(sound, SUBSCRIBER_EDITABLE)).alias("_new"))
    result = base.join(applied, "subscriber_id", "left").select(*[
        F.coalesce(f"_new.{c}", c).alias(c) if c in SUBSCRIBER_EDITABLE else F.col(c)
        for c in base.columns])
    refused = checked.where(F.size("rules") > 0).select("subscriber_id", "rules")
    return result, refused.unionByName(clashing)


def update_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers after permitted updates, changed rows validated again."""
    t = Tables(spark, base_dir)
    result, refused = update_subscribers_of(t)
    t.staged("refused_subscriber_updates", refused)
    return t.staged("subscribers_after_updates", result)


PROFILE_COLUMNS = ["subscriber_id", "display_name", "birth_date", "is_kids", "max_rating",
                   "created_at"]


def _parsed_profile_value(column: str) -> F.Column:
    v = F.col("value")
    if column == "subscriber_id":
        return C.whole_number(v)
    if column == "max_rating":
        return C.whole_number(v).try_cast(IntegerType())
    if column == "is_kids":
        return F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False))
    if column == "birth_date":
        return F.try_to_date(v, "yyyy-MM-dd").cast(DateType())
    if column == "created_at":
        return F.try_to_timestamp(v).cast(TimestampNTZType())
    return v


def update_profiles_of(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(resulting accepted profiles, refused requests)."""
    policy = governance.policy_table(t.spark)
    allowed = governance.allowed_changes(changes(t), policy, "profiles", "UPDATE").where(
        ~F.array_contains("columns", "profile_id"))
    profiles = accepted(t.profiles_v).select(*[f.name for f in S.RAW_SCHEMAS["profiles"].fields])
    allowed = allowed.join(profiles.select(F.col("profile_id").alias("target_id")), "target_id",
                           "left_semi")
    cells = C.exploded(allowed)
    parsed = cells
    for c in PROFILE_COLUMNS:
        parsed = parsed.withColumn(f"_v_{c}", F.when(F.col("column") == c,
                                                     _parsed_profile_value(c)))
    known_subs = accepted(t.subscribers_v).select(F.col("subscriber_id").alias("_sid"),
                                                  F.lit(True).alias("_sub_ok"))
    parsed = parsed.join(known_subs, F.col("_v_subscriber_id") == F.col("_sid"), "left")
    # A cell is bad when its column is unknown, its text does not parse as
    # the column's type, or the parsed value breaks a profile rule.
    bad = (~F.col("column").isin(PROFILE_COLUMNS)
           | F.coalesce(*[F.when(F.col("column") == c, F.col(f"_v_{c}").isNull())
                          for c in PROFILE_COLUMNS])
           | (F.char_length("_v_display_name") > 80)
           | ((F.col("_v_max_rating") < 0) | (F.col("_v_max_rating") > S.UINT8_MAX))
           | ((F.col("column") == "subscriber_id") & F.col("_sub_ok").isNull()))
    per_request = parsed.groupBy("request_id", "target_id").agg(
        F.max(F.coalesce(bad, F.lit(False))).alias("_bad"),
        F.max_by("_v_subscriber_id", F.col("column") == "subscriber_id").alias("_dest"),
        F.max(F.col("column") == "subscriber_id").alias("_moves"))
    valid = per_request.where(~F.col("_bad"))
    moves = valid.where("_moves").select("request_id", F.col("target_id").alias("profile_id"),
                                         F.col("_dest").alias("subscriber_id"))
    admitted = t.staged("profile_moves", C.replay_moves(
        moves, profiles.select("profile_id", "subscriber_id")))
    ok_requests = (valid.where(~F.col("_moves")).select("request_id")
                   .unionByName(admitted.where("admitted").select("request_id")))
    applied = parsed.join(ok_requests, "request_id", "left_semi")
    aggs = [F.max_by(f"_v_{c}", F.when(F.col("column") == c, F.col("request_id")))
            .alias(f"_new_{c}") for c in PROFILE_COLUMNS]
    aggs += [F.max(F.when(F.col("column") == c, F.col("request_id"))).alias(f"_req_{c}")
             for c in PROFILE_COLUMNS]
    latest = applied.groupBy(F.col("target_id").alias("profile_id")).agg(*aggs)
    j = profiles.join(latest, "profile_id", "left")
    result = j.select("profile_id", *[
        F.when(F.col(f"_req_{c}").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in PROFILE_COLUMNS])
    refused = allowed.select("request_id", F.col("target_id").alias("profile_id")).join(
        ok_requests, "request_id", "left_anti")
    return result, refused


def update_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles after permitted updates, moves checked against the limit."""
    t = Tables(spark, base_dir)
    result, refused = update_profiles_of(t)
    t.staged("refused_profile_updates", refused)
    return t.staged("profiles_after_updates", result)


def update_sessions_of(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(resulting sessions, ledger entries appended for position increases).

    What comes from the requests is broadcast if they are few, so the sessions stay in place.
    """
    policy = governance.policy_table(t.spark)
    allowed = governance.allowed_changes(changes(t), policy, "sessions", "UPDATE")
    sessions = t.sessions
    cells = C.exploded(allowed).withColumns({
        "_v_completed": F.when(F.col("column") == "completed",
                               F.when(F.lower("value") == "true", F.lit(True))
                               .when(F.lower("value") == "false", F.lit(False))),
        "_v_position_s": F.when(F.col("column") == "position_s",
                                F.when(F.col("value").rlike(r"^[0-9]+$"),
                                       F.col("value").try_cast("long"))),
    })
    bad = (~F.col("column").isin("completed", "position_s")
           | ((F.col("column") == "completed") & F.col("_v_completed").isNull())
           | ((F.col("column") == "position_s") & (F.col("_v_position_s").isNull()
                                                  | (F.col("_v_position_s") > S.UINT32_MAX))))
    per_request = cells.groupBy("request_id", "target_id", "requested_at").agg(
        F.max(bad).alias("_bad"),
        F.max_by("_v_position_s", F.col("column") == "position_s").alias("new_position"),
        F.max(F.col("column") == "position_s").alias("_sets_position"),
        F.max_by("_v_completed", F.col("column") == "completed").alias("new_completed"),
        F.max(F.col("column") == "completed").alias("_sets_completed"))
    valid = t.small(per_request.where(~F.col("_bad")).withColumnRenamed("target_id", "session_id"), "change_requests")
    base = sessions.select("session_id", F.col("position_s").alias("_p0"),
                           F.col("completed").alias("_c0"), "updated_at")
    w = (Window.partitionBy("session_id").orderBy("request_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    # Requests for absent sessions end here.
    steps = valid.join(base, "session_id").withColumns({
        "_prev_p": F.coalesce(F.last(F.when(F.col("_sets_position"), F.col("new_position")),
                                     ignorenulls=True).over(w), F.col("_p0")),
        "_prev_c": F.coalesce(F.last(F.when(F.col("_sets_completed"), F.col("new_completed")),
                                     ignorenulls=True).over(w), F.col("_c0")),
    })
    steps = steps.withColumns({
        "_pos": F.when(F.col("_sets_position"), F.col("new_position")).otherwise(F.col("_prev_p")),
        "_comp": F.when(F.col("_sets_completed"), F.col("new_completed")).otherwise(F.col("_prev_c")),
    }).withColumn("_changed", (F.col("_pos") != F.col("_prev_p"))
                  | (F.col("_comp") != F.col("_prev_c")))
    final = steps.groupBy("session_id").agg(
        F.max_by("_pos", "request_id").alias("_pos"),
        F.max_by("_comp", "request_id").alias("_comp"),
        F.max_by("requested_at", F.when(F.col("_changed"), F.col("request_id"))).alias("_upd"))
    out = sessions.join(t.small(final, "change_requests"), "session_id", "left").select(
        "session_id", "profile_id", "movie_id", "episode_id",
        F.coalesce("_pos", "position_s").alias("position_s"),
        F.coalesce("_comp", "completed").alias("completed"),
        "started_at", F.coalesce("_upd", "updated_at").alias("updated_at"))
    raises = t.small(steps.where(F.col("_pos") > F.col("_prev_p")), "change_requests").join(
        sessions.select("session_id", "profile_id", "movie_id", "episode_id"), "session_id")
    # Other entries carry the seq of their progress row; negative ids never meet those.
    entries = raises.select(
        (-F.col("request_id")).alias("entry_id"), "profile_id", "movie_id", "episode_id",
        (F.col("_pos") - F.col("_prev_p")).alias("watched_s"),
        F.col("requested_at").alias("recorded_at"))
    return out, entries


def update_sessions(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions after permitted direct updates; increases are appended to the stored ledger."""
    store = stored_playback(spark, base_dir, folder)
    t = store.tables
    t.sessions = store.current_sessions()
    result, entries = update_sessions_of(t)
    asked = changes(t).where(F.col("target_table") == "sessions").select(F.col("target_id").alias("session_id"))
    changed = t.staged("updated_sessions", result.join(t.small(asked, "change_requests"), "session_id", "left_semi"))
    store.correct(t.small(changed, "change_requests"), entries)
    return store.current_sessions()


# Reference SQL (DuckDB): the access log numbered in play_id order.
RECORD_ACCESS_SQL = VALIDATED_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY play_id) AS log_id, play_id, profile_id, movie_id, episode_id,
       ip, device_c AS device, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS event_at
FROM pl_v WHERE len(rules) = 0
"""
