import datetime as dt
import random

from viewledger import schema as S
from viewledger.operators import governance
from viewledger.plans.changes import update_sessions_of
from viewledger.plans.context import Tables

T = dt.datetime(2026, 6, 1)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, role, table, op, target, cols, vals, T + dt.timedelta(hours=i))
         for i, role, table, op, target, cols, vals in rows], S.RAW_SCHEMAS["change_requests"])


def test_policy_defaults_to_deny(spark):
    reqs = _requests(spark, [
        (1, "APP", "subscribers", "UPDATE", 1, ["email"], ["x@y"]),
        (2, "APP", "subscribers", "UPDATE", 1, ["balance"], ["999.00"]),
        (3, "APP", "subscribers", "UPDATE", 1, ["tax_id"], ["1"]),
        (4, "APP", "profiles", "UPDATE", 1, ["display_name", "max_rating"], ["Ana"]),
        (5, "DBA", "titles", "UPDATE", 1, ["active"], ["false"]),
        (6, None, "profiles", "UPDATE", 1, ["display_name"], ["Ana"]),
        (7, "APP", "transactions", "REVERSE", 1, [], []),
        (8, "APP", "watch_ledger", "DELETE", 1, [], []),
    ])
    got = {r.request_id: r.decision
           for r in governance.authorize(reqs, governance.policy_table(spark)).collect()}
    assert got == {1: "allowed", 2: "denied", 3: "denied", 4: "denied", 5: "denied",
                   6: "denied", 7: "allowed", 8: "denied"}


def test_few_session_updates_leave_the_sessions_in_place(spark, scratch):
    ask = [(1, [("position_s", "50")]), (1, [("position_s", "70"), ("completed", "TRUE")]), (2, [("position_s", "5")]),
           (3, [("position_s", "x")]), (9, [("position_s", "50")])]
    _requests(spark, [(n, "APP", "sessions", "UPDATE", target, [c for c, _ in cells], [v for _, v in cells])
                      for n, (target, cells) in enumerate(ask, 1)]).write.parquet(f"{scratch}/change_requests.parquet")
    t = Tables(spark, scratch)
    t.sessions = spark.createDataFrame(
        [(n, 7, n, None, 10, False, T, T) for n in (1, 2, 3, 4)],
        "session_id long, profile_id long, movie_id long, episode_id long, position_s long, completed boolean, "
        "started_at timestamp_ntz, updated_at timestamp_ntz")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the sessions and what is joined to them were too large for Spark to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sessions, entries = update_sessions_of(t)
        for table in (sessions, entries):
            assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
        got = {r.session_id: (r.position_s, r.completed, r.updated_at) for r in sessions.collect()}
        added = sorted((r.entry_id, r.profile_id, r.movie_id, r.watched_s) for r in entries.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    hours = [T + dt.timedelta(hours=n) for n in range(4)]
    assert got == {1: (70, True, hours[2]), 2: (5, False, hours[3]), 3: (10, False, T), 4: (10, False, T)}
    assert added == [(-2, 7, 1, 20), (-1, 7, 1, 40)]
