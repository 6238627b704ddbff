import datetime as dt
import random

from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.operators import playback

T0 = dt.datetime(2026, 6, 15, 12, 0, 0)


def _feed(spark, rows):
    """rows: (seq, profile, movie, episode, position, completed); one second apart."""
    data = [(seq, T0 + dt.timedelta(seconds=seq), p, m, e, pos, c)
            for seq, p, m, e, pos, c in rows]
    return spark.createDataFrame(data, S.RAW_SCHEMAS["progress"])


def _derive(feed, chunk_rows=1 << 20):
    steps = playback.progress_steps(playback.row_valid_progress(feed), chunk_rows=chunk_rows)
    ledger = playback.public_ledger(playback.ledger_entries(steps))
    sessions = playback.public_sessions(
        playback.sessions_from_rollup(playback.session_rollup(steps)))
    return ledger, sessions


def test_seed_scenario_ledger_and_resume_point(spark):
    feed = _feed(spark, [(1, 1, 1, None, 1800, False), (2, 2, None, 1, 2700, True),
                         (3, 1, 1, None, 2700, False)])
    ledger, sessions = _derive(feed)
    assert [r.watched_s for r in ledger.orderBy("entry_id").collect()] == [1800, 2700, 900]
    s = {r.profile_id: r for r in sessions.collect()}
    assert s[1].position_s == 2700 and s[1].session_id == 1 and not s[1].completed
    assert s[1].updated_at == T0 + dt.timedelta(seconds=3)
    assert s[2].completed and s[2].updated_at == s[2].started_at


def test_rewinds_and_repeats_log_nothing(spark):
    feed = _feed(spark, [(10, 7, 5, None, 0, False), (11, 7, 5, None, 100, False),
                         (12, 7, 5, None, 40, False), (13, 7, 5, None, 40, False),
                         (14, 7, 5, None, 90, False)])
    ledger, sessions = _derive(feed)
    assert [r.watched_s for r in ledger.orderBy("entry_id").collect()] == [100, 50]
    only = sessions.collect()[0]
    assert only.position_s == 90
    # The repeat at seq 13 changed nothing, so the last change is seq 14.
    assert only.updated_at == T0 + dt.timedelta(seconds=14)


def test_movie_and_episode_with_same_id_are_separate_items(spark):
    feed = _feed(spark, [(1, 3, 9, None, 60, False), (2, 3, None, 9, 30, False)])
    _, sessions = _derive(feed)
    assert sessions.count() == 2


def test_copies_and_odd_rows_are_dropped(spark):
    # Made-up rows: a delivered copy, a row with both items, one with none,
    # a negative position and a missing flag.
    feed = _feed(spark, [(1, 1, 1, None, 100, False), (1, 1, 1, None, 100, False),
                         (2, 1, 1, 1, 50, False), (3, 1, None, None, 50, False),
                         (4, 1, 1, None, -5, False), (5, 1, 1, None, 300, None),
                         (6, 1, 1, None, 250, False)])
    ledger, sessions = _derive(feed)
    assert [(r.entry_id, r.watched_s) for r in ledger.orderBy("entry_id").collect()] == \
        [(1, 100), (6, 150)]
    assert sessions.collect()[0].position_s == 250


def _replay(rows):
    """Plain Python twin of the ledger and sessions."""
    by_key = {}
    for seq, p, m, e, pos, c in sorted(rows):
        by_key.setdefault((p, m, e), []).append((seq, pos, c))
    entries, sessions = [], {}
    for key, rs in by_key.items():
        prev = None
        changed_at = None
        for seq, pos, c in rs:
            inc = pos - (prev[1] if prev else 0)
            if inc > 0:
                entries.append((seq, inc))
            if prev and (pos != prev[1] or c != prev[2]):
                changed_at = seq
            prev = (seq, pos, c)
        sessions[rs[0][0]] = (rs[-1][1], rs[-1][2], changed_at or rs[0][0])
    return sorted(entries), sessions


def test_chunked_pairing_matches_plain_replay(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for _ in range(600):
        seq += rng.randint(1, 3)
        hot = rng.random() < 0.4
        p = 1 if hot else rng.randint(2, 6)
        m = 1 if hot else rng.randint(1, 3)
        rows.append((seq, p, m, None, rng.randint(0, 500), rng.random() < 0.2))
    expected_entries, expected_sessions = _replay(rows)
    # Tiny ranges force the hot key across many window partitions.
    ledger, sessions = _derive(_feed(spark, rows), chunk_rows=8)
    assert sorted((r.entry_id, r.watched_s) for r in ledger.collect()) == expected_entries
    got = {r.session_id: (r.position_s, r.completed,
                          int((r.updated_at - T0).total_seconds()))
           for r in sessions.collect()}
    assert got == expected_sessions


def test_merge_of_split_feed_equals_full_rebuild(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 3), rng.randint(1, 3), None, rng.randint(0, 300),
             rng.random() < 0.3) for i in range(1, 200)]
    first = [r for r in rows if r[0] <= 100]
    rest = [r for r in rows if r[0] > 100]
    prior = playback.sessions_from_rollup(playback.session_rollup(
        playback.progress_steps(playback.row_valid_progress(_feed(spark, first)))))
    steps = playback.progress_steps(playback.row_valid_progress(_feed(spark, rest)),
                                    seed=playback.seed_from_sessions(prior))
    merged = playback.public_sessions(playback.merge_sessions(prior,
                                                              playback.session_rollup(steps)))
    _, full = _derive(_feed(spark, rows))
    assert sorted(merged.collect()) == sorted(full.collect())
    assert merged.where(F.col("session_id").isNull()).count() == 0


def test_one_shuffle_pairs_the_rows_of_a_long_feed(spark):
    steps = playback.progress_steps(playback.row_valid_progress(_feed(spark, [(1, 1, 1, None, 5, False)])))
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_late_rows_do_not_follow_the_stored_row(spark):
    seed = spark.createDataFrame([(1, S.ITEM_MOVIE, 1, 5, 50, False)],
                                 "profile_id long, item_kind string, item_id long, seq long, position_s long, completed boolean")
    rows = playback.row_valid_progress(_feed(spark, [(5, 1, 1, None, 50, False), (6, 1, 1, None, 70, False)]))
    steps = playback.progress_steps(rows.selectExpr("*", "seq <= 5 AS late"), seed=seed, apart=["late"])
    assert {r.seq: r.prev_position_s for r in steps.collect()} == {5: None, 6: 50}
