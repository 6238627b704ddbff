import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.operators import validation
from viewledger.operators.identity import resolve_unique_identities
from viewledger.plans.quality import append_batch

NOW = dt.datetime(2026, 1, 1)


def _statuses(df, key):
    return {r[key]: (r.status, list(r.rules)) for r in df.collect()}


def test_studio_names_clash_ignoring_case_accents_and_blanks(spark):
    studios = spark.createDataFrame(
        [(1, "Ação", "BR", True, None, None), (2, "acao ", None, True, None, None),
         (3, "Outra", None, None, None, None)], S.RAW_SCHEMAS["studios"])
    got = _statuses(validation.validate_studios(studios), "studio_id")
    assert got == {1: ("accepted", []), 2: ("rejected", ["duplicate_name"]),
                   3: ("rejected", ["required"])}


def test_refused_identity_reserves_nothing(spark):
    # Made-up emails and tax ids.
    rows = spark.createDataFrame([(1, "a@x", "1"), (2, "a@x", "2"), (3, "b@x", "2")],
                                 "subscriber_id long, email string, tax_id string")
    got = {r.subscriber_id: (r.accepted, r.clash_with)
           for r in resolve_unique_identities(rows).collect()}
    assert got == {1: (True, None), 2: (False, 1), 3: (True, None)}


def _subscriber(i, email, tax, state="SP", balance="0.00", status="ATIVA"):
    # Made-up account for the test.
    return (i, f"Pessoa {i}", email, tax, state, "PIX", status, Decimal(balance), NOW)


def test_subscriber_rules(spark):
    subs = spark.createDataFrame([
        _subscriber(1, "a@x", "111"), _subscriber(2, "A@X ", "222"),
        _subscriber(3, "c@x", "333", state="s"), _subscriber(4, "d@x", "444", balance="-1.00"),
        _subscriber(5, "e@x", "555", status="ativa "), _subscriber(6, "f@x", "666", status="X"),
    ], S.RAW_SCHEMAS["subscribers"])
    got = _statuses(validation.validate_subscribers(subs), "subscriber_id")
    assert got[1] == ("accepted", [])
    assert got[2] == ("rejected", ["duplicate_email"])
    assert got[3] == ("rejected", ["bad_state"])
    assert got[4] == ("rejected", ["negative_balance"])
    assert got[5] == ("accepted", [])
    assert got[6] == ("rejected", ["bad_enum"])


def test_sixth_profile_is_over_quota_and_rejected_rows_take_no_slot(spark):
    subs = spark.createDataFrame([(1,)], "subscriber_id long")
    rows = [(i, 1, f"P{i}", dt.date(1990, 1, 1), False, 18, NOW + dt.timedelta(minutes=i))
            for i in range(1, 7)]
    rows.append((7, 1, "x" * 81, dt.date(1990, 1, 1), False, 18, NOW))
    profiles = spark.createDataFrame(rows, S.RAW_SCHEMAS["profiles"])
    got = _statuses(validation.validate_profiles(profiles, subs), "profile_id")
    assert [got[i][0] for i in range(1, 7)] == ["accepted"] * 5 + ["rejected"]
    assert got[6][1] == ["over_quota"]
    assert got[7][1] == ["too_long"]


def test_progress_item_rules(spark):
    profiles = spark.createDataFrame([(1,)], "profile_id long")
    movies = spark.createDataFrame([(10,)], "movie_id long")
    episodes = spark.createDataFrame([(20,)], "episode_id long")
    rows = [(1, NOW, 1, 10, None, 5, False), (2, NOW, 1, None, None, 5, False),
            (3, NOW, 1, 10, 20, 5, False), (4, NOW, 1, 11, None, 5, False),
            (5, NOW, 9, None, 20, -1, False), (5, NOW, 9, None, 20, -1, False)]
    progress = spark.createDataFrame(rows, S.RAW_SCHEMAS["progress"])
    got = _statuses(validation.validate_progress(progress, profiles, movies, episodes), "seq")
    assert got == {1: ("accepted", []), 2: ("rejected", ["item_count"]),
                   3: ("rejected", ["item_count"]), 4: ("rejected", ["unknown_item"]),
                   5: ("rejected", ["out_of_range", "unknown_profile"])}


def test_movie_row_on_a_series_title_is_wrong_subtype(spark):
    titles = spark.createDataFrame([(1, "FILME"), (2, "SERIE")],
                                   "title_id long, kind_canonical string")
    movies = spark.createDataFrame([(1, 100), (2, 100), (3, 0)], S.RAW_SCHEMAS["movies"])
    got = _statuses(validation.validate_movies(movies, titles), "movie_id")
    assert got == {1: ("accepted", []), 2: ("rejected", ["wrong_subtype"]),
                   3: ("rejected", ["wrong_subtype"])}


def settled_one_by_one(rows):
    emails, taxes, out = {}, {}, {}
    for row, email, tax in sorted(rows):
        holders = [x for x in (emails.get(email), taxes.get(tax)) if x is not None]
        out[row] = (not holders, min(holders, default=None), email in emails, tax in taxes)
        if not holders:
            emails[email] = taxes[tax] = row
    return out


def test_contested_identities_settle_alike_in_every_way(spark):
    draw = random.Random(2)
    rows = [(n, f"e{draw.randrange(150)}", f"t{draw.randrange(150)}") for n in range(300)]
    rows += [(1000 + n, f"own{n}", f"{n}") for n in range(50)]
    table = spark.createDataFrame(rows, "subscriber_id long, email string, tax_id string")
    expected = settled_one_by_one(rows)
    # In one pass, by groups, and with groups too large for a pass.
    for limit in (1000, 250, 20):
        found = resolve_unique_identities(table, one_pass_rows=limit).collect()
        assert len(found) == len(rows)
        assert {r.subscriber_id: tuple(r[1:]) for r in found} == expected


def test_a_long_chain_takes_as_many_jobs_as_a_short_one(spark):
    tracker = spark.sparkContext.statusTracker()

    def jobs(length):
        # Each row shares its email with the row before and its tax id with the next.
        chain = spark.range(length).select(F.col("id").alias("subscriber_id"), F.concat(
            F.lit("e"), F.floor(F.col("id") / 2)).alias("email"), F.concat(
            F.lit("t"), F.floor((F.col("id") + 1) / 2)).alias("tax_id"))
        spark.sparkContext.setJobGroup(f"chain-{length}", "")
        kept = resolve_unique_identities(chain).where("accepted").count()
        assert kept == length // 2
        return len(tracker.getJobIdsForGroup(f"chain-{length}"))

    assert jobs(10_000) <= jobs(100)


def test_slots_of_a_subscriber_with_many_profiles(spark):
    draw = random.Random(4)
    rows = [(n, n % 3, NOW + dt.timedelta(hours=draw.randrange(100))) for n in range(600)]
    table = spark.createDataFrame(rows, "profile_id long, subscriber_id long, created_at timestamp_ntz")
    expected = {}
    for owner in range(3):
        own = sorted((at, n) for n, sub, at in rows if sub == owner)
        expected |= {n: slot for slot, (_, n) in enumerate(own, 1)}
    slots = validation.quota_slots(table)
    assert {r.profile_id: r.slot for r in slots.collect()} == expected
    assert {r.profile_id: r.slot for r in validation.first_arrivals(table, 5).collect()} == {
        n: slot for n, slot in expected.items() if slot <= 5}
    plan = validation.first_arrivals(table, 5)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_a_batch_is_appended_once_and_its_rejects_set_aside(spark, scratch):
    subs = spark.createDataFrame([_subscriber(1, "a@x", "1"), _subscriber(2, "A@x", "2", status="ativa ")],
                                 S.RAW_SCHEMAS["subscribers"])
    checked = validation.validate_subscribers(subs)
    for _ in range(2):
        append_batch(checked, "subscribers", scratch)
    kept = spark.read.parquet(f"{scratch}/subscribers").collect()
    aside = spark.read.parquet(f"{scratch}/quarantine/subscribers").collect()
    assert [(r.subscriber_id, r.status) for r in kept] == [(1, "ATIVA")]
    assert [(r.subscriber_id, r.status, r.rules) for r in aside] == [(2, "ativa ", ["duplicate_email"])]
