"""Stored tables that grow: repeated and partial deliveries, versions, lookups."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from viewledger.operators.accounts import signed_amount
from viewledger.plans import accounts, changes, database, playback
from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredAccessLog, StoredAccounts, StoredPlayback, resume, take_in_delivery
from viewledger.sources.ledgers import append_new, not_stored, stored_rows
from viewledger.sources.versions import VersionedTable

FEEDS = {"progress": "seq", "plays": "play_id", "payments": "seq"}


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_an_append_adds_each_id_once_and_leaves_files_alone(spark, scratch):
    path = os.path.join(scratch, "ledger")
    rows = spark.range(10).select(F.col("id").alias("entry_id"), F.lit("a").alias("note"))
    far = spark.createDataFrame([(5, "b"), (10**9, "b"), (10**9, "b"), (-3, "b")], "entry_id long, note string")
    append_new(rows, path, "entry_id")
    first = files(path)
    append_new(rows, path, "entry_id")
    assert files(path) == first
    append_new(far, path, "entry_id")
    assert files(path).items() > first.items()
    stored = stored_rows(spark, path, rows.schema).collect()
    assert len(stored) == 12 and dict(stored) == {n: "a" for n in range(10)} | {10**9: "b", -3: "b"}


def test_ids_beyond_the_stored_ones_are_not_compared(spark, scratch):
    path = os.path.join(scratch, "ledger")
    append_new(spark.range(10).withColumnRenamed("id", "entry_id"), path, "entry_id")
    later = spark.range(10, 20).withColumnRenamed("id", "entry_id")
    assert not_stored(later, path, "entry_id", unique=True) is later
    some = spark.range(5, 15).withColumnRenamed("id", "entry_id")
    assert sorted(r[0] for r in not_stored(some, path, "entry_id", unique=True).collect()) == [10, 11, 12, 13, 14]


def test_deliveries_add_up_to_one_load(spark, base, scratch):
    t = Tables(spark, base)
    halves = [{}, {}]
    for feed, key in FEEDS.items():
        middle = t.raw(feed).agg(F.percentile_approx(key, 0.5)).first()[0]
        halves[0][feed], halves[1][feed] = t.raw(feed).where(F.col(key) <= middle), t.raw(feed).where(F.col(key) > middle)
    folder = os.path.join(scratch, "growing")
    take_in_delivery(t, folder, **halves[0])
    ledgers = {name: files(os.path.join(folder, name)) for name in ("watch_ledger", "access_logs", "transactions")}
    counts = {r.table_name: r for r in take_in_delivery(t, folder, **halves[1]).collect()}
    assert all(r.rows_before + r.rows_added == r.rows_after for r in counts.values())
    assert all(counts[name].rows_changed == 0 < counts[name].rows_added for name in ledgers)
    assert counts["sessions"].rows_changed > 0 < counts["subscribers"].rows_changed
    for name, before in ledgers.items():
        assert files(os.path.join(folder, name)).items() > before.items()

    loaded = os.path.join(scratch, "loaded")
    database.load_database_to(t, loaded)
    watched, money = StoredPlayback(t, folder), StoredAccounts(t, folder)
    for name, rows in {"sessions": watched.current_sessions(), "watch_ledger": watched.ledger(),
                       "access_logs": StoredAccessLog(t, folder).log(), "transactions": money.transactions(),
                       "subscribers": money.current_subscribers()}.items():
        whole = spark.read.parquet(os.path.join(loaded, name)).select(*rows.columns)
        assert rows.count() == whole.count() and rows.exceptAll(whole).isEmpty(), name

    stored = files(folder)
    again = take_in_delivery(t, folder, **halves[1]).collect()
    assert all(r.rows_added == r.rows_changed == 0 for r in again)
    assert {p: m for p, m in files(folder).items() if "quarantine" not in p} == {
        p: m for p, m in stored.items() if "quarantine" not in p}


def test_resume_lookup_reads_one_bucket(spark, base, scratch):
    t = Tables(spark, base)
    store = StoredPlayback(t, scratch)
    store.take_in(t.raw("progress"))
    busiest = store.current_sessions().groupBy("profile_id").count().orderBy(F.desc("count")).first().profile_id
    expected = (playback.profile_sessions_of(t, busiest).where("not completed")
                .orderBy(F.desc("updated_at"), "session_id").collect())
    assert resume(spark, scratch, busiest).collect() == expected != []
    read = [r[0] for r in store.sessions.lookup(busiest).select(F.input_file_name()).distinct().collect()]
    assert len(read) == 1 and len(store.sessions.parts_of(1)) > 30
    column = pq.ParquetFile(read[0].removeprefix("file://")).metadata.row_group(0).column(0)
    assert column.path_in_schema == "profile_id"
    plan = store.sessions.lookup(busiest)._jdf.queryExecution().toString()
    assert f"EqualTo(profile_id,{busiest})" in plan
    assert resume(spark, scratch, -1).isEmpty()


def test_a_lookup_skips_row_groups_of_other_profiles(spark, scratch, monkeypatch):
    monkeypatch.setattr("viewledger.sources.versions.ROW_GROUP_BYTES", 20_000)
    rows = spark.range(200_000).select(F.floor(F.col("id") / 20).alias("profile_id"), F.rand(1).alias("x"))
    table = VersionedTable(spark, scratch, rows.schema, "profile_id", buckets=2)
    table.write(rows, 1)
    assert table.lookup(77).count() == 20
    path, = [r[0] for r in table.lookup(77).select(F.input_file_name()).distinct().collect()]
    meta = pq.ParquetFile(path.removeprefix("file://")).metadata
    groups = [meta.row_group(n).column(0).statistics for n in range(meta.num_row_groups)]
    assert len(groups) > 5 and sum(g.min <= 77 <= g.max for g in groups) == 1


def test_a_small_change_writes_its_bucket_only(spark, base, scratch):
    t = Tables(spark, base)
    store = StoredPlayback(t, scratch)
    cut = t.raw("progress").agg(F.percentile_approx("seq", 0.9)).first()[0]
    store.take_in(t.raw("progress").where(F.col("seq") <= cut))
    later = t.raw("progress").where(F.col("seq") > cut)
    one = later.join(t.accepted_profile_ids, "profile_id", "left_semi").where(
        "(movie_id is null) != (episode_id is null)").first().profile_id
    before = files(os.path.join(scratch, "sessions"))
    store.take_in(later.where(F.col("profile_id") == one))
    new = files(os.path.join(scratch, "sessions")).keys() - before.keys()
    assert len([p for p in new if "/parts/" in p]) == 1
    old, now = store.sessions.parts_of(1), store.sessions.parts_of(2)
    assert sum(old.get(bucket) != part for bucket, part in now.items()) == 1
    # The earlier version still reads as it was.
    assert store.sessions.read(1).count() <= store.sessions.read(2).count()


def with_session_updates(spark, base, folder):
    """The tables of ``base``, and requests to move and to finish some of its sessions."""
    os.makedirs(folder)
    for path in glob.glob(f"{base}/*.parquet"):
        os.symlink(path, os.path.join(folder, os.path.basename(path)))
    up, back, end = playback.session_state(spark, base).orderBy("session_id").limit(3).collect()
    asked = spark.read.parquet(os.path.join(base, "change_requests.parquet"))
    more = [(10**6 + n, "APP", "sessions", "UPDATE", session.session_id, [column], [value], asked.first().requested_at)
            for n, (session, column, value) in enumerate([
                (up, "position_s", str(up.position_s + 50)), (back, "position_s", "0"), (end, "completed", "true")])]
    path = os.path.join(folder, "change_requests.parquet")
    os.unlink(path)
    asked.unionByName(spark.createDataFrame(more, asked.schema)).write.parquet(path)
    return folder


def test_jobs_add_to_a_stored_ledger_once(spark, base, scratch):
    base = with_session_updates(spark, base, os.path.join(scratch, "tables"))
    watched, paid = os.path.join(scratch, "watched"), os.path.join(scratch, "paid")
    feed = playback.watch_ledger_entries(spark, base, watched).count()
    changes.update_sessions(spark, base, watched)
    ledger = StoredPlayback(Tables(spark, base), watched).ledger
    raised = ledger().where("entry_id < 0").count()
    assert raised == 1 and ledger().count() == feed + 1
    assert ledger().where("entry_id < 0").first().watched_s == 50
    sessions = StoredPlayback(Tables(spark, base), watched).current_sessions().collect()
    reversals = accounts.reverse_payments(spark, base, paid).collect()
    stored = files(scratch)
    assert sorted(changes.update_sessions(spark, base, watched).collect()) == sorted(sessions)
    assert sorted(accounts.reverse_payments(spark, base, paid).collect()) == sorted(reversals)
    ledgers = [p for p in files(scratch) if "/watch_ledger/" in p or "/transactions/" in p]
    assert all(stored.get(p) for p in ledgers)

    store = StoredAccounts(Tables(spark, base), paid)
    accepted = [r for r in reversals if r.status == "accepted"]
    assert {(r.txn_id, r.amount) for r in store.transactions().where("txn_id < 0").collect()} == {
        (-r.request_id, r.amount) for r in accepted} != set()
    net = store.transactions().groupBy("subscriber_id").agg(F.sum(signed_amount()).alias("net"))
    wrong = store.current_subscribers().join(
        store.tables.opening_balances.withColumnRenamed("balance", "opening"), "subscriber_id").join(
        net, "subscriber_id", "left").where("balance != opening + coalesce(net, 0)")
    assert wrong.isEmpty()


def test_an_altered_balance_is_found(spark, base, scratch):
    assert accounts.reconcile_balances(spark, base, scratch).isEmpty()
    table = StoredAccounts(Tables(spark, base), scratch).subscribers
    rows = table.read(table.latest())
    victim = rows.first()
    table.write(rows.withColumn("balance", F.when(F.col("subscriber_id") == victim.subscriber_id,
                                                  F.col("balance") + 1).otherwise(F.col("balance")).cast("decimal(10,2)")),
                table.latest() + 1, table.latest())
    found, = accounts.reconcile_balances(spark, base, scratch).collect()
    assert (found.subscriber_id, found.difference) == (victim.subscriber_id, 1)
