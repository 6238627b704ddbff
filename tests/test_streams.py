"""Streams match their batch twins over several micro-batches and a restart."""

import glob
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from viewledger.plans import accounts, playback, reports
from viewledger.streaming import ledger, payments
from viewledger.streaming.ledger import run_ledger_stream
from viewledger.streaming.payments import run_balance_stream
from viewledger.streaming.progress import EngagementStream, RegionStream, run_progress_stream

STATIC = ["studios", "titles", "movies", "series", "episodes", "subscribers", "profiles"]


def _landing(spark, data_dir, scratch, feed, key, parts):
    """A copy of sf0.001 whose ``feed`` is a folder of files cut by ``key`` ranges."""
    src = os.path.join(data_dir, "sf0.001")
    base = os.path.join(scratch, "tables")
    for name in STATIC:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(src, f"{feed}.parquet"))
    staged = os.path.join(scratch, "incoming")
    bounds = rows.agg(F.min(key), F.max(key)).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    part = (F.floor((F.col(key) - F.lit(bounds[0])) / F.lit(width)) + 1).cast("int")
    rows.withColumn("_part", part).repartition("_part").write.partitionBy("_part") \
        .parquet(staged)
    files = [sorted(glob.glob(os.path.join(staged, f"_part={i}", "*.parquet")))
             for i in range(1, parts + 1)]
    os.makedirs(os.path.join(base, f"{feed}.parquet"))
    return src, base, files


_CLOCK = [1_700_000_000]


def _drop_in(base, feed, files):
    """Land files one after another; the file source reads them in that order."""
    for f in files:
        part = os.path.basename(os.path.dirname(f))
        target = os.path.join(base, f"{feed}.parquet", f"{part}-{os.path.basename(f)}")
        shutil.copy(f, target)
        _CLOCK[0] += 10
        os.utime(target, (_CLOCK[0], _CLOCK[0]))


def test_session_stream_across_restart_matches_batch(spark, data_dir, scratch):
    src, base, files = _landing(spark, data_dir, scratch, "progress", "seq", 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _drop_in(base, "progress", files[0] + files[1])
    run_progress_stream(spark, base, out, ck, max_files_per_trigger=1)
    _drop_in(base, "progress", files[2] + files[3])
    step = run_progress_stream(spark, base, out, ck, max_files_per_trigger=1)
    expected = playback.session_state(spark, src)
    assert sorted(step.sessions().collect()) == sorted(expected.collect())
    assert entries_of(step.ledger()) == entries_of(playback.watch_ledger_entries(spark, src))


def entries_of(ledger):
    return sorted(map(str, ledger.collect()))


def test_ledger_stream_with_state_across_restart_matches_batch(spark, data_dir, scratch):
    src, base, files = _landing(spark, data_dir, scratch, "progress", "seq", 3)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _drop_in(base, "progress", files[0] + files[1])
    run_ledger_stream(spark, base, out, ck, max_files_per_trigger=1)
    # The first part is delivered again: all of it is late.
    _drop_in(base, "progress", files[2])
    shutil.copy(files[0][0], os.path.join(base, "progress.parquet", "again.parquet"))
    stream = run_ledger_stream(spark, base, out, ck)
    assert entries_of(stream.ledger(spark)) == entries_of(playback.watch_ledger_entries(spark, src))
    aside = {r.status: r["count"] for r in stream.set_aside(spark).groupBy("status").count().collect()}
    assert aside["late"] > 0 < aside["rejected"]
    assert stream.set_aside(spark).where("status = 'rejected' and given not like '%\"rules\":[\"%'").isEmpty()
    # No sessions are written, only the rows of each micro-batch.
    assert os.listdir(out) == ["ledger_rows"]


def test_a_replayed_batch_changes_nothing(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    step = EngagementStream(spark, src, scratch)
    feed = step.tables.raw("progress")
    middle = feed.agg(F.percentile_approx("seq", 0.5)).first()[0]
    step(feed.where(F.col("seq") <= middle), 0)
    step(feed.where(F.col("seq") > middle), 1)
    sessions, ledger = sorted(step.sessions().collect()), entries_of(step.ledger())
    engagement = sorted(map(str, step.engagement(spark).collect()))
    assert engagement == sorted(map(str, reports.profile_engagement(spark, src).collect()))
    step(feed.where(F.col("seq") > middle), 1)
    assert sorted(step.sessions().collect()) == sessions and entries_of(step.ledger()) == ledger
    assert sorted(map(str, step.engagement(spark).collect())) == engagement


def test_region_stream_across_restart_matches_batch(spark, data_dir, scratch):
    src, base, files = _landing(spark, data_dir, scratch, "progress", "seq", 2)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _drop_in(base, "progress", files[0])
    first = run_progress_stream(spark, base, out, ck, kind=RegionStream).regions(spark, "ANALYST").collect()
    _drop_in(base, "progress", files[1])
    step = run_progress_stream(spark, base, out, ck, kind=RegionStream)
    expected = sorted(reports.region_demographics(spark, src).collect())
    assert sorted(step.regions(spark, "ANALYST").collect()) == expected != sorted(first)
    with pytest.raises(PermissionError):
        step.regions(spark, "APP")


def test_balance_stream_across_restart_matches_batch(spark, data_dir, scratch):
    src, base, files = _landing(spark, data_dir, scratch, "payments", "seq", 3)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _drop_in(base, "payments", files[0])
    run_balance_stream(spark, base, out, ck, max_files_per_trigger=1)
    _drop_in(base, "payments", files[1] + files[2])
    stream = run_balance_stream(spark, base, out, ck, max_files_per_trigger=1)
    got = stream.results(spark)
    # Delivered copies are set aside as repeated, so each seq appears once.
    assert got.count() == got.select("seq").distinct().count()
    assert sorted(got.collect()) == sorted(accounts.apply_payments(spark, src).collect())


class _State:
    """A state in memory, as a stream's handle gives it out."""

    def __init__(self):
        self.value = None

    exists = property(lambda self: self.value is not None)

    def getValueState(self, name, schema):
        return self

    def update(self, value):
        self.value = value


class _HeadState(_State):
    def get(self):
        return self.value


class _AccountState(_State):
    get = property(lambda self: self.value)


def test_one_state_keeps_the_play_heads_of_many_profiles():
    heads, state = ledger.PlayHeads(), _HeadState()
    heads.init(state)

    def moved(*rows):
        batch = pd.DataFrame(rows, columns=["profile_id", "item_kind", "item_id", "seq", "position_s"])
        out = pd.concat(heads.handleInputRows((0, True), iter([batch.assign(recorded_at=None, given=None)]), None))
        return list(out[["profile_id", "seq", "watched_s", "status"]].itertuples(index=False, name=None))

    assert moved((1, "M", 5, 1, 100), (2, "M", 5, 2, 30)) == [(1, 1, 100, "entry"), (2, 2, 30, "entry")]
    assert moved((2, "M", 5, 4, 50), (1, "M", 5, 3, 110), (1, "M", 5, 1, 100)) == [
        (1, 1, 0, "late"), (1, 3, 10, "entry"), (2, 4, 20, "entry")]


def test_one_state_keeps_the_balances_of_many_accounts():
    state = _AccountState()

    def applied(*rows):
        batch = pd.DataFrame(rows, columns=["subscriber_id", "seq", "kind", "amount_cents", "opening_cents"])
        out = pd.concat(payments._fold((0,), iter([batch.assign(valid=True, recorded_at=None)]), state))
        return list(out[["seq", "status", "balance_after_cents"]].itertuples(index=False, name=None))

    assert applied((1, 1, "CREDITO", 500, 0), (2, 2, "DEBITO", 300, 200)) == [(1, "accepted", 500), (2, "rejected", 200)]
    assert applied((2, 3, "DEBITO", 200, 200), (1, 4, "DEBITO", 400, 0), (1, 1, "CREDITO", 500, 0)) == [
        (1, "late", 500), (3, "accepted", 0), (4, "accepted", 100)]
