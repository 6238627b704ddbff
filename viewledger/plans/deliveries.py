"""The stored tables that grow with every delivery of progress, plays and payments.

The viewing ledger, the access log and the transactions only ever get new rows.
Sessions and subscribers' balances move on in versions, of which each writes the
buckets that a delivery touches.  Rows at or below the last one applied to their
session or account are late or repeated and change nothing, so a delivery can be
taken in again at any time, also after a run that was cut off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from viewledger import schema as S
from viewledger.functions.items import item_id, item_kind
from viewledger.operators import accounts, playback, validation
from viewledger.operators.access_log import number_access_log
from viewledger.operators.accounts import transactions_ledger
from viewledger.operators.rules import ACCEPTED, accepted, given_columns, rejected, table_columns
from viewledger.plans.context import Tables
from viewledger.plans.quality import accepted_rows
from viewledger.sources.ledgers import append, append_new, not_stored, stored_rows
from viewledger.sources.staging import staged
from viewledger.sources.versions import VersionedTable

ACCOUNTS = StructType([*S.RAW_SCHEMAS["subscribers"].fields]).add("last_seq", LongType())

COUNTS = "table_name string, rows_before long, rows_added long, rows_changed long, rows_after long"


def stored_sessions(spark: SparkSession, folder: str) -> VersionedTable:
    """Sessions by profile; a profile's unfinished ones come first, newest first."""
    return VersionedTable(spark, os.path.join(folder, "sessions"), S.SESSION_STATE, "profile_id",
                          (F.col("completed"), F.col("updated_at").desc()))


def resume(spark: SparkSession, folder: str, profile_id: int) -> DataFrame:
    """One profile's unfinished sessions, newest first, read from the profile's bucket."""
    found = stored_sessions(spark, folder).lookup(profile_id).where(~F.col("completed"))
    return playback.public_sessions(found).orderBy(F.col("updated_at").desc(), "session_id")


class _Store:
    """Checks a feed's rows and sets aside what can't be applied."""

    def __init__(self, t: Tables, folder: str):
        self.tables, self.spark, self.folder = t, t.spark, folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def set_aside(self, rows: DataFrame, name: str, key: str) -> None:
        """Add rows, one for each key, to those set aside before."""
        append_new(rows, os.path.join(self.folder, "quarantine", name), key, unique=True)

    def checked(self, rows: DataFrame, feed: str) -> DataFrame:
        """The validated rows, stored once; the rejected ones are set aside with their rules."""
        rows = staged(self.spark, rows, f"checked-{feed}")
        self.set_aside(rejected(rows).select(*given_columns(rows, S.RAW_SCHEMAS[feed].fieldNames()), "rules"),
                       feed, S.PRIMARY_KEYS[feed])
        return accepted(rows).select(*table_columns(rows, S.RAW_SCHEMAS[feed].fieldNames()))


class StoredPlayback(_Store):
    """Sessions and the viewing ledger, brought up to date with progress rows."""

    def __init__(self, t: Tables, folder: str):
        super().__init__(t, folder)
        self.sessions = stored_sessions(t.spark, folder)

    def take_in(self, progress: DataFrame, version: int | None = None) -> DataFrame:
        """Apply raw progress rows; returns the ledger entries made from them.

        ``version`` numbers the new sessions (the next number by default); taking the
        same rows into the same version again changes nothing.
        """
        t = self.tables
        before = self.sessions.latest(version)
        columns = S.RAW_SCHEMAS["progress"].fieldNames()
        prior = self.sessions.read(before, None if before is None else self.sessions.touched(progress))
        # Checking and pairing share one shuffle by profile.  Copies meet there, and only one is kept.
        rows = validation.validate_progress(
            progress, t.accepted_profile_ids, t.accepted_movie_ids, t.accepted_episode_ids, deduplicate=False
        ).withColumns({"item_kind": item_kind(), "item_id": item_id()})
        if before is not None:
            late = (F.col("status") == ACCEPTED) & (F.col("seq") <= F.col("_seed_seq"))
            rows = playback.seeded(rows, prior).withColumn("status", F.when(late, "late").otherwise(F.col("status")))
        checked = staged(self.spark, playback.progress_steps(rows, apart=["status"]).drop("prev_seq"),
                         "progress-steps", codec="zstd")
        self.set_aside(rejected(checked).select(*columns, "rules"), "progress", "seq")
        if before is not None:
            self.set_aside(checked.where("status = 'late'").select(*columns), "late_progress", "seq")

        steps = accepted(checked)
        entries = playback.ledger_entries(steps)
        append_new(playback.public_ledger(entries), self.path("watch_ledger"), "entry_id", unique=True)
        if not steps.isEmpty():
            merged = playback.merge_sessions(prior, playback.session_rollup(steps))
            self.sessions.write(merged, (before or 0) + 1 if version is None else version, before)
        return entries

    def correct(self, sessions: DataFrame, entries: DataFrame) -> None:
        """Store sessions changed by hand, and the ledger entries of their increases."""
        before = self.sessions.latest()
        if before is not None and not sessions.isEmpty():
            values = ["position_s", "completed", "updated_at"]
            new = sessions.select("session_id", *[F.col(c).alias(f"_{c}") for c in values])
            prior = self.sessions.read(before, self.sessions.touched(sessions))
            self.sessions.write(prior.join(new, "session_id", "left").withColumns(
                {c: F.coalesce(f"_{c}", c) for c in values}), before + 1, before)
        append_new(entries, self.path("watch_ledger"), "entry_id")

    def current_sessions(self) -> DataFrame:
        return playback.public_sessions(self.sessions.read(self.sessions.latest()))

    def ledger(self) -> DataFrame:
        return stored_rows(self.spark, self.path("watch_ledger"), S.WATCH_LEDGER)


class StoredAccounts(_Store):
    """Subscribers with their balances and the transactions, brought up to date with payments."""

    def __init__(self, t: Tables, folder: str):
        super().__init__(t, folder)
        self.subscribers = VersionedTable(t.spark, self.path("subscribers"), ACCOUNTS, "subscriber_id")
        if self.subscribers.latest() is None:
            opening = accepted_rows(t, "subscribers").withColumn("last_seq", F.lit(None).cast("long"))
            self.subscribers.write(opening, 0)

    def take_in(self, payments: DataFrame) -> None:
        """Apply raw payments in seq order to the stored balances."""
        before = self.subscribers.latest()
        feed = self.checked(validation.validate_payments(
            payments, accepted(self.tables.subscribers_v).select("subscriber_id")), "payments")
        prior = self.subscribers.read(before, self.subscribers.touched(feed))
        marked = feed.join(prior.select("subscriber_id", F.col("last_seq").alias("_applied")), "subscriber_id")
        late = F.coalesce(F.col("seq") <= F.col("_applied"), F.lit(False))
        self.set_aside(marked.where(late).select(*feed.columns), "late_payments", "seq")

        fresh = marked.where(~late).select("seq", "subscriber_id", "kind", "amount", "recorded_at")
        results = staged(self.spark, accounts.fold_accounts(
            fresh, prior.select("subscriber_id", "balance"), kind_col="kind"), "payment-results")
        append_new(transactions_ledger(results), self.path("transactions"), "txn_id")
        self.set_aside(results.where(F.col("status") == "rejected"), "overdrafts", "seq")
        if not results.isEmpty():
            # A refused payment leaves the balance as it was, so the last row has the closing one.
            closing = results.groupBy("subscriber_id").agg(
                F.max_by("balance_after", "seq").alias("_balance"), F.max("seq").alias("_seq"))
            moved = prior.join(closing, "subscriber_id", "left").withColumns({
                "balance": F.coalesce("_balance", "balance"), "last_seq": F.coalesce("_seq", "last_seq")})
            self.subscribers.write(moved, before + 1, before)

    def correct(self, reversals: DataFrame) -> None:
        """Append accepted compensating entries and set the balances after them.

        An entry has its request's number, negated, as its id, so it never takes a
        payment's and is appended once.  Balances are set before that, to the same
        values again if the run is repeated.
        """
        entries = reversals.where(F.col("status") == "accepted").withColumn("txn_id", -F.col("request_id"))
        new = staged(self.spark, not_stored(entries, self.path("transactions"), "txn_id"), "new-reversals")
        self.settle(new, new.groupBy("subscriber_id").agg(
            F.max_by("balance_after", "request_id").alias("balance_after"), F.lit(None).cast("string").alias("status")))

    def settle(self, transactions: DataFrame, after: DataFrame) -> None:
        """Set balances (and statuses, where not null), then append the new transactions behind them."""
        if after.isEmpty():
            return
        before = self.subscribers.latest()
        prior = self.subscribers.read(before, self.subscribers.touched(after))
        self.subscribers.write(prior.join(after.withColumnRenamed("status", "_status"), "subscriber_id", "left").withColumns({
            "balance": F.coalesce("balance_after", "balance"), "status": F.coalesce("_status", "status")}),
            before + 1, before)
        append(transactions.select(*S.TRANSACTIONS.fieldNames()), self.path("transactions"), "txn_id")

    def current_subscribers(self) -> DataFrame:
        return self.subscribers.read(self.subscribers.latest()).drop("last_seq")

    def transactions(self) -> DataFrame:
        return stored_rows(self.spark, self.path("transactions"), S.TRANSACTIONS)


class StoredAccessLog(_Store):
    """The access log; plays get the next free numbers in play_id order."""

    def take_in(self, plays: DataFrame) -> None:
        t = self.tables
        rows = self.checked(validation.validate_plays(
            plays, t.accepted_profile_ids, t.accepted_movie_ids, t.accepted_episode_ids), "plays")
        # Checking has left one row for each play.
        new = not_stored(rows, self.path("access_logs"), "play_id", unique=True)
        if new is not rows:
            new = staged(self.spark, new, "new-plays")
        last = self.log().agg(F.max("log_id")).first()[0] or 0
        append(number_access_log(new, start=last + 1), self.path("access_logs"), "play_id")

    def log(self) -> DataFrame:
        return stored_rows(self.spark, self.path("access_logs"), S.ACCESS_LOG)


def version_changes(table: VersionedTable, old: int | None, new: int | None, keys: list[str]) -> tuple[int, int, int, int]:
    """Rows before, added, changed and after; only buckets that differ are compared."""
    was, now = table.parts_of(old), table.parts_of(new)
    moved = [bucket for bucket, part in now.items() if was.get(bucket) != part]
    values = F.struct(*[c for c in table.schema.fieldNames() if c not in [*keys, "last_seq"]])
    pairs = table.read(new, moved).select(*keys, values.alias("now")).join(
        table.read(old, moved).select(*keys, values.alias("was")), keys, "left")
    added, changed = pairs.agg(F.count_if(F.col("was").isNull()),
                               F.count_if(F.col("was").isNotNull() & (F.col("was") != F.col("now")))).first()
    return table.read(old).count(), added, changed, table.read(new).count()


def take_in_delivery(t: Tables, folder: str, progress: DataFrame, plays: DataFrame, payments: DataFrame) -> DataFrame:
    """Add a delivery of the three feeds to the tables stored in ``folder``.

    Returns, for each of the five tables, the rows before, added, changed and after.
    An empty folder starts from the accepted subscribers with their opening balances.
    """
    watched, money, log = StoredPlayback(t, folder), StoredAccounts(t, folder), StoredAccessLog(t, folder)
    ledgers = {"watch_ledger": watched.ledger, "access_logs": log.log, "transactions": money.transactions}
    sizes = {name: rows().count() for name, rows in ledgers.items()}
    old = watched.sessions.latest(), money.subscribers.latest()
    watched.take_in(progress)
    log.take_in(plays)
    money.take_in(payments)

    counts = [("sessions", *version_changes(watched.sessions, old[0], watched.sessions.latest(), playback.KEY)),
              ("subscribers", *version_changes(money.subscribers, old[1], money.subscribers.latest(), ["subscriber_id"]))]
    for name, rows in ledgers.items():
        after = rows().count()
        counts.append((name, sizes[name], after - sizes[name], 0, after))
    return t.spark.createDataFrame(counts, COUNTS)
