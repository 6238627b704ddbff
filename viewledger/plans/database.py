"""The stored database: every table loaded from the raw deliveries, what each
role gets of it, and the monthly billing run over its accounts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewledger import schema as S
from viewledger.operators import governance
from viewledger.operators.accounts import transactions_ledger
from viewledger.operators.changes import cancel
from viewledger.operators.keys import number_rows
from viewledger.plans.accounts import stored_accounts, subscribers_with_closing
from viewledger.plans.changes import access_log_of
from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredAccounts
from viewledger.plans.quality import FEEDS, accepted_rows, quarantine, store_feed
from viewledger.plans.reports import profile_engagement_of
from viewledger.session import new_run_dir
from viewledger.sources.ledgers import append_new, not_stored, stored_rows
from viewledger.sources.sinks import write_snapshot
from viewledger.sources.staging import staged

BASE_TABLES = ["studios", "titles", "movies", "series", "episodes", "subscribers", "profiles"]

#: Where the rows refused on the way to a table are set aside.
REFUSED = {name: [name] for name in BASE_TABLES} | {
    "sessions": ["progress"], "watch_ledger": ["progress"], "access_logs": ["plays"],
    "transactions": ["payments", "overdrafts"]}

MONTHLY_FEE = Decimal("29.90")
CHARGED_AT = dt.datetime(2026, 7, 1)


def database_tables(t: Tables) -> dict[str, DataFrame]:
    """The eleven tables; what several of them are made from is stored first."""
    t.progress_steps = t.staged("progress_steps", t.progress_steps)
    t.payment_results = t.staged("payment_results", t.payment_results)
    return {name: accepted_rows(t, name) for name in BASE_TABLES} | {
        "subscribers": subscribers_with_closing(t),
        "sessions": t.sessions,
        "watch_ledger": t.ledger,
        "access_logs": access_log_of(t),
        "transactions": transactions_ledger(t.payment_results),
    }


def load_database_to(t: Tables, folder: str) -> DataFrame:
    """Write a new version of all tables, and the refused rows under ``quarantine``.

    A version holds whole tables, so a second load of the same input has the same rows.
    """
    for feed in FEEDS:
        store_feed(t, feed)
    tables = database_tables(t)
    refused = {name: quarantine(t, name) for name in [*BASE_TABLES, *FEEDS]} | {
        "overdrafts": t.payment_results.where(F.col("status") == "rejected").withColumn(
            "rules", F.array(F.lit("overdraft")))}
    for name, rows in refused.items():
        path = write_snapshot(rows, os.path.join(folder, "quarantine", name))
        refused[name] = t.spark.read.schema(rows.schema).parquet(path)
    counts = None
    for name, rows in tables.items():
        path = write_snapshot(rows, os.path.join(folder, name))
        tags = t.spark.read.schema(rows.schema).parquet(path).select(F.lit(True).alias("stored"))
        for source in REFUSED[name]:
            tags = tags.unionByName(refused[source].select(F.lit(False).alias("stored")))
        part = tags.agg(F.count_if("stored").alias("stored_rows"),
                        F.count_if(~F.col("stored")).alias("rejected_rows")).select(
            F.lit(name).alias("table_name"), "stored_rows", "rejected_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all tables from the raw deliveries; rows stored and set aside per table."""
    return load_database_to(Tables(spark, base_dir), new_run_dir(spark, "database"))


def publish_role_datasets_to(t: Tables, folder: str) -> DataFrame:
    datasets = database_tables(t) | {"profile_engagement": profile_engagement_of(t)}
    governance.publish_for_roles(datasets, folder)
    counts = None
    for role, names in governance.READ_GRANTS.items():
        for name in names:
            part = governance.read_as(t.spark, folder, role, name).agg(
                F.count(F.lit(1)).alias("row_count")).select(
                F.lit(role).alias("role"), F.lit(name).alias("dataset"), "row_count")
            counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_role_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish to each role the datasets it may read, apart from the other roles'."""
    return publish_role_datasets_to(Tables(spark, base_dir), new_run_dir(spark, "published"))


BILLS = StructType().add("subscriber_id", "long").add("charged", "boolean").add(
    "balance_after", S.MONEY).add("status", "string").add("txn_id", "long")


def monthly_charges(balances: DataFrame, charged_before: DataFrame | None = None,
                    fee: Decimal = MONTHLY_FEE) -> DataFrame:
    """Debit the fee from each account that can pay it; the others fall into arrears.

    ``balances``: ``subscriber_id, balance`` of the active accounts;
    ``charged_before``: ``subscriber_id`` of those already billed for the month,
    who are left out.
    """
    if charged_before is not None:
        balances = balances.join(charged_before, "subscriber_id", "left_anti")
    pays = F.col("balance") >= F.lit(fee)
    return balances.select(
        "subscriber_id", pays.alias("charged"),
        F.when(pays, F.col("balance") - F.lit(fee)).otherwise(F.col("balance"))
        .cast(S.MONEY).alias("balance_after"),
        F.when(pays, F.lit("ATIVA")).otherwise(F.lit("INADIMPLENTE")).alias("status"))


def charge_month(store: StoredAccounts, fee: Decimal = MONTHLY_FEE, charged_at: dt.datetime = CHARGED_AT) -> DataFrame:
    """Bill every active subscriber of the stored accounts for the month, once.

    The month's bills are a ledger of their own.  Bills whose debit is not among the
    transactions yet are then carried out, so a run that was cut off is completed by
    the next.  Returns the bills of the whole month.
    """
    spark, path = store.spark, store.path(f"bills/{charged_at:%Y-%m}")
    billed = stored_rows(spark, path, BILLS)
    subscribers = cancel(store.current_subscribers().withColumn("status_canonical", F.col("status")),
                         store.tables.raw("change_requests"))
    new = staged(spark, monthly_charges(
        subscribers.where("status_canonical = 'ATIVA'").select("subscriber_id", "balance"),
        billed.select("subscriber_id"), fee), "new-bills")
    # Ids below all others, with room for a trillion bills a month.
    first = -(1 << 62) + ((charged_at.year * 12 + charged_at.month) << 40) + billed.count()
    append_new(staged(spark, number_rows(new, "subscriber_id", "txn_id", start=first), "numbered-bills"),
               path, "subscriber_id")
    bills = stored_rows(spark, path, BILLS)
    debits = bills.where("charged").select(
        "txn_id", "subscriber_id", F.lit("DEBITO").alias("kind"), F.lit(fee).cast(S.MONEY).alias("amount"),
        F.lit(charged_at).cast("timestamp_ntz").alias("recorded_at"), "balance_after", "status")
    due = staged(spark, not_stored(debits, store.path("transactions"), "txn_id"), "due-debits")
    unpaid = new.where("not charged").select("subscriber_id", "balance_after", "status")
    store.settle(due, due.select(*unpaid.columns).unionByName(unpaid))
    return bills.drop("txn_id")


def charge_monthly_fee(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The monthly billing run over the accounts in ``folder``, or over new ones."""
    return charge_month(stored_accounts(spark, base_dir, folder))
