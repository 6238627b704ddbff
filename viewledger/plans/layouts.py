"""Jobs that write read-optimised tables and return what they wrote."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.plans.changes import access_log_of
from viewledger.plans.context import Tables
from viewledger.plans.playback import PROGRESS_STEPS_SQL, stored_playback
from viewledger.plans.quality import accepted_rows
from viewledger.session import new_run_dir
from viewledger.sources import sinks

AUDIT_BUCKETS = 16


def write_sessions_layout(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Sessions stored by profile, which ``deliveries.resume`` looks up; returns the stored rows."""
    return stored_playback(spark, base_dir, folder).current_sessions()


def write_ledger_by_month_to(t: Tables, folder: str) -> DataFrame:
    path = sinks.write_ledger_by_month(t.ledger, os.path.join(folder, "watch_ledger"))
    written = t.spark.read.parquet(path)
    # Counted from the written folders: year and month come from the paths.
    return written.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("watched_s").cast("long").alias("watched_s"))


def write_ledger_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger written by month of recording; returns entries and seconds per month."""
    return write_ledger_by_month_to(Tables(spark, base_dir), new_run_dir(spark, "ledger_by_month"))


def write_audit_layout_to(t: Tables, folder: str) -> DataFrame:
    log_path = os.path.join(folder, "access_logs")
    table = f"access_logs_{uuid.uuid4().hex[:12]}"
    sinks.write_access_log_buckets(access_log_of(t), log_path, table, AUDIT_BUCKETS)
    sinks.write_by_state(accepted_rows(t, "subscribers"), os.path.join(folder, "subscribers"))
    return t.spark.table(table).select(*S.ACCESS_LOG_COLUMNS)


def write_audit_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access log bucketed by profile and subscribers ordered by state; returns the log."""
    return write_audit_layout_to(Tables(spark, base_dir), new_run_dir(spark, "audit_layout"))


# Reference SQL (DuckDB): entries and seconds per month of the ledger.
WRITE_LEDGER_BY_MONTH_SQL = PROGRESS_STEPS_SQL + """
SELECT year(recorded_at)::INTEGER AS year, month(recorded_at)::INTEGER AS month,
       count(*)::BIGINT AS entries, sum(watched_s)::BIGINT AS watched_s
FROM ledger GROUP BY year(recorded_at), month(recorded_at)
"""
