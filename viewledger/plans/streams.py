"""Streaming jobs: drain the feeds available now and return the maintained datasets.

Each run keeps its checkpoint and outputs in a fresh folder under the
cluster's checkpoint root; restarting a stream on the same folders resumes
from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewledger.session import new_run_dir
from viewledger.streaming.ledger import run_ledger_stream
from viewledger.streaming.payments import run_balance_stream
from viewledger.streaming.plays import run_access_log_stream, run_traffic_stream
from viewledger.streaming.progress import EngagementStream, RegionStream, run_progress_stream


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_session_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions snapshot maintained from the progress stream."""
    out, ck = _dirs(spark, "stream_session_state")
    return run_progress_stream(spark, base_dir, out, ck).sessions()


def stream_watch_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger entries appended from the progress stream."""
    out, ck = _dirs(spark, "stream_watch_ledger")
    return run_ledger_stream(spark, base_dir, out, ck).ledger(spark)


def stream_profile_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudonymous engagement maintained from the progress stream."""
    out, ck = _dirs(spark, "stream_profile_engagement")
    return run_progress_stream(spark, base_dir, out, ck, kind=EngagementStream).engagement(spark)


def stream_engagement_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age and viewing hours per region, kept current from the progress stream."""
    out, ck = _dirs(spark, "stream_engagement_by_region")
    return run_progress_stream(spark, base_dir, out, ck, kind=RegionStream).regions(spark, "ANALYST")


def stream_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access log appended from the plays stream, each play once."""
    out, ck = _dirs(spark, "stream_access_log")
    return run_access_log_stream(spark, base_dir, out, ck).log(spark)


def stream_traffic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running plays per state and device from the plays stream."""
    out, ck = _dirs(spark, "stream_traffic_audit")
    return run_traffic_stream(spark, base_dir, out, ck).counts(spark)


def stream_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment results folded from the payment stream with checkpointed balances."""
    out, ck = _dirs(spark, "stream_balances")
    return run_balance_stream(spark, base_dir, out, ck).results(spark).select(
        "seq", "subscriber_id", "kind", "amount", "status", "balance_after", "recorded_at")

