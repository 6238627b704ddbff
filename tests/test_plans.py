"""Physical plan checks: pushdown, broadcast of the catalog, pruning."""

import os

from viewledger.plans import playback, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_lookup_filter_reaches_the_progress_scan(spark, data_dir):
    plan = _plan(playback.resume_lookup(spark, os.path.join(data_dir, "sf0.001"), 1))
    assert "EqualTo(profile_id,1)" in plan


def test_catalog_side_is_broadcast(spark, data_dir):
    plan = _plan(reports.continue_watching(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastExchange" in plan


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.traffic_audit(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "plays.parquet" in line or "ReadSchema" in line]
    assert not any("event_at" in s and "ReadSchema" in s and "ip" not in s for s in scans)


def test_few_items_are_counted_exactly(spark):
    # Sketches of fixed size confuse some of these items, and need as much memory for few as for many.
    ledger = spark.range(500 * 40).selectExpr("id % 500 AS profile_id", "'M' AS item_kind", "id AS item_id")
    assert reports.estimated_items(ledger).where("approx_items != 40").isEmpty()
