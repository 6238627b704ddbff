"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

import os

import pytest

from compare import compare
from viewledger.plans import accounts, audience, changes, playback, quality, reports, titles

CASES = [
    ("validate_subscribers", quality.validate_subscribers, quality.VALIDATE_SUBSCRIBERS_SQL),
    ("validate_profiles", quality.validate_profiles, quality.VALIDATE_PROFILES_SQL),
    ("validate_titles", quality.validate_titles, quality.VALIDATE_TITLES_SQL),
    ("validate_episodes", quality.validate_episodes, quality.VALIDATE_EPISODES_SQL),
    ("validate_progress", quality.validate_progress, quality.VALIDATE_PROGRESS_SQL),
    ("validate_plays", quality.validate_plays, quality.VALIDATE_PLAYS_SQL),
    ("validate_payments", quality.validate_payments, quality.VALIDATE_PAYMENTS_SQL),
    ("session_state", playback.session_state, playback.SESSION_STATE_SQL),
    ("watch_ledger_entries", playback.watch_ledger_entries, playback.WATCH_LEDGER_ENTRIES_SQL),
    ("continue_watching", reports.continue_watching, reports.CONTINUE_WATCHING_SQL),
    ("studio_consumption_monthly", reports.studio_consumption_monthly,
     reports.STUDIO_CONSUMPTION_MONTHLY_SQL),
    ("traffic_audit", reports.traffic_audit, reports.TRAFFIC_AUDIT_SQL),
    ("profile_engagement", reports.profile_engagement, reports.PROFILE_ENGAGEMENT_SQL),
    ("region_demographics", reports.region_demographics, reports.REGION_DEMOGRAPHICS_SQL),
    ("session_retention", titles.session_retention, titles.SESSION_RETENTION_SQL),
    ("rights_audit", titles.rights_audit, titles.RIGHTS_AUDIT_SQL),
    ("related_titles", titles.related_titles, titles.RELATED_TITLES_SQL),
    ("apply_payments", accounts.apply_payments, accounts.APPLY_PAYMENTS_SQL),
    ("reverse_payments", accounts.reverse_payments, accounts.REVERSE_PAYMENTS_SQL),
    ("validate_studios", quality.validate_studios, quality.VALIDATE_STUDIOS_SQL),
    ("validate_movies", quality.validate_movies, quality.VALIDATE_MOVIES_SQL),
    ("validate_series", quality.validate_series, quality.VALIDATE_SERIES_SQL),
    ("violation_counts", quality.violation_counts, quality.VIOLATION_COUNTS_SQL),
    ("strict_batch_gate", quality.strict_batch_gate, quality.STRICT_BATCH_GATE_SQL),
    ("unique_identities", quality.unique_identities, quality.UNIQUE_IDENTITIES_SQL),
    ("profile_quota", quality.profile_quota, quality.PROFILE_QUOTA_SQL),
    ("orphan_references", quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    ("subtype_mismatches", quality.subtype_mismatches, quality.SUBTYPE_MISMATCHES_SQL),
    ("profile_sessions", playback.profile_sessions, playback.PROFILE_SESSIONS_SQL),
    ("playable_items", reports.playable_items, reports.PLAYABLE_ITEMS_SQL),
    ("title_consumption_monthly", reports.title_consumption_monthly, reports.TITLE_CONSUMPTION_MONTHLY_SQL),
    ("deidentify_profiles", reports.deidentify_profiles, reports.DEIDENTIFY_PROFILES_SQL),
    ("account_balance", accounts.account_balance, accounts.ACCOUNT_BALANCE_SQL),
    ("overdraft_refusals", accounts.overdraft_refusals, accounts.OVERDRAFT_REFUSALS_SQL),
    ("record_access", changes.record_access, changes.RECORD_ACCESS_SQL),
    ("audience_spread", audience.audience_spread, audience.AUDIENCE_SPREAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, job, sql):
    base = os.path.join(data_dir, "sf0.001")
    ok, message = compare(job(spark, base), sql, base)
    assert ok, message


@pytest.mark.parametrize("job, sql", [
    (playback.resume_lookup, playback.RESUME_LOOKUP_SQL),
    (playback.ledger_listing, playback.LEDGER_LISTING_SQL),
    (reports.traffic_audit, reports.TRAFFIC_AUDIT_SQL)], ids=["resume_lookup", "ledger_listing", "traffic_audit"])
def test_order_matches_reference_sql(spark, data_dir, job, sql):
    base = os.path.join(data_dir, "sf0.001")
    ok, message = compare(job(spark, base), sql, base, ordered=True)
    assert ok, message


def test_studios_above_the_threshold_in_order(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    everyone = reports.studio_consumption(spark, base, min_hours=0).collect()
    hours = sorted(r.hours for r in everyone)
    least = int(hours[len(hours) // 2]) + 1
    sql = reports.STUDIO_CONSUMPTION_SQL.replace("5000 * 3600", f"{least} * 3600")
    found = reports.studio_consumption(spark, base, min_hours=least)
    assert 0 < found.count() < len(everyone)
    ok, message = compare(found, sql, base, ordered=True)
    assert ok, message
