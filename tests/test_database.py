import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from viewledger.operators import governance
from viewledger.plans import accounts, changes, database, quality, reports
from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredAccounts


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_loading_twice_stores_the_same_rows(spark, base, scratch):
    t = Tables(spark, base)
    first = {r.table_name: (r.stored_rows, r.rejected_rows)
             for r in database.load_database_to(t, os.path.join(scratch, "a")).collect()}
    again = database.load_database_to(Tables(spark, base), os.path.join(scratch, "b"))
    assert len(first) == 11
    assert first == {r.table_name: (r.stored_rows, r.rejected_rows) for r in again.collect()}
    gate = {r.table_name: r for r in quality.batch_gate_of(t).collect()}
    for name in database.BASE_TABLES:
        assert sum(first[name]) == gate[name].rows and first[name][1] == gate[name].rejected_rows
    assert sum(first["transactions"]) == gate["payments"].rows

    def stored(name):
        return spark.read.parquet(os.path.join(scratch, "a", name))
    assert stored("sessions").join(stored("profiles"), "profile_id", "left_anti").isEmpty()
    assert stored("subscribers").where("status not in ('ATIVA', 'INADIMPLENTE', 'CANCELADA')"
                                       " or status is null").isEmpty()
    # The quarantine keeps the values as delivered, with the rules they break.
    aside = spark.read.parquet(os.path.join(scratch, "a", "quarantine", "subscribers"))
    raw = spark.read.parquet(os.path.join(base, "subscribers.parquet"))
    assert aside.where(F.size("rules") == 0).isEmpty()
    assert aside.drop("rules").exceptAll(raw.select(*aside.drop("rules").columns)).isEmpty()


def test_each_role_reads_its_own_datasets_only(spark, base, scratch):
    folder = os.path.join(scratch, "roles")
    counts = database.publish_role_datasets_to(Tables(spark, base), folder).collect()
    assert len(counts) == 12
    assert sorted(os.listdir(folder)) == ["ANALYST", "APP", "AUDITOR"]
    assert os.listdir(os.path.join(folder, "ANALYST")) == ["profile_engagement"]
    hidden = {"full_name", "display_name", "email", "tax_id", "birth_date", "balance"}
    for role in ("AUDITOR", "ANALYST"):
        for name in governance.READ_GRANTS[role]:
            assert not hidden & set(governance.read_as(spark, folder, role, name).columns)
    for role, name in (("ANALYST", "subscribers"), ("DBA", "titles")):
        with pytest.raises(PermissionError):
            governance.read_as(spark, folder, role, name)


def test_analysts_query_the_engagement_view_by_name(spark, base, scratch):
    reports.profile_engagement(spark, base, scratch)
    reports.deidentify_profiles(spark, base, scratch)
    analyst = governance.role_session(spark, scratch, "ANALYST")
    answer = analyst.sql("""SELECT region, avg(age) AS age, avg(total_watched_s) / 3600 AS hours
                            FROM profile_engagement WHERE age >= :age GROUP BY region""", {"age": 0})
    means = {r.region: r for r in reports.region_demographics(spark, base).collect()}
    found = {r.region: r for r in answer.collect()}
    assert found.keys() == means.keys()
    assert all(abs(found[r].hours - float(means[r].avg_hours)) < 1e-3 for r in means)
    for role in ("APP", "DBA"):
        other = governance.role_session(spark, scratch, role)
        assert other.catalog.listTables() == []
        with pytest.raises(AnalysisException):
            other.table("profile_engagement")
    with pytest.raises(PermissionError):
        governance.read_as(spark, scratch, "APP", "deidentified_profiles")


def test_monthly_fee_is_charged_once_and_never_overdraws(spark):
    balances = spark.createDataFrame(
        [(1, Decimal("29.90")), (2, Decimal("29.89")), (3, Decimal("100.00"))],
        "subscriber_id long, balance decimal(10,2)")
    billed = database.monthly_charges(balances)
    assert {r.subscriber_id: (r.charged, r.balance_after, r.status) for r in billed.collect()} == {
        1: (True, Decimal("0.00"), "ATIVA"), 2: (False, Decimal("29.89"), "INADIMPLENTE"),
        3: (True, Decimal("70.10"), "ATIVA")}
    assert database.monthly_charges(balances, billed.select("subscriber_id")).isEmpty()


def test_a_month_is_billed_once_and_ledger_and_balances_agree(spark, base, scratch):
    billed = sorted(database.charge_monthly_fee(spark, base, scratch).collect())
    closing = {r.subscriber_id: r.balance for r in Tables(spark, base).closing_balances.collect()}
    assert billed and all(closing[r.subscriber_id] - r.balance_after == (Decimal("29.90") if r.charged else 0)
                          for r in billed)
    store = StoredAccounts(Tables(spark, base), scratch)
    debits = store.transactions().where("txn_id < 0")
    assert debits.count() == sum(r.charged for r in billed)
    stored = {r.subscriber_id: (r.balance, r.status) for r in store.current_subscribers().collect()}
    assert all(stored[r.subscriber_id] == (r.balance_after, r.status) for r in billed)
    again = sorted(database.charge_monthly_fee(spark, base, scratch).collect())
    assert again == billed and debits.count() == store.transactions().where("txn_id < 0").count()
    assert accounts.reconcile(store.current_subscribers(), store.tables.opening_balances, store.transactions()).isEmpty()


def test_strict_batch_names_and_leaves_out_refused_tables(spark, base, scratch):
    folder = os.path.join(scratch, "strict")
    t = Tables(spark, base)
    refused = {r.table_name for r in quality.batch_gate_of(t).collect() if not r.accepted}
    assert refused
    with pytest.raises(ValueError) as error:
        quality.store_strict_batch(t, folder)
    assert all(name in str(error.value) for name in refused)
    written = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert written == set(quality.VALIDATED_TABLES) - refused


def test_updated_subscribers_keep_their_other_values(spark, base):
    after = changes.update_subscribers(spark, base)
    before = quality.accepted_rows(Tables(spark, base), "subscribers")
    asked = spark.read.parquet(os.path.join(base, "change_requests.parquet")).where(
        "target_table = 'subscribers'").select(F.col("target_id").alias("subscriber_id"))
    assert after.count() == before.count()
    assert after.where("status is null or payment_method is null").isEmpty()
    assert after.join(asked, "subscriber_id", "left_anti").exceptAll(before).isEmpty()


def test_id_changes_reach_every_reference(spark, base):
    t = Tables(spark, base)
    t.sessions = t.staged("sessions", t.sessions)
    session = t.sessions.where("movie_id is not null").first()
    owner = quality.accepted_rows(t, "profiles").where(F.col("profile_id") == session.profile_id).first()
    decided = spark.createDataFrame([
        (1, "profiles", "accepted", session.profile_id, 10**12), (2, "titles", "accepted", session.movie_id, 10**12),
        (3, "subscribers", "accepted", owner.subscriber_id, 10**12), (4, "profiles", "refused", None, 5),
        (5, "subscribers", "accepted", owner.subscriber_id, 10**12 + 1)],
        "request_id long, target_table string, status string, origin_id long, new_id long")
    after = {name: t.staged(f"{name}_after", changes.table_after_renames(t, name, decided))
             for name in ("subscribers", "profiles", "titles", "movies", "sessions")}
    for name, key, parent in (("profiles", "subscriber_id", "subscribers"), ("sessions", "profile_id", "profiles")):
        assert after[name].join(after[parent], key, "left_anti").isEmpty()
    movies = after["movies"].select(F.col("movie_id").alias("title_id"))
    assert movies.join(after["titles"], "title_id", "left_anti").isEmpty()
    for name in ("subscribers", "profiles"):
        before = quality.accepted_rows(t, name)
        key = changes.RENAMABLE[name]
        assert after[name].select(key).distinct().count() == before.count()
        assert after[name].columns == before.columns
        assert not after[name].join(before, key, "left_anti").isEmpty()
