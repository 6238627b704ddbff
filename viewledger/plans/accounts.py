"""Account jobs: the overdraft-safe payment fold, balances, refusals,
reconciliation of cached balances and compensating reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from viewledger import schema as S
from viewledger.operators import accounts
from viewledger.operators.accounts import transactions_ledger
from viewledger.operators.rules import accepted
from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredAccounts
from viewledger.plans.quality import VALIDATED_ROWS_SQL, accepted_rows
from viewledger.session import new_run_dir


def apply_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every validated payment with its status and the balance after it.

    Stores the accepted ones as the transactions ledger, and the subscribers
    with their closing balances.
    """
    t = Tables(spark, base_dir)
    t.payment_results = t.staged("payment_results", t.payment_results)
    t.staged("transactions", transactions_ledger(t.payment_results))
    t.staged("subscribers_closing", subscribers_with_closing(t))
    return t.payment_results


def subscribers_with_closing(t: Tables) -> DataFrame:
    """A new subscribers snapshot whose cached balance is the closing balance."""
    closing = t.closing_balances.select("subscriber_id", F.col("balance").alias("_closing"))
    subs = accepted_rows(t, "subscribers")
    return subs.join(closing, "subscriber_id").select(
        *[F.col("_closing").alias("balance") if c == "balance" else F.col(c) for c in subs.columns])


def account_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current balance of every accepted account, with the holder's name."""
    t = Tables(spark, base_dir)
    names = accepted(t.subscribers_v).select("subscriber_id", "full_name")
    return names.join(t.closing_balances, "subscriber_id").select(
        "subscriber_id", "full_name", "balance")


def overdraft_refusals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the number and total of debits refused for overdraft."""
    t = Tables(spark, base_dir)
    refused = t.payment_results.where((F.col("status") == "rejected")
                                      & (F.col("kind") == "DEBITO"))
    return refused.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("rejected_debits"),
        F.sum("amount").cast(DecimalType(20, 2)).alias("rejected_amount"))


def reconcile(cached: DataFrame, opening: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accounts whose cached balance differs from opening + credits - debits.

    ``cached`` and ``opening``: ``subscriber_id, balance``; ``ledger``: the
    accepted transactions (``subscriber_id, kind, amount``).
    """
    net = ledger.groupBy("subscriber_id").agg(
        F.sum(accounts.signed_amount()).alias("_net"))
    expected = (opening.join(net, "subscriber_id", "left")
                .select("subscriber_id", (F.col("balance") + F.coalesce("_net", F.lit(0)))
                        .cast(DecimalType(20, 2)).alias("ledger_balance")))
    both = cached.select("subscriber_id", F.col("balance").cast(DecimalType(20, 2))
                         .alias("cached_balance")).join(expected, "subscriber_id")
    return (both.where(F.col("cached_balance") != F.col("ledger_balance"))
            .withColumn("difference", (F.col("cached_balance") - F.col("ledger_balance"))
                        .cast(DecimalType(20, 2))))


def stored_accounts(spark: SparkSession, base_dir: str, folder: str | None = None) -> StoredAccounts:
    """The payment feed taken into the subscribers and transactions stored in ``folder``.

    Without a folder, both are new.  A second run on the same feed adds nothing.
    """
    store = StoredAccounts(Tables(spark, base_dir), folder or new_run_dir(spark, "accounts"))
    store.take_in(store.tables.raw("payments"))
    return store


def reconcile_balances(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Accounts whose stored balance isn't the opening balance plus the stored transactions.

    The list is empty unless a stored balance or transaction was altered.
    """
    store = stored_accounts(spark, base_dir, folder)
    return reconcile(store.current_subscribers(), store.tables.opening_balances, store.transactions())


def reverse_payments_of(t: Tables) -> DataFrame:
    requests = t.raw("change_requests").where(
        (F.col("target_table") == "transactions") & (F.col("op") == "REVERSE"))
    targets = t.payment_results.select(
        F.col("seq").alias("target_id"), "subscriber_id", F.col("kind").alias("_target_kind"),
        "amount", F.col("status").alias("_target_status"))
    first = requests.groupBy("target_id").agg(F.min("request_id").alias("_first"))
    r = (requests.select("request_id", "target_id").join(first, "target_id")
         .join(targets, "target_id", "left"))
    present = r.where(F.col("subscriber_id").isNotNull()).select(
        "request_id", "target_id", "subscriber_id",
        F.when(F.col("_target_kind") == "CREDITO", F.lit("DEBITO")).otherwise(F.lit("CREDITO"))
        .alias("kind"),
        "amount",
        ((F.col("request_id") != F.col("_first")) | (F.col("_target_status") != "accepted"))
        .alias("_force"))
    folded = accounts.fold_balances(present, t.closing_balances, order_col="request_id",
                                    kind_col="kind", amount_col="amount",
                                    force_reject_col="_force")
    applied = folded.select(
        "request_id", F.col("target_id").alias("seq"), "subscriber_id", "kind", "amount",
        F.when(F.col("status") == "accepted", F.lit("accepted")).otherwise(F.lit("refused"))
        .alias("status"), "balance_after")
    missing = r.where(F.col("subscriber_id").isNull()).select(
        "request_id", F.col("target_id").alias("seq"), F.lit(None).cast("long").alias("subscriber_id"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast(S.MONEY).alias("amount"),
        F.lit("refused").alias("status"), F.lit(None).cast(S.MONEY).alias("balance_after"))
    return applied.unionByName(missing)


def reverse_payments(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Compensating entries for requested reversals, folded after the feed.

    Accepted ones are appended to the stored transactions, recorded when they were asked for.
    """
    store = stored_accounts(spark, base_dir, folder)
    t = store.tables
    reversals = t.staged("reversals", reverse_payments_of(t))
    asked = t.raw("change_requests").select("request_id", F.col("requested_at").alias("recorded_at"))
    store.correct(reversals.join(asked, "request_id"))
    return reversals


# Reference SQL (DuckDB): the fold as a recursive walk through each account's
# rows in seq order.
PAYMENT_FOLD_SQL = VALIDATED_ROWS_SQL + """,
pa_feed AS (
  SELECT seq, subscriber_id, kind_c, amount, recorded_at,
         row_number() OVER (PARTITION BY subscriber_id ORDER BY seq) AS rn
  FROM pa_v WHERE len(rules) = 0),
pa_fold(subscriber_id, rn, seq, status, bal) AS (
  SELECT subscriber_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, balance::DECIMAL(14, 2) FROM su_ok
  UNION ALL
  SELECT f.subscriber_id, f.rn, f.seq,
    CASE WHEN f.kind_c = 'CREDITO' AND p.bal + f.amount <= 99999999.99 THEN 'accepted'
         WHEN f.kind_c = 'DEBITO' AND p.bal - f.amount >= 0 THEN 'accepted' ELSE 'rejected' END,
    CASE WHEN f.kind_c = 'CREDITO' AND p.bal + f.amount <= 99999999.99 THEN p.bal + f.amount
         WHEN f.kind_c = 'DEBITO' AND p.bal - f.amount >= 0 THEN p.bal - f.amount ELSE p.bal END
  FROM pa_fold p JOIN pa_feed f ON f.subscriber_id = p.subscriber_id AND f.rn = p.rn + 1),
pa_results AS (
  SELECT f.seq, f.subscriber_id, f.kind_c AS kind, f.amount, r.status,
         r.bal::DECIMAL(10, 2) AS balance_after, f.recorded_at
  FROM pa_fold r JOIN pa_feed f ON r.seq = f.seq),
closing AS (
  SELECT s.subscriber_id, s.full_name,
         coalesce((SELECT arg_max(balance_after, seq) FROM pa_results x
                   WHERE x.subscriber_id = s.subscriber_id AND x.status = 'accepted'), s.balance) AS balance
  FROM su_ok s)
"""

APPLY_PAYMENTS_SQL = PAYMENT_FOLD_SQL + "SELECT * FROM pa_results"

ACCOUNT_BALANCE_SQL = PAYMENT_FOLD_SQL + "SELECT subscriber_id, full_name, balance FROM closing"

OVERDRAFT_REFUSALS_SQL = PAYMENT_FOLD_SQL + """
SELECT subscriber_id, count(*)::BIGINT AS rejected_debits, sum(amount)::DECIMAL(20, 2) AS rejected_amount
FROM pa_results WHERE status = 'rejected' AND kind = 'DEBITO' GROUP BY subscriber_id
"""

REVERSE_PAYMENTS_SQL = PAYMENT_FOLD_SQL + """,
rv AS (
  SELECT c.request_id, c.target_id, t.subscriber_id,
         CASE WHEN t.kind = 'CREDITO' THEN 'DEBITO' ELSE 'CREDITO' END AS kind, t.amount,
         c.request_id <> min(c.request_id) OVER (PARTITION BY c.target_id) OR t.status <> 'accepted' AS forced
  FROM change_requests c LEFT JOIN pa_results t ON t.seq = c.target_id
  WHERE c.target_table = 'transactions' AND c.op = 'REVERSE'),
rv_feed AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY request_id) AS rn
  FROM rv WHERE subscriber_id IS NOT NULL),
rv_fold(subscriber_id, rn, request_id, status, bal) AS (
  SELECT subscriber_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, balance::DECIMAL(14, 2) FROM closing
  UNION ALL
  SELECT f.subscriber_id, f.rn, f.request_id,
    CASE WHEN f.forced THEN 'refused'
         WHEN f.kind = 'CREDITO' AND p.bal + f.amount <= 99999999.99 THEN 'accepted'
         WHEN f.kind = 'DEBITO' AND p.bal - f.amount >= 0 THEN 'accepted' ELSE 'refused' END,
    CASE WHEN f.forced THEN p.bal
         WHEN f.kind = 'CREDITO' AND p.bal + f.amount <= 99999999.99 THEN p.bal + f.amount
         WHEN f.kind = 'DEBITO' AND p.bal - f.amount >= 0 THEN p.bal - f.amount ELSE p.bal END
  FROM rv_fold p JOIN rv_feed f ON f.subscriber_id = p.subscriber_id AND f.rn = p.rn + 1)
SELECT f.request_id, f.target_id AS seq, f.subscriber_id, f.kind, f.amount, r.status,
       r.bal::DECIMAL(10, 2) AS balance_after
FROM rv_fold r JOIN rv_feed f ON r.request_id = f.request_id
UNION ALL
SELECT request_id, target_id, NULL, NULL, NULL, 'refused', NULL FROM rv WHERE subscriber_id IS NULL
"""
