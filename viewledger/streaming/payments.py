"""The payment feed as a stream: balances kept in checkpointed state.

Rows are validated against the static subscribers (whose stored balances
open each account) and grouped by ranges of subscriber ids into
``applyInPandasWithState``, as every group costs a call.  The state of an account
is its balance in cents and the last applied seq; each row is emitted once, as accepted or rejected
under the overdraft rules, or set aside as late (seq at or below the last
applied one), repeated or invalid.  Accounts never expire, so no timeout is
set.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType

from viewledger import schema as S
from viewledger.operators import validation
from viewledger.operators.accounts import MAX_CENTS
from viewledger.operators.keys import bucket_of
from viewledger.operators.rules import accepted
from viewledger.plans.context import Tables
from viewledger.streaming import common

_OUT = ("seq long, subscriber_id long, kind string, amount_cents long, status string, "
        "balance_after_cents long, recorded_at timestamp_ntz")
_STATE = "subscribers array<long>, balances array<long>, seqs array<long>"
_COLS = ["seq", "subscriber_id", "kind", "amount_cents", "status", "balance_after_cents",
         "recorded_at"]


#: Subscriber ids whose accounts are one state.
SUBSCRIBERS_TOGETHER = 256


def _fold(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable")
    accounts = {who: (balance, last) for who, balance, last in zip(*state.get)} if state.exists else {}
    status, after = [], []
    for who, seq, kind, amount, valid, opening in zip(*[pdf[c].tolist() for c in (
            "subscriber_id", "seq", "kind", "amount_cents", "valid", "opening_cents")]):
        balance, last = accounts.get(who) or (0 if pd.isna(opening) else int(opening), None)
        if not valid:
            status.append("invalid")
        elif last is not None and seq <= last:
            status.append("late")
        else:
            a = int(amount)
            if kind == "CREDITO" and balance + a <= MAX_CENTS:
                balance += a
                status.append("accepted")
            elif kind == "DEBITO" and balance - a >= 0:
                balance -= a
                status.append("accepted")
            else:
                status.append("rejected")
            accounts[who] = balance, seq
        after.append(balance)
    if accounts:
        state.update(([*accounts], *map(list, zip(*accounts.values()))))
    out = pdf.assign(status=status, balance_after_cents=after)
    yield out[_COLS]


class BalanceStream:
    """Stream of payment results under ``out_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.tables = Tables(spark, base_dir)
        self.results_dir = os.path.join(out_dir, "payment_results")
        self.set_aside_dir = os.path.join(out_dir, "set_aside")

    def prepared(self, source: DataFrame) -> DataFrame:
        t = self.tables
        subs = accepted(t.subscribers_v).select("subscriber_id", "balance")
        checked = validation.validate_payments(source, subs.select("subscriber_id"),
                                               deduplicate=False)
        opening = subs.select("subscriber_id", (F.col("balance") * 100).cast("long")
                              .alias("opening_cents"))
        return checked.join(opening, "subscriber_id", "left").select(
            bucket_of("subscriber_id", SUBSCRIBERS_TOGETHER).alias("together"),
            "seq", "subscriber_id", F.col("kind_canonical").alias("kind"),
            (F.col("amount") * 100).cast("long").alias("amount_cents"), "recorded_at",
            (F.col("status") == "accepted").alias("valid"), "opening_cents")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        money = DecimalType(20, 0)
        out = batch.select(
            "seq", "subscriber_id", "kind",
            (F.col("amount_cents").cast(money) / 100).cast(S.MONEY).alias("amount"), "status",
            (F.col("balance_after_cents").cast(money) / 100).cast(S.MONEY).alias("balance_after"),
            "recorded_at")
        applied = F.col("status").isin("accepted", "rejected")
        common.write_version(out.where(applied), self.results_dir, batch_id)
        common.write_version(out.where(~applied), self.set_aside_dir, batch_id)

    def results(self, spark: SparkSession) -> DataFrame:
        return common.read_all_versions(spark, self.results_dir, S.PAYMENT_RESULTS)


def run_balance_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> BalanceStream:
    stream = BalanceStream(spark, base_dir, out_dir)
    source = common.table_stream(spark, base_dir, "payments", max_files_per_trigger)
    folded = stream.prepared(source).groupBy("together").applyInPandasWithState(
        _fold, _OUT, _STATE, "append", GroupStateTimeout.NoTimeout)
    query = (folded.writeStream.foreachBatch(stream.write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    common.run_available(query)
    return stream
