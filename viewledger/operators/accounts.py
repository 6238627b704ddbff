"""Payments: an ordered, overdraft-safe fold per account.

Each account opens with its subscriber's balance; its credits and debits
apply in order.  A debit that would take the balance below 0.00, or a credit
that would take it above 99,999,999.99, is rejected and changes nothing, so
later rows see the balance without it.  Because a rejection depends on the
running balance, this is not a window sum: it is a fold.

The fold is distributed by account.  Opening balances travel as one extra
row per account in the same shuffle as the payments (no join), the rows are
sorted by account and order within each partition, and ``mapInPandas``
streams through them carrying only the current account's balance, so an
account with a huge history is never held in memory.  Money is handled in
integer cents.

An account with more than ``LARGE_ROWS`` payments is folded by ranges of the order
column.  Each range is summed up (total, lowest and highest running sum), one short
pass over the ranges finds the balance that each starts with, and then all ranges
are folded at once.  That pass looks at single payments only in ranges where some
could be refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from viewledger import schema as S
from viewledger.operators.keys import bucket_of

MAX_CENTS = 9_999_999_999

#: Payments from which an account is folded by ranges, and order values in a range.
LARGE_ROWS = 1 << 20
RANGE_VALUES = 1 << 16

_INTERNAL = ["is_open", "is_credit", "amount_cents", "force_reject"]


def _cents(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col * F.lit(100)).cast("long")


def _from_cents(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast(DecimalType(20, 0)) / F.lit(100)).cast(S.MONEY)


def _make_fold(carry: list[str], unit: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        balance = 0
        for pdf in batches:
            subs = pdf[unit].to_numpy()
            is_open = pdf["is_open"].to_numpy()
            credit = pdf["is_credit"].to_numpy()
            amount = pdf["amount_cents"].to_numpy()
            force = pdf["force_reject"].to_numpy()
            n = len(pdf)
            status = np.empty(n, dtype=object)
            after = np.zeros(n, dtype=np.int64)
            keep = np.zeros(n, dtype=bool)
            for i in range(n):
                s = subs[i]
                if s != current:
                    current = s
                    balance = 0
                if is_open[i]:
                    balance = int(amount[i])
                    continue
                keep[i] = True
                a = int(amount[i])
                if force[i]:
                    status[i] = "rejected"
                elif credit[i]:
                    if balance + a <= MAX_CENTS:
                        balance += a
                        status[i] = "accepted"
                    else:
                        status[i] = "rejected"
                elif balance - a >= 0:
                    balance -= a
                    status[i] = "accepted"
                else:
                    status[i] = "rejected"
                after[i] = balance
            out = pdf.loc[keep, carry].reset_index(drop=True)
            out["status"] = status[keep]
            out["balance_after_cents"] = after[keep]
            yield out
    return fold


def fold_balances(feed: DataFrame, opening: DataFrame, order_col: str = "seq",
                  kind_col: str = "kind_canonical", amount_col: str = "amount",
                  force_reject_col: str | None = None,
                  partitions: int | None = None, unit: str = "subscriber_id") -> DataFrame:
    """Status and balance after each feed row, folding per account in order.

    ``feed``: ``subscriber_id``, a unique long ``order_col``, ``kind_col``
    (CREDITO or DEBITO), a positive ``amount_col`` and any other columns,
    which are carried through.  ``opening``: ``subscriber_id, balance``.  ``unit``
    names another column, of both, that says which rows make up a fold.
    Returns the feed columns plus ``status`` and ``balance_after``
    (decimal(10,2)).
    """
    force = F.col(force_reject_col) if force_reject_col else F.lit(False)
    carry = [c for c in feed.columns if c not in _INTERNAL]
    rows = feed.select(
        *carry,
        F.lit(False).alias("is_open"),
        (F.col(kind_col) == F.lit("CREDITO")).alias("is_credit"),
        _cents(amount_col).alias("amount_cents"),
        force.alias("force_reject"),
    )
    # These rows end in the fold.  Their ids are 0, not null: pandas reads a column
    # of longs with nulls as floats, which alters ids above 2^53.
    null_carry = [F.lit(0 if feed.schema[c].dataType == LongType() else None)
                  .cast(feed.schema[c].dataType).alias(c) for c in carry if c != unit]
    opens = opening.select(
        unit, *null_carry,
        F.lit(True).alias("is_open"),
        F.lit(False).alias("is_credit"),
        _cents("balance").alias("amount_cents"),
        F.lit(False).alias("force_reject"),
    )
    both = rows.unionByName(opens)
    both = both.repartition(partitions, unit) if partitions else both.repartition(unit)
    ordered = both.sortWithinPartitions(unit, F.col("is_open").desc(), order_col)
    out_schema = StructType([feed.schema[c] for c in carry] + [
        StructField("status", StringType()), StructField("balance_after_cents", LongType())])
    folded = ordered.mapInPandas(_make_fold(carry, unit), out_schema)
    return folded.withColumn("balance_after", _from_cents("balance_after_cents")) \
        .drop("balance_after_cents")


def _range_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    account, balance = None, 0
    for ranges in batches:
        starts = []
        for row in ranges.itertuples(index=False):
            if row.subscriber_id != account:
                account, balance = row.subscriber_id, row.opening
            starts.append(balance)
            if balance + row.low >= 0 and balance + row.high <= MAX_CENTS:
                balance += row.total
                continue
            for cents in row.moves.tolist():
                if 0 <= balance + cents <= MAX_CENTS:
                    balance += cents
        yield ranges[["unit"]].assign(cents=starts)


def fold_by_ranges(feed: DataFrame, opening: DataFrame, order_col: str = "seq",
                   kind_col: str = "kind_canonical", amount_col: str = "amount",
                   range_values: int = RANGE_VALUES) -> DataFrame:
    """The result of ``fold_balances``, with the payments of an account dealt to many tasks."""
    units = feed.withColumn("_range", bucket_of(order_col, range_values)).withColumn(
        "unit", F.concat_ws(":", "subscriber_id", "_range"))
    move = F.struct(order_col, _cents(signed_amount(kind_col, amount_col)).alias("cents"))
    none = F.lit(0).cast("long")
    summed = F.aggregate(
        "moves", F.struct(none.alias("total"), none.alias("low"), none.alias("high")),
        lambda done, cents: F.struct(
            (done.total + cents).alias("total"), F.least(done.low, done.total + cents).alias("low"),
            F.greatest(done.high, done.total + cents).alias("high")))
    ranges = (units.groupBy("subscriber_id", "_range", "unit")
              .agg(F.sort_array(F.collect_list(move)).alias("_moves"))
              .withColumn("moves", F.transform("_moves", lambda m: m.cents))
              .select("subscriber_id", "_range", "unit", "moves", summed.alias("_sums"))
              .join(opening.select("subscriber_id", _cents("balance").alias("opening")), "subscriber_id"))
    starts = (ranges.select("subscriber_id", "_range", "unit", "moves", "opening", "_sums.*")
              .repartition("subscriber_id").sortWithinPartitions("subscriber_id", "_range")
              .mapInPandas(_range_starts, "unit string, cents long"))
    return fold_balances(units.drop("_range"), starts.select("unit", _from_cents("cents").alias("balance")),
                         order_col, kind_col, amount_col, unit="unit").drop("unit")


def fold_accounts(feed: DataFrame, opening: DataFrame, kind_col: str = "kind_canonical",
                  large_rows: int = LARGE_ROWS) -> DataFrame:
    """``fold_balances`` in seq order, with very large accounts folded by ranges."""
    large = [row[0] for row in feed.groupBy("subscriber_id").count().where(F.col("count") > large_rows)
             .select("subscriber_id").collect()]
    if not large:
        return fold_balances(feed, opening, kind_col=kind_col)
    is_large = F.col("subscriber_id").isin(large)
    return fold_balances(feed.where(~is_large), opening.where(~is_large), kind_col=kind_col).unionByName(
        fold_by_ranges(feed.where(is_large), opening.where(is_large), kind_col=kind_col))


def apply_payments(validated: DataFrame, opening: DataFrame) -> DataFrame:
    """Accepted payment rows folded in seq order: one result row per payment."""
    feed = validated.select("seq", "subscriber_id", "kind_canonical", "amount", "recorded_at")
    return fold_accounts(feed, opening).select(
        "seq", "subscriber_id", F.col("kind_canonical").alias("kind"), "amount", "status",
        "balance_after", "recorded_at")


def closing_balances(results: DataFrame, opening: DataFrame) -> DataFrame:
    """Balance after the last accepted row of each account, else the opening one."""
    last = (results.where(F.col("status") == "accepted").groupBy("subscriber_id")
            .agg(F.max_by("balance_after", "seq").alias("_closing")))
    return (opening.join(last, "subscriber_id", "left")
            .withColumn("balance", F.coalesce("_closing", "balance").cast(S.MONEY))
            .drop("_closing"))


def signed_amount(kind_col: str = "kind", amount_col: str = "amount") -> F.Column:
    return F.when(F.col(kind_col) == "CREDITO", F.col(amount_col)).otherwise(-F.col(amount_col))


def transactions_ledger(results: DataFrame) -> DataFrame:
    """The append-only transactions ledger: accepted payments only."""
    return results.where(F.col("status") == "accepted").select(
        F.col("seq").alias("txn_id"), "subscriber_id", "kind", "amount", "recorded_at")
