import datetime as dt
import random
from decimal import Decimal

from viewledger.operators import accounts
from viewledger.operators.accounts import apply_payments, closing_balances

T0 = dt.datetime(2026, 6, 15)


def _run(spark, opening, rows):
    feed = spark.createDataFrame(
        [(seq, sub, kind, Decimal(amount), T0) for seq, sub, kind, amount in rows],
        "seq long, subscriber_id long, kind_canonical string, amount decimal(10,2), "
        "recorded_at timestamp_ntz")
    open_df = spark.createDataFrame([(s, Decimal(b)) for s, b in opening.items()],
                                    "subscriber_id long, balance decimal(10,2)")
    results = apply_payments(feed, open_df)
    return results, closing_balances(results, open_df)


def test_seed_balance_and_refused_overdraft(spark):
    results, closing = _run(spark, {1: "0.00"}, [(1, 1, "CREDITO", "50.00"),
                                                 (2, 1, "DEBITO", "29.90"),
                                                 (3, 1, "DEBITO", "100.00")])
    assert {r.seq: r.status for r in results.collect()} == \
        {1: "accepted", 2: "accepted", 3: "rejected"}
    assert closing.collect()[0].balance == Decimal("20.10")


def test_rejected_debit_leaves_no_trace(spark):
    results, closing = _run(spark, {1: "0.00"}, [(1, 1, "CREDITO", "50"), (2, 1, "DEBITO", "80"),
                                                 (3, 1, "DEBITO", "30"), (4, 1, "DEBITO", "20")])
    got = {r.seq: (r.status, r.balance_after) for r in results.collect()}
    assert got[2] == ("rejected", Decimal("50.00"))
    assert got[4] == ("accepted", Decimal("0.00"))
    assert closing.collect()[0].balance == Decimal("0.00")


def test_credit_past_the_column_limit_is_refused(spark):
    results, _ = _run(spark, {1: "99999999.00"}, [(1, 1, "CREDITO", "5.00"),
                                                  (2, 1, "CREDITO", "0.99")])
    assert [r.status for r in results.orderBy("seq").collect()] == ["rejected", "accepted"]


def test_fold_matches_plain_replay_with_a_hot_account(spark):
    rng = random.Random(11)
    opening = {s: f"{rng.randint(0, 50)}.00" for s in range(1, 6)}
    rows = []
    for seq in range(1, 800):
        sub = 1 if rng.random() < 0.5 else rng.randint(2, 5)
        rows.append((seq, sub, rng.choice(["CREDITO", "DEBITO"]),
                     f"{rng.randint(1, 40)}.{rng.randint(0, 99):02d}"))
    balances = {s: Decimal(b) for s, b in opening.items()}
    expected = {}
    for seq, sub, kind, amount in rows:
        a = Decimal(amount)
        if kind == "CREDITO":
            balances[sub] += a
            expected[seq] = "accepted"
        elif balances[sub] - a >= 0:
            balances[sub] -= a
            expected[seq] = "accepted"
        else:
            expected[seq] = "rejected"
    results, closing = _run(spark, opening, rows)
    assert {r.seq: r.status for r in results.collect()} == expected
    assert {r.subscriber_id: r.balance for r in closing.collect()} == balances


def test_ids_above_two_to_the_53_stay_exact(spark):
    first = 2**53 + 1
    results, closing = _run(spark, {first: "1.00"}, [(first, first, "CREDITO", "5.00"),
                                                     (first + 1, first, "DEBITO", "2.00")])
    assert {(r.seq, r.subscriber_id) for r in results.collect()} == {
        (first, first), (first + 1, first)}
    assert closing.collect()[0].balance == Decimal("4.00")


def test_large_accounts_fold_alike_by_ranges(spark):
    draw = random.Random(5)
    # Accounts near 0, near the highest balance, and far from both.
    start = {1: "30.00", 2: "99999950.00", 3: "50000.00", 4: "0.00"}
    rows = [(seq * 3, draw.choice([1, 2, 3, 3, 3]), draw.choice(["CREDITO", "DEBITO"]),
             Decimal(draw.randrange(1, 6000)) / 100) for seq in range(3000)]
    feed = spark.createDataFrame(rows, "seq long, subscriber_id long, kind_canonical string, amount decimal(10,2)")
    opening = spark.createDataFrame([(k, Decimal(v)) for k, v in start.items()],
                                    "subscriber_id long, balance decimal(10,2)")
    plain = sorted(accounts.fold_balances(feed, opening).collect())
    assert {r.status for r in plain} == {"accepted", "rejected"}
    assert sorted(accounts.fold_by_ranges(feed, opening, range_values=50).collect()) == plain
    assert sorted(accounts.fold_accounts(feed, opening, large_rows=1000).collect()) == plain
