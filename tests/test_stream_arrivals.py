"""Streams end like the batch jobs however their input is split, ordered or stamped."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableworks.plans import lending
from tableworks.plans.lending_model import BORROWERS, LOAN_TXNS
from tableworks.sources.store import TableStore
from tableworks.streaming import drops, telemetry

DAY = lambda n: dt.date(2025, 1, n)
RUN = dt.datetime(2025, 3, 31)


def txn(key, amount, day):
    return (key, 7, 70, Decimal(amount), "Borrow", dt.datetime(2025, 1, 1), DAY(day))


# Made-up drops: id 1 conflicts within day 3 and is accepted on day 4; 2 is replayed; 3 comes late;
# 4 is taken from day 4 until its first drop, of day 2, arrives.
TXN_BATCHES = [
    [txn(1, 10, 3), txn(2, 5, 3)],
    [txn(1, 11, 3)],
    [txn(1, 12, 4), txn(2, 6, 4), txn(4, 1, 4)],
    [txn(3, 9, 2), txn(4, 2, 2)],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 0, 2, 1), (2, 1, 0, 3)])
def test_split_and_late_transaction_drops_end_like_the_batch_job(spark, scratch, order):
    store = TableStore(spark, f"{scratch}/store")
    for n, i in enumerate(order):
        drops.apply_ledger_batch(store, spark.createDataFrame(TXN_BATCHES[i], LOAN_TXNS.schema), "s", n)
    want, _ = lending.ledger_table(spark.createDataFrame(sum(TXN_BATCHES, []), LOAN_TXNS.schema))
    got = drops.stored_ledger(store)
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r.transaction_id: r.amount for r in got.collect()} == {1: 12, 2: 5, 3: 9, 4: 2}


def user(key, name, day):
    given = {"user_id": key, "user_name": name, "business_date": DAY(day), "sign_up_date": dt.datetime(2024, 1, 1)}
    text = {"email": f"{key}@example.org", "phone": "5550100", "address": "1 Main St", "date_of_birth": dt.date(1990, 1, 1)}
    return tuple((text | given).get(c) for c in BORROWERS.schema.fieldNames())


# Made-up drops: user 1 conflicts within day 3, so day 1 stands; 2 gets an old row late.
USER_BATCHES = [
    [user(1, "a", 1), user(3, "x", 1)],
    [user(1, "b", 3), user(2, "new", 3)],
    [user(1, "c", 3)],
    [user(2, "old", 2), user(3, "y", 2)],
]


def test_a_clock_slightly_ahead_does_not_split_a_window(spark, scratch):
    # Made-up readings: the second is stamped three seconds after it arrived, in the next window.
    start = dt.datetime(2024, 3, 1)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    rows = [(at(601), "GEN_W", "1", "a", at(598)), (at(700), "GEN_W", "3", "a", at(701)), (at(700), "GEN_W", "3", "a", at(900)), (at(90_000), "GEN_W", "5", "a", at(90_001))]
    landing = f"{scratch}/landing"
    query = None
    for row in rows:
        spark.createDataFrame([row], telemetry.READING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = query or telemetry.start_rollup_stream(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint")
        query.processAllAvailable()
    query.stop()
    got = telemetry.read_rollup(spark, f"{scratch}/out").where(F.col("window_start") < at(80_000)).collect()
    assert [(r.window_start, r.n_values, r.avg_value, r.last_value) for r in got] == [(at(600), 2, 2.0, 3.0)]


def test_a_reading_out_of_order_counts_while_its_window_is_open(spark, scratch):
    # Made-up readings: the third arrives 25 minutes behind the second, before its window's close.
    at = lambda minute: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute)
    rows = [(at(41), "GEN_W", "1", "a", at(42)), (at(89), "GEN_W", "7", "a", at(90)), (at(43), "GEN_W", "3", "a", at(65)), (at(900), "GEN_W", "5", "a", at(901))]
    store = TableStore(spark, f"{scratch}/out")
    for n, row in enumerate(rows):
        for _ in range(2):  # a replayed batch changes nothing
            telemetry.apply_readings_batch(store, spark.createDataFrame([row], telemetry.READING_SCHEMA), "s", n)
    got = telemetry.read_rollup(spark, f"{scratch}/out").orderBy("window_start").collect()
    assert [(r.window_start, r.n_values, r.avg_value) for r in got] == [(at(40), 2, 2.0), (at(80), 1, 7.0)]


def test_a_borrower_drop_writes_only_its_own_users(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for n, rows in enumerate([[user(i, "a", 1) for i in range(50)], [user(7, "b", 2)]]):  # made-up drops
        drops.apply_borrower_batch(store, spark.createDataFrame(rows, BORROWERS.schema), "s", n, RUN)
    assert store.read_appended(drops.USERS, drops.USERS_SCHEMA).count() == 51
    assert {r.user_name for r in drops.stored_borrowers(store).where("user_id = 7").collect()} == {"b"}
