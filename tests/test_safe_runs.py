"""Runs that share a store, restart or come late lose nothing."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tableworks.functions.expressions import parse_integer, parse_number
from tableworks.operators.relational import new_rows, series
from tableworks.plans import  lending
from tableworks.plans.lending_model import LOAN_TXNS
from tableworks.sources.files import read_table
from tableworks.sources.sinks import write_csv_by
from tableworks.sources.store import TableStore
from tableworks.streaming import drops
from tableworks.streaming import telemetry as stream


def test_new_checkpoint_on_an_old_store_loads_new_files(spark, sf0001, scratch):
    txns = lending.read_entity(spark, sf0001, LOAN_TXNS)
    store = f"{scratch}/store"
    for part, days in (("a", F.col("business_date") < "2025-02-01"), ("b", F.col("business_date") >= "2025-02-01")):
        txns.where(days).coalesce(1).write.parquet(f"{scratch}/{part}")
        query = drops.start_ledger_stream(spark, f"{scratch}/{part}", TableStore(spark, store), f"{scratch}/checkpoint-{part}")
        query.processAllAvailable()
        query.stop()
    got = drops.stored_ledger(TableStore(spark, store))
    want = lending.ledger_current(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_an_unreadable_catalog_is_no_empty_store(spark, scratch):
    assert TableStore(spark, f"{scratch}/none").committed_runs() == []
    os.makedirs(f"{scratch}/bad/_catalog")
    with open(f"{scratch}/bad/_catalog/x.parquet", "w") as f:
        f.write("no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        TableStore(spark, f"{scratch}/bad")


def test_one_fast_clock_leaves_other_windows_open(spark, scratch):
    # Made-up readings: device b stamps one of its own years ahead.
    at = lambda minute: dt.datetime(2024, 3, 1, 0, 0) + dt.timedelta(minutes=minute)
    rows = [(at(1), "GEN_W", "1", "a", at(2)), (dt.datetime(2030, 1, 1), "GEN_W", "9", "b", at(3)), (at(4), "GEN_W", "3", "a", at(40)), (at(600), "GEN_W", "5", "a", at(601)), (at(900), "GEN_W", "5", "a", at(901))]
    for n, row in enumerate(rows):
        path = f"{scratch}/landing/part-{n}"
        spark.createDataFrame([row], stream.READING_SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*"):
            os.utime(f, (1_700_000_000 + n, 1_700_000_000 + n))
    query = stream.start_rollup_stream(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    first = stream.read_rollup(spark, f"{scratch}/out").where("device = 'a'").orderBy("window_start").first()
    assert (first.n_values, first.avg_value) == (2, 2.0)


def test_series_has_one_type_and_may_be_empty(spark):
    assert series(spark, 5, 3).count() == 0
    assert series(spark, 1, 3).dtypes == series(spark, 1, 1000).dtypes == [("nums", "bigint")]


def test_a_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("5\n",), ("5",), (" 5 ",)], "t string")
    assert [tuple(r) for r in df.select(parse_number(F.col("t")), parse_integer(F.col("t"))).collect()] == [(None, None), (5.0, 5), (5.0, 5)]


def test_files_do_not_grow_with_tasks(spark, scratch):
    rows = spark.range(4000).select(F.concat(F.lit("d"), F.col("id") % 5).alias("device"), "id").repartition(40)
    write_csv_by(rows, f"{scratch}/csv", "device")
    assert len(glob.glob(f"{scratch}/csv/device=*/part-*")) <= 5 + 8


def test_adding_to_a_large_table_does_not_shuffle_it(spark, scratch):
    spark.range(200_000).withColumnRenamed("id", "k").write.parquet(f"{scratch}/large")
    spark.createDataFrame([(5,), (300_000,), (None,)], "k long").write.parquet(f"{scratch}/some")
    found = new_rows(spark.read.parquet(f"{scratch}/some"), spark.read.parquet(f"{scratch}/large"), ["k"])
    assert {r.k for r in found.collect()} == {300_000, None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
