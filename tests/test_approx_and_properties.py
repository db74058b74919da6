"""Approximate reports against exact counts, store crash recovery, and the drop rules
against a plain-Python model on random inputs."""

import datetime as dt
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableworks.functions.expressions import parse_number
from tableworks.operators.merge import accept_per_drop, latest_per_key
from tableworks.plans import lending_reports, telemetry
from tableworks.sources.files import read_table
from tableworks.sources.store import TableStore


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    approx = telemetry.approx_active_devices_report(spark, sf001)
    exact = (
        readings.filter(F.col("timestamp").isNotNull() & F.col("device").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").start.alias("window_start"))
        .agg(F.count_distinct("device").alias("exact"))
    )
    rows = approx.join(exact, "window_start", "full").collect()
    assert rows and all(abs(r.approx_devices - r.exact) <= 0.05 * r.exact for r in rows)

    txns = read_table(spark, sf001, "loan_txns")
    approx = lending_reports.approx_distinct_borrowers_report(spark, sf001)
    exact = txns.filter(F.col("user_id").isNotNull()).groupBy("business_date").agg(
        F.count_distinct("user_id").alias("exact")
    )
    rows = approx.join(exact, "business_date", "full").collect()
    assert rows and all(abs(r.approx_borrowers - r.exact) <= 0.05 * r.exact for r in rows)


def test_approx_quantiles_rank_error(spark, sf0001):
    got = {(r.device, r.window_start): r for r in telemetry.approx_quantiles_report(spark, sf0001).collect()}
    readings = read_table(spark, sf0001, "readings")
    clean = (
        readings.select(*telemetry.READING_COLUMNS).distinct().dropna()
        .withColumn("v", parse_number(F.col("value")))
        .filter(F.col("v").isNotNull())
        .groupBy("device", F.window("timestamp", "1 hour").start.alias("window_start"))
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
    )
    groups = clean.collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.device, g.window_start)]
        n = len(g.vs)
        assert r.n_values == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(g.vs) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_store_hides_uncommitted_runs(spark, scratch):
    folder = os.path.join(scratch, "store")
    store = TableStore(spark, folder)
    schema = "k long, v string"
    store.begin("day-1")
    store.replace("t", spark.createDataFrame([(1, "a")], schema))
    store.commit()
    store.begin("day-2")
    store.replace("t", spark.createDataFrame([(1, "b"), (2, "c")], schema))
    store.append("log", spark.createDataFrame([(9, "x")], schema))
    store.abort()  # the run stops before its commit
    reopened = TableStore(spark, folder)
    struct = spark.createDataFrame([], schema).schema
    assert reopened.committed_runs() == ["day-1"]
    assert [tuple(r) for r in reopened.read("t", struct).collect()] == [(1, "a")]
    assert reopened.read_appended("log", struct).count() == 0
    # Re-running the stopped run rewrites its folders and then commits.
    reopened.begin("day-2")
    reopened.replace("t", spark.createDataFrame([(1, "b"), (2, "c")], schema))
    reopened.commit()
    assert sorted(tuple(r) for r in TableStore(spark, folder).read("t", struct).collect()) == [(1, "b"), (2, "c")]


ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 2), st.sampled_from(["a", "b", None])),
    min_size=0,
    max_size=12,
)


def _model(rows):
    """Plain-Python reading of the drop rules: per key, the latest drop whose rows
    for that key are all equal."""
    by_key_day = {}
    for key, day, value in rows:
        by_key_day.setdefault((key, day), set()).add(value)
    accepted = {kd: vals.pop() for kd, vals in by_key_day.items() if len(vals) == 1}
    latest = {}
    for (key, day), value in sorted(accepted.items()):
        latest[key] = (day, value)
    return sorted((k, d, v) for k, (d, v) in latest.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_drop_rules_match_model(spark, rows):
    base = dt.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(k, base + dt.timedelta(days=d), v) for k, d, v in rows],
        "k long, business_date date, v string",
    ).repartition(3)
    accepted, _ = accept_per_drop(df, ["k"])
    got = sorted(
        (r.k, (r.business_date - base).days, r.v) for r in latest_per_key(accepted, ["k"]).collect()
    )
    assert got == _model(rows)
