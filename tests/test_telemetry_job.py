"""The whole telemetry job on a small made-up landing folder: what it returns and what
it writes."""

import datetime as dt
import glob
import os

from tableworks.plans import telemetry
from tableworks.sources.sinks import write_csv

T = dt.datetime


def test_batch_job_outputs(spark, scratch):
    # Made-up turbine readings, with a repeat, an empty value and a bad value.
    rows = [
        (T(2024, 3, 1, 0, 1), "GEN_W", "10", "d1"),
        (T(2024, 3, 1, 0, 1), "GEN_W", "10", "d1"),
        (T(2024, 3, 1, 0, 2), "GEN_W", "", "d1"),
        (T(2024, 3, 1, 0, 3), "GEN_W", "err", "d2"),
        (T(2024, 3, 1, 0, 4), None, "5", "d2"),
    ]
    landing = os.path.join(scratch, "landing")
    write_csv(spark.createDataFrame(rows, telemetry.LANDING_SCHEMA), landing)
    out = os.path.join(scratch, "out")

    result = telemetry.run_batch(spark, os.path.join(landing, "*.csv"), out)
    got = {(r.null_status, r.device): r for r in result.collect()}
    assert set(got) == {("with-nulls", "d1"), ("with-nulls", "d2"), ("without-nulls", "d1"), ("without-nulls", "d2")}
    assert got[("with-nulls", "d1")].WTUR1_W_Avg == 10.0
    assert got[("without-nulls", "d2")].WTUR1_W_Avg is None

    # One header-less CSV folder per device for each rollup.
    for status in ("with-nulls", "without-nulls"):
        folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, status, "device=*")))
        assert folders == ["device=d1", "device=d2"]
        first_line = open(glob.glob(os.path.join(out, status, "device=d1", "*.csv"))[0]).readline()
        assert not first_line.startswith("timestamp")

    counts = spark.read.parquet(os.path.join(out, "cleaning_counts")).first()
    assert (counts.rows_raw, counts.rows_deduplicated, counts.rows_complete) == (5, 4, 3)
    quarantined = sorted(r.value for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert quarantined == ["", "err"]
    series = spark.read.parquet(os.path.join(out, "device_series"))
    assert series.count() == 4 and set(series.columns) == {"device", "null_status", "timestamp", "mean"}

    # Running again replaces the earlier output instead of adding to it.
    telemetry.run_batch(spark, os.path.join(landing, "*.csv"), out)
    assert telemetry.read_rollup_csv(spark, os.path.join(out, "with-nulls")).count() == 2


def made_up_readings(spark):
    """Invented readings with repeats, missing fields and values that are no numbers."""
    at = lambda minute: T(2024, 3, 1) + dt.timedelta(minutes=minute)
    rows = [(at(m), v, t, d) for m in (0, 3, 12) for v in ("GEN_W", None) for t in ("1", "2.5", "x", None) for d in ("a", "b", None)]
    rows += [(at(30), None, "4", "a"), (at(50), "GEN_W", "x", "b"), (None, "GEN_W", "7", "a"), rows[0]]
    return spark.createDataFrame(rows, telemetry.LANDING_SCHEMA)


def test_one_pass_gives_both_rollups(spark):
    readings = made_up_readings(spark)
    both = telemetry.both_rollups(telemetry.deduplicate(readings))
    rounded = lambda df: sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect())
    for status, drop_nulls in (("with-nulls", False), ("without-nulls", True)):
        assert rounded(both.where(both.null_status == status).drop("null_status")) == rounded(telemetry.rollup(readings, drop_nulls=drop_nulls))


def test_counting_combines_evenly_dealt_readings(spark):
    counts = telemetry.cleaning_counts(made_up_readings(spark))
    assert tuple(counts.first()) == (76, 75, 19)
    assert "REBALANCE" in counts._jdf.queryExecution().executedPlan().toString()
