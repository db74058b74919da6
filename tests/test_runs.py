"""Per-day runs against a store agree with the one-pass replays, and reruns are no-ops."""

import os

from pyspark.sql import functions as F

from tableworks.plans import funds, funds_runs
from tableworks.sources.files import read_table
from tableworks.sources.store import TableStore


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_fund_runs_match_replay(spark, sf0001, scratch):
    reports = read_table(spark, sf0001, "nav_reports")
    days = funds_runs.fetch_dates(reports)[:4]
    store = TableStore(spark, os.path.join(scratch, "funds"))
    funds_runs.run_all(spark, reports, store, days)
    assert funds_runs.run_fetch_day(spark, reports, store, days[0]) is False
    got = store.read_appended(funds_runs.FACT, funds.FACT_SCHEMA)
    want = funds_runs.replayed_fact(reports, days[-1])
    assert _rows(got) == _rows(want)
    assert got.count() > 0
    # Ids handed out over several runs are consecutive from 1, never reused.
    for name, schema, col in (
        (funds_runs.CATEGORIES, funds.CATEGORY_SCHEMA, "category_id"),
        (funds_runs.SCHEMES, funds.SCHEME_SCHEMA, "scheme_id"),
    ):
        ids = sorted(r[col] for r in store.read(name, schema).collect())
        assert ids == list(range(1, len(ids) + 1))
    # The stored stage is laid out by record_date, so a date filter prunes folders.
    stage = store.read_appended(funds_runs.STAGE, funds.STAGE_SCHEMA)
    plan = stage.filter(F.col("record_date") == "2025-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "record_date" in plan


def test_fund_backfill_leaves_what_the_runs_leave(spark, sf0001, scratch):
    reports = read_table(spark, sf0001, "nav_reports")
    days = funds_runs.fetch_dates(reports)[:4]
    by_run, at_once = (TableStore(spark, os.path.join(scratch, name)) for name in ("by_run", "at_once"))
    funds_runs.run_all(spark, reports, by_run, days)
    funds_runs.backfill(spark, reports, at_once, days[:3])
    assert funds_runs.run_all(spark, reports, at_once, days) == days[3:]
    for name, schema in ((funds_runs.CATEGORIES, funds.CATEGORY_SCHEMA), (funds_runs.SCHEMES, funds.SCHEME_SCHEMA)):
        assert _rows(by_run.read(name, schema)) == _rows(at_once.read(name, schema))
    assert _rows(by_run.read_appended(funds_runs.FACT, funds.FACT_SCHEMA)) == _rows(
        at_once.read_appended(funds_runs.FACT, funds.FACT_SCHEMA)
    )


def test_reloading_the_same_reports_adds_nothing(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "reload"))
    first = _rows(funds_runs.store_fact(spark, sf0001, store))
    assert _rows(funds_runs.store_fact(spark, sf0001, store)) == first != []
