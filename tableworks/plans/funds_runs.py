"""Daily fund-price warehouse loads: one run per fetch date, and a set-based replay.

``run_fetch_day`` loads the reports fetched on one date through a ``TableStore``:
records with no scheme code go to the quarantine, the stage gains the first arrival
of each new (scheme_code, record_date), the category and scheme dimensions gain the
new keys with consecutive ids above the current maximum, and the fact gains rows for
new (scheme_id, record_date). Stage and fact are laid out by ``record_date``. A
committed fetch date is skipped when run again.

``replayed_fact`` computes the fact that ``run_all`` leaves behind in one pass: a key's
id is its rank by (first fetch date it entered the stage, key), and a scheme's
attributes come from its first run's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.merge import assign_ids, same_partitions
from tableworks.plans import funds
from tableworks.session import as_date, new_run_dir, use_utc
from tableworks.sources.files import read_table
from tableworks.sources.store import TableStore, empty_like

STAGE = "nav_stage"
CATEGORIES = "nav_categories"
SCHEMES = "nav_schemes"
FACT = "nav_fact"
REJECTED = "nav_rejected"


def reports_fetched_on(reports: DataFrame, day: dt.date) -> DataFrame:
    """Reports whose ``fetched_at`` falls on ``day`` (a range filter the scan can use)."""
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    return reports.filter((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))


def fetch_dates(reports: DataFrame) -> list[dt.date]:
    """Distinct fetch dates, ascending (one value per day reaches the driver)."""
    rows = reports.select(F.to_date("fetched_at").alias("d")).distinct().collect()
    return sorted(r.d for r in rows if r.d is not None)


def run_fetch_day(spark: SparkSession, reports: DataFrame, store: TableStore, day: dt.date | str) -> bool:
    """Load one fetch date's reports; False when that date was already loaded."""
    use_utc(spark)
    day = as_date(day)
    # The prefix keeps the run apart from other pipelines' runs in the same store.
    key = f"funds-{day.isoformat()}"
    if store.is_committed(key):
        return False
    store.begin(key)
    try:
        records = funds.records_from_reports(reports_fetched_on(reports, day))
        stage = same_partitions(store.read_appended(STAGE, funds.STAGE_SCHEMA), records, "record_date")
        # The quarantine and the stage are independent writes: run them concurrently.
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [
                pool.submit(store.append, REJECTED, funds.rejected_records(records)),
                pool.submit(
                    store.append, STAGE, funds.stage_rows(stage, records), partition_by="record_date"
                ),
            ]
            for w in writes:
                w.result()
        added = store.read_run(STAGE, funds.STAGE_SCHEMA)
        categories = store.read(CATEGORIES, funds.CATEGORY_SCHEMA)
        categories = store.replace(
            CATEGORIES, categories.unionByName(funds.new_categories(categories, added))
        )
        schemes = store.read(SCHEMES, funds.SCHEME_SCHEMA)
        schemes = store.replace(
            SCHEMES, schemes.unionByName(funds.new_schemes(schemes, added, categories))
        )
        fact = same_partitions(store.read_appended(FACT, funds.FACT_SCHEMA), added, "record_date")
        store.append(FACT, funds.fact_rows(fact, added, categories, schemes), partition_by="record_date")
        store.commit()
    except BaseException:
        store.abort()
        raise
    return True


def run_all(spark: SparkSession, reports: DataFrame, store: TableStore, days: Iterable[dt.date] | None = None):
    """Load every fetch date not yet loaded, in ascending order."""
    applied = []
    for day in sorted(days) if days is not None else fetch_dates(reports):
        if run_fetch_day(spark, reports, store, day):
            applied.append(day)
    return applied


def replayed_fact(reports: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The fact after loading every fetch date (up to ``until``) in order, in one pass."""
    return replayed_tables(reports, until)[FACT]


def replayed_tables(reports: DataFrame, until: dt.date | None = None) -> dict[str, DataFrame]:
    """Stage, dimensions and fact as loading every fetch date in order leaves them."""
    if until is not None:
        reports = reports.filter(F.to_date("fetched_at") <= F.lit(until))
    spark = reports.sparkSession
    empty_stage = empty_like(spark, funds.STAGE_SCHEMA)
    stage = funds.stage_rows(empty_stage, funds.records_from_reports(reports)).withColumn(
        "_run", F.to_date("fetched_at")
    ).checkpoint()
    cat_first = stage.groupBy("mutual_fund_category").agg(F.min("_run").alias("_run"))
    categories = assign_ids(
        empty_like(spark, funds.CATEGORY_SCHEMA), cat_first, "mutual_fund_category",
        "category_id", order_by=["_run", "mutual_fund_category"],
    )
    code_first = stage.groupBy("scheme_code").agg(F.min("_run").alias("_first"))
    first_rows = stage.join(code_first, "scheme_code").filter(F.col("_run") == F.col("_first"))
    attrs = first_rows.groupBy("scheme_code", "_first").agg(
        F.min_by(
            F.struct("mutual_fund_category", "mutual_fund_name", "scheme_name"),
            F.struct("record_date", *funds.ARRIVAL),
        ).alias("_a")
    )
    ids = assign_ids(
        empty_like(spark, funds.SCHEME_SCHEMA), code_first.withColumnRenamed("_first", "_run"),
        "scheme_code", "scheme_id", order_by=["_run", "scheme_code"],
    )
    schemes = (
        attrs.join(ids, "scheme_code")
        .join(categories, F.col("_a.mutual_fund_category") == F.col("mutual_fund_category"))
        .select(
            "scheme_id", "category_id", F.col("_a.mutual_fund_name").alias("mutual_fund_name"),
            "scheme_code", F.col("_a.scheme_name").alias("scheme_name"),
        )
    )
    stage = stage.drop("_run")
    fact = funds.fact_rows(empty_like(spark, funds.FACT_SCHEMA), stage, categories, schemes)
    return {STAGE: stage, CATEGORIES: categories, SCHEMES: schemes, FACT: fact}


def backfill(spark: SparkSession, reports: DataFrame, store: TableStore, days: Iterable[dt.date]) -> None:
    """Load the reports of ``days`` into an empty store at once, leaving what their runs would.

    All dates count as loaded afterwards, so the next one goes through ``run_fetch_day``.
    """
    use_utc(spark)
    if store.committed_runs():
        raise ValueError("only an empty store can be filled at once; load later dates with run_fetch_day")
    days = sorted(days)
    keys = [f"funds-{day.isoformat()}" for day in days]
    reports = reports.filter(F.to_date("fetched_at") <= F.lit(days[-1]))
    tables = replayed_tables(reports)
    store.begin(keys[-1])
    try:
        with ThreadPoolExecutor(max_workers=5) as pool:
            writes = [pool.submit(store.replace, name, tables[name]) for name in (CATEGORIES, SCHEMES)]
            writes += [pool.submit(store.append, name, tables[name], "record_date") for name in (STAGE, FACT)]
            rejected = funds.rejected_records(funds.records_from_reports(reports))
            writes.append(pool.submit(store.append, REJECTED, rejected))
            for write in writes:
                write.result()
        store.commit(covers=keys)
    except BaseException:
        store.abort()
        raise


def _opened(spark: SparkSession, store: TableStore | None) -> TableStore:
    use_utc(spark)
    return store or TableStore(spark, new_run_dir(spark, "funds"))


def daily_run_report(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Bring a store up to date with every fetched report; returns the stored fact.

    An empty store takes the history in one pass and only the last fetch date as a run; one
    that holds dates already resumes after them.
    """
    store = _opened(spark, store)
    reports = read_table(spark, root, "nav_reports")
    days = fetch_dates(reports)
    if len(days) > 2 and not store.committed_runs():
        backfill(spark, reports, store, days[:-1])
    run_all(spark, reports, store, days)
    return store.read_appended(FACT, funds.FACT_SCHEMA)


def store_stage(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Add to the stage the (scheme code, date) pairs it lacks; returns the whole stage."""
    store = _opened(spark, store)
    records = funds.records_from_reports(read_table(spark, root, "nav_reports"))
    added = funds.stage_rows(store.read_appended(STAGE, funds.STAGE_SCHEMA), records)
    store.publish("stage", {}, {STAGE: added}, "record_date")
    return store.read_appended(STAGE, funds.STAGE_SCHEMA).select(*funds.STAGE_COLUMNS)


def store_fact(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load stage, dimensions and fact from every report; returns the whole fact."""
    store = _opened(spark, store)
    store_stage(spark, root, store)
    stage = store.read_appended(STAGE, funds.STAGE_SCHEMA)
    categories = store.read(CATEGORIES, funds.CATEGORY_SCHEMA)
    categories = categories.unionByName(funds.new_categories(categories, stage))
    categories = store.publish("categories", {CATEGORIES: categories})[CATEGORIES]
    schemes = store.read(SCHEMES, funds.SCHEME_SCHEMA)
    schemes = schemes.unionByName(funds.new_schemes(schemes, stage, categories))
    schemes = store.publish("schemes", {SCHEMES: schemes})[SCHEMES]
    added = funds.fact_rows(store.read_appended(FACT, funds.FACT_SCHEMA), stage, categories, schemes)
    store.publish("fact", {}, {FACT: added}, "record_date")
    return store.read_appended(FACT, funds.FACT_SCHEMA)
