"""Plan checks: no Python evaluation, single scans, pushed-down filters, and results
that do not depend on how the input is partitioned."""

import re

import pytest

from tableworks.plans import funds, lending, lending_reports, telemetry
from tableworks.plans.lending_model import BORROWERS
from tableworks.sources.files import read_table
from tests.test_funds_oracle import CASES as FUND_CASES
from tests.test_lending_oracle import CASES as LENDING_CASES
from tests.test_reports_oracle import CASES as REPORT_CASES
from tests.test_telemetry_oracle import CASES as TELEMETRY_CASES

ALL = LENDING_CASES + REPORT_CASES + TELEMETRY_CASES + FUND_CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job,sql", ALL, ids=[c[0] for c in ALL])
def test_no_python_evaluation(spark, sf0001, name, job, sql):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_balances_scan_each_table_once(spark, sf0001):
    plan = _plan(lending.balances_report(spark, sf0001))
    scanned = re.findall(r"/([a-z_]+)\.parquet", plan)
    assert sorted(set(scanned)) == ["loan_offers", "loan_txns", "user_loans"]
    assert all(scanned.count(t) == 1 for t in set(scanned))


def test_dated_scan_pushes_the_date(spark, sf0001):
    plan = _plan(lending_reports.scan_business_date(spark, sf0001))
    assert "EqualTo(business_date,2025-02-14)" in plan


def test_rollup_reads_four_columns(spark, sf0001):
    plan = _plan(telemetry.rollup_with_nulls_report(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["device", "timestamp", "value", "variable"]


def _rows(df):
    # Doubles are rounded: sums of doubles depend on the order rows are combined in.
    def norm(v):
        return f"{v:.9g}" if isinstance(v, float) else str(v)

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = read_table(spark, sf0001, "borrowers")
    one, _ = lending.current_table(raw.repartition(1), BORROWERS, "2025-03-31 00:00:00")
    many, _ = lending.current_table(raw.repartition(7, "business_date"), BORROWERS, "2025-03-31 00:00:00")
    assert _rows(one) == _rows(many)

    readings = read_table(spark, sf0001, "readings")
    assert _rows(telemetry.rollup(readings.repartition(1))) == _rows(telemetry.rollup(readings.repartition(9)))

    reports = read_table(spark, sf0001, "nav_reports")
    assert _rows(funds.records_from_reports(reports.repartition(1))) == _rows(
        funds.records_from_reports(reports.repartition(5))
    )
