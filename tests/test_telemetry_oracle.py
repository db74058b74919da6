"""Telemetry reports over the sample tables agree with their reference SQL."""

import pytest

from tableworks.plans import telemetry as tm
from tests.oracle import assert_same

CASES = [
    ("power_curve", tm.power_curve_report, tm.POWER_CURVE_SQL),
    ("with_nulls", tm.rollup_with_nulls_report, tm.ROLLUP_WITH_NULLS_SQL),
    ("without_nulls", tm.rollup_without_nulls_report, tm.ROLLUP_WITHOUT_NULLS_SQL),
    ("hourly", tm.rollup_hourly_report, tm.ROLLUP_HOURLY_SQL),
    ("by_variable", tm.rollup_by_variable_report, tm.ROLLUP_BY_VARIABLE_SQL),
    ("preview", tm.preview_report, tm.PREVIEW_SQL),
    ("series", tm.device_series_report, tm.DEVICE_SERIES_SQL),
    ("counts", tm.cleaning_counts_report, tm.CLEANING_COUNTS_SQL),
    ("devices", tm.devices_report, tm.DEVICES_SQL),
    ("failures", tm.parse_failures_report, tm.PARSE_FAILURES_SQL),
    ("kinds", tm.value_kinds_report, tm.VALUE_KINDS_SQL),
    ("export", tm.export_by_device_report, tm.ROLLUP_WITH_NULLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_late_readings_match_reference_sql(spark, sf001):
    from tableworks.streaming import telemetry as stream

    assert assert_same(stream.late_readings_report(spark, sf001), sf001, stream.LATE_READINGS_SQL) > 0
