"""Every job with reference SQL also agrees with it on the odd copy of the tables
(nulls, repeated rows, repeated keys)."""

import pytest

from tests.oracle import assert_same
from tests.test_funds_oracle import CASES as FUND_CASES
from tests.test_lending_oracle import CASES as LENDING_CASES
from tests.test_reports_oracle import CASES as REPORT_CASES
from tests.test_telemetry_oracle import CASES as TELEMETRY_CASES

ALL = LENDING_CASES + REPORT_CASES + TELEMETRY_CASES + FUND_CASES


@pytest.mark.parametrize("name,job,sql", ALL, ids=[c[0] for c in ALL])
def test_odd_tables_match_reference_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)
