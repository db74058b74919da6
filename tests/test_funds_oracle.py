"""Fund-price loads over the sample reports agree with their reference SQL."""

import pytest

from tableworks.plans import funds
from tests.oracle import assert_same

CASES = [
    ("performance", funds.scheme_performance_report, funds.SCHEME_PERFORMANCE_SQL),
    ("lines", funds.report_lines_report, funds.REPORT_LINES_SQL),
    ("parse", funds.parsed_records_report, funds.PARSE_REPORT_SQL),
    ("clean", funds.clean_records_report, funds.CLEAN_RECORDS_SQL),
    ("stage", funds.stage_report, funds.LOAD_STAGE_SQL),
    ("categories", funds.categories_report, funds.DIM_CATEGORY_SQL),
    ("schemes", funds.schemes_report, funds.DIM_SCHEME_SQL),
    ("fact", funds.fact_report, funds.FACT_SQL),
    ("conflicts", funds.scheme_name_conflicts_report, funds.SCHEME_NAME_CONFLICTS_SQL),
    ("labels", funds.date_labels_report, funds.REPORT_DATE_LABEL_SQL),
    ("rejected", funds.rejected_records_report, funds.REJECTED_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    # The sample reports hold no record with a bad scheme code.
    assert n > 0 or name == "rejected"
