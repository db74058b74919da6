"""Lending reports, movie answers and staff queries agree with their reference SQL."""

import pytest

from tableworks.plans import lending_reports as lr
from tableworks.plans import movies, staff
from tests.oracle import assert_same

CASES = [
    ("vintages", lr.vintage_repayment_report, lr.VINTAGE_REPAYMENT_SQL),
    ("connected", lr.connected_borrowers_report, lr.CONNECTED_BORROWERS_SQL),
    ("column_rules", lr.check_column_rules_report, lr.CHECK_COLUMN_RULES_SQL),
    ("duplicate_keys", lr.duplicate_keys_report, lr.DUPLICATE_KEYS_SQL),
    ("orphans", lr.orphan_rows_report, lr.ORPHAN_ROWS_SQL),
    ("executive_names", lr.executive_defaulter_names_report, lr.EXECUTIVE_DEFAULTER_NAMES_SQL),
    ("loan_ids", lr.user_loan_ids_report, lr.USER_LOAN_IDS_SQL),
    ("not_in", lr.borrowers_not_in_resolutions_report, lr.BORROWERS_NOT_IN_RESOLUTIONS_SQL),
    ("not_in_null_aware", lr.borrowers_not_in_resolutions_null_aware_report,
     lr.BORROWERS_NOT_IN_RESOLUTIONS_NULL_AWARE_SQL),
    ("new_keys", lr.new_keys_in_drop, lr.NEW_KEYS_IN_DROP_SQL),
    ("scan_date", lr.scan_business_date, lr.SCAN_BUSINESS_DATE_SQL),
    ("top_rater", movies.top_rater_report, movies.TOP_RATER_SQL),
    ("top_movie", movies.top_movie_in_month_report, movies.TOP_MOVIE_IN_MONTH_SQL),
    ("results", movies.rating_results_report, movies.RATING_RESULTS_SQL),
    ("each_month", movies.top_movie_each_month_report, movies.TOP_MOVIE_EACH_MONTH_SQL),
    ("with_manager", staff.with_manager_report, staff.WITH_MANAGER_SQL),
    ("avg_salary", staff.avg_salary_report, staff.AVG_SALARY_UNDER_MANAGER_SQL),
    ("chain", staff.reporting_chain_report, staff.REPORTING_CHAIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    if name != "not_in_null_aware":
        assert n > 0


def test_quarantine_summary_matches_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(lr.quarantine_summary(spark, root), root, lr.QUARANTINE_SUMMARY_SQL) > 0
