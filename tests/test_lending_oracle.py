"""Lending jobs over the sample tables agree with their reference SQL."""

import pytest

from tableworks.plans import lending
from tests.oracle import assert_same

CASES = [
    ("users", lending.users_current, lending.USERS_CURRENT_SQL),
    ("kyc", lending.kyc_current, lending.KYC_CURRENT_SQL),
    ("offers", lending.offers_current, lending.OFFERS_CURRENT_SQL),
    ("user_loans", lending.user_loans_current, lending.USER_LOANS_CURRENT_SQL),
    ("ledger", lending.ledger_current, lending.TRANSACTIONS_LEDGER_SQL),
    ("totals", lending.ledger_totals_report, lending.LEDGER_TOTALS_SQL),
    ("balances", lending.balances_report, lending.LOAN_BALANCES_SQL),
    ("defaulters", lending.defaulters_report, lending.LOAN_DEFAULTERS_SQL),
    ("resolved", lending.resolved_defaulters_report, lending.RESOLVED_DEFAULTERS_SQL),
    ("applied", lending.resolutions_applied_report, lending.RESOLUTIONS_APPLIED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0


def test_initial_load_matches_reference_sql(spark, sf001):
    from tableworks.plans import lending_history

    assert assert_same(lending_history.initial_balances(spark, sf001), sf001, lending.INITIAL_LOAD_SQL) > 0
