"""Lending jobs store their tables, and running them again changes nothing."""

import os

import pytest

from tableworks.plans import lending, lending_jobs
from tableworks.plans.lending_model import LOAN_TXNS, QUARANTINE_SCHEMA
from tableworks.sources.store import TableStore
from tests.oracle import assert_same


def _rows(df, *drop):
    df = df.drop(*drop)
    return sorted(tuple(str(v) for v in r) for r in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize(
    "job",
    [
        lending_jobs.store_users, lending_jobs.store_ledger, lending_jobs.store_first_balances,
        lending_jobs.store_resolved, lending_jobs.store_checked_rows, lending_jobs.store_defaulters_by_date,
    ],
)
def test_a_second_run_changes_nothing(spark, sf0001, scratch, job):
    store = TableStore(spark, os.path.join(scratch, "jobs"))
    first = _rows(job(spark, sf0001, store))
    assert first
    assert _rows(job(spark, sf0001, TableStore(spark, store.root))) == first


def test_rejected_rows_are_stored(spark, odd, scratch):
    store = TableStore(spark, os.path.join(scratch, "quarantine"))
    lending_jobs.store_kyc(spark, odd, store)
    stored = store.read("kyc_checks_quarantine", QUARANTINE_SCHEMA)
    _, rejected = lending.accepted_rows(lending.read_entity(spark, odd, lending.KYC_CHECKS), lending.KYC_CHECKS)
    assert _rows(stored) == _rows(rejected) != []


def test_conflicting_replays_are_skipped_not_quarantined(spark):
    def txn(key, amount, day):
        return f"select {key}L transaction_id, 1L user_id, 1L loan_id, cast({amount} as decimal(10,2)) amount, " \
            f"'Repay' transaction_type, timestamp_ntz'2025-01-01' transaction_date, date'{day}' business_date"

    rows = [txn(1, 5, "2025-01-01"), txn(1, 6, "2025-01-02"), txn(1, 7, "2025-01-02"), txn(2, 1, "2025-01-02"), txn(2, 2, "2025-01-02")]
    ledger, rejected = lending.ledger_table(spark.sql(" union all ".join(rows)).select(*LOAN_TXNS.schema.fieldNames()))
    assert [(r.transaction_id, r.amount) for r in ledger.collect()] == [(1, 5)]
    assert [r.row_key for r in rejected.collect()] == ["2", "2"]


def test_borrower_history(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(lending_jobs.store_borrower_history(spark, root), root, lending_jobs.BORROWER_HISTORY_SQL) > 0
