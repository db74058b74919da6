"""Lending ledger: current entity tables, ledger, balances, defaulters and resolutions.

All functions are DataFrame -> DataFrame. The ``*_table`` builders apply every drop
at once with the daily rules (latest accepted drop wins for keyed tables, first
accepted drop wins in the ledger), which gives the same table as applying the drops
one by one; ``lending_runs`` applies them one business date at a time against a
stored version.

Plan shape at scale: every keyed step is a grouped aggregate (partial, map-side) on
its key, and the balance join runs on ``loan_id`` with the ledger totals already
partitioned by it, so the largest input (the ledger) is scanned once and shuffled
once, pre-aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.merge import accept_per_drop, earliest_per_key, latest_per_key
from tableworks.operators.quality import broken_rules
from tableworks.plans.lending_model import (
    BALANCE_COLUMNS,
    BALANCE_STATUSES,
    BORROWERS,
    KYC_CHECKS,
    KYC_COLUMNS,
    LEDGER_COLUMNS,
    LOAN_OFFERS,
    LOAN_TXNS,
    OFFERS_COLUMNS,
    RESOLUTIONS,
    USER_LOANS,
    USER_LOANS_COLUMNS,
    USERS_COLUMNS,
    Entity,
)
from tableworks.session import as_date, ts_literal, use_utc
from tableworks.sources.files import read_parquet

DEFAULT_AS_OF = "2025-03-31"


def default_run_ts(as_of: dt.date | str) -> dt.datetime:
    """Runs are stamped with their as-of date at midnight unless a time is given."""
    day = as_date(as_of)
    return dt.datetime(day.year, day.month, day.day)


# ---------------------------------------------------------------------------
# Reading and validation


def read_entity(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """All drops of one entity, under its declared schema."""
    return read_parquet(spark, f"{root.rstrip('/')}/{entity.name}.parquet", entity.schema)


def quarantine_rows(rows: DataFrame, entity: Entity, rules: Column) -> DataFrame:
    """Rows set aside, in the common quarantine layout.

    ``row_key`` is the table's first column as text (empty when null) and ``row`` the
    whole raw row as JSON, so one quarantine table serves every entity.
    """
    raw_cols = [c for c in entity.schema.fieldNames()]
    first = raw_cols[0]
    return rows.select(
        F.lit(entity.name).alias("entity"),
        F.col("business_date"),
        F.coalesce(F.col(first).cast("string"), F.lit("")).alias("row_key"),
        rules.alias("rules"),
        F.to_json(F.struct(*raw_cols)).alias("row"),
    )


def validate(raw: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into rows that may enter the table and quarantined rejects."""
    flagged = raw.withColumn("_rules", broken_rules(entity.valid_rules))
    valid = flagged.filter(F.size("_rules") == 0).drop("_rules")
    rejected = quarantine_rows(
        flagged.filter(F.size("_rules") > 0).dropDuplicates(), entity, F.col("_rules")
    )
    return valid, rejected


def accepted_rows(raw: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Valid rows, one per key and drop, and the quarantine (invalid and conflicting)."""
    valid, rejected = validate(raw, entity)
    accepted, conflicts = accept_per_drop(valid, entity.keys)
    conflict_rows = quarantine_rows(conflicts, entity, F.array(F.lit("conflict")))
    return accepted, rejected.unionByName(conflict_rows)


# ---------------------------------------------------------------------------
# Row preparation per entity (applied to accepted rows)


def stamp(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Stamp every row with the run's ``updated_at``."""
    return df.withColumn("updated_at", ts_literal(run_ts))


def prepare_users(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Derive ``account_status`` ('Active' while no closing date, even a future one
    makes it 'Deleted') and keep only the date of the closing time."""
    return stamp(
        df.withColumn(
            "account_status",
            F.when(F.col("account_closed_date").isNull(), F.lit("Active")).otherwise(F.lit("Deleted")),
        ).withColumn("account_closed_date", F.to_date("account_closed_date")),
        run_ts,
    ).select(*USERS_COLUMNS, "business_date")


def prepare_kyc(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    return stamp(df, run_ts).select(*KYC_COLUMNS, "business_date")


def prepare_offers(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    return stamp(df, run_ts).select(*OFFERS_COLUMNS, "business_date")


def prepare_user_loans(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    return stamp(df, run_ts).select(*USER_LOANS_COLUMNS, "business_date")


PREPARE: dict[str, Callable[[DataFrame, dt.datetime | str], DataFrame]] = {
    BORROWERS.name: prepare_users,
    KYC_CHECKS.name: prepare_kyc,
    LOAN_OFFERS.name: prepare_offers,
    USER_LOANS.name: prepare_user_loans,
}


# ---------------------------------------------------------------------------
# Current tables from all drops


def current_table(
    raw: DataFrame, entity: Entity, run_ts: dt.datetime | str
) -> tuple[DataFrame, DataFrame]:
    """The keyed table after applying every drop in business-date order.

    Per key, the row of its latest accepted drop wins whole; a drop with two different
    rows for a key is quarantined for that key and the key keeps its earlier state.
    Returns ``(table, quarantine)``; the table keeps the ``business_date`` of each row.
    """
    accepted, quarantine = accepted_rows(raw, entity)
    latest = latest_per_key(accepted, entity.keys)
    return PREPARE[entity.name](latest, run_ts), quarantine


def ledger_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The append-only ledger after every drop: the first accepted drop of each
    transaction id wins, so replays in later drops change nothing."""
    accepted, quarantine = accepted_rows(raw, LOAN_TXNS)
    ledger = earliest_per_key(accepted, LOAN_TXNS.keys).select(*LEDGER_COLUMNS)
    return ledger, without_known(quarantine, ledger)


def without_known(quarantine: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger's quarantine without conflicting rows of ids that an earlier drop settled:
    those are replays, which are skipped whatever they hold."""
    conflict = F.array_contains("rules", "conflict")
    ids = quarantine.filter(conflict).select("row_key")
    settled = ledger.select(
        F.col("transaction_id").cast("string").alias("row_key"), F.col("business_date").alias("_first")
    ).join(ids, "row_key", "left_semi")
    late = (quarantine["row_key"] == settled["row_key"]) & (F.col("_first") < quarantine["business_date"])
    return quarantine.join(settled, late & conflict, "left_anti")


def valid_resolutions(raw: DataFrame) -> DataFrame:
    valid, _ = validate(raw, RESOLUTIONS)
    return valid


# ---------------------------------------------------------------------------
# Balances, defaulters and resolutions


def ledger_totals(ledger: DataFrame, borrow: str = "Borrow", repay: str = "Repay") -> DataFrame:
    """Per loan, exact decimal sums of borrowed and repaid amounts (0.00 when none).

    One conditional aggregate, so the ledger is scanned once for both sums.
    """
    def total(kind: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))),
            F.lit(0),
        ).cast("decimal(15,2)")

    return ledger.groupBy("loan_id").agg(
        total(borrow).alias("total_borrow"), total(repay).alias("total_repayment")
    )


def due_date(approved: Column, tenure: Column) -> Column:
    """Approval date plus tenure x 30 days (not calendar months)."""
    return F.date_add(F.to_date(approved), (tenure * F.lit(30)).cast("int"))


def days_past_due(due: Column, balance: Column, as_of: Column) -> Column:
    """Days from due date to ``as_of`` when that is >= 0 and the balance is >= 0,
    otherwise 0 (also when the due date is null)."""
    days = F.datediff(as_of, due)
    return F.when((days >= 0) & (balance >= 0), days).otherwise(F.lit(0)).cast("int")


def loan_balances(
    user_loans: DataFrame,
    offers: DataFrame,
    totals: DataFrame,
    as_of: dt.date | str,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Balance snapshot of every Approved or Active user loan that has an offer.

    ``loan_amount`` is the offer's total, ``remaining_balance`` that minus repayments
    (borrowing does not change it; overpaying makes it negative).
    """
    run_ts = run_ts if run_ts is not None else default_run_ts(as_of)
    loans = user_loans.filter(F.col("status").isin(list(BALANCE_STATUSES))).select(
        "loan_id", "user_id", "approved_date"
    )
    joined = loans.join(offers.select("loan_id", "tenure", "total_amount"), "loan_id").join(
        totals, "loan_id", "left"
    )
    zero = F.lit(0).cast("decimal(15,2)")
    loan_amount = F.col("total_amount").cast("decimal(15,2)")
    repaid = F.coalesce(F.col("total_repayment"), zero)
    remaining = (loan_amount - repaid).cast("decimal(15,2)")
    due = due_date(F.col("approved_date"), F.col("tenure"))
    day = as_date(as_of)
    return joined.select(
        "loan_id",
        "user_id",
        loan_amount.alias("loan_amount"),
        due.alias("due_date"),
        F.coalesce(F.col("total_borrow"), zero).alias("total_borrow"),
        repaid.alias("total_repayment"),
        remaining.alias("remaining_balance"),
        days_past_due(due, remaining, F.lit(day)).alias("days_past_due"),
        ts_literal(run_ts).alias("updated_at"),
    )


def defaulters(balances: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Balance rows past due with money still owed (before any resolution)."""
    out = balances.filter((F.col("days_past_due") > 0) & (F.col("remaining_balance") > 0))
    stamped = F.col("updated_at") if run_ts is None else ts_literal(run_ts)
    return out.select(
        F.col("user_id").alias("defaulter_id"),
        "loan_id",
        "loan_amount",
        "remaining_balance",
        "days_past_due",
        stamped.alias("updated_at"),
    )


def resolved_defaulters(defaulters_df: DataFrame, resolutions: DataFrame) -> DataFrame:
    """(defaulter_id, loan_id) of defaulted loans whose borrower has a resolution
    marked exactly 'Yes'. One resolution covers all that borrower's defaulted loans;
    a semi-join, so repeated 'Yes' rows cannot duplicate a pair."""
    yes = resolutions.filter(
        (F.col("is_resolved") == "Yes") & F.col("defaulter_id").isNotNull()
    ).select("defaulter_id")
    return defaulters_df.join(yes, "defaulter_id", "left_semi").select("defaulter_id", "loan_id")


def apply_resolutions(balances: DataFrame, resolved: DataFrame) -> DataFrame:
    """Set ``remaining_balance`` to 0 for resolved (defaulter_id, loan_id) pairs; every
    other column, ``days_past_due`` included, is unchanged."""
    pairs = (
        resolved.select(F.col("defaulter_id").alias("user_id"), "loan_id")
        .dropDuplicates()
        .withColumn("_resolved", F.lit(True))
    )
    out = balances.join(pairs, ["loan_id", "user_id"], "left").withColumn(
        "remaining_balance",
        F.when(F.col("_resolved"), F.lit(0).cast("decimal(15,2)")).otherwise(F.col("remaining_balance")),
    )
    return out.select(*BALANCE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of lending tables (one Parquet table per entity, all drops)


def _raw(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    use_utc(spark)
    return read_entity(spark, root, entity)


def users_current(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Borrower table after every drop, with account status and run stamp."""
    table, _ = current_table(_raw(spark, root, BORROWERS), BORROWERS, run_ts or default_run_ts(DEFAULT_AS_OF))
    return table.select(*USERS_COLUMNS)


def kyc_current(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Identity checks keyed by (user_id, kyc_id) after every drop."""
    table, _ = current_table(_raw(spark, root, KYC_CHECKS), KYC_CHECKS, run_ts or default_run_ts(DEFAULT_AS_OF))
    return table.select(*KYC_COLUMNS)


def offers_current(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Latest valid offer per loan id after every drop."""
    table, _ = current_table(_raw(spark, root, LOAN_OFFERS), LOAN_OFFERS, run_ts or default_run_ts(DEFAULT_AS_OF))
    return table.select(*OFFERS_COLUMNS)


def user_loans_current(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Latest valid status row per (loan_id, user_id) after every drop."""
    table, _ = current_table(_raw(spark, root, USER_LOANS), USER_LOANS, run_ts or default_run_ts(DEFAULT_AS_OF))
    return table.select(*USER_LOANS_COLUMNS)


def ledger_current(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of valid transactions, one row per transaction id."""
    ledger, _ = ledger_table(_raw(spark, root, LOAN_TXNS))
    return ledger


def ledger_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loan, exact sums of borrowed and repaid amounts in the ledger."""
    return ledger_totals(ledger_current(spark, root))


def balances_report(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, run_ts=None
) -> DataFrame:
    """Balance snapshot as of ``as_of`` from the current tables of all drops."""
    run_ts = run_ts or default_run_ts(as_of)
    user_loans, _ = current_table(_raw(spark, root, USER_LOANS), USER_LOANS, run_ts)
    offers, _ = current_table(_raw(spark, root, LOAN_OFFERS), LOAN_OFFERS, run_ts)
    totals = ledger_totals(ledger_current(spark, root))
    return loan_balances(user_loans, offers, totals, as_of, run_ts)


def balances_report_until(
    spark: SparkSession, root: str, until: dt.date | str, run_ts=None
) -> DataFrame:
    """Balance snapshot from the drops up to ``until``, as of ``until``."""
    day = as_date(until)
    run_ts = run_ts or default_run_ts(day)

    def upto(entity: Entity) -> DataFrame:
        return _raw(spark, root, entity).filter(F.col("business_date") <= F.lit(day))

    user_loans, _ = current_table(upto(USER_LOANS), USER_LOANS, run_ts)
    offers, _ = current_table(upto(LOAN_OFFERS), LOAN_OFFERS, run_ts)
    ledger, _ = ledger_table(upto(LOAN_TXNS))
    return loan_balances(user_loans, offers, ledger_totals(ledger), day, run_ts)


def defaulters_report(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, run_ts=None
) -> DataFrame:
    """Borrowers in default as of ``as_of``, before any resolution."""
    return defaulters(balances_report(spark, root, as_of, run_ts))


def resolved_defaulters_report(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, run_ts=None
) -> DataFrame:
    """Defaulted loans whose borrower has any resolution marked 'Yes'."""
    return resolved_defaulters(
        defaulters_report(spark, root, as_of, run_ts), _raw(spark, root, RESOLUTIONS)
    )


def resolutions_applied_report(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, run_ts=None
) -> DataFrame:
    """Balance snapshot with resolved defaulted loans zeroed."""
    balances = balances_report(spark, root, as_of, run_ts)
    resolved = resolved_defaulters(defaulters(balances), _raw(spark, root, RESOLUTIONS))
    return apply_resolutions(balances, resolved)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per table) stating what the jobs above
# return; the tests compare each job with its statement.

_VALID_USER_LOANS_SQL = """
ul_valid AS (
  SELECT DISTINCT loan_id, user_id, status, applied_date, approved_date, business_date
  FROM user_loans
  WHERE loan_id IS NOT NULL AND user_id IS NOT NULL
    AND status IN ('Applied', 'Approved', 'Rejected', 'Active', 'Closed', 'Defaulted')),
ul_ok AS (
  SELECT * FROM ul_valid
  QUALIFY count(*) OVER (PARTITION BY loan_id, user_id, business_date) = 1),
ul_cur AS (
  SELECT * FROM ul_ok
  QUALIFY row_number() OVER (PARTITION BY loan_id, user_id ORDER BY business_date DESC) = 1)"""

_VALID_OFFERS_SQL = """
of_valid AS (
  SELECT DISTINCT loan_id, loan_amount, tenure, interest_rate, total_amount, offer_status,
         business_date
  FROM loan_offers
  WHERE loan_id IS NOT NULL AND loan_amount IS NOT NULL AND tenure IS NOT NULL
    AND interest_rate IS NOT NULL AND total_amount IS NOT NULL
    AND offer_status IN ('Active', 'Expired')),
of_ok AS (
  SELECT * FROM of_valid
  QUALIFY count(*) OVER (PARTITION BY loan_id, business_date) = 1),
of_cur AS (
  SELECT * FROM of_ok
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY business_date DESC) = 1)"""

_LEDGER_SQL = """
tx_valid AS (
  SELECT DISTINCT transaction_id, user_id, loan_id, amount, transaction_type,
         transaction_date, business_date
  FROM loan_txns
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND loan_id IS NOT NULL
    AND amount IS NOT NULL AND transaction_type IN ('Borrow', 'Repay')),
tx_ok AS (
  SELECT * FROM tx_valid
  QUALIFY count(*) OVER (PARTITION BY transaction_id, business_date) = 1),
ledger AS (
  SELECT * FROM tx_ok
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY business_date) = 1),
totals AS (
  SELECT loan_id,
         CAST(coalesce(sum(CASE WHEN transaction_type = 'Borrow' THEN amount END), 0)
              AS DECIMAL(15,2)) AS total_borrow,
         CAST(coalesce(sum(CASE WHEN transaction_type = 'Repay' THEN amount END), 0)
              AS DECIMAL(15,2)) AS total_repayment
  FROM ledger GROUP BY loan_id)"""

_BALANCES_SQL = """
bal_base AS (
  SELECT u.loan_id, u.user_id, CAST(o.total_amount AS DECIMAL(15,2)) AS loan_amount,
         CAST(u.approved_date AS DATE) + CAST(o.tenure * 30 AS INTEGER) AS due_date,
         coalesce(t.total_borrow, 0)::DECIMAL(15,2) AS total_borrow,
         coalesce(t.total_repayment, 0)::DECIMAL(15,2) AS total_repayment
  FROM ul_cur u JOIN of_cur o ON u.loan_id = o.loan_id
  LEFT JOIN totals t ON u.loan_id = t.loan_id
  WHERE u.status IN ('Approved', 'Active')),
balances AS (
  SELECT loan_id, user_id, loan_amount, due_date, total_borrow, total_repayment,
         CAST(loan_amount - total_repayment AS DECIMAL(15,2)) AS remaining_balance,
         CAST(CASE WHEN DATE '2025-03-31' - due_date >= 0
                    AND loan_amount - total_repayment >= 0
                   THEN DATE '2025-03-31' - due_date ELSE 0 END AS INTEGER) AS days_past_due,
         TIMESTAMP '2025-03-31 00:00:00' AS updated_at
  FROM bal_base),
defaulters AS (
  SELECT user_id AS defaulter_id, loan_id, loan_amount, remaining_balance, days_past_due,
         updated_at
  FROM balances WHERE days_past_due > 0 AND remaining_balance > 0),
resolved AS (
  SELECT d.defaulter_id, d.loan_id FROM defaulters d
  WHERE d.defaulter_id IN (SELECT defaulter_id FROM resolutions
                           WHERE is_resolved = 'Yes' AND defaulter_id IS NOT NULL))"""

_LENDING_CTES = "WITH" + ",".join(
    [_VALID_USER_LOANS_SQL, _VALID_OFFERS_SQL, _LEDGER_SQL, _BALANCES_SQL]
)

LEDGER_TOTALS_SQL = "WITH" + _LEDGER_SQL + "\nSELECT * FROM totals"

TRANSACTIONS_LEDGER_SQL = "WITH" + _LEDGER_SQL + "\nSELECT * FROM ledger"

LOAN_BALANCES_SQL = _LENDING_CTES + "\nSELECT * FROM balances"

LOAN_DEFAULTERS_SQL = _LENDING_CTES + "\nSELECT * FROM defaulters"

RESOLVED_DEFAULTERS_SQL = _LENDING_CTES + "\nSELECT * FROM resolved"

RESOLUTIONS_APPLIED_SQL = _LENDING_CTES + """
SELECT b.loan_id, b.user_id, b.loan_amount, b.due_date, b.total_borrow, b.total_repayment,
       CASE WHEN r.loan_id IS NOT NULL THEN 0.00::DECIMAL(15,2) ELSE b.remaining_balance END
         AS remaining_balance,
       b.days_past_due, b.updated_at
FROM balances b LEFT JOIN resolved r ON b.user_id = r.defaulter_id AND b.loan_id = r.loan_id"""

USER_LOANS_CURRENT_SQL = "WITH" + _VALID_USER_LOANS_SQL + """
SELECT loan_id, user_id, status, applied_date, approved_date,
       TIMESTAMP '2025-03-31 00:00:00' AS updated_at
FROM ul_cur"""

OFFERS_CURRENT_SQL = "WITH" + _VALID_OFFERS_SQL + """
SELECT loan_id, loan_amount, tenure, interest_rate, total_amount, offer_status,
       TIMESTAMP '2025-03-31 00:00:00' AS updated_at
FROM of_cur"""

USERS_CURRENT_SQL = """
WITH u_valid AS (
  SELECT DISTINCT * FROM borrowers WHERE user_id IS NOT NULL),
u_ok AS (
  SELECT * FROM u_valid QUALIFY count(*) OVER (PARTITION BY user_id, business_date) = 1),
u_cur AS (
  SELECT * FROM u_ok
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY business_date DESC) = 1)
SELECT user_id, user_name, email, phone, date_of_birth, address,
       CASE WHEN account_closed_date IS NULL THEN 'Active' ELSE 'Deleted' END AS account_status,
       sign_up_date, CAST(account_closed_date AS DATE) AS account_closed_date,
       TIMESTAMP '2025-03-31 00:00:00' AS updated_at
FROM u_cur"""

KYC_CURRENT_SQL = """
WITH k_valid AS (
  SELECT DISTINCT * FROM kyc_checks
  WHERE kyc_id IS NOT NULL AND user_id IS NOT NULL
    AND (kyc_status IS NULL OR kyc_status IN ('Fail', 'Success', 'Pending'))),
k_ok AS (
  SELECT * FROM k_valid
  QUALIFY count(*) OVER (PARTITION BY user_id, kyc_id, business_date) = 1),
k_cur AS (
  SELECT * FROM k_ok
  QUALIFY row_number() OVER (PARTITION BY user_id, kyc_id ORDER BY business_date DESC) = 1)
SELECT kyc_id, user_id, document_type, document_number, kyc_status, submitted_at,
       TIMESTAMP '2025-03-31 00:00:00' AS updated_at
FROM k_cur"""


def _restricted(sql: str, until: str) -> str:
    """``sql`` over the drops up to ``until`` and as of that day."""
    for table in ("user_loans", "loan_offers", "loan_txns"):
        sql = sql.replace(
            f"FROM {table}\n",
            f"FROM (SELECT * FROM {table} WHERE business_date <= DATE '{until}') {table}_upto\n",
        )
    return sql.replace("2025-03-31", until)


INITIAL_LOAD_SQL = _restricted(LOAN_BALANCES_SQL, "2024-12-31")
