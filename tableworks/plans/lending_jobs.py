"""Lending jobs that store what they derive and return the stored table.

Every job takes the folder of lending tables and a ``TableStore``; without one it opens a fresh
store below the session's shared folder. Tables that are derived whole become a new version,
never written over the one being read; rows set aside go to a quarantine beside their table;
growing tables gain only what they lack, so running a job again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.quality import check_columns
from tableworks.operators.relational import new_rows
from tableworks.plans import lending, lending_history, lending_runs
from tableworks.plans.lending_model import (
    BORROWERS,
    ENTITIES,
    INITIAL_DATE,
    KYC_CHECKS,
    KYC_COLUMNS,
    LOAN_OFFERS,
    LOAN_TXNS,
    OFFERS_COLUMNS,
    RESOLUTIONS,
    USER_LOANS,
    USER_LOANS_COLUMNS,
    USERS_COLUMNS,
    Entity,
)
from tableworks.session import as_date, new_run_dir, use_utc
from tableworks.sources.store import TableStore

HISTORY = "borrower_history"
DEFAULTS = "defaulters_by_date"


def _opened(spark: SparkSession, store: TableStore | None) -> TableStore:
    use_utc(spark)
    return store or TableStore(spark, new_run_dir(spark, "lending"))


def _store_entity(
    spark: SparkSession, root: str, store: TableStore | None, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    store = _opened(spark, store)
    raw = lending.read_entity(spark, root, entity)
    table, rejected = lending.current_table(raw, entity, lending.default_run_ts(lending.DEFAULT_AS_OF))
    tables = store.publish(entity.name, {entity.name: table, f"{entity.name}_quarantine": rejected})
    return tables[entity.name].select(*columns)


def store_users(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Borrowers after every drop, with account status."""
    return _store_entity(spark, root, store, BORROWERS, USERS_COLUMNS)


def store_kyc(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Identity checks after every drop."""
    return _store_entity(spark, root, store, KYC_CHECKS, KYC_COLUMNS)


def store_offers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Loan offers after every drop."""
    return _store_entity(spark, root, store, LOAN_OFFERS, OFFERS_COLUMNS)


def store_user_loans(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """User loans after every drop."""
    return _store_entity(spark, root, store, USER_LOANS, USER_LOANS_COLUMNS)


def store_ledger(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Add to the ledger the transactions whose id it lacks; returns the whole ledger."""
    store = _opened(spark, store)
    ledger, rejected = lending.ledger_table(lending.read_entity(spark, root, LOAN_TXNS))
    known = store.read_appended(lending_runs.LEDGER, LOAN_TXNS.schema)
    added = new_rows(ledger, known, LOAN_TXNS.keys)
    store.publish("ledger", {"loan_txns_quarantine": rejected}, {lending_runs.LEDGER: added})
    return store.read_appended(lending_runs.LEDGER, LOAN_TXNS.schema)


def store_balances(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Balance of every approved or active loan."""
    balances = lending.balances_report(spark, root)
    return _opened(spark, store).publish("balances", {lending_runs.BALANCES: balances})[lending_runs.BALANCES]


def store_defaulters(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Borrowers and loans in default, before any resolution."""
    found = lending.defaulters_report(spark, root)
    return _opened(spark, store).publish("defaulters", {lending_runs.DEFAULTERS: found})[lending_runs.DEFAULTERS]


def store_resolved(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Keep the defaulted pairs that a resolution covers; returns today's pairs.

    Pairs stored earlier stay, also when they are no longer in default.
    """
    store = _opened(spark, store)
    pairs = store.publish("resolved", {"resolved_today": lending.resolved_defaulters_report(spark, root)})["resolved_today"]
    known = store.read_appended(lending_runs.PAIRS, lending_runs.PAIRS_SCHEMA)
    store.publish("resolved", {}, {lending_runs.PAIRS: new_rows(pairs, known, pairs.columns)})
    return pairs


def store_resolutions_applied(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Balances with those of resolved defaulters at zero.

    The balances are derived and stored once, then read for both the pairs and the new version.
    """
    store = _opened(spark, store)
    balances = store_balances(spark, root, store)
    resolved = lending.resolved_defaulters(lending.defaulters(balances), lending.read_entity(spark, root, RESOLUTIONS))
    applied = lending.apply_resolutions(balances, resolved)
    return store.publish("balances", {lending_runs.BALANCES: applied})[lending_runs.BALANCES]


def store_first_balances(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Add the first balance of every pair without one; stored balances never change."""
    store = _opened(spark, store)
    name, schema = lending_runs.FIRST_BALANCES, lending_runs.BALANCES_SCHEMA
    added = new_rows(lending_history.first_balances(spark, root), store.read_appended(name, schema), USER_LOANS.keys)
    store.publish("first-balances", {}, {name: added})
    return store.read_appended(name, schema)


def store_checked_rows(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Split the raw rows of every entity by its column rules into ``<entity>_valid`` and one
    table of rejected rows; returns the latter's ``entity``, ``business_date``, ``row_key``
    and ``rules``."""
    store = _opened(spark, store)
    valid, rejected = {}, []
    for entity in ENTITIES:
        good, bad = check_columns(lending.read_entity(spark, root, entity), entity.column_rules)
        valid[f"{entity.name}_valid"] = good
        rejected.append(lending.quarantine_rows(bad.dropDuplicates(), entity, F.col("rules")))
    tables = store.publish("column-rules", valid | {"column_rules_quarantine": reduce(DataFrame.unionByName, rejected)})
    return tables["column_rules_quarantine"].select("entity", "business_date", "row_key", "rules")


def borrower_versions(accepted: DataFrame) -> DataFrame:
    """Each borrower's versions with the dates they were valid, ``valid_to`` excluded.

    ``accepted`` has one row a borrower and drop, so a window holds no more rows than there
    are drops. A drop that repeats the borrower's previous row opens no version.
    """
    columns = [c for c in USERS_COLUMNS if c != "updated_at"]
    rows = lending.prepare_users(accepted, lending.default_run_ts(INITIAL_DATE))
    by_date = Window.partitionBy("user_id").orderBy("business_date")
    row = F.struct(*columns)
    opened = rows.withColumn("_before", F.lag(row).over(by_date)).filter(
        F.col("_before").isNull() | ~row.eqNullSafe(F.col("_before"))
    )
    return opened.select(
        *columns, F.col("business_date").alias("valid_from"), F.lead("business_date").over(by_date).alias("valid_to")
    )


def store_borrower_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every version of every borrower over the daily drops, to look up any past day."""
    store = _opened(spark, store)
    accepted, rejected = lending.accepted_rows(lending.read_entity(spark, root, BORROWERS), BORROWERS)
    return store.publish("history", {HISTORY: borrower_versions(accepted), "borrowers_quarantine": rejected})[HISTORY]


def store_defaulters_by_date(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Pairs in default on each business date after the initial load, as that date's run saw them.

    Dates already stored keep their rows; only later ones are added.
    """
    store = _opened(spark, store)
    dates = [d for d in lending_runs.business_dates(spark, root) if d > as_date(INITIAL_DATE)]
    until = dates[-1] if dates else as_date(INITIAL_DATE)
    rows = lending_history.default_rows(lending_history.History(spark, root, until), dates)
    stored = store.read_appended(DEFAULTS, rows.schema)
    last = stored.agg(F.max("business_date")).first()[0] or as_date(INITIAL_DATE)
    store.publish("defaults", {}, {DEFAULTS: rows.filter(F.col("business_date") > F.lit(last))}, "business_date")
    return store.read_appended(DEFAULTS, rows.schema)


#: The borrower history in one statement, to compare results with.
BORROWER_HISTORY_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM borrowers WHERE user_id IS NOT NULL),
accepted AS (
  SELECT user_id, user_name, email, phone, date_of_birth, address,
         CASE WHEN account_closed_date IS NULL THEN 'Active' ELSE 'Deleted' END AS account_status,
         sign_up_date, CAST(account_closed_date AS DATE) AS account_closed_date, business_date
  FROM distinct_rows QUALIFY count(*) OVER (PARTITION BY user_id, business_date) = 1),
marked AS (
  SELECT *, row(user_name, email, phone, date_of_birth, address, account_status, sign_up_date, account_closed_date) AS r,
         row_number() OVER w AS n
  FROM accepted WINDOW w AS (PARTITION BY user_id ORDER BY business_date)),
opened AS (SELECT m.* FROM marked m LEFT JOIN marked p ON p.user_id = m.user_id AND p.n = m.n - 1
           WHERE p.n IS NULL OR m.r IS DISTINCT FROM p.r)
SELECT user_id, user_name, email, phone, date_of_birth, address, account_status, sign_up_date, account_closed_date,
       business_date AS valid_from, lead(business_date) OVER (PARTITION BY user_id ORDER BY business_date) AS valid_to
FROM opened
"""
