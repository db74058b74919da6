"""Lending reports: integrity checks, exclusion lists and per-borrower summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.expressions import approx_distinct
from tableworks.operators.components import connected_components, star_links
from tableworks.operators.quality import broken_rules, duplicate_keys, orphans
from tableworks.operators.relational import new_rows, not_in, ordered_concat
from tableworks.plans import lending
from tableworks.plans.lending_model import (
    ENTITIES,
    LOAN_TXNS,
    RESOLUTIONS,
    USER_LOANS,
    Entity,
)
from tableworks.session import as_date, ensure_checkpoint_dir, use_utc
from tableworks.sources.files import read_drop


def column_rule_violations(raw: DataFrame, entity: Entity) -> DataFrame:
    """Distinct raw rows of one entity that break a column rule, with every rule broken."""
    flagged = raw.dropDuplicates().withColumn("rules", broken_rules(entity.column_rules))
    first = entity.schema.fieldNames()[0]
    return flagged.filter(F.size("rules") > 0).select(
        F.lit(entity.name).alias("entity"),
        "business_date",
        F.coalesce(F.col(first).cast("string"), F.lit("")).alias("row_key"),
        "rules",
    )


def check_column_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw lending rows of every entity that break not-null, domain or length rules."""
    use_utc(spark)
    parts = [column_rule_violations(lending.read_entity(spark, root, e), e) for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys declared unique that the current tables hold more than once: a check id
    under several users, a loan id under several users."""
    kyc = lending.kyc_current(spark, root)
    loans = lending.user_loans_current(spark, root)
    kyc_dups = duplicate_keys(kyc, ["kyc_id"]).select(
        F.lit("kyc_checks").alias("entity"), F.col("kyc_id").alias("key_value"), "n_rows"
    )
    loan_dups = duplicate_keys(loans, ["loan_id"]).select(
        F.lit("user_loans").alias("entity"), F.col("loan_id").alias("key_value"), "n_rows"
    )
    return kyc_dups.unionByName(loan_dups)


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Lending rows whose non-null reference has no parent row."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    # Each current table is the parent or child of several checks: build it once.
    users = lending.users_current(spark, root).select("user_id").checkpoint()
    offers = lending.offers_current(spark, root).select("loan_id")
    loans = lending.user_loans_current(spark, root).select("loan_id", "user_id").checkpoint()
    ledger = lending.ledger_current(spark, root).select("transaction_id", "loan_id", "user_id").checkpoint()
    resolutions = lending.read_entity(spark, root, RESOLUTIONS)

    def report(child: DataFrame, name: str, ref: str, parent: DataFrame, parent_col: str, id_col: str):
        return orphans(child, parent, ref, parent_col).select(
            F.lit(name).alias("child"),
            F.lit(ref).alias("reference"),
            F.col(id_col).cast("bigint").alias("child_id"),
            F.col(ref).cast("bigint").alias("missing_id"),
        )

    parts = [
        report(ledger, "loan_txns", "loan_id", loans, "loan_id", "transaction_id"),
        report(ledger, "loan_txns", "user_id", users, "user_id", "transaction_id"),
        report(loans, "user_loans", "loan_id", offers, "loan_id", "loan_id"),
        report(loans, "user_loans", "user_id", users, "user_id", "loan_id"),
        report(resolutions, "resolutions", "defaulter_id", users, "user_id", "defaulter_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def executive_defaulter_names(resolutions: DataFrame, users: DataFrame, sep: str = " | ") -> DataFrame:
    """Per executive, the names of their distinct defaulters that have a borrower row,
    in ascending user id order; null when none has a name."""
    assigned = (
        resolutions.filter(F.col("executive_id").isNotNull())
        .select("executive_id", "defaulter_id")
        .distinct()
    )
    named = assigned.join(
        users.select(F.col("user_id").alias("defaulter_id"), "user_name"), "defaulter_id", "left"
    )
    names = ordered_concat(named, ["executive_id"], "user_name", "defaulter_id", sep)
    executives = assigned.select("executive_id").distinct()
    return executives.join(names, "executive_id", "left").select(
        "executive_id", F.col("_joined").alias("defaulter_names")
    )


def executive_defaulter_names_report(spark: SparkSession, root: str) -> DataFrame:
    return executive_defaulter_names(
        lending.read_entity(spark, root, RESOLUTIONS), lending.users_current(spark, root)
    )


def user_loan_ids(user_loans: DataFrame) -> DataFrame:
    """Per borrower, their distinct loan ids in ascending order joined with ','."""
    ids = user_loans.select("user_id", "loan_id").distinct()
    return ordered_concat(ids, ["user_id"], "loan_id", "loan_id", ",").select(
        "user_id", F.col("_joined").alias("loan_ids")
    )


def user_loan_ids_report(spark: SparkSession, root: str) -> DataFrame:
    return user_loan_ids(lending.user_loans_current(spark, root))


def borrowers_not_in_resolutions_report(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers never named in a resolution, ignoring resolutions without a defaulter."""
    users = lending.users_current(spark, root).select("user_id", "user_name")
    res = lending.read_entity(spark, root, RESOLUTIONS)
    return not_in(users, res, "user_id", "defaulter_id", ignore_nulls=True)


def borrowers_not_in_resolutions_null_aware_report(spark: SparkSession, root: str) -> DataFrame:
    """``user_id NOT IN (defaulter ids)`` under three-valued logic."""
    users = lending.users_current(spark, root).select("user_id", "user_name")
    res = lending.read_entity(spark, root, RESOLUTIONS)
    return not_in(users, res, "user_id", "defaulter_id", ignore_nulls=False)


def new_keys_in_drop(
    spark: SparkSession, root: str, business_date: dt.date | str = "2025-02-14"
) -> DataFrame:
    """Valid rows of one day's user-loan drop whose (loan_id, user_id) is not yet stored.

    The stored table is built from the drops before that day; exact repeats appear once.
    """
    use_utc(spark)
    day = as_date(business_date)
    raw = lending.read_entity(spark, root, USER_LOANS)
    before, _ = lending.current_table(raw.filter(F.col("business_date") < F.lit(day)), USER_LOANS,
                                      lending.default_run_ts(day))
    drop = read_drop(spark, f"{root.rstrip('/')}/{USER_LOANS.name}.parquet", USER_LOANS.schema, day)
    valid, _ = lending.validate(drop, USER_LOANS)
    cols = ["loan_id", "user_id", "status", "applied_date", "approved_date"]
    return new_rows(valid.select(*cols).distinct(), before, ["loan_id", "user_id"])


def scan_business_date(
    spark: SparkSession, root: str, business_date: dt.date | str = "2025-02-14", entity: str = "loan_txns"
) -> DataFrame:
    """One entity's drop for one business date, as stored, under its declared schema."""
    use_utc(spark)
    ent = {e.name: e for e in ENTITIES}[entity]
    return read_drop(spark, f"{root.rstrip('/')}/{ent.name}.parquet", ent.schema, business_date)


def vintage_repayment(ledger: DataFrame, until: dt.date | str = lending.DEFAULT_AS_OF) -> DataFrame:
    """Share of the money borrowed by each month's new loans that is repaid within k x 30 days.

    The ledger is summed per loan and day first, so the window that spreads a loan's start over
    its days holds one row a day however many transactions the loan has. A period is listed only
    once it is over for the month's last loan.
    """
    until = F.lit(as_date(until))
    amount = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, F.col("amount")).otherwise(0))
    days = ledger.groupBy("loan_id", F.to_date("transaction_date").alias("day")).agg(
        amount("Borrow").alias("borrowed"), amount("Repay").alias("repaid"),
        F.max(F.col("transaction_type") == "Borrow").alias("_borrows"),
    )
    start = F.min(F.when(F.col("_borrows"), F.col("day"))).over(Window.partitionBy("loan_id"))
    days = days.withColumn("start", start).filter(F.col("start").isNotNull()).withColumn("vintage", F.trunc("start", "month"))
    by_period = (
        # Undated money is borrowed but never repaid in a period.
        days.groupBy("vintage", F.greatest(F.lit(1), F.ceil(F.datediff("day", "start") / 30)).cast("int").alias("period"),
                     F.col("day").isNotNull().alias("_dated"))
        .agg(F.sum("borrowed").alias("borrowed"), F.sum("repaid").alias("repaid"),
             F.count_if((F.col("day") == F.col("start"))).alias("_starts"))
    )
    vintages = by_period.groupBy("vintage").agg(
        F.sum("_starts").cast("long").alias("n_loans"), F.sum("borrowed").cast("decimal(20,2)").alias("borrowed"),
        F.collect_list(F.when(F.col("_dated"), F.struct("period", "repaid"))).alias("_repaid"),
    )
    over = F.floor(F.datediff(until, F.last_day("vintage")) / 30).cast("int")
    periods = vintages.filter(over >= 1).withColumn("period", F.explode(F.sequence(F.lit(1), over)))
    within = F.filter("_repaid", lambda r: r["period"] <= F.col("period"))
    total = F.aggregate(within, F.lit(0).cast("decimal(38,2)"), lambda s, r: (s + r["repaid"]).cast("decimal(38,2)"))
    out = periods.select("vintage", "period", "n_loans", "borrowed", total.cast("decimal(20,2)").alias("repaid"))
    share = F.when(F.col("borrowed") != 0, F.col("repaid").cast("double") / F.col("borrowed").cast("double"))
    return out.withColumn("repaid_share", share)


def vintage_repayment_report(spark: SparkSession, root: str) -> DataFrame:
    """Repayment curve of each month's new loans."""
    return vintage_repayment(lending.ledger_current(spark, root))


def connected_borrowers(user_loans: DataFrame, kyc: DataFrame, balances: DataFrame) -> DataFrame:
    """Borrowers linked through a shared loan or identity check, with their group's balance.

    A loan counts once for its group, however many of its borrowers hold it.
    """
    links = star_links(user_loans, "user_id", "loan_id").union(star_links(kyc, "user_id", "kyc_id"))
    groups = connected_components(links).select(F.col("id").alias("user_id"), F.col("component").alias("group_id"))
    loans = balances.join(groups, "user_id").groupBy("group_id", "loan_id").agg(F.first("remaining_balance").alias("owed"))
    owed = loans.groupBy("group_id").agg(F.sum("owed").alias("owed"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    totals = sizes.join(owed, "group_id", "left").withColumn(
        "group_balance", F.coalesce("owed", F.lit(0)).cast("decimal(25,2)")
    )
    return groups.join(totals, "group_id").select("user_id", "group_id", "group_size", "group_balance")


def connected_borrowers_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of connected borrowers with what each group owes."""
    return connected_borrowers(
        lending.user_loans_current(spark, root), lending.kyc_current(spark, root), lending.balances_report(spark, root)
    )


def approx_distinct_borrowers(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct borrowers transacting per business date (mergeable HLL
    sketch; exact for small days)."""
    return (
        txns.filter(F.col("user_id").isNotNull())
        .groupBy("business_date")
        .agg(approx_distinct(F.col("user_id"), lg_k).alias("approx_borrowers"))
    )


def approx_distinct_borrowers_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_borrowers(lending.read_entity(spark, root, LOAN_TXNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per table) for the reports above.


def _rules_sql(table: str, first: str, checks: list[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"""
SELECT '{table}' AS entity, business_date, coalesce(CAST({first} AS VARCHAR), '') AS row_key,
       list_sort(list_filter([{cases}], lambda x: x IS NOT NULL)) AS rules
FROM (SELECT DISTINCT * FROM {table})
WHERE len(list_filter([{cases}], lambda x: x IS NOT NULL)) > 0"""


def _nn(col: str) -> tuple[str, str]:
    return (f"not_null:{col}", f"{col} IS NULL")


def _dom(col: str, values: tuple[str, ...]) -> tuple[str, str]:
    allowed = ", ".join(f"'{v}'" for v in values)
    return (f"domain:{col}", f"{col} IS NOT NULL AND {col} NOT IN ({allowed})")


def _len(col: str, n: int) -> tuple[str, str]:
    return (f"max_length:{col}", f"length({col}) > {n}")


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    [
        _rules_sql("borrowers", "user_id", [
            _nn("user_id"), _len("user_name", 100), _len("email", 100),
            _len("address", 255), _len("phone", 15)]),
        _rules_sql("kyc_checks", "kyc_id", [
            _nn("kyc_id"), _dom("kyc_status", ("Fail", "Success", "Pending")),
            _len("document_type", 50), _len("document_number", 50)]),
        _rules_sql("loan_offers", "loan_id", [
            _nn("loan_id"), _nn("loan_amount"), _nn("tenure"), _nn("interest_rate"),
            _nn("total_amount"), _nn("offer_status"),
            _dom("offer_status", ("Active", "Expired"))]),
        _rules_sql("user_loans", "loan_id", [
            _nn("loan_id"), _nn("user_id"), _nn("status"),
            _dom("status", ("Applied", "Approved", "Rejected", "Active", "Closed", "Defaulted"))]),
        _rules_sql("loan_txns", "transaction_id", [
            _nn("transaction_id"), _nn("user_id"), _nn("loan_id"), _nn("amount"),
            _nn("transaction_type"), _dom("transaction_type", ("Borrow", "Repay"))]),
        _rules_sql("resolutions", "executive_id", [
            _dom("is_resolved", ("Yes", "No")), _len("executive_name", 100),
            _len("contact_number", 15)]),
    ]
)

_KYC_CUR = lending.KYC_CURRENT_SQL
_UL_CUR = lending.USER_LOANS_CURRENT_SQL
_USERS_CUR = lending.USERS_CURRENT_SQL

DUPLICATE_KEYS_SQL = f"""
SELECT 'kyc_checks' AS entity, kyc_id AS key_value, count(*) AS n_rows
FROM ({_KYC_CUR}) k GROUP BY kyc_id HAVING count(*) > 1
UNION ALL
SELECT 'user_loans' AS entity, loan_id AS key_value, count(*) AS n_rows
FROM ({_UL_CUR}) u GROUP BY loan_id HAVING count(*) > 1"""

ORPHAN_ROWS_SQL = f"""
WITH users AS ({_USERS_CUR}),
offers AS ({lending.OFFERS_CURRENT_SQL}),
loans AS ({_UL_CUR}),
ledger AS ({lending.TRANSACTIONS_LEDGER_SQL})
SELECT DISTINCT * FROM (
  SELECT 'loan_txns' AS child, 'loan_id' AS reference, transaction_id AS child_id,
         loan_id AS missing_id
  FROM ledger WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans)
  UNION ALL
  SELECT 'loan_txns', 'user_id', transaction_id, user_id
  FROM ledger WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL
  SELECT 'user_loans', 'loan_id', loan_id, loan_id
  FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM offers)
  UNION ALL
  SELECT 'user_loans', 'user_id', loan_id, user_id
  FROM loans WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL
  SELECT 'resolutions', 'defaulter_id', defaulter_id, defaulter_id
  FROM resolutions WHERE defaulter_id IS NOT NULL
    AND defaulter_id NOT IN (SELECT user_id FROM users))"""

EXECUTIVE_DEFAULTER_NAMES_SQL = f"""
WITH users AS ({_USERS_CUR}),
a AS (SELECT DISTINCT executive_id, defaulter_id FROM resolutions WHERE executive_id IS NOT NULL)
SELECT a.executive_id,
       string_agg(u.user_name, ' | ' ORDER BY a.defaulter_id)
         FILTER (WHERE u.user_name IS NOT NULL) AS defaulter_names
FROM a LEFT JOIN users u ON a.defaulter_id = u.user_id
GROUP BY a.executive_id"""

USER_LOAN_IDS_SQL = f"""
SELECT user_id, string_agg(CAST(loan_id AS VARCHAR), ',' ORDER BY loan_id) AS loan_ids
FROM (SELECT DISTINCT user_id, loan_id FROM ({_UL_CUR}) u) GROUP BY user_id"""

BORROWERS_NOT_IN_RESOLUTIONS_SQL = f"""
SELECT user_id, user_name FROM ({_USERS_CUR}) u
WHERE user_id NOT IN (SELECT defaulter_id FROM resolutions WHERE defaulter_id IS NOT NULL)"""

BORROWERS_NOT_IN_RESOLUTIONS_NULL_AWARE_SQL = f"""
SELECT user_id, user_name FROM ({_USERS_CUR}) u
WHERE user_id NOT IN (SELECT defaulter_id FROM resolutions)"""

NEW_KEYS_IN_DROP_SQL = """
WITH before AS (
  SELECT DISTINCT loan_id, user_id FROM (
    SELECT DISTINCT loan_id, user_id, status, applied_date, approved_date, business_date
    FROM user_loans
    WHERE business_date < DATE '2025-02-14' AND loan_id IS NOT NULL AND user_id IS NOT NULL
      AND status IN ('Applied', 'Approved', 'Rejected', 'Active', 'Closed', 'Defaulted'))
  QUALIFY count(*) OVER (PARTITION BY loan_id, user_id, business_date) = 1)
SELECT DISTINCT loan_id, user_id, status, applied_date, approved_date FROM user_loans d
WHERE business_date = DATE '2025-02-14' AND loan_id IS NOT NULL AND user_id IS NOT NULL
  AND status IN ('Applied', 'Approved', 'Rejected', 'Active', 'Closed', 'Defaulted')
  AND NOT EXISTS (SELECT 1 FROM before b WHERE b.loan_id = d.loan_id AND b.user_id = d.user_id)"""

SCAN_BUSINESS_DATE_SQL = """
SELECT * FROM loan_txns WHERE business_date = DATE '2025-02-14'"""


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lending rows the drop rules set aside, counted per entity, business date and
    reason: each broken validation rule, or 'conflict' for a drop holding different
    rows for one key. Exact repeats count once (they are one row of the drop)."""
    use_utc(spark)
    parts = []
    for entity in ENTITIES:
        raw = lending.read_entity(spark, root, entity)
        if entity.keys:
            _, quarantine = lending.accepted_rows(raw, entity)
        else:
            _, quarantine = lending.validate(raw, entity)
        parts.append(quarantine)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.select("entity", "business_date", F.explode("rules").alias("reason"))
        .groupBy("entity", "business_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _quarantine_sql(table: str, keys: list[str], checks: list[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    flagged = f"(SELECT DISTINCT *, list_filter([{cases}], lambda x: x IS NOT NULL) AS r FROM {table})"
    parts = [f"""
SELECT '{table}' AS entity, business_date, unnest(r) AS reason FROM {flagged} f WHERE len(r) > 0"""]
    if keys:
        key_cols = ", ".join(keys)
        parts.append(f"""
SELECT '{table}' AS entity, business_date, 'conflict' AS reason FROM (
  SELECT * EXCLUDE (r) FROM {flagged} g WHERE len(r) = 0)
QUALIFY count(*) OVER (PARTITION BY {key_cols}, business_date) > 1""")
    return "\nUNION ALL\n".join(parts)


QUARANTINE_SUMMARY_SQL = "SELECT entity, business_date, reason, count(*) AS n_rows FROM (" + "\nUNION ALL\n".join(
    [
        _quarantine_sql("borrowers", ["user_id"], [_nn("user_id")]),
        _quarantine_sql("kyc_checks", ["user_id", "kyc_id"], [
            _nn("kyc_id"), _nn("user_id"), _dom("kyc_status", ("Fail", "Success", "Pending"))]),
        _quarantine_sql("loan_offers", ["loan_id"], [
            _nn("loan_id"), _nn("loan_amount"), _nn("tenure"), _nn("interest_rate"),
            _nn("total_amount"), _nn("offer_status"), _dom("offer_status", ("Active", "Expired"))]),
        _quarantine_sql("user_loans", ["loan_id", "user_id"], [
            _nn("loan_id"), _nn("user_id"), _nn("status"),
            _dom("status", ("Applied", "Approved", "Rejected", "Active", "Closed", "Defaulted"))]),
        _quarantine_sql("loan_txns", ["transaction_id"], [
            _nn("transaction_id"), _nn("user_id"), _nn("loan_id"), _nn("amount"),
            _nn("transaction_type"), _dom("transaction_type", ("Borrow", "Repay"))]),
        _quarantine_sql("resolutions", [], [
            _dom("is_resolved", ("Yes", "No")), _len("executive_name", 100), _len("contact_number", 15)]),
    ]
) + "\n) q GROUP BY entity, business_date, reason"

VINTAGE_REPAYMENT_SQL = f"""
WITH l AS ({lending.TRANSACTIONS_LEDGER_SQL}),
starts AS (SELECT loan_id, min(CAST(transaction_date AS DATE)) AS start FROM l WHERE transaction_type = 'Borrow'
           GROUP BY loan_id HAVING start IS NOT NULL),
v AS (SELECT date_trunc('month', start)::DATE AS vintage, s.*, l.transaction_type AS kind, l.amount,
             CAST(l.transaction_date AS DATE) AS day FROM starts s JOIN l USING (loan_id)),
p AS (SELECT DISTINCT vintage, unnest(range(1, 1 + (DATE '2025-03-31' - last_day(vintage)) // 30)) AS period
      FROM (SELECT DISTINCT vintage FROM v) WHERE DATE '2025-03-31' - last_day(vintage) >= 30)
SELECT vintage, CAST(period AS INTEGER) AS period, count(DISTINCT loan_id) AS n_loans,
       coalesce(sum(amount) FILTER (WHERE kind = 'Borrow'), 0) AS borrowed,
       coalesce(sum(amount) FILTER (WHERE kind = 'Repay' AND day - start <= 30 * period), 0) AS repaid,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'Repay' AND day - start <= 30 * period), 0) AS DOUBLE)
         / nullif(CAST(sum(amount) FILTER (WHERE kind = 'Borrow') AS DOUBLE), 0) AS repaid_share
FROM p JOIN v USING (vintage) GROUP BY vintage, period"""

CONNECTED_BORROWERS_SQL = f"""
WITH RECURSIVE u AS ({lending.USER_LOANS_CURRENT_SQL}), k AS ({lending.KYC_CURRENT_SQL}),
b AS ({lending.LOAN_BALANCES_SQL}),
e AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM u x JOIN u y USING (loan_id) WHERE x.user_id <> y.user_id
      UNION SELECT x.user_id, y.user_id FROM k x JOIN k y USING (kyc_id) WHERE x.user_id <> y.user_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY a),
loans AS (SELECT DISTINCT group_id, loan_id, remaining_balance FROM b JOIN g USING (user_id)),
t AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id),
s AS (SELECT group_id, sum(remaining_balance) AS owed FROM loans GROUP BY group_id)
SELECT user_id, group_id, group_size, coalesce(owed, 0) AS group_balance
FROM g JOIN t USING (group_id) LEFT JOIN s USING (group_id)"""
