"""Set-based replays of the daily lending runs over a whole drop history.

Applying N daily drops one at a time costs N rounds of small jobs. These functions
compute the same end state in one pass, with "as-of" joins: the state of a key on
day d is its accepted row with the greatest business date <= d, and ledger totals on
day d sum the per-day ledger sums up to d. They are used for backfills and give the
tables ``lending_runs.run_all`` would leave behind:

* ``initial_balances``: the initial load (first drop only, as of that day),
* ``first_balances``: each (loan, user) pair's balance from the first day it
  qualified (the as-written incremental table),
* ``replayed_balances``: balances after the last day with every resolution pair
  stored along the way applied.

The probes of an as-of join are (key, day) pairs that actually occur, so the work is
proportional to versions x probing days of the same key, never to keys x days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.merge import latest_per_key
from tableworks.plans import lending
from tableworks.plans.lending_model import (
    BALANCE_COLUMNS,
    BALANCE_STATUSES,
    INITIAL_DATE,
    LOAN_OFFERS,
    LOAN_TXNS,
    RESOLUTIONS,
    USER_LOANS,
)
from tableworks.session import as_date, ensure_checkpoint_dir, use_utc


def accepted_history(raw: DataFrame, entity, until: dt.date | None = None) -> DataFrame:
    """Accepted rows of every drop up to ``until``: one per key and business date."""
    if until is not None:
        raw = raw.filter(F.col("business_date") <= F.lit(until))
    accepted, _ = lending.accepted_rows(raw, entity)
    return accepted


def state_as_of(
    versions: DataFrame,
    probes: DataFrame,
    join_keys: Sequence[str],
    state_keys: Sequence[str],
    day_col: str = "as_of",
) -> DataFrame:
    """For each probe (join keys, day), the version of each state key current on that
    day: the greatest ``business_date`` <= day. Columns: state keys, day, payload."""
    payload = [c for c in versions.columns if c not in state_keys]
    joined = probes.join(versions, list(join_keys)).filter(F.col("business_date") <= F.col(day_col))
    picked = joined.groupBy(*state_keys, day_col).agg(
        F.max_by(F.struct(*payload), F.col("business_date")).alias("_s")
    )
    return picked.select(*state_keys, day_col, *[F.col("_s")[c].alias(c) for c in payload])


def daily_ledger_sums(ledger: DataFrame) -> DataFrame:
    """Per loan and business date, the day's borrowed and repaid sums (ledger rows
    keep the date of the drop that first accepted them)."""
    return ledger.groupBy("loan_id", "business_date").agg(
        F.sum(F.when(F.col("transaction_type") == "Borrow", F.col("amount"))).alias("_borrow"),
        F.sum(F.when(F.col("transaction_type") == "Repay", F.col("amount"))).alias("_repay"),
    )


def totals_as_of(daily: DataFrame, probes: DataFrame, day_col: str = "as_of") -> DataFrame:
    """Ledger totals per (loan_id, day) for the probed pairs."""
    zero = F.lit(0)
    return (
        probes.select("loan_id", day_col)
        .distinct()
        .join(daily, "loan_id")
        .filter(F.col("business_date") <= F.col(day_col))
        .groupBy("loan_id", day_col)
        .agg(
            F.coalesce(F.sum("_borrow"), zero).cast("decimal(15,2)").alias("total_borrow"),
            F.coalesce(F.sum("_repay"), zero).cast("decimal(15,2)").alias("total_repayment"),
        )
    )


def balance_rows(joined: DataFrame, as_of: Column, run_ts: Column) -> DataFrame:
    """Balance columns from rows holding approved_date, tenure, total_amount and the
    (possibly null) ledger totals, with a per-row as-of day."""
    zero = F.lit(0).cast("decimal(15,2)")
    loan_amount = F.col("total_amount").cast("decimal(15,2)")
    repaid = F.coalesce(F.col("total_repayment"), zero)
    remaining = (loan_amount - repaid).cast("decimal(15,2)")
    due = lending.due_date(F.col("approved_date"), F.col("tenure"))
    return joined.select(
        "loan_id",
        "user_id",
        loan_amount.alias("loan_amount"),
        due.alias("due_date"),
        F.coalesce(F.col("total_borrow"), zero).alias("total_borrow"),
        repaid.alias("total_repayment"),
        remaining.alias("remaining_balance"),
        lending.days_past_due(due, remaining, as_of).alias("days_past_due"),
        run_ts.alias("updated_at"),
    )


class History:
    """Accepted drop history of the entities a balance needs, up to one day.

    Each history is read by several branches of the replay, so it is materialized
    once (a reliable checkpoint in the shared folder) instead of being rescanned and
    re-shuffled per branch.
    """

    def __init__(self, spark: SparkSession, root: str, until: dt.date | str = lending.DEFAULT_AS_OF):
        use_utc(spark)
        ensure_checkpoint_dir(spark)
        self.until = as_date(until)
        self.user_loans = accepted_history(
            lending.read_entity(spark, root, USER_LOANS), USER_LOANS, self.until
        ).checkpoint()
        self.offers = accepted_history(
            lending.read_entity(spark, root, LOAN_OFFERS), LOAN_OFFERS, self.until
        ).checkpoint()
        txns = lending.read_entity(spark, root, LOAN_TXNS).filter(F.col("business_date") <= F.lit(self.until))
        ledger, _ = lending.ledger_table(txns)
        self.daily = daily_ledger_sums(ledger).checkpoint()
        self.resolutions = lending.read_entity(spark, root, RESOLUTIONS).filter(
            F.col("business_date") <= F.lit(self.until)
        )

    def current_balances(self, run_ts: dt.datetime) -> DataFrame:
        """Balances on ``until`` from the latest accepted versions (the same result as
        ``lending.loan_balances`` over the current tables), reusing this history."""
        user_loans = latest_per_key(self.user_loans, USER_LOANS.keys)
        offers = latest_per_key(self.offers, LOAN_OFFERS.keys)
        return lending.loan_balances(user_loans, offers, self.current_totals(), self.until, run_ts)

    def current_totals(self) -> DataFrame:
        """Ledger totals per loan on ``until``."""
        return self.daily.groupBy("loan_id").agg(
            F.coalesce(F.sum("_borrow"), F.lit(0)).cast("decimal(15,2)").alias("total_borrow"),
            F.coalesce(F.sum("_repay"), F.lit(0)).cast("decimal(15,2)").alias("total_repayment"),
        )

    def balances_for(self, loan_probes: DataFrame) -> DataFrame:
        """Balances of the user-loan states in ``loan_probes`` (loan_id, user_id,
        approved_date, as_of) that have an offer on their day, as of that day."""
        offers = state_as_of(
            self.offers.select("loan_id", "tenure", "total_amount", "business_date"),
            loan_probes.select("loan_id", "as_of").distinct(),
            ["loan_id"],
            ["loan_id"],
        )
        totals = totals_as_of(self.daily, loan_probes)
        joined = loan_probes.join(offers, ["loan_id", "as_of"]).join(totals, ["loan_id", "as_of"], "left")
        return balance_rows(joined, F.col("as_of"), F.col("run_ts"))


def initial_balances(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The balances the initial load writes: first drop only, as of its date."""
    day = as_date(INITIAL_DATE)
    return lending.balances_report_until(spark, root, day, run_ts or lending.default_run_ts(day))


def first_balances(spark: SparkSession, root: str, until: dt.date | str = lending.DEFAULT_AS_OF) -> DataFrame:
    """Each pair's balance on the first business date it qualified (Approved or Active
    and its loan has an offer), computed from the drops up to that date and stamped
    with that date at midnight; later changes never alter it."""
    return first_balances_of(History(spark, root, until))


def first_balances_of(hist: History) -> DataFrame:
    """``first_balances`` of a history that is at hand."""
    versions = hist.user_loans
    first_offer = hist.offers.groupBy("loan_id").agg(F.min("business_date").alias("_offer_day"))
    # A pair has at most one version per drop, so this window is bounded by the
    # number of business dates, whatever the data size.
    nxt = F.lead("business_date").over(
        Window.partitionBy("loan_id", "user_id").orderBy("business_date")
    )
    spans = versions.withColumn("_next", nxt).join(first_offer, "loan_id")
    candidates = spans.filter(F.col("status").isin(list(BALANCE_STATUSES))).withColumn(
        "_day", F.greatest(F.col("business_date"), F.col("_offer_day"))
    ).filter(F.col("_next").isNull() | (F.col("_day") < F.col("_next")))
    first_day = candidates.groupBy("loan_id", "user_id").agg(
        F.min_by(F.struct("_day", "approved_date"), F.col("_day")).alias("_f")
    )
    probes = first_day.select(
        "loan_id",
        "user_id",
        F.col("_f.approved_date").alias("approved_date"),
        F.col("_f._day").alias("as_of"),
        F.to_timestamp(F.col("_f._day")).alias("run_ts"),
    )
    return hist.balances_for(probes).select(*BALANCE_COLUMNS)


def stored_resolution_pairs(hist: History) -> DataFrame:
    """(defaulter_id, loan_id) pairs the daily runs store: on each day after the
    initial load, the borrower's defaulted loans when that day's resolutions drop has
    a 'Yes' row for them."""
    yes_days = (
        hist.resolutions.filter(
            (F.col("is_resolved") == "Yes")
            & F.col("defaulter_id").isNotNull()
            & (F.col("business_date") > F.lit(as_date(INITIAL_DATE)))
        )
        .select(F.col("defaulter_id").alias("user_id"), F.col("business_date").alias("as_of"))
        .distinct()
    )
    loans = state_as_of(
        hist.user_loans.select("loan_id", "user_id", "status", "approved_date", "business_date"),
        yes_days,
        ["user_id"],
        ["loan_id", "user_id"],
    ).filter(F.col("status").isin(list(BALANCE_STATUSES)))
    probes = loans.select("loan_id", "user_id", "approved_date", "as_of", F.lit(None).cast("timestamp").alias("run_ts"))
    owing = hist.balances_for(probes).filter(
        (F.col("days_past_due") > 0) & (F.col("remaining_balance") > 0)
    )
    return owing.select(F.col("user_id").alias("defaulter_id"), "loan_id").distinct()


def default_rows(hist: History, dates: Sequence[dt.date]) -> DataFrame:
    """Every pair in default on each of ``dates``, from the drops up to that date alone.

    Loan state, offer and repaid total change only with a drop, so each has a span of dates
    for every version. Where the three spans of a loan overlap the balance is fixed, and only
    the dates on which it is overdue are listed: the work follows the rows returned.
    """
    def spans(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        # One row a key and drop, so a window holds no more rows than there are dates.
        following = F.lead("business_date").over(Window.partitionBy(*keys).orderBy("business_date"))
        return df.withColumn(f"{name}_to", following).withColumnRenamed("business_date", f"{name}_from")

    so_far = Window.partitionBy("loan_id").orderBy("business_date")
    repaid = hist.daily.select(
        "loan_id", "business_date", F.sum(F.coalesce("_repay", F.lit(0))).over(so_far).alias("repaid")
    )
    # Nothing is repaid before a loan's first transaction: a span without a start.
    before_any = hist.offers.select("loan_id").distinct().select(
        "loan_id", F.lit(None).cast("date").alias("business_date"), F.lit(0).alias("repaid")
    )
    loans = spans(hist.user_loans, ["loan_id", "user_id"], "loan").filter(F.col("status").isin(list(BALANCE_STATUSES)))
    offers = spans(hist.offers.select("loan_id", "tenure", "total_amount", "business_date"), ["loan_id"], "offer")
    repaid = spans(before_any.unionByName(repaid), ["loan_id"], "repaid")
    start = F.greatest("loan_from", "offer_from", "repaid_from")
    end = F.least("loan_to", "offer_to", "repaid_to")  # null where no version follows
    due = lending.due_date(F.col("approved_date"), F.col("tenure"))
    fixed = (
        loans.join(offers, "loan_id")
        .join(repaid, "loan_id")
        .select(
            F.col("user_id").alias("defaulter_id"), "loan_id", start.alias("start"), end.alias("end"), due.alias("due"),
            (F.col("total_amount") - F.col("repaid")).cast("decimal(15,2)").alias("remaining_balance"),
        )
        .filter((F.col("remaining_balance") > 0) & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
    )
    all_dates = F.lit(list(dates)) if dates else F.array().cast("array<date>")
    overdue = F.filter(
        all_dates,
        lambda d: (d >= F.col("start")) & (d > F.col("due")) & (F.col("end").isNull() | (d < F.col("end"))),
    )
    return fixed.withColumn("business_date", F.explode(overdue)).select(
        "business_date", "defaulter_id", "loan_id", "remaining_balance",
        F.datediff("business_date", "due").cast("int").alias("days_past_due"),
    )


def replayed_balances(
    spark: SparkSession,
    root: str,
    until: dt.date | str = lending.DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Balances after the daily runs up to ``until`` with every stored resolution pair
    applied (remaining balance 0; other columns unchanged)."""
    day = as_date(until)
    run_ts = run_ts or lending.default_run_ts(day)
    hist = History(spark, root, day)
    return lending.apply_resolutions(hist.current_balances(run_ts), stored_resolution_pairs(hist))
