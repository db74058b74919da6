"""Integrity checks: column rules, duplicate keys and orphaned references.

Plain Parquet tables enforce no constraints, so the rules a relational schema would
enforce (NOT NULL, ENUM domains, VARCHAR lengths, primary and foreign keys) run as
DataFrame checks. Each check is one narrow projection or one aggregation, never a
driver-side loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One column rule. ``broken`` builds the condition true for rows that break it
    (built on use, so rules can be declared before a session exists)."""

    name: str
    condition: Callable[[], Column]

    @property
    def broken(self) -> Column:
        return self.condition()


def not_null(col: str) -> Rule:
    return Rule(f"not_null:{col}", lambda: F.col(col).isNull())


def domain(col: str, allowed: Sequence[str]) -> Rule:
    """Allowed values, compared exactly and case-sensitively; null is not checked here."""
    values = list(allowed)
    return Rule(f"domain:{col}", lambda: F.col(col).isNotNull() & ~F.col(col).isin(values))


def max_length(col: str, n: int) -> Rule:
    """At most ``n`` characters."""
    return Rule(f"max_length:{col}", lambda: F.length(F.col(col)) > F.lit(n))


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Sorted names of the rules a row breaks, as ``array<string>`` (empty when valid)."""
    flags = [F.when(r.broken, F.lit(r.name)) for r in rules]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*flags)))


def check_columns(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows carrying a ``rules`` column.

    One pass computes the broken-rule array; both outputs are filters of it, so a
    caller writing both should persist or checkpoint ``df`` first.
    """
    flagged = df.withColumn("rules", broken_rules(rules))
    valid = flagged.filter(F.size("rules") == 0).drop("rules")
    rejected = flagged.filter(F.size("rules") > 0)
    return valid, rejected


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with ``n_rows``.

    A partial (map-side) count per key keeps one hot key from overloading a task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` has no ``parent_col`` value in ``parent``.

    A left anti-join on the key; null references are never orphans.
    """
    parent_keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(
        F.col("_parent_key").isNotNull()
    )
    return (
        child.filter(F.col(child_col).isNotNull())
        .join(parent_keys, F.col(child_col) == F.col("_parent_key"), "left_anti")
    )
