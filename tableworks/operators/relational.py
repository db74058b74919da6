"""Relational patterns: exclusion joins, hierarchies, ordered string aggregation, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import ensure_checkpoint_dir


def new_rows(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose (single or composite) key is absent from ``target``.

    The target is first cut down to the incoming keys, which the planner can send to its
    tasks when they are few, so adding a little to a large table does not shuffle the table.
    """
    known = target.select(*keys).join(incoming.select(*keys), list(keys), "left_semi")
    return incoming.join(known, list(keys), "left_anti")


def matching_rows(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is staged (``IN`` / ``EXISTS`` as a semi-join)."""
    return target.join(staged.select(*keys).distinct(), list(keys), "left_semi")


def not_in(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    ignore_nulls: bool = False,
) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN ``right.right_col``.

    With ``ignore_nulls`` the nulls of ``right`` are dropped first, which makes this a
    plain anti-join. Otherwise SQL three-valued logic applies: one null on the right
    empties the result, and an empty right keeps every row (null keys included).
    The null-aware form is an anti-join plus a one-row summary of ``right`` (has a
    null, is empty), so neither side has to be broadcast whole.
    """
    values = right.select(F.col(right_col).alias("_v"))
    present = values.filter(F.col("_v").isNotNull()).distinct()
    excluded = left.join(present, F.col(left_col) == F.col("_v"), "left_anti")
    if ignore_nulls:
        return excluded.filter(F.col(left_col).isNotNull())
    summary = values.agg(
        F.count(F.lit(1)).alias("_n_right"),
        F.max(F.col("_v").isNull().cast("int")).alias("_has_null"),
    )
    keep = (F.col("_n_right") == 0) | (
        (F.coalesce(F.col("_has_null"), F.lit(0)) == 0) & F.col(left_col).isNotNull()
    )
    # The summary is a single row: broadcasting it is bounded by construction.
    return excluded.join(F.broadcast(summary), how="left").filter(keep).select(*left.columns)


def with_parent(
    df: DataFrame, id_col: str, parent_col: str, name_col: str, parent_name: str = "parent_name"
) -> DataFrame:
    """Each row with its parent's name (a self-join on ``parent_col = id_col``); rows
    with a null or unknown parent are absent."""
    parents = df.select(F.col(id_col).alias("_pid"), F.col(name_col).alias(parent_name))
    return df.join(parents, F.col(parent_col) == F.col("_pid")).drop("_pid")


def ordered_concat(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    order: str,
    sep: str = ",",
    distinct: bool = False,
) -> DataFrame:
    """Per group, the non-null ``value`` texts joined with ``sep`` in ``order`` order;
    null when a group has none. No truncation.

    The per-group list is the output itself, so its size is the group's result size;
    the sort runs inside each group's task, not on the driver.
    """
    pairs = df.filter(F.col(value).isNotNull()).select(
        *by, F.struct(F.col(order).alias("o"), F.col(value).cast("string").alias("v")).alias("_p")
    )
    collect = F.collect_set if distinct else F.collect_list
    grouped = pairs.groupBy(*by).agg(collect("_p").alias("_ps"))
    joined = F.array_join(F.transform(F.array_sort("_ps"), lambda p: p["v"]), sep)
    return grouped.select(*by, joined.alias("_joined"))


def top_by(
    df: DataFrame, order: Sequence[Column], n: int = 1
) -> DataFrame:
    """The first ``n`` rows under ``order``: a distributed top-k (each task keeps its
    best ``n``), for reports whose size is the point."""
    return df.orderBy(*order).limit(n)


def ancestors(
    spark: SparkSession,
    edges: DataFrame,
    child_col: str = "child",
    parent_col: str = "parent",
) -> DataFrame:
    """Every (node, ancestor, depth) reached by following parent links one or more times.

    Each round doubles how far is looked: pairs exactly as far apart as was reached so far are
    joined with all pairs known, so a hierarchy of a thousand levels takes ten rounds. ``depth`` is
    the smallest number of links, and cycles end when they bring no new pair. Only a round's new
    pairs are checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(child_col).alias("node"), F.col(parent_col).alias("ancestor")).distinct()
    nodes = edges.select(F.col(child_col).alias("ancestor")).distinct()
    # Only links to existing nodes can be followed.
    known = links.join(nodes, "ancestor", "left_semi").select("node", "ancestor", F.lit(1).alias("depth")).checkpoint()
    reached = 1
    while True:
        far = known.filter(F.col("depth") == reached).select("node", F.col("ancestor").alias("_middle"))
        further = known.select(F.col("node").alias("_middle"), "ancestor", (F.col("depth") + reached).alias("depth"))
        found = far.join(further, "_middle").groupBy("node", "ancestor").agg(F.min("depth").alias("depth"))
        fresh = found.join(known.select("node", "ancestor"), ["node", "ancestor"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        reached *= 2


def series(spark: SparkSession, start: int, stop: int, col: str = "nums") -> DataFrame:
    """The integers ``start`` to ``stop`` as bigints in column ``col``, none if ``stop`` is smaller.

    What a recursive query counts up row by row is generated in parallel, at any length.
    """
    return spark.range(start, stop + 1).withColumnRenamed("id", col)
