"""Table maintenance on immutable files: upserts, insert-if-absent and surrogate keys.

Parquet has no MERGE or DELETE, so every operation returns the next version of a
table as a DataFrame; the caller writes it as a new version (``sources.store``) and
never over the files it is reading.

The drop-based operations share one rule, applied per key and drop (business date):
rows that are exact repeats count once, and a drop holding *different* rows for one
key is a conflict whose rows are set aside. Both are decided by a single grouped
aggregation comparing the minimum and maximum row of the group, which combines
map-side and so copes with keys that hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _payload_cols(df: DataFrame, keys: Sequence[str], drop_col: str) -> list[str]:
    return [c for c in df.columns if c not in keys and c != drop_col]


def accept_per_drop(
    df: DataFrame, keys: Sequence[str], drop_col: str = "business_date"
) -> tuple[DataFrame, DataFrame]:
    """One accepted row per (key, drop), and the (key, drop) groups in conflict.

    Returns ``(accepted, conflicts)``. ``accepted`` keeps the columns of ``df``;
    ``conflicts`` holds the conflicting rows themselves, de-duplicated.
    """
    payload = _payload_cols(df, keys, drop_col)
    row = F.struct(*payload) if payload else F.struct(F.lit(1).alias("_"))
    grouped = df.groupBy(*keys, drop_col).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    accepted = grouped.filter(same).select(
        *keys, drop_col, *[F.col("_lo")[c].alias(c) for c in payload]
    )
    bad = grouped.filter(~same).select(*keys, drop_col)
    conflicts = df.join(bad, [*keys, drop_col], "left_semi").dropDuplicates()
    return accepted.select(*df.columns), conflicts


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "business_date"
) -> DataFrame:
    """The row with the greatest ``order_col`` for each key (values unique per key)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(
        *df.columns
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "business_date"
) -> DataFrame:
    """The row with the smallest ``order_col`` for each key (values unique per key)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(
        *df.columns
    )


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole (nulls included), insert new keys, keep the rest.

    ``incoming`` must hold one row per key (see ``accept_per_drop``).
    """
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def same_partitions(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """The rows of ``stored`` whose partition ``column`` has a value that ``incoming`` has too.

    The distinct values (dates, say) are fetched first, so that only their folders are read: what
    an append compares then grows with the new rows and not with the table.
    """
    values = [r[0] for r in incoming.select(column).distinct().collect()]
    return stored.filter(F.col(column).isin(values))


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rows of ``incoming`` to append: the first row (by ``order_by``) of each key not
    already in ``target``. Stored rows win, so rerunning the same input adds nothing.

    The first row per key is a ``min_by`` aggregate rather than a window, so a key
    with many candidate rows is combined map-side instead of sorted in one task.
    """
    order = F.struct(*order_by)
    others = [c for c in incoming.columns if c not in keys]
    first = incoming.groupBy(*keys).agg(
        F.min_by(F.struct(*others), order).alias("_row")
    ).select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    return first.join(target.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def assign_ids(
    dim: DataFrame,
    incoming_keys: DataFrame,
    natural_key: str,
    id_col: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """New dimension rows: ids for natural keys not yet in ``dim``.

    New keys are numbered consecutively above the current maximum id, in ascending
    natural-key order; existing ids never change. The numbering uses a global sort
    (range-partitioned, so it spreads over tasks) followed by ``zipWithIndex``-style
    offsets computed per partition, not an unpartitioned window: the per-partition
    counts are the only data that meets in one place.
    """
    order = list(order_by) if order_by else [natural_key]
    new_keys = (
        incoming_keys.select(*dict.fromkeys([*order, natural_key]))
        .distinct()
        .join(dim.select(natural_key), natural_key, "left_anti")
    )
    base = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    ranked = dense_rank_global(new_keys, order, "_rank")
    # ``base`` is a single aggregated row, so broadcasting it is bounded.
    return ranked.join(F.broadcast(base), how="left").select(
        (F.col("_base") + F.col("_rank")).cast("bigint").alias(id_col),
        F.col(natural_key),
    )


def dense_rank_global(df: DataFrame, order_cols: str | Sequence[str], out_col: str) -> DataFrame:
    """Number the (distinct) rows of ``df`` 1, 2, 3... in ascending ``order_cols`` order.

    Sorts with a range partitioning, counts rows per partition, and adds the running
    count of the earlier partitions to a row number within each partition. The only
    single-task step is the sum over one count per partition.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    sorted_df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    # Materialize once (reliable checkpoint in the shared folder): the partition id
    # is read by two branches below and must be the same in both.
    with_pid = sorted_df.withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*cols)
    numbered = with_pid.withColumn("_rn", F.row_number().over(within))
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_rn")).cast("bigint").alias(out_col)
    )
