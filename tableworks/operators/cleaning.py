"""Cleaning operators: defaults for missing values and carrying values down an order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls per column with a default of the column's own type (for example
    0 for totals, 'NA' for text, -1 for prices)."""
    out = df
    for col, value in defaults.items():
        dtype = df.schema[col].dataType
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(dtype)))
    return out


def forward_fill(
    df: DataFrame, cols: Sequence[str], partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Each of ``cols`` replaced by its latest non-null value at or before the row,
    within ``partition_by`` in ``order_by`` order; columns are filled independently.

    One window per partition key: a partition (for example one report) is processed
    by one task, so keys must be bounded in size; scale comes from many keys.
    """
    running = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = df
    for col in cols:
        out = out.withColumn(col, F.last(F.col(col), ignorenulls=True).over(running))
    return out
