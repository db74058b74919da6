"""Catalog tables: create once, then insert rows or query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table (optionally at ``location`` and partitioned) unless it
    already exists; an existing table is left as it is."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parts}{where}")


def insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append (or replace) rows by column name; columns missing from ``df`` fail."""
    table_cols = df.sparkSession.table(name).columns
    df.select(*table_cols).write.insertInto(name, overwrite=overwrite)
