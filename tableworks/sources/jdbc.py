"""Relational databases over JDBC: parallel range reads and staged in-place upserts.

Reads split the key range into ``num_partitions`` ranges, one query per task. The
in-place upsert writes the incoming rows to a staging table in parallel with Spark,
then lets the database delete the matched keys and insert the staged rows in one
transaction, so readers of the target never see a half-applied batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """A table read in ``num_partitions`` parallel ranges of ``partition_column``.

    Without ``bounds`` the key's minimum and maximum are fetched first with one
    aggregate query (a single row reaches the driver).
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, probe, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(row["lo"]), int(row["hi"]) + 1)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=bounds[0],
        upperBound=bounds[1],
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None
) -> None:
    """Append to or replace a table; each task writes its partition in batches."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def upsert_sql(table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> list[str]:
    """The statements that apply a staged batch: delete matched keys, insert all.

    A retried task may have staged its rows twice, so repeats are inserted once.
    """
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols = ", ".join(columns)
    return [
        f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
        f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staging}",
    ]


def upsert_jdbc_staged(
    incoming: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    connect: Callable[[], Any],
    staging: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Upsert ``incoming`` (one row per key) into ``table`` in place.

    ``connect`` returns a DB-API connection to the same database. The staging table
    is cleared, loaded by Spark in parallel, and then one transaction deletes the
    target rows whose key is staged and inserts the staged rows.
    """
    staging = staging or f"{table}_staging"
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(f"DELETE FROM {staging}")
        conn.commit()
        write_jdbc(incoming, url, staging, "append", properties)
        for statement in upsert_sql(table, staging, keys, incoming.columns):
            cur.execute(statement)
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        conn.close()
