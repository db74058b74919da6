"""File sinks: partitioned CSV and Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tableworks.sources.files import CSV_NULL

#: Types that rows can't be sorted by.
UNORDERED = (T.MapType, T.VariantType)


def gathered(df: DataFrame, partition_col: str) -> DataFrame:
    """``df`` dealt out by ranges of ``partition_col``, then of its other columns.

    A folder's rows lie in few tasks and give few files, yet a value that fills much of the
    table is shared by several.
    """
    others = [f.name for f in df.schema if f.name != partition_col and not isinstance(f.dataType, UNORDERED)]
    return df.repartitionByRange(partition_col, *others[:2])


def write_csv_by(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Header-less CSV with one sub-folder per value of ``partition_col``.

    Text is written exactly: leading and trailing spaces are kept (Spark's CSV writer
    trims them by default), and an empty string stays distinct from a null.
    """
    (
        gathered(df, partition_col)
        .write.mode(mode)
        .partitionBy(partition_col)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(
    df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", null_value: str = CSV_NULL
) -> None:
    """CSV with text kept exactly; nulls written as ``null_value`` and empty strings as
    '""', so reading back with ``files.read_csv`` restores both."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "append") -> None:
    """Parquet laid out by ``partition_col`` (for example ``record_date``), so readers
    filtering on it list and read only the matching folders."""
    gathered(df, partition_col).write.mode(mode).partitionBy(partition_col).parquet(path)
