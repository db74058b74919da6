"""File sources: Parquet tables, CSV and JSON landing folders, dated drops and reports.

Every reader takes an explicit schema, so no job pays for inference and a drifting file
cannot change a table's types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# How a missing value is written in landed CSV files, so that it stays distinct from
# an empty string (which is written as "").
CSV_NULL = "\\N"


def read_csv(
    spark: SparkSession, glob: str, schema: StructType, header: bool = True, null_value: str = CSV_NULL
) -> DataFrame:
    """A glob of CSV files with a header row, under a fixed schema. Text is read as
    written: no trimming, '""' is an empty string and ``null_value`` a null."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("nullValue", null_value)
        .csv(glob)
    )


def read_json(spark: SparkSession, glob: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Files that each hold one JSON array (one row per element), under a fixed schema.

    Multi-line JSON files cannot be split, so parallelism comes from the number of
    files; daily drops land as many files.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(glob)


def drop_glob(root: str, entity: str, business_date: dt.date | str) -> str:
    """``<root>/<yyyyMMdd>/<entity>*.json``: one entity's files of one business date."""
    day = business_date if isinstance(business_date, dt.date) else dt.date.fromisoformat(business_date)
    return f"{root.rstrip('/')}/{day.strftime('%Y%m%d')}/{entity}*.json"


def read_json_drop(
    spark: SparkSession, root: str, entity: str, business_date: dt.date | str, schema: StructType
) -> DataFrame:
    """One entity's JSON drop of one day, read from that day's folder only."""
    return read_json(spark, drop_glob(root, entity, business_date), schema)


def read_drop(
    spark: SparkSession,
    path: str,
    schema: StructType,
    business_date: dt.date | str,
    date_col: str = "business_date",
) -> DataFrame:
    """Rows of one business date from a Parquet table holding every drop.

    The equality filter is pushed into the scan: on a table partitioned by
    ``date_col`` only that folder is listed and read, on a flat table only row groups
    whose statistics can hold the date are decoded.
    """
    day = business_date if isinstance(business_date, dt.date) else dt.date.fromisoformat(business_date)
    return spark.read.schema(schema).parquet(path).filter(F.col(date_col) == F.lit(day))


def read_report_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Landed report files as ``(path, modified, body)``: one row per file, whole text.

    A report's headings apply to the lines below them, so a report is never split
    across tasks; scale comes from many files.
    """
    return (
        spark.read.text(glob, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("value").alias("body"),
        )
    )
