"""Device telemetry: cleaning and tumbling-window statistics per turbine.

Readings arrive in long form (timestamp, variable, value as text, device). The job
removes repeated readings, optionally drops incomplete rows, parses the value text
and computes per-device (optionally per-variable) statistics over epoch-aligned
windows: mean, minimum, maximum, sample standard deviation and the last value.

Plan shape: de-duplication and the window aggregate are two hash shuffles; the
de-duplication key is the whole reading, so a device holding a large share of the
rows is spread over many tasks, and the window aggregate combines map-side before
its shuffle on (device, window).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.expressions import (
    alpha_or_number,
    approx_distinct,
    last_non_null,
    parse_number,
    to_local_time,
)
from tableworks.session import new_run_dir, use_utc
from tableworks.sources.files import read_csv, read_table
from tableworks.sources.sinks import write_csv_by
from tableworks.sources.store import TableStore

LOG = logging.getLogger(__name__)

READING_COLUMNS = ("timestamp", "variable", "value", "device")
LOCAL_ZONE = "America/Los_Angeles"

# The landing files' declared schema: four columns, value kept as text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("device", T.StringType()),
    ]
)

ROLLUP_COLUMNS = (
    "device", "timestamp", "WTUR1_W_Avg", "WTUR1_W_Min", "WTUR1_W_Max",
    "WTUR1_W_Stddev", "WTUR1_W_Last", "timestamp_z",
)

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("WTUR1_W_Avg", T.DoubleType()),
        T.StructField("WTUR1_W_Min", T.DoubleType()),
        T.StructField("WTUR1_W_Max", T.DoubleType()),
        T.StructField("WTUR1_W_Stddev", T.DoubleType()),
        T.StructField("WTUR1_W_Last", T.DoubleType()),
        T.StructField("timestamp_z", T.TimestampNTZType()),
    ]
)


def deduplicate(readings: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """Readings equal in all four fields count once (nulls compare equal); with
    ``drop_nulls``, rows with any missing field are then removed."""
    out = readings.select(*READING_COLUMNS).distinct()
    return out.dropna(how="any") if drop_nulls else out


def _statistics(value: Column) -> list[Column]:
    """Statistics of the parsed ``value`` of a window's readings."""
    return [
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.stddev_samp(value).alias("stddev_value"),
        last_non_null(value, F.col("timestamp")).alias("last_value"),
    ]


def window_stats(
    readings: DataFrame,
    keys: Sequence[str] = ("device",),
    duration: str = "10 minutes",
    with_count: bool = False,
    drop_nulls: bool = False,
    deduplicated: bool = False,
) -> DataFrame:
    """Statistics of parsed values per key and epoch-aligned window [start, end),
    after removing repeated readings (and, with ``drop_nulls``, incomplete ones).

    Rows with a null timestamp fall in no window. A window whose values all fail to
    parse gives null statistics; a single value gives a null deviation.

    Two aggregations, each combined map-side before its shuffle: the de-duplication
    collapses copies of a reading where they are read, so even a reading repeated a
    huge number of times never lands whole in one task, and the window aggregate
    ships partial statistics. (Partitioning once by (keys, window) would save the
    second shuffle but send every copy of a reading to one task.)
    """
    rows = readings.filter(F.col("timestamp").isNotNull())
    if drop_nulls:
        rows = rows.dropna(how="any", subset=list(READING_COLUMNS))
    rows = rows.withColumn("_w", F.window("timestamp", duration))
    if not deduplicated:
        rows = rows.select(*READING_COLUMNS, "_w").distinct()
    parsed = rows.withColumn("_v", parse_number(F.col("value")))
    aggs = _statistics(F.col("_v"))
    if with_count:
        aggs.append(F.count("_v").alias("n_values"))
    grouped = parsed.groupBy(*keys, "_w").agg(*aggs)
    return grouped.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in grouped.columns if c not in (*keys, "_w")],
    )


def rollup(readings: DataFrame, duration: str = "10 minutes", drop_nulls: bool = False) -> DataFrame:
    """Per-device window statistics in the turbine report layout, variables pooled."""
    return _report_layout(window_stats(readings, ("device",), duration, drop_nulls=drop_nulls))


def both_rollups(clean: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """``rollup`` with and without incomplete rows, over readings that are already de-duplicated.

    Both come from one pass and are told apart by ``null_status``.
    """
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in READING_COLUMNS])
    rows = clean.filter(F.col("timestamp").isNotNull()).select(
        "device", "timestamp", F.window("timestamp", duration).alias("_w"), parse_number(F.col("value")).alias("_v"), whole.alias("_whole")
    )
    v = F.col("_v")
    found = rows.groupBy("device", "_w").agg(
        F.struct(F.lit("with-nulls").alias("null_status"), *_statistics(v)).alias("_all"),
        F.struct(F.lit("without-nulls").alias("null_status"), *_statistics(F.when(F.col("_whole"), v))).alias("_complete"),
        F.bool_or("_whole").alias("_any"),
    )
    both = F.when(F.col("_any"), F.array("_all", "_complete")).otherwise(F.array("_all"))
    stats = found.select("device", F.col("_w.start").alias("window_start"), F.inline(both))
    return _report_layout(stats, "null_status")


def _report_layout(stats: DataFrame, *labels: str) -> DataFrame:
    return stats.select(
        *labels,
        "device",
        F.col("window_start").alias("timestamp"),
        F.col("avg_value").alias("WTUR1_W_Avg"),
        F.col("min_value").alias("WTUR1_W_Min"),
        F.col("max_value").alias("WTUR1_W_Max"),
        F.col("stddev_value").alias("WTUR1_W_Stddev"),
        F.col("last_value").alias("WTUR1_W_Last"),
        to_local_time(F.col("window_start"), LOCAL_ZONE).alias("timestamp_z"),
    )


def cleaning_counts(readings: DataFrame) -> DataFrame:
    """Rows before cleaning, after removing repeats, and after dropping incomplete rows.

    One aggregation: count per distinct reading (combined map-side), then one row. The readings
    are dealt out evenly first, so that what a task combines does not grow with the files.
    """
    return counts_of(count_copies(readings))


def count_copies(readings: DataFrame) -> DataFrame:
    """Each distinct reading with the number of its copies, ``_n``."""
    return readings.hint("rebalance").groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def counts_of(per_reading: DataFrame) -> DataFrame:
    """:func:`cleaning_counts` from the result of :func:`count_copies`."""
    complete = F.col("timestamp").isNotNull() & F.col("variable").isNotNull() & \
        F.col("value").isNotNull() & F.col("device").isNotNull()
    return per_reading.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count(F.lit(1)).cast("bigint").alias("rows_deduplicated"),
        F.count_if(complete).cast("bigint").alias("rows_complete"),
    )


def power_curve(stats: DataFrame, power: str = "GEN_W", wind: str = "WIND_MS", step: float = 0.5) -> DataFrame:
    """Mean power per device and wind-speed step, beside the mean of all devices there.

    ``stats`` are window statistics per device and variable; a window counts when it has a
    mean of both variables. Only one row a device and step reaches the comparison.
    """
    def mean_of(variable: str):
        return F.max(F.when(F.col("variable") == variable, F.col("avg_value")))

    windows = (
        stats.filter(F.col("variable").isin(power, wind))
        .groupBy("device", "window_start")
        .agg(mean_of(power).alias("_power"), mean_of(wind).alias("_wind"))
        .dropna(subset=["_power", "_wind"])
    )
    # Sums of doubles depend on the order of the rows, so the mean is rounded before it is cut.
    steps = F.round("_wind", 6) / step
    below = F.rint(steps) - F.when(F.rint(steps) > steps, 1.0).otherwise(0.0)
    per_device = windows.groupBy("device", (below * step).alias("wind_speed")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.sum("_power").alias("_total")
    )
    fleet = Window.partitionBy("wind_speed")
    return per_device.select(
        "device", "wind_speed", "n_windows",
        (F.col("_total") / F.col("n_windows")).alias("avg_power"),
        (F.sum("_total").over(fleet) / F.sum("n_windows").over(fleet)).alias("fleet_power"),
    )


def distinct_devices(readings: DataFrame) -> DataFrame:
    return readings.select("device").filter(F.col("device").isNotNull()).distinct()


def parse_failures(readings: DataFrame) -> DataFrame:
    """Rows whose value text is present but not a number, counted per device,
    variable and exact text (repeats included)."""
    bad = readings.filter(F.col("value").isNotNull() & parse_number(F.col("value")).isNull())
    return bad.groupBy("device", "variable", F.col("value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def value_kinds(readings: DataFrame) -> DataFrame:
    """Each distinct raw value text (null included) classified Number or Alphabet."""
    return readings.select("value").distinct().select(
        "value", alpha_or_number(F.col("value")).alias("kind")
    )


def device_series(with_nulls: DataFrame, without_nulls: DataFrame) -> DataFrame:
    """Window means of both rollups, labelled, laid out by device and time.

    Range partitioning on (device, timestamp) keeps each device's rows together and
    in order while splitting a device with many windows over several tasks.
    """
    def label(df: DataFrame, status: str) -> DataFrame:
        return df.select(
            "device",
            F.lit(status).alias("null_status"),
            "timestamp",
            F.col("WTUR1_W_Avg").alias("mean"),
        )

    both = label(with_nulls, "with-nulls").unionByName(label(without_nulls, "without-nulls"))
    return both.repartitionByRange("device", "timestamp").sortWithinPartitions(
        "device", "timestamp", "null_status"
    )


def preview(rollup_df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by device (nulls first) and time: a top-k, planned as
    ``TakeOrderedAndProject`` so each task keeps only its best ``n`` rows."""
    return rollup_df.orderBy(F.col("device").asc_nulls_first(), F.col("timestamp")).limit(n)


def approx_quantiles(readings: DataFrame, duration: str = "1 hour", accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of parsed values per device and window.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy),
    so a busy device costs memory proportional to the sketch, not its rows.
    """
    complete = readings.dropna(how="any", subset=list(READING_COLUMNS)).withColumn(
        "_w", F.window("timestamp", duration)
    )
    clean = (
        complete.select(*READING_COLUMNS, "_w")
        .distinct()
        .withColumn("_v", parse_number(F.col("value")))
    )
    grouped = clean.filter(F.col("_v").isNotNull()).groupBy("device", "_w").agg(
        F.count("_v").alias("n_values"),
        F.percentile_approx("_v", [0.5, 0.95], accuracy).alias("_q"),
    )
    return grouped.select(
        "device",
        F.col("_w.start").alias("window_start"),
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
    )


def approx_active_devices(readings: DataFrame, duration: str = "1 hour", lg_k: int = 14) -> DataFrame:
    """Approximate distinct devices per window with a mergeable HLL sketch: exact for
    small windows (list mode), about 0.8% standard error at ``lg_k`` 14 for large."""
    rows = readings.filter(F.col("timestamp").isNotNull() & F.col("device").isNotNull())
    grouped = rows.groupBy(F.window("timestamp", duration).alias("_w")).agg(
        approx_distinct(F.col("device"), lg_k).alias("approx_devices")
    )
    return grouped.select(F.col("_w.start").alias("window_start"), "approx_devices")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "readings")


def rollup_with_nulls_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute statistics per turbine after removing repeats, incomplete rows kept."""
    return rollup(_readings(spark, root), "10 minutes", drop_nulls=False)


def rollup_without_nulls_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute statistics per turbine after removing repeats and incomplete rows."""
    return rollup(_readings(spark, root), "10 minutes", drop_nulls=True)


def rollup_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per turbine, incomplete rows kept."""
    return rollup(_readings(spark, root), "1 hour", drop_nulls=False)


def rollup_by_variable_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute statistics per turbine and variable (not pooled), complete rows only."""
    stats = window_stats(
        _readings(spark, root), ("device", "variable"), "10 minutes", with_count=True, drop_nulls=True
    )
    return stats.select(
        "device", "variable", "window_start", "avg_value", "min_value", "max_value",
        "stddev_value", "last_value", "n_values",
    )


def cleaning_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_counts(_readings(spark, root))


def devices_report(spark: SparkSession, root: str) -> DataFrame:
    return distinct_devices(_readings(spark, root))


def parse_failures_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the readings whose value is no number to a quarantine and count them there."""
    readings = _readings(spark, root)
    bad = readings.filter(F.col("value").isNotNull() & parse_number(F.col("value")).isNull())
    store = TableStore(spark, new_run_dir(spark, "telemetry"))
    return parse_failures(store.publish("readings", {"readings_quarantine": bad})["readings_quarantine"])


def power_curve_report(spark: SparkSession, root: str) -> DataFrame:
    """Power curve of every turbine, to find those below the others at the same wind speed."""
    return power_curve(rollup_by_variable_report(spark, root))


def value_kinds_report(spark: SparkSession, root: str) -> DataFrame:
    return value_kinds(_readings(spark, root))


def preview_report(spark: SparkSession, root: str) -> DataFrame:
    return preview(rollup_with_nulls_report(spark, root))


def device_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the mean series of every turbine, in order of device and time."""
    readings = _readings(spark, root)
    series = device_series(rollup(readings), rollup(readings, drop_nulls=True))
    return TableStore(spark, new_run_dir(spark, "telemetry")).publish("series", {"device_series": series})["device_series"]


def approx_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_readings(spark, root))


def approx_active_devices_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_active_devices(_readings(spark, root))


def export_by_device(spark: SparkSession, rollup_df: DataFrame, out_dir: str) -> DataFrame:
    """Write a rollup as header-less CSV, one folder per device, replacing earlier
    output; return the files read back (device from the folder name)."""
    write_csv_by(rollup_df.select(*ROLLUP_COLUMNS), out_dir, "device")
    return read_rollup_csv(spark, out_dir)


def read_rollup_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    back = (
        spark.read.schema(ROLLUP_SCHEMA)
        .option("header", False)
        .option("basePath", out_dir)
        .csv(out_dir)
    )
    return back.select(*ROLLUP_COLUMNS)


def export_by_device_report(spark: SparkSession, root: str) -> DataFrame:
    """The with-nulls rollup written per device to a fresh folder and read back."""
    out_dir = new_run_dir(spark, "telemetry_export")
    return export_by_device(spark, rollup_with_nulls_report(spark, root), out_dir)


def run_batch(spark: SparkSession, landing_glob: str, out_dir: str) -> DataFrame:
    """The whole telemetry job over a CSV landing folder.

    Reads the four-column CSV under its declared schema, records the row counts
    after each cleaning step (written beside the output and logged), sets aside
    readings whose value is not a number, writes both rollups per
    device as header-less CSV and the per-device mean series, and returns both
    rollups stacked with a ``null_status`` label, read back from what was written.
    The de-duplicated readings and both rollups feed several outputs, so each is stored once.
    """
    use_utc(spark)
    readings = read_csv(spark, landing_glob, LANDING_SCHEMA, header=True)
    store = TableStore(spark, new_run_dir(spark, "telemetry"))
    deduplicated = store.publish("clean", {"distinct_readings": count_copies(readings)})["distinct_readings"]
    counts_of(deduplicated).write.mode("overwrite").parquet(f"{out_dir}/cleaning_counts")
    counts = spark.read.parquet(f"{out_dir}/cleaning_counts").first()
    LOG.info(
        "readings: %d rows, %d after removing repeats, %d complete",
        counts.rows_raw, counts.rows_deduplicated, counts.rows_complete,
    )
    rollups = store.publish("rollups", {"rollups": both_rollups(deduplicated)})["rollups"]
    outputs = {s: rollups.filter(F.col("null_status") == s).drop("null_status") for s in ("with-nulls", "without-nulls")}
    # Readings whose value text is present but not a number, kept for inspection.
    readings.filter(F.col("value").isNotNull() & parse_number(F.col("value")).isNull()).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    for status, df in outputs.items():
        write_csv_by(df, f"{out_dir}/{status}", "device")
    back = {s: read_rollup_csv(spark, f"{out_dir}/{s}") for s in outputs}
    device_series(outputs["with-nulls"], outputs["without-nulls"]).write.mode("overwrite").parquet(
        f"{out_dir}/device_series"
    )
    stacked = [
        df.select(F.lit(status).alias("null_status"), *ROLLUP_COLUMNS) for status, df in back.items()
    ]
    return stacked[0].unionByName(stacked[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per table) for the reports above.

_PARSE_SQL = (
    "CASE WHEN regexp_full_match(trim(value, ' '), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(CAST(trim(value, ' ') AS DOUBLE)) "
    "THEN CAST(trim(value, ' ') AS DOUBLE) END"
)


def _window_sql(seconds: int) -> str:
    return f"make_timestamp((epoch_us(timestamp) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


def _rollup_sql(seconds: int, drop_nulls: bool) -> str:
    where = (
        "WHERE timestamp IS NOT NULL AND variable IS NOT NULL AND value IS NOT NULL "
        "AND device IS NOT NULL"
        if drop_nulls
        else "WHERE timestamp IS NOT NULL"
    )
    return f"""
WITH d AS (SELECT DISTINCT timestamp, variable, value, device FROM readings),
p AS (SELECT device, timestamp, {_window_sql(seconds)} AS ws, {_PARSE_SQL} AS v FROM d {where})
SELECT device, ws AS timestamp, avg(v) AS WTUR1_W_Avg, min(v) AS WTUR1_W_Min,
       max(v) AS WTUR1_W_Max, stddev_samp(v) AS WTUR1_W_Stddev,
       arg_max(v, (timestamp, v)) FILTER (WHERE v IS NOT NULL) AS WTUR1_W_Last,
       CAST(timezone('America/Los_Angeles', timezone('UTC', ws)) AS TIMESTAMP) AS timestamp_z
FROM p GROUP BY device, ws"""


ROLLUP_WITH_NULLS_SQL = _rollup_sql(600, drop_nulls=False)
ROLLUP_WITHOUT_NULLS_SQL = _rollup_sql(600, drop_nulls=True)
ROLLUP_HOURLY_SQL = _rollup_sql(3600, drop_nulls=False)

ROLLUP_BY_VARIABLE_SQL = f"""
WITH d AS (SELECT DISTINCT timestamp, variable, value, device FROM readings),
p AS (SELECT device, variable, timestamp, {_window_sql(600)} AS ws, {_PARSE_SQL} AS v FROM d
      WHERE timestamp IS NOT NULL AND variable IS NOT NULL AND value IS NOT NULL
        AND device IS NOT NULL)
SELECT device, variable, ws AS window_start, avg(v) AS avg_value, min(v) AS min_value,
       max(v) AS max_value, stddev_samp(v) AS stddev_value,
       arg_max(v, (timestamp, v)) FILTER (WHERE v IS NOT NULL) AS last_value,
       count(v) AS n_values
FROM p GROUP BY device, variable, ws"""

PREVIEW_SQL = f"""
SELECT * FROM ({ROLLUP_WITH_NULLS_SQL}) r
ORDER BY device ASC NULLS FIRST, timestamp LIMIT 20"""

DEVICE_SERIES_SQL = f"""
SELECT device, 'with-nulls' AS null_status, timestamp, WTUR1_W_Avg AS mean
FROM ({ROLLUP_WITH_NULLS_SQL}) a
UNION ALL
SELECT device, 'without-nulls' AS null_status, timestamp, WTUR1_W_Avg AS mean
FROM ({ROLLUP_WITHOUT_NULLS_SQL}) b"""

BATCH_RUN_SQL = f"""
SELECT 'with-nulls' AS null_status, * FROM ({ROLLUP_WITH_NULLS_SQL}) a
UNION ALL
SELECT 'without-nulls' AS null_status, * FROM ({ROLLUP_WITHOUT_NULLS_SQL}) b"""

CLEANING_COUNTS_SQL = """
SELECT (SELECT count(*) FROM readings) AS rows_raw,
       count(*) AS rows_deduplicated,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND variable IS NOT NULL
                        AND value IS NOT NULL AND device IS NOT NULL) AS rows_complete
FROM (SELECT DISTINCT timestamp, variable, value, device FROM readings)"""

POWER_CURVE_SQL = f"""
WITH w AS (
  SELECT device, window_start, max(avg_value) FILTER (WHERE variable = 'GEN_W') AS p,
         max(avg_value) FILTER (WHERE variable = 'WIND_MS') AS v
  FROM ({ROLLUP_BY_VARIABLE_SQL}) r GROUP BY device, window_start),
s AS (SELECT device, p, floor(round(v, 6) * 2) / 2 AS wind_speed FROM w WHERE p IS NOT NULL AND v IS NOT NULL),
f AS (SELECT wind_speed, avg(p) AS fleet_power FROM s GROUP BY wind_speed)
SELECT device, s.wind_speed, count(*) AS n_windows, avg(p) AS avg_power, any_value(fleet_power) AS fleet_power
FROM s JOIN f ON f.wind_speed = s.wind_speed GROUP BY device, s.wind_speed"""

DEVICES_SQL = "SELECT DISTINCT device FROM readings WHERE device IS NOT NULL"

PARSE_FAILURES_SQL = f"""
SELECT device, variable, value AS raw_value, count(*) AS n_rows
FROM readings WHERE value IS NOT NULL AND ({_PARSE_SQL}) IS NULL
GROUP BY device, variable, value"""

VALUE_KINDS_SQL = """
SELECT value, CASE WHEN upper(value) = lower(value) THEN 'Number' ELSE 'Alphabet' END AS kind
FROM (SELECT DISTINCT value FROM readings)"""
