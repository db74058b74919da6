"""Continuous ten-minute turbine statistics, closing each window in arrival time.

A reading counts for its window [start, end) only if it arrives (``received_at``) at
most one hour after the window's end. That rule depends only on the row, so the result
does not depend on how arrivals are cut into micro-batches.

Arrival time decides when a window closes, never a device's own clock. Each micro-batch joins
its on-time readings to those of windows still open. Windows whose close the arrivals have passed
are computed together and stored once; the readings of the others wait for the next batch. A clock
that runs ahead or behind moves only its own device's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableworks.functions.expressions import last_non_null, parse_number
from tableworks.session import stream_id, use_utc
from tableworks.sources.store import TableStore

READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
OUTPUT_COLUMNS = (
    "device", "window_start", "window_end", "avg_value", "min_value", "max_value",
    "stddev_value", "last_value", "n_values",
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        *(T.StructField(name, T.DoubleType()) for name in OUTPUT_COLUMNS[3:-1]),
        T.StructField("n_values", T.LongType()),
    ]
)
#: Tables of the stream: closed windows, readings of open ones, and how far arrivals have come.
WINDOWS, OPEN, PASSED = "windows", "open_readings", "passed"
PASSED_SCHEMA = T.StructType([T.StructField("passed", T.TimestampNTZType())])


def windowed_readings(readings: DataFrame, window: str = "10 minutes", grace: str = "1 hour") -> DataFrame:
    """Readings that have a time and a device, with their window and its closing time."""
    known = readings.filter(F.col("timestamp").isNotNull() & F.col("device").isNotNull())
    return known.withColumn("_w", F.window("timestamp", window)).select(
        *READING_SCHEMA.fieldNames(),
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        (F.col("_w.end") + F.expr(f"INTERVAL {grace}")).alias("close_at"),
    )


def rollup_closed_windows(readings: DataFrame, window: str = "10 minutes", grace: str = "1 hour") -> DataFrame:
    """Statistics of every window over readings at rest, where each window is complete."""
    on_time = windowed_readings(readings, window, grace).filter(F.col("received_at") <= F.col("close_at"))
    unique = on_time.select("timestamp", "variable", "value", "device", "window_start", "window_end").distinct()
    parsed = unique.withColumn("_v", parse_number(F.col("value")))
    return parsed.groupBy("device", "window_start", "window_end").agg(
        F.avg("_v").alias("avg_value"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
        F.stddev_samp("_v").alias("stddev_value"),
        last_non_null(F.col("_v"), F.col("timestamp")).alias("last_value"),
        F.count("_v").alias("n_values"),
    )


def apply_readings_batch(
    store: TableStore,
    batch: DataFrame,
    stream: str,
    batch_id: int,
    window: str = "10 minutes",
    grace: str = "1 hour",
    disorder: str = "1 minute",
) -> None:
    """Store the windows that the batch's arrivals close, and keep the readings of open ones.

    ``disorder`` is how far ``received_at`` may step back from one micro-batch to the next. A batch
    is committed under the stream's id and its number, so one that is replayed after a restart
    stores nothing twice.
    """
    key = f"readings-{stream}-{batch_id:08d}"
    if store.is_committed(key):
        return
    latest = batch.agg((F.max("received_at") - F.expr(f"INTERVAL {disorder}")).alias("passed")).first().passed
    if latest is None:
        return
    before = store.read(PASSED, PASSED_SCHEMA).first()
    passed = max(latest, before.passed) if before else latest
    time = lambda value: F.lit(str(value)).cast("timestamp_ntz")
    arrived = windowed_readings(batch, window, grace).filter(F.col("received_at") <= F.col("close_at"))
    if before:
        arrived = arrived.filter(F.col("close_at") >= time(before.passed))  # the others' windows are stored
    names = READING_SCHEMA.fieldNames()
    waiting = windowed_readings(store.read(OPEN, READING_SCHEMA), window, grace)
    readings = waiting.unionByName(arrived)
    closes = F.col("close_at") < time(passed)
    store.begin(key)
    try:
        closed = rollup_closed_windows(readings.filter(closes).select(*names), window, grace)
        store.append(WINDOWS, closed.select(*OUTPUT_COLUMNS))
        store.replace(OPEN, readings.filter(~closes).select(*names))
        store.replace(PASSED, store.spark.range(1).select(time(passed).alias("passed")))
        store.commit()
    except BaseException:
        store.abort()
        raise


def start_rollup_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Run the rollup over reading files landing in ``landing`` (oldest first),
    appending each closed window once to the tables in ``out_dir``."""
    use_utc(spark)
    store = TableStore(spark, out_dir)
    stream = (
        spark.readStream.schema(READING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, n: apply_readings_batch(store, df, stream_id(spark, checkpoint), n))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows stored so far (only those of committed batches are read)."""
    return TableStore(spark, out_dir).read_appended(WINDOWS, OUTPUT_SCHEMA)


def late_readings(readings: DataFrame, window: str = "10 minutes", grace: str = "1 hour") -> DataFrame:
    """Readings the rollup drops as late (arriving after their window's close time),
    counted per device and event day, repeats included."""
    late = windowed_readings(readings, window, grace).filter(F.col("received_at") > F.col("close_at"))
    return late.groupBy("device", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("received_at") - F.col("close_at")).alias("_worst"),
    ).select("device", "day", "n_rows", (F.col("_worst").cast("long") / 60).cast("long").alias("max_minutes_late"))


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return late_readings(spark.read.parquet(f"{root.rstrip('/')}/readings.parquet"))


LATE_READINGS_SQL = """
WITH w AS (
  SELECT *, make_timestamp((epoch_us(timestamp) // 600000000) * 600000000)
              + INTERVAL 70 MINUTE AS close_at
  FROM readings WHERE timestamp IS NOT NULL AND device IS NOT NULL)
SELECT device, CAST(timestamp AS DATE) AS day, count(*) AS n_rows,
       CAST(floor(max(epoch(received_at) - epoch(close_at)) / 60) AS BIGINT) AS max_minutes_late
FROM w WHERE received_at > close_at GROUP BY device, CAST(timestamp AS DATE)"""


# Reference SQL (DuckDB dialect) for the final result of the stream over the readings
# table: on-time rows only, repeats once, statistics of parsed values per window.
STREAM_ROLLUP_SQL = """
WITH w AS (
  SELECT *, make_timestamp((epoch_us(timestamp) // 600000000) * 600000000) AS window_start
  FROM readings WHERE timestamp IS NOT NULL AND device IS NOT NULL),
c AS (
  SELECT DISTINCT timestamp, variable, value, device, window_start,
         window_start + INTERVAL 10 MINUTE AS window_end
  FROM w WHERE received_at <= window_start + INTERVAL 70 MINUTE),
p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(value, ' '),
                      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(CAST(trim(value, ' ') AS DOUBLE))
                 THEN CAST(trim(value, ' ') AS DOUBLE) END AS v
  FROM c)
SELECT device, window_start, window_end, avg(v) AS avg_value, min(v) AS min_value,
       max(v) AS max_value, stddev_samp(v) AS stddev_value,
       arg_max(v, (timestamp, v)) FILTER (WHERE v IS NOT NULL) AS last_value,
       count(v) AS n_values
FROM p GROUP BY device, window_start, window_end"""
