"""A streaming ledger that stops half-way and restarts ends exactly like the batch job."""

import os

from pyspark.sql import functions as F

from tableworks.plans import lending
from tableworks.plans.lending_model import LOAN_TXNS
from tableworks.sources.store import TableStore
from tableworks.streaming import drops


def _land(df, folder, first_stamp):
    """One file per business date, stamped in date order (the order the source reads)."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.repartition("business_date").write.mode("append").partitionBy("business_date").parquet(folder)
    new = sorted(n for n in os.listdir(folder) if n.startswith("business_date=") and n not in before)
    for i, name in enumerate(new):
        for f in os.listdir(os.path.join(folder, name)):
            os.utime(os.path.join(folder, name, f), (first_stamp + i, first_stamp + i))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ledger_stream_restarts_without_loss_or_duplicates(spark, sf0001, scratch):
    txns = lending.read_entity(spark, sf0001, LOAN_TXNS)
    cut = "2025-02-01"
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    store_dir = os.path.join(scratch, "store")

    _land(txns.filter(F.col("business_date") < cut), landing, 1_700_000_000)
    query = drops.start_ledger_stream(spark, landing, TableStore(spark, store_dir), checkpoint, files_per_batch=8)
    query.processAllAvailable()
    query.stop()
    partial = drops.stored_ledger(TableStore(spark, store_dir)).count()

    _land(txns.filter(F.col("business_date") >= cut), landing, 1_800_000_000)
    for _ in range(2):  # restart, then restart again with nothing new
        query = drops.start_ledger_stream(spark, landing, TableStore(spark, store_dir), checkpoint, files_per_batch=8)
        query.processAllAvailable()
        query.stop()
        got = drops.stored_ledger(TableStore(spark, store_dir))
        assert _rows(got) == _rows(lending.ledger_current(spark, sf0001))
    assert 0 < partial < got.count()


def test_rollup_stream_restart_emits_each_window_once(spark, sf0001, scratch):
    import datetime as dt

    from tableworks.streaming import telemetry as stream

    readings = spark.read.parquet(os.path.join(sf0001, "readings.parquet")).select(
        *stream.READING_SCHEMA.fieldNames()
    )
    # Made up for the replay: a late heartbeat reading that moves the watermark past
    # every window; the lateness rule drops it.
    heartbeat = spark.createDataFrame(
        [(dt.datetime(2100, 1, 1), "heartbeat", None, "heartbeat", dt.datetime(2100, 1, 2))],
        stream.READING_SCHEMA,
    )
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")

    def land(df, first_stamp):
        before = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        df.withColumn("arrival_day", F.date_format("received_at", "yyyy-MM-dd")).repartition(
            "arrival_day"
        ).write.mode("append").partitionBy("arrival_day").parquet(landing)
        new = sorted(n for n in os.listdir(landing) if n.startswith("arrival_day=") and n not in before)
        for i, name in enumerate(new):
            for f in os.listdir(os.path.join(landing, name)):
                os.utime(os.path.join(landing, name, f), (first_stamp + i, first_stamp + i))

    def run():
        query = stream.start_rollup_stream(spark, landing, out, checkpoint)
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()

    land(readings.filter(F.col("received_at") < "2024-03-15"), 1_700_000_000)
    run()
    land(readings.filter(F.col("received_at") >= "2024-03-15").unionByName(heartbeat), 1_800_000_000)
    run()
    got = stream.read_rollup(spark, out)
    keys = got.select("device", "window_start")
    assert keys.count() == keys.distinct().count()

    def rounded(df):
        return sorted(
            tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect()
        )

    assert rounded(got) == rounded(stream.rollup_closed_windows(readings))
