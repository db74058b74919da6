"""Streaming stage load: fund-price reports enter the stage as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableworks.plans import funds
from tableworks.plans.funds_runs import REJECTED, STAGE
from tableworks.session import stream_id, use_utc
from tableworks.sources.store import TableStore

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def apply_report_batch(store: TableStore, batch: DataFrame, stream: str, batch_id: int) -> None:
    """Stage the first arrival of each new (scheme_code, record_date) in the batch and
    quarantine records without a scheme code. Committed under the stream's id and the batch's number, so a
    batch replayed after a restart loads nothing twice."""
    key = f"reports-{stream}-{batch_id:08d}"
    if store.is_committed(key):
        return
    store.begin(key)
    try:
        records = funds.records_from_reports(batch)
        store.append(REJECTED, funds.rejected_records(records))
        stage = store.read_appended(STAGE, funds.STAGE_SCHEMA)
        store.append(STAGE, funds.stage_rows(stage, records), partition_by="record_date")
        store.commit()
    except BaseException:
        store.abort()
        raise


def start_report_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Load reports landing in ``landing`` (oldest files first) into the stage."""
    use_utc(spark)
    stream = (
        spark.readStream.schema(REPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, n: apply_report_batch(store, df, stream_id(spark, checkpoint), n))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stored_stage(store: TableStore) -> DataFrame:
    return store.read_appended(STAGE, funds.STAGE_SCHEMA).select(*funds.STAGE_COLUMNS)
