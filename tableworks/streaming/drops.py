"""Streaming loads of daily drops: the transaction ledger and the borrower table.

Drops land as files in a folder, one or several for a business date; each micro-batch is applied
to a ``TableStore`` in ``foreachBatch``. A drop is judged as a whole, as in the batch jobs: every
batch first stores the rows that arrived, and when its dates (or later ones) had rows before, those
dates are decided again from all of them. So neither the split of a drop over files and batches nor
a late date changes the result, while drops that come whole and in order cost only themselves.

A batch is committed under the stream's id and its number, so one that is replayed after a restart
(Structured Streaming re-runs the last uncommitted batch with the same files) writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableworks.operators.merge import earliest_per_key, latest_per_key
from tableworks.operators.relational import new_rows
from tableworks.plans import lending
from tableworks.plans.lending_model import BORROWERS, LEDGER_COLUMNS, LOAN_TXNS, USERS_COLUMNS, Entity
from tableworks.plans.lending_runs import QUARANTINE, STORED_SCHEMAS
from tableworks.session import stream_id, use_utc
from tableworks.sources.store import TableStore

LEDGER = "streamed_ledger"
DECISIONS = "streamed_ledger_decisions"
USERS = "streamed_borrowers"
STEP = T.StructField("step", T.LongType())
#: ``held`` is false for a user who has no accepted row any more.
USERS_SCHEMA = T.StructType([*STORED_SCHEMAS[BORROWERS.name].fields, T.StructField("held", T.BooleanType()), STEP])
DECISION_SCHEMA = T.StructType([STEP, T.StructField("first_date", T.DateType())])
REJECTED_KEY = ["entity", "business_date", "row_key", "row"]


def drop_stream(spark: SparkSession, landing: str, entity: Entity, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream under the entity's declared schema, oldest files
    first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(entity.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _apply_once(
    store: TableStore,
    batch: DataFrame,
    entity: Entity,
    stream: str,
    batch_id: int,
    decide: Callable[[DataFrame, dt.date, bool], DataFrame],
) -> None:
    """Store the batch's rows, let ``decide`` update the tables, and commit both together.

    ``decide`` gets every row that arrived so far, the batch's earliest business date, and whether
    that date or a later one had rows before. It returns the rows it sets aside.
    """
    key = f"{entity.name}-{stream}-{batch_id:08d}"
    rows = batch.select(*entity.schema.fieldNames())
    first_date = None if store.is_committed(key) else rows.agg(F.min("business_date")).first()[0]
    if first_date is None:
        return
    arrivals = f"{entity.name}_arrived"
    before = store.read_appended(arrivals, entity.schema)
    again = not before.filter(F.col("business_date") >= first_date).isEmpty()
    store.begin(key)
    try:
        store.append(arrivals, rows)
        rejected = decide(store.read_appended(arrivals, entity.schema), first_date, again)
        if again:
            rejected = new_rows(rejected, store.read_appended(QUARANTINE, rejected.schema), REJECTED_KEY)
        store.append(QUARANTINE, rejected)
        store.commit()
    except BaseException:
        store.abort()
        raise


def apply_ledger_batch(store: TableStore, batch: DataFrame, stream: str, batch_id: int) -> None:
    """Append the batch's new valid transactions; the earliest accepted date of each id wins.

    Dates from the batch's earliest on are decided from all their rows. Ledger rows are never
    rewritten: each names the step that added it, and those of dates that a later step decided
    again no longer count (see :func:`stored_ledger`).
    """
    step = len(store.committed_runs())

    def decide(arrived: DataFrame, first_date: dt.date, again: bool) -> DataFrame:
        earlier = stored_ledger(store).filter(F.col("business_date") < first_date)
        accepted, rejected = lending.accepted_rows(arrived.filter(F.col("business_date") >= first_date), LOAN_TXNS)
        ledger = earliest_per_key(accepted, LOAN_TXNS.keys).select(*LEDGER_COLUMNS)
        store.append(LEDGER, new_rows(ledger, earlier, LOAN_TXNS.keys).withColumn("step", F.lit(step).cast("long")))
        store.append(DECISIONS, store.spark.createDataFrame([(step, first_date)], DECISION_SCHEMA))
        return lending.without_known(rejected, ledger.unionByName(earlier))

    _apply_once(store, batch, LOAN_TXNS, stream, batch_id, decide)


def apply_borrower_batch(
    store: TableStore, batch: DataFrame, stream: str, batch_id: int, run_ts: dt.datetime
) -> None:
    """Upsert the batch's accepted borrower rows into the stored table; the latest accepted date
    of each user wins. Users of a date that is decided again are derived from all their rows.

    A batch adds its users' new rows and rewrites no others, so it costs what it holds; the last
    row of each user counts (see :func:`stored_borrowers`).
    """

    step = len(store.committed_runs())

    def decide(arrived: DataFrame, first_date: dt.date, again: bool) -> DataFrame:
        rows = batch.select(*BORROWERS.schema.fieldNames())
        users = rows.select("user_id").distinct()
        if again:
            rows = arrived.join(users, "user_id", "left_semi")
        accepted, rejected = lending.accepted_rows(rows, BORROWERS)
        latest = lending.prepare_users(latest_per_key(accepted, BORROWERS.keys), run_ts)
        if again:  # a user may have no accepted row left
            latest = users.join(latest.withColumn("held", F.lit(True)), "user_id", "left")
            latest = latest.withColumn("held", F.coalesce("held", F.lit(False)))
        else:
            latest = latest.withColumn("held", F.lit(True))
        store.append(USERS, latest.withColumn("step", F.lit(step).cast("long")).select(*USERS_SCHEMA.fieldNames()))
        return rejected

    _apply_once(store, batch, BORROWERS, stream, batch_id, decide)


def start_ledger_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Maintain the ledger from transaction drops landing in ``landing``."""
    use_utc(spark)
    return (
        drop_stream(spark, landing, LOAN_TXNS, files_per_batch)
        .writeStream.foreachBatch(lambda df, n: apply_ledger_batch(store, df, stream_id(spark, checkpoint), n))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_borrower_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, run_ts: dt.datetime
) -> StreamingQuery:
    """Keep the borrower table current from borrower drops landing in ``landing``; one
    file per micro-batch, so no batch mixes two business dates."""
    use_utc(spark)
    return (
        drop_stream(spark, landing, BORROWERS)
        .writeStream.foreachBatch(lambda df, n: apply_borrower_batch(store, df, stream_id(spark, checkpoint), n, run_ts))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stored_ledger(store: TableStore) -> DataFrame:
    """The ledger as it stands: each row added by the last step that decided its business date."""
    later = Window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)  # one row a batch
    redone = store.read_appended(DECISIONS, DECISION_SCHEMA).select("step", F.min("first_date").over(later).alias("_redone"))
    rows = store.read_appended(LEDGER, T.StructType([*LOAN_TXNS.schema.fields, STEP]))
    standing = F.col("_redone").isNull() | (F.col("business_date") < F.col("_redone"))
    return rows.join(redone, "step").filter(standing).select(*LEDGER_COLUMNS)


def stored_borrowers(store: TableStore) -> DataFrame:
    """The borrower table as it stands: each user as the last step that met them left them."""
    rows = store.read_appended(USERS, USERS_SCHEMA)
    last = latest_per_key(rows, BORROWERS.keys, "step")
    return last.filter("held").select(*USERS_COLUMNS)
