"""Session helpers: time zone, shared work folders and timestamps given as arguments."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """All pipelines compute in UTC; local wall-clock time is derived explicitly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, quarantines and streaming checkpoints of a run live below it, so
    they survive the loss of any executor. The setting is read from the session and
    never invented here: a session without it cannot run the stateful jobs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tableworks/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named in the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that a checkpoint belongs to.

    Batches are numbered anew for each checkpoint, so a batch is only told apart from
    another query's by both.
    """
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp`` literal read in the session time zone (UTC in every pipeline)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.to_timestamp(F.lit(text))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
