"""A folder of tables with versioned replaces, idempotent appends and per-run commits.

Plain Parquet has no transactions, so a pipeline run works like this:

* ``replace(name, df)`` writes a complete new version of a table to its own folder,
  never over the version being read;
* ``append(name, df)`` writes the run's new rows to a folder of their own
  (``run=<key>``), optionally laid out by a column such as ``record_date``;
* ``commit()`` writes one catalog entry listing what the run wrote. Readers only see
  committed versions and appended folders, so a run that stops half-way leaves no
  trace, and re-running it rewrites the same folders.

The catalog has one small file per committed run; it is read once when the store is
opened. Everything lives below one root folder, which should be on storage every
executor can reach (for example the ``spark.checkpoint.dir`` of the cluster).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableworks.sources.sinks import gathered

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


@dataclass
class _Pending:
    run_key: str
    entries: list[tuple[str, str]] = field(default_factory=list)


class TableStore:
    """Tables below ``root`` with run-level commits (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._catalog: list[tuple[int, str, str, str]] = self._load_catalog()
        self._pending: _Pending | None = None

    # -- catalog ---------------------------------------------------------------

    def _load_catalog(self) -> list[tuple[int, str, str, str]]:
        try:
            rows = (
                self.spark.read.schema(CATALOG_SCHEMA)
                .parquet(f"{self.root}/_catalog")
                .select("seq", "run_key", "table", "kind")
                .collect()
            )
        except AnalysisException as e:
            # Only a store without any run has no catalog; one that can't be read is an error.
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted((r.seq, r.run_key, r.table, r.kind) for r in rows)

    def committed_runs(self) -> list[str]:
        """Run keys in commit order."""
        seen: dict[str, int] = {}
        for seq, key, _, _ in self._catalog:
            seen.setdefault(key, seq)
        return [k for k, _ in sorted(seen.items(), key=lambda kv: kv[1])]

    def is_committed(self, run_key: str) -> bool:
        return any(key == run_key for _, key, _, _ in self._catalog)

    # -- runs ------------------------------------------------------------------

    def begin(self, run_key: str) -> None:
        if self._pending is not None:
            raise RuntimeError(f"run {self._pending.run_key} is still open")
        self._pending = _Pending(run_key)

    def commit(self, covers: Iterable[str] = ()) -> None:
        """Publish everything the open run wrote, in one catalog write.

        ``covers`` names further runs whose work this one did; they count as committed.
        """
        pending = self._require_run()
        seq = (self._catalog[-1][0] + 1) if self._catalog else 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(pending.run_key, table, kind) for table, kind in pending.entries or [("_run", "marker")]]
        entries += [(key, "_run", "marker") for key in covers if key != pending.run_key]
        rows = [(seq, *entry, now) for entry in entries]
        (
            self.spark.createDataFrame(rows, CATALOG_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.root}/_catalog/run={pending.run_key}")
        )
        self._catalog.extend((seq, *entry) for entry in entries)
        self._catalog.sort()
        self._pending = None

    def abort(self) -> None:
        self._pending = None

    def _require_run(self) -> _Pending:
        if self._pending is None:
            raise RuntimeError("no open run: call begin(run_key) first")
        return self._pending

    # -- writes ----------------------------------------------------------------

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name``; returns a reader of it."""
        pending = self._require_run()
        path = f"{self.root}/{name}/versions/run={pending.run_key}"
        df.write.mode("overwrite").parquet(path)
        pending.entries.append((name, "version"))
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add ``df`` to ``name`` as this run's rows (rewritten whole on a retry)."""
        pending = self._require_run()
        writer = (gathered(df, partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.root}/{name}/data/run={pending.run_key}")
        pending.entries.append((name, "append"))

    def publish(
        self,
        job: str,
        versions: dict[str, DataFrame],
        additions: dict[str, DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> dict[str, DataFrame]:
        """Write tables in a run of their own and commit it; returns readers of ``versions``.

        ``versions`` replace tables whole and ``additions`` grow them. The tables must not
        be read from each other: they are written as concurrent jobs.
        """
        self.begin(f"{job}-{len(self.committed_runs()) + 1}")
        additions = additions or {}
        try:
            with ThreadPoolExecutor(max_workers=len(versions) + len(additions)) as pool:
                replaced = {name: pool.submit(self.replace, name, df) for name, df in versions.items()}
                added = [pool.submit(self.append, name, df, partition_by) for name, df in additions.items()]
                for write in added:
                    write.result()
                tables = {name: write.result() for name, write in replaced.items()}
            self.commit()
        except BaseException:
            self.abort()
            raise
        return tables

    # -- reads -----------------------------------------------------------------

    def _visible(self, name: str, kind: str) -> list[str]:
        keys = [key for _, key, table, k in self._catalog if table == name and k == kind]
        if self._pending is not None and (name, kind) in self._pending.entries:
            keys.append(self._pending.run_key)
        return keys

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The latest committed version of ``name`` (this run's, once replaced), or an
        empty table with ``schema``."""
        keys = self._visible(name, "version")
        if not keys:
            return empty_like(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/versions/run={keys[-1]}")

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """Every committed run's rows of an appended table (plus this run's).

        ``schema`` lists the data columns and any partition column (such as
        ``record_date``); the run folder level is read and dropped.
        """
        keys = self._visible(name, "append")
        if not keys:
            return empty_like(self.spark, schema)
        base = f"{self.root}/{name}/data"
        full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
        paths = [f"{base}/run={k}" for k in keys]
        return (
            self.spark.read.schema(full)
            .option("basePath", base)
            .parquet(*paths)
            .select(*schema.fieldNames())
        )

    def read_run(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows the open run appended to ``name``."""
        pending = self._require_run()
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/data/run={pending.run_key}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table the optimizer knows is empty (``limit(0)`` becomes an empty local
    relation), so joins against it are removed from the plan."""
    return spark.createDataFrame([], schema).limit(0)


