"""Web pages as WARC archives, read back into a globally ordered capture index.

Spark's text writer makes the archives: a record is UTF-8 text and the blank lines that end it are
the line separator, so they can lie in any store. Equal payloads are archived once and revisited.
Reading parses every record by its stated length. Each archive gives a run of captures sorted by
URL key and time; runs are dealt out by key ranges and merged by a loser tree, which holds one
batch of each run in memory.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import tempfile
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.common import batches, stored, table
from tableworks.session import new_run_dir

#: Payloads below this size are archived again rather than revisited.
REVISIT_BYTES = 1_000
#: Records in an archive, which a task reads whole.
ARCHIVE_RECORDS = 5_000
#: The capture time of pages that have none.
CAPTURED_AT = "2000-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

INDEX = pa.schema(
    [
        ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("archive", pa.string()),
    ]
)
INDEX_DDL = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string"
)
#: Captures in a batch of a sorted run.
RUN_ROWS = 2_000


def _records(pages: DataFrame, captured_at: Column) -> DataFrame:
    """One WARC record a page, without the blank lines that end it."""
    html = F.coalesce("html", F.lit(""))
    payload = F.encode(html, "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), html.alias("html"), captured_at.alias("at"),
        # A control character would end the header early.
        F.regexp_replace(F.col("url"), r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.octet_length(html).cast("long").alias("size"), F.sha1(payload).alias("digest"),
    )
    shared = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    # The second key makes both sides shuffle for the join, which lets Spark split a hot payload.
    shared = shared.where("n > 1").select("digest", "first", F.substring("digest", 21, 20).alias("tail"))
    joined = rows.withColumn("tail", F.substring("digest", 21, 20)).join(shared, ["digest", "tail"], "left")
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    line = lambda name, *value: F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))
    return joined.select(
        F.concat(
            F.lit("WARC/1.0\r\n"),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", F.lit("<urn:page:"), "id", F.lit(">")),
            line("WARC-Date", "at"),
            line("WARC-Target-URI", "url"),
            line("WARC-Payload-Digest", F.lit("sha1:"), "digest"),
            F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", F.lit("<urn:page:"), "first", F.lit(">")))).otherwise(""),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
            F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")),
        ).alias("value")
    )


def write_archives(pages: DataFrame, path: str, date_col: str | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as gzip-compressed WARC files in ``path``.

    Of pages with equal payloads of at least 1,000 bytes the largest ``page_id`` holds the payload
    and the others revisit it. A null html is an empty payload; a null id or url leaves its header
    out; rows that repeat an id are archived each. ``date_col`` is a timestamp column.
    """
    at = F.lit(CAPTURED_AT)
    if date_col:
        at = F.coalesce(F.date_format(date_col, "yyyy-MM-dd'T'HH:mm:ss'Z'"), at)
    writer = _records(pages, at).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def url_key(url: str | None) -> str:
    """Host labels from the last to the first, then path and query: ``com,example)/a?b``."""
    try:
        parts = urlsplit((url or "").lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    host = host.removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The headers, HTTP headers and payload of each record of a gzip-compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            http, _, payload = archive.read(int(headers["content-length"])).partition(b"\r\n\r\n")
            yield headers, http, payload


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def _captures(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive, sorted."""
    for batch in files:
        for path, content in zip(*batch.columns, strict=True):
            path, run = path.as_py(), []
            for headers, http, payload in read_records(content.as_py()):
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if headers["warc-type"] == "revisit":
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                url = headers.get("warc-target-uri")
                run.append(
                    (
                        url_key(url), headers["warc-date"], _page(headers.get("warc-record-id")), url, size, digest,
                        headers["warc-type"], _page(headers.get("warc-refers-to")), path.rpartition("/")[2],
                    )
                )
            yield from batches(iter(sorted(run, key=_order)), INDEX, RUN_ROWS)


def _order(capture: tuple) -> tuple:
    """Captures sort by URL key, time and page; one without a page id comes first."""
    return capture[0], capture[1], -1 if capture[2] is None else 1, capture[2] or 0


class LoserTree:
    """Merges sorted iterators: each inner node holds the loser of its match, the root the winner."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [self._next(r) for r in range(len(runs))]
        self.losers = [0] * max(1, len(runs))
        if len(runs) > 1:
            self.losers[0] = self._play(1)

    def _next(self, run: int) -> tuple:
        capture = next(self.runs[run], None)
        return (1,) if capture is None else (0, _order(capture), run, capture)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self.heads[a][:3] <= self.heads[b][:3] else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]][0] == 0:
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            node = (winner + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]][:3] < self.heads[winner][:3]:
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.losers[0] = winner


def _merge_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range's captures in order, from batches that are sorted and set aside as runs."""
    with tempfile.TemporaryFile() as spill:
        places = []
        for batch in parts:
            if batch.num_rows:
                rows = sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=_order)
                start = spill.tell()
                with pa.ipc.new_stream(pa.PythonFile(spill, "w"), INDEX) as out:
                    for part in batches(iter(rows), INDEX, RUN_ROWS):
                        out.write_batch(part)
                places.append((start, spill.tell()))
        yield from batches(iter(LoserTree([_run(spill, *p) for p in places])), INDEX)


def _run(spill: io.BufferedRandom, start: int, end: int) -> Iterator[tuple]:
    """The captures of the run between two places of a file that other runs read as well."""
    reader = pa.ipc.open_stream(pa.PythonFile(_Part(spill, start, end), "r"))
    for batch in reader:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


class _Part(io.RawIOBase):
    """A part of a file with a place of its own."""

    def __init__(self, file: io.BufferedRandom, start: int, end: int) -> None:
        self._file, self._at, self._end = file, start, end

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        self._file.seek(self._at)
        data = self._file.read(min(size, self._end - self._at) if size >= 0 else self._end - self._at)
        self._at += len(data)
        return data


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives of ``path``, ordered by URL key, time and page over all partitions."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(_captures, INDEX_DDL), "warc-index")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge_runs, INDEX_DDL)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    path = new_run_dir(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive"
    )
