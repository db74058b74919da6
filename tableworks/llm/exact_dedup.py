"""Exact de-duplication of texts with a two-pass Bloom filter, on built-in functions only.

The first pass counts how many texts fall on each slot of a fixed-size filter and keeps a bit
for the slots hit more than once. The second pass tests every text against those bits: a text
with a slot of its own is unique and never shuffles. Only the others are grouped by their full
SHA-256, so the filter's false alarms cost a little work and never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.common import stored, table

#: Bits of the broadcast filter: 16 MB however large the corpus is.
FILTER_BITS = 1 << 27
#: Slots a text is counted on; all must be shared before it can be a copy.
HASHES = 2


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text."""
    return F.sha2(F.encode(normalized(text), "UTF-8"), 256)


def _slots(digest: Column) -> list[Column]:
    """Filter slots of a digest, each from its own 15 hex digits and in its own part of the filter."""
    share = FILTER_BITS // HASHES
    return [
        F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("long") % share + i * share for i in range(HASHES)
    ]


def repeated_slots(digests: DataFrame) -> DataFrame:
    """Pass one: the slots that at least two rows of ``digests`` fall on, as bitmaps.

    One row for each 32,768 slots with a bit set, so the result is never larger than the filter.
    """
    hits = digests.select(F.explode(F.array(*_slots(F.col("digest")))).alias("slot")).groupBy("slot").count()
    return (
        hits.where("count > 1")
        .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    )


def flag_repeats(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pass two: ``rows`` with ``maybe_repeated``, false where ``digest`` is certainly unique."""
    flags = []
    for i, slot in enumerate(_slots(F.col("digest"))):
        part = F.broadcast(bitmaps.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bits").alias(f"bits_{i}")))
        rows = rows.withColumn(f"slot_{i}", slot)
        rows = rows.join(part, F.expr(f"bitmap_bucket_number(slot_{i})") == F.col(f"bucket_{i}"), "left")
        position = F.expr(f"bitmap_bit_position(slot_{i})")
        byte = F.ascii(F.decode(F.col(f"bits_{i}").substr((position / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
        bit = F.getbit(byte.cast("long"), (position % 8).cast("int"))
        flags.append(F.coalesce(bit == 1, F.lit(False)))
    helpers = [f"{name}_{i}" for i in range(HASHES) for name in ("slot", "bucket", "bits")]
    return rows.withColumn("maybe_repeated", flags[0] & flags[1]).drop(*helpers)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say of every document whether it stays and which one stands for it.

    Columns: ``id_col``, ``keep_id`` (smallest id of the equal texts), ``group_size`` (how many
    documents have the text), ``kept`` and ``text_sha256``. Null and empty texts are equal. Rows
    that repeat both id and text are one document and give one row. A null id is dropped in
    favour of any other; alone with its text it stays. Other columns are not read.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "dedup")
    flagged = flag_repeats(digests, repeated_slots(digests))
    unique = flagged.where("not maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    members = flagged.where("maybe_repeated").groupBy("digest", "id").agg(F.lit(1).alias("one"))
    groups = members.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    # The second key makes both sides shuffle for the join, which lets Spark split a hot text.
    tail = F.substring("digest", 33, 32).alias("tail")
    shared = (
        members.select("id", "digest", tail)
        .join(groups.select("digest", "keep_id", "group_size", tail), ["digest", "tail"])
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    )
    return unique.unionByName(shared).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, the one of the smallest id; columns stay as they are.

    Certainly unique rows pass without a shuffle. Copies are combined before and after theirs,
    so a text that fills a third of the table costs one row a task. The rules for nulls are
    those of :func:`find_copies`; of rows that repeat id and text any one stays.
    """
    digest = text_digest(F.col(text_col)).alias("digest")
    bitmaps = stored(repeated_slots(docs.select(digest)), "dedup")
    flagged = flag_repeats(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest), bitmaps)
    first = F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row")
    unique = flagged.where("not maybe_repeated").select("row")
    return unique.union(flagged.where("maybe_repeated").groupBy("digest").agg(first).select("row")).select("row.*")


#: The same decisions in one statement, to compare results with.
COPIES_SQL = """
WITH d AS (
  SELECT DISTINCT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return find_copies(table(spark, folder, "documents"))
