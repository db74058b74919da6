"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the largest sequence are cut. The pieces are dealt at random into shards
of bounded size, and each shard is packed alone: its largest piece opens a sequence, for which
every permitted length is tried with the pieces that fit its room best. The length of least cost
for each token filled is opened, and a sequence that ends up with less is cut down to the
smallest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import bpe
from tableworks.llm.common import stored, table

#: Permitted sequence lengths in tokens, and what a sequence costs besides them.
CAPACITIES = (4_096, 8_192, 16_384, 32_768)
SEQUENCE_COST = 64
#: Pieces packed together: enough for sequences that are nearly full, few enough for one task.
SHARD_PIECES = 20_000


def pack(lengths: Sequence[int], capacities: Sequence[int], sequence_cost: int) -> list[tuple[int, int, int]]:
    """For each length its sequence, that sequence's capacity and its place there."""
    left: dict[int, list[int]] = defaultdict(list)
    for item, length in enumerate(lengths):
        left[length].append(item)
    sizes = sorted(left)  # lengths with pieces left
    placed = [(0, 0, 0)] * len(lengths)
    n_bins = 0
    while sizes:
        best: tuple[float, int, list[int]] | None = None
        for capacity in capacities:
            if capacity < sizes[-1]:
                continue
            chosen, room = _fill(sizes, left, capacity)
            needed = next(c for c in capacities if c >= capacity - room)
            cost = (needed + sequence_cost) / max(1, capacity - room)
            if best is None or cost < best[0]:
                best = cost, needed, chosen
        _, capacity, chosen = best
        at = 0
        for length in chosen:
            placed[left[length].pop()] = n_bins, capacity, at
            at += length
            if not left[length]:
                sizes.pop(bisect_right(sizes, length) - 1)
        n_bins += 1
    return placed


def _fill(sizes: list[int], left: dict[int, list[int]], room: int) -> tuple[list[int], int]:
    """The lengths that fill ``room`` when the best-fitting piece left goes in each time."""
    chosen: list[int] = []
    at = len(sizes) - 1
    while at >= 0:
        length = sizes[at]
        times = min(len(left[length]), room // length)
        chosen += [length] * times
        room -= times * length
        at = min(at, bisect_right(sizes, room)) - 1
    return chosen, room


def _pack_shard(pieces: pa.Table, capacities: Sequence[int], sequence_cost: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
    placed = pack(pieces["length"].to_pylist(), capacities, sequence_cost)
    shard = pieces["shard"][0].as_py() << 32
    number, capacity, offset = zip(*placed, strict=True)
    return pa.table(
        {
            "id": pieces["id"], "piece": pieces["piece"], "start": pieces["start"], "length": pieces["length"],
            "sequence_id": pa.array([shard + n for n in number], pa.int64()),
            "capacity": pa.array(capacity, pa.int64()), "offset": pa.array(offset, pa.int64()),
        }
    )


def pack_documents(
    lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens",
    capacities: Sequence[int] = CAPACITIES, sequence_cost: int = SEQUENCE_COST,
) -> DataFrame:
    """Place every token of every document in a sequence.

    Columns: ``id_col``, ``piece`` (0, 1, ... for a document's parts), ``start`` and ``length``
    (the part, in tokens), ``sequence_id``, ``capacity`` (that sequence's length) and ``offset``
    (where the part begins there). A document of null, zero or negative length takes no room: it
    gives one row of length 0 without a sequence. Repeated rows are packed each for themselves.
    """
    capacities = sorted(capacities)
    most = capacities[-1]
    rows = lengths.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(length_col, F.lit(0)), F.lit(0)).cast("long").alias("n"))
    full = rows.where("n > 0")
    parts = F.ceil(F.col("n") / most).cast("long")
    total = full.agg(F.sum(parts)).first()[0] or 0
    shards = -(-total // SHARD_PIECES) or 1
    pieces = full.select("id", "n", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("piece")).select(
        "id", "piece", (F.col("piece") * most).alias("start"),
        F.least(F.lit(most).cast("long"), F.col("n") - F.col("piece") * most).alias("length"),
        F.pmod(F.xxhash64("id", "n", "piece"), F.lit(shards)).alias("shard"),
    )
    kind = f"id {rows.schema['id'].dataType.simpleString()}, piece long, start long, length long, sequence_id long, capacity long, offset long"
    packed = pieces.groupBy("shard").applyInArrow(lambda shard: _pack_shard(shard, capacities, sequence_cost), kind)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = rows.where("n = 0").select("id", zero, zero, zero, none, none, none)
    return packed.union(empty).withColumnRenamed("id", id_col)


def pack_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack texts by their numbers of byte-level BPE tokens under the vocabulary of ``rank_file``."""
    # Packing reads the lengths several times; stored, every text is encoded once.
    counts = stored(bpe.token_counts(docs, rank_file, id_col, text_col), "packing")
    return pack_documents(counts, id_col, "n_tokens")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every document's tokens."""
    return pack_texts(table(spark, folder, "documents"), bpe.rank_path())
