"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into eight segments of eight bits, each with an index of its own. A query
looks up the codes whose segments differ in 0, 1, 2, ... bits and verifies their full Hamming
distance. Codes not met by radius r differ in more than r bits in every segment, hence in at
least 8 (r + 1) bits: once enough verified distances are below that, the answer is proven.

Equal codes are searched once. Queries and codes are cut into blocks of bounded size, every
block of queries meets every block of codes in a task of its own, and the tasks' best are merged.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.common import stored, table

NEIGHBOURS = 10
#: Distinct codes and distinct queries that one task holds.
CODE_BLOCK = 100_000
QUERY_BLOCK = 1_000
BYTES = np.arange(256, dtype=np.uint8)
#: Segment values by the number of bits set: what a query's segment is changed by at each radius.
MASKS = [BYTES[np.bitwise_count(BYTES) == r] for r in range(9)]


def sign_code(vector: Column) -> Column:
    """The signs of a vector as a bigint: bit i is set where coordinate i is above zero.

    Built for up to 64 coordinates; null vectors have no code and null or NaN coordinates no bit.
    """
    bits = F.transform(
        vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


class SegmentIndex:
    """Finds the nearest of ``codes``, of which number i stands for ``copies[i]`` rows."""

    def __init__(self, codes: np.ndarray, copies: np.ndarray) -> None:
        self.codes, self.copies = codes, copies
        parts = codes.view(np.uint8).reshape(-1, 8)
        self.order = [np.argsort(parts[:, s], kind="stable") for s in range(8)]
        self.start = [np.searchsorted(parts[o, s], np.arange(257)) for s, o in enumerate(self.order)]

    def search(self, query: np.uint64, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes as near as the one that completes ``wanted`` rows."""
        query_parts = np.array([query]).view(np.uint8)
        met = np.zeros(len(self.codes), bool)
        rows, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius, masks in enumerate(MASKS):
            for order, start, part in zip(self.order, self.start, query_parts, strict=True):
                near = np.concatenate([order[start[v] : start[v + 1]] for v in (part ^ masks).tolist()])
                met[near] = True
            met[rows] = False
            fresh = np.flatnonzero(met)
            met[:] = False
            rows = np.concatenate([rows, fresh])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[fresh] ^ query)])
            covered = 8 * (radius + 1) - 1
            totals = np.bincount(distances, self.copies[rows], 65).cumsum()
            if totals[covered if radius < 8 else 64] >= wanted:
                break
        nearest = distances <= np.searchsorted(totals, wanted)
        return rows[nearest], distances[nearest]


def _search_block(codes: pa.Table, queries: pa.Table, wanted: int) -> pa.Table:
    """The ``wanted`` nearest rows (distance, then id) in a block of codes for each query."""
    query, distance, neighbour = [], [], []
    if codes.num_rows:
        ids = codes["ids"].combine_chunks()
        starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        index = SegmentIndex(codes["code"].to_numpy().view(np.uint64), np.diff(starts))
        for q in queries["code"].to_numpy():
            rows, far = index.search(np.int64(q).view(np.uint64), wanted)
            found = np.concatenate([flat[starts[r] : starts[r + 1]] for r in rows.tolist()])
            each = np.repeat(far, np.diff(starts)[rows])
            best = np.lexsort((found, each))[:wanted]
            query.append(np.full(len(best), q))
            distance.append(each[best])
            neighbour.append(found[best])
    joined = lambda x: np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64)
    return pa.table({"code": joined(query), "distance": joined(distance), "neighbour": joined(neighbour)})


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``, itself left out.

    Both have ``id`` and ``code`` (bigint). Columns: ``query_id``, ``rank`` from 1, ``neighbour_id``
    and ``distance``; ties go to the smaller id. Rows with a null id or code take no part, repeated
    ids are one row, and fewer than ``k`` rows come back only where there are no more.
    """
    whole = lambda df: df.select("id", "code").dropna().distinct()
    # k + 1 ids of a code are enough: one may be the query itself.
    by_code = (
        whole(codes)
        .withColumn("n", F.row_number().over(Window.partitionBy("code", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")))
        .where(F.col("n") <= k + 1)
        .groupBy("code")
        .agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"))
    )
    distinct = stored(by_code, "search")
    asked = stored(whole(queries), "search")
    wanted = asked.select("code").distinct()
    code_blocks = -(-distinct.count() // CODE_BLOCK) or 1
    query_blocks = -(-wanted.count() // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("code"), F.lit(n))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select("*", block(code_blocks).cast("int").alias("c"), numbers(query_blocks).alias("q"))
    right = wanted.select("code", block(query_blocks).cast("int").alias("q"), numbers(code_blocks).alias("c"))
    found = (
        left.groupBy("c", "q")
        .cogroup(right.groupBy("c", "q"))
        .applyInArrow(lambda a, b: _search_block(a, b, k + 1), "code long, distance long, neighbour long")
    )
    # Each block gives k + 1 rows for a query at most.
    best = stored(
        found.groupBy("code").agg(
            F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k + 1).alias("best")
        ),
        "search",
    )
    others = F.slice(F.filter("best", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return (
        asked.join(best, "code")
        .select(F.col("id").alias("query_id"), F.posexplode(others))
        .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.neighbour").alias("neighbour_id"), F.col("col.distance").alias("distance"))
    )


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings, by sign code, for every one whose id 20 divides."""
    codes = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest(codes, codes.where("id % 20 = 0"))
