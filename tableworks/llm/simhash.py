"""SimHash near-duplicate detection with pivot distance tables.

Every text becomes a 64-bit fingerprint of its word shingles, and texts whose fingerprints
differ in few bits are linked. Fingerprints that may be close share two of six bit segments
(four differing bits leave two segments untouched), so they meet in a bucket. Within a bucket a
table holds each fingerprint's Hamming distances to fixed pivots: by the triangle inequality a
pair whose distances to any pivot differ by more than the limit is discarded, and only the
survivors are compared. A bucket reports which of its members hang together, never its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableworks.llm.common import batches, stored, table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Reference fingerprints of the distance tables: fixed pseudo-random numbers.
PIVOTS = np.random.default_rng(1).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Rows of whole buckets that a task compares at once, and links it holds before merging them.
CHUNK_ROWS = 500_000
HELD_LINKS = 2_000_000
#: A bucket of more fingerprints is compared in blocks of about so many, spread over tasks.
BLOCK_ROWS = 20_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    # On bytes, lower() changes A-Z alone and split() cuts at ASCII white space alone.
    w = text.encode().lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp`` (the 64 bits as a bigint) of every row; a null text has no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), ("fp", pa.int64())])

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        pairs = (
            (i.as_py(), signed(fingerprint(t.as_py(), words)))
            for b in parts
            for i, t in zip(*b.columns, strict=True)
        )
        return batches(pairs, out)

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of ``max_bits + 2`` segments: two of them are equal in any linked pair."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    return [(a, b - a) for a, b in itertools.pairwise(edges)]


def groups_within(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by key, the first row of each row's group of linked rows with its key."""
    table = np.stack([np.bitwise_count(fps ^ p) for p in PIVOTS], axis=1).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, table, codes = keys[order], table[order], fps[order]
    root, left, right, held = np.arange(len(keys)), [], [], 0
    rows, step = np.arange(len(keys) - 1), 1
    while len(rows):
        rows = rows[: np.searchsorted(rows, len(keys) - step)]
        near = (keys[rows] == keys[rows + step]) & (table[rows + step, 0] - table[rows, 0] <= max_bits)
        rows = rows[near]
        # A row whose group already holds the other one needs no second link.
        pairs = rows[root[rows] != root[rows + step]]
        for pivot in range(1, len(PIVOTS)):
            pairs = pairs[np.abs(table[pairs, pivot] - table[pairs + step, pivot]) <= max_bits]
        pairs = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + step]) <= max_bits]
        if len(pairs):
            left.append(pairs)
            right.append(pairs + step)
            held += len(pairs)
        step += 1
        if held > HELD_LINKS or (held and step % 64 == 0):
            root = merge(root, np.concatenate(left), np.concatenate(right))
            left, right, held = [], [], 0
    if held:
        root = merge(root, np.concatenate(left), np.concatenate(right))
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups in ``root`` (each row's smallest member) along the links ``a``-``b``."""
    while True:
        x, y = root[a], root[b]
        open_links = x != y
        if not open_links.any():
            return root
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def _link_buckets(parts: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) that hold the groups of each bucket together, from rows sorted by key."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        first = groups_within(keys, fps.view(np.uint64), max_bits)
        tied = np.flatnonzero(first != np.arange(len(first)))
        return pa.record_batch({"a": fps[tied], "b": fps[first[tied]]})

    keys, fps = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: list[pa.RecordBatch] = []
    for batch in parts:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= max(CHUNK_ROWS, len(keys) // 2):
            keys, fps = _append(keys, fps, waiting)
            waiting = []
            whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield links(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
    keys, fps = _append(keys, fps, waiting)
    if len(keys):
        yield links(keys, fps)


def _append(keys: np.ndarray, fps: np.ndarray, more: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.concatenate([keys, *(b["key"].to_numpy(zero_copy_only=False) for b in more)]),
        np.concatenate([fps, *(b["fp"].to_numpy(zero_copy_only=False) for b in more)]),
    )


def split_large_buckets(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (``fp``, ``key``) with each bucket of more than ``block_rows`` dealt into blocks.

    Any two blocks of a bucket meet under a key of their own, so all its pairs are still compared,
    but in many tasks. Should two of the new keys be equal, only more pairs are compared.
    """
    sizes = rows.groupBy("key").count().where(F.col("count") > block_rows)
    blocks = F.ceil(F.col("count") / block_rows)
    own = F.pmod(F.xxhash64("fp"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    keys = F.when(F.col("count").isNull(), F.array("key")).otherwise(pairs)
    return rows.join(sizes, "key", "left").select("fp", F.explode(keys).alias("key"))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between the distinct fingerprints ``fp`` that connect all within ``max_bits`` of each other."""
    cuts = segments(max_bits)
    keys = []
    for n, ((i, wide_i), (j, wide_j)) in enumerate(itertools.combinations(cuts, 2)):
        low = F.shiftrightunsigned("fp", i).bitwiseAND(F.lit((1 << wide_i) - 1))
        high = F.shiftrightunsigned("fp", j).bitwiseAND(F.lit((1 << wide_j) - 1))
        keys.append(F.lit(n << 40) + low * (1 << wide_j) + high)
    rows = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    return (
        split_large_buckets(rows, block_rows)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_link_buckets, max_bits=max_bits), "a bigint, b bigint")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``): ``node``, ``root``.

    Two steps take turns: every node links its larger neighbours, then its smaller ones, to the
    smallest of them all. Links never grow in number and paths shrink by half or more; the end
    is reached when each node has one link left, to its root.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "components")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = stored(smaller.union(least.toDF("a", "b")).distinct(), "components")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.toDF("node", "root")
        links = after


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to.

    Columns: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that links lead to, the document's own included. Null, empty and blank texts share the
    fingerprint zero and are linked like any others. Rows come back one for one, repeated ids
    included; null ids are never a component's id unless it has no other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "simhash")
    groups = connected(link_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(groups, distinct.fp == groups.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written, so that both sides of the last join shuffle and Spark can split a hot fingerprint.
    components = stored(rooted.join(lowest, "root").select("fp", "component_id"), "simhash")
    return prints.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Rows with a null id stay, as nothing can name them. Columns stay as they are.
    """
    found = near_duplicates(docs, id_col, text_col, words, max_bits)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near-copies of each other."""
    return near_duplicates(table(spark, folder, "documents"))
