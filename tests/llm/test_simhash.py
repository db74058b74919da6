"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from tableworks.llm import simhash


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, fps):
    group = list(range(len(fps)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 4:
                group[max(top(i), top(j))] = min(top(i), top(j))
    low = {}
    for i, x in enumerate(ids):
        low[top(i)] = min(low.get(top(i), x), x)
    return {x: low[top(i)] for i, x in enumerate(ids)}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    base = [[rng.choice(words) for _ in range(rng.randrange(1, 300))] for _ in range(60)]
    texts = [" ".join(b) for b in base] + [None, "", " \t", "É Straße ÀB x", "one"]
    for b in base[:30]:
        for _ in range(6):
            copy = list(b)
            for _ in range(rng.randrange(1, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = list(range(1000, 1000 + len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, fp string, id int")
    fps = [plain_fingerprint(t or "") for t in texts]
    want = plain_components(ids, fps)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{f:016x}", want[i]) for i, f in zip(ids, fps)
    }
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_buckets_report_every_group_of_a_dense_cluster():
    rng = np.random.default_rng(5)
    center = np.uint64(0x123456789ABCDEF)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, 3, replace=False).astype(np.uint64)) for _ in range(400)])
    fps = np.unique(np.concatenate([center ^ flips, rng.integers(0, 1 << 63, 400, dtype=np.uint64)]))
    got = simhash.groups_within(np.zeros(len(fps), np.int64), fps, 4)
    want = plain_components(range(len(fps)), fps.tolist())
    assert len(set(got.tolist())) == len(set(want.values()))
    assert all((got[i] == got[j]) == (want[i] == want[j]) for i in range(0, len(fps), 7) for j in range(len(fps)))


def test_large_buckets_are_shared_out_without_losing_links(spark):
    # Fingerprints made up to share their upper 44 bits, so that six of the segment pairs hold them all.
    low = np.random.default_rng(9).choice(1 << 20, 3000, replace=False)
    fps = [(0x123456789AB << 20) + int(x) for x in low]
    rows = spark.createDataFrame([(f,) for f in fps], "fp long")
    one_bucket = rows.selectExpr("fp", "7L AS key")
    sizes = [r["count"] for r in simhash.split_large_buckets(one_bucket, 500).groupBy("key").count().collect()]
    assert len(sizes) == 6 * 5 // 2 and max(sizes) < 1300
    assert simhash.split_large_buckets(one_bucket, 3000).groupBy("key").count().count() == 1
    want = plain_components(range(len(fps)), fps)
    groups = {r.node: r.root for r in simhash.connected(simhash.link_fingerprints(rows, block_rows=500)).collect()}
    found = {}
    for i, f in enumerate(fps):
        found.setdefault(groups.get(f, f), set()).add(want[i])
    assert all(len(g) == 1 for g in found.values()) and len(found) == len(set(want.values()))


def test_long_chain_and_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in simhash.connected(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c d e f")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert simhash.drop_near_duplicates(docs).count() == 4
