"""Nearest codes against a brute-force scan."""

import random

from pyspark.sql import functions as F

from tableworks.llm import code_search


def brute_force(rows, queries, k):
    out = {}
    for q, code in queries:
        near = sorted(((code ^ c) & (2**64 - 1)).bit_count() * 2**40 + i for i, c in rows if i != q)
        out[q] = [(x % 2**40, x // 2**40) for x in near[:k]]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.neighbour_id, r.distance))
        assert r.rank == len(out[r.query_id])
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(code_search, "CODE_BLOCK", 300)
    monkeypatch.setattr(code_search, "QUERY_BLOCK", 20)
    rng = random.Random(4)
    centers = [rng.getrandbits(64) for _ in range(30)]
    codes = [rng.choice(centers) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(500)]
    codes += [rng.getrandbits(64) for _ in range(300)] + [centers[0]] * 400
    rows = [(i, c - 2**64 if c >> 63 else c) for i, c in enumerate(codes)]
    df = spark.createDataFrame([(i, c, "x") for i, c in rows] + [(None, 1, "x"), (5000, None, "x"), (*rows[3], "y")], "id long, code long, ids string")
    queries = [r for r in rows if r[0] % 20 == 0]
    assert answers(code_search.nearest(df, df.where("id % 20 = 0"), 7)) == brute_force(rows, queries, 7)


def test_few_rows_and_empty_table(spark):
    schema = "id long, code long"
    few = spark.createDataFrame([(0, 1), (1, 2), (2, 1)], schema)
    assert answers(code_search.nearest(few, few.where("id = 0"))) == {0: [(2, 0), (1, 2)]}
    none = spark.createDataFrame([], schema)
    assert code_search.nearest(none, none).count() == 0


def test_sign_codes(spark):
    rows = [([1.0, -1.0, 0.5, float("nan"), None],), (None,), ([],), ([1.0] * 64,)]
    df = spark.createDataFrame(rows, "v array<float>").select(code_search.sign_code(F.col("v")).alias("c"))
    assert [r.c for r in df.collect()] == [5, None, 0, -1]
