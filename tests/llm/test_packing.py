"""Packed sequences hold every token once, fit their lengths and waste little."""

import random

from tableworks.llm import bpe, packing


def check(rows, lengths, capacities):
    parts, bins = {}, {}
    for r in rows:
        if r.length:
            parts.setdefault(r.doc_id, []).append((r.start, r.length))
            bins.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.length))
    for i, n in lengths.items():
        at = 0
        for start, length in sorted(parts.get(i, [])):
            assert start == at
            at += length
        assert at == max(0, n or 0)
    for (_, capacity), held in bins.items():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert capacity == min(c for c in capacities if c >= at)
    return sum(c for _, c in bins), sum(n or 0 for n in lengths.values())


def test_every_token_has_one_place(spark):
    rng = random.Random(2)
    lengths = {i: int(rng.lognormvariate(5, 1.5)) for i in range(5000)} | {9001: 0, 9002: None, 9003: 1_000_003, 9004: 1024}
    df = spark.createDataFrame([(i, n, "x", 5) for i, n in lengths.items()], "doc_id long, n_tokens long, shard string, id int")
    rows = packing.pack_documents(df, capacities=(256, 512, 1024)).collect()
    room, tokens = check(rows, lengths, (256, 512, 1024))
    assert room < 1.02 * tokens
    assert {r.doc_id for r in rows} == set(lengths)


def test_cheapest_length_is_opened():
    assert [c for _, c, _ in packing.pack([5, 5], (8, 10, 40), 1)] == [10, 10]
    assert packing.pack([3], (8, 10, 40), 1) == [(0, 8, 0)]
    assert packing.pack([], (8,), 1) == []


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema, ranks = "doc_id long, text string", bpe.rank_path()
    assert packing.pack_texts(spark.createDataFrame([], schema), ranks).count() == 0
    rows = packing.pack_texts(spark.createDataFrame([(1, "é é"), (1, "é é"), (None, "ab cd ef"), (2, None)], schema), ranks).collect()
    assert sorted((str(r.doc_id), r.length, r.capacity) for r in rows) == [("1", 2, 4096), ("1", 2, 4096), ("2", 0, None), ("None", 4, 4096)]
    assert len({r.offset for r in rows if r.length}) == 3


def test_lengths_are_tokens(spark):
    codec = bpe.Codec(*bpe.codec_parts(bpe.rank_path()))
    texts = {1: "The house by the river. " * 2_000, 2: "Grüße aus Köln, été à Paris", 3: " " * 99_999 + "x", 4: " " * 1_500_000 + "x"}
    rows = packing.pack_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), bpe.rank_path()).collect()
    check(rows, {i: len(codec.encode(t)) // 4 for i, t in texts.items()}, packing.CAPACITIES)
    # 48,000 bytes, but few enough tokens for one sequence.
    assert [r.piece for r in rows if r.doc_id == 1] == [0]
