"""Encoded ids equal those of the tiktoken library, and decode to the same bytes."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tableworks.llm import bpe

#: The split pattern as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(bpe.rank_path()), special_tokens={})


def texts():
    rng = random.Random(1)
    ranges = [(32, 127), (9, 33), (160, 0x3000), (0x4E00, 0x4F00), (0x1F300, 0x1F700)]
    made = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(200))) for _ in range(400)]
    return made + ["", " ", "a  b   c \n d\n  e \t", "<|endoftext|>", "▁x", "It's we'LL they're", "a" * 30_000, " " * 5_000, "x " * 50_000]


def test_ids_equal_the_library(encoding):
    codec = bpe.Codec(*bpe.codec_parts(bpe.rank_path()))
    for text in texts() * 2:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_tables_round_trip(spark, encoding):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(None, "no id", None, 1), (0, "again", "x", 1), (9999, None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, ids int")
    got = bpe.round_trip_digests(docs, bpe.rank_path()).collect()
    want = sorted(
        (str(i), len(ids := encoding.encode_ordinary(t or "")), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, *_ in rows
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == want
    encoded = bpe.encode_texts(docs, bpe.rank_path())
    decoded = bpe.decode_ids(encoded, bpe.rank_path())
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decoded.collect()) == sorted((str(i), (t or "").encode()) for i, t, *_ in rows)
    assert bpe.encode_texts(docs.where("false"), bpe.rank_path()).count() == 0
    assert bpe.token_counts(docs, bpe.rank_path()).agg({"n_tokens": "sum"}).first()[0] == sum(w[1] for w in want)
