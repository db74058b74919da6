"""Word counts against plain counting, gradients against differences, and the model on texts it has not seen."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from tableworks.llm import lm_score
from tableworks.llm.bpe import rank_path, read_ranks
from tableworks.llm.common import table


def expected(rows: list[tuple]) -> Counter:
    words = {i: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split(), b""] for i, (_, t) in enumerate(rows)}
    out = {i: doc is not None and crc32(str(doc).encode()) % 7 == 2 for i, (doc, _) in enumerate(rows)}
    counts = Counter(w for i, ws in words.items() if not out[i] for w in ws)
    n = sum(counts.values())
    return Counter(
        (doc, out[i], len(words[i]), sum(w in counts for w in words[i]), n, round(sum(log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words[i]), 5))
        for i, (doc, _) in enumerate(rows)
    )


def results(df) -> Counter:
    return Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in df.collect())


@pytest.mark.parametrize("held", [3, 100_000])
def test_odd_texts(spark, held):
    texts = ["The cat. The CAT", None, "", " \t\n", "été Été a b", "same text here", "z" * 5_000, "word " * 20_000, "a\x00b \U0001f600"]
    rows = [(i, t) for i, t in enumerate(texts * 4)] + [(None, "the cat"), (3, "repeated id"), (3, "repeated id")]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, word string, n int, row int")
    got = lm_score.score_texts(docs, rank_path(), held_counts=held).cache()
    assert results(got) == expected(rows)
    assert got.where("score is null or isnan(score) or score > 0 or score < -1e6").count() == 0
    assert lm_score.score_texts(docs.where("false"), rank_path()).count() == 0


def test_gradients():
    rng = np.random.default_rng(1)
    model, texts = lm_score.Attention(), [rng.integers(0, lm_score.SYMBOLS, n) for n in (1, 5, 33, 32, 64)]
    read, first, wanted, _ = lm_score.blocks(texts, 7)
    for weight, gradient in zip(model.weights, model.gradients(read, first, wanted), strict=True):
        step = gradient / np.abs(gradient).max() * 0.3
        before, kept = model.log10(read, first, wanted).sum(), weight.copy()
        weight -= step.astype(np.float32)
        after = model.log10(read, first, wanted).sum()
        weight[:] = kept
        assert 0.5 < (after - before) / ((step * gradient).sum() * sum(map(len, texts)) / np.log(10)) < 1.5


def test_no_token_sees_what_follows_or_another_text():
    rng = np.random.default_rng(3)
    model, texts = lm_score.Attention(), [rng.integers(0, lm_score.SYMBOLS, n) for n in (40, 90, 20)]
    likely = lambda some: np.split(model.log10(*lm_score.blocks(some, 7)[:3]), np.cumsum([-(-len(t) // lm_score.BLOCK) * lm_score.BLOCK for t in some]))
    changed = [texts[0], np.concatenate([texts[1][:70], [1, 2, 3]]), texts[2]]
    before, after = likely(texts), likely(changed)
    assert np.allclose(before[1][:70], after[1][:70], atol=1e-5) and not np.allclose(before[1][70:73], after[1][70:73])
    assert np.allclose(before[0], after[0], atol=1e-5) and np.allclose(before[2], after[2], atol=1e-5)
    assert np.allclose(likely([texts[2]])[0], before[2], atol=1e-5)


def test_probabilities_add_up():
    model = lm_score.Attention()
    ranks = read_ranks(rank_path())
    counts = np.random.default_rng(2).integers(0, 1_000, len(ranks) + 1)
    vocabulary = lm_score.Vocabulary.of(counts)
    texts = [np.array([5, 9, i]) for i in range(lm_score.SYMBOLS)]
    last = model.log10(*lm_score.blocks(texts, 7)[:3]).reshape(-1, lm_score.BLOCK)[:, 2]
    assert abs((10 ** (last[vocabulary.symbol] + vocabulary.share)).sum() - 1) < 1e-3


def test_garbled_copies_score_lower(spark, sf001):
    """Held-out texts are likelier than copies of them with the letters of each word shuffled."""
    docs = table(spark, sf001, "documents").select("doc_id", "text").where("length(text) between 50 and 20000")
    rng, garbled = random.Random(1), []
    for r in docs.where(lm_score.is_held_out("doc_id")).collect():
        words = (r.text or "").lower().split()
        garbled.append((-r.doc_id - 1, " ".join("".join(rng.sample(w, len(w))) for w in words)))
    both = docs.union(spark.createDataFrame(garbled, docs.schema).where("doc_id < 0"))
    score = {r.doc_id: r.score for r in lm_score.score_texts(both, rank_path()).collect()}
    assert np.mean([score[-i - 1] > score[i] for i, _ in garbled]) > 0.95


def test_model_uses_what_stands_before():
    """Subwords that follow each other in a fixed order are learnt from what stands before them."""
    rng = np.random.default_rng(4)
    texts = [np.cumsum(np.concatenate([rng.integers(0, 50, 1), np.full(60, 7)])) % 50 for _ in range(200)]
    model = lm_score.Attention()
    model.fit(texts[:150], 60, 0.02, 1)
    likely = model.log10(*lm_score.blocks(texts[150:], 60)[:3]).sum() / (50 * 61)
    assert likely > np.log10(1 / 50) / 3


def test_every_part_of_a_text_is_trained_on_once():
    texts = [np.arange(n, dtype=np.int16) for n in (1, 5_000, 300, 9_000)]
    met = Counter()
    for turn in range(lm_score.ROUNDS):
        met.update(i for piece in lm_score.pieces_of([t.tobytes() for t in texts], turn) for i in piece.tolist())
    assert met == Counter(i for t in texts for i in t.tolist())


def test_words_encoded_together_equal_those_encoded_alone():
    encode = lm_score.subword_encoder(read_ranks(rank_path()))
    words = ["the", "don't", "a ", " b", "x" * 2_500, "\n", "12,5", "　", "été", "\x1c", "\U0001f600!"]
    words = [w.encode() for w in words]
    ids, sizes = encode(words)
    alone = [encode([w])[0].tolist() for w in words]
    assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def test_symbol_pairs_are_counted_over_all_texts(spark):
    rng = np.random.default_rng(6)
    texts = [[*rng.integers(0, 9, n).tolist(), 9] for n in (0, 1, 700, 40)]
    pairs = Counter(p for t in texts for p in zip([9, *t], t))
    rows = spark.createDataFrame([(np.array(t, np.int16).tobytes(),) for t in texts], "symbols binary").repartition(3)
    likely = lm_score.follow(rows, 9)
    assert np.allclose(likely.sum(1), 1, atol=1e-4)
    met = {(a, b) for a in range(10) for b in range(10) if likely[a, b] > likely[a, 10:].max() * 50}
    assert met >= {p for p, n in pairs.items() if n > 1}
    for a in range(10):
        n = sum(m for (b, _), m in pairs.items() if b == a)
        assert all(likely[a, b] >= (m - 0.5) / (n + 5) for (b, m) in ((b, m) for (c, b), m in pairs.items() if c == a))
