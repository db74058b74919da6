"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableworks.llm import collocations
from tableworks.llm.common import table


def brute_force(rows: list[tuple], least: int = 30, top: int = 2_000) -> set[tuple]:
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = [p for p, n in f.items() if len(p) > 1 and n >= least]
        covered = set()
        for p in found:
            for size in range(2, len(p)):
                parts = {p[i : i + size] for i in range(len(p) - size + 1)}
                covered |= {s for s in parts if 100 * f[p] >= 80 * f[s]}
        scored = []
        for p in set(found) - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, lo, hi, total, -s) for i, (s, a, p, lo, hi) in enumerate(sorted(scored)[:top], 1)}
    return out


def results(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["The", "the", "cat", "sat", "on", "été", "Été", "x y", "a\x00", "ñ", "mat", "b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "? "]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None, "und"]), text(rng.randrange(60))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", " . , "), ("en", "new york city hall " * 5_000)] + [("en", "same row here")] * 40


def test_odd_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "w", 1, "h") for k, t in rows], "lang string, text string, word string, n int, head string")
    assert results(collocations.find_collocations(docs)) == brute_force(rows)
    assert results(collocations.find_collocations(docs, top=5)) == brute_force(rows, top=5)
    assert collocations.find_collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("bits", [2, 3])
def test_more_words_and_phrases_than_can_be_numbered(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "ID_BITS", bits)
    rows = made_up_rows()
    assert results(collocations.find_collocations(spark.createDataFrame(rows, "lang string, text string"))) == brute_force(rows)


def test_tiles_of_any_density():
    rng = np.random.default_rng(2)
    for size, high in ((0, 5), (1, 9_000_000), (500_000, 300), (500_000, 5_000), (100_000, 1_000_000)):
        left, right = (rng.integers(0, high, size) ** 2 // high for _ in range(2))
        got = collocations.count_pairs(left, right)
        assert dict(zip(zip(got[0].tolist(), got[1].tolist()), got[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_whole_documents(spark, sf0001):
    rows = [(r.lang, r.text) for r in table(spark, sf0001, "documents").select("lang", "text").collect()]
    assert results(collocations.collocations_report(spark, sf0001)) == brute_force(rows)
