"""Near words, forms and roots against a comparison of every word with every other one."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tableworks.llm import spelling_variants
from tableworks.llm.common import table


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(counts: dict[str, int]) -> set[tuple]:
    letters = "".join(set("".join(counts)))
    near = {w: sorted((-counts[v], v) for v in edits(w, letters) & counts.keys()) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 10 * counts[w]}

    def root(w: str) -> str:
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def results(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("index_letters", [400, 200_000])
def test_near_words_of_random_vocabularies(spark, monkeypatch, index_letters):
    monkeypatch.setattr(spelling_variants, "INDEX_LETTERS", index_letters)
    rng = random.Random(index_letters)
    # Few letters make repeats, near words and shared halves common; some words are long.
    counts = {"".join(rng.choices("abÿ", k=rng.choice([7, 7, 8, 8, 9, 10, 30]))): 10 ** rng.randrange(5) + 1 for _ in range(1_500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    wanted = {(w, k, n) for w, _, _, _, k, n in brute_force(counts)}
    found = spelling_variants.near_words(words, index_letters)
    assert {(r.word, r.n_near) for r in found.collect()} == {(w, k) for w, k, _ in wanted if k}
    assert results(spelling_variants.group_variants(words)) == brute_force(counts)


def test_chains_of_forms(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2_000, "abcdefghijk": 20_000, "zzzzzzz": 3}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert results(got) == brute_force(counts)
    assert got.where("root = 'abcdefghijk'").count() == 5


def expected_counts(docs: list[tuple]) -> dict[str, int]:
    total: Counter[str] = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if doc is None else doc}:{word}".encode())
            total[word if h % 31 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    return {w: n for w, n in total.items() if len(w) >= 7 and n >= 2}


def test_counts_of_odd_texts(spark):
    texts = ["Überraschung ÜBERRASCHUNG überraschung", None, "", "x" * 50_000, "abcdefg1abcdefgĀabcdefg\n", "naïveté-naïveté"]
    docs = [(i, t) for i, t in enumerate(texts * 40)] + [(None, "abcdefgh abcdefgh"), (1, "repeated row"), (1, "repeated row")]
    df = spark.createDataFrame([(i, t, "w", 1) for i, t in docs], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in spelling_variants.count_words(df).collect()} == expected_counts(docs)
    assert spelling_variants.group_variants(spelling_variants.count_words(df.where("false"))).count() == 0


def test_whole_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert results(spelling_variants.variants_report(spark, sf0001)) == brute_force(expected_counts(docs))
