"""Spelling variants: which frequent word a rare one is most likely a misspelling of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an
edit leaves the first or the second half of a word as it is, so words meet by their halves, and
the search runs once for each half. It matches that half exactly in an FM-index over the delimited
words, then extends the match across the other half allowing one error. One index reads the words
forwards, the other backwards, so either half can come first. Matches are intervals of suffix
ranks throughout; no two words are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, compress, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.common import batches, stored, table

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times more frequent than a word its form must be.
FORM_RATIO = 10
#: One in this many distinct words of a document loses a letter before words are counted.
NOISE = 31

#: Latin-1 bytes to words: letters stay, with A-Z in lower case, and all else separates.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
DELIMITER = 10

#: Distinct words a task counts before it hands them on.
HELD_WORDS = 400_000
#: Letters of one index; halves whose words have more are split into parts of this size.
INDEX_LETTERS = 200_000
#: Words searched at once.
ASKED_WORDS = 20_000


#: What a checksum's state becomes after one more zero byte, for each value of its last byte.
ZERO_BYTE = np.array([crc32(b"\0", i) ^ crc32(b"\0") for i in range(256)], np.int64)
#: Bytes of a word up to which checksums are joined by table.
JOINED_BYTES = 64


class HeldWords:
    """Counts of the words that a task has met, numbered as they came."""

    def __init__(self, noise: int) -> None:
        self.noise = noise
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.n, self.sums, self.sizes = (np.zeros(0, np.int64) for _ in range(3))
        self.long: dict[int, bytes] = {}
        self.shortened: Counter[bytes] = Counter()

    def add(self, ids: list[str], texts: list[str]) -> None:
        known = len(self.numbers)
        words = [[w for w in t.encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= MIN_LETTERS] for t in texts]
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        new = list(islice(self.numbers, known, None))
        coded = [w if w.isascii() else w.decode("latin-1").encode() for w in new]
        self.sums = np.concatenate([self.sums, np.array([crc32(w) for w in coded], np.int64)])
        self.sizes = np.concatenate([self.sizes, np.array([len(w) for w in coded], np.int64)])
        self.long |= {known + i: w for i, w in enumerate(coded) if len(w) > JOINED_BYTES}
        # A checksum of "id:word" is that of the word and that of "id:", moved on by the word's length.
        starts = [crc32(f"{i}:".encode()) for i in ids]
        moved = np.empty((JOINED_BYTES + 1, len(ids)), np.int64)
        moved[0] = starts
        for i in range(JOINED_BYTES):
            moved[i + 1] = ZERO_BYTE[moved[i] & 255] ^ (moved[i] >> 8)
        doc = np.repeat(np.arange(len(ids)), [len(w) for w in words])
        h = self.sums[at] ^ moved[np.minimum(self.sizes[at], JOINED_BYTES), doc]
        for i in np.flatnonzero(self.sizes[at] > JOINED_BYTES).tolist():
            h[i] = crc32(self.long[at[i]], starts[doc[i]])
        short = h % self.noise == 0
        self.n = np.concatenate([self.n, np.zeros(len(new), np.int64)]) + np.bincount(at[~short], minlength=len(self.numbers))
        for word, x in zip(compress(chain.from_iterable(words), short), h[short].tolist(), strict=True):
            cut = x % len(word)
            self.shortened[word[:cut] + word[cut + 1 :]] += 1

    def counts(self) -> Iterator[tuple[bytes, int]]:
        met = ((w, n) for w, n in zip(self.numbers, self.n.tolist(), strict=True) if n)
        return chain(met, self.shortened.items())


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", noise: int = NOISE) -> DataFrame:
    """``word`` and ``n``: words of at least seven Latin letters that occur twice or more.

    One in ``noise`` distinct words of a document loses a letter first, picked by a checksum of id
    and word, so that the corpus holds misspellings at a known rate. Null texts have no words and a
    null id counts as an empty one.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HeldWords(noise)
        for batch in parts:
            for at in range(0, batch.num_rows, 500):
                held.add(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                if len(held.numbers) > HELD_WORDS:
                    yield from batches(held.counts(), schema, 100_000)
                    held = HeldWords(noise)
        yield from batches(held.counts(), schema, 100_000)

    counts = rows.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)).select(
        F.decode("word", "ISO-8859-1").alias("word"), "n"
    )


class Letters:
    """Words as one array of letters, each word followed by a delimiter."""

    def __init__(self, words: list[bytes]) -> None:
        self.text = np.frombuffer(b"\n".join(words) + b"\n", np.uint8)
        self.ends = np.flatnonzero(self.text == DELIMITER)
        self.lengths = np.diff(self.ends, prepend=-1) - 1
        self.starts = self.ends - self.lengths


class SuffixRanks:
    """An FM-index over sorted distinct words, each followed by a delimiter.

    Suffixes end at their word's delimiter; equal ones keep the order of their words. A match is
    the interval of ranks of the suffixes that start with it.
    """

    def __init__(self, words: list[bytes]) -> None:
        held = Letters(words)
        text, size = held.text, len(held.text)
        left = np.repeat(held.ends, held.lengths + 1) - np.arange(size)  # letters up to the delimiter
        padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
        first = np.zeros(size, np.uint64)
        for i in range(8):
            first = first << np.uint64(8) | np.where(left >= i, padded[i : i + size], 0).astype(np.uint64)
        rank, known = np.unique(first, return_inverse=True)[1], 8
        while known <= left.max():  # ranks by twice as many letters each time
            after = np.where(left >= known, rank[np.minimum(np.arange(size) + known, size - 1)] + 1, 0)
            rank, known = np.unique(rank * (size + 1) + after, return_inverse=True)[1], known * 2
        self.words = len(words)
        self.before = text[np.argsort(rank, kind="stable") - 1]
        known_letters = np.unique(text)  # the delimiter comes first
        self.letters = known_letters[1:]
        # Column by letter: suffixes that start with a smaller one, and how often it stands before
        # the suffixes of lower rank. The last column is for letters that no word has.
        self._column = np.full(256, len(known_letters))
        self._column[known_letters] = np.arange(len(known_letters))
        self._below = np.zeros((size + 1, len(known_letters) + 1), np.int32)
        self._below[np.arange(1, size + 1), self._column[self.before]] = 1
        np.cumsum(self._below, axis=0, out=self._below)
        self._below[:, 1:-1] += np.cumsum(self._below[-1, :-2])

    def extend(self, letter: np.ndarray | int, rank: np.ndarray) -> np.ndarray:
        """Where an interval's bound lies once ``letter`` is put before its match."""
        return self._below[rank, self._column[letter]]

    def preceding(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may stand before its match."""
        wide = np.flatnonzero(hi - lo > len(self.letters))
        narrow = np.flatnonzero(hi - lo <= len(self.letters))
        size = (hi - lo)[narrow]
        rows = np.repeat(lo[narrow] - np.cumsum(size) + size, size) + np.arange(size.sum())
        seen = np.unique(np.repeat(narrow, size) * 256 + self.before[rows])
        seen = seen[seen % 256 != DELIMITER]
        return (
            np.concatenate([np.repeat(wide, len(self.letters)), seen // 256]),
            np.concatenate([np.tile(self.letters, len(wide)), seen % 256]),
        )

    def near(self, asked: Letters, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked word and a word of the index that are one edit apart.

        The last ``exact`` letters of the asked word must match as they are; the edit lies before.
        """
        # A state is a word, how many of its letters are unread, and the interval matched so far.
        word, unread = np.arange(len(asked.lengths)), asked.lengths.copy()
        lo, hi = np.zeros(len(word), np.int64), np.full(len(word), self.words)
        for _ in range(int(exact.max(initial=0))):
            on = np.flatnonzero(unread > asked.lengths - exact)
            unread[on] -= 1
            letter = asked.text[asked.starts[on] + unread[on]]
            lo[on], hi[on] = self.extend(letter, lo[on]), self.extend(letter, hi[on])
        found = [np.zeros(0, np.int64)]
        while len(word):
            state, letter = self.preceding(lo, hi)
            low, high = self.extend(letter, lo[state]), self.extend(letter, hi[state])
            some = high > low
            state, letter, low, high = state[some], letter[some], low[some], high[some]
            left = unread[state]
            own = (left > 0) & (letter == asked.text[asked.starts[word[state]] + left - 1])
            swap, drop = (left > 0) & ~own, unread > 0
            found.append(
                self._finish(
                    asked,
                    np.concatenate([word[state], word[state[swap]], word[drop]]),  # a letter more, another, one less
                    np.concatenate([left, left[swap] - 1, unread[drop] - 1]),
                    np.concatenate([low, low[swap], lo[drop]]),
                    np.concatenate([high, high[swap], hi[drop]]),
                )
            )
            word, unread, lo, hi = word[state[own]], left[own] - 1, low[own], high[own]
        pairs = np.unique(np.concatenate(found))
        return pairs // self.words, pairs % self.words

    def _finish(self, asked: Letters, word: np.ndarray, unread: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Read the rest of each asked word without errors and name the whole words matched."""
        found = [np.zeros(0, np.int64)]
        while len(word):
            done = unread == 0
            at, end = self.extend(DELIMITER, lo[done]), self.extend(DELIMITER, hi[done])
            found.append((word[done] * self.words + at)[end > at])
            word, unread, lo, hi = word[~done], unread[~done] - 1, lo[~done], hi[~done]
            letter = asked.text[asked.starts[word] + unread]
            lo, hi = self.extend(letter, lo), self.extend(letter, hi)
            some = hi > lo
            word, unread, lo, hi = word[some], unread[some], lo[some], hi[some]
        return np.concatenate(found)


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("top_n", pa.int64()), ("top", pa.string())])


def _search(mirrored: bool, counts: dict[str, int], asked: list[str]) -> Iterator[pa.RecordBatch]:
    """For each asked word: how many words of ``counts`` are near it and the most frequent of them."""
    turn = (lambda w: w[::-1]) if mirrored else (lambda w: w)
    words = sorted(counts, key=turn)
    index = SuffixRanks([turn(w).encode("latin-1") for w in words])
    n = np.array([counts[w] for w in words])
    spelt = np.empty(len(words), np.int64)  # each word's place in the order of spelling
    spelt[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    for at in range(0, len(asked), ASKED_WORDS):
        some = asked[at : at + ASKED_WORDS]
        letters = Letters([turn(w).encode("latin-1") for w in some])
        size = letters.lengths
        word, near = index.near(letters, size // 2 if mirrored else size - size // 2)
        if not mirrored:  # pairs with equal first halves are found in the other direction
            pairs = zip(word.tolist(), near.tolist(), strict=True)
            new = np.array([not words[b].startswith(some[a][: len(some[a]) // 2]) for a, b in pairs], bool)
            word, near = word[new], near[new]
        best = np.lexsort((spelt[near], -n[near], word))
        word, near = word[best], near[best]
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(heads, append=len(word)).tolist()
        tops = zip(word[heads].tolist(), sizes, near[heads].tolist(), strict=True)
        yield from batches(((some[a], size, int(n[b]), words[b]) for a, size, b in tops), FOUND, 50_000)


def _search_groups(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups of words, several in one index, from rows sorted by group."""
    counts: dict[str, int] = {}
    asked: dict[str, None] = {}
    last, letters = None, 0
    for batch in parts:
        for mirrored, key, part, word, n, asks, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            group = (mirrored, key, part)
            # Parts of one half must not meet in one index, as both hold the words that are asked for.
            if last and group != last and (letters >= INDEX_LETTERS or mirrored != last[0] or key == last[1]):
                yield from _search(last[0], counts, list(asked))
                counts, asked, letters = {}, {}, 0
            last = group
            if held:
                counts[word] = n
                letters += len(word) + 1
            if asks:
                asked[word] = None
    if counts:
        yield from _search(last[0], counts, list(asked))


def _halves(mirrored: bool) -> Column:
    """The halves by which a word meets others, and whether it is its own that is asked for.

    A near word has a letter more or less, so its half may be one letter longer or shorter.
    """
    size = F.length("word")
    half = (lambda n: F.floor(n / 2).cast("int")) if mirrored else (lambda n: F.ceil(n / 2).cast("int"))
    cut = (lambda n: F.substring("word", F.lit(1), n)) if mirrored else (lambda n: F.substring("word", size - n + 1, n))
    sizes = F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))
    return F.transform(
        sizes, lambda n: F.struct(F.lit(mirrored).alias("mirrored"), cut(n).alias("key"), (n == half(size)).alias("asks"))
    )


def near_words(words: DataFrame, index_letters: int = INDEX_LETTERS) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with near ones: ``word``, ``n_near``, ``top_n`` and ``top``.

    ``top`` is the near word of largest ``n``, the first in code-point order among equals. A half
    whose words have more than ``index_letters`` letters is searched in parts: each holds a share of
    the words, is asked for all of them, and may run in a task of its own.
    """
    rows = words.select("word", "n", F.explode(F.concat(_halves(True), _halves(False))).alias("half")).select("word", "n", "half.*")
    hot = rows.groupBy("mirrored", "key").agg(F.ceil(F.sum(F.length("word") + 1) / index_letters).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(hot, ["mirrored", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    found = (
        rows.withColumn("own", own)
        .withColumn("part", F.explode(parts))
        .select("mirrored", "key", "part", "word", "n", "asks", (F.col("part") == F.col("own")).alias("held"))
        .repartitionByRange("mirrored", "key", "part")  # halves that start alike share words and an index
        .sortWithinPartitions("mirrored", "key", "part")
        .mapInArrow(_search_groups, "word string, n_near bigint, top_n bigint, top string")
    )
    best = F.min(F.struct((-F.col("top_n")).alias("n"), "top")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", (-F.col("best.n")).alias("top_n"), "best.top")


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one: ``word`` and ``root``.

    Each round doubles how far a word looks ahead. As a form is several times as frequent as its
    word, chains are short and never closed.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "variants")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ahead.join(further, "root", "left").select("word", "root", "next"), "variants")
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ahead


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The form and the root of every word in ``words`` (``word``, ``n``; distinct Latin-1 words).

    Columns: ``word``, ``form`` (its most frequent near word if that is ``ratio`` times as frequent,
    else null), ``root`` (where forms lead to in the end, or the word itself), ``n``, ``n_near`` and
    ``form_n``. One row for each word; an empty table gives none.
    """
    words = stored(words.select("word", "n"), "variants")
    is_form = F.col("top_n") >= F.col("n") * ratio
    linked = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(is_form, F.col("top")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("top_n")).alias("form_n"),
        ),
        "variants",
    )
    ends = roots(linked.where("form is not null"))
    return linked.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of the documents are misspellings, and of what."""
    return group_variants(count_words(table(spark, folder, "documents")))
