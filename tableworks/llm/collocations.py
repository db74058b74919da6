"""Collocations: phrases of two to four words that occur together far more often than by chance.

Words are numbered by how frequent they are, so the pairs of frequent words fall into a few tiles of
a large table. Such tiles are counted cell by cell in an array; the pairs of all others are sorted.
Pairs that are frequent enough are numbered by frequency in turn and stand for single words when
phrases of three are counted, and those of three when phrases of four are. A phrase is never more
frequent than its parts, so nothing is missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableworks.llm.common import batches, stored, table

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase goes if a longer one makes up this many percent of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2_000
NO_LANG = "und"

#: Bits of a word's number: so many of the most frequent words are numbered, and so many frequent
#: phrases are looked up in one pass. Both bound what every task holds.
ID_BITS = 20
#: Rows and columns of a tile, and the share of its cells that must be met to count it as an array.
TILE = 1_024
DENSE_SHARE = 8
#: Positions counted at once, and words a task holds.
HELD_PLACES = 1_000_000
HELD_WORDS = 400_000

#: Ends a piece of text; the byte is never part of UTF-8.
BREAK = b"\xff"
#: Bytes with A-Z in lower case and every mark that ends a piece as a break.
FOLDED = bytes(255 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def split(text: str) -> list[bytes]:
    """The lower-cased words of a text, with a break between its pieces."""
    return text.encode().translate(FOLDED).replace(BREAK, b" \xff ").split()


def _texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANG)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))


def _rows(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return ((lang.as_py(), text.as_py()) for batch in parts for lang, text in zip(*batch.columns, strict=True))


def count_words(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang``, ``word`` and ``n`` for every word; null texts are empty and null languages ``und``."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            yield from batches(((k, w.decode(), n) for k, c in held.items() for w, n in c.items() if w != BREAK), schema, 100_000)
            held.clear()

        for lang, text in _rows(parts):
            held[lang].update(split(text))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from flush()
        yield from flush()

    return _texts(docs, lang_col, text_col).mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def number_texts(docs: DataFrame, numbers: dict[str, dict[bytes, int]], lang_col: str, text_col: str) -> DataFrame:
    """The words of many texts a row as 32-bit numbers; -1 for breaks and words without a number."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in _rows(parts):
            words = split(text)
            words.append(BREAK)
            held.append(np.fromiter(map(shared.value.get(lang, {}).get, words, repeat(-1)), np.int32, len(words)))
            size += len(words)
            if size > HELD_PLACES // 4:
                yield pa.record_batch({"ids": [np.concatenate(held).tobytes()]})
                held, size = [], 0
        if held:
            yield pa.record_batch({"ids": [np.concatenate(held).tobytes()]})

    return _texts(docs, lang_col, text_col).mapInArrow(encode, "ids binary")


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two number columns and how often each occurs."""
    columns = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * columns + right // TILE
    tiles, sizes = np.unique(tile, return_counts=True) if columns > 4_096 else (np.arange(0), None)
    if sizes is None:
        sizes = np.bincount(tile)
        tiles = np.arange(len(sizes))
    found, rest = [], np.ones(len(left), bool)
    for t in tiles[sizes * DENSE_SHARE >= TILE * TILE].tolist():
        here = tile == t
        rest &= ~here
        cells = np.bincount(left[here] % TILE * TILE + right[here] % TILE)
        met = np.flatnonzero(cells)
        found.append((t // columns * TILE + met // TILE, t % columns * TILE + met % TILE, cells[met]))
    width = columns * TILE
    keys, n = np.unique(left[rest] * width + right[rest], return_counts=True)
    found.append((keys // width, keys % width, n))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def frequent_phrases(numbered: DataFrame, words: int, least: int) -> DataFrame:
    """Phrases of two to four numbered words that occur ``least`` times: ``size``, ``head``, ``last``, ``n``.

    ``head`` packs the numbers of all words but the last.
    """
    levels = [stored(_extended(numbered, None, 2, least), "collocations")]
    for size in range(3, words + 1):
        heads = levels[-1].select(F.shiftleft("head", ID_BITS).bitwiseOR(F.col("last")).alias("head"), "n")
        # Numbered by frequency, in as many passes as it takes to hold them.
        passes = -(-heads.count() // (1 << ID_BITS))
        cut = heads.withColumn("slice", F.pmod(F.xxhash64("head"), F.lit(max(1, passes))))
        found = [
            _extended(numbered, [r.head for r in cut.where(F.col("slice") == i).orderBy(F.desc("n"), "head").toLocalIterator()], size, least)
            for i in range(max(1, passes))
        ]
        levels.append(stored(reduce(DataFrame.union, found), "collocations"))
    return reduce(DataFrame.union, levels)


def _extended(numbered: DataFrame, heads: list[int] | None, size: int, least: int) -> DataFrame:
    """Frequent phrases of ``size`` words that start with one of ``heads``, given by falling frequency."""
    shared = numbered.sparkSession.sparkContext.broadcast(None if heads is None else np.array(heads, np.int64))

    def extend(ids: np.ndarray) -> pa.RecordBatch:
        # A break is negative and stays so in every number it is packed into.
        ids = ids.astype(np.int64)
        places = len(ids) - size + 1
        head = ids[:places]
        for i in range(1, size - 1):
            head = np.where((head < 0) | (ids[i : i + places] < 0), -1, head << ID_BITS | ids[i : i + places])
        last = ids[size - 1 :]
        whole = (head >= 0) & (last >= 0)
        head, last = head[whole], last[whole]
        if shared.value is not None:
            by_value = np.argsort(shared.value)
            sorted_heads = shared.value[by_value]
            at = np.minimum(np.searchsorted(sorted_heads, head), len(sorted_heads) - 1)
            known = sorted_heads[at] == head
            head, last = by_value[at[known]], last[known]
        left, right, n = count_pairs(head, last)
        return pa.record_batch({"head": left if shared.value is None else shared.value[left], "last": right, "n": n})

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value is not None and not len(shared.value):
            return
        held, places = [], 0
        for batch in parts:
            for ids in batch["ids"]:
                held.append(np.frombuffer(ids.as_py(), np.int32))
                places += len(held[-1])
                if places >= HELD_PLACES:
                    yield extend(np.concatenate(held))
                    held, places = [], 0
        if places >= size:
            yield extend(np.concatenate(held))

    counts = numbered.mapInArrow(count, "head bigint, last bigint, n bigint").groupBy("head", "last").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select(F.lit(size).alias("size"), "head", "last", "n")


def spelt_phrases(phrases: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """``lang``, ``words`` (an array) and ``n`` of numbered phrases."""
    shared = phrases.sparkSession.sparkContext.broadcast(names)
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64())])

    def spell(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[str, list[str], int]]:
            for batch in parts:
                for size, head, last, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    ids = [head >> ID_BITS * i & (1 << ID_BITS) - 1 for i in reversed(range(size - 1))]
                    yield shared.value[last][0], [shared.value[i][1] for i in (*ids, last)], n

        return batches(each(), schema, 50_000)

    return phrases.mapInArrow(spell, "lang string, words array<string>, n bigint")


def phrases_beyond(docs: DataFrame, numbers: dict[str, dict[bytes, int]], words: int, least: int, lang_col: str, text_col: str) -> DataFrame:
    """Frequent phrases that hold a word without a number, counted by their text."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, bytes]] = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            yield from batches(((k, p.decode(), n) for (k, p), n in held.items()), schema, 100_000)
            held.clear()

        for lang, text in _rows(parts):
            known = shared.value.get(lang, {})
            found = split(text)
            beyond = [i for i, w in enumerate(found) if w not in known and w != BREAK]
            spans = {(a, a + size) for i in beyond for size in range(2, words + 1) for a in range(max(0, i - size + 1), i + 1)}
            held.update((lang, b" ".join(found[a:b])) for a, b in spans if b <= len(found) and BREAK not in found[a:b])
            if len(held) > HELD_WORDS:
                yield from flush()
        yield from flush()

    counts = _texts(docs, lang_col, text_col).mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase")
    return counts.agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", F.split("phrase", " ").alias("words"), "n")


def count_phrases(docs: DataFrame, counts: DataFrame, words: int, least: int, lang_col: str, text_col: str) -> DataFrame:
    """``lang``, ``words`` and ``n`` of all phrases that occur at least ``least`` times."""
    frequent = counts.where(F.col("n") >= least)
    # One more than can be numbered tells whether some are left over.
    top = frequent.orderBy(F.desc("n"), "lang", "word").limit((1 << ID_BITS) + 1).select("lang", "word").collect()
    names = [(r.lang, r.word) for r in top[: 1 << ID_BITS]]
    numbers: defaultdict[str, dict[bytes, int]] = defaultdict(dict)
    for i, (lang, word) in enumerate(names):
        numbers[lang][word.encode()] = i
    numbered = stored(number_texts(docs, dict(numbers), lang_col, text_col), "collocations")
    found = spelt_phrases(frequent_phrases(numbered, words, least), names)
    if len(top) > len(names):
        found = found.union(phrases_beyond(docs, dict(numbers), words, least, lang_col, text_col))
    return found


def find_collocations(
    docs: DataFrame, top: int = TOP, least: int = MIN_COUNT, words: int = MAX_WORDS, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` collocations of each language.

    A phrase is scored by ``2,000,000 a / (l + r)``, rounded down: ``a`` is how often it occurs, ``l``
    and ``r`` how often the two parts do into which it is cut where that is lowest. One that mostly
    occurs inside a longer phrase is left out.

    Columns: ``lang``, ``rank`` (from 1; ties go to the more frequent, then to the first in byte
    order), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Null texts
    are empty and null languages ``und``; repeated rows count again; an empty table gives no rows.
    """
    counts = stored(count_words(docs, lang_col, text_col), "collocations")
    found = count_phrases(docs, counts, words, least, lang_col, text_col)
    found = stored(found.select("lang", F.array_join("words", " ").alias("phrase"), "words", F.col("n").alias("a")), "collocations")
    known = found.select("lang", "phrase", F.col("a").alias("f")).union(counts.where(F.col("n") >= least).select("lang", "word", "n"))

    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Whole-number division of decimals: the product may pass 64 bits.
    score = F.expr(f"(cast(a AS decimal(20)) * cast({SCORE_SCALE} AS decimal(10))) div (cast(l AS decimal(20)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    inside = found.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("long"))
    inside = inside.select("lang", "a", "words", "long", F.explode(F.sequence(F.lit(1), size - F.col("long") + 1)).alias("start"))
    longer = inside.groupBy("lang", part(F.col("start"), F.col("long")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.coalesce(F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * COVERED_PERCENT, F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return find_collocations(table(spark, folder, "documents"))
