"""Language-model scores: how likely every text is under a small causal self-attention model.

Words are counted over all training texts, which gives a plain word-frequency score. The model reads
the same words as subword ids. It predicts each subword from up to 32 before it: texts are cut into
blocks, every block also sees the one before it, and so each token is scored once with at least half
a window of context. It starts from how often symbols follow each other, counted over all training
texts, and learns the rest from every training text as well: each task trains on its own texts and their
weights are averaged after each round, so training grows with the corpus and no task or driver holds
more than a model.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, compress, islice, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.bpe import SPLIT_PATTERN, rank_path, read_ranks
from tableworks.llm.common import batches, stored, table

#: Stands after the last word of every text; no word holds white space.
END = b"\n"
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Most frequent words whose counts every task holds; those of all others come by a join.
HELD_COUNTS = 150_000
#: Distinct words that a task counts, or remembers the subwords of, before it starts anew.
HELD_WORDS = 400_000
#: Longest part of a word that is encoded at once (characters).
ENCODED_CHARS = 1_000

#: The model tells 32 x 32 symbols apart: frequent subwords have one each, the others share the last.
GROUPS = MEMBERS = 32
SHARED, SYMBOLS = 24, GROUPS * MEMBERS
WIDTH = 16
#: Tokens of a block; each sees its own block up to itself and the whole one before.
BLOCK = 16
#: Adds up 32 columns faster than a sum does: groups, members or the places of a window.
ONES = np.ones(32, np.float32)

#: Powers of two are faster than those of e; numbers to be raised are multiplied by this.
LOG2_E = np.float32(np.log2(np.e))

#: Texts are trained on in pieces of so many symbols, of which a task holds so many at once.
PIECE, HELD_PIECES = 16 * BLOCK, 4_000
#: Rounds of training, each on twice the text of the one before; steps of a round, at least; blocks of a step.
ROUNDS, STEPS, STEP_BLOCKS = 4, 100, 128
#: How far a step goes in the first round.
RATE = 0.04
#: Blocks scored at once, so that their windows stay in a processor's cache.
SCORED_BLOCKS = 128
#: Words whose texts are looked up together, and texts that are scored together.
SCORED_WORDS, SCORED_TEXTS = 300_000, 100


def split(text: str) -> list[bytes]:
    """The words of a text in lower case (A-Z only), then the end."""
    words = text.encode().lower().split()
    words.append(END)
    return words


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: crc32 of its id leaves 2 on division by 7."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the column ``text``, ends of texts included."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in parts:
            for text in batch["text"]:
                held.update(split(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield from batches(iter(held.items()), schema, 100_000)
                    held.clear()
        yield from batches(iter(held.items()), schema, 100_000)

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def subword_encoder(ranks: dict[bytes, int]) -> Encoder:
    """Encodes words, each with the space before it: all subwords in a row, and how many each word has.

    The end has the first number after all ranks.
    """
    encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    end = max(ranks.values()) + 1
    is_start = np.zeros(end, bool)
    is_start[[i for subword, i in ranks.items() if subword.startswith(b" ")]] = True

    def alone(text: str) -> list[int]:
        if text == " " + END.decode():
            return [end]
        return [i for at in range(0, len(text), ENCODED_CHARS) for i in encode(text[at : at + ENCODED_CHARS])]

    def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [" " + w.decode() for w in words]
        # Encoding many words at once is faster. White space other than ASCII could join one to the next.
        plain = np.array([len(t) <= ENCODED_CHARS and len(t.split()) == 1 for t in texts], bool)
        together = np.array(encode("".join(compress(texts, plain))), np.int64)
        others = [alone(t) for t in compress(texts, ~plain)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(is_start[together]), append=len(together))
        sizes[~plain] = [len(i) for i in others]
        ids, from_plain = np.empty(sizes.sum(), np.int64), np.repeat(plain, sizes)
        ids[from_plain] = together
        ids[~from_plain] = list(chain.from_iterable(others))
        return ids, sizes

    return subwords


def count_subwords(counts: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """How often each subword, and last the end of a text, occurs in the counted words."""
    size = max(ranks.values()) + 2

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total = subword_encoder(ranks), np.zeros(size, np.int64)
        for batch in parts:
            ids, sizes = encode(batch["word"].to_pylist())
            np.add.at(total, ids, np.repeat(batch["n"].to_numpy(), sizes))
        met = np.flatnonzero(total)
        yield pa.record_batch({"id": met, "n": total[met]})

    out = np.zeros(size, np.int64)
    for row in counts.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row.id] = row.n
    return out


@dataclass
class Vocabulary:
    """The symbol of every subword, and its share (log10) among those with the same symbol."""

    symbol: np.ndarray
    share: np.ndarray
    end: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        order = np.argsort(-counts, kind="stable")
        mass = (counts[order] + 1.0)[SYMBOLS - SHARED :]
        tail = SYMBOLS - SHARED + np.minimum(np.cumsum(mass) / mass.sum() * SHARED, SHARED - 1).astype(int)
        symbol = np.empty(len(counts), np.int64)
        symbol[order] = np.concatenate([np.arange(len(counts))[: SYMBOLS - SHARED], tail])
        share = np.log10((counts + 1.0) / np.bincount(symbol, counts + 1.0)[symbol])
        return cls(symbol, share, int(symbol[-1]))


def _power(x: np.ndarray) -> np.ndarray:
    """2**x in place, kept within what a float can hold."""
    if x.size and (x.max() > 100 or x.min() < -100):
        np.clip(x, -100, 100, out=x)
    return np.exp2(x, out=x)


def keep_memory() -> None:
    """Let the process reuse the memory of freed arrays.

    The C library returns freed memory to the system, and gets it back page by page for the next
    array, until it has seen a larger one freed. Many short steps lose much time that way.
    """
    np.empty(30 * 2**20, np.uint8)


def _summed(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows added up by symbol; products with ones and zeros do that faster than sums by index."""
    order = np.argsort(ids.astype(np.int16), kind="stable")
    ids, rows = ids[order], rows.take(order, axis=0)
    edges = np.searchsorted(ids, np.arange(GROUPS + 1) * MEMBERS)
    member = np.zeros((len(ids), MEMBERS), np.float32)
    member[np.arange(len(ids)), ids % MEMBERS] = 1
    out = np.zeros((GROUPS, MEMBERS, rows.shape[1]), np.float32)
    for g, some in enumerate(map(slice, edges[:-1], edges[1:])):
        np.matmul(member[some].T, rows[some], out=out[g])
    return out.reshape(SYMBOLS, -1)


class Attention:
    """One causal self-attention layer over symbols, with a two-step softmax: group, then member.

    ``pairs`` is how likely each symbol is right after each other one, from counts; what the layer
    learns from the window corrects it.
    """

    def __init__(self, weights: list[np.ndarray] | None = None, pairs: np.ndarray | None = None) -> None:
        rng = np.random.default_rng(5)
        table = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = weights or [
            table(SYMBOLS, 3 * WIDTH),  # queries, keys and values
            np.zeros(2 * BLOCK, np.float32),  # attention by distance
            table(WIDTH + 1, GROUPS),
            table(GROUPS, WIDTH + 1) + 1,  # what of a state matters within a group
            table(WIDTH + 1, MEMBERS),
        ]
        pairs = np.ones((SYMBOLS, SYMBOLS), np.float32) if pairs is None else pairs
        self.pairs = pairs
        self.group_start = np.log2(pairs.reshape(SYMBOLS, GROUPS, MEMBERS).sum(2))
        self.member_start = np.log2(pairs).reshape(-1, MEMBERS)
        #: Distance of each place of a window from each place of its second half; negative lies ahead.
        self.distance = np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK)
        self.seen = (self.distance >= 0).astype(np.float32)

    def _attend(self, read: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each token knows of the text up to itself; first blocks have none before them."""
        rows = self.weights[0].take(np.append(read[0, :BLOCK], read[:, BLOCK:]), axis=0)
        # Each window is a block and the one before it, so windows share their rows.
        step, width = rows.strides
        windows = as_strided(rows, (len(read), 2 * BLOCK, 3 * WIDTH), (BLOCK * step, step, width), writeable=False)
        queries, keys, values = windows[:, BLOCK:, :WIDTH], windows[..., WIDTH : 2 * WIDTH], windows[..., 2 * WIDTH :]
        weight = (queries * (LOG2_E * np.float32(WIDTH**-0.5))) @ keys.transpose(0, 2, 1)
        weight += self.weights[1][np.maximum(self.distance, 0)] * LOG2_E
        _power(weight)
        weight *= self.seen
        weight[first, :, :BLOCK] = 0
        weight /= (weight @ ONES)[..., None]
        state = weight @ values
        known = np.ones((state.size // WIDTH, WIDTH + 1), np.float32)
        np.maximum(state.reshape(-1, WIDTH), 0, out=known[:, :WIDTH])
        return queries, keys, values, weight, state, known

    def _predict(self, known: np.ndarray, read: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
        """Shares of the groups, and of the members of ``group``, not yet divided by their sums."""
        last = read[:, BLOCK:].ravel()
        groups = known @ (self.weights[2] * LOG2_E)
        groups += self.group_start.take(last, axis=0)
        gated = self.weights[3].take(group, axis=0)
        gated *= known
        members = gated @ (self.weights[4] * LOG2_E)
        members += self.member_start.take(last * GROUPS + group, axis=0)
        return _power(groups), _power(members), gated

    def log10(self, read: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol in ``wanted``; 0 where it is negative and none is wanted."""
        wanted = wanted.ravel()
        group, member = np.divmod(np.maximum(wanted, 0), MEMBERS)
        groups, members, _ = self._predict(self._attend(read, first)[-1], read, group)
        row = np.arange(len(wanted))
        likely = groups[row, group] / (groups @ ONES) * (members[row, member] / (members @ ONES))
        likely[wanted < 0] = 1
        return np.log10(likely, dtype=np.float64)

    def gradients(self, read: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean loss over all wanted symbols, one for each weight; takes the windows of whole texts."""
        queries, keys, values, weight, state, known = self._attend(read, first)
        wanted = wanted.ravel()
        over, row = np.flatnonzero(wanted < 0), np.arange(len(wanted))
        group, member = np.divmod(np.maximum(wanted, 0), MEMBERS)
        groups, members, gated = self._predict(known, read, group)
        for shares, met in ((groups, group), (members, member)):
            shares /= (shares @ ONES)[:, None]
            shares[row, met] -= 1
            shares[over] = 0
        by_gated = members @ self.weights[4].T
        back = self.weights[3].take(group, axis=0)
        back *= by_gated
        back += groups @ self.weights[2].T
        by_gated *= known
        of_group = np.zeros((len(wanted), GROUPS), np.float32)
        of_group[row, group] = 1
        by_state = (back[:, :WIDTH] * (known[:, :WIDTH] > 0)).reshape(state.shape)
        by_weight = by_state @ values.transpose(0, 2, 1)
        by_weight -= np.einsum("ijk,ijk->ij", by_state, state)[..., None]
        by_weight *= weight
        near = np.bincount(np.maximum(self.distance, 0).ravel(), (by_weight.sum(0) * self.seen).ravel(), 2 * BLOCK)
        by_row = np.empty((len(read), BLOCK, 3 * WIDTH), np.float32)
        by_row[..., :WIDTH] = by_weight @ keys
        for part, found in enumerate((by_weight.transpose(0, 2, 1) @ queries, weight.transpose(0, 2, 1) @ by_state), 1):
            mine = by_row[..., part * WIDTH : (part + 1) * WIDTH]
            mine[:] = found[:, BLOCK:]
            mine[:-1] += found[1:, :BLOCK]  # each block is read again with the next one
        table = _summed(read[:, BLOCK:].ravel(), by_row.reshape(-1, 3 * WIDTH))
        table[:, : 2 * WIDTH] *= np.float32(WIDTH**-0.5)
        n = np.float32(max(1, len(wanted) - len(over)))
        return [g / n for g in (table, near.astype(np.float32), known.T @ groups, of_group.T @ by_gated, gated.T @ members)]

    def fit(self, pieces: Iterable[np.ndarray], end: int, rate: float, seed: int) -> None:
        """Minimise the loss with Adam over all pieces, again if they are few."""
        rng, turn = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for held in batched(pieces, HELD_PIECES):
            again = True
            while again:
                read, first, wanted, _ = blocks([held[i] for i in rng.permutation(len(held))], end)
                starts = np.append(np.flatnonzero(first), len(read))
                steps = np.searchsorted(starts, np.arange(0, len(read), STEP_BLOCKS))
                for some in (slice(*e) for e in pairwise(np.unique([*starts[steps], len(read)]))):
                    turn += 1
                    for w, g, m, s in zip(self.weights, self.gradients(read[some], first[some], wanted[some]), mean, square, strict=True):
                        g += np.float32(1e-12)  # means of rare symbols would fade to numbers so small that they are slow
                        m += np.float32(0.1) * (g - m)
                        s += np.float32(0.01) * (g * g - s)
                        w -= m / (np.sqrt(s) + np.float32(1e-8)) * np.float32(rate * (1 - 0.99**turn) ** 0.5 / (1 - 0.9**turn))
                again = turn < STEPS


def blocks(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts of symbols: what each reads, whether it is a text's first, the symbols it
    predicts (-1 where the text is over), and the text it belongs to."""
    sizes = np.array([len(t) for t in texts])
    n_blocks = -(-sizes // BLOCK)
    starts = (np.cumsum(n_blocks) - n_blocks) * BLOCK
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
    wanted = np.full(int(n_blocks.sum()) * BLOCK, -1)
    wanted[place] = np.concatenate(texts)
    read = np.roll(wanted, 1)  # each symbol is predicted from those before it
    read[starts] = end
    wanted, read = wanted.reshape(-1, BLOCK), np.maximum(read, 0).reshape(-1, BLOCK)
    first = np.zeros(len(read), bool)
    first[starts // BLOCK] = True
    return np.hstack([np.roll(read, 1, axis=0), read]), first, wanted, np.repeat(np.arange(len(texts)), n_blocks)


def pieces_of(texts: Iterable[bytes], turn: int) -> Iterator[np.ndarray]:
    """The pieces of stored texts that round ``turn`` trains on; all rounds together take each piece once.

    Of 15 pieces the rounds take 1, 2, 4 and 8: models that start alike drift apart, so the first
    averages come early. Fewer pieces than that serve every round.
    """
    symbols = (np.frombuffer(text, np.int16).astype(np.int64) for text in texts)
    pieces = (text[at : at + PIECE] for text in symbols for at in range(0, len(text), PIECE))
    cycle = 2**ROUNDS - 1
    few = list(islice(pieces, cycle))
    if len(few) < cycle:
        return iter(few)
    return (piece for i, piece in enumerate(chain(few, pieces)) if (i % cycle + 1).bit_length() == turn + 1)


def follow(texts: DataFrame, end: int) -> np.ndarray:
    """How likely each symbol (column) is right after each other one (row), from all pairs in the column ``symbols``.

    Each pair met leaves half an occurrence to all symbols, which share it by how frequent they are.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**2, np.int64)
        for batch in parts:
            # Every text ends with the symbol that stands before the first of the next.
            flat = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.int16).astype(np.int64)
            total += np.bincount(np.append(end, flat[:-1])[: len(flat)] * SYMBOLS + flat, minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.record_batch({"pair": met, "n": total[met]})

    found = texts.select("symbols").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(SYMBOLS**2)
    n[found["pair"].to_numpy()] = found["n"].to_numpy()
    n = n.reshape(SYMBOLS, SYMBOLS)
    often = (n.sum(0) + 1) / (n.sum() + SYMBOLS)
    left = (n > 0).sum(1, keepdims=True) / 2 + 5
    return ((np.maximum(n - 0.5, 0) + left * often) / (n.sum(1, keepdims=True) + 5)).astype(np.float32)


def train(texts: DataFrame, end: int) -> Attention:
    """A model of all texts in the column ``symbols``: each task trains on its own every round, then weights are averaged."""
    model = Attention(pairs=follow(texts, end))
    pairs = texts.sparkSession.sparkContext.broadcast(model.pairs)
    for turn in range(ROUNDS):

        def fit(parts: Iterator[pa.RecordBatch], start: list[np.ndarray] = model.weights, turn: int = turn) -> Iterator[pa.RecordBatch]:
            keep_memory()
            own = pieces_of((text.as_py() for batch in parts for text in batch["symbols"]), turn)
            if (head := next(own, None)) is not None:
                local = Attention([w.copy() for w in start], pairs.value)
                local.fit(chain([head], own), end, RATE / (1 + turn), turn)
                yield pa.record_batch({"weights": [np.concatenate([w.ravel() for w in local.weights]).tobytes()]})

        found = texts.select("symbols").mapInArrow(fit, "weights binary").rdd.map(lambda r: (np.frombuffer(r.weights, np.float32), 1))
        add = lambda a, b: (a[0] + b[0], a[1] + b[1])
        total, n = found.treeAggregate((np.float32(0), 0), add, add)
        if not n:
            break
        edges = np.cumsum([w.size for w in model.weights])[:-1]
        averages = np.split(total / np.float32(n), edges)
        model = Attention([a.reshape(w.shape) for a, w in zip(averages, model.weights, strict=True)], model.pairs)
    return model


class WordMemory:
    """The words a task has met, numbered as they came, with their counts, symbols and shares."""

    def __init__(self, counts: dict[bytes, int], encode: Encoder, vocabulary: Vocabulary) -> None:
        self.counts, self.encode, self.vocabulary = counts, encode, vocabulary
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.n, self.symbols = np.zeros(0, np.int64), np.zeros(0, np.int16)
        self.sizes, self.ends, self.share = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def number(self, words: list[bytes]) -> np.ndarray:
        known = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if new := list(islice(self.numbers, known, None)):
            flat, sizes = self.encode(new)
            share = np.add.reduceat(self.vocabulary.share[flat], np.cumsum(sizes) - sizes)
            join = lambda a, b: np.concatenate([a, b])
            self.n = join(self.n, [self.counts.get(w, 0) for w in new])
            self.share, self.sizes = join(self.share, share), join(self.sizes, sizes)
            self.symbols = join(self.symbols, self.vocabulary.symbol[flat].astype(np.int16))
            self.ends = np.cumsum(self.sizes)
        return at

    def symbols_of(self, at: np.ndarray) -> np.ndarray:
        """The symbols of the numbered words, one after the other."""
        sizes = self.sizes[at]
        before = np.cumsum(sizes) - sizes
        return self.symbols[np.arange(sizes.sum()) + np.repeat(self.ends[at] - sizes - before, sizes)].astype(np.int64)


READ = pa.schema(
    [
        ("row", pa.int64()),
        ("held_out", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("counted", pa.float64()),
        ("share", pa.float64()),
        ("others", pa.list_(pa.binary())),
        ("symbols", pa.binary()),
    ]
)


def read_words(texts: DataFrame, held: dict[bytes, int], ranks: dict[bytes, int], vocabulary: Vocabulary) -> DataFrame:
    """The symbols of every ``text`` and what ``held`` knows of its words; ``others`` are the words it lacks.

    ``counted`` is the sum of log10(count + 1), ``share`` that of the subwords' shares in their symbols.
    """
    shared = texts.sparkSession.sparkContext.broadcast((held, ranks, vocabulary))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, ranks, vocabulary = shared.value
        encode = subword_encoder(ranks)
        memory = WordMemory(counts, encode, vocabulary)
        rows, out, texts, held = [], [], [], 0

        def finish() -> pa.RecordBatch:
            sizes = [len(words) for words in texts]
            text = np.repeat(np.arange(len(texts)), sizes)
            at = memory.number(list(chain.from_iterable(texts)))
            n = memory.n[at]
            add = lambda values: np.bincount(text, values, len(texts))
            symbols = np.split(memory.symbols_of(at).astype(np.int16), np.cumsum(add(memory.sizes[at]).astype(int))[:-1])
            missing = np.split(n == 0, np.cumsum(sizes)[:-1])
            others = [list(compress(words, m)) for words, m in zip(texts, missing, strict=True)]
            columns = [rows, out, sizes, add(n > 0).astype(int), add(np.log10(n + 1)), add(memory.share[at]), others, [s.tobytes() for s in symbols]]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, READ, strict=True)], schema=READ)

        for batch in parts:
            for row, held_out, text in zip(*batch.columns, strict=True):
                rows.append(row.as_py())
                out.append(held_out.as_py())
                texts.append(split(text.as_py()))
                held += len(texts[-1])
                if held > SCORED_WORDS:
                    yield finish()
                    rows, out, texts, held = [], [], [], 0
                    if len(memory.numbers) > HELD_WORDS:
                        memory = WordMemory(counts, encode, vocabulary)
        if rows:
            yield finish()

    schema = (
        "row bigint, held_out boolean, n_tokens bigint, n_known bigint, counted double, share double, "
        "others array<binary>, symbols binary"
    )
    return texts.select("row", "held_out", "text").mapInArrow(read, schema)


def score_symbols(texts: DataFrame, end: int, model: Attention) -> DataFrame:
    """``row`` and ``likely``, the model's log10 probability of the text's ``symbols``."""
    shared = texts.sparkSession.sparkContext.broadcast((model.weights, model.pairs))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_memory()
        model = Attention(*shared.value)
        for batch in parts:
            sums = [np.zeros(0)]
            for some in batched(batch["symbols"], SCORED_TEXTS):
                read, first, wanted, owner = blocks([np.frombuffer(s.as_py(), np.int16) for s in some], end)
                total = np.zeros(len(some))
                for start in range(0, len(read), SCORED_BLOCKS):
                    part = slice(start, start + SCORED_BLOCKS)
                    likely = model.log10(read[part], first[part], wanted[part]).reshape(-1, BLOCK).sum(1)
                    total += np.bincount(owner[part], likely, len(some))
                sums.append(total)
            yield pa.record_batch({"row": batch["row"], "likely": np.concatenate(sums)})

    return texts.select("row", "symbols").mapInArrow(score, "row bigint, likely double")


def score_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", held_counts: int = HELD_COUNTS) -> DataFrame:
    """Score every text by word counts and by an attention model, both learnt from documents not held out.

    Words are separated by ASCII white space and compared with A-Z in lower case; the end of a text
    counts as one more token. Columns: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    met in training), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and
    ``score`` (by the model, of the words as subwords). One row for each input row, repeated ones
    included; null texts are empty and have only an end; documents with a null id are trained on.
    """
    ranks = read_ranks(rank_file)
    # Numbered once and written, as ids may repeat and rows must keep their number.
    texts = docs.select(
        F.col(id_col).alias("id"), is_held_out(id_col).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    training = texts.where("not held_out")
    counts = stored(count_words(training), "lm")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary.of(count_subwords(counts, ranks))
    top = counts.orderBy(F.desc("n"), "word").limit(held_counts)
    held = {bytes(r.word): r.n for r in top.collect()}
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    read = stored(read_words(numbered, held, ranks, vocabulary), "lm")
    model = train(read.where("not held_out"), vocabulary.end)
    scored = stored(score_symbols(read, vocabulary.end, model), "lm")
    others = read.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
    others = others.agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    whole = read.drop("others", "symbols", "held_out").join(scored, "row").join(others, "row", "left")
    base = F.col("counted") + F.coalesce("more_counted", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return numbered.select("row", "id", "held_out").join(whole, "row").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("share") + F.col("likely")).alias("score"),
    )


def scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, to find garbled or foreign ones."""
    return score_texts(table(spark, folder, "documents"), rank_path())
