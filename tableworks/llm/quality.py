"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins. Training goes round the features, each time fitting a shallow tree
to what is still unexplained and adding it to the feature's lookup table; then it does the same for
the pairs of features that explain most of the rest. A score is a sum of table entries.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableworks.llm.common import held_out, table

#: The most labelled documents a model is fitted on; the smallest hashes of their ids are taken.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 12
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1
#: Added to the curvature of every leaf, so that few rows cannot decide much.
PRIOR = 2.0

FEATURES = [
    "words", "letters_per_word", "upper", "digits", "symbols", "stops", "pipes", "shouts", "other_bytes", "white",
    "distinct_words", "repeated_next", "lines_per_word", "distinct_lines", "capital_words", "longest_word",
]
#: Byte values counted together, in the order of the features they make.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*+=<>@^_~\\{}[]", ".,;:", "|", "!?", "", " \t\n\r"]


def features(text: str) -> list[float]:
    """The numbers of :data:`FEATURES` for a whole text; all zero for an empty one."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return [0.0] * len(FEATURES)
    counts = np.zeros(256, np.int64)
    for part in range(0, len(data), 1 << 20):
        counts += np.bincount(data[part : part + (1 << 20)], minlength=256)
    shares = [counts[list(c.encode())].sum() / len(data) if c else counts[128:].sum() / len(data) for c in _CLASSES]
    words, lines = text.split(), text.splitlines()
    n = max(1, len(words))
    return [
        np.log1p(len(words)), len(data) / n, *shares, len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n, len(lines) / n, len(set(lines)) / max(1, len(lines)),
        sum(map(str.istitle, words)) / n, np.log1p(max(map(len, words), default=0)),
    ]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sums over bins in the last axis: where to cut them in two, and the gain of that."""
    left_g, left_h = g.cumsum(-1), h.cumsum(-1)
    all_g, all_h = left_g[..., -1:], left_h[..., -1:]
    gain = left_g**2 / (left_h + PRIOR) + (all_g - left_g) ** 2 / (all_h - left_h + PRIOR) - all_g**2 / (all_h + PRIOR)
    cut = gain.argmax(-1)
    return cut, np.take_along_axis(gain, cut[..., None], -1)[..., 0]


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return g.sum() / (h.sum() + PRIOR)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin from a tree of at most ``2 ** depth`` leaves."""
    if depth == 0 or len(g) == 1:
        return np.full(len(g), _leaf(g, h))
    cut = int(_best_cut(g, h)[0]) + 1
    if cut == len(g):
        return np.full(len(g), _leaf(g, h))
    return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A step for each cell of two features' bins: one cut across, then one along each half. And its gain."""
    top_g, top_h = g.cumsum(0), h.cumsum(0)
    gain = _best_cut(top_g, top_h)[1] + _best_cut(top_g[-1] - top_g, top_h[-1] - top_h)[1]
    cut = int(gain[:-1].argmax()) + 1
    out = np.empty_like(g)
    for half in (slice(None, cut), slice(cut, None)):
        out[half] = shallow_tree(g[half].sum(0), h[half].sum(0), 1)
    return out, float(gain[cut - 1])


@dataclass
class AdditiveModel:
    """Lookup tables for single features and for pairs of them."""

    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray | None = None
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    intercept: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, x[:, f], "right")]
        for i, j, steps in self.pairs:
            total += steps[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables; without rows of both labels every score is the share of label 1, or a half."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(intercept=float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
    model.edges, model.coarse, model.tables = cuts(BINS), cuts(PAIR_BINS), np.zeros((x.shape[1], BINS))
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T, strict=True)]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, b in enumerate(bins):
            g, h = slopes()
            n = len(model.edges[f]) + 1
            step = RATE * shallow_tree(np.bincount(b, g, n), np.bincount(b, h, n))
            model.tables[f, :n] += step
            total += step[b]

    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T, strict=True)]

    def tree(i: int, j: int) -> tuple[np.ndarray, float]:
        cell, size = coarse[i] * PAIR_BINS + coarse[j], PAIR_BINS**2
        g, h = slopes()
        return pair_tree(np.bincount(cell, g, size).reshape(PAIR_BINS, -1), np.bincount(cell, h, size).reshape(PAIR_BINS, -1))

    ranked = sorted(itertools.combinations(range(x.shape[1]), 2), key=lambda p: -tree(*p)[1])
    model.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in ranked[:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for i, j, steps in model.pairs:
            step = RATE * tree(i, j)[0]
            steps += step
            total += step[coarse[i], coarse[j]]
    return model


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``y`` of at most ``limit`` labelled documents that are not held out."""
    known = labels.where(~held_out("doc_id") & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(limit)
    # At most ``limit`` ids: small enough for every task, however many labels there are.
    return docs.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "y")


def _measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        x = [features(t.as_py()) for t in batch["text"]]
        yield pa.record_batch({"x": pa.array(x, pa.list_(pa.float64())), "y": batch["y"].cast(pa.int32())})


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``label`` from the features of at most ``limit`` documents."""
    rows = training_rows(docs, labels, label, limit).mapInArrow(_measured, "x array<double>, y int").collect()
    rows = sorted((tuple(r.x), r.y) for r in rows)  # the same model whatever order the rows come in
    x = np.array([r[0] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit(x, np.array([r[1] for r in rows], float))


def score_texts(docs: DataFrame, model: AdditiveModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row.

    Null texts are scored as empty; null ids stay null and count as not held out.
    """
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = to_arrow_type(rows.schema["id"].dataType)

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            x = np.array([features(t.as_py()) for t in batch["text"]]).reshape(batch.num_rows, len(FEATURES))
            yield pa.record_batch({"doc_id": batch["id"].cast(kind), "score": model.score(x)})

    found = rows.mapInArrow(scored, f"doc_id {rows.schema['id'].dataType.simpleString()}, score double")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    return score_texts(docs, train(docs, table(spark, folder, "labels")))
