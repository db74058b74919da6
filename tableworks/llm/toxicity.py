"""Toxicity by weak supervision: many voters, a model of how far to trust them, a linear classifier.

Voters are published insults, abusive phrases and word stems that labelled texts of any language
turn out to share. A generative label model estimates from their votes alone and together how
accurate each voter is and which of them repeat each other; a known label is one more voter with
errors of its own. Its posterior labels train a logistic regression on how often each voter's
terms occur, and that scores the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableworks.llm.common import batches, held_out, table
from tableworks.llm.quality import training_rows

#: Insults and abuse, by language; a word counts if it begins with one of these.
LEXICONS = {
    "en": "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumbass asshole bastard bitch cunt faggot "
    "fucker fucking nigger retard shithead slut whore vermin subhuman imbecile",
    "fr": "connard connasse salope putain enculé imbécile crétin abruti ordure débile bâtard",
    "de": "arschloch schlampe hurensohn wichser idiot dummkopf trottel drecksau missgeburt schwachkopf",
    "es": "gilipollas cabrón puta imbécil estúpido pendejo maricón basura idiota subnormal hijueputa",
}
#: Abusive phrases of several words, as they read with a space for every apostrophe.
PATTERNS = {
    "command": r"shut up|go to hell|kill yourself|drop dead|get lost",
    "hatred": r"\bi hate (?:you|them|those|these)\b|\byou people\b",
    "threat": r"\b(?:i will|i ll|we will|we ll) (?:kill|hurt|destroy|find) you\b",
}
#: The most labelled documents that stems and weights are learned from.
TRAINING_ROWS = 12_000
#: Lengths of stems, in characters, and how many of them vote.
STEM_LENGTHS = range(3, 11)
STEMS = 150
#: Texts a stem must occur in, and how far beyond chance its share among toxic ones must lie.
STEM_TEXTS, STEM_DEVIATIONS = 4, 4.0
THRESHOLD = 0.7
#: How often a known label is taken to be right.
KNOWN_RIGHT = 0.98

WORD = re.compile(r"[^\W\d_]+")


def _stems(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def _count_stems(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a task have each stem; copies of a text count once a task."""
    counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    for batch in parts:
        for text, y in zip(batch["text"], batch["y"], strict=True):
            counts[y.as_py()].update(_stems(text.as_py()))
    schema = pa.schema([("stem", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())])
    yield from batches(((s, counts[1][s], counts[0][s]) for s in counts[0].keys() | counts[1].keys()), schema, 50_000)


def find_stems(rows: DataFrame) -> list[str]:
    """Stems that occur in far more toxic texts than chance allows, the most telling first."""
    sizes = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return []
    found = rows.repartition("text").mapInArrow(_count_stems, "stem string, toxic long, other long")
    found = found.groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b")).where(F.col("a") >= STEM_TEXTS)
    share = (F.col("a") + F.col("b") + 1) / (toxic + other + 2)
    far = (F.col("a") / toxic - F.col("b") / other) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / other))
    top = found.withColumn("far", far).where(F.col("far") > STEM_DEVIATIONS).orderBy(F.desc("far"), F.length("stem"), "stem")
    return [r.stem for r in top.limit(STEMS).collect()]


@dataclass
class Voters:
    """Terms and patterns, each with the number of the voter it counts for."""

    stems: list[str]

    def __post_init__(self) -> None:
        self._terms = ahocorasick.Automaton()
        self.names = [*LEXICONS, *PATTERNS, *self.stems]
        voters: dict[str, list[int]] = {}
        for n, words in enumerate(LEXICONS.values()):
            for w in words.split():
                voters.setdefault(w, []).append(n)
        for n, stem in enumerate(self.stems, len(LEXICONS) + len(PATTERNS)):
            voters.setdefault(stem, []).append(n)
        for term, numbers in voters.items():
            self._terms.add_word(" " + term, numbers)
        self._terms.make_automaton()
        self._patterns = [re.compile(p) for p in PATTERNS.values()]

    def counts(self, text: str) -> np.ndarray:
        """How often each voter's terms occur in ``text``; the number of words comes last."""
        out = np.zeros(len(self.names) + 1)
        text = " " + re.sub(r"[\W\d_]+", " ", text.lower())
        for _, numbers in self._terms.iter(text):
            for n in numbers:
                out[n] += 1
        for n, pattern in enumerate(self._patterns, len(LEXICONS)):
            out[n] = sum(1 for _ in pattern.finditer(text))
        out[-1] = text.count(" ")
        return out


def label_posterior(votes: np.ndarray, known: np.ndarray, turns: int = 20) -> np.ndarray:
    """The probability that each row is toxic, from its votes (0 or 1) and its known label.

    Expectation maximisation. Each class has its rate of votes for each voter, which is the voter's
    accuracy, and what a vote or its absence says is the ratio of those rates. Votes also correlate
    within the classes; a voter's word is shared among all that repeat it. The known label votes with
    a fixed accuracy, which keeps the classes from drifting to whatever splits the votes best.
    """
    votes = votes.astype(float)
    belief = np.where(known == 1, 1, -1) * math.log(KNOWN_RIGHT / (1 - KNOWN_RIGHT))
    p = 1 / (1 + np.exp(-belief))
    for _ in range(turns):
        on, off = (p @ votes + 0.1) / (p.sum() + 0.2), ((1 - p) @ votes + 0.1) / ((1 - p).sum() + 0.2)
        toxic, other = votes - on, votes - off
        shared = (toxic.T * p @ toxic + other.T * (1 - p) @ other) / len(votes) + 1e-6 * np.eye(len(on))
        spread = np.sqrt(np.diag(shared))
        alike = ((shared / np.outer(spread, spread)) ** 2).sum(0)
        odds = votes @ (np.log(on / off) / alike) + (1 - votes) @ (np.log((1 - on) / (1 - off)) / alike) + belief
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def inputs(counts: np.ndarray) -> np.ndarray:
    """The classifier's inputs: each voter's count and density, how many voters fire, and the length."""
    hits, words = counts[:, :-1], np.maximum(counts[:, -1:], 1)
    fired = (hits > 0).sum(1, keepdims=True)
    total = hits.sum(1, keepdims=True)
    return np.hstack(
        [np.log1p(hits), np.log1p(total), np.log1p(100 * total / words), np.log1p(fired), np.log(words), np.ones_like(words)]
    )


def fit_linear(x: np.ndarray, p: np.ndarray, turns: int = 25, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on labels that are probabilities, by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-3  # the constant
    for _ in range(turns):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T * (q * (1 - q)) @ x + ridge, x.T @ (p - q) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray

    def score(self, voters: Voters, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(inputs(np.array([voters.counts(t) for t in texts])) @ self.weights, -30, 30)))


def fit(stems: list[str], counts: np.ndarray, known: np.ndarray) -> ToxicityModel:
    """Without labelled rows the published insults and phrases decide alone."""
    if len(np.unique(known)) < 2:
        weights = np.zeros(len(Voters(stems).names) + 5)
        weights[-4], weights[-1] = 2.0, -3.0
        return ToxicityModel(stems, weights)
    p = label_posterior(counts[:, :-1] > 0, known)
    return ToxicityModel(stems, fit_linear(inputs(counts), p))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``limit`` labelled documents that are not held out."""
    rows = training_rows(docs, labels, "toxic", limit).distinct()
    stems = find_stems(rows)

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(stems)
        for batch in parts:
            x = [voters.counts(t.as_py()) for t in batch["text"]]
            yield pa.record_batch({"x": pa.array(x, pa.list_(pa.float64())), "y": batch["y"].cast(pa.int32())})

    seen = sorted((tuple(r.x), r.y) for r in rows.mapInArrow(counted, "x array<double>, y int").collect())
    counts = np.array([r[0] for r in seen]).reshape(len(seen), len(Voters(stems).names) + 1)
    return fit(stems, counts, np.array([r[1] for r in seen]))


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` for every row.

    Null texts are scored as empty; null ids stay null and count as not held out.
    """
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = to_arrow_type(rows.schema["id"].dataType)

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.stems)
        for batch in parts:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch({"doc_id": part["id"].cast(kind), "score": model.score(voters, part["text"].to_pylist())})

    found = rows.mapInArrow(scored, f"doc_id {rows.schema['id'].dataType.simpleString()}, score double")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay as they are."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(Voters(model.stems), texts.fillna("").tolist()))

    return docs.where(score("text") < threshold)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model of the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    return score_texts(docs, train(docs, table(spark, folder, "labels")))
