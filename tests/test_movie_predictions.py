"""Predictions beat movie means where users have tastes, and recommendations match full scoring."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableworks.plans import movie_predictions
from tableworks.sources.store import TableStore

SCHEMA = "movie_id bigint, user_id bigint, rating int, created_at date"
BEFORE, AFTER = dt.date(2021, 1, 1), dt.date(2021, 8, 1)


def made_up_ratings() -> list[tuple]:
    """Invented users who like either odd or even movies; ids beyond 32 bits."""
    rng = random.Random(5)
    pairs = [(m, u) for m in range(60) for u in range(80) if rng.random() < 0.5]
    rate = lambda m, u: min(5, max(1, (5 if (m + u) % 2 else 1) + rng.choice([-1, 0, 0, 1])))
    return [(m + (1 << 40), u + (1 << 40), rate(m, u), BEFORE if rng.random() < 0.8 else AFTER) for m, u in pairs]


def stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    return movie_predictions.store_predictions(spark, str(tmp_path), store), store


def test_tastes_are_learnt(spark, tmp_path):
    rows = made_up_ratings() + [(1, 2, 5, AFTER), (1 << 40, 2, 5, AFTER), (1, 1 << 40, 5, AFTER)]  # unknown movie, user or both
    got, store = stored(spark, tmp_path, rows)
    predicted = {(r.movie_id, r.user_id): r.predicted_rating for r in got.collect()}
    truth = {(m, u): r for m, u, r, day in rows if day == AFTER}
    assert predicted.keys() == truth.keys() and all(1 <= p <= 5 for p in predicted.values())
    means = {m: np.mean([r for n, _, r, day in rows if n == m and day == BEFORE]) for m, u in truth if m != 1}
    error = lambda guess: np.sqrt(np.mean([(guess(k) - r) ** 2 for k, r in truth.items() if min(k) > 2]))
    assert error(predicted.get) < 0.7 * error(lambda k: means[k[0]])
    chosen = store.read("movie_recommendations", movie_predictions_schema()).collect()
    rated = {(m, u) for m, u, _, _ in rows}
    assert len(chosen) == 10 * 80 and not rated & {(r.movie_id, r.user_id) for r in chosen}


def movie_predictions_schema():
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

    return StructType().add("user_id", LongType()).add("rank", IntegerType()).add("movie_id", LongType()).add("predicted_rating", DoubleType())


def test_no_earlier_ratings(spark, tmp_path):
    got, _ = stored(spark, tmp_path, [(1, 2, 3, AFTER)])
    assert got.count() == 0


@pytest.mark.parametrize("block", [7, 1_000])
def test_recommendations_in_blocks(spark, block):
    rng = np.random.default_rng(3)
    table = lambda name, n: [(i, float(rng.random()), rng.standard_normal(3).tolist()) for i in range(n)]
    users, movies = table("user_id", 20), table("movie_id", 30)
    rated = [(u, m) for u in range(20) for m in range(30) if u == 3 or rng.random() < 0.4]
    make = lambda rows, name: spark.createDataFrame(rows, f"{name} bigint, offset double, factors array<float>")
    got = movie_predictions.recommend(make(users, "user_id"), make(movies, "movie_id"), spark.createDataFrame(rated, "user_id bigint, movie_id bigint"), 5, block)
    score = lambda u, m: users[u][1] + movies[m][1] + np.dot(users[u][2], movies[m][2])
    wanted = {
        (u, i, m) for u in range(20)
        for i, m in enumerate(sorted((m for m in range(30) if (u, m) not in set(rated)), key=lambda m: -score(u, m))[:5], 1)
    }
    assert {(r.user_id, r["rank"], r.movie_id) for r in got.select("user_id", F.col("rank"), "movie_id").collect()} == wanted


def test_movies_out_of_reach_are_not_scored(spark, monkeypatch):
    """Blocks of movies that no user's taste can lift into the first places cost no scoring."""
    asked = []
    scored = movie_predictions.best_in_cells
    monkeypatch.setattr(movie_predictions, "best_in_cells", lambda some, *rest: asked.append(some.select("user_id", "mb")) or scored(some, *rest))
    users = spark.createDataFrame([(i, 0.0, [0.1, 0.1]) for i in range(8)], "user_id bigint, offset double, factors array<float>")
    movies = spark.createDataFrame([(i, i / 10, [0.1, -0.1]) for i in range(100)], "movie_id bigint, offset double, factors array<float>")
    rated = spark.createDataFrame([(0, m) for m in range(88, 100)] + [(1, 1_000)], "user_id bigint, movie_id bigint")
    got = movie_predictions.recommend(users, movies, rated, 3, 10).where("rank = 1").collect()
    assert {r.user_id: r.movie_id for r in got} == {i: 99 if i else 87 for i in range(8)}
    assert sum(a.count() for a in asked) < 8 * 3
