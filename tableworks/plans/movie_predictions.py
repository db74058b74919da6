"""Predict movie ratings from users' tastes, and recommend movies they have not rated.

A rating is expected to be the mean of all ratings, plus how the movie and the user differ from it
(drawn towards zero when they have few ratings), plus what a factor model finds in the rest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.merge import dense_rank_global
from tableworks.session import ensure_checkpoint_dir, new_run_dir, use_utc
from tableworks.sources.files import read_table
from tableworks.sources.store import TableStore

SINCE = dt.date(2021, 7, 1)
LOWEST, HIGHEST = 1.0, 5.0
#: Factors of a taste, and how strongly they are drawn towards zero.
RANK, REGULARISATION, ROUNDS = 6, 0.6, 8
#: Ratings at the mean that every movie and user is taken to have besides its own.
MOVIE_PRIOR, USER_PRIOR = 5, 25
#: Movies recommended to each user; users and movies scored against each other at once.
RECOMMENDED = 10
BLOCK = 4_096
#: Users of a block whose scores are held at once.
SCORED_USERS = 256


def learn(earlier: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Tables of users (``user_id``) and movies (``movie_id``), each with ``offset`` and ``factors``.

    The movies' offsets include the mean of all ratings. Both are empty if ``earlier`` is.
    """
    ensure_checkpoint_dir(earlier.sparkSession)
    mean = earlier.agg(F.avg("rating")).first()[0]
    shrunk = lambda column, prior: (F.sum(column) / (F.count(column) + prior)).alias("offset")
    rows = earlier.select("user_id", "movie_id", (F.col("rating") - F.lit(mean)).alias("rest"))
    movies = rows.groupBy("movie_id").agg(shrunk("rest", MOVIE_PRIOR))
    rows = rows.join(movies, "movie_id").withColumn("rest", F.col("rest") - F.col("offset")).drop("offset")
    users = rows.groupBy("user_id").agg(shrunk("rest", USER_PRIOR))
    # The factor model takes 32-bit ids, so users and movies are numbered.
    tables = store.publish("learn", {"movies": dense_rank_global(movies, "movie_id", "item"), "users": dense_rank_global(users, "user_id", "user")})
    movies, users = tables["movies"], tables["users"]
    rows = rows.join(movies.select("movie_id", "item"), "movie_id").join(users, "user_id")
    rows = rows.select("user", "item", (F.col("rest") - F.col("offset")).alias("rest"))
    if mean is None:
        none = F.array().cast("array<float>")
        return users.select("user_id", "offset", none.alias("factors")), movies.select("movie_id", "offset", none.alias("factors"))
    model = ALS(
        rank=RANK, regParam=REGULARISATION, maxIter=ROUNDS, userCol="user", itemCol="item", ratingCol="rest", seed=1, checkpointInterval=4
    ).fit(rows)
    of = lambda factors, name: factors.select(F.col("id").alias(name), F.col("features").alias("factors"))
    return (
        users.join(of(model.userFactors, "user"), "user", "left").select("user_id", "offset", "factors"),
        movies.join(of(model.itemFactors, "item"), "item", "left").select("movie_id", (F.col("offset") + mean).alias("offset"), "factors"),
    )


def predict(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id``, ``user_id`` and ``predicted_rating`` of every pair, unknown users and movies included."""
    # One row, or none without movies.
    typical = movies.agg(F.avg("offset").alias("typical")).where("typical is not null")
    dot = F.aggregate(F.zip_with("u", "m", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda a, b: a + b)
    expected = F.coalesce("movie_offset", "typical") + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce(dot, F.lit(0.0))
    return (
        pairs.select("movie_id", "user_id")
        .join(users.toDF("user_id", "user_offset", "u"), "user_id", "left")
        .join(movies.toDF("movie_id", "movie_offset", "m"), "movie_id", "left")
        .join(F.broadcast(typical))
        .select("movie_id", "user_id", F.least(F.greatest(expected, F.lit(LOWEST)), F.lit(HIGHEST)).alias("predicted_rating"))
    )


def best_in_cells(asked: DataFrame, offered: DataFrame, top: int) -> DataFrame:
    """The ``top`` best movies of every user ``asked`` in each cell, smaller ids first among equals.

    A cell (``ub``, ``mb``) holds one block of users and one of movies, so no task sees all of either.
    """

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "movie_id": [], "score": []})]
        right = right.sort_values("movie_id")
        ids, offsets = right["movie_id"].to_numpy(), right["o"].to_numpy()
        vectors = np.stack(right["factors"]).T if len(left) and len(right) else None
        for at in range(0, len(left) if len(right) else 0, SCORED_USERS):
            some = left.iloc[at : at + SCORED_USERS]
            score = offsets + some["o"].to_numpy()[:, None] + np.stack(some["factors"]) @ vectors
            for own, known in zip(score, some["known"], strict=True):
                if known is not None:
                    own[np.searchsorted(ids, known)] = -np.inf
            last = max(0, len(ids) - top)
            edge = np.partition(score, last, axis=1)[:, last]
            user, movie = np.nonzero((score >= edge[:, None]) & (score > -np.inf))
            order = np.lexsort((movie, -score[user, movie], user))
            user, movie = user[order], movie[order]
            kept = np.arange(len(user)) - np.searchsorted(user, user) < top
            user, movie = user[kept], movie[kept]
            found.append(pd.DataFrame({"user_id": some["user_id"].to_numpy()[user], "movie_id": ids[movie], "score": score[user, movie]}))
        return pd.concat(found[1:] or found)

    asked = asked.select("ub", "mb", "user_id", "o", "factors", "known").toDF("users", "movies", "user_id", "o", "factors", "known")
    cells = asked.select("users", "movies").distinct().toDF("for_users", "mb")
    offered = offered.select("mb", "movie_id", "o", "factors").toDF("mb", "movie_id", "o", "factors").join(cells, "mb")
    return (
        asked.groupBy("users", "movies")
        .cogroup(offered.groupBy("for_users", "mb"))
        .applyInPandas(best, "user_id bigint, movie_id bigint, score double")
    )


def recommend(users: DataFrame, movies: DataFrame, rated: DataFrame, top: int = RECOMMENDED, block: int = BLOCK) -> DataFrame:
    """The ``top`` best-predicted movies of every user among those the user has not ``rated``.

    Columns: ``user_id``, ``rank``, ``movie_id`` and ``predicted_rating``. A movie's factors can add
    no more to its offset than their length times the user's. So movies are cut into blocks, the most
    promising first. All users are scored against the first block, and against another only if its
    bound reaches the last place of what they have.
    """
    ensure_checkpoint_dir(users.sparkSession)
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    asked = users.select("user_id", F.col("offset").alias("o"), "factors", length("factors").alias("length"))
    widest, n_users = asked.agg(F.coalesce(F.max("length"), F.lit(0.0)), F.count("*")).first()
    asked = asked.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(max(1, -(-n_users // block)))).cast("int"))
    offered = movies.select("movie_id", F.col("offset").alias("o"), "factors", length("factors").alias("length"))
    offered = dense_rank_global(offered.withColumn("behind", -(F.col("o") + F.col("length") * widest)), ["behind", "movie_id"], "place")
    offered = offered.withColumn("mb", F.floor((F.col("place") - 1) / block).cast("int"))
    known = rated.join(offered.select("movie_id", "mb"), "movie_id").groupBy("user_id", "mb").agg(F.collect_set("movie_id").alias("known"))
    scored = lambda some: best_in_cells(some.join(known, ["user_id", "mb"], "left"), offered, top)

    first = scored(asked.withColumn("mb", F.lit(0))).checkpoint()
    reached = first.groupBy("user_id").agg(F.min("score").alias("reached"), F.count("*").alias("n")).where(F.col("n") == top)
    # One row a block of movies; rounding may move a score a little.
    bounds = offered.where("mb > 0").groupBy("mb").agg(F.max("o").alias("most"), F.max("length").alias("longest"))
    bound = F.col("o") + F.col("most") + F.col("length") * F.col("longest") + 1e-4
    others = asked.join(reached, "user_id", "left").join(F.broadcast(bounds))
    scored = first.unionByName(scored(others.where(F.col("reached").isNull() | (bound >= F.col("reached")))))
    # At most ``top`` rows a user and block of movies meet here.
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "movie_id")))
    chosen = scored.groupBy("user_id").agg(F.slice(order, 1, top).alias("chosen")).select("user_id", F.posexplode("chosen").alias("at", "m"))
    rating = F.least(F.greatest(-F.col("m.score"), F.lit(LOWEST)), F.lit(HIGHEST))
    return chosen.select("user_id", (F.col("at") + 1).alias("rank"), "m.movie_id", rating.alias("predicted_rating"))


def store_predictions(spark: SparkSession, root: str, store: TableStore | None = None, since: dt.date = SINCE) -> DataFrame:
    """Learn from ratings before ``since``, store predictions of all later ones and every known user's
    recommendations, and return the predictions. Without earlier ratings both are empty."""
    use_utc(spark)
    store = store or TableStore(spark, new_run_dir(spark, "movies"))
    ratings = read_table(spark, root, "movie_ratings").dropDuplicates(["movie_id", "user_id"])
    earlier, later = ratings.where(F.col("created_at") < F.lit(since)), ratings.where(F.col("created_at") >= F.lit(since))
    users, movies = learn(earlier, store)
    tables = store.publish("tastes", {"user_tastes": users, "movie_tastes": movies})
    users, movies = tables["user_tastes"], tables["movie_tastes"]
    results = {"rating_predictions": predict(later, users, movies), "movie_recommendations": recommend(users, movies, ratings)}
    return store.publish("predictions", results)["rating_predictions"]
