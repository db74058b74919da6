"""Movie ratings: the most active rater and the best-rated movie of a month.

Ties are broken by the smaller string in code-point order (Spark compares strings as
UTF-8 bytes, which orders code points the same way). Means are ``sum / count`` of
integer ratings, so equal fractions give equal doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.relational import top_by
from tableworks.session import as_date
from tableworks.sources.files import read_table


def top_rater(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Name of the user with the most ratings; ties go to the smaller name."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(users.select("user_id", "name"), "user_id")
    return top_by(named, [F.col("n").desc(), F.col("name").asc()]).select("name")


def _month_bounds(month: str | dt.date) -> tuple[dt.date, dt.date]:
    start = as_date(month if not isinstance(month, str) or len(month) > 7 else f"{month}-01")
    start = start.replace(day=1)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, end


def movie_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        (F.sum("rating").cast("double") / F.count("rating")).alias("avg_rating"),
        F.count("rating").alias("n_ratings"),
    )


def top_movie_in_month(ratings: DataFrame, movies: DataFrame, month: str | dt.date = "2020-02") -> DataFrame:
    """Title with the best mean rating in a calendar month (half-open date range);
    grouped by movie id since titles repeat; ties go to the smaller title."""
    start, end = _month_bounds(month)
    in_month = ratings.filter((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    means = movie_means(in_month).join(movies.select("movie_id", "title"), "movie_id")
    return top_by(means, [F.col("avg_rating").desc(), F.col("title").asc()]).select("title")


def rating_results(ratings: DataFrame, users: DataFrame, movies: DataFrame, month="2020-02") -> DataFrame:
    """Both answers stacked in one column, duplicates kept."""
    return top_rater(ratings, users).select(F.col("name").alias("results")).unionByName(
        top_movie_in_month(ratings, movies, month).select(F.col("title").alias("results"))
    )


def top_movie_each_month(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For every month with ratings, the best-rated movie (ties: smaller title, then
    smaller id) with its mean and count.

    The pick is a ``min`` over a struct ordered by (-mean, title, id): an aggregate
    that combines map-side, so a month with many movies is not sorted in one task.
    """
    monthly = (
        ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
        .withColumn("month", F.date_format("created_at", "yyyy-MM"))
        .groupBy("month", "movie_id")
        .agg(
            (F.sum("rating").cast("double") / F.count("rating")).alias("avg_rating"),
            F.count("rating").alias("n_ratings"),
        )
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    best = monthly.groupBy("month").agg(
        F.min(
            F.struct(
                (-F.col("avg_rating")).alias("neg"),
                F.col("title"),
                F.col("movie_id"),
                F.col("avg_rating"),
                F.col("n_ratings"),
            )
        ).alias("b")
    )
    return best.select(
        "month",
        F.col("b.movie_id").alias("movie_id"),
        F.col("b.title").alias("title"),
        F.col("b.avg_rating").alias("avg_rating"),
        F.col("b.n_ratings").alias("n_ratings"),
    )


def _tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "movie_ratings"),
        read_table(spark, root, "movie_users"),
        read_table(spark, root, "movies"),
    )


def top_rater_report(spark: SparkSession, root: str) -> DataFrame:
    ratings, users, _ = _tables(spark, root)
    return top_rater(ratings, users)


def top_movie_in_month_report(spark: SparkSession, root: str) -> DataFrame:
    ratings, _, movies = _tables(spark, root)
    return top_movie_in_month(ratings, movies, "2020-02")


def rating_results_report(spark: SparkSession, root: str) -> DataFrame:
    ratings, users, movies = _tables(spark, root)
    return rating_results(ratings, users, movies, "2020-02")


def top_movie_each_month_report(spark: SparkSession, root: str) -> DataFrame:
    ratings, _, movies = _tables(spark, root)
    return top_movie_each_month(ratings, movies)


TOP_RATER_SQL = """
SELECT u.name FROM movie_ratings r JOIN movie_users u ON r.user_id = u.user_id
GROUP BY r.user_id, u.name ORDER BY count(*) DESC, u.name LIMIT 1"""

TOP_MOVIE_IN_MONTH_SQL = """
SELECT m.title FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.created_at >= DATE '2020-02-01' AND r.created_at < DATE '2020-03-01'
GROUP BY r.movie_id, m.title ORDER BY avg(r.rating) DESC, m.title LIMIT 1"""

RATING_RESULTS_SQL = f"""
SELECT name AS results FROM ({TOP_RATER_SQL}) a
UNION ALL
SELECT title AS results FROM ({TOP_MOVIE_IN_MONTH_SQL}) b"""

TOP_MOVIE_EACH_MONTH_SQL = """
WITH g AS (
  SELECT strftime(r.created_at, '%Y-%m') AS month, r.movie_id, m.title,
         avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id
  GROUP BY 1, 2, 3)
SELECT month, movie_id, title, avg_rating, n_ratings FROM g
QUALIFY row_number() OVER (PARTITION BY month ORDER BY avg_rating DESC, title, movie_id) = 1"""
