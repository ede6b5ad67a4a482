"""How well liked each movie is and how generously each user rates, as offsets from the mean rating.

The offsets solve one penalised least-squares problem.  Whatever the movies' offsets are,
the best offset of a user follows from the user's own ratings, so only the movies' offsets are
searched, by conjugate gradients.  A step passes once over the ratings, and its results are written,
so a lost executor repeats one step at most.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.factors import UserRatings, runs
from ratingflow.operators.joins import is_small, keyed_join

PENALTY = 10.0


def _user_offsets(rows: DataFrame, movies: DataFrame, small: bool, penalty: float) -> DataFrame:
    """The best ``user_offset`` of every user for the given ``movie_offset`` of all movies; ``rows`` have ``target``."""
    left = F.sum(F.col("target") - F.col("movie_offset"))
    return keyed_join(rows, movies, "movie_id", small=small).groupBy("user_id").agg((left / (F.count("*") + penalty)).alias("user_offset"))


def _gradient_by_user(ratings: UserRatings, movies: DataFrame, mean: float | None, penalty: float) -> DataFrame:
    """What is left of each movie's targets after the best user offsets for ``movies``: ``movie_id, n, pull``.

    The ratings of a user lie together, so only sums per movie and task are shuffled.  Targets are
    ratings less ``mean``, or 0 without one.
    """
    ids, known = np.array(ratings.movie_ids, np.int32), {r.movie_id: r.movie_offset for r in movies.select("movie_id", "movie_offset").collect()}
    offsets = np.array([known[m] for m in ratings.movie_ids])

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, pull = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for _, counts, rated, values in runs(batches):
            user = np.repeat(np.arange(len(counts)), counts)
            targets = np.zeros(len(values)) if mean is None else values - mean
            user_offsets = np.bincount(user, targets - offsets[rated]) / (counts + penalty)
            n += np.bincount(rated, minlength=len(ids))
            pull += np.bincount(rated, targets - user_offsets[user], len(ids))
        yield pa.record_batch([pa.array(ids), pa.array(n), pa.array(pull)], names=["movie_id", "n", "pull"])

    found = ratings.rows.mapInArrow(sums, "movie_id int, n long, pull double")
    return found.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("pull").alias("pull"))


def fit_offsets(spark: SparkSession, training: DataFrame, path: str, penalty: float = PENALTY, precision: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """Offsets of all movies (``movie_id, movie_offset``) and users (``user_id, user_offset``) in ``training``, written under ``path``.

    They minimise the sum of (rating - mean - both offsets)^2 over all rows, plus ``penalty``
    times the sum of all squared offsets.  Steps go on until every offset is proven
    to be within ``precision`` of the exact solution: its distance is at most the length of
    the remaining gradient divided by the penalty.
    """
    rows = training.select("movie_id", "user_id", (F.col("rating") - training.agg(F.avg("rating")).scalar()).alias("target"))
    no_target = rows.withColumn("target", F.lit(0.0))
    small = is_small(rows.select("movie_id").distinct())
    small_users = not small and is_small(rows.select("user_id").distinct())
    by_user = UserRatings(training.where("movie_id is not null and user_id is not null and rating is not null"))
    mean = training.agg(F.avg("rating")).first()[0]

    def gradient(rows: DataFrame, movies: DataFrame) -> DataFrame:
        """What is left of each movie's targets: ``movie_id, n, pull``; the movie's own offset is still to be taken off, ``n + penalty`` times."""
        if small:
            return _gradient_by_user(by_user, movies, None if rows is no_target else mean, penalty)
        users = _user_offsets(rows, movies, small, penalty)
        # Nobody rates so many movies that one user's rows would need splitting.
        each = rows.join(F.broadcast(users) if small_users else users, "user_id")
        return each.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum(F.col("target") - F.col("user_offset")).alias("pull"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    start = rows.select("movie_id").distinct().withColumn("movie_offset", F.lit(0.0))
    weight = F.col("n") + penalty
    state = written(gradient(rows, start).select("movie_id", "n", F.lit(0.0).alias("movie_offset"), F.col("pull").alias("rest")), "step-0")
    state = state.withColumn("direction", F.col("rest") / weight)
    lengths = [F.sum(F.col("rest") * F.col("rest") / weight).alias("scaled"), F.sqrt(F.sum(F.col("rest") * F.col("rest"))).alias("plain")]
    now, step = state.agg(*lengths).first(), 0
    while (now.plain or 0.0) > penalty * precision:
        step += 1
        bent = gradient(no_target, state.select("movie_id", F.col("direction").alias("movie_offset"))).select("movie_id", "pull")
        state = written(state.join(bent, "movie_id").withColumn("bend", weight * F.col("direction") - F.col("pull")).drop("pull"), f"step-{step}")
        stride = now.scaled / state.agg(F.sum(F.col("direction") * F.col("bend"))).first()[0]
        state = state.select(
            "movie_id", "n", (F.col("movie_offset") + stride * F.col("direction")).alias("movie_offset"), (F.col("rest") - stride * F.col("bend")).alias("rest"), "direction"
        )
        before, now = now, state.agg(*lengths).first()
        state = state.withColumn("direction", F.col("rest") / weight + now.scaled / before.scaled * F.col("direction"))
    movies = written(state.select("movie_id", "movie_offset"), "movie_offsets")
    return movies, written(_user_offsets(rows, movies, small, penalty), "user_offsets")


def predict_from_offsets(pairs: DataFrame, mean: float | None, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``: the mean and both offsets, which are 0 for an unknown movie or user."""
    both = keyed_join(keyed_join(pairs, movies, "movie_id", "left"), users, "user_id", "left")
    zero = F.lit(0.0)
    prediction = F.lit(mean) + F.coalesce("movie_offset", zero) + F.coalesce("user_offset", zero)
    return both.select(*pairs.columns, prediction.alias("prediction"))
