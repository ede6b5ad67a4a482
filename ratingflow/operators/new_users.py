"""Predictions for users that a model doesn't know, without training it again.

With the movies' vectors fixed, the vector that fits a user's own ratings best solves a
small linear system.  Its entries are sums over the ratings, so Spark adds them up in the
tasks that hold the ratings, however many a user has, and one short solve per user remains.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import is_small, keyed_join
from ratingflow.operators.scoring import dot


def fit_users(ratings: DataFrame, movies: DataFrame, rank: int, reg_param: float = 0.01) -> DataFrame:
    """The vector of every user in ``ratings``: ``user_id, n_ratings, features``.

    It minimises the squared errors over the user's ratings of movies that have a vector,
    plus ``reg_param`` times their number times its squared length; repeated ratings count
    each time.  ``movies`` has ``movie_id`` and ``features`` of length ``rank``.
    """
    v = [F.col("features")[i] for i in range(rank)]
    products = [F.sum(v[i] * v[j]) for i in range(rank) for j in range(i + 1)]
    sums = keyed_join(ratings.select("movie_id", "user_id", "rating"), movies, "movie_id").groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.array(*products).alias("products"), F.array(*[F.sum(F.col("rating") * x) for x in v]).alias("targets")
    )
    lower = np.tril_indices(rank)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column(1).to_numpy()
            system = np.zeros((len(n), rank, rank))
            system[:, lower[0], lower[1]] = system[:, lower[1], lower[0]] = batch.column(2).flatten().to_numpy().reshape(len(n), -1)
            system += (reg_param * n)[:, None, None] * np.eye(rank)
            found = np.linalg.solve(system, batch.column(3).flatten().to_numpy().reshape(len(n), rank, 1))
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * rank)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], names=["user_id", "n_ratings", "features"])

    return sums.mapInArrow(solve, "user_id int, n_ratings bigint, features array<double>")


def score(pairs: DataFrame, training: DataFrame, vectors: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Score the pairs whose user has no vector in the model but rated movies that have one.

    Output: ``movie_id, user_id, line_no, n_ratings, prediction``.  Pairs of other
    users, and of movies without a vector, are left out.
    """
    rank = vectors.agg(F.max(F.size("features"))).first()[0] or 0
    fitting = vectors.where(F.size("features") == rank)
    movies = fitting.where("kind = 'movie'").select(F.col("id").alias("movie_id"), "features")
    known = vectors.where("kind = 'user'").select(F.col("id").alias("user_id"))
    new = pairs.select("user_id").distinct().join(known, "user_id", "left_anti")
    own = training.join(F.broadcast(new) if is_small(new) else new, "user_id", "left_semi")
    users = fit_users(own, movies, rank, reg_param).withColumnRenamed("features", "wanted")
    scored = keyed_join(keyed_join(pairs.select("movie_id", "user_id", "line_no"), users, "user_id"), movies, "movie_id")
    return scored.select("movie_id", "user_id", "line_no", "n_ratings", dot(F.col("wanted"), F.col("features")).alias("prediction"))
