"""The movies a model would recommend: the highest predictions among those a user hasn't rated.

Users and movies are dealt into blocks, and each pair of blocks is one small matrix
product in one task, of which only every user's best movies are kept.  The table
of all users and movies never exists, and a block's size doesn't depend on the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Users and movies of one block, and predictions made at a time: few enough (1 MB) to stay in a core's cache while they are compared.
USERS, MOVIES, PREDICTIONS = 16_384, 16_384, 1 << 17


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of_block(users: pa.Table, movies: pa.Table, n: int) -> pa.Table:
    """The first ``n`` unrated movies of a block for each of its users: ``user_id, position, movie_id, prediction``."""
    out = {"user_id": [], "position": [], "movie_id": [], "prediction": []}
    if len(users) and len(movies):
        movies = movies.sort_by("movie_id")
        ids, vectors = movies["movie_id"].to_numpy(), _matrix(movies["movie_vector"])
        step = max(1, PREDICTIONS // len(ids))
        for start in range(0, len(users), step):
            part = users.slice(start, step)
            scores = _matrix(part["user_vector"]) @ vectors.T
            rated = part["rated"].combine_chunks()
            rows = np.repeat(np.arange(len(part)), rated.value_lengths().fill_null(0).to_numpy())
            seen = rated.flatten().to_numpy()
            places = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
            known = ids[places] == seen
            scores[rows[known], places[known]] = -np.inf
            least = np.partition(scores, max(0, len(ids) - n), axis=1)[:, max(0, len(ids) - n)]
            # Rated movies score below any number, also where a user has fewer than n others.
            found = np.flatnonzero(scores >= np.maximum(least, np.finfo(scores.dtype).min)[:, None])
            # Movies stand in order of their ids, which decide between equal predictions: the sort leaves those in place.
            order = np.lexsort((-scores.ravel()[found], found // len(ids)))
            row, place = np.divmod(found[order], len(ids))
            position = np.arange(len(row)) - np.searchsorted(row, row)
            row, place, position = (x[position < n] for x in (row, place, position))
            for name, values in zip(out, (part["user_id"].to_numpy()[row], position + 1, ids[place], scores[row, place])):
                out[name].append(values)
    kinds = (np.int32, np.int32, np.int32, np.float64)
    return pa.table({name: np.concatenate([np.zeros(0, kind), *values]).astype(kind) for (name, values), kind in zip(out.items(), kinds)})


def top_movies(vectors: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """For every user with a vector, the ``n`` movies with the highest prediction that the user has no rating of.

    ``vectors`` are those of one model.  Output: ``user_id, position, movie_id,
    prediction``; equal predictions go by the smaller movie id.  Users with fewer
    unrated movies get all of them.
    """
    sizes = {r["kind"]: r["n"] for r in vectors.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    slices, buckets = -(-sizes.get("movie", 0) // MOVIES) or 1, -(-sizes.get("user", 0) // USERS) or 1
    movie_slice = F.pmod(F.hash("movie_id"), F.lit(slices)).alias("slice")
    def every(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    movies = vectors.where("kind = 'movie'").select(F.col("id").alias("movie_id"), F.col("features").alias("movie_vector"))
    movies = movies.select("movie_id", "movie_vector", movie_slice, every(buckets, "bucket"))
    users = vectors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("user_vector"), every(slices, "slice"))
    # The rated movies of one user and slice are at most those of the slice.
    rated = ratings.select("user_id", "movie_id", movie_slice).groupBy("user_id", "slice").agg(F.collect_set("movie_id").alias("rated"))
    users = users.join(rated, ["user_id", "slice"], "left").withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(buckets)))
    schema = "user_id int, position int, movie_id int, prediction double"
    best = users.groupBy("bucket", "slice").cogroup(movies.groupBy("bucket", "slice")).applyInArrow(lambda u, m: best_of_block(u, m, n), schema)
    if slices == 1:
        return best
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id")
    return best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)


def liked_movies(labelled_probe: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """The held-out movies that users liked: distinct ``user_id, movie_id``."""
    return labelled_probe.where(F.col("rating") >= min_rating).select("user_id", "movie_id").distinct()


def list_quality(liked: DataFrame, vectors: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """How many of the liked movies one model recommends: ``n_users, recall, ndcg``, means over all users with a liked movie.

    Only those users get recommendations.  ``ndcg`` counts a movie the more, the
    higher it stands in the list, and is 1 if liked movies fill the first places.
    """
    gain = 1 / F.log2(F.col("position") + 1)
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(n), F.col("n_liked").cast("int"))), F.lit(0.0), lambda total, k: total + 1 / F.log2(k + 1))
    users = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    wanted = vectors.where("kind = 'movie'").unionByName(vectors.where("kind = 'user'").join(users.select(F.col("user_id").alias("id")), "id", "left_semi"))
    found = top_movies(wanted, ratings, n).join(liked, ["user_id", "movie_id"]).groupBy("user_id").agg(F.count("*").alias("hits"), F.sum(gain).alias("gain"))
    each = users.join(found, "user_id", "left").select(F.coalesce(F.col("hits") / F.col("n_liked"), F.lit(0.0)).alias("recall"), F.coalesce(F.col("gain") / best, F.lit(0.0)).alias("ndcg"))
    return each.agg(F.count("*").alias("n_users"), F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"))
