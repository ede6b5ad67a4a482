"""Alternating least squares over ratings that are kept together by user.

Movies are few beside users, so every task gets the vectors of all movies.  One pass over
the ratings fits each user's vector to the user's own ratings, and adds up for every
movie the equations of its next vector.  Only these sums are shuffled, one row per
movie and task, so a movie may have any share of the ratings.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import fail_unless
from ratingflow.session import new_run_dir

# Ratings that a task works on at once, and unknown numbers that it solves for at once.
RUN_RATINGS = 500_000
RUN_UNKNOWNS = 20_000
# What is kept of such ratings, and the types of the arrays.
RUN = {"users": "<i4", "counts": "<i4", "movies": "<i4", "values": "<f8"}


class UserRatings:
    """Training ratings by user, written when a fit first needs them and read by every later one."""

    def __init__(self, training: DataFrame):
        self.training = training

    @cached_property
    def movie_ids(self) -> list[int]:
        """The ids of all rated movies, in order; elsewhere a movie is named by its place in this list."""
        return sorted(r.id for r in self.training.select(F.col("movie_id").cast("int").alias("id")).distinct().collect() if r.id is not None)

    @cached_property
    def rows(self) -> DataFrame:
        """The ratings of about ``RUN_RATINGS`` and whole users in each row, as bytes of the arrays in ``RUN``.

        ``counts`` says how many ratings each of ``users`` has; ``movies`` and ``values`` hold them in the same
        order.  Repeated ratings count each time.  Every fit reads these rows many times, which is much
        faster than with a list for each user.
        """
        spark = self.training.sparkSession
        places = spark.createDataFrame([(m, i) for i, m in enumerate(self.movie_ids)], "movie_id int, movie int")
        rating = F.col("rating").cast("double")
        known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & rating.isNotNull() & ~F.isnan(rating)
        rated = self.training.select(F.col("movie_id").cast("int").alias("movie_id"), F.col("user_id").cast("int").alias("user_id"), rating.alias("rating"))
        placed = rated.where(fail_unless(known, "a training row lacks a movie, user or rating", F.col("user_id"))).join(F.broadcast(places), "movie_id")
        path = f"{new_run_dir(spark, 'ratings_by_user')}/ratings"
        by_user = placed.select("user_id", "movie", "rating").repartition("user_id").sortWithinPartitions("user_id")
        by_user.mapInArrow(_packed, ", ".join(f"{name} binary" for name in RUN)).write.parquet(path)
        return spark.read.parquet(path)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``UserRatings`` from single ratings in order of their users."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        users, counts = np.unique(rows.column("user_id").to_numpy(), return_counts=True)
        arrays = users, counts, rows.column("movie").to_numpy(), rows.column("rating").to_numpy()
        return pa.record_batch([pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(arrays, RUN.values())], names=list(RUN))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= RUN_RATINGS:
            rows = pa.concat_batches(held)
            users = rows.column("user_id").to_numpy()
            # The last user may have more ratings in the next batch.
            whole = int(np.searchsorted(users, users[-1]))
            if whole:
                yield run(rows.slice(0, whole))
            held, size = [rows.slice(whole)], size - whole
    if size:
        yield run(pa.concat_batches(held))


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The arrays ``users, counts, movies, values`` of each row."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in RUN.items()]


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal whole numbers together, the distinct ones, and where each begins in that order."""
    # Numbers of 16 bits are sorted without comparisons, about ten times as fast.
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    return order, *np.unique(keys[order], return_index=True)


def _solved(systems: np.ndarray) -> np.ndarray:
    """Solutions of many small symmetric positive systems ``[row, column, system]``, whose last column is the right side; ``systems`` is overwritten."""
    rank = len(systems)
    for i in range(rank):
        scaled = systems[i, i + 1 :] / systems[i, i]
        for k in range(i + 1, rank):
            systems[k, k:] -= systems[i, k] * scaled[k - i - 1 :]
        systems[i, i + 1 :] = scaled
    out = systems[:, rank]
    for i in range(rank - 1, 0, -1):
        out[:i] -= systems[:i, i] * out[i]
    return out.T


def _user_vectors(counts: np.ndarray, movies: np.ndarray, values: np.ndarray, vectors: np.ndarray, penalty: float) -> np.ndarray:
    """The best vector of each user for the given ``vectors`` of all movies.

    Users with equally many ratings are fitted together.  The vector of one with fewer ratings than
    the rank is a sum of the rated movies' vectors, so only their weights are solved for.
    """
    rank = vectors.shape[1]
    out, starts = np.empty((len(counts), rank)), np.cumsum(counts) - counts
    order, sizes, firsts = _grouped(counts)
    for size, alike in zip(sizes, np.split(order, firsts[1:])):
        n = min(size, rank)
        for users in np.array_split(alike, 1 + len(alike) * n // RUN_UNKNOWNS):
            at = starts[users, None] + np.arange(size)
            rated, targets = vectors[movies[at]], values[at]
            turned = rated.transpose(0, 2, 1)
            systems = np.empty((n, n + 1, len(users)))
            systems[:, :n] = (rated @ turned if size < rank else turned @ rated).transpose(1, 2, 0)
            systems[:, n] = (targets if size < rank else (turned @ targets[:, :, None])[:, :, 0]).T
            systems[np.arange(n), np.arange(n)] += penalty * size
            found = _solved(systems)
            out[users] = (found[:, None] @ rated)[:, 0] if size < rank else found
    return out


def _hashed(numbers: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of 32-bit ``numbers`` after the columns hashed to ``state``."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    x = (state + p5 + np.uint64(4)) ^ (numbers.astype(np.uint32).astype(np.uint64) * p1)
    x = ((x << np.uint64(23)) | (x >> np.uint64(41))) * p2 + p3
    x = (x ^ (x >> np.uint64(33))) * p2
    x = (x ^ (x >> np.uint64(29))) * p3
    return x ^ (x >> np.uint64(32))


def _random_directions(users: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """A vector of length 1 for each user, which depends on the user and the seed alone."""
    by_user = _hashed(users, np.full(len(users), 42, np.uint64))[:, None]
    start = _hashed(np.array([seed % 2**32]), _hashed(np.arange(rank), by_user)).astype(np.int64) / 2.0**63
    return start / np.linalg.norm(start, axis=1, keepdims=True)


def _next_movie_vectors(rows: DataFrame, n: int, rank: int, vectors: np.ndarray | None, penalty: float, seed: int, blocks: int) -> np.ndarray:
    """The best vectors of all ``n`` movies for the users' vectors that follow from ``vectors``; without these, for random directions."""
    width = rank * (rank + 1)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rated = np.zeros((n, rank, rank + 1)), np.zeros(n, np.int64)
        for users, counts, movies, values in runs(batches):
            fitted = _random_directions(users, rank, seed) if vectors is None else _user_vectors(counts, movies, values, vectors, penalty)
            order, found, firsts = _grouped(movies)
            rows = np.column_stack([fitted[np.repeat(np.arange(len(counts)), counts)[order]], values[order]])
            for movie, a, b in zip(found, firsts, [*firsts[1:], len(rows)]):
                total[movie] += rows[a:b, :rank].T @ rows[a:b]
                rated[movie] += b - a
        seen = np.flatnonzero(rated)
        yield pa.record_batch([pa.array(seen), pa.array(rated[seen]), _lists(total[seen].reshape(-1, width))], names=["movie", "n", "sums"])

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rated = np.zeros((n, width)), np.zeros(n, np.int64)
        for batch in batches:
            movies = batch.column("movie").to_numpy()
            np.add.at(rated, movies, batch.column("n").to_numpy())
            np.add.at(total, movies, batch.column("sums").flatten().to_numpy().reshape(-1, width))
        seen = np.flatnonzero(rated)
        systems = total[seen].reshape(-1, rank, rank + 1).transpose(1, 2, 0).copy()
        systems[np.arange(rank), np.arange(rank)] += penalty * rated[seen]
        yield pa.record_batch([pa.array(seen), _lists(_solved(systems))], names=["movie", "features"])

    parts = rows.mapInArrow(sums, "movie long, n long, sums array<double>").repartition(blocks, "movie")
    found = parts.mapInArrow(solve, "movie long, features array<double>").toArrow().combine_chunks()
    out = np.empty((n, rank))
    out[found["movie"].to_numpy()] = np.array(found["features"].to_pylist())
    return out


def _lists(rows: np.ndarray, kind: pa.DataType = pa.float64()) -> pa.Array:
    """A column with one list per row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel(), kind))


def fit_vectors(ratings: UserRatings, rank: int, max_iter: int, penalty: float, seed: int, blocks: int) -> DataFrame:
    """Vectors whose products explain the ratings: ``kind, id, features``, features in single precision.

    They minimise the squared errors plus ``penalty`` times the squared lengths of both vectors of each
    rating.  Users begin with random directions; each iteration fits first the movies, then the
    users.  The movies' equations are solved in ``blocks`` tasks.
    """
    if not ratings.movie_ids:
        raise ValueError("there are no ratings to train on")
    n = len(ratings.movie_ids)
    vectors = _next_movie_vectors(ratings.rows, n, rank, None, penalty, seed, blocks)
    for _ in range(max_iter - 1):
        vectors = _next_movie_vectors(ratings.rows, n, rank, vectors, penalty, seed, blocks)

    def users(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, *rated in runs(batches):
            fitted = _user_vectors(*rated, vectors, penalty)
            yield pa.record_batch([pa.array(["user"] * len(users)), pa.array(users), _lists(fitted.astype(np.float32), pa.float32())], names=["kind", "id", "features"])

    schema = "kind string, id int, features array<float>"
    movies = ratings.training.sparkSession.createDataFrame([("movie", m, v) for m, v in zip(ratings.movie_ids, vectors.tolist())], schema)
    return movies.unionByName(ratings.rows.mapInArrow(users, schema))
