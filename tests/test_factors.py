import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingflow.operators import factors
from ratingflow.plans import training

# Movie 1 is rated by every user, and one of its ratings is repeated.
ROWS = [(m, u, float(1 + (m * u + u) % 5)) for m in range(1, 9) for u in range(1, 40) if m == 1 or (m + u) % 3] + [(1, 7, 5.0)]


def fitted(spark, **settings):
    rows = training.train_als(spark.createDataFrame(ROWS, "movie_id int, user_id int, rating double"), training.AlsSettings(rank=3, **settings)).collect()
    return {(r.kind, r.id): np.array(r.features) for r in rows}


def test_learned_vectors_do_not_depend_on_the_number_of_blocks(spark):
    few, many = fitted(spark, num_blocks=1), fitted(spark, num_blocks=7)
    assert few.keys() == many.keys()
    for key, vector in few.items():
        assert vector == pytest.approx(many[key], abs=1e-4)


def test_each_user_vector_is_the_best_for_the_movie_vectors(spark):
    vectors = fitted(spark, reg_param=0.05)
    for user in range(1, 40):
        rated = [(vectors["movie", m], r) for m, u, r in ROWS if u == user]
        left = sum(np.outer(v, v) for v, _ in rated) + 0.05 * len(rated) * np.eye(3)
        assert vectors["user", user] == pytest.approx(np.linalg.solve(left, sum(v * r for v, r in rated)), abs=1e-3)


def test_training_fails_on_a_missing_rating(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 2, None)], "movie_id int, user_id int, rating double")
    with pytest.raises(Exception, match="lacks a movie, user or rating"):
        training.train_als(rows)


def test_ratings_are_packed_for_many_users_at_once(spark):
    rows = factors.UserRatings(spark.createDataFrame(ROWS, "movie_id int, user_id int, rating double")).rows
    assert rows.count() < 39
    assert sum(counts.sum() for _, counts, _, _ in factors.runs(rows.toArrow().to_batches())) == len(ROWS)


def test_a_user_stays_whole_across_batches(monkeypatch):
    monkeypatch.setattr(factors, "RUN_RATINGS", 4)
    users, movies = [1, 1, 2, 2, 2, 2, 2, 2, 3, 4], list(range(10))
    table = pa.table({"user_id": pa.array(users, pa.int32()), "movie": pa.array(movies, pa.int32()), "rating": [float(m) for m in movies]})
    found = list(factors.runs(factors._packed(table.to_batches(max_chunksize=3))))
    assert [u for run in found for u in run[0]] == [1, 2, 3, 4]
    assert [n for run in found for n in run[1]] == [2, 6, 1, 1]
    assert [m for run in found for m in run[2]] == movies


def test_users_begin_with_directions_from_their_hashes(spark):
    users = [1, 7, 2_000_000_000]
    hashes = spark.createDataFrame([(u,) for u in users], "u int").select(*[F.xxhash64("u", F.lit(k), F.lit(42)) for k in range(3)]).collect()
    start = np.array([list(r) for r in hashes]) / 2.0**63
    assert factors._random_directions(np.array(users, np.int32), 3, 42) == pytest.approx(start / np.linalg.norm(start, axis=1, keepdims=True))
