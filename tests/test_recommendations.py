"""Recommendations, fitted users and movie similarity against plain versions, on ratings and vectors made up for the tests."""

import itertools
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.operators import new_users, recommend

VECTORS = "kind string, id int, features array<double>"
RATINGS = "movie_id int, user_id int, rating double"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = random.Random(1)
    # Few different values, so that many predictions are equal.
    rows = [("movie", m, [rng.choice([0.5, 1.0]) for _ in range(3)]) for m in range(1, 16)]
    return rows + [("user", u, [rng.choice([-1.0, 1.0, 2.0]) for _ in range(3)]) for u in range(1, 30)]


@pytest.fixture(scope="module")
def ratings() -> list[tuple]:
    rng = random.Random(2)
    rows = [(m, u, float(rng.randint(1, 5))) for m in range(1, 18) for u in range(1, 60) if rng.random() < 0.4]
    return rows + [(m, 7, 3.0) for m in range(1, 18)] + rows[:5]


@pytest.mark.parametrize("users, movies", [(16_384, 16_384), (10, 4)])
def test_recommendations_equal_a_full_comparison(spark, monkeypatch, vectors, ratings, users, movies):
    monkeypatch.setattr(recommend, "USERS", users)
    monkeypatch.setattr(recommend, "MOVIES", movies)
    found = recommend.top_movies(spark.createDataFrame(vectors, VECTORS), spark.createDataFrame(ratings, RATINGS), 4)
    rated, expected = {(m, u) for m, u, _ in ratings}, set()
    for user, taste in ((i, v) for kind, i, v in vectors if kind == "user"):
        scores = sorted((-float(np.dot(taste, v)), m) for kind, m, v in vectors if kind == "movie" and (m, user) not in rated)
        expected |= {(user, k + 1, m, -s) for k, (s, m) in enumerate(scores[:4])}
    assert {tuple(r) for r in found.collect()} == expected
    assert not any(r.user_id == 7 for r in found.collect())


def test_a_block_is_scored_in_small_steps():
    rng = np.random.default_rng(3)
    users, movies, n = 4_096, 500, 5
    tastes, kinds = (rng.choice([-1.0, 0.5, 1.0], size=(k, 3)) for k in (users, movies))
    # Some users have rated nothing, some have a missing list, and some have rated all movies but two.
    rated = [[None, [], [7, 7, 9_999], list(range(2, movies))][u % 4] for u in range(users)]
    left = pa.table({"user_id": pa.array(range(users), pa.int32()), "user_vector": tastes.tolist(), "rated": pa.array(rated, pa.list_(pa.int32()))})
    right = pa.table({"movie_id": pa.array(range(movies), pa.int32()), "movie_vector": kinds.tolist()})
    tracemalloc.start()
    found = recommend.best_of_block(left, right, n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All predictions of the block would take 16 MB.
    assert peak < 8 * users * movies / 2
    expected = []
    for u, (scores, seen) in enumerate(zip(tastes @ kinds.T, rated)):
        best = sorted((-s, m) for m, s in enumerate(scores) if m not in set(seen or []))[:n]
        expected += [(u, k + 1, m, -s) for k, (s, m) in enumerate(best)]
    assert list(zip(*found.to_pydict().values())) == expected


def test_no_vectors_no_recommendations(spark, ratings):
    assert recommend.top_movies(spark.createDataFrame([], VECTORS), spark.createDataFrame(ratings, RATINGS)).count() == 0


def test_fitted_users_equal_a_direct_solution(spark, vectors, ratings):
    movies = {i: np.array(v) for kind, i, v in vectors if kind == "movie"}
    # Users 1 to 29 are known, user 99 has no ratings, and movie 17 has no vector.
    pairs = [(m, u, 100 * u + m) for u in (5, 30, 41, 41, 99) for m in (1, 2, 17)]
    found = new_users.score(spark.createDataFrame(pairs, "movie_id int, user_id int, line_no bigint"), spark.createDataFrame(ratings, RATINGS), spark.createDataFrame(vectors, VECTORS))
    expected = []
    for movie, user, line_no in pairs:
        if movie != 17 and user in (30, 41):
            own = [(movies[m], r) for m, u, r in ratings if u == user and m in movies]
            # The penalty on the vector's length is a row of its own for each component.
            a = np.vstack([*(v for v, _ in own), math.sqrt(0.01 * len(own)) * np.eye(3)])
            x = np.linalg.lstsq(a, np.array([r for _, r in own] + [0.0] * 3), rcond=None)[0]
            expected.append((movie, user, line_no, len(own), round(float(x @ movies[movie]), 9)))
    assert sorted((*tuple(r)[:4], round(r.prediction, 9)) for r in found.collect()) == sorted(expected)
