"""Offsets, blends and weekly comparisons against plain versions, on ratings and vectors made up for the tests."""

import datetime
import random

import numpy as np
import pytest

from ratingflow.operators import blending, bursts, joins, offsets
from ratingflow.operators.factors import UserRatings
from ratingflow.session import new_run_dir

RATINGS = "movie_id int, user_id int, rating double"
PAIRS = "movie_id int, user_id int, line_no long"


@pytest.fixture(scope="module")
def ratings() -> list[tuple]:
    rng = random.Random(4)
    rows = [(m, u, float(min(5, max(1, round(rng.gauss(2.5 + m / 15 + u % 3 / 2, 1)))))) for m in range(1, 25) for u in range(1, 80) if rng.random() < 1 / (1 + m / 6)]
    return rows + rows[:9]


@pytest.mark.parametrize("max_rows", [500_000, 3])
def test_offsets_equal_a_direct_solution(spark, monkeypatch, ratings, max_rows):
    monkeypatch.setattr(offsets, "is_small", lambda df: joins.is_small(df, max_rows))
    movies, users = offsets.fit_offsets(spark, spark.createDataFrame(ratings, RATINGS), new_run_dir(spark, "offsets"))
    found = {("m", r.movie_id): r.movie_offset for r in movies.collect()} | {("u", r.user_id): r.user_offset for r in users.collect()}
    names = sorted({("m", m) for m, _, _ in ratings} | {("u", u) for _, u, _ in ratings})
    place = {name: i for i, name in enumerate(names)}
    a = np.zeros((len(ratings), len(names)))
    for i, (m, u, _) in enumerate(ratings):
        a[i, [place["m", m], place["u", u]]] = 1
    y = np.array([r for _, _, r in ratings])
    exact = np.linalg.solve(a.T @ a + 10 * np.eye(len(names)), a.T @ (y - y.mean()))
    assert set(found) == set(names)
    assert max(abs(found[name] - x) for name, x in zip(names, exact)) < 1e-4
    pairs = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (99, 1, 3), (99, 999, 4)], PAIRS)
    predictions = {r.line_no: r.prediction for r in offsets.predict_from_offsets(pairs, y.mean(), movies, users).collect()}
    both = y.mean() + found["m", 1] + found["u", 1]
    assert predictions == pytest.approx({1: both, 2: both, 3: y.mean() + found["u", 1], 4: y.mean()})


def test_no_ratings_no_offsets(spark):
    movies, users = offsets.fit_offsets(spark, spark.createDataFrame([], RATINGS), new_run_dir(spark, "offsets"))
    assert movies.count() == users.count() == 0


def test_blend_equals_a_direct_solution(spark, ratings):
    rng = np.random.default_rng(5)
    # The second model knows fewer movies and has longer vectors.
    of = {("a", k, i): rng.random(2) * 2 for k in ("movie", "user") for i in range(1, 80)}
    of |= {("b", k, i): rng.random(3) * 2 for k in ("movie", "user") for i in range(1, 80) if k == "user" or i < 10}
    vectors = spark.createDataFrame([(*key, v.tolist()) for key, v in of.items()], "model_path string, kind string, id int, features array<double>")
    mean = float(np.mean([r for _, _, r in ratings]))

    def model_offsets(m, u):
        return [float(of[p, "movie", m] @ of[p, "user", u]) - mean if (p, "movie", m) in of and (p, "user", u) in of else 0.0 for p in "ab"]

    known = blending.with_model_offsets(spark.createDataFrame(ratings, RATINGS), vectors, ["a", "b"], mean)
    weights = blending.fit_weights(known, 2, mean)
    x, y = np.array([model_offsets(m, u) for m, u, _ in ratings]), np.array([r for _, _, r in ratings]) - mean
    assert weights == pytest.approx(np.linalg.solve(x.T @ x + 0.01 * len(y) * np.eye(2), x.T @ y))
    pairs = spark.createDataFrame([(2, 3, 1), (20, 3, 2), (500, 3, 3)], PAIRS)
    found = {r.line_no: r.prediction for r in blending.blended(blending.with_model_offsets(pairs, vectors, ["a", "b"], mean), weights, mean).collect()}
    assert found == pytest.approx({n: mean + float(weights @ model_offsets(m, u)) for m, u, n in ((2, 3, 1), (20, 3, 2), (500, 3, 3))})


def test_blend_without_known_ratings_or_models_is_the_mean(spark, ratings):
    vectors = spark.createDataFrame([], "model_path string, kind string, id int, features array<double>")
    rows = spark.createDataFrame(ratings, RATINGS)
    for known, names in ((rows.limit(0), ["a"]), (rows, [])):
        known = blending.with_model_offsets(known, vectors, names, 3.0)
        weights = blending.fit_weights(known, len(names), 3.0)
        assert weights.tolist() == [0.0] * len(names)
        assert {r.prediction for r in blending.blended(blending.with_model_offsets(rows, vectors, names, 3.0), weights, 3.0).collect()} == {3.0}


def test_weeks_of_calendar_days(spark):
    start = datetime.date(2005, 2, 20)
    rows = [(1, start, 4.0), (1, start, 2.0), (1, start + datetime.timedelta(6), 5.0), (1, start + datetime.timedelta(7), 1.0), (1, start + datetime.timedelta(34), 3.0), (1, None, 1.0)]
    found = sorted(tuple(r)[1:] for r in bursts.rating_bursts(spark.createDataFrame(rows, "movie_id int, rated_on date, rating double")).collect())
    assert found == [
        (start, 2, 0, None, 3.0, None),
        (start + datetime.timedelta(6), 3, 0, None, 11 / 3, None),
        (start + datetime.timedelta(7), 2, 2, 4.0, 3.0, 3.0),
        (start + datetime.timedelta(34), 1, 4, 1.0, 3.0, 3.0),
    ]


def test_one_step_of_offsets_by_user(spark):
    ratings = UserRatings(spark.createDataFrame([(1, 1, 5.0), (2, 1, 3.0), (2, 2, 4.0), (2, 2, 4.0)], RATINGS))
    movies = spark.createDataFrame([(1, 1.0), (2, 0.0)], "movie_id int, movie_offset double")
    # The users' best offsets are (5 - 3 - 1 + 3 - 3) / (2 + 2) and (1 + 1) / (2 + 2).
    found = {r.movie_id: (r.n, r.pull) for r in offsets._gradient_by_user(ratings, movies, 3.0, 2.0).collect()}
    assert found == {1: (1, 1.75), 2: (3, 0.75)}
