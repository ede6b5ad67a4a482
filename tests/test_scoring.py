import pytest

from ratingflow.operators import scoring

# (rating, prediction) pairs with a known RMSE and rounded accuracy.
ROWS = [(3.0, 2.5), (5.0, 4.5), (5.0, 5.6), (1.0, 1.0), (2.0, 2.25)]


def scored(spark, rows):
    data = [(1, i, i, r, p) for i, (r, p) in enumerate(rows)]
    return spark.createDataFrame(data, "movie_id int, user_id int, line_no bigint, rating double, prediction double")


def test_metrics(spark):
    m = scoring.evaluate(scored(spark, ROWS)).first()
    assert m.n_scored == 5
    assert m.rmse == pytest.approx(0.429535, abs=1e-6)
    assert m.accuracy_pct == 80.0
    assert scoring.rounded_accuracy(scored(spark, ROWS), half_even=True).first().accuracy_pct == 40.0


def test_metrics_on_empty_input(spark):
    m = scoring.evaluate(scored(spark, [])).first()
    assert (m.n_scored, m.rmse, m.accuracy_pct) == (0, None, None)
    assert scoring.count_scored(scored(spark, [])).first().n_scored == 0


def test_percent_rounds_the_exact_fraction(spark):
    # 1 hit of 8 is 12.5%: exact; 1 of 3 is 33.33%; 2 of 3 is 66.67%; 1 of 16 is 6.25%.
    for hits, n, expected in [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 16, 6.25), (1, 40000, 0.0), (1, 20000, 0.01)]:
        rows = [(1.0, 1.0)] * hits + [(1.0, 3.0)] * (n - hits)
        assert scoring.rounded_accuracy(scored(spark, rows)).first().accuracy_pct == expected


def test_dot_product_scoring_and_cold_start(spark):
    vectors = spark.createDataFrame(
        [("m", "movie", 1, [1.0, 2.0]), ("m", "movie", 2, [0.5, 0.5]), ("m", "user", 10, [2.0, 0.25]), ("m", "user", 11, [1.0, 1.0])],
        "model_path string, kind string, id int, features array<double>",
    )
    probe = spark.createDataFrame(
        [(1, 10, 4.0, 1), (1, 10, 4.0, 2), (2, 11, 1.0, 3), (3, 10, 2.0, 4), (2, 12, 3.0, 5), (3, 12, 3.0, 6)],
        "movie_id int, user_id int, rating double, line_no bigint",
    )
    s = {r.line_no: r.prediction for r in scoring.join_predictions(probe, vectors).collect()}
    assert s == {1: 2.5, 2: 2.5, 3: 1.0}
    missing = {r.line_no: r.missing for r in scoring.cold_start_pairs(probe, vectors).collect()}
    assert missing == {4: "movie", 5: "user", 6: "both"}


def test_sample_text(spark):
    rows = scoring.sample_predictions(scored(spark, ROWS + [(4.0, 1e-7)]), n=3).collect()
    assert [r.shown for r in rows] == ["(1, 0), (3.0, 2.5)", "(1, 1), (5.0, 4.5)", "(1, 2), (5.0, 5.6)"]
    tiny = scoring.sample_predictions(scored(spark, [(4.0, 1e-7)])).first().shown
    assert tiny == "(1, 0), (4.0, 0.0000001)"


def test_mean_baseline(spark):
    training = spark.createDataFrame([(1, 1, 2.0), (1, 2, 4.0)], "movie_id int, user_id int, rating double")
    probe = spark.createDataFrame([(1, 3, 1.0, 1), (1, 4, 5.0, 2)], "movie_id int, user_id int, rating double, line_no bigint")
    m = scoring.mean_rating_baseline(training, probe).first()
    assert (m.n_scored, m.mean_rating) == (2, 3.0)
    assert m.rmse == pytest.approx(2.0)


def test_submission_lines_fall_back_to_means(spark, lines):
    from ratingflow.plans import qualifying

    qual = lines({"qualifying.txt": ["1:\r", "10,2005-12-01\r", "11,2005-12-02\r", "2:\r", "10,2005-12-03\r", "3:\r", "12,2005-12-04\r"]})
    vectors = spark.createDataFrame(
        [("m", "movie", 1, [3.0]), ("m", "movie", 2, [2.0]), ("m", "user", 10, [2.0])],
        "model_path string, kind string, id int, features array<double>",
    )
    training = spark.createDataFrame(
        [(1, 20, 4.0, None, 1), (1, 21, 5.0, None, 2), (2, 20, 1.0, None, 1)],
        "movie_id int, user_id int, rating double, rated_on date, line_no bigint",
    )
    out = [r.line for r in qualifying.submission_lines(qual, vectors, training).orderBy("line_no").collect()]
    # 3*2=6 clamps to 5; user 11 has no vector: movie 1 mean 4.5; 2*2=4; movie 3 unrated: overall mean 10/3
    assert out == ["1:", "5.0000", "4.5000", "2:", "4.0000", "3:", "3.3333"]


def test_hot_key_split_gives_the_same_rows(spark):
    from ratingflow.operators import joins

    # movie 1 is made hot: most rows of the test input
    rows = spark.createDataFrame(
        [(1, u, float(u % 5 + 1), u) for u in range(40)] + [(2, 3, 4.0, 100), (3, 4, 2.0, 101), (None, 5, 1.0, 102)],
        "movie_id int, user_id int, rating double, line_no bigint",
    )
    side = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "movie_id int, _mf array<double>")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, rows.join(side, "movie_id", how).select("line_no", "_mf").collect()))
        split = joins.keyed_join(rows, side, "movie_id", how, max_broadcast_rows=0, hot_min_rows=10)
        assert sorted(map(tuple, split.select("line_no", "_mf").collect())) == plain
    assert joins.hot_keys(rows, "movie_id", min_rows=10) == [1]
