"""Scoring with factor vectors, and the metrics of scored probe rows.

A prediction is the dot product of the movie's vector and the user's vector,
computed with built-in array functions so it stays inside the JVM.  Rows are
joined to the movie vectors by movie id and to the user vectors by user id.
Vector tables hold one row per id, so a probe row meets at most one vector
on each side and repeated probe rows stay repeated, never squared.  The hot
movie and the most active users make those joins skewed: a vector side is
broadcast when a count proves it small, and otherwise the hot keys are split
off and joined against a broadcast of their own vectors (see ``joins``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import BROADCAST_MAX_ROWS, keyed_join

PAIR = ["movie_id", "user_id"]


def dot(a: Column, b: Column) -> Column:
    """Sum over components of a[i] * b[i]; NULL if the lengths differ."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def _side(vectors: DataFrame, kind: str, id_col: str, feat_col: str) -> DataFrame:
    return vectors.where(F.col("kind") == kind).select(F.col("id").alias(id_col), F.col("features").alias(feat_col))


def small_sides(vectors: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, bool]:
    """Whether each kind of vector is small enough to broadcast, from one count by kind."""
    counts = {r["kind"]: r["n"] for r in vectors.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    return {kind: counts.get(kind, 0) <= max_rows for kind in ("movie", "user")}


def attach_vectors(rows: DataFrame, vectors: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to their movie vector (``_mf``) and user vector (``_uf``)."""
    small = small_sides(vectors)
    movies = _side(vectors, "movie", "movie_id", "_mf")
    users = _side(vectors, "user", "user_id", "_uf")
    with_movies = keyed_join(rows, movies, "movie_id", how, small=small["movie"])
    return keyed_join(with_movies, users, "user_id", how, small=small["user"])


def predict(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows that have both vectors, with ``prediction`` added (unclamped)."""
    cols = rows.columns
    scored = attach_vectors(rows, vectors).withColumn("prediction", dot(F.col("_mf"), F.col("_uf")))
    return scored.where(F.col("prediction").isNotNull()).select(*cols, "prediction")


def predict_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Score ``movie_id, user_id, line_no`` pairs: output adds ``prediction``."""
    return predict(pairs.select("movie_id", "user_id", "line_no"), vectors)


def join_predictions(labelled_probe: DataFrame, vectors: DataFrame) -> DataFrame:
    """Scored probe rows S(M): ``movie_id, user_id, line_no, rating, prediction``.

    The true rating is carried through the scoring join instead of being
    stripped and joined back, so a pair held out n times gives n rows.
    """
    return predict(labelled_probe.select("movie_id", "user_id", "line_no", "rating"), vectors)


def missing_vectors(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows that lack a movie vector, a user vector, or both, with ``missing`` set."""
    movies = vectors.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.lit(True).alias("_has_m"))
    users = vectors.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.lit(True).alias("_has_u"))
    cols = rows.columns
    small = small_sides(vectors)
    with_movies = keyed_join(rows, movies, "movie_id", "left", small=small["movie"])
    joined = keyed_join(with_movies, users, "user_id", "left", small=small["user"])
    has_m = F.col("_has_m").isNotNull()
    has_u = F.col("_has_u").isNotNull()
    missing = F.when(~has_m & ~has_u, "both").when(~has_m, "movie").when(~has_u, "user")
    return joined.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(*cols, "missing")


def cold_start_pairs(labelled_probe: DataFrame, vectors: DataFrame) -> DataFrame:
    """Probe rows a model cannot score: ``movie_id, user_id, line_no, missing``."""
    return missing_vectors(labelled_probe.select("movie_id", "user_id", "line_no"), vectors)


# --- metrics ----------------------------------------------------------------


def hits(half_even: bool = False) -> Column:
    """1 when the rounded prediction equals the rating, else 0.

    Halves round away from zero by default; ``half_even`` rounds them to the
    even integer.  Predictions are not clamped first.
    """
    rounded = F.bround("prediction", 0) if half_even else F.round("prediction", 0)
    return F.when(rounded == F.col("rating"), 1).otherwise(0)


def percent_2dp(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator rounded to 2 places, halves away from zero.

    Worked in integers on the exact fraction, so the result does not depend
    on how a binary double happens to round; NULL when the denominator is 0.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    # floor((20000 n + d) / 2d) in exact integer steps: subtracting the
    # remainder leaves a multiple of 2d, so the division below is exact.
    a = F.lit(20000) * n + d
    b = F.lit(2) * d
    hundredths = (a - F.pmod(a, b)) / b
    return F.when(d > 0, F.round(hundredths, 0) / F.lit(100.0))


def metric_columns(half_even: bool = False) -> list[Column]:
    """Aggregates ``n_scored, rmse, accuracy_pct`` over scored rows."""
    return [
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        percent_2dp(F.sum(hits(half_even)), F.count("*")).alias("accuracy_pct"),
    ]


def count_scored(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count("*").alias("n_scored"))


def rmse(scored: DataFrame) -> DataFrame:
    """Root mean squared error over scored rows; NULL on empty input."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))


def rounded_accuracy(scored: DataFrame, half_even: bool = False) -> DataFrame:
    """Percentage of rows whose rounded prediction equals the rating; NULL on empty input."""
    return scored.agg(percent_2dp(F.sum(hits(half_even)), F.count("*")).alias("accuracy_pct"))


def evaluate(scored: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """``n_scored, rmse, accuracy_pct`` overall, or per group."""
    if group_by:
        return scored.groupBy(*group_by).agg(*metric_columns())
    return scored.agg(*metric_columns())


def model_metrics(scored: DataFrame, vectors: DataFrame, model_path: str) -> DataFrame:
    """One row for the scored rows of one model: ``model_path, rank, n_scored, rmse, accuracy_pct``.

    ``rank`` is the model's vector length.
    """
    rank = vectors.agg(F.max(F.size("features")).cast("int")).scalar()
    return scored.agg(*metric_columns()).select(F.lit(model_path).alias("model_path"), rank.alias("rank"), "n_scored", "rmse", "accuracy_pct")


# Bands of a user's number of training ratings: (label, lowest count, highest count).
ACTIVITY_BANDS = [("0", 0, 0), ("1-5", 1, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("101+", 101, None)]


def rmse_by_user_activity(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Probe error and accuracy by how many training ratings the user has.

    Counts per user are a partial aggregate of the training set; scored rows
    take their user's count through one join keyed by user.
    """
    counts = training.groupBy("user_id").agg(F.count("*").alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    band = None
    for label, low, high in ACTIVITY_BANDS:
        cond = n >= low if high is None else n.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    banded = scored.join(counts, "user_id", "left").withColumn("activity", band)
    return evaluate(banded, ["activity"])


def error_by_month(scored: DataFrame) -> DataFrame:
    """Probe error and accuracy by the month of the held-out rating's date.

    Input rows carry ``rated_on``; rows without a date form their own group
    with a NULL month.  Output: ``month`` (first day of the month),
    ``n_scored``, ``rmse``, ``accuracy_pct``.
    """
    return evaluate(scored.withColumn("month", F.trunc("rated_on", "month")), ["month"])


def rmse_by_movie(scored: DataFrame) -> DataFrame:
    return scored.groupBy("movie_id").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
    )


def error_by_rating_value(scored: DataFrame) -> DataFrame:
    return evaluate(scored, ["rating"])


def out_of_range_predictions(scored: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Scored rows whose unclamped prediction falls outside [low, high]."""
    return scored.where((F.col("prediction") < low) | (F.col("prediction") > high)).select(
        "movie_id", "user_id", "line_no", "rating", "prediction"
    )


def mean_rating_baseline(training: DataFrame, labelled_probe: DataFrame) -> DataFrame:
    """Error of predicting every probe rating by the training mean.

    The mean is a scalar subquery over the training set, so the plan needs
    no join between the two tables.
    """
    mean = training.agg(F.avg("rating")).scalar()
    return labelled_probe.agg(
        F.count("*").alias("n_scored"),
        mean.alias("mean_rating"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("rmse"),
    )


def show_scored(movie_id="movie_id", user_id="user_id", rating="rating", prediction="prediction") -> Column:
    """``(movie, user), (rating, prediction)`` with numbers in shortest form."""
    from ratingflow.functions import decimal_text

    return F.concat(
        F.lit("("), F.col(movie_id).cast("string"), F.lit(", "), F.col(user_id).cast("string"), F.lit("), ("),
        decimal_text(F.col(rating)), F.lit(", "), decimal_text(F.col(prediction)), F.lit(")"),
    )


def sample_predictions(scored: DataFrame, n: int = 25) -> DataFrame:
    """The n scored rows with the smallest (movie, user, line_no), rendered for reading.

    A top-n: each task keeps its n smallest rows and only those are merged.
    """
    top = scored.orderBy("movie_id", "user_id", "line_no").limit(n)
    return top.select("movie_id", "user_id", "line_no", "rating", "prediction", show_scored().alias("shown"))
