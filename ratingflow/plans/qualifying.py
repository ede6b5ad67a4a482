"""Scoring the qualifying set, whose ratings are withheld."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import has_colon, header_id, strip_cr
from ratingflow.operators.blocks import fill_block_headers
from ratingflow.operators.ratings import parse_qualifying_payload
from ratingflow.operators.scoring import missing_vectors, predict

# The rating scale that submitted predictions are clamped to.
RATING_MIN = 1.0
RATING_MAX = 5.0


def score_qualifying_set(spark: SparkSession, qualifying: DataFrame, vectors: DataFrame, out_dir: str) -> DataFrame:
    """Predict every qualifying pair that has both vectors and write the predictions.

    Input: parsed qualifying rows ``movie_id, user_id, rated_on, line_no``.
    Returns the written predictions read back, with ``prediction`` added.
    """
    scored = predict(qualifying.select("movie_id", "user_id", "rated_on", "line_no"), vectors)
    scored.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def qualifying_cold_start_pairs(qualifying: DataFrame, vectors: DataFrame) -> DataFrame:
    """Qualifying rows a model cannot score: ``movie_id, user_id, line_no, missing``."""
    return missing_vectors(qualifying.select("movie_id", "user_id", "line_no"), vectors)


def submission_lines(qualifying_lines: DataFrame, vectors: DataFrame, training: DataFrame) -> DataFrame:
    """The qualifying file with a predicted rating on every pair line: ``file_name, line_no, line``.

    Header lines become ``<movie>:``; blank lines are left out.  A pair line
    becomes the model's prediction clamped to the rating scale; a pair the
    model cannot score gets its movie's mean training rating, or the mean
    of all training ratings for a movie without any.  Values are written
    with four decimals.  The movie means are a partial aggregate of the
    training set (one row per movie) and the overall mean is a scalar
    subquery, so no step gathers a movie or the file in one task.
    """
    headers = qualifying_lines.where(has_colon("line")).select(
        "file_name", "line_no", F.concat(header_id("line").cast("string"), F.lit(":")).alias("line")
    )
    filled = fill_block_headers(qualifying_lines).withColumn("payload", strip_cr("line"))
    pairs = parse_qualifying_payload(filled.select("file_name", "movie_id", "payload", "line_no"))
    scored = predict(pairs.select("file_name", "movie_id", "user_id", "line_no"), vectors)
    movie_means = training.groupBy("movie_id").agg(F.avg("rating").alias("_movie_mean"))
    overall = training.agg(F.avg("rating")).scalar()
    # greatest and least skip NULLs, so clamp only rows that have a prediction.
    clamped = F.when(
        F.col("prediction").isNotNull(), F.least(F.greatest(F.col("prediction"), F.lit(RATING_MIN)), F.lit(RATING_MAX))
    )
    value = F.coalesce(clamped, F.col("_movie_mean"), overall)
    rendered = (
        pairs.select("file_name", "movie_id", "line_no")
        .join(scored.select("file_name", "line_no", "prediction"), ["file_name", "line_no"], "left")
        .join(movie_means, "movie_id", "left")
        .select("file_name", "line_no", F.format_string("%.4f", value).alias("line"))
    )
    return headers.unionByName(rendered)


def write_submission(lines: DataFrame, path: str) -> None:
    """Write the submission lines as text in file order (a range-partitioned sort)."""
    lines.orderBy("line_no").select("line").write.mode("overwrite").text(path)
