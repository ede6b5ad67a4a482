"""Restartable stream ingest of raw movie-file lines into the ratings table.

Each line carries its file name, and the movie id comes from the name, so
every line is parsed on its own: the stream needs no state, no watermark
and no ordering, and lines may arrive in any order and any batches.  The
file sink and the checkpoint together record which input files were
committed, so a restarted query neither loses nor repeats a line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingflow import schemas
from ratingflow.operators.ratings import ingest_movie_files


def movie_lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``file_name, line_no, line`` rows from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.FILE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    ratings_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending parsed ratings from arriving line files to ``ratings_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.  Restart with the same ``checkpoint_dir`` to
    resume where it stopped.
    """
    ratings = ingest_movie_files(movie_lines_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        ratings.writeStream.format("parquet")
        .outputMode("append")
        .option("path", ratings_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, ratings_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived so far, then stop."""
    query = start_ingest(spark, landing_dir, ratings_dir, checkpoint_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, ratings_dir: str) -> DataFrame:
    """The ratings the stream has committed (the sink's log hides uncommitted files)."""
    return spark.read.parquet(ratings_dir).select("movie_id", "user_id", "rating", "rated_on", "line_no")
