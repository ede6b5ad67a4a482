"""Flattened text files: readers by name pattern and writers that never touch their inputs.

Preparation stores ratings as headerless ``movie,user,rating,date`` lines and
the labelled probe as ``movie,user,rating`` lines.  The train-and-select jobs
pick rating files by a name pattern: ``mv_00[0-9]*`` locally and
``mv_00[0-9]*.txt`` on a cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import fail_unless
from ratingflow.operators.ratings import parse_probe, parse_ratings, render_probe_line, render_rating_line

# Name patterns (Hadoop globs) of flattened rating files.
LOCAL_PATTERN = "mv_00[0-9]*"
CLUSTER_PATTERN = "mv_00[0-9]*.txt"
# File names with a greater id match neither pattern.
MAX_MOVIE_ID = 99_999


def by_movie(ratings: DataFrame) -> DataFrame:
    """Bring the rows of a movie together before they are written by movie; adaptive execution spreads a very large one over several tasks."""
    order = ["movie_id", "line_no"] if "line_no" in ratings.columns else ["movie_id"]
    return ratings.hint("rebalance", "movie_id").sortWithinPartitions(*order)


def scan_ratings(spark: SparkSession, folder: str, pattern: str = LOCAL_PATTERN) -> DataFrame:
    """Read every file of ``folder`` whose name matches ``pattern`` as typed ratings.

    Output: ``movie_id, user_id, rating, rated_on``; malformed lines fail the job.
    """
    lines = spark.read.option("pathGlobFilter", pattern).text(folder)
    return parse_ratings(lines, "value").select("movie_id", "user_id", "rating", "rated_on")


def scan_probe(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled probe text at ``path``: ``movie_id, user_id, rating``."""
    return parse_probe(spark.read.text(path), "value").select("movie_id", "user_id", "rating")


def write_probe_text(labelled_probe: DataFrame, path: str) -> None:
    """Write the labelled probe as ``movie,user,rating`` lines, replacing earlier output."""
    labelled_probe.select(render_probe_line().alias("value")).write.mode("overwrite").text(path)


def write_ratings_text(ratings: DataFrame, path: str, per_movie: bool = False) -> None:
    """Write ratings as ``movie,user,rating,date`` lines, replacing earlier output.

    With ``per_movie`` each movie gets its own ``movie_id=<id>`` folder, with one
    file unless the movie is very large.
    """
    if per_movie:
        by_movie(ratings).select("movie_id", render_rating_line().alias("value")).write.mode("overwrite").partitionBy("movie_id").text(path)
    else:
        ratings.select(render_rating_line().alias("value")).write.mode("overwrite").text(path)


def write_movie_files(spark: SparkSession, ratings: DataFrame, folder: str) -> None:
    """Write ratings as one ``mv_<7-digit id>.txt`` text file per movie, as preparation names them.

    Spark writes one folder per movie first; each part file is then renamed
    to the movie's name (a movie written by several tasks gets
    ``mv_<id>-<k>.txt`` for its further parts) and the emptied folders,
    which this call made, are removed.  Renames are metadata operations on
    the file system, one per written file.  A movie id above ``MAX_MOVIE_ID`` fails
    the write, as no reader would find its file.
    """
    readable = F.col("movie_id").between(0, MAX_MOVIE_ID)
    write_ratings_text(ratings.where(fail_unless(readable, "no file name pattern reads this movie id", F.col("movie_id"))), folder, per_movie=True)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("movie_id=")):
            continue
        movie_id = int(name.split("=", 1)[1])
        parts = sorted(
            (s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")),
            key=lambda p: p.getName(),
        )
        for k, part in enumerate(parts):
            target = f"mv_{movie_id:07d}.txt" if k == 0 else f"mv_{movie_id:07d}-{k}.txt"
            fs.rename(part, jvm.org.apache.hadoop.fs.Path(root, target))
        fs.delete(status.getPath(), True)


def write_prepared(spark: SparkSession, ratings: DataFrame, folder: str, fmt: str = "parquet", per_movie: bool = False) -> DataFrame:
    """Store prepared ratings in a new folder and return the rows read back from it.

    ``fmt`` is ``parquet`` (columnar) or ``text`` (``movie,user,rating,date``
    lines); ``per_movie`` adds one folder per movie.  The folder is replaced,
    never appended to, so a rerun leaves one copy.  Inputs are only read.
    """
    if fmt == "parquet":
        rows = by_movie(ratings) if per_movie else ratings
        writer = rows.select("movie_id", "user_id", "rating", "rated_on").write.mode("overwrite")
        (writer.partitionBy("movie_id") if per_movie else writer).parquet(folder)
        return spark.read.parquet(folder).select("movie_id", "user_id", "rating", "rated_on")
    if fmt == "text":
        write_ratings_text(ratings, folder, per_movie)
        lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").text(folder)
        return parse_ratings(lines, "value").select("movie_id", "user_id", "rating", "rated_on")
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'text'")
