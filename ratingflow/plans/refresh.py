"""Bringing stored ratings up to date with a new delivery of movie files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.plans.prepare import write_table
from ratingflow.sources.text_files import by_movie

COLUMNS = ["movie_id", "user_id", "rating", "rated_on", "line_no"]


def movie_digests(ratings: DataFrame) -> DataFrame:
    """The number of rows of each movie and a digest of their content, whatever their order: ``movie_id, n, digest``.

    The digest holds two independent sums of row hashes.  Repeated rows count each
    time, and a null date differs from every real one.
    """

    def total(salt: str) -> Column:
        # Every column is text here, so that a null can't be skipped by the hash.
        texts = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in COLUMNS]
        return F.sum(F.xxhash64(F.lit(salt), *texts).cast("decimal(20,0)")).cast("string")

    return ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.concat_ws("/", total("a"), total("b")).alias("digest"))


def stored_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings stored with one ``movie_id=<id>`` folder per movie."""
    schema = "user_id int, rating double, rated_on date, line_no bigint, movie_id int"
    return spark.read.schema(schema).parquet(folder).select(*COLUMNS)


def refresh_changed_movies(spark: SparkSession, ratings: DataFrame, store: str, work_dir: str) -> DataFrame:
    """Replace the stored ratings of every movie whose rows differ from ``ratings``, and report all movies.

    ``ratings`` are those of the delivery, and ``store`` is a folder that
    ``prepare.store_ratings_by_movie`` has made.  Returns ``movie_id, n_before, n_after, change``
    with ``added``, ``changed`` or ``unchanged``, also written under ``work_dir``.
    Only folders of added and changed movies are written, each replaced as a whole.  After a stop part way a rerun
    finds the movies that still differ, so no row is lost or doubled.  Movies
    that the delivery doesn't have keep their ratings.
    """
    new = movie_digests(ratings)
    old = movie_digests(stored_ratings(spark, store)).select("movie_id", F.col("n").alias("n_before"), F.col("digest").alias("stored"))
    same = F.col("digest") == F.col("stored")
    change = F.when(F.col("stored").isNull(), "added").when(same, "unchanged").otherwise("changed")
    compared = new.join(old, "movie_id", "left").select("movie_id", F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"), F.col("n").alias("n_after"), change.alias("change"))
    report = write_table(spark, compared, f"{work_dir}/report")
    differing = report.where("change != 'unchanged'").select("movie_id")
    rows = by_movie(ratings.select(*COLUMNS).join(differing, "movie_id", "left_semi"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("movie_id").parquet(store)
    return report
