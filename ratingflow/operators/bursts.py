"""Sudden changes in how often and how well a movie is rated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_bursts(ratings: DataFrame) -> DataFrame:
    """Each movie's ratings of the week up to a day, compared with the four weeks before that week.

    One row for each movie and day with ratings: ``movie_id, day, n_week, n_before, factor,
    mean_week, mean_before``.  A factor of 1 is a usual week; it is null without earlier
    ratings.  Undated ratings are left out and repeated ones count each time.  Ratings are
    summed by day before the windows, so a movie has at most one row per day there,
    however often it was rated.
    """
    days = ratings.where("rated_on is not null").groupBy("movie_id", F.col("rated_on").alias("day"))
    days = days.agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    by_day = Window.partitionBy("movie_id").orderBy(F.unix_date("day"))
    week, before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-34, -7)
    n_before = F.coalesce(F.sum("n").over(before), F.lit(0))
    return days.select(
        "movie_id",
        "day",
        F.sum("n").over(week).alias("n_week"),
        n_before.alias("n_before"),
        (F.sum("n").over(week) / (F.nullif(n_before, F.lit(0)) / 4)).alias("factor"),
        (F.sum("total").over(week) / F.nullif(F.sum("rated").over(week), F.lit(0))).alias("mean_week"),
        (F.sum("total").over(before) / F.nullif(F.sum("rated").over(before), F.lit(0))).alias("mean_before"),
    )
