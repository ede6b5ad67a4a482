"""Block-structured files: a ``<movie>:`` header followed by the lines it owns.

The probe and qualifying files hold one header per block and any number of
lines under it.  Each line belongs to the nearest header above it, which is
an as-of lookup along ``line_no``.  A single file can be as large as the whole
probe, so the lookup must not run as one window per file: that would put the
entire file into one task.  Instead each file is cut into equal-width
``line_no`` buckets sized from its row count, the header is filled forward
inside each bucket, and a small table of the last header of every bucket
carries it into the buckets that start without one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions import ascii_int, fail_unless, has_colon, header_id, strip_cr, strip_ws

# Target number of lines per bucket of a block file.  The carry table holds
# one row per bucket, so it stays small: total lines / this value.
LINES_PER_BUCKET = 1_000_000


def fill_block_headers(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Attach to every non-header, non-blank line the movie id of its block.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output: the same
    columns plus ``movie_id``, one row per line without a colon that is not
    blank after trimming.  A header whose text before the colon is not an
    integer, or a line with no header above it in its file, fails the job.
    The result does not depend on how the input is split or ordered.
    """
    classified = (
        lines.select("file_name", "line_no", "line")
        .withColumn("_header", has_colon("line"))
        .where(F.col("_header") | (strip_ws("line") != ""))
        .withColumn("_header_id", F.when(F.col("_header"), header_id("line")))
        .where(
            fail_unless(
                ~F.col("_header") | F.col("_header_id").isNotNull(),
                "block header without an integer movie id",
                F.col("line"),
            )
        )
    )

    # Per file: bucket width from the span and the row count (one small aggregate).
    spans = (
        classified.groupBy("file_name")
        .agg(F.min("line_no").alias("_lo"), F.max("line_no").alias("_hi"), F.count("*").alias("_n"))
        .select(
            "file_name",
            "_lo",
            (
                F.floor((F.col("_hi") - F.col("_lo")) / F.greatest(F.ceil(F.col("_n") / F.lit(lines_per_bucket)), F.lit(1)))
                + F.lit(1)
            ).alias("_width"),
        )
    )
    # One row per file: always broadcast, so no file's lines meet in one task.
    bucketed = classified.join(F.broadcast(spans), "file_name").withColumn(
        "_bucket", F.floor((F.col("line_no") - F.col("_lo")) / F.col("_width")).cast("long")
    )

    # One row per bucket: its last header (NULL when it has none), then the
    # latest header of any earlier bucket.  The window runs over this small
    # table only, one row per bucket.
    header_line = F.when(F.col("_header"), F.col("line_no"))
    summary = bucketed.groupBy("file_name", "_bucket").agg(
        F.max_by(F.when(F.col("_header"), F.col("_header_id")), header_line).alias("_bucket_header")
    )
    earlier = Window.partitionBy("file_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    incoming = summary.select("file_name", "_bucket", F.last("_bucket_header", ignorenulls=True).over(earlier).alias("_carried"))

    within = Window.partitionBy("file_name", "_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        bucketed.withColumn("_local", F.last("_header_id", ignorenulls=True).over(within))
        .where(~F.col("_header"))
        # One row per bucket (total lines / lines_per_bucket): broadcast.
        .join(F.broadcast(incoming), ["file_name", "_bucket"], "left")
        .withColumn("movie_id", F.coalesce("_local", "_carried"))
        .where(fail_unless(F.col("movie_id").isNotNull(), "line without a block header above it", F.col("line")))
    )
    return filled.select("file_name", "line_no", "line", "movie_id")


def ingest_probe_blocks(probe_lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """The probe's (movie, user) pairs: one row per user line, repeats kept (Q).

    A user line that is not an integer fails the job; leading zeros are
    ignored because ids compare as integers.
    """
    filled = fill_block_headers(probe_lines, lines_per_bucket)
    users = filled.withColumn("user_id", ascii_int(strip_ws("line")))
    return users.where(fail_unless(F.col("user_id").isNotNull(), "probe user line is not an integer", F.col("line"))).select(
        F.col("movie_id").cast("int").alias("movie_id"), "user_id", "line_no"
    )


def ingest_qualifying_blocks(qualifying_lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """The qualifying set as (movie, payload) rows with the payload left unparsed.

    Only the trailing carriage return is removed from the payload.
    """
    filled = fill_block_headers(qualifying_lines, lines_per_bucket)
    return filled.select(F.col("movie_id").cast("int").alias("movie_id"), strip_cr("line").alias("payload"), "line_no")
