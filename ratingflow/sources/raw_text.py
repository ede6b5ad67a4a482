"""Reading raw text files into line tables: ``file_name, line_no, line``.

Jobs work on line tables; this turns a folder of raw text files (the per-movie
``mv_<id>.txt`` files, ``probe.txt``, ``qualifying.txt``) into one, in a
single distributed scan.  The text reader splits large files into byte
ranges, each read by its own task, and gives no line numbers.  A position
that orders the lines of a file is built from the split's starting byte and
the line's offset inside the split: every line takes at least one byte, so a
split of ``n`` bytes holds at most ``n + 1`` line starts, and
``2 * split_start + offset`` grows along the file and never repeats.  The
position is not the line's ordinal number, but "first in file order" only
needs the order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str, name_pattern: str | None = None) -> DataFrame:
    """Lines of the text files under ``path`` (optionally only names matching a glob).

    Output: ``file_name`` (the file's base name), ``line_no`` (a position
    increasing along each file) and ``line`` (without its line end).
    """
    reader = spark.read
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    raw = reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    # Row ids are consecutive within a task, so the smallest id of each
    # (file, split) turns an id into the line's offset inside its split.
    # The table has one row per split (total bytes over the split size), so it
    # is broadcast and the text itself isn't shuffled.
    firsts = raw.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"))
    return raw.join(F.broadcast(firsts), ["file_name", "_start"]).select(
        "file_name",
        (F.col("_start") * F.lit(2) + F.col("_id") - F.col("_first")).alias("line_no"),
        "line",
    )
