"""Rating lines: ingest of raw movie files and parsers of flattened text.

A raw movie file holds one movie.  Its first line is a ``<id>:`` header and
every other line is ``user,rating,date``.  The movie id is taken from the
file name, so the header is never needed and every line can be parsed on its
own, in any task, without ordering.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import (
    fail_unless,
    has_colon,
    is_ascii_int,
    is_blank,
    is_digit,
    is_movie_file,
    is_number,
    is_plain_int,
    movie_id_of_movie_file,
    strict_date,
    strip_ws,
)


# The fields of a line while it is parsed.
FIELDS = "_fields"


def split_fields(lines: DataFrame, line_col: str, n: int) -> DataFrame:
    """Add column ``_fields``: the line split on commas into at most ``n`` + 1 parts; the last part holds the rest.

    Capping the split keeps very long trailing fields from being cut into
    thousands of pieces that are ignored anyway.  The list passes through
    ``explode``, which gives one row per line: filters aren't moved below it, so
    a line that is itself computed is made and split once, not once for each
    mention of a field.
    """
    return lines.select("*", F.explode(F.array(F.split(F.col(line_col), ",", n + 1))).alias(FIELDS))


def _field(i: int) -> Column:
    return strip_ws(F.get(FIELDS, i))


def _cast(i: int, to: str) -> Column:
    """The value of a field already known to be valid; casts ignore white space around it."""
    return F.get(FIELDS, i).try_cast(to)


def _is_id(i: int) -> Column:
    """Whether a field is an integer id; only unusual ones are trimmed and matched with a pattern."""
    return is_plain_int(F.get(FIELDS, i)) | is_ascii_int(_field(i))


def _is_rating(i: int) -> Column:
    """Whether a field is a number; only those of more than one digit are trimmed and matched with a pattern."""
    return is_digit(F.get(FIELDS, i)) | is_number(_field(i))


def rating_lines(movie_file_lines: DataFrame) -> DataFrame:
    """Lines of real movie files that carry a rating: no colon, not blank.

    Adds ``movie_id`` from the file name.  Stray names such as backups are
    left out.
    """
    return movie_file_lines.where(is_movie_file("file_name") & ~has_colon("line") & ~is_blank("line")).select(
        movie_id_of_movie_file("file_name").alias("movie_id"), "file_name", "line_no", "line"
    )


def _validated(lines: DataFrame, line_col: str, n_fields: int, checks: dict[int, Callable[[int], Column]], what: str) -> DataFrame:
    """Split lines into ``_fields``; fail the job on any with fewer than ``n_fields`` or a field failing its check.

    The strict checks run once, in a filter that no projection can prune;
    the parsing after it only casts fields already known to be valid.
    """
    ok = F.size(FIELDS) >= n_fields
    for i, check in checks.items():
        ok = ok & check(i)
    return split_fields(lines, line_col, n_fields).where(fail_unless(ok, f"malformed {what}", F.col(line_col)))


def parse_user_rating_date(lines: DataFrame, what: str = "rating line") -> DataFrame:
    """Parse ``user,rating,date`` text in column ``line`` into typed columns.

    Fewer than three fields, a user that is not ASCII digits, or a rating that
    is not a number fail the job.  The date is NULL unless it is a real
    yyyy-mm-dd date.  Further fields are ignored.
    """
    checked = _validated(lines, "line", 3, {0: _is_id, 1: _is_rating}, what)
    return checked.withColumns(
        {
            "user_id": _cast(0, "int"),
            "rating": _cast(1, "double"),
            "rated_on": strict_date(_field(2)),
        }
    ).drop(FIELDS)


def ingest_movie_files(movie_file_lines: DataFrame) -> DataFrame:
    """Flatten raw per-movie files into typed ratings (R).

    Output: ``movie_id, user_id, rating, rated_on, line_no``; repeated lines
    give repeated rows.
    """
    parsed = parse_user_rating_date(rating_lines(movie_file_lines))
    return parsed.select("movie_id", "user_id", "rating", "rated_on", "line_no")


def drop_header_lines(movie_file_lines: DataFrame) -> DataFrame:
    """Keep the raw lines that contain no colon, unchanged; blank lines stay."""
    return movie_file_lines.where(~has_colon("line")).select("file_name", "line_no", "line")


def render_rating_line(movie_id="movie_id", user_id="user_id", rating="rating", rated_on="rated_on") -> Column:
    """``movie,user,rating,date`` as preparation writes it; a NULL date is an empty field."""
    return F.concat_ws(
        ",",
        F.col(movie_id).cast("string"),
        F.col(user_id).cast("string"),
        F.col(rating).cast("string"),
        F.coalesce(F.date_format(rated_on, "yyyy-MM-dd"), F.lit("")),
    )


def render_probe_line(movie_id="movie_id", user_id="user_id", rating="rating") -> Column:
    """``movie,user,rating`` as the labelled probe is written."""
    return F.concat_ws(",", F.col(movie_id).cast("string"), F.col(user_id).cast("string"), F.col(rating).cast("string"))


def parse_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse flattened ``movie,user,rating,date`` lines into typed ratings.

    Fewer than four fields, or a non-numeric id or rating, fail the job; an
    invalid or empty date is NULL; extra fields are ignored.  Other columns of
    ``lines`` (such as ``line_no``) are kept.
    """
    checked = _validated(lines, line_col, 4, {0: _is_id, 1: _is_id, 2: _is_rating}, "flattened rating line")
    keep = [c for c in lines.columns if c not in (line_col, "movie_id", "user_id", "rating", "rated_on")]
    return checked.select(
        _cast(0, "int").alias("movie_id"),
        _cast(1, "int").alias("user_id"),
        _cast(2, "double").alias("rating"),
        strict_date(_field(3)).alias("rated_on"),
        *keep,
    )


def parse_probe(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse labelled probe lines ``movie,user,rating`` into typed columns.

    Fewer than three fields or a non-numeric field fail the job; extra
    fields are ignored.  Other columns of ``lines`` are kept.
    """
    checked = _validated(lines, line_col, 3, {0: _is_id, 1: _is_id, 2: _is_rating}, "labelled probe line")
    keep = [c for c in lines.columns if c not in (line_col, "movie_id", "user_id", "rating")]
    return checked.select(
        _cast(0, "int").alias("movie_id"),
        _cast(1, "int").alias("user_id"),
        _cast(2, "double").alias("rating"),
        *keep,
    )


def parse_qualifying_payload(qualifying_rows: DataFrame) -> DataFrame:
    """Parse the qualifying payload ``user,date`` into ``user_id`` and ``rated_on``.

    A payload whose first field is not an integer fails the job; a missing or
    invalid date is NULL.  Columns other than ``movie_id``, ``payload`` and
    ``line_no`` are kept in front.
    """
    checked = split_fields(qualifying_rows, "payload", 2).where(
        fail_unless(_is_id(0), "qualifying payload without an integer user", F.col("payload"))
    )
    keep = [c for c in qualifying_rows.columns if c not in ("movie_id", "payload", "line_no")]
    return checked.select(
        *keep,
        "movie_id",
        _cast(0, "int").alias("user_id"),
        strict_date(_field(1)).alias("rated_on"),
        "line_no",
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (movie, user): the pair's row with the lowest ``line_no``.

    Each column is taken with ``min_by`` on ``line_no``; all of them keep
    fixed-width buffers, so the aggregate is hash-based with map-side
    partial aggregation, keyed by the nearly unique pair.  Rows sharing a
    ``line_no`` within a movie are copies of one line.
    """
    return ratings.groupBy("movie_id", "user_id").agg(
        F.min_by("rating", "line_no").alias("rating"),
        F.min_by("rated_on", "line_no").alias("rated_on"),
        F.min("line_no").alias("line_no"),
    )
