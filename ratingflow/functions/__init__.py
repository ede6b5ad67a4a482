"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from ratingflow.functions.checks import fail_unless
from ratingflow.functions.text import (
    WHITESPACE,
    ascii_int,
    decimal_text,
    has_colon,
    header_id,
    is_ascii_int,
    is_blank,
    is_digit,
    is_movie_file,
    is_number,
    is_plain_int,
    movie_id_from_file_name,
    movie_id_of_movie_file,
    number,
    strip_cr,
    strip_ws,
    strict_date,
)

__all__ = [
    "WHITESPACE",
    "ascii_int",
    "decimal_text",
    "fail_unless",
    "has_colon",
    "header_id",
    "is_ascii_int",
    "is_blank",
    "is_digit",
    "is_movie_file",
    "is_number",
    "is_plain_int",
    "movie_id_from_file_name",
    "movie_id_of_movie_file",
    "number",
    "strip_cr",
    "strip_ws",
    "strict_date",
]
