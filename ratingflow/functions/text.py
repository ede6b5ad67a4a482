"""String rules of the rating files, as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around fields and lines: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
# Byte-order mark that may start a header line.
BOM = "\ufeff"

# A movie file is named mv_ + ASCII digits + .txt; the digits are its movie id.
MOVIE_FILE_PATTERN = r"^mv_([0-9]+)\.txt$"
ASCII_DIGITS = r"^[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def strip_ws(c, extra: str = "") -> Column:
    """Trim white space (and any characters in ``extra``) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE + extra))


def has_colon(c) -> Column:
    """True for lines that the colon rule treats as block headers."""
    return _col(c).contains(":")


def is_blank(c) -> Column:
    """True when nothing but white space is left of the line."""
    # Text that begins above "!" has no white space in front, which spares most lines the trimming.
    return ~(_col(c) > "!") & (strip_ws(c) == "")


def ascii_int(c) -> Column:
    """The integer value of a field made only of ASCII digits, else NULL.

    Leading zeros are allowed; values that do not fit a 32-bit integer give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("int"))


def number(c) -> Column:
    """The value of a plain decimal number such as ``4`` or ``4.0``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def strict_date(c) -> Column:
    """A real calendar date written yyyy-mm-dd, else NULL.

    The pattern checks the shape; the cast then rejects impossible days such as
    2005-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_ascii_int(c) -> Column:
    """True for ASCII digits whose value fits a 32-bit integer."""
    c = _col(c)
    return c.rlike(ASCII_DIGITS) & c.try_cast("int").isNotNull()


def is_plain_int(c) -> Column:
    """True for a 32-bit integer of ASCII digits alone, without leading zeros; never NULL.

    Comparing the text with the number it stands for is faster than a pattern, unless
    many values aren't integers: each failing cast is costly.
    """
    c = _col(c)
    value = c.try_cast("int")
    return F.coalesce((value >= 0) & (value.cast("string") == c), F.lit(False))


def is_digit(c) -> Column:
    """True for a single ASCII digit; never NULL."""
    c = _col(c)
    return F.coalesce((F.octet_length(c) == 1) & c.between("0", "9"), F.lit(False))


def is_number(c) -> Column:
    """True for a plain decimal number such as ``4`` or ``4.0``."""
    return _col(c).rlike(NUMBER_PATTERN)


def header_id(c) -> Column:
    """The integer before the first colon of a header line, else NULL.

    White space, carriage returns and a byte-order mark around it are ignored.
    """
    return ascii_int(strip_ws(F.substring_index(_col(c), ":", 1), BOM))


def is_movie_file(c) -> Column:
    """True for file names of the form mv_ + ASCII digits + .txt."""
    c = _col(c)
    # startswith/endswith reach the Parquet scan as pushed filters; the
    # pattern then checks the digits.
    return c.startswith("mv_") & c.endswith(".txt") & c.rlike(MOVIE_FILE_PATTERN)


def movie_id_from_file_name(c) -> Column:
    """The movie id named by a movie file's name, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MOVIE_FILE_PATTERN), F.regexp_extract(c, MOVIE_FILE_PATTERN, 1).try_cast("int"))


def movie_id_of_movie_file(c) -> Column:
    """The id digits of a name already known to match ``is_movie_file``, as an integer."""
    c = _col(c)
    return F.substring(c, F.lit(4), F.length(c) - F.lit(7)).try_cast("int")


def decimal_text(c) -> Column:
    """Render a double as the shortest decimal that reads back to it.

    The result always has at least one digit after the point, e.g. ``4.0`` or
    ``3.25``.  Spark's own text form switches to an exponent for very small or
    large values; there the point is moved instead, so that no digit is lost.
    """
    plain = c.cast("string")
    size = F.ltrim(plain, F.lit("-"))
    digits = F.rtrim(F.replace(F.substring_index(size, "E", 1), F.lit("."), F.lit("")), F.lit("0"))
    power = F.substring_index(size, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    after = F.substr(digits, power + 2)
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(after == "", "0").otherwise(after))
    moved = F.concat(F.when(plain.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    return F.when(plain.contains("E"), moved).otherwise(plain)
