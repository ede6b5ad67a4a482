"""Quality rules from word statistics and from how often lines repeat across a host's documents.

Built from DataFrame functions alone.  A line that many documents of one
host share is a menu, a notice or other boilerplate: it is removed, and a
document that loses most of its words with it is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.documents import packed, row_id, unpacked

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class LineLimits:
    """When a line counts as boilerplate and a document as depleted.

    max_documents: a line may occur in so many different documents of a host ...
    max_share: ... or in this share of the host's documents, whichever is more.
    min_chars_left, min_share_left: of a document with removed lines, so many
    characters and this share of its word characters must stay.
    """

    max_documents: int = 20
    max_share: float = 0.005
    min_chars_left: int = 40
    min_share_left: float = 0.3


def _size(array: str) -> Column:
    return F.size(array).cast("long")


def word_statistics(docs: DataFrame) -> DataFrame:
    """Per row its ``uid``, ``doc_id`` and counts over the words of the whole text.

    n_repeat_words counts the words inside windows of eight words that occur
    at least twice in the text.  Each window becomes one number, its hash
    above and its position below, so that sorting brings equal windows
    together.  A null or blank text has zeros.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.select(row_id().alias("uid"), "doc_id", text.alias("text"))
    df = df.select(
        "uid",
        "doc_id",
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.array_remove(F.split(F.btrim("text", F.lit(SPACES)), SPACE_RUN), "").alias("words"),
    )
    df = df.select(
        "uid",
        "doc_id",
        _size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        "n_symbols",
        (_size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        # One bit for every position, so that hashes keep the rest.
        F.expr("-shiftleft(1L, cast(ceil(log2(size(words) + 2)) as int))").alias("high"),
    )
    window = f"xxhash64({', '.join(f'get(hashes, i + {k})' for k in range(WINDOW))})"
    df = df.withColumn(
        "windows",
        F.expr(f"sort_array(transform(slice(hashes, 1, greatest(size(hashes) - {WINDOW - 1}, 0)), (x, i) -> ({window} & high) | i))"),
    ).drop("hashes")
    # Numbers with equal high bits differ by less than the lowest of those bits only if they are the same window.
    df = df.withColumn(
        "repeats",
        F.expr(
            "sort_array(transform(filter(windows, (x, i) -> (x & high) = (get(windows, i + 1) & high)"
            " or (i > 0 and (x & high) = (get(windows, i - 1) & high))), x -> x & ~high))"
        ),
    ).drop("windows")
    covered = F.expr(
        f"aggregate(transform(repeats, (x, i) -> least({WINDOW}L, coalesce(get(repeats, i + 1) - x, {WINDOW}L))), 0L, (a, b) -> a + b)"
    )
    # From a generator, the count stays one value: a later filter on it would otherwise be pushed
    # down with the expressions above put into each other, and sort the windows again for each word.
    return df.select("uid", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.explode(F.array(covered)).alias("n_repeat_words"))


def fails_base_rules() -> Column:
    """Too few words, or more than 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _lines(docs: DataFrame) -> DataFrame:
    """Each row's ``uid``, ``host`` and ``lines``: hashes of its lines without case and outer spaces."""
    return docs.where("text is not null").select(
        row_id().alias("uid"),
        F.xxhash64("source").alias("host"),
        F.transform(F.split(F.lower("text"), "\n"), lambda x: F.xxhash64(F.btrim(x, F.lit(SPACES)))).alias("lines"),
        "text",
    )


def frequent_lines(docs: DataFrame, limits: LineLimits = LineLimits(), salts: int = 8) -> DataFrame:
    """The lines over their host's limit as (``host``, ``norm``, ``first``: the row that keeps the line).

    Rows are counted first; only a line in more than ``max_documents`` rows can be over the
    limit.  A document then counts by all of its other lines together, which no menu
    or footer is among, or by its whole text where it has no others.  So documents
    that share a few rarer lines stay apart, and a document copied many times does
    not turn its own lines into boilerplate.
    """
    norm = F.explode(F.array_distinct("lines")).alias("norm")
    lines = _lines(docs).select("uid", "host", F.xxhash64("lines").alias("whole"), norm).where(F.col("norm") != F.xxhash64(F.lit("")))
    common = lines.groupBy("host", "norm").agg(F.count("*").alias("n"), F.min("uid").alias("first")).where(F.col("n") > limits.max_documents)
    each = _salted(lines, salts).join(_for_each_salt(common.drop("n"), salts), ["host", "norm", "salt"], "left")
    # Sums of 44 bits can't overflow before a row is repeated a million times.
    rarer = F.try_sum(F.when(F.col("first").isNull(), F.shiftright("norm", 20)))
    documents = each.groupBy("host", "uid").agg(
        F.coalesce(rarer, F.min("whole")).alias("document"),
        F.collect_set(F.when(F.col("first").isNotNull(), F.struct("norm", "first"))).alias("common"),
    )
    hosts = documents.groupBy("host").agg(F.approx_count_distinct("document", 0.02).alias("documents"))
    counts = documents.select("host", "document", F.explode("common").alias("line")).groupBy("host", "line").agg(F.count_distinct("document").alias("n"))
    over = counts.where(F.col("n") > limits.max_documents).join(hosts, "host")
    return over.where(F.col("n") > F.col("documents") * limits.max_share).select("host", "line.norm", "line.first")


def _salted(lines: DataFrame, salts: int) -> DataFrame:
    return lines.withColumn("salt", F.pmod("uid", F.lit(salts)).cast("int"))


def _for_each_salt(few: DataFrame, salts: int) -> DataFrame:
    """Few lines, repeated once for each salt, which deals the rows of a hot line over as many tasks."""
    return few.withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))


def removed_lines(docs: DataFrame, limits: LineLimits = LineLimits(), salts: int = 8) -> DataFrame:
    """Per row with frequent lines: ``uid``, ``removed`` (line positions from 0) and ``removed_chars``, those of their words.

    The row that has a frequent line first (by identity) keeps it, so no text
    leaves the corpus altogether.
    """
    lengths = F.transform(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")))
    lines = _lines(docs).select("uid", "host", F.posexplode(F.arrays_zip(F.col("lines").alias("norm"), lengths.alias("chars"))).alias("pos", "line"))
    lines = lines.select("uid", "host", "pos", "line.norm", "line.chars")
    hits = _salted(lines, salts).join(_for_each_salt(frequent_lines(docs, limits, salts), salts), ["host", "norm", "salt"])
    # A repeated row has each position twice.
    hits = hits.where("uid != first").select("uid", "pos", "chars").distinct()
    return hits.groupBy("uid").agg(F.collect_list("pos").alias("removed"), F.sum("chars").alias("removed_chars"))


def judge(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Word statistics and verdict of every row.

    ``kept`` is false for documents that fail the base rules and for those
    that the removal of frequent lines depletes.  A null or blank text fails.
    Repeated rows get one result each; a null source is a host of its own.
    """
    df = word_statistics(docs).withColumn("base_failed", fails_base_rules())
    df = df.join(removed_lines(docs, limits), "uid", "left").withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0)))
    left = F.col("word_chars") - F.col("removed_chars")
    depleted = (F.col("removed_chars") > 0) & ((left < limits.min_chars_left) | (left < limits.min_share_left * F.col("word_chars")))
    return df.withColumn("depleted", depleted).withColumn("kept", ~F.col("base_failed") & ~depleted)


def clean(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that pass, without their frequent lines, in the columns of the input."""
    verdicts = judge(docs, limits).where("kept").select("uid", "removed").dropDuplicates(["uid"])
    text = F.col("row.text")
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    cut = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    changed = {"text": cut} | ({"n_chars": F.length(cut).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return unpacked(packed(docs).join(verdicts, "uid"), docs.columns, **changed)
