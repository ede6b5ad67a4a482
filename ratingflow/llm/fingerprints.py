"""Document fingerprints by one-permutation MinHash, from DataFrame functions alone.

All shingles of five words are hashed once.  The high bits of a hash choose one
of 256 bins, and each bin keeps its least hash.  An empty bin tries all bins in an order
drawn from its number until it meets a filled one, whose value it borrows, so that similar texts borrow alike.  Four
low bits of each bin are packed into the fingerprint; likeness takes off the
matches that so few bits give by chance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.documents import row_id
from ratingflow.session import new_run_dir

BINS, BITS = 256, 4
SHINGLE = 5
SPACES = " \t\n\x0b\x0c\r"
# For each odd step between tries, in order, the factor that leads from a bin back to the number of its try.
BACK = ", ".join(f"{pow(step, -1, BINS)}L" for step in range(1, BINS, 2))


def held(column: Column) -> Column:
    """The value as a generated row, which keeps the optimizer from putting its expression into later ones."""
    return F.explode(F.array(column))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with a column of 16 packed numbers for a text column; an empty array for a text without words.

    A text of fewer than five words has one shingle of all of them.
    """
    keep = df.columns
    words = F.array_remove(F.split(F.btrim(F.col(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+"), "")
    df = df.select(*keep, held(F.transform(words, lambda w: F.xxhash64(w))).alias("_words"))
    shingle = f"xxhash64({', '.join(f'get(_words, i + {k})' for k in range(SHINGLE))})"
    df = df.select(*keep, held(F.expr(f"sort_array(transform(slice(_words, 1, greatest(size(_words) - {SHINGLE - 1}, least(size(_words), 1))), (x, i) -> {shingle}))")).alias("_hashes"))
    shift = 64 - (BINS.bit_length() - 1)
    # Numbers are signed, so the bins run from -BINS / 2.
    least = f"filter(_hashes, (x, i) -> i = 0 or shiftright(x, {shift}) != shiftright(get(_hashes, i - 1), {shift}))"
    df = df.select(*keep, held(F.expr(least)).alias("_least"))
    df = df.select(*keep, "_least", held(F.expr(f"transform(_least, x -> shiftright(x, {shift}))")).alias("_filled"))
    low = (1 << BITS) - 1
    value = f"get(_least, cast(array_position(_filled, c) - 1 as int)) & {low}L"
    # Try t of an empty bin is bin (begin + t * step) mod 256, which visits every bin once as the step is odd.
    # Mostly one of the first eight is filled; otherwise the filled bins tell which of them is tried first.
    begin, step = f"(shiftright(xxhash64(b), 8) & {BINS - 1}L)", "(xxhash64(b) & 254L | 1L)"
    tries = f"filter(transform(sequence({begin}, {begin} + 7 * {step}, {step}), c -> c % {BINS}L - {BINS // 2}L), c -> array_contains(_filled, c))"
    number = f"((shiftright(x, {shift}) + {BINS // 2}L - {begin}) * get(array({BACK}), cast(shiftright({step}, 1) as int))) & {BINS - 1}L"
    rest = f"array_min(transform(_least, x -> shiftleft({number}, {BITS}) | (x & {low}L))) & {low}L"
    borrowed = f"coalesce(get(transform(slice({tries}, 1, 1), c -> {value}), 0), {rest})"
    # Each filled bin brings the empty ones up to the next; those before the first come first.
    gap = f"transform(sequence(get(_filled, i) + 1, coalesce(get(_filled, i + 1), {BINS // 2}L) - 1), b -> {borrowed})"
    each = f"if(coalesce(get(_filled, i + 1), {BINS // 2}L) = get(_filled, i) + 1, array(x & {low}L), concat(array(x & {low}L), {gap}))"
    lead = f"if(_filled[0] = {-BINS // 2}L, cast(array() as array<bigint>), transform(sequence({-BINS // 2}L, _filled[0] - 1), b -> {borrowed}))"
    bins = f"concat({lead}, flatten(transform(_least, (x, i) -> {each})))"
    full = f"transform(_least, x -> x & {low}L)"
    df = df.select(*keep, held(F.expr(f"case when size(_least) = {BINS} then {full} when size(_least) > 0 then {bins} else array() end")).alias("_bins"))
    per = 64 // BITS
    packed = f"transform(sequence(0, {BINS // per - 1}), g -> aggregate(slice(_bins, g * {per} + 1, {per}), 0L, (a, x) -> shiftleft(a, {BITS}) | x))"
    return df.select(*keep, held(F.expr(f"if(size(_bins) > 0, {packed}, cast(array() as array<bigint>))")).alias(name))


def as_text(packed: str) -> Column:
    """The fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity from 0 to 1 of the shingles behind two fingerprints; two texts without words are alike."""
    # Folds the four bits of every bin's difference into its lowest one.
    differing = f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, d) -> n + bit_count((d | shiftrightunsigned(d, 1) | shiftrightunsigned(d, 2) | shiftrightunsigned(d, 3)) & 1229782938247303441L))"
    chance = 1 / (1 << BITS)
    share = (1 - F.expr(differing) / BINS - chance) / (1 - chance)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def next_rows(docs: DataFrame) -> DataFrame:
    """``uid``, ``half`` (half the characters, rounded down) and ``next_uid``: the next row by descending doc_id, and after the last the first.

    Ids alone are put in order, in ranges; a table with one row for each range links their
    ends.  It is written first, as the number of a range must not change afterwards.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "document-order")
    ids = docs.select(row_id().alias("uid"), "doc_id", F.floor(F.length(F.coalesce("text", F.lit(""))) / 2).cast("int").alias("half")).distinct()
    ids.repartitionByRange("doc_id", "uid").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ids = spark.read.parquet(path)
    tops = ids.groupBy("part").agg(F.max(F.struct("doc_id", "uid")).alias("top"))
    order = Window.orderBy(F.col("part").desc())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("part", F.coalesce(F.lead("top.uid").over(order), F.first("top.uid").over(whole)).alias("below"))
    within = Window.partitionBy("part").orderBy(F.col("doc_id").desc_nulls_last(), F.col("uid").desc())
    return ids.withColumn("next_uid", F.lead("uid").over(within)).join(F.broadcast(tops), "part").select("uid", "half", F.coalesce("next_uid", "below").alias("next_uid"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last half is taken from the start of the next document.

    Null texts are empty; repeated rows count once.  The texts are shuffled
    once: both joins read the same exchange.
    """
    rows = docs.select(row_id().alias("uid"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_fingerprint(rows, "text", "print").repartition("uid").dropDuplicates(["uid"])
    after = next_rows(docs).withColumnRenamed("uid", "of")
    heads = rows.join(after, rows.uid == after.next_uid).select("of", "half", F.col("doc_id").alias("next_id"), F.expr("left(text, half)").alias("head"), F.col("print").alias("next_print"))
    both = rows.join(heads, rows.uid == heads.of)
    length = F.length("text")
    df = both.select("doc_id", "next_id", length.cast("long").alias("n_chars"), "print", "next_print", F.expr("concat(left(text, length(text) - half), head)").alias("edited"))
    df = with_fingerprint(df, "edited", "edited_print")
    return df.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
        "next_id",
    )
