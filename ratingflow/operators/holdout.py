"""The holdout split: label the probe, remove it from training, and audit the split.

All joins here are keyed by the (movie, user) pair, which is nearly unique,
so hashing on it spreads even the hottest movie and the most active users
over all tasks.  Joins keyed by the movie alone only ever meet the set of
distinct probed movies, which is tiny; adaptive execution broadcasts it once
its real size is known and splits skewed partitions if it cannot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import is_small

PAIR = ["movie_id", "user_id"]
# A table of pairs up to this size (about 40 MB in memory) is sent to every task instead of shuffling all ratings.
SMALL_PAIRS = 1_000_000
# Users whose ids differ only in so many low bits are numbered together.
USER_RANGE_BITS = 12


def first_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The rating at the lowest ``line_no`` of each pair.

    ``min_by`` keeps a fixed-width buffer, so the aggregate is hash-based
    with map-side partial aggregation.  Rows sharing a ``line_no`` within a
    movie are copies of one line, so they carry the same rating.
    """
    return ratings.groupBy(*PAIR).agg(F.min_by("rating", "line_no").alias("rating"))


def held_out_pairs(probe_pairs: DataFrame) -> DataFrame:
    """The distinct pairs of the probe, marked for a broadcast if a count proves them few.

    Joined with the ratings, few pairs cost no shuffle; many are shuffled by
    the pair, which is nearly unique.
    """
    pairs = probe_pairs.select(*PAIR).distinct()
    return F.broadcast(pairs) if is_small(probe_pairs.select(*PAIR), SMALL_PAIRS) else pairs


def mark_held_out(ratings: DataFrame, probe_pairs: DataFrame) -> DataFrame:
    """Every rating with ``held_out``: whether its pair is in the probe.

    The rows that are not held out are the training set, and the others hold every
    label of the probe, so one pass over the ratings serves both.
    """
    marked = ratings.join(held_out_pairs(probe_pairs).withColumn("held_out", F.lit(True)), PAIR, "left")
    return marked.select(*ratings.columns, F.coalesce("held_out", F.lit(False)).alias("held_out"))


def label_probe(probe_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Give each probe row the first matching rating in file order (P).

    Rows whose pair has no rating are dropped; repeated probe rows stay
    repeated, each with the same rating.  Output: ``movie_id, user_id,
    rating, line_no`` where ``line_no`` is the probe line.
    """
    # Only ratings of probed pairs are aggregated, and they are before the
    # join: map-side partial aggregation collapses a pair repeated any number
    # of times, so no pair is hot in it.
    probed = ratings.select(*PAIR, "line_no", "rating").join(held_out_pairs(probe_pairs), PAIR, "left_semi")
    first = first_rating_per_pair(probed)
    return probe_pairs.select(*PAIR, "line_no").join(first, PAIR).select("movie_id", "user_id", "rating", "line_no")


def probe_rating_dates(probe_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The labelled probe with the date of the rating it took: P plus ``rated_on``."""
    probed = ratings.select(*PAIR, "line_no", "rating", "rated_on").join(held_out_pairs(probe_pairs), PAIR, "left_semi")
    first = probed.groupBy(*PAIR).agg(
        F.min_by("rating", "line_no").alias("rating"), F.min_by("rated_on", "line_no").alias("rated_on")
    )
    return probe_pairs.select(*PAIR, "line_no").join(first, PAIR).select("movie_id", "user_id", "rating", "rated_on", "line_no")


def probe_time_split_check(dated_probe: DataFrame, training: DataFrame) -> DataFrame:
    """How many probe ratings are later than every dated training rating of their user.

    One row: ``n_labelled`` probe rows, ``n_dated`` of them with a date and
    a user who has dated training ratings, ``n_after`` of those dated after
    the user's last training rating, and ``pct_after`` (2 places).  A probe
    made of each user's latest ratings gives a high share.
    """
    from ratingflow.operators.scoring import percent_2dp

    last = training.where(F.col("rated_on").isNotNull()).groupBy("user_id").agg(F.max("rated_on").alias("_last"))
    joined = dated_probe.join(last, "user_id", "left")
    dated = F.col("rated_on").isNotNull() & F.col("_last").isNotNull()
    out = joined.agg(
        F.count("*").alias("n_labelled"),
        F.count_if(dated).alias("n_dated"),
        F.count_if(dated & (F.col("rated_on") > F.col("_last"))).alias("n_after"),
    )
    return out.select("n_labelled", "n_dated", "n_after", percent_2dp(F.col("n_after"), F.col("n_dated")).alias("pct_after"))


def unlabelled_probe_pairs(probe_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Probe rows whose pair occurs nowhere in the ratings, which labelling drops.

    Only ratings of probed pairs are reduced to distinct ones, so what a task
    keeps in memory grows with the probe, not with the ratings.
    """
    rated = ratings.select(*PAIR).join(held_out_pairs(probe_pairs), PAIR, "left_semi").distinct()
    return probe_pairs.select(*PAIR, "line_no").join(rated, PAIR, "left_anti")


def remove_holdout(ratings: DataFrame, labelled_probe: DataFrame) -> DataFrame:
    """The training set (T): every rating whose pair is not in the labelled probe.

    All rows of a probed pair go, repeats included; no movie is exempt.
    """
    return ratings.join(labelled_probe.select(*PAIR), PAIR, "left_anti").select(
        "movie_id", "user_id", "rating", "rated_on", "line_no"
    )


def remove_probe_pairs(ratings: DataFrame, probe_pairs: DataFrame) -> DataFrame:
    """The training set (T) straight from the probe pairs (Q), without labelling first.

    A probe pair is labelled exactly when some rating has that pair, so the
    ratings whose pair is in the labelled probe are exactly the ratings
    whose pair is in the probe.  Anti-joining with Q gives the same rows as
    ``remove_holdout`` with P, without computing the labels.
    """
    return ratings.join(held_out_pairs(probe_pairs), PAIR, "left_anti").select(
        "movie_id", "user_id", "rating", "rated_on", "line_no"
    )


def ratings_of_probed_movies(ratings: DataFrame, labelled_probe: DataFrame) -> DataFrame:
    """Ratings of the movies that occur in the labelled probe, all columns kept."""
    probed_movies = labelled_probe.select("movie_id").distinct()
    return ratings.join(probed_movies, "movie_id", "left_semi")


def holdout_index(labelled_probe: DataFrame) -> DataFrame:
    """The holdout index as a table: one row per held-out (movie, user) pair."""
    return labelled_probe.select(*PAIR).distinct()


def holdout_users_by_movie(labelled_probe: DataFrame) -> DataFrame:
    """Per probed movie, the sorted list of its held-out users, repeats kept.

    The list of one movie is one value, so it has to be built in one task;
    it is collected with map-side partial aggregation.
    """
    return labelled_probe.groupBy("movie_id").agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"))


def holdout_index_chunks(labelled_probe: DataFrame, max_users: int = 100) -> DataFrame:
    """The lists of ``holdout_users_by_movie`` cut into consecutive ones of ``max_users``: ``movie_id, chunk, user_ids``.

    The users of a movie are numbered in order without bringing them together:
    rows are counted by range of user ids, the counts before each range
    are summed, and only the rows of one range are then numbered in one task.
    """
    span = F.shiftright("user_id", USER_RANGE_BITS)
    rows = labelled_probe.select("movie_id", "user_id", span.alias("span"))
    ranges = rows.groupBy("movie_id", "span").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("movie_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("movie_id", "span", F.coalesce(earlier, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("movie_id", "span").orderBy("user_id"))
    numbered = rows.withColumn("within", within).join(starts, ["movie_id", "span"])
    chunk = F.floor((F.col("start") + F.col("within") - 1) / max_users).cast("int")
    return numbered.groupBy("movie_id", chunk.alias("chunk")).agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"))


def filter_movie_limit(labelled_probe: DataFrame, max_movie_id: int = 1500) -> DataFrame:
    """Probe rows with ``movie_id <= max_movie_id``; a bound on ids, not on rows."""
    return labelled_probe.where(F.col("movie_id") <= F.lit(max_movie_id))


def project_triples(ratings: DataFrame) -> DataFrame:
    """(movie, user, rating) for training; repeats stay."""
    return ratings.select("movie_id", "user_id", "rating")


def project_pairs(labelled_probe: DataFrame) -> DataFrame:
    """The probe with its true rating hidden: ``movie_id, user_id, line_no``."""
    return labelled_probe.select("movie_id", "user_id", "line_no")


def holdout_leakage_check(training: DataFrame, labelled_probe: DataFrame) -> DataFrame:
    """Distinct pairs present in both the training set and the probe; empty when the split is right."""
    return training.select(*PAIR).join(labelled_probe.select(*PAIR), PAIR, "left_semi").distinct()


def assert_no_leakage(training: DataFrame, labelled_probe: DataFrame) -> None:
    """Fail when the training set still holds a probe pair."""
    leaked = holdout_leakage_check(training, labelled_probe).limit(5).collect()
    if leaked:
        pairs = ", ".join(f"({r.movie_id}, {r.user_id})" for r in leaked)
        raise ValueError(f"training set shares pairs with the probe, e.g. {pairs}")


def holdout_split_counts(ratings: DataFrame, probe_pairs: DataFrame, labelled_probe: DataFrame, training: DataFrame) -> DataFrame:
    """One row of counts that account for every rating and probe line.

    Each input is reduced to a one-row aggregate; the rows are stacked and
    folded into one, so no join is needed.
    """
    parts = [
        ratings.agg(F.lit("n_ratings").alias("k"), F.count("*").alias("v")),
        probe_pairs.agg(F.lit("n_probe_lines").alias("k"), F.count("*").alias("v")),
        labelled_probe.agg(F.lit("n_labelled").alias("k"), F.count("*").alias("v")),
        training.agg(F.lit("n_training").alias("k"), F.count("*").alias("v")),
        labelled_probe.agg(F.lit("n_probed_movies").alias("k"), F.count_distinct("movie_id").alias("v")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    folded = stacked.agg(*[F.sum(F.when(F.col("k") == name, F.col("v"))).alias(name) for name in
                           ["n_ratings", "n_probe_lines", "n_labelled", "n_training", "n_probed_movies"]])
    return folded.select(
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.col("n_probe_lines").cast("long").alias("n_probe_lines"),
        F.col("n_labelled").cast("long").alias("n_labelled"),
        (F.col("n_probe_lines") - F.col("n_labelled")).cast("long").alias("n_unlabelled"),
        F.col("n_training").cast("long").alias("n_training"),
        (F.col("n_ratings") - F.col("n_training")).cast("long").alias("n_removed"),
        F.col("n_probed_movies").cast("long").alias("n_probed_movies"),
    )


def split_counts_by_pair(ratings: DataFrame, probe_pairs: DataFrame) -> DataFrame:
    """The counts of ``holdout_split_counts`` from one pass over each input.

    Ratings and probe rows are first reduced to one row per pair (with
    map-side partial aggregation), the two pair tables are joined once, and
    every count follows from that join: a probe row is labelled exactly
    when its pair has a rating, and a rating is removed exactly when its
    pair is labelled.
    """
    r = ratings.groupBy(*PAIR).agg(F.count("*").alias("r_n"))
    q = probe_pairs.groupBy(*PAIR).agg(F.count("*").alias("q_n"))
    both = r.join(q, PAIR, "full_outer")
    labelled = F.col("r_n").isNotNull() & F.col("q_n").isNotNull()
    folded = both.agg(
        F.coalesce(F.sum("r_n"), F.lit(0)).alias("n_ratings"),
        F.coalesce(F.sum("q_n"), F.lit(0)).alias("n_probe_lines"),
        F.coalesce(F.sum(F.when(labelled, F.col("q_n"))), F.lit(0)).alias("n_labelled"),
        F.coalesce(F.sum(F.when(labelled, F.col("r_n"))), F.lit(0)).alias("n_removed"),
        F.count_distinct(F.when(labelled, F.col("movie_id"))).alias("n_probed_movies"),
    )
    return folded.select(
        F.col("n_ratings").cast("long").alias("n_ratings"),
        F.col("n_probe_lines").cast("long").alias("n_probe_lines"),
        F.col("n_labelled").cast("long").alias("n_labelled"),
        (F.col("n_probe_lines") - F.col("n_labelled")).cast("long").alias("n_unlabelled"),
        (F.col("n_ratings") - F.col("n_removed")).cast("long").alias("n_training"),
        F.col("n_removed").cast("long").alias("n_removed"),
        F.col("n_probed_movies").cast("long").alias("n_probed_movies"),
    )


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once, how their ratings differ, and which counts first."""
    return (
        ratings.groupBy(*PAIR)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("rating").alias("n_distinct_ratings"),
            F.min_by("rating", "line_no").alias("first_rating"),
            F.max_by("rating", "line_no").alias("last_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows, distinct users, mean rating, first and last rating date.

    The distinct count is planned as a first aggregation keyed by (movie,
    user), so even the hot movie's users are counted across many tasks.
    """
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"),
    )


def duplicate_probe_pairs(probe_pairs: DataFrame) -> DataFrame:
    """Pairs that the probe holds out more than once, with their number of lines."""
    return probe_pairs.groupBy(*PAIR).agg(F.count("*").alias("n_lines")).where(F.col("n_lines") >= 2)
