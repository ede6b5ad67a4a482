"""Preparation jobs: raw files in, typed and split tables out.

Every stage writes its result and the next stage reads that written table,
so lineage stays short and a lost executor costs only the running stage.
Outputs are replaced on a rerun, never appended to, and inputs are only
read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.operators.blocks import ingest_probe_blocks, ingest_qualifying_blocks
from ratingflow.operators.holdout import assert_no_leakage, holdout_index, label_probe, mark_held_out
from ratingflow.operators.ratings import ingest_movie_files
from ratingflow.sources.text_files import by_movie, write_movie_files, write_probe_text


def cluster_by_movie(ratings: DataFrame) -> DataFrame:
    """Range-partition by (movie, line) and sort within partitions.

    Range bounds come from a sample of the keys, so the hot movie is cut
    into several contiguous partitions instead of landing in one task, and
    each output file covers a narrow movie range: Parquet min/max
    statistics then let a filter on ``movie_id`` skip most files.
    """
    return ratings.repartitionByRange("movie_id", "line_no").sortWithinPartitions("movie_id", "line_no")


def sort_by_movie(ratings: DataFrame) -> DataFrame:
    """Sort within partitions by (movie, line) without moving rows between tasks.

    Each file's row groups then cover narrow movie ranges, so Parquet
    statistics still skip row groups on a ``movie_id`` filter.  Used for
    tables derived by joins, where the range sample of ``cluster_by_movie``
    would evaluate the join twice.
    """
    return ratings.sortWithinPartitions("movie_id", "line_no")


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_ratings(
    spark: SparkSession, ratings: DataFrame, probe_pairs: DataFrame, path: str, ordered: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the ratings once, split by whether their pair is held out.

    Returns all ratings, the training set and the labelled probe, which all
    read the written table, so raw lines are parsed in a single pass.  Sorting
    them into a folder for each part makes a task hold all of its rows; where the
    parts are read only once or twice, pass ``ordered=False`` to write rows as they come.
    """
    marked = mark_held_out(ratings, probe_pairs)
    if ordered:
        # Rows are sorted by the folder they go to first, or the write would sort them a second time.
        marked.sortWithinPartitions("held_out", "movie_id", "line_no").write.mode("overwrite").partitionBy("held_out").parquet(path)
    else:
        marked.write.mode("overwrite").parquet(path)
    written = spark.read.schema(T.StructType([*ratings.schema, T.StructField("held_out", T.BooleanType())])).parquet(path)
    parts = [written.where(F.col("held_out") == F.lit(held)).select(*ratings.columns) for held in (False, True)]
    return written.select(*ratings.columns), parts[0], label_probe(probe_pairs, parts[1])


@dataclass
class PreparedPaths:
    root: str

    @property
    def ratings(self) -> str:
        return f"{self.root}/ratings"

    @property
    def ratings_text(self) -> str:
        return f"{self.root}/ratings_text"

    @property
    def probe_pairs(self) -> str:
        return f"{self.root}/probe_pairs"

    @property
    def labelled_probe(self) -> str:
        return f"{self.root}/labelled_probe"

    @property
    def probe_text(self) -> str:
        return f"{self.root}/probe_text"

    @property
    def qualifying(self) -> str:
        return f"{self.root}/qualifying"

    @property
    def training(self) -> str:
        return f"{self.root}/training"

    @property
    def training_text(self) -> str:
        return f"{self.root}/training_text"


def prepare_training_data(
    spark: SparkSession,
    movie_file_lines: DataFrame,
    probe_lines: DataFrame,
    qualifying_lines: DataFrame,
    out_dir: str,
    text: bool = False,
    check_leakage: bool = True,
) -> DataFrame:
    """Raw movie files, probe and qualifying blocks in; ratings, probe, qualifying set and training set out.

    The block files are validated first, so malformed block lines fail the
    job before anything is written; malformed rating lines fail the first
    write.  The probe is labelled before anything is removed.  Every output
    is Parquet; with ``text`` the ratings and the training set are also
    written as per-movie ``mv_<id>.txt`` files and the labelled probe as
    ``movie,user,rating`` lines, for jobs that pick rating files by name
    (two more full writes, so off by default).  The stored ratings have one folder
    for those held out and one for the others.  Returns the training set T
    read back from its folder.
    """
    paths = PreparedPaths(out_dir.rstrip("/"))
    probe_pairs = ingest_probe_blocks(probe_lines)
    qualifying = ingest_qualifying_blocks(qualifying_lines)
    probe_pairs.count()
    qualifying.count()

    probe_pairs = write_table(spark, probe_pairs, paths.probe_pairs)
    ratings, training, labelled = split_ratings(spark, ingest_movie_files(movie_file_lines), probe_pairs, paths.ratings)
    labelled = write_table(spark, labelled, paths.labelled_probe)
    training = write_table(spark, training, paths.training)
    write_table(spark, qualifying, paths.qualifying)
    if check_leakage:
        assert_no_leakage(training, labelled)
    if text:
        write_probe_text(labelled, paths.probe_text)
        write_movie_files(spark, ratings, paths.ratings_text)
        write_movie_files(spark, training, paths.training_text)
    return training


def prepare_from_text_files(
    spark: SparkSession, movie_folder: str, probe_path: str, qualifying_path: str, out_dir: str, text: bool = False
) -> DataFrame:
    """The preparation job starting from raw text: a folder of movie files, probe.txt and qualifying.txt.

    Each input is read into a line table in one distributed scan, then
    prepared as by ``prepare_training_data``.
    """
    from ratingflow.sources.raw_text import read_line_files

    return prepare_training_data(
        spark,
        read_line_files(spark, movie_folder),
        read_line_files(spark, probe_path),
        read_line_files(spark, qualifying_path),
        out_dir,
        text=text,
    )


def compact_movie_files(spark: SparkSession, movie_file_lines: DataFrame, out_dir: str) -> DataFrame:
    """Convert the raw movie files once into a Parquet ratings table clustered by movie.

    Later jobs read this table instead of many small text files; a rerun
    replaces it with the same content.
    """
    return write_table(spark, cluster_by_movie(ingest_movie_files(movie_file_lines)), out_dir)


def store_ratings_by_movie(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """Store ratings as Parquet with one ``movie_id=<id>`` folder per movie."""
    by_movie(ratings.select("movie_id", "user_id", "rating", "rated_on", "line_no")).write.mode("overwrite").partitionBy("movie_id").parquet(folder)
    return spark.read.parquet(folder)


def filter_holdout_files(spark: SparkSession, labelled_probe: DataFrame, stored_folder: str, work_dir: str) -> DataFrame:
    """Rewrite the stored ratings of every probed movie without its held-out users.

    ``stored_folder`` holds the flattened ratings with one folder per movie.
    The holdout index is the table of held-out (movie, user) pairs; the
    probed movies' rows are anti-joined with it, staged under ``work_dir``,
    and written back with dynamic partition overwrite, which replaces only
    the folders of probed movies.  Other movies' folders are not touched.
    Returns the whole stored table afterwards.  The probed movies are few
    (one row each), so listing the emptied ones on the driver is bounded.
    """
    index = holdout_index(labelled_probe)
    probed_movies = index.select("movie_id").distinct()
    stored = spark.read.parquet(stored_folder)
    kept = stored.join(probed_movies, "movie_id", "left_semi").join(index, ["movie_id", "user_id"], "left_anti")
    staged = write_table(spark, kept.select("movie_id", "user_id", "rating", "rated_on", "line_no"), f"{work_dir}/probed_movies")
    (
        by_movie(staged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("movie_id")
        .parquet(stored_folder)
    )
    # A probed movie whose every rating was held out has no row to write, so
    # dynamic overwrite would leave its folder alone; its folder is replaced
    # by an empty one.  There is one small write per such movie, usually none.
    emptied = probed_movies.join(staged.select("movie_id").distinct(), "movie_id", "left_anti").collect()
    empty = spark.createDataFrame([], "user_id int, rating double, rated_on date, line_no bigint")
    for row in emptied:
        empty.write.mode("overwrite").parquet(f"{stored_folder.rstrip('/')}/movie_id={row.movie_id}")
    return spark.read.parquet(stored_folder).select("movie_id", "user_id", "rating", "rated_on", "line_no")
