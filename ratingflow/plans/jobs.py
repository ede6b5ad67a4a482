"""Every job of the workload as a function of (spark, folder of raw tables).

The folder holds the raw tables as Parquet: ``movie_file_lines``,
``probe_lines``, ``qualifying_lines``, ``model_metadata_lines`` and
``model_factors``.  Each function reads what it needs, derives the
intermediate tables (R ratings, Q probe pairs, P labelled probe, T training
set, S scored probe rows) with the operators of this package and returns a
DataFrame.  Jobs that write keep their files in a fresh folder under the
session's shared checkpoint folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import blending, blocks, bursts, holdout, new_users, offsets, quality, ratings, recommend, scoring, similarity
from ratingflow.plans import prepare, qualifying, selection, training
from ratingflow.session import model_store, new_run_dir
from ratingflow.sources import models, tables, text_files

# The stored model that scoring jobs use unless told otherwise.
DEFAULT_MODEL = "models/als_r4_i5_l0.01"
DEFAULT_MAX_MOVIE_ID = 1500


# --- the intermediate tables ---------------------------------------------------


def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """R: typed ratings of the raw movie files."""
    return ratings.ingest_movie_files(tables.movie_file_lines(spark, folder))


def probe_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Q: (movie, user) pairs of the probe blocks."""
    return blocks.ingest_probe_blocks(tables.probe_lines(spark, folder))


def labelled_probe(spark: SparkSession, folder: str) -> DataFrame:
    """P: the probe pairs with their first rating."""
    return holdout.label_probe(probe_pairs(spark, folder), movie_ratings(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """T: the ratings without any probe pair."""
    return holdout.remove_probe_pairs(movie_ratings(spark, folder), probe_pairs(spark, folder))


def stored_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of every loadable stored model."""
    return models.load_model_vectors(tables.model_metadata_lines(spark, folder), tables.model_factors(spark, folder))


def default_model_vectors(spark: SparkSession, folder: str, model_path: str = DEFAULT_MODEL) -> DataFrame:
    return models.model_vectors(stored_vectors(spark, folder), model_path)


def stored_probe(spark: SparkSession, folder: str) -> DataFrame:
    """P written once and read back, for jobs that pass over it several times."""
    return prepare.write_table(spark, labelled_probe(spark, folder), f"{new_run_dir(spark, 'labelled_probe')}/labelled_probe")


def scored_probe(spark: SparkSession, folder: str, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """S(M): labelled probe rows with the model's prediction."""
    return scoring.join_predictions(stored_probe(spark, folder), default_model_vectors(spark, folder, model_path))


def qualifying_rows(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.ingest_qualifying_blocks(tables.qualifying_lines(spark, folder))


def qualifying_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.parse_qualifying_payload(qualifying_rows(spark, folder))


# --- ingest --------------------------------------------------------------------


def ingest_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    return movie_ratings(spark, folder)


def ingest_probe_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return probe_pairs(spark, folder)


def ingest_qualifying_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_rows(spark, folder)


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.drop_header_lines(tables.movie_file_lines(spark, folder))


def forward_fill_header(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.probe_lines(spark, folder).unionByName(tables.qualifying_lines(spark, folder))
    return blocks.fill_block_headers(lines).select("file_name", "line_no", "line", F.col("movie_id").cast("int").alias("movie_id"))


def parse_qualifying_payload(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_pairs(spark, folder)


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.dedupe_ratings(movie_ratings(spark, folder))


# --- holdout split -------------------------------------------------------------


def label_probe(spark: SparkSession, folder: str) -> DataFrame:
    """P, also written as ``movie,user,rating`` text."""
    p = labelled_probe(spark, folder)
    run = new_run_dir(spark, "label_probe")
    written = prepare.write_table(spark, p, f"{run}/labelled_probe")
    text_files.write_probe_text(written, f"{run}/probe_text")
    return written


def remove_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """T, written as the training set."""
    run = new_run_dir(spark, "remove_holdout")
    return prepare.write_table(spark, prepare.sort_by_movie(training_set(spark, folder)), f"{run}/training")


def ratings_of_probed_movies(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.ratings_of_probed_movies(movie_ratings(spark, folder), labelled_probe(spark, folder))


def holdout_users_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.holdout_users_by_movie(labelled_probe(spark, folder))


def holdout_index_chunks(spark: SparkSession, folder: str, max_users: int = 100) -> DataFrame:
    return holdout.holdout_index_chunks(stored_probe(spark, folder), max_users)


def filter_movie_limit(spark: SparkSession, folder: str, max_movie_id: int = DEFAULT_MAX_MOVIE_ID) -> DataFrame:
    return holdout.filter_movie_limit(labelled_probe(spark, folder), max_movie_id)


def project_triples(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.project_triples(movie_ratings(spark, folder))


def project_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.project_pairs(labelled_probe(spark, folder))


def holdout_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.holdout_leakage_check(training_set(spark, folder), labelled_probe(spark, folder))


def holdout_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.split_counts_by_pair(movie_ratings(spark, folder), probe_pairs(spark, folder))


def unlabelled_probe_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.unlabelled_probe_pairs(probe_pairs(spark, folder), movie_ratings(spark, folder))


def duplicate_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.duplicate_rating_pairs(movie_ratings(spark, folder))


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.movie_rating_summary(movie_ratings(spark, folder))


def duplicate_probe_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return holdout.duplicate_probe_pairs(probe_pairs(spark, folder))


# --- whole preparation jobs ----------------------------------------------------


def prepare_training_data(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "prepare")
    return prepare.prepare_training_data(
        spark,
        tables.movie_file_lines(spark, folder),
        tables.probe_lines(spark, folder),
        tables.qualifying_lines(spark, folder),
        run,
    )


def filter_holdout_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store R per movie, as preparation leaves it, then filter the probed movies' files."""
    run = new_run_dir(spark, "filter_holdout")
    stored = prepare.store_ratings_by_movie(spark, movie_ratings(spark, folder), f"{run}/ratings_by_movie")
    # The probe is labelled from the stored ratings, so raw lines are parsed once, and written before those are changed.
    probe = prepare.write_table(spark, holdout.label_probe(probe_pairs(spark, folder), stored), f"{run}/labelled_probe")
    return prepare.filter_holdout_files(spark, probe, f"{run}/ratings_by_movie", run)


def compact_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "compact")
    return prepare.compact_movie_files(spark, tables.movie_file_lines(spark, folder), f"{run}/ratings")


def write_prepared(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "write_prepared")
    return text_files.write_prepared(spark, training_set(spark, folder), f"{run}/training", fmt="text", per_movie=True)


# --- models --------------------------------------------------------------------


def scan_model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return models.scan_model_metadata(tables.model_metadata_lines(spark, folder))


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    return stored_vectors(spark, folder)


def model_store_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_store_inventory(tables.model_metadata_lines(spark, folder), tables.model_factors(spark, folder))


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save every loadable stored model in the current layout and read the copies back."""
    vectors = stored_vectors(spark, folder)
    meta = models.scan_model_metadata(tables.model_metadata_lines(spark, folder))
    settings = {
        r.model_path: r
        for r in tables.model_metadata_lines(spark, folder)
        .select(
            F.regexp_replace("file_path", "/metadata/part-00000$", "").alias("model_path"),
            F.get_json_object("line", "$.paramMap.maxIter").alias("max_iter"),
            F.get_json_object("line", "$.paramMap.regParam").alias("reg_param"),
        )
        .collect()
    }
    loadable = vectors.select("model_path").distinct().join(meta, "model_path").select("model_path", "rank").collect()
    run = new_run_dir(spark, "save_model")
    copies = []
    for row in sorted(loadable, key=lambda r: r.model_path):
        s = settings.get(row.model_path)
        iters = s.max_iter if s is not None and s.max_iter else "na"
        reg = s.reg_param if s is not None and s.reg_param else "na"
        name = f"als_r{row.rank}_i{iters}_l{reg}_{models.safe_name(row.model_path.rsplit('/', 1)[-1])}"
        path = f"{run}/{name}"
        key = {"dataset_id": row.model_path, "name": name, "rank": row.rank}
        models.save_vectors(spark, models.model_vectors(vectors, row.model_path), path, row.rank, key)
        copies.append(models.read_saved_vectors(spark, path).select(F.lit(row.model_path).alias("model_path"), "kind", "id", "features"))
    if not copies:
        return spark.createDataFrame([], "model_path string, kind string, id int, features array<double>")
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def train_als(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "train_als")
    t = prepare.write_table(spark, training_set(spark, folder), f"{run}/training")
    return training.train_als(t)


def train_or_load(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "train_or_load")
    t = prepare.write_table(spark, training_set(spark, folder), f"{run}/training")
    stored = training.train_or_load(spark, t, model_store(spark), training.dataset_fingerprint(t), max_movie_id=None)
    return spark.createDataFrame([(stored.path, stored.rank, stored.loaded)], "model_path string, rank int, loaded boolean")


# --- scoring and metrics ------------------------------------------------------


def predict_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.predict_pairs(holdout.project_pairs(stored_probe(spark, folder)), default_model_vectors(spark, folder))


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return scored_probe(spark, folder)


def count_scored(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.count_scored(scored_probe(spark, folder))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rmse(scored_probe(spark, folder))


def rounded_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rounded_accuracy(scored_probe(spark, folder))


def rounded_accuracy_half_even(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rounded_accuracy(scored_probe(spark, folder), half_even=True)


def evaluate_model(spark: SparkSession, folder: str, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Metrics of one stored model; the scored rows they come from are written beside them."""
    run = new_run_dir(spark, "evaluate_model")
    vectors = default_model_vectors(spark, folder, model_path)
    scored = prepare.write_table(spark, scoring.join_predictions(stored_probe(spark, folder), vectors), f"{run}/scored")
    return prepare.write_table(spark, scoring.model_metrics(scored, vectors, model_path), f"{run}/metrics")


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    return selection.evaluate_stored_models(stored_probe(spark, folder), stored_vectors(spark, folder))


def select_stored_rank(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_stored_rank(stored_probe(spark, folder), stored_vectors(spark, folder))


def sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.sample_predictions(scored_probe(spark, folder))


def mean_rating_baseline(spark: SparkSession, folder: str) -> DataFrame:
    r = movie_ratings(spark, folder)
    q = probe_pairs(spark, folder)
    return scoring.mean_rating_baseline(holdout.remove_probe_pairs(r, q), holdout.label_probe(q, r))


def rmse_by_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    r = movie_ratings(spark, folder)
    q = probe_pairs(spark, folder)
    t = holdout.remove_probe_pairs(r, q)
    return scoring.rmse_by_user_activity(scoring.join_predictions(holdout.label_probe(q, r), default_model_vectors(spark, folder)), t)


def probe_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    dated = holdout.probe_rating_dates(probe_pairs(spark, folder), movie_ratings(spark, folder))
    return scoring.error_by_month(scoring.predict(dated, default_model_vectors(spark, folder)))


def probe_time_split_check(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "probe_time_split")
    q = prepare.write_table(spark, probe_pairs(spark, folder), f"{run}/probe_pairs")
    r, t, _ = prepare.split_ratings(spark, movie_ratings(spark, folder), q, f"{run}/ratings")
    return holdout.probe_time_split_check(holdout.probe_rating_dates(q, r), t)


def cold_start_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.cold_start_pairs(stored_probe(spark, folder), default_model_vectors(spark, folder))


def rmse_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rmse_by_movie(scored_probe(spark, folder))


def error_by_rating_value(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.error_by_rating_value(scored_probe(spark, folder))


def out_of_range_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.out_of_range_predictions(scored_probe(spark, folder))


def score_qualifying_set(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "score_qualifying")
    return qualifying.score_qualifying_set(spark, qualifying_pairs(spark, folder), default_model_vectors(spark, folder), f"{run}/predictions")


def qualifying_submission_text(spark: SparkSession, folder: str) -> DataFrame:
    """The qualifying file with a predicted rating on every pair line, also written as text."""
    t = training_set(spark, folder)
    lines = qualifying.submission_lines(tables.qualifying_lines(spark, folder), default_model_vectors(spark, folder), t)
    run = new_run_dir(spark, "submission")
    written = prepare.write_table(spark, lines, f"{run}/lines")
    qualifying.write_submission(written, f"{run}/qualifying_predictions")
    return written


def recommend_movies(spark: SparkSession, folder: str, model_path: str = DEFAULT_MODEL, n: int = 10) -> DataFrame:
    """For every user of a stored model, the unrated movies with the highest predictions."""
    return recommend.top_movies(default_model_vectors(spark, folder, model_path), movie_ratings(spark, folder), n)


def score_new_users(spark: SparkSession, folder: str, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Predictions for qualifying pairs of users without a vector, fitted from their own training ratings."""
    vectors = default_model_vectors(spark, folder, model_path)
    return new_users.score(qualifying_pairs(spark, folder), training_set(spark, folder), vectors)


def movie_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike any two movies are rated by the users they share."""
    return similarity.movie_similarity(ratings.dedupe_ratings(movie_ratings(spark, folder)))


def offset_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings predicted from movie and user offsets alone; the offsets are written beside them."""
    run = new_run_dir(spark, "offset_baseline")
    t, p = _prepared_training(spark, folder, run)
    movies, users = offsets.fit_offsets(spark, t, f"{run}/offsets")
    return offsets.predict_from_offsets(p.select("movie_id", "user_id", "line_no", "rating"), _mean_rating(t), movies, users)


def predict_from_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings predicted from the user's ratings of similar movies."""
    run = new_run_dir(spark, "similar_movies")
    t, p = _prepared_training(spark, folder, run)
    once = prepare.write_table(spark, ratings.dedupe_ratings(t), f"{run}/rated_once")
    similar = similarity.movie_similarity(once)
    return similarity.predict_from_similar_movies(p.select("movie_id", "user_id", "line_no", "rating"), once, similar)


def blend_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Withheld ratings predicted by all stored models together; weights and predictions are written."""
    run = new_run_dir(spark, "blend")
    # T is read once, for its mean, and P once, to be labelled.
    t, p = _prepared_training(spark, folder, run, ordered=False)
    vectors, mean = stored_vectors(spark, folder), _mean_rating(t)
    paths = sorted(r.model_path for r in vectors.select("model_path").distinct().collect())
    known = prepare.write_table(spark, blending.with_model_offsets(p.select("movie_id", "user_id", "rating"), vectors, paths, mean), f"{run}/known")
    weights = blending.fit_weights(known, len(paths), mean)
    spark.createDataFrame(list(zip(paths, map(float, weights))), "model_path string, weight double").write.parquet(f"{run}/weights")
    asked = qualifying_pairs(spark, folder).select("movie_id", "user_id", "rated_on", "line_no")
    return prepare.write_table(spark, blending.blended(blending.with_model_offsets(asked, vectors, paths, mean), weights, mean), f"{run}/predictions")


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model as a recommender, measured by held-out movies that users liked."""
    run = new_run_dir(spark, "evaluate_recommendations")
    t, p = _prepared_training(spark, folder, run)
    liked = prepare.write_table(spark, recommend.liked_movies(p), f"{run}/liked")
    vectors = stored_vectors(spark, folder)
    paths = sorted(r.model_path for r in vectors.select("model_path").distinct().collect())
    each = [recommend.list_quality(liked, models.model_vectors(vectors, m), t).select(F.lit(m).alias("model_path"), "*") for m in paths]
    none = spark.createDataFrame([], "model_path string, n_users long, recall double, ndcg double")
    return reduce(DataFrame.unionByName, each, none)


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's past week of ratings beside the four weeks before."""
    return bursts.rating_bursts(movie_ratings(spark, folder))


def qualifying_cold_start_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying.qualifying_cold_start_pairs(qualifying_pairs(spark, folder), default_model_vectors(spark, folder))


# --- training and rank selection ---------------------------------------------------


def _prepared_training(spark: SparkSession, folder: str, run: str, ordered: bool = True) -> tuple[DataFrame, DataFrame]:
    """T and P, from one pass over the raw lines; ``ordered`` as in ``split_ratings``."""
    q = prepare.write_table(spark, probe_pairs(spark, folder), f"{run}/probe_pairs")
    _, t, p = prepare.split_ratings(spark, movie_ratings(spark, folder), q, f"{run}/ratings", ordered)
    return t, prepare.write_table(spark, p, f"{run}/labelled_probe")


def _mean_rating(training: DataFrame) -> float | None:
    return training.agg(F.avg("rating")).first()[0]


def evaluate_rank4(spark: SparkSession, folder: str) -> DataFrame:
    """Train one rank-4 model on T and score P: ``rank, n_scored, rmse, accuracy_pct``."""
    run = new_run_dir(spark, "evaluate_rank4")
    t, p = _prepared_training(spark, folder, run)
    vectors = training.train_als(t, training.AlsSettings(rank=4)).select("kind", "id", F.col("features").cast("array<double>").alias("features"))
    return scoring.evaluate(scoring.join_predictions(p, vectors)).select(F.lit(4).alias("rank"), "n_scored", "rmse", "accuracy_pct")


def _delivered(spark: SparkSession, result: selection.SweepResult, run: str) -> DataFrame:
    """The metrics of a sweep; the chosen model's own predictions are written beside them."""
    result.predictions.write.parquet(f"{run}/predictions")
    result.metrics.write.parquet(f"{run}/metrics")
    return result.metrics


def select_rank(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "select_rank")
    t, p = _prepared_training(spark, folder, run)
    return _delivered(spark, selection.select_rank(spark, t, p, f"{run}/models", persist=False), run)


def select_rank_exhaustive(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "select_rank_exhaustive")
    t, p = _prepared_training(spark, folder, run)
    return _delivered(spark, selection.select_rank(spark, t, p, f"{run}/models", rule=selection.EXHAUSTIVE, persist=False), run)


def best_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen model's predictions for the held-out ratings; the model, its path and all metrics are stored."""
    run = new_run_dir(spark, "best_model")
    t, p = _prepared_training(spark, folder, run)
    result = selection.choose_and_record(spark, t, p, model_store(spark))
    _delivered(spark, result, run)
    predictions = spark.read.parquet(f"{run}/predictions")
    return predictions.select("movie_id", "user_id", "line_no", "rating", F.lit(result.chosen_rank).alias("rank"), "prediction")


def score_qualifying_with_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the withheld ratings with the model that an earlier run chose for this data; without one, choose it first."""
    run = new_run_dir(spark, "score_with_best")
    t, p = _prepared_training(spark, folder, run)
    store = model_store(spark)
    if selection.recorded_choice(spark, t, p, store) is None:
        selection.choose_and_record(spark, t, p, store)
    chosen = selection.recorded_choice(spark, t, p, store)
    return qualifying.score_qualifying_set(spark, qualifying_pairs(spark, folder), chosen.vectors, f"{run}/predictions")


def _prepared_files(spark: SparkSession, folder: str, run: str) -> prepare.PreparedPaths:
    """Rating files without held-out pairs and the labelled probe as text, as preparation writes them."""
    paths = prepare.PreparedPaths(f"{run}/prepared")
    t, p = _prepared_training(spark, folder, f"{run}/tables")
    text_files.write_movie_files(spark, t, paths.training_text)
    text_files.write_probe_text(p, paths.probe_text)
    return paths


def select_rank_local(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "select_rank_local")
    paths = _prepared_files(spark, folder, run)
    return _delivered(spark, selection.select_rank_from_files(spark, paths.training_text, paths.probe_text, model_store(spark), DEFAULT_MAX_MOVIE_ID), run)


def select_rank_cluster(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "select_rank_cluster")
    paths = _prepared_files(spark, folder, run)
    result = selection.select_rank_from_files(
        spark, paths.training_text, paths.probe_text, model_store(spark), DEFAULT_MAX_MOVIE_ID, cluster=True
    )
    return _delivered(spark, result, run)


# --- raw-file reports ---------------------------------------------------------


def header_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.header_name_mismatch(tables.movie_file_lines(spark, folder))


def stray_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stray_movie_files(tables.movie_file_lines(spark, folder))


def colon_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.colon_dropped_lines(tables.movie_file_lines(spark, folder))


def rating_line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file report, written as a validation output and read back."""
    run = new_run_dir(spark, "quality_report")
    return prepare.write_table(spark, quality.rating_line_quality_report(tables.movie_file_lines(spark, folder)), f"{run}/report")
