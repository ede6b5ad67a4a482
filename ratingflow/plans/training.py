"""Training explicit-feedback ALS models, and reusing stored ones.

Models are kept in the layout of Spark's ``ALSModel``, with movies as its items.  Only the
rank and the number of iterations are varied; regularization is 0.01, with
no bias or centring terms, and the seed is fixed so a refit gives the same model.
"""

from dataclasses import dataclass, replace
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.factors import UserRatings, fit_vectors
from ratingflow.session import new_run_dir
from ratingflow.sources.models import find_complete, model_name, read_saved_vectors, save_factors, save_vectors


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 4
    max_iter: int = 5
    reg_param: float = 0.01
    seed: int = 42
    # The movies' equations are solved in this many tasks; learned values don't depend on it.
    num_blocks: int = 10

    def with_rank(self, rank: int) -> "AlsSettings":
        return replace(self, rank=rank)


def _fitted(training: DataFrame | UserRatings, settings: AlsSettings) -> DataFrame:
    ratings = training if isinstance(training, UserRatings) else UserRatings(training)
    return fit_vectors(ratings, settings.rank, settings.max_iter, settings.reg_param, settings.seed, settings.num_blocks)


def fit_als(training: DataFrame | UserRatings, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit a model on (movie, user, rating) rows; repeated rows count each time."""
    vectors = _fitted(training, settings)
    path = new_run_dir(vectors.sparkSession, "fitted")
    save_factors(vectors.sparkSession, vectors, path, settings.rank)
    return ALSModel.load(path)


def model_vectors(model: ALSModel) -> DataFrame:
    """A fitted model's vectors as ``kind, id, features`` (features in single precision)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    movies = model.itemFactors.select(F.lit("movie").alias("kind"), "id", "features")
    return movies.unionByName(users)


def train_als(training: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Fit a model and return its vectors: ``kind, id, features``."""
    return model_vectors(fit_als(training, settings))


def dataset_fingerprint(training: DataFrame) -> str:
    """An id of the training rows' content: row count plus an order-free hash sum.

    Equal rows give the same id however they are stored or split, so a model
    stored for them can be found again; any changed, added or removed row
    changes it.  One aggregate pass, far cheaper than a fit.
    """
    row = training.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("movie_id", "user_id", "rating").cast("decimal(20,0)")).alias("h"),
    ).first()
    return f"n{row['n']}-h{row['h'] if row['h'] is not None else 0}"


@dataclass
class StoredModel:
    path: str
    rank: int
    loaded: bool
    vectors: DataFrame


def train_or_load(
    spark: SparkSession,
    training: DataFrame | UserRatings,
    store_dir: str,
    dataset_id: str,
    settings: AlsSettings = AlsSettings(),
    max_movie_id: int | None = None,
) -> StoredModel:
    """Reuse a complete stored model with the same data and settings, else train and store one.

    The store is searched by completion markers, never by folder names, so a
    save that stopped before its marker, or a model of other data or
    settings, is never reused.  Each new model goes to a fresh folder whose
    name spells out its settings, and its marker is written last.  Vectors
    are always read back from the store, so a reload returns exactly what a
    fresh fit stored.  Several fits of the same rows can share one ``UserRatings``.
    """
    key = {
        "dataset_id": dataset_id,
        "max_movie_id": max_movie_id,
        "rank": settings.rank,
        "max_iter": settings.max_iter,
        "reg_param": settings.reg_param,
        "seed": settings.seed,
        "num_blocks": settings.num_blocks,
    }
    found = find_complete(spark, store_dir, key)
    if found is not None:
        return StoredModel(found, settings.rank, True, read_saved_vectors(spark, found))
    name = model_name(settings.rank, settings.max_iter, settings.reg_param, settings.seed, max_movie_id, dataset_id)
    path = f"{store_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    save_vectors(spark, _fitted(training, settings), path, settings.rank, dict(key, name=name))
    return StoredModel(path, settings.rank, False, read_saved_vectors(spark, path))
