"""One prediction from several stored models, weighted by how well they explain known ratings together."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import keyed_join
from ratingflow.operators.scoring import dot


def with_model_offsets(pairs: DataFrame, vectors: DataFrame, models: list[str], mean: float | None) -> DataFrame:
    """``pairs`` with ``offsets``: for each model its prediction less the mean, or 0 where it lacks a vector.

    The vectors of one movie or user are brought together first, so that pairs are
    joined once to the movies and once to the users, whatever the number of models.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("model_path", "features")))
    grouped = vectors.groupBy("kind", "id").agg(entries.alias("of"))
    columns = pairs.columns
    for kind in ("movie", "user"):
        side = grouped.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("of").alias(f"_{kind}"))
        pairs = keyed_join(pairs, side, f"{kind}_id", "left")
    offsets = [F.coalesce(dot(F.col("_movie")[m], F.col("_user")[m]) - F.lit(mean), F.lit(0.0)) for m in models]
    return pairs.select(*columns, F.array(*offsets).cast("array<double>").alias("offsets"))


def fit_weights(known: DataFrame, n_models: int, mean: float | None, penalty: float = 0.01) -> np.ndarray:
    """Weights that minimise the squared errors over ``known`` (``rating``, ``offsets``), plus ``penalty`` times its rows times the squared weights.

    Tasks add up products of offsets; only one small matrix, models by models, comes back.
    """

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_models + 1, n_models + 1))
        for batch in batches:
            rows = np.column_stack([batch.column(1).flatten().to_numpy().reshape(batch.num_rows, n_models), batch.column(0).to_numpy()])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "value"])

    n = known.count()
    if not n or not n_models:
        return np.zeros(n_models)
    sums = known.select((F.col("rating") - F.lit(mean)).alias("target"), "offsets").mapInArrow(products, "i long, j long, value double")
    system = np.zeros((n_models + 1, n_models + 1))
    for r in sums.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        system[r.i, r.j] = r.value
    return np.linalg.solve(system[:-1, :-1] + penalty * n * np.eye(n_models), system[:-1, -1])


def blended(rows: DataFrame, weights: np.ndarray, mean: float | None) -> DataFrame:
    """Rows with ``offsets`` replaced by the blend's unclamped ``prediction``."""
    parts = [F.col("offsets")[i] * float(w) for i, w in enumerate(weights)]
    return rows.withColumn("prediction", sum(parts, F.lit(mean).cast("double"))).drop("offsets")
