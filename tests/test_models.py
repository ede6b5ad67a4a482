import os

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from ratingflow.plans import jobs, training
from ratingflow.sources import models, tables


def test_metadata_and_inventory(spark, small):
    meta = {r.model_path: r for r in jobs.scan_model_metadata(spark, small).collect()}
    truncated = [p for p, r in meta.items() if r["class"] is None]
    assert len(truncated) == 1 and meta[truncated[0]].rank is None
    for r in meta.values():
        if r["class"] and r["class"].endswith("ALSModel"):
            assert r.version is None
    inv = {r.model_path: r for r in jobs.model_store_inventory(spark, small).collect()}
    assert not inv[truncated[0]].loadable
    loadable = {p for p, r in inv.items() if r.loadable}
    assert loadable == {r.model_path for r in jobs.load_model(spark, small).select("model_path").distinct().collect()}


def test_older_layout_swaps_sides(spark, small):
    vectors = jobs.load_model(spark, small)
    factors = tables.model_factors(spark, small)
    older = factors.where("side = 'data/user'").select("model_path", F.col("id").cast("int").alias("id")).limit(5).collect()
    for row in older:
        kinds = vectors.where((F.col("model_path") == row.model_path) & (F.col("id") == row.id)).select("kind").collect()
        assert "movie" in {k.kind for k in kinds}


def test_saved_copy_reloads_unchanged(spark, small):
    original = jobs.load_model(spark, small)
    copies = jobs.save_model(spark, small)
    a = sorted((r.model_path, r.kind, r.id, tuple(r.features)) for r in original.collect())
    b = sorted((r.model_path, r.kind, r.id, tuple(r.features)) for r in copies.collect())
    assert a == b


def test_saved_layout_loads_as_als_model(spark, tmp_path):
    vectors = spark.createDataFrame(
        [("movie", 1, [1.0, 0.5]), ("user", 7, [2.0, 2.0])], "kind string, id int, features array<double>"
    )
    path = str(tmp_path / "m")
    models.save_vectors(spark, vectors, path, 2, {"dataset_id": "x"})
    model = ALSModel.load(path)
    assert model.rank == 2
    pred = model.transform(spark.createDataFrame([(7, 1)], "user_id int, movie_id int")).first().prediction
    assert pred == pytest.approx(3.0)
    assert os.path.isdir(os.path.join(path, models.MARKER))


def test_train_or_load_reuses_only_complete_models(spark, tmp_path):
    rows = [(m, u, float(1 + (m * u) % 5)) for m in range(1, 8) for u in range(1, 30)]
    t = spark.createDataFrame(rows, "movie_id int, user_id int, rating double")
    store = str(tmp_path / "store")
    settings = training.AlsSettings(rank=2, num_blocks=2)
    # a save that stopped before its marker: same settings, no completion marker
    training.fit_als(t, settings).write().save(f"{store}/interrupted")
    first = training.train_or_load(spark, t, store, "data-1", settings)
    assert not first.loaded
    again = training.train_or_load(spark, t, store, "data-1", settings)
    assert again.loaded and again.path == first.path
    a = sorted((r.kind, r.id, tuple(r.features)) for r in first.vectors.collect())
    b = sorted((r.kind, r.id, tuple(r.features)) for r in again.vectors.collect())
    assert a == b
    other = training.train_or_load(spark, t, store, "data-2", settings)
    assert not other.loaded
    other_rank = training.train_or_load(spark, t, store, "data-1", training.AlsSettings(rank=3, num_blocks=2))
    assert not other_rank.loaded


def test_als_fits_its_training_rows(spark, small):
    t = jobs.training_set(spark, small)
    vectors = training.train_als(t, training.AlsSettings(rank=4))
    ids = {(r.kind, r.id) for r in vectors.select("kind", "id").collect()}
    expect = {("movie", r.movie_id) for r in t.select("movie_id").distinct().collect()}
    expect |= {("user", r.user_id) for r in t.select("user_id").distinct().collect()}
    assert ids == expect
    from ratingflow.operators import scoring

    v = vectors.select("kind", "id", F.col("features").cast("array<double>").alias("features"))
    fit = scoring.rmse(scoring.join_predictions(t.withColumn("line_no", F.col("line_no")), v)).first().rmse
    mean = t.agg(F.avg("rating")).first()[0]
    base = t.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert fit < base
