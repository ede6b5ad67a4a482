"""The model store: metadata, factor vectors, saving and lookup.

Two layouts are read.  The older one (class ``...MatrixFactorizationModel``)
keeps movie vectors under ``data/user`` and user vectors under
``data/product``; the current one (class ``...ALSModel``) keeps user vectors
under ``userFactors`` and movie vectors under ``itemFactors``.  Models are
saved in the current layout, which ``pyspark.ml.recommendation.ALSModel.load``
reads back, and a completion marker is written last, so a save that stopped
part way is never taken for a complete model.
"""

import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OLDER_CLASS_SUFFIX = "MatrixFactorizationModel"
CURRENT_CLASS_SUFFIX = "ALSModel"
CURRENT_CLASS = "org.apache.spark.ml.recommendation.ALSModel"
METADATA_SUFFIX = "/metadata/part-00000"
MARKER = "_COMPLETE"
CHOICE = "_CHOSEN"
CHOICE_SCHEMA = "choice_key string, model_path string, rank int, chosen_at bigint"

METADATA_FIELDS = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

# What a completion marker records: the model's key and where it lives.
MARKER_SCHEMA = T.StructType(
    [
        T.StructField("model_path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("max_movie_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("num_blocks", T.IntegerType()),
        T.StructField("saved_at", T.LongType()),
    ]
)


def scan_model_metadata(metadata_lines: DataFrame) -> DataFrame:
    """One row per metadata file: ``model_path, class, version, rank``.

    A line that is not a complete JSON object gives NULL fields instead of
    failing; an absent field is NULL.
    """
    first = metadata_lines.groupBy("file_path").agg(F.min(F.struct("line_no", "line")).getField("line").alias("line"))
    parsed = first.select(
        F.regexp_replace("file_path", re.escape(METADATA_SUFFIX) + "$", "").alias("model_path"),
        F.from_json("line", METADATA_FIELDS).alias("m"),
    )
    return parsed.select("model_path", "m.class", "m.version", "m.rank")


def _kind(cls, side):
    older = cls.endswith(OLDER_CLASS_SUFFIX)
    current = cls.endswith(CURRENT_CLASS_SUFFIX)
    return (
        F.when(older & (side == "data/user"), F.lit("movie"))
        .when(older & (side == "data/product"), F.lit("user"))
        .when(current & (side == "itemFactors"), F.lit("movie"))
        .when(current & (side == "userFactors"), F.lit("user"))
    )


def load_model_vectors(metadata_lines: DataFrame, factors: DataFrame) -> DataFrame:
    """Vectors of every loadable stored model: ``model_path, kind, id, features``.

    A model is loadable when its metadata parses with a class and a rank and
    it has vectors.  ``kind`` is ``movie`` or ``user``; ids and features are
    copied unchanged.
    """
    meta = scan_model_metadata(metadata_lines).where(F.col("class").isNotNull() & F.col("rank").isNotNull())
    joined = factors.join(meta.select("model_path", "class"), "model_path")
    return joined.select(
        "model_path",
        _kind(F.col("class"), F.col("side")).alias("kind"),
        F.col("id").cast("int").alias("id"),
        F.col("features").cast("array<double>").alias("features"),
    ).where(F.col("kind").isNotNull() & F.col("id").isNotNull() & F.col("features").isNotNull())


def model_vectors(vectors: DataFrame, model_path: str) -> DataFrame:
    """The vectors of one model, selected by path."""
    return vectors.where(F.col("model_path") == F.lit(model_path))


def model_store_inventory(metadata_lines: DataFrame, factors: DataFrame) -> DataFrame:
    """Every stored model with class, rank, vector counts and whether it can be loaded and reused."""
    meta = scan_model_metadata(metadata_lines)
    cls = meta.select("model_path", "class", "rank")
    counted = (
        factors.join(cls, "model_path", "left")
        .withColumn("kind", _kind(F.coalesce(F.col("class"), F.lit("")), F.col("side")))
        .groupBy("model_path")
        .agg(
            F.count_if(F.col("kind") == "movie").alias("n_movie_vectors"),
            F.count_if(F.col("kind") == "user").alias("n_user_vectors"),
            F.count_if(F.size("features") != F.col("rank")).alias("_bad_len"),
        )
    )
    paths = cls.select("model_path").unionByName(factors.select("model_path")).distinct()
    out = paths.join(cls, "model_path", "left").join(counted, "model_path", "left")
    n_movie = F.coalesce("n_movie_vectors", F.lit(0)).cast("long")
    n_user = F.coalesce("n_user_vectors", F.lit(0)).cast("long")
    loadable = (
        F.col("class").isNotNull()
        & F.col("rank").isNotNull()
        & (n_movie > 0)
        & (n_user > 0)
        & (F.coalesce("_bad_len", F.lit(0)) == 0)
    )
    return out.select(
        "model_path",
        "class",
        "rank",
        n_movie.alias("n_movie_vectors"),
        n_user.alias("n_user_vectors"),
        F.coalesce(loadable, F.lit(False)).alias("loadable"),
    )


# --- saving and finding models -------------------------------------------------


def safe_name(text: str) -> str:
    """A path-safe form of a caller's dataset id or model name."""
    return re.sub(r"[^A-Za-z0-9._-]+", "-", str(text)).strip("-") or "none"


def model_name(rank: int, max_iter: int, reg_param: float, seed: int | None = None,
               max_movie_id: int | None = None, dataset_id: str | None = None) -> str:
    """Store name built from the settings, e.g. ``als_r4_i5_l0.01_s42_m1500_<data>``."""
    parts = [f"als_r{rank}", f"i{max_iter}", f"l{reg_param:g}"]
    if seed is not None:
        parts.append(f"s{seed}")
    if max_movie_id is not None:
        parts.append(f"m{max_movie_id}")
    if dataset_id is not None:
        parts.append(safe_name(dataset_id))
    return "_".join(parts)


def _metadata_json(rank: int) -> str:
    return json.dumps(
        {
            "class": CURRENT_CLASS,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": "4.1.2",
            "uid": f"ALS_{uuid.uuid4().hex[:12]}",
            "paramMap": {"userCol": "user_id", "itemCol": "movie_id", "coldStartStrategy": "drop"},
            "defaultParamMap": {"predictionCol": "prediction", "blockSize": 4096},
            "rank": rank,
        },
        separators=(",", ":"),
    )


def write_marker(spark: SparkSession, path: str, key: dict) -> None:
    """Write the completion marker of a saved model; call it only after everything else."""
    row = {f.name: key.get(f.name) for f in MARKER_SCHEMA.fields}
    row["model_path"] = path
    row["saved_at"] = int(time.time() * 1000)
    spark.createDataFrame([row], MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/{MARKER}")


def save_factors(spark: SparkSession, vectors: DataFrame, path: str, rank: int) -> None:
    """Write ``kind, id, features`` vectors in the current layout, without a completion marker.

    Writes the metadata, ``userFactors`` and ``itemFactors`` (ids as INT,
    features in single precision, as ALS keeps them).
    """
    spark.createDataFrame([(_metadata_json(rank),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    for kind, folder in (("user", "userFactors"), ("movie", "itemFactors")):
        (
            vectors.where(F.col("kind") == kind)
            .select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))
            .write.mode("overwrite")
            .parquet(f"{path}/{folder}")
        )


def save_vectors(spark: SparkSession, vectors: DataFrame, path: str, rank: int, key: dict) -> None:
    """Save ``kind, id, features`` vectors as a current-layout model at ``path``, the completion marker last."""
    save_factors(spark, vectors, path, rank)
    write_marker(spark, path, dict(key, rank=rank))


def read_saved_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Vectors of a model saved in the current layout: ``kind, id, features`` (double)."""
    users = spark.read.parquet(f"{path}/userFactors").select(F.lit("user").alias("kind"), "id", "features")
    movies = spark.read.parquet(f"{path}/itemFactors").select(F.lit("movie").alias("kind"), "id", "features")
    return users.unionByName(movies).select("kind", F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))


def _records(spark: SparkSession, store_dir: str, name: str, schema: T.StructType | str) -> DataFrame:
    """All records of that name in a store's folders (empty when there are none)."""
    try:
        records = spark.read.schema(schema).json(f"{store_dir.rstrip('/')}/*/{name}")
        records.schema  # resolves the path; raises when nothing matches
        return records
    except Exception as err:  # the store is new or holds no such record
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def complete_models(spark: SparkSession, store_dir: str) -> DataFrame:
    """The markers of every complete model in a store."""
    return _records(spark, store_dir, MARKER, MARKER_SCHEMA)


def record_choice(spark: SparkSession, store_dir: str, choice_key: str, model_path: str, rank: int) -> None:
    """Record in the store which model was chosen for the data and settings that ``choice_key`` names."""
    row = (choice_key, model_path, rank, int(time.time() * 1000))
    spark.createDataFrame([row], CHOICE_SCHEMA).coalesce(1).write.json(f"{store_dir.rstrip('/')}/choice-{uuid.uuid4().hex}/{CHOICE}")


def find_choice(spark: SparkSession, store_dir: str, choice_key: str) -> dict | None:
    """The newest choice for ``choice_key`` whose model is still complete in the store, else None."""
    chosen = _records(spark, store_dir, CHOICE, CHOICE_SCHEMA).where(F.col("choice_key") == choice_key)
    kept = chosen.join(complete_models(spark, store_dir).select("model_path"), "model_path", "left_semi")
    row = kept.orderBy(F.desc("chosen_at")).first()
    return row and row.asDict()


def find_complete(spark: SparkSession, store_dir: str, key: dict) -> str | None:
    """Path of a complete stored model whose marker matches ``key`` exactly, else None."""
    markers = complete_models(spark, store_dir)
    cond = F.lit(True)
    for name in ("dataset_id", "max_movie_id", "rank", "max_iter", "reg_param", "seed"):
        value = key.get(name)
        cond = cond & (F.col(name).isNull() if value is None else (F.col(name) == F.lit(value)))
    hit = markers.where(cond & F.col("dataset_id").isNotNull()).orderBy(F.col("saved_at").desc()).select("model_path").limit(1).collect()
    return hit[0].model_path if hit else None
