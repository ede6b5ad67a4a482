"""Readers of the raw line tables, always with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow import schemas

MOVIE_FILE_LINES = "movie_file_lines"
PROBE_LINES = "probe_lines"
QUALIFYING_LINES = "qualifying_lines"
MODEL_METADATA_LINES = "model_metadata_lines"
MODEL_FACTORS = "model_factors"

_SCHEMAS = {
    MOVIE_FILE_LINES: schemas.FILE_LINES,
    PROBE_LINES: schemas.FILE_LINES,
    QUALIFYING_LINES: schemas.FILE_LINES,
    MODEL_METADATA_LINES: schemas.MODEL_METADATA_LINES,
    MODEL_FACTORS: schemas.MODEL_FACTORS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw tables stored as ``<folder>/<name>.parquet``.

    The schema is fixed rather than inferred, so a changed file fails early
    instead of silently changing types.
    """
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def movie_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIE_FILE_LINES)


def probe_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PROBE_LINES)


def qualifying_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUALIFYING_LINES)


def model_metadata_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_METADATA_LINES)


def model_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_FACTORS)
