"""Fixed schemas of every table the engine reads or produces."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw inputs: one row per line of a text file.
FILE_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

MODEL_METADATA_LINES = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

MODEL_FACTORS = StructType(
    [
        StructField("model_path", StringType(), False),
        StructField("side", StringType(), False),
        StructField("id", LongType(), False),
        StructField("features", ArrayType(DoubleType()), False),
    ]
)

# Ratings (R, T): one row per kept rating line.
RATINGS = StructType(
    [
        StructField("movie_id", IntegerType(), False),
        StructField("user_id", IntegerType(), False),
        StructField("rating", DoubleType(), False),
        StructField("rated_on", DateType(), True),
        StructField("line_no", LongType(), False),
    ]
)

# Probe pairs (Q) and labelled probe (P).
PROBE_PAIRS = StructType(
    [
        StructField("movie_id", IntegerType(), False),
        StructField("user_id", IntegerType(), False),
        StructField("line_no", LongType(), False),
    ]
)

LABELLED_PROBE = StructType(
    [
        StructField("movie_id", IntegerType(), False),
        StructField("user_id", IntegerType(), False),
        StructField("rating", DoubleType(), False),
        StructField("line_no", LongType(), False),
    ]
)

QUALIFYING_ROWS = StructType(
    [
        StructField("movie_id", IntegerType(), False),
        StructField("payload", StringType(), False),
        StructField("line_no", LongType(), False),
    ]
)

# Factor vectors in the engine's own layout.
VECTORS = StructType(
    [
        StructField("model_path", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("id", IntegerType(), False),
        StructField("features", ArrayType(DoubleType()), False),
    ]
)

TRAINED_VECTORS = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("id", IntegerType(), False),
        StructField("features", ArrayType(FloatType()), False),
    ]
)

METRICS = StructType(
    [
        StructField("model_path", StringType(), True),
        StructField("rank", IntegerType(), True),
        StructField("n_scored", LongType(), False),
        StructField("rmse", DoubleType(), True),
        StructField("accuracy_pct", DoubleType(), True),
    ]
)

SWEEP = StructType(
    [
        StructField("rank", IntegerType(), False),
        StructField("n_scored", LongType(), False),
        StructField("rmse", DoubleType(), True),
        StructField("accuracy_pct", DoubleType(), True),
        StructField("chosen", BooleanType(), False),
    ]
)
