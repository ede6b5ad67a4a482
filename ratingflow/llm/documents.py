"""Reading documents and giving every row an identity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def row_id() -> Column:
    """A 64-bit identity of a document row: equal only for equal ids with equal texts.

    Rows whose ``doc_id`` is null or repeated keep apart as long as their
    texts differ, and repeated rows share one identity and so one result.
    """
    return F.xxhash64("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """Every row as (``uid``, ``row``), so that no column of the input can clash with later ones."""
    return docs.select(row_id().alias("uid"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The input columns of packed rows again, in order, with some of them replaced."""
    return df.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])
