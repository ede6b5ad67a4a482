"""A corpus made ready for training: cleaned, without duplicates, mixed to target shares and tokenised.

Each stage takes (spark, docs, folder of tables) and returns a table; all but the
last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import chunk_dedup, line_quality, merge_dropout, mixing, near_duplicates
from ratingflow.llm.documents import read_documents
from ratingflow.llm.queries import PIECES, read_labels, tokenizer_path
from ratingflow.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of their source share."""
    return line_quality.clean(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def passage_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in another place as well."""
    return chunk_dedup.deduplicated(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that predicted domains meet their target shares."""
    return mixing.mix(docs, read_labels(spark, folder))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    encoded = merge_dropout.encode(docs, tokenizer_path(PIECES))
    return encoded.select("row.*", F.col("ids").alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("passage deduplication", passage_deduplication),
    ("source mixing", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's table is written to the shared folder and read again."""
    docs, out = read_documents(spark, folder), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
