"""The operators applied to a folder of tables, each as a function of (spark, folder)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import bit_planes, chunk_dedup, fingerprints, language_codes, line_quality, merge_dropout, mixing, near_duplicates, ngram_model, packing, repeated_substrings
from ratingflow.llm.documents import read_documents, row_id
from ratingflow.session import new_run_dir

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
# Token ids in a training sequence.
SEQUENCE = 4096


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it passes the base rules and the line-frequency rule."""
    df = line_quality.judge(read_documents(spark, folder))
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "depleted", "removed_chars")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the byte spans that repeat elsewhere and the text that stays without them."""
    df = chunk_dedup.cut_repeats(read_documents(spark, folder))
    removed = F.expr("aggregate(removed, 0L, (n, x) -> n + x.stop - x.start)")
    return df.select("row.doc_id", F.octet_length("row.text").cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed", F.col("kept_text").alias("text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, named by the least doc_id in it."""
    docs = read_documents(spark, folder)
    classes = near_duplicates.near_duplicates(docs).dropDuplicates(["uid"])
    rows = docs.select(row_id().alias("uid"), "doc_id").join(classes, "uid")
    heads = rows.groupBy("class_uid").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(heads, "class_uid").select("doc_id", "class_id", "class_size")


def varied_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document with one in ten merges dropped, and whether they decode to its text."""
    model = tokenizer_path(PIECES, tokenizers)
    df = merge_dropout.decode(merge_dropout.encode(read_documents(spark, folder), model), model)
    return df.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.expr("decoded <=> row.text").alias("restored"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted domain probabilities of every document, its rate in a mix of the target shares, and how far each domain stays from its target."""
    df = mixing.mixed_rates(read_documents(spark, folder), read_labels(spark, folder))
    return df.select("doc_id", "tokens", *[F.get("p", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(mixing.DOMAINS)], "rate", *[F.get("gaps", F.lit(k)).alias(f"gap_{d}") for k, d in enumerate(mixing.DOMAINS)])


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document written as bit planes, and their places and checksums as read back from the files."""
    out = new_run_dir(spark, "token-files")
    bit_planes.write_ids(read_documents(spark, folder), tokenizer_path(WORDS, tokenizers), out)
    return bit_planes.read_ids(spark, out)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them take no part in learning."""
    docs = read_documents(spark, folder).withColumn("held_out", language_codes.held_out(3, 1))
    return language_codes.identify(docs, language_codes.fit(docs.where("not held_out and doc_id is not null")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of word sequences; a seventh of the documents take no part in learning."""
    docs = read_documents(spark, folder).withColumn("held_out", language_codes.held_out(7, 2))
    return ngram_model.score(docs, ngram_model.fit(docs.where("not held_out"), new_run_dir(spark, "ngram-model")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    return fingerprints.compare_with_edited(read_documents(spark, folder))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the bytes that repeated strings of 200 bytes cover."""
    return repeated_substrings.without_repeats(read_documents(spark, folder), new_run_dir(spark, "repeated-substrings"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of every document's ids and their places in as few training sequences as possible."""
    pieces = packing.cut(read_documents(spark, folder).select("doc_id", "text"), tokenizer_path(WORDS, tokenizers), SEQUENCE, new_run_dir(spark, "pieces"))
    narrow = pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "nth")
    return packing.pack(narrow, SEQUENCE)
