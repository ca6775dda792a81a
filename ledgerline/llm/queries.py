"""The operators on the ``documents`` table of a folder, with their usual settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, fingerprints, host_quality, language_id, language_model, line_dedup, near_dedup, packing, passages, piece_sampling, token_output


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def share(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that a document's id decides."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def line_dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many lines went."""
    return line_dedup.without_repeated_lines(documents(spark, source_dir).select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edit_response(documents(spark, source_dir))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles, and the one to keep."""
    return near_dedup.near_duplicates(documents(spark, source_dir), shingle_words=4).drop("text_hash")


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document under merge-dropout, and whether they decode to its text."""
    return piece_sampling.encode_pieces(documents(spark, source_dir))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.shared_passages(documents(spark, source_dir)).drop("version")


def host_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures, its host's failure rate and whether it is kept."""
    return host_quality.judge_documents(documents(spark, source_dir))


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them."""
    return language_model.score_texts(documents(spark, source_dir), share(7) != 2)


def token_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token ids, packed into rows of equal length."""
    return token_output.packed_matrices(documents(spark, source_dir))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = documents(spark, source_dir)
    model = language_id.learn(docs.where(share(5) != 0).select("doc_id", "text", "lang"))
    return language_id.predict(docs, model).select("doc_id", (share(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which items."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.contamination(documents(spark, source_dir), benchmark).drop("text_hash", "ranges")
