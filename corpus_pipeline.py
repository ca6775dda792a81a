"""Prepare the ``documents`` table of a folder for training, stage by stage.

Each stage takes what the one before it kept and returns the columns of
documents; the last one returns the packed pieces. Texts that are NULL or have no
letter go in the first stage, and those that a later one leaves without any
word go with it. Of equal texts one stays. An empty table gives no pieces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_id, line_dedup, near_dedup, packing, passages
from ledgerline.llm.queries import documents
from ledgerline.sources.warehouse import shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages."""
    model = language_id.learn(docs.select("doc_id", "text", "lang"))
    return language_id.accepted_documents(docs, model)


def single_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that an earlier document has."""
    return filled(line_dedup.without_repeated_lines(docs).select(*docs.columns))


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def single_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has."""
    return filled(passages.without_shared_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs)


def filled(docs: DataFrame) -> DataFrame:
    """The documents that still have a word, with ``n_chars`` of their present texts."""
    return docs.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with at most about four megabytes of texts at a time sent to a Python worker.

    Spark counts ten thousand rows, which can be any number of bytes, and both it and the
    worker keep what their largest batch took. The setting stays for the session, as the
    stage's result is computed later.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
        return stage(spark, docs, sf_dir)

    return limited


STAGES = [
    ("language", in_small_batches(known_languages)),
    ("lines", in_small_batches(single_lines)),
    ("near_duplicates", in_small_batches(single_documents)),
    ("passages", in_small_batches(single_passages)),
    ("packing", in_small_batches(packed)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read again by the next."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
