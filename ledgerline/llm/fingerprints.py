"""Fingerprints of documents by MinHash with many universal hash functions.

Each function maps all shingles of a text to new numbers and keeps the
smallest; the share of functions on which two texts agree estimates the
similarity of their shingle sets. A fingerprint is the text form of 128 such
minima, 16 bits of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.similarity import band_hashes, similar_documents
from ledgerline.llm.words import GOLDEN, U64, mix, shingles, slices, utf8, words

FUNCTIONS = 128
BAND_ROWS = 4
SHINGLE_WORDS = 5
FACTORS = mix(np.arange(101, 101 + FUNCTIONS, dtype=U64) * U64(GOLDEN)) | U64(1)
TERMS = mix(np.arange(501, 501 + FUNCTIONS, dtype=U64) * U64(GOLDEN))


def minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set; of an empty one, the largest number."""
    out = np.full((len(bounds) - 1, FUNCTIONS), np.iinfo(np.uint64).max, U64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for i in range(FUNCTIONS):
            out[filled, i] = np.minimum.reduceat(hashes * FACTORS[i] + TERMS[i], bounds[filled])
    return out


def signatures(column: pa.Array) -> np.ndarray:
    """The 16-bit minima of each text."""
    found = words(*utf8(column))
    return mix(minima(*shingles(found.hashes, found.bounds, SHINGLE_WORDS))).astype("<u2")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every whole text; NULL counts as empty.

    Equal texts have equal fingerprints; so have texts that differ only in
    white space or in the case of A-Z.
    """
    source = texts(docs, id_column, text_column)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [x.tobytes().hex() for x in signatures(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return source.mapInArrow(rows, fields(source, "doc_id", fingerprint=StringType()))


def similar_by_fingerprint(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of similar documents: bands of the signatures are joined, and links verified on the full sets.

    With 32 bands of 4 functions, two sets of similarity 0.8 share no band in
    1 of 20 million cases. See :func:`ledgerline.llm.similarity.similar_documents`.
    """
    return similar_documents(docs, lambda hashes, bounds: band_hashes(minima(hashes, bounds), BAND_ROWS), SHINGLE_WORDS, percent, id_column, text_column)


def with_neighbours(source: DataFrame, slices_wanted: int | None = None) -> DataFrame:
    """Rows in runs by descending doc_id, each run followed by the row after it as a ``guest``.

    The ids are cut into runs at quantiles, so the texts are shuffled once and
    no task holds more than its run. Of rows without an id, all are in the last.
    """
    n = slices_wanted or int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One number per run.
    cuts = source.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    edges = np.unique(np.array(cuts, dtype=np.int64))

    @F.arrow_udf(IntegerType())
    def run_of(ids: pa.Array) -> pa.Array:
        found = len(edges) - np.searchsorted(edges, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "left")
        return pa.array(found.astype(np.int32))

    placed = source.withColumn("run", run_of(F.col("doc_id").cast("long")))
    heads = {r["run"]: r["head"] for r in placed.select("run", "doc_id").groupBy("run").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads)
    guests = {heads[run]: order[i - 1] for i, run in enumerate(order)}

    @F.arrow_udf(ArrayType(IntegerType()))
    def runs_of(ids: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([[run, guests[i]] if i in guests else [run] for i, run in zip(ids.to_pylist(), runs.to_pylist())], pa.list_(pa.int32()))

    spread = placed.select("*", F.posexplode(runs_of("doc_id", "run")).alias("guest", "at"))
    return spread.repartition(n, "at").sortWithinPartitions("at", "guest", F.col("doc_id").desc_nulls_last(), "text").select("doc_id", "text", "guest")


def edit_response(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints respond to an edit: each text against an edited copy and against the next text.

    In the copy the last third of the characters is replaced by as many from
    the beginning of the next document, by descending id; the first follows
    the last. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the shares of functions
    that agree. Ids must be numbers; NULL texts count as empty, rows with
    equal ids follow each other by text, and a single row follows itself.
    """
    source = with_neighbours(texts(docs, id_column, text_column).withColumn("text", F.coalesce("text", F.lit(""))))
    added = dict(n_chars=LongType(), edited_sha256=StringType(), fingerprint=StringType(), edited_fingerprint=StringType(), near_edited=DoubleType(), near_next=DoubleType())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            batch = pa.concat_batches([held, batch]) if held else batch
            held = batch.slice(batch.num_rows - 1)
            own = np.flatnonzero(batch.column("guest").to_numpy()[:-1] == 0)
            if not len(own):
                continue
            values = batch.column("text").to_pylist()
            edited = [values[i][: len(values[i]) - len(values[i]) // 3] + values[i + 1][: len(values[i]) // 3] for i in own.tolist()]
            before, after = signatures(batch.column("text")), signatures(pa.array(edited, pa.string()))
            text = lambda signs: pa.array([x.tobytes().hex() for x in signs], pa.string())
            columns = [
                batch.column("doc_id").take(pa.array(own)),
                pa.array([len(values[i]) for i in own.tolist()], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                text(before[own]),
                text(after),
                pa.array((before[own] == after).mean(1)),
                pa.array((before[own] == before[own + 1]).mean(1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *added])

    return source.mapInArrow(rows, fields(source, "doc_id", **added))
