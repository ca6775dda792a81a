"""Find near-duplicate documents by one-permutation MinHash.

One hash per shingle both chooses a bin and competes to be the bin's minimum,
so a signature costs one pass over the shingles. Bins that stay empty borrow
from filled bins, chosen by a hash of the bin and the attempt, which keeps
the agreement of two signatures an unbiased estimate of the similarity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.similarity import band_hashes, similar_documents
from ledgerline.llm.words import GOLDEN, U64, mix

BANDS = 36
BAND_ROWS = 6
EMPTY = np.iinfo(np.uint64).max


def one_permutation(hashes: np.ndarray, bounds: np.ndarray, bins: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A signature of ``bins`` minima for each non-empty set."""
    texts = len(bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    at = text * bins + (((hashes >> U64(32)) * U64(bins)) >> U64(32)).astype(np.int64)
    minima = np.full(texts * bins, EMPTY, U64)
    np.minimum.at(minima, at, mix(hashes))
    filled = minima != EMPTY
    empty, attempt = np.flatnonzero(~filled), 0
    values = minima.copy()
    while len(empty):
        attempt += 1
        chosen = (mix((empty % bins + attempt * bins).astype(U64) * U64(GOLDEN)) % U64(bins)).astype(np.int64)
        source = empty - empty % bins + chosen
        done = filled[source]
        values[empty[done]] = minima[source[done]]
        empty = empty[~done]
    return values.reshape(texts, bins)


def buckets(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """With 36 bands of 6 bins, two sets of similarity 0.8 share no bucket in 2 of 100,000 cases."""
    return band_hashes(one_permutation(hashes, bounds), BAND_ROWS)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that share ``percent`` of their shingles; see :func:`similar_documents`."""
    return similar_documents(docs, buckets, shingle_words, percent, id_column, text_column)


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one of each group of near-duplicates."""
    found = near_duplicates(docs, shingle_words, percent, id_column, text_column).where("kept")
    source = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("_id"), F.xxhash64(F.col(text_column).cast("string")).alias("_hash"))
    kept = source.join(found, source["_id"].eqNullSafe(found["doc_id"]) & (source["_hash"] == found["text_hash"]), "left_semi")
    return kept.dropDuplicates(["_id", "_hash"]).select("document.*")
