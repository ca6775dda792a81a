"""Keep or drop documents by their own text and by their host's record.

Rules on a single text say which documents fail. A host whose documents fail
too often is dropped as a whole: failures are counted per host, and each
host's rate is shrunk towards the rate of all hosts with a beta prior that is
fitted to the hosts themselves, so a host with few documents isn't judged by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.documents import fields
from ledgerline.llm.words import GOLDEN, SPACE, mix, ragged, shingles, slices, span_hashes, utf8, words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more within their text, and which occurred before in it."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64), np.diff(bounds))
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(GOLDEN))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure(column: pa.Array, window: int = 5) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    data, bounds = utf8(column)
    found = words(data, bounds, fold=False)
    sums = lambda marks, at: np.diff(np.concatenate(([0], np.cumsum(marks)))[at])
    n_words = np.diff(found.bounds)
    space = SPACE[data]
    ends = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((bounds[:-1], ends + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_stops = np.searchsorted(ends, line_starts)
    next_text = bounds[np.searchsorted(bounds, line_starts, "right")]
    line_ends = np.minimum(np.append(ends, len(data))[line_stops], next_text)
    with_word = np.searchsorted(found.starts, line_ends) > np.searchsorted(found.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    of_text = np.searchsorted(line_starts, bounds)
    earlier = repeated(span_hashes(data, line_starts, line_ends), of_text)[1]
    runs, run_bounds = shingles(found.hashes, found.bounds, window)
    twice = repeated(runs, run_bounds)[0]
    first = ragged(found.bounds[:-1], np.diff(run_bounds))[twice]
    change = np.zeros(len(found.hashes) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return [n_words, sums(~space & ((data & 0xC0) != 0x80), bounds), sums(SYMBOLS[data], bounds), sums(earlier, of_text), sums(covered, found.bounds)]


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """doc_id, host and the measures of each whole text; a NULL text has no words.

    n_words and word_chars count words and their characters, n_symbols the
    characters of ``#*$%&|<>``, n_dup_lines the lines with a word that equal an
    earlier line, n_repeat_words the words in five-word windows that the text
    has twice or more.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), F.col(text_column).cast("string").alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = [pa.array(x.astype(np.int64)) for x in measure(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *counts], names=["doc_id", "host", *MEASURES])

    return source.mapInArrow(rows, fields(source, "doc_id", "host", **{m: LongType() for m in MEASURES}))


def host_verdicts(judged: DataFrame, most_failing: float = 0.5) -> DataFrame:
    """host, documents, failures, rate and host_kept, from rows with ``host`` and ``base_failed``.

    The prior's mean and weight come from the hosts by the method of moments:
    the more the hosts differ beyond chance, the less a rate is shrunk. A host
    is kept while its shrunk rate is at most ``most_failing``.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    documents, failures = F.col("documents"), F.col("failures")
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("documents").alias("documents"),
        F.sum("failures").alias("failures"),
        F.sum(failures * failures / documents).alias("squares"),
        F.sum(documents.cast("double") * documents).alias("document_squares"),
    ).first()
    mean, weight = beta_prior(total)
    shrunk = (failures + mean * weight) / (documents + weight)
    return hosts.select("host", "documents", "failures", shrunk.alias("rate"), (shrunk <= most_failing).alias("host_kept"))


def beta_prior(total: Row) -> tuple[float, float]:
    """The mean failure rate of hosts, and how many documents' evidence it weighs."""
    if not total.documents:
        return 0.0, 1.0
    mean = total.failures / total.documents
    chance = mean * (1 - mean)
    room = total.documents - total.document_squares / total.documents
    between = (total.squares - total.documents * mean * mean - (total.hosts - 1) * chance) / room if room else 0.0
    # Hosts that differ no more than by chance share one rate.
    return mean, max(1.0, chance / between - 1) if between > 1e-6 * chance else 1e6


def judge_documents(docs: DataFrame, least_words: int = 10, most_repeated: int = 20, most_failing: float = 0.5, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Measures of every document, base_failed (too short, or over ``most_repeated`` percent repeated words), host_rate and kept.

    Documents without a host are judged together, as one host. NULL and empty
    texts fail. Rows with repeated ids are judged one by one.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = text_measures(docs, id_column, text_column, host_column).withColumn("base_failed", failed).checkpoint()
    verdicts = host_verdicts(judged, most_failing).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"), "host_kept")
    joined = judged.join(verdicts, judged["host"].eqNullSafe(verdicts["_host"]), "inner")
    return joined.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "host", "host_rate")
