"""Remove passages of lines that an earlier document, or an earlier part of it, has too.

Every three consecutive lines form a window. A window that occurs more than
once in the corpus stays where it occurs first; elsewhere its lines go. As
windows overlap, the lines of a longer repeated passage are all covered, and
each is removed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.words import GOLDEN, SPACE, U64, mix, ragged, shingles, slices, span_hashes, utf8

WINDOW = 3


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lines, whether each has a word, and their bounds by text."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, bounds)
    count = np.diff(before) + 1
    of_text = np.concatenate(([0], np.cumsum(count)))
    starts = np.empty(of_text[-1], np.int64)
    ends = np.empty(of_text[-1], np.int64)
    inner = np.ones(of_text[-1], bool)
    inner[of_text[:-1]] = False
    starts[of_text[:-1]], starts[inner] = bounds[:-1], breaks + 1
    inner[:] = True
    inner[of_text[1:] - 1] = False
    ends[of_text[1:] - 1], ends[inner] = bounds[1:], breaks
    letters = np.concatenate(([0], np.cumsum(~SPACE[data])))
    return span_hashes(data, starts, ends), letters[ends] > letters[starts], of_text


def line_windows(source: DataFrame) -> DataFrame:
    """window_a, window_b, doc_id, text_hash and first line of each window with a word in it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, filled, bounds = lines(*utf8(batch.column("text")))
            keys = [shingles(x, bounds, WINDOW) for x in (hashes, mix(hashes ^ U64(GOLDEN)))]
            of_text = keys[0][1]
            text = np.repeat(np.arange(batch.num_rows), np.diff(of_text))
            line = ragged(np.zeros(batch.num_rows, np.int64), np.diff(of_text))
            words_before = np.concatenate(([0], np.cumsum(filled)))
            first = bounds[text] + line
            whole = (np.diff(bounds) >= WINDOW)[text]
            kept = np.flatnonzero(whole & (words_before[np.minimum(first + WINDOW, len(filled))] > words_before[first]))
            text = pa.array(text[kept])
            columns = [*(pa.array(k[0][kept].view(np.int64)) for k in keys), batch.column("doc_id").take(text), batch.column("text_hash").take(text), pa.array(line[kept].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["window_a", "window_b", "doc_id", "text_hash", "line"])

    kinds = source.schema["doc_id"].dataType
    return source.mapInArrow(rows, fields(source, window_a=LongType(), window_b=LongType(), doc_id=kinds, text_hash=LongType(), line=IntegerType()))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text_hash and ``removed``, the numbers (from 0) of lines to remove, for documents that have such."""
    windows = line_windows(texts(docs, id_column, text_column).withColumn("text_hash", F.xxhash64("text")))
    place = F.struct("doc_id", "text_hash", "line")
    keys = ["window_a", "window_b"]
    first = windows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first")).where("times > 1").drop("times")
    later = windows.join(first, keys).where(~place.eqNullSafe(F.col("first")))
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set("line"), lambda x: F.sequence(x, x + WINDOW - 1))))
    return later.groupBy("doc_id", "text_hash").agg(covered.alias("removed"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with later occurrences of repeated lines removed, and ``n_lines`` and ``n_removed``.

    Occurrences are ordered by id (NULL first), text and line. Texts of fewer
    than three lines, NULL texts and windows of blank lines stay as they are;
    a text may end up empty. Rows equal in id and text get equal results. A
    column of the input named like one of the two counts is replaced.
    """
    removed = repeated_lines(docs, id_column, text_column).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed")
    text = F.col(f"document.{text_column}").cast("string")
    source = docs.select(F.struct("*").alias("document"))
    match = source[f"document.{id_column}"].eqNullSafe(removed["_id"]) & (F.xxhash64(text) == removed["_hash"])
    parts = F.split(text, "\n", -1)
    kept = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("removed", i)), "\n")
    columns: dict[str, Column] = {c: F.col("document").getField(c) for c in docs.columns}
    columns[text_column] = F.when(F.col("removed").isNull(), text).otherwise(kept)
    columns["n_lines"] = F.coalesce(F.size(parts), F.lit(0))
    columns["n_removed"] = F.coalesce(F.size("removed"), F.lit(0))
    return source.join(removed, match, "left").select(*[c.alias(name) for name, c in columns.items()])
