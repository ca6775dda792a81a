"""Pack tokenised documents into as few fixed-size training sequences as possible.

Only lengths matter for the packing, so the texts are tokenised where they
are read and nothing but one narrow row per piece is shuffled. The packing is
planned from the number of pieces per length
(:mod:`ledgerline.llm.packing_plan`); pieces find their places by their
position in the order of lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.packing_plan import Plan
from ledgerline.llm.tokens import PART, vocabulary, word_tokens
from ledgerline.llm.words import ragged, slices
from ledgerline.operators.keys import dense_key


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind the ids of each text."""
    lengths = np.diff(bounds)
    out = np.full(len(ids) + len(lengths), end_id, np.uint32)
    after = bounds + np.arange(len(bounds))
    out[ragged(after[:-1], lengths)] = ids
    return out, after


def cut(bounds: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``capacity`` ids: each one's text, number within the text, and length."""
    lengths = np.diff(bounds)
    pieces = -(-lengths // capacity)
    text = np.repeat(np.arange(len(lengths)), pieces)
    piece = ragged(np.zeros(len(pieces), np.int64), pieces)
    return text, piece, np.minimum(capacity, lengths[text] - piece * capacity)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32.

    A document's ids are those of its whole text, then ``end_id``; only longer
    ones are cut. A NULL text counts as empty and has just the end id.
    """
    source = texts(docs, id_column, text_column)
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(broadcast.value)
        for batch in slices(batches, size=PART):
            ids, bounds = with_end(*tokens.encode(batch.column("text")), end_id)
            text, piece, length = cut(bounds, capacity)
            start = piece * capacity
            first = (bounds[text] + start).tolist()
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(first, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return source.mapInArrow(tokenise, fields(source, "doc_id", piece=IntegerType(), start=LongType(), length=LongType(), ids_crc32=LongType()))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give each piece of :func:`token_pieces` a sequence_id and an offset in it.

    Sequences hold at most ``capacity`` ids, without gaps from offset 0 on.
    Rows with a NULL or repeated id are packed like any other; an empty table
    gives no sequences.
    """
    pieces = token_pieces(docs, tokenizer_dir, capacity, end_id, id_column, text_column).checkpoint()
    ranked = dense_key(pieces, [F.col(c).desc() if c == "length" else F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")], "position")
    # At most ``capacity`` rows, however large the corpus is.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    schema = fields(ranked, *pieces.columns, sequence_id=LongType(), offset=LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column("position").to_numpy() - 1, batch.column("length").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(place, schema)
