"""Write documents as packed token-id matrices for a training loader.

Each task packs the documents it reads, pool by pool, so nothing is shuffled
and a lost task is simply run again. Within a pool, pieces are placed longest
first, each into the sequence with the least room that still takes it; a
segment tree over the free room of all open sequences finds it in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.packing import cut, with_end
from ledgerline.llm.tokens import PART, vocabulary, word_tokens
from ledgerline.llm.words import slices


class Rooms:
    """Open sequences by free room: a segment tree that counts them over rooms 0 to ``capacity``."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int, step: int = 1) -> None:
        if step > 0:
            self.open[room].append(sequence)
        node = room + self.leaves
        while node:
            self.tree[node] += step
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with ``least`` room, as (room, sequence)."""
        node = least + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        self.add(room, sequence, -1)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence, in the order they were placed."""
    rooms, sequences = Rooms(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room, sequence = rooms.take(need) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > need:
            rooms.add(room - need, sequence)
    return sequences


def packed_matrices(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, end_id: int = 1, pad_id: int = 0, pool_tokens: int = 1 << 21, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per packed sequence, ready to be read as a row of a matrix.

    ``input_ids`` and ``position_ids`` hold ``capacity`` little-endian 16-bit
    numbers; positions restart at 0 with each piece. ``cu_seqlens`` has the
    bounds of the pieces, ``doc_ids`` and ``starts`` say which document each
    comes from and how many of its ids come before, so :func:`unpack` returns
    every document's ids. Longer documents are cut, nothing is dropped. NULL
    texts count as empty (just the end id); NULL and repeated ids are kept.
    Tasks pack ``pool_tokens`` ids at a time, which bounds their memory. An id
    beyond 16 bits is an error.
    """
    source = texts(docs, id_column, text_column)
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))
    schema = fields(source, sequence_id=LongType(), input_ids=BinaryType(), position_ids=BinaryType(), cu_seqlens=ArrayType(IntegerType()), doc_ids=ArrayType(source.schema["doc_id"].dataType), starts=ArrayType(LongType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(broadcast.value)
        number = TaskContext.get().partitionId() << 33
        pool: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        for batch in slices(batches, size=PART):
            pool.append((*with_end(*tokens.encode(batch.column("text")), end_id), batch.column("doc_id")))
            if sum(len(x[0]) for x in pool) >= pool_tokens:
                yield from packed(pool, number)
                number += 1 << 20
                pool = []
        if pool:
            yield from packed(pool, number)

    def packed(pool: list[tuple[np.ndarray, np.ndarray, pa.Array]], number: int) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([x[0] for x in pool])
        if ids.max(initial=0) > 0xFFFF:
            raise ValueError(f"token id {ids.max()} doesn't fit 16 bits")
        ids = ids.astype("<u2")
        bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x[1]) for x in pool]))))
        owners = pa.concat_arrays([x[2] for x in pool])
        text, piece, length = cut(bounds, capacity)
        start = piece * capacity
        first = bounds[text] + start
        sequences = best_fit_decreasing(length, capacity)
        order = np.concatenate(sequences)
        row_ends = np.cumsum([len(x) for x in sequences])
        ramp = np.arange(capacity, dtype="<u2")
        rows = []
        for pieces in sequences:
            row, positions, at, seams = np.full(capacity, pad_id, "<u2"), np.zeros(capacity, "<u2"), 0, [0]
            for p in pieces:
                n = int(length[p])
                row[at : at + n] = ids[first[p] : first[p] + n]
                positions[at : at + n] = ramp[:n]
                at += n
                seams.append(at)
            rows.append((row.tobytes(), positions.tobytes(), seams))
        lists = np.concatenate(([0], row_ends)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(number + np.arange(len(rows))),
                pa.array([r[0] for r in rows], pa.binary()),
                pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.list_(pa.int32())),
                pa.ListArray.from_arrays(pa.array(lists), owners.take(pa.array(text[order]))),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(start[order])),
            ],
            names=schema.names,
        )

    return source.mapInArrow(pack, schema)


def unpack(row: dict) -> Iterator[tuple[object, int, np.ndarray]]:
    """The pieces of a packed row: document id, start within the document, ids."""
    ids = np.frombuffer(row["input_ids"], "<u2")
    for doc_id, start, a, b in zip(row["doc_ids"], row["starts"], row["cu_seqlens"], row["cu_seqlens"][1:]):
        yield doc_id, start, ids[a:b]
