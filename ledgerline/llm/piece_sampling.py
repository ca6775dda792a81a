"""Encode texts into merge-type subword pieces with merge-dropout, and decode them.

Pieces are merged in the vocabulary's order, as usual, but each merge that
comes up is skipped with a small probability, so a model sees a text in
different segmentations, also of a word that it repeats. A keyed hash of the
text, the place and the seed decides, not a random number: the same seed
gives the same pieces, also if a task is run again. Decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.tokens import TokenStore
from ledgerline.llm.words import GOLDEN, U64, mix, ragged, slices

PIECES = "piece_bpe_32k.model"
# No piece reaches over the end of a word or a line, so these parts can be merged one by one.
PARTS = re.compile(r" +[^ \n]*|[^ \n]+|\n")
# Parts of up to so many characters are merged many at once, so many to a block.
SHORT = 40
BLOCK = 1 << 15
MASK = (1 << 64) - 1
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD)
NEVER = np.iinfo(np.int64).max
_open: dict[bytes, "Pieces"] = {}


class Pieces:
    """A vocabulary of merge-type pieces, with a space where the file has its mark for one."""

    def __init__(self, definition: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.bytes = [0] * 256
        self.values: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.values.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.values.append(b"")
            else:
                piece = piece.replace("▁", " ")
                self.ids[piece] = i
                self.ranks[piece] = -model.get_score(i)
                self.values.append(piece.encode())
        self.store = TokenStore()
        self.pair_up()

    def pair_up(self) -> None:
        """Tables for merging by number: a symbol for each character, and the piece that two symbols make.

        Symbols are piece ids; characters that are no piece of their own come after these.
        """
        others = sorted({c for piece in self.ids for c in piece} - self.ids.keys())
        symbols = self.ids | {c: len(self.values) + i for i, c in enumerate(others)}
        self.unknown = len(self.values) + len(others)
        self.symbols = np.full(0x110000, self.unknown, np.int64)
        for c, symbol in symbols.items():
            if len(c) == 1:
                self.symbols[ord(c)] = symbol
        self.order = np.zeros(len(self.values), np.int64)
        self.order[list(self.ids.values())] = np.unique([self.ranks[x] for x in self.ids], return_inverse=True)[1]
        halves = ((symbols.get(x[:i]), symbols.get(x[i:]), made) for x, made in self.ids.items() for i in range(1, len(x)))
        pairs = np.array([(a * (self.unknown + 1) + b, made) for a, b, made in halves if a is not None and b is not None], np.int64).reshape(-1, 2)
        self.pairs, self.made = pairs[np.argsort(pairs[:, 0])].T.copy()

    def merge(self, part: str, key: int, dropout: int) -> list[int]:
        """The ids of a part's pieces.

        The agenda holds merges of neighbours as (rank, begin, middle, end),
        best first; ``ends`` has the end of the piece that begins at a place.
        A merge is skipped if its hash is below ``dropout``.
        """
        ends, starts = list(range(1, len(part) + 1)), list(range(-1, len(part)))
        ranks = self.ranks
        agenda = [(ranks[part[i : i + 2]], i, i + 1, i + 2) for i in range(len(part) - 1) if part[i : i + 2] in ranks]
        heapify(agenda)
        while agenda:
            _, begin, middle, end = heappop(agenda)
            if ends[begin] != middle or ends[middle] != end:
                continue
            if dropout and ((key ^ (begin * FACTORS[0] + middle * FACTORS[1] + end * FACTORS[2])) * FACTORS[3] & MASK) >> 32 < dropout:
                continue
            ends[begin], ends[middle], starts[end] = end, 0, begin
            before = starts[begin]
            if before >= 0 and (rank := ranks.get(part[before:end])) is not None:
                heappush(agenda, (rank, before, begin, end))
            if end < len(part) and (rank := ranks.get(part[begin : ends[end]])) is not None:
                heappush(agenda, (rank, begin, end, ends[end]))
        out, at = [], 0
        while at < len(part):
            piece = part[at : ends[at]]
            out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
            at = ends[at]
        return out

    def merge_short(self, points: np.ndarray, keys: np.ndarray, dropout: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`merge` for parts of one length at once: all ids, and how many each part has.

        ``points`` has a row of code points for each part. In each step every
        part makes its best merge that isn't skipped; ``agenda`` has, at the
        place where the left piece begins, the rank of each possible merge.
        """
        count, width = points.shape
        symbols = np.concatenate((self.symbols[points], np.full((count, 1), self.unknown)), 1)
        ends = np.tile(np.arange(1, width + 2), (count, 1))
        starts = ends - 2
        agenda = np.full((count, width), NEVER)
        merged = np.zeros((count, width), np.int64)

        def propose(row: np.ndarray, begin: np.ndarray, middle: np.ndarray) -> None:
            pair = symbols[row, begin] * (self.unknown + 1) + symbols[row, middle]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[at] == pair
            if dropout:
                place = begin.astype(U64) * U64(FACTORS[0]) + middle.astype(U64) * U64(FACTORS[1]) + ends[row, middle].astype(U64) * U64(FACTORS[2])
                known &= ((keys[row] ^ place) * U64(FACTORS[3])) >> U64(32) >= U64(dropout)
            made = self.made[at]
            agenda[row, begin] = np.where(known, self.order[made] * width + begin, NEVER)
            merged[row, begin] = made

        row, begin = (x.ravel() for x in np.indices((count, width)))
        propose(row, begin, begin + 1)
        row = np.arange(count)
        while len(row):
            begin = agenda[row].argmin(1)
            more = agenda[row, begin] < NEVER
            row, begin = row[more], begin[more]
            middle = ends[row, begin]
            end = ends[row, middle]
            symbols[row, begin], symbols[row, middle] = merged[row, begin], -1
            agenda[row, middle] = NEVER
            ends[row, begin], starts[row, end] = end, begin
            propose(row, begin, end)
            before = starts[row, begin]
            inner = before >= 0
            propose(row[inner], before[inner], begin[inner])
        left = symbols[:, :width]
        whole = left < len(self.values)
        spelled = points[~whole]
        sizes = (left >= 0).astype(np.int64)
        sizes[~whole] += (spelled > 0x7F).astype(np.int64) + (spelled > 0x7FF) + (spelled > 0xFFFF)
        places = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
        ids = np.empty(sizes.sum(), np.uint32)
        whole &= left >= 0
        ids[places[whole]] = left[whole]
        spelling = spelled.astype("<u4").tobytes().decode("utf-32-le").encode()
        rest = left >= len(self.values)
        ids[ragged(places[rest], sizes[rest])] = np.array(self.bytes, np.uint32)[np.frombuffer(spelling, np.uint8)]
        return ids, sizes.sum(1)

    def merge_all(self, parts: list[str], keys: np.ndarray, dropout: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after the other, and how many each has."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        first = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        found = []
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if parts else []:
            width = int(lengths[group[0]])
            for at in range(0, len(group), BLOCK):
                block = group[at : at + BLOCK]
                if width <= SHORT:
                    found.append((block, *self.merge_short(points[first[block, None] + np.arange(width)], keys[block], dropout)))
                else:
                    ids = [self.merge(parts[i], int(keys[i]), dropout) for i in block]
                    found.append((block, np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids])))
        sizes = np.zeros(len(parts), np.int64)
        for block, _, size in found:
            sizes[block] = size
        places = np.cumsum(sizes) - sizes
        out = np.empty(sizes.sum(), np.uint32)
        for block, ids, size in found:
            out[ragged(places[block], size)] = ids
        return out, sizes

    def encode(self, values: list[str], seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their bounds by text; with dropout, every part of a text has draws of its own."""
        parts = [PARTS.findall(" " + value) if value else [] for value in values]
        if not (share := int(dropout * (1 << 32))):
            return self.store.look_up(parts, lambda new: self.merge_all(new, np.zeros(len(new), U64), 0))
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in parts], dtype=np.int64)))
        count = np.diff(bounds)
        texts = np.array([xxhash.xxh64_intdigest(value, seed) for value in values], U64)
        place = ragged(np.zeros(len(values), np.int64), count).astype(U64)
        ids, sizes = self.merge_all([part for x in parts for part in x], mix(np.repeat(texts, count) + place * U64(GOLDEN)), share)
        return ids, np.concatenate(([0], np.cumsum(sizes)))[bounds]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.values.__getitem__, ids))[1:].decode("utf-8", "replace")


def pieces(definition: bytes) -> Pieces:
    """This worker's vocabulary, opened once; its store holds the usual segmentations."""
    if definition not in _open:
        _open.clear()
        _open[definition] = Pieces(definition)
    return _open[definition]


def vocabulary(folder: str | None = None, name: str = PIECES) -> bytes:
    """A vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, seed: int = 1, dropout: float = 0.1, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and piece_ids of every whole text, and ``lossless``: whether they decode to it.

    NULL stays NULL, an empty text has no pieces. Equal texts get equal
    pieces for one seed; other seeds give other segmentations. Without
    dropout the pieces are the vocabulary's usual ones.
    """
    source = texts(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(shared.value)
        for batch in slices(batches):
            values = batch.column("text").to_pylist()
            ids, bounds = known.encode([x or "" for x in values], seed, dropout)
            flat, ends = ids.tolist(), bounds.tolist()
            lossless = [None if x is None else known.decode(flat[a:b]) == x for x, a, b in zip(values, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=pa.array([x is None for x in values]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(lossless, pa.bool_())], names=["doc_id", "piece_ids", "lossless"])

    return source.mapInArrow(rows, fields(source, "doc_id", piece_ids=ArrayType(IntegerType()), lossless=BooleanType()))


def decode_pieces(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The frame with ``text`` restored from ``piece_ids``; NULL stays NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))

    @F.arrow_udf(StringType())
    def restore(ids: pa.Array) -> pa.Array:
        known = pieces(shared.value)
        flat = ids.flatten().to_pylist()
        out, at = [], 0
        for n in pc.list_value_length(ids).to_pylist():
            out.append(None if n is None else known.decode(flat[at : at + n]))
            at += n or 0
        return pa.array(out, pa.string())

    return encoded.withColumn("text", restore("piece_ids"))
