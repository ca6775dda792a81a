"""Mine hard negatives: rows of another label that are nearly as similar as a positive.

Scores are inner products of whole numbers, so they are exact and ties are
real. Most pairs never get one: each vector is rotated and stored as one-bit
codes, with the alignment of the vector and its code. A code of what the
codes before it leave over, after a further rotation, follows each time. Bit
counts then estimate an inner product, and by the Cauchy-Schwarz inequality the
norm of what is left over limits the error. A pair is scored only if its
interval allows it among the wanted ones, so no result depends on chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerline.llm.documents import fields

CODES = 6
PLANES = 8
#: Rows and anchors that meet in one task.
BLOCK = 4096
#: Whole numbers up to here are exact as floating-point numbers.
EXACT = 2.0**53
LONG = np.iinfo(np.int64)


def rotate(vectors: np.ndarray, turn: int) -> np.ndarray:
    """A fixed rotation: random signs, then a Walsh-Hadamard transform. The last axis is a power of two."""
    rows, size = vectors.shape
    out, step = vectors * np.random.default_rng([size, turn]).choice([-1.0, 1.0], size), 1
    while step < size:
        pairs = out.reshape(rows, -1, 2, step)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        step *= 2
    return out.reshape(rows, size) / np.sqrt(size)


def bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    return np.packbits(flags, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each vector (row, code, word), and its alignments with them and the norm of the rest."""
    rest, size = vectors, vectors.shape[1]
    codes = np.empty((len(vectors), CODES, size // 64), np.uint64)
    aligned = np.empty((len(vectors), CODES + 1))
    for i in range(CODES):
        rest = rotate(rest, i)
        codes[:, i] = bits(rest >= 0)
        aligned[:, i] = np.abs(rest).sum(1) / np.sqrt(size)
        rest = rest - np.where(rest >= 0, 1.0, -1.0) * aligned[:, i : i + 1] / np.sqrt(size)
    aligned[:, CODES] = np.linalg.norm(rest, axis=1)
    return codes, aligned


class Queries:
    """Anchors' rotated vectors, rounded to ``PLANES`` bits and cut into bit planes."""

    def __init__(self, vectors: np.ndarray) -> None:
        rows, size = vectors.shape
        self.norm = np.linalg.norm(vectors, axis=1)
        self.planes = np.empty((rows, CODES, PLANES, size // 64), np.uint64)
        self.low, self.step, self.total, self.lost = np.empty((4, rows, CODES))
        rest = vectors
        for i in range(CODES):
            rest = rotate(rest, i)
            low = rest.min(1, keepdims=True)
            step = np.maximum(np.ptp(rest, axis=1, keepdims=True) / (2**PLANES - 1), 1e-12)
            level = np.rint((rest - low) / step).astype(np.int64)
            near = low + step * level
            self.planes[:, i] = bits((level[:, None] >> np.arange(PLANES)[:, None]) & 1)
            self.low[:, i], self.step[:, i] = low[:, 0] / np.sqrt(size), step[:, 0] / np.sqrt(size)
            self.total[:, i] = near.sum(1) / np.sqrt(size)
            self.lost[:, i] = np.linalg.norm(rest - near, axis=1)

    def intervals(self, k: int, codes: np.ndarray, aligned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that coded vectors (code, word, row) can have with anchor ``k``."""
        weights = (1 << np.arange(PLANES)).astype(np.float32)
        middle = np.zeros(codes.shape[2])
        for i in range(CODES):
            shared = np.bitwise_count(codes[i] & self.planes[k, i, :, :, None]).sum(1, dtype=np.float32)
            inside = self.low[k, i] * np.bitwise_count(codes[i]).sum(0, dtype=np.int64) + self.step[k, i] * (weights @ shared)
            middle += aligned[i] * (2 * inside - self.total[k, i])
        error = self.norm[k] * aligned[CODES] + self.lost[k] @ aligned[:CODES]
        error += 1e-9 * (self.norm[k] * aligned.sum(0) + 1)  # rounding
        return middle - error, middle + error


def scores(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; those beyond 64 bits are cut to the nearest that fits."""
    if not len(rows) or np.abs(rows).max() * np.abs(vector).max() * len(vector) < EXACT:
        return (rows @ vector).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, vector)) for row in rows]
    return np.array([min(max(x, LONG.min), LONG.max) for x in exact], np.int64)


def kth_greatest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class Block:
    """The rows of one task, ordered by id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id")
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(table.num_rows, -1)
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.vectors, self.aligned = column("numbers", np.float64), np.ascontiguousarray(column("aligned", np.float64).T)
        self.codes = np.ascontiguousarray(column("codes", np.uint64).reshape(table.num_rows, CODES, -1).transpose(1, 2, 0))

    def intervals(self, queries: Queries, k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return queries.intervals(k, self.codes[:, :, at], self.aligned[:, at])


class Anchors:
    """The anchors of one task, ready to be compared with rows."""

    def __init__(self, table: pa.Table) -> None:
        self.rows = table.drop_columns("numbers").to_pylist()
        self.vectors = np.frombuffer(b"".join(table.column("numbers").to_pylist()), np.float64).reshape(table.num_rows, -1)
        self.queries = Queries(self.vectors)


def nearest(rows: Block, anchors: Anchors, k: int) -> Iterator[tuple[int, int, int]]:
    """Each anchor's id with the ids and scores of the ``k`` most similar other rows of its label."""
    for n, anchor in enumerate(anchors.rows):
        at = np.flatnonzero((rows.labels == anchor["label"]) & (rows.ids != anchor["vec_id"]))
        low, high = rows.intervals(anchors.queries, n, at)
        at = at[high >= kth_greatest(low, k)]
        found = scores(rows.vectors[at], anchors.vectors[n])
        yield from ((anchor["vec_id"], int(rows.ids[at[i]]), int(found[i])) for i in np.argsort(-found, kind="stable")[:k])


def below(rows: Block, anchors: Anchors, k: int, least: int, most: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For each anchor and positive, the ``k`` most similar rows of other labels from ``least`` to ``most`` percent of the positive's score."""
    for n, anchor in enumerate(anchors.rows):
        at = np.flatnonzero(rows.labels != anchor["label"])
        low, high = rows.intervals(anchors.queries, n, at)
        wanted = np.zeros(len(at), bool)
        for positive in anchor["positives"]:
            floor, ceiling = least * positive["positive_score"] / 100, most * positive["positive_score"] / 100
            sure = low[(low >= floor) & (high <= ceiling)]
            wanted |= (low <= ceiling) & (high >= max(floor, kth_greatest(sure, k)))
        at = at[wanted]
        found = scores(rows.vectors[at], anchors.vectors[n])
        order = np.argsort(-found, kind="stable")
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            # Bounds are whole numbers of Python's, which can't overflow.
            inside = order[(found[order] <= most * score // 100) & (found[order] >= -(-least * score // 100))][:k]
            yield from ((anchor["vec_id"], positive["positive_id"], int(rows.ids[at[i]]), score, int(found[i])) for i in inside)


def coded(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id, label and is_anchor with ``numbers``, the vector times ``scale`` rounded down, and its codes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy()
            numbers = np.zeros((batch.num_rows, size))
            numbers[np.arange(size) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
            binary = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "is_anchor")), binary(numbers), *map(binary, encode(numbers))], names=schema.names)

    schema = fields(vectors, "vec_id", "label", "is_anchor", numbers=BinaryType(), codes=BinaryType(), aligned=BinaryType())
    return vectors.mapInArrow(rows, schema).checkpoint()


def grid(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Every block of rows with every block of anchors, as groups of two tables."""
    down, across = -(-n_rows // BLOCK), -(-n_anchors // BLOCK)
    block, every = (lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")))
    one = rows.withColumn("i", block(down)).withColumn("j", every(across)).groupBy("i", "j")
    return one.cogroup(anchors.withColumn("j", block(across)).withColumn("i", every(down)).groupBy("i", "j"))


def first_of(found: DataFrame, key: list[str], score: str, partner: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the greatest scores, ties by smaller partner, and their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), partner)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``anchors`` says which rows are searched for. A score is the inner product
    of two vectors whose components are multiplied by ``scale`` and rounded
    down. An anchor's positives are the most similar other rows of its label;
    for each, the most similar rows of other labels follow whose scores are
    ``least_percent`` to ``most_percent`` percent of the positive's. Ties go to smaller ids.

    Rows without id, label or vector, or with a component that is NULL or not
    finite, take no part; of rows that share an id, only the one with the
    smallest label and vector does. Shorter vectors count as filled up with
    zeros. An empty table, or one without anchors, gives no rows.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    source = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), F.col(vector_column).cast("array<double>").alias("vector"))
    source = source.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    source = source.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    longest = source.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = coded(source, max(64, 1 << (longest - 1).bit_length()), scale)
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    searched = rows.where("is_anchor").select("vec_id", "label", "numbers")

    def positive(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(nearest(Block(block), Anchors(asked), positives)) if block.num_rows and asked.num_rows else []
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], names=["anchor_id", "positive_id", "positive_score"])

    def negative(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(below(Block(block), Anchors(asked), negatives, least_percent, most_percent)) if block.num_rows and asked.num_rows else []
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(5)], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    close = grid(rows, searched, n_rows, n_anchors).applyInArrow(positive, "anchor_id long, positive_id long, positive_score long")
    chosen = first_of(close, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = searched.join(lists, "vec_id").checkpoint()
    hard = grid(rows, asked, n_rows, n_anchors).applyInArrow(negative, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_of(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
