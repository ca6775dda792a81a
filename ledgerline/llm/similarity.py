"""Link documents whose sets of word shingles overlap, from sketches to groups.

Any sketch that turns a set into a list of buckets can be used; similar sets
must share at least one bucket with near certainty. Sets that are equal are
merged first, so copies cost nothing. Within a bucket, candidates form stars:
one document is compared with all others, which keeps their number linear.
Links are confirmed on the full sets. Where a bucket then still holds documents
of different groups, those outside its largest group are compared with all the
others, so no link is lost to the stars.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from ledgerline.llm.components import connected
from ledgerline.llm.documents import fields, texts
from ledgerline.llm.words import GOLDEN, U64, mix, shingles, slices, utf8, words

SWEEP = 1 << 20
Sketch = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and their bounds by text."""
    found = words(*utf8(column))
    hashes, bounds = shingles(found.hashes, found.bounds, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(x) for x in sets])))


def digests(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two numbers for each set, equal for equal sets."""
    sums = [np.concatenate((np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(salt))))) for salt in (GOLDEN, 0x5851F42D4C957F2D)]
    return [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One bucket per band of ``rows`` values; buckets of different bands never meet."""
    bands = signature.reshape(len(signature), -1, rows)
    factors = mix(np.arange(1, rows + 1, dtype=U64)) | U64(1)
    return mix((bands * factors).sum(2, dtype=U64) + mix(np.arange(11, 11 + bands.shape[1], dtype=U64)))


def sketches(docs: DataFrame, size: int, sketch: Sketch) -> DataFrame:
    """row, doc_id, text_hash, n_shingles, digest_a, digest_b, buckets of each document; checkpointed."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            filled = np.flatnonzero(np.diff(bounds))
            buckets = sketch(hashes, np.append(bounds[:-1][filled], len(hashes))) if len(filled) else np.zeros((0, 1), U64)
            count = np.zeros(len(bounds), np.int32)
            count[filled + 1] = buckets.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(count, dtype=np.int32)), pa.array(buckets.ravel().view(np.int64)))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(bounds)), *map(pa.array, digests(hashes, bounds)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_shingles", "digest_a", "digest_b", "buckets"])

    source = docs.withColumn("text_hash", F.xxhash64("text"))
    schema = fields(source, "doc_id", "text_hash", n_shingles=LongType(), digest_a=LongType(), digest_b=LongType(), buckets=ArrayType(LongType()))
    return source.mapInArrow(rows, schema).select(F.monotonically_increasing_id().alias("row"), "*").checkpoint()


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``row`` and ``shingles`` (the whole set) of the wanted documents; checkpointed."""
    source = docs.withColumn("text_hash", F.xxhash64("text"))
    match = source["doc_id"].eqNullSafe(wanted["doc_id"]) & (source["text_hash"] == wanted["text_hash"])
    found = source.join(wanted, match).select("row", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.binary())], names=["row", "shingles"])

    return found.mapInArrow(rows, fields(found, "row", shingles=BinaryType())).dropDuplicates(["row"]).checkpoint()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets have ``100 * common >= percent * together``."""
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(sets.select(F.col("row").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                one, two = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                at = np.minimum(np.searchsorted(one, two), len(one) - 1)
                common = int((one[at] == two).sum())
                kept.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return joined.select("a", "b", "set_a", "set_b").mapInArrow(rows, fields(joined, "a", "b"))


def star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of each bucket's first document with its others, if their sizes allow a link."""
    centre = members.where("row = least").select("bucket", F.col("size").alias("_size"))
    sizes = 100 * F.least("size", "_size") >= percent * F.greatest("size", "_size")
    pairs = members.where("row > least").join(centre, "bucket").where(sizes)
    return pairs.select(F.col("least").alias("a"), F.col("row").alias("b")).distinct()


def sweep(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that the stars missed, found within buckets without pairing their documents.

    ``members`` has bucket, row, size and component. In a bucket with several
    groups, each document outside the largest one is compared with all at
    once. Both sides are cut into blocks of about ``SWEEP`` shingles, so a
    task's memory and the rows it reads stay bounded, however large a bucket is.
    """
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
    whole = parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.sum("rows").alias("rows"), F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("main"))
    # In a bucket of two, the star has compared them.
    whole = whole.where("parts > 1 and rows > 2").select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("all") / SWEEP).cast("int").alias("down"), F.ceil((F.col("all") - F.col("main.size")) / SWEEP).cast("int").alias("across"))
    rest = members.join(whole, "bucket").join(sets, "row")
    block, every = (lambda n: F.array(F.pmod(F.hash("row"), F.col(n)))), (lambda n: F.sequence(F.lit(0), F.col(n) - 1))
    grid = lambda rows, i, j, late: rows.withColumn("i", F.explode(i)).withColumn("j", F.explode(j)).select("bucket", "i", "j", "row", "component", "shingles", F.lit(late).alias("late"))
    cells = grid(rest, block("down"), every("across"), False).union(grid(rest.where("component <> main"), every("down"), block("across"), True))

    def compare(cell: pa.Table) -> pa.Table:
        late = cell.column("late").to_numpy()
        rows, group = cell.column("row").to_numpy(), cell.column("component").to_numpy()
        content = [np.frombuffer(x.as_buffer(), U64) for x in cell.column("shingles")]
        all_, few = np.flatnonzero(~late), np.flatnonzero(late)
        found: list[tuple[int, int]] = []
        if len(all_) and len(few):
            lengths = np.array([len(content[i]) for i in all_])
            known, at = np.unique(np.concatenate([content[i] for i in all_]), return_inverse=True)
            begins = np.cumsum(lengths) - lengths
            marks = np.zeros(len(known), np.int32)
            for i in few:
                place = np.minimum(np.searchsorted(known, content[i]), len(known) - 1)
                place = place[known[place] == content[i]]
                marks[place] = 1
                common = np.add.reduceat(marks[at], begins)
                marks[place] = 0
                close = 100 * common >= percent * (lengths + len(content[i]) - common)
                linked = all_[close & (group[all_] != group[i])]
                # One link to each group joins it as well as all would.
                found += [(int(rows[i]), int(x)) for x in rows[linked[np.unique(group[linked], return_index=True)[1]]]]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return cells.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def groups(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all distinct sets that are linked with a smaller one."""
    buckets = classes.select("row", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least < most")
    members = buckets.join(shared.select("bucket", "least"), "bucket").checkpoint()
    sets = full_sets(docs, classes.join(members.select("row").distinct(), "row", "left_semi").select("row", "doc_id", "text_hash"), size)
    links = confirmed(star_pairs(members, percent), sets, percent).checkpoint()
    found = connected(links)
    labelled = members.join(found.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    more = sweep(labelled, sets, percent).distinct().checkpoint()
    return found if more.isEmpty() else connected(links.union(more))


def similar_documents(docs: DataFrame, sketch: Sketch, size: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept of each document.

    Documents are linked if their distinct shingles of ``size`` lower-cased
    words have ``100 * common >= percent * together``. ``component_id`` is the
    smallest doc_id of all that a document is linked with over any number of
    steps, itself included; exactly one row of these is ``kept``, the one with
    that id. Texts without words, and NULL, have no links and are kept.
    A row with a NULL id takes part and counts as larger than all ids.
    """
    source = texts(docs, id_column, text_column)
    rows = sketches(source, size, sketch)
    best = F.min(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "row")).alias("best")
    classes = rows.where("n_shingles > 0").groupBy("digest_a", "digest_b").agg(
        best, F.min_by("text_hash", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("text_hash"), F.min("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")
    )
    classes = classes.select("digest_a", "digest_b", "best", "text_hash", "n_shingles", "buckets", "best.row", "best.doc_id").checkpoint()
    found = groups(source, classes, size, percent).withColumnRenamed("node", "row")
    labelled = classes.select("digest_a", "digest_b", "best", "row").join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    first = labelled.groupBy("component").agg(F.min("best").alias("first"))
    verdicts = labelled.join(first, "component").select("digest_a", "digest_b", "first")
    joined = rows.drop("buckets").join(verdicts, ["digest_a", "digest_b"], "left")
    return joined.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
