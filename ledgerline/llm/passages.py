"""Find passages that documents share, also where some words differ.

Runs of eight words are seeds. Of any sixteen neighbouring seeds the one with
the lowest hash is used, so two copies of a passage choose the same ones.
Seeds that several documents have are matched with the first document that
has them, never with all, so their number stays linear. Earlier documents may
each have a part of a passage that only a later one has whole. So where the
seeds of a stretch lead to different places, each run of as many words as a
passage needs is matched too, with the first document that has all of it. Each pair's
matches are chained in order, with a cost for the gaps between them, and
chains are aligned word by word to find where the passage begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from ledgerline.llm.documents import fields, texts
from ledgerline.llm.words import U64, mix, powers, ragged, shingles, slices, utf8, words

SEED_WORDS = 8
SPARSITY = 16
# Two seeds on either side of a changed word are up to 40 words apart.
GAP = 48
BLOCK = 64
# Of matches that follow each other word by word, one in so many is chained.
STEP = 32
NONE = np.iinfo(np.uint64).max


def slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each run of ``width`` values (a power of two)."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def seeds(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the seeds to use: the lowest of each ``SPARSITY`` neighbours within a text."""
    side = SPARSITY - 1
    count = np.diff(bounds)
    apart = ragged(bounds[:-1] + side * np.arange(1, len(bounds)), count)
    padded = np.full(len(hashes) + side * (len(bounds)), NONE, U64)
    padded[apart] = hashes
    lowest = slide(padded, SPARSITY, np.minimum)
    around = slide(np.where(lowest == NONE, U64(0), lowest), SPARSITY, np.maximum)
    used = np.flatnonzero(around[apart - side] == hashes)
    text = np.searchsorted(bounds, used, "right")
    # In runs of equal seeds, as in a word repeated on and on, the first is enough.
    same = np.zeros(len(used), bool)
    same[1:] = (hashes[used][1:] == hashes[used][:-1]) & (text[1:] == text[:-1])
    return used[~same]


def text_seeds(source: DataFrame) -> DataFrame:
    """seed, doc_id and place: a number of the text in the upper half, the seed's first word in the lower."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(*utf8(batch.column("text")))
            hashes, bounds = shingles(found.hashes, found.bounds, SEED_WORDS)
            used = seeds(hashes, bounds)
            text = np.searchsorted(bounds, used, "right") - 1
            long = (np.diff(found.bounds) >= SEED_WORDS)[text]
            used, text = used[long], text[long]
            place = (batch.column("version").to_numpy()[text] << 32) + used - bounds[text]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[used].view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array(place)], names=["seed", "doc_id", "place"])

    schema = StructType([StructField("seed", LongType()), source.schema["doc_id"], StructField("place", LongType())])
    return source.mapInArrow(rows, schema)


def chain(at: np.ndarray, source: np.ndarray) -> list[list[int]]:
    """Chains of matches that go forward in both texts, each match behind its best predecessor.

    A Fenwick tree over the positions in the source keeps, for every prefix,
    the match with the best score so far; scores fall by a tenth of a point per
    word of a gap. Chains are cut at gaps of more than ``GAP`` words.
    """
    order = np.lexsort((source, at))
    ranks = np.unique(source, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(at) + 2)
    before: dict[int, int] = {}
    for i in order.tolist():
        a, b, rank = int(at[i]), int(source[i]), int(ranks[i])
        best, node = (-np.inf, -1), rank - 1
        while node > 0:
            best = max(best, tree[node])
            node &= node - 1
        score, j = best[0] - 0.05 * (a + b), best[1]
        if j >= 0 and score > 0:
            before[i] = j
        else:
            score = 0.0
        value = (score + SEED_WORDS + 0.05 * (a + b), i)
        node = rank
        while node < len(tree):
            tree[node] = max(tree[node], value)
            node += node & -node
    found: dict[int, list[int]] = {}
    for i in order.tolist():
        j = before.get(i, -1)
        near = j in found and at[i] - at[j] <= GAP and source[i] - source[j] <= GAP
        found[i] = found.pop(j) + [i] if near else [i]
    return list(found.values())


def thinned(at: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matches without most of those that just go on by one word in both texts."""
    order = np.lexsort((at, at - source))
    at, source = at[order], source[order]
    opens = np.ones(len(at) + 1, bool)
    opens[1:-1] = (np.diff(at) != 1) | (np.diff(source) != 1)
    first = np.maximum.accumulate(np.where(opens[:-1], np.arange(len(at)), 0))
    kept = ((np.arange(len(at)) - first) % STEP == 0) | opens[1:]
    return at[kept], source[kept]


def chains(pairs: DataFrame) -> DataFrame:
    """One row per chain of a pair's matches, with its positions in both texts."""
    places = ArrayType(IntegerType())
    schema = fields(pairs, "doc_id", "version", "source_id", "source_version", at=places, source_at=places)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch.column("matches")
            flat, bounds = matches.values, matches.offsets.to_numpy()
            at, source = (flat.field(i).to_numpy() for i in (0, 1))
            pair, found = [], []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                one, two = thinned(at[a:b], source[a:b])
                for path in chain(one, two):
                    pair.append(i)
                    found.append((one[path], two[path]))
            kept = pa.array(pair, pa.int64())
            lists = [pa.array([f[i].tolist() for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(kept) for c in schema.names[:4]), *lists], names=schema.names)

    return pairs.mapInArrow(rows, schema)


def reach(same: np.ndarray) -> tuple[int, int]:
    """How far a passage goes on over equal and different words, and how many of these are equal."""
    score = np.cumsum(np.where(same, 1, -3))
    if not len(score) or score.max() <= 0:
        return 0, 0
    end = int(score.argmax()) + 1
    return end, int(same[:end].sum())


def align(one: np.ndarray, two: np.ndarray, at: list[int], source: list[int]) -> tuple[int, int, int, int, int]:
    """Begin and end of the passage in both texts, and how many of its words are equal."""
    n = min(at[0], source[0])
    left, equal = reach(one[at[0] - n : at[0]][::-1] == two[source[0] - n : source[0]][::-1])
    a, b = at[0], source[0]
    for x, y in zip(at[1:], source[1:]):
        n = min(x - a, y - b)
        forward, back = one[a : a + n] == two[b : b + n], one[x - n : x] == two[y - n : y]
        # Words left out or put in shift the rest: up to some word one way fits, from there on the other.
        equal += int((np.concatenate(([0], np.cumsum(forward))) + np.concatenate((np.cumsum(back[::-1])[::-1], [0]))).max())
        a, b = x, y
    n = min(len(one) - a, len(two) - b)
    right, more = reach(one[a : a + n] == two[b : b + n])
    return at[0] - left, a + right, source[0] - left, b + right, equal + more


def stretches(places: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last place of each stretch, given which places are apart from the next one."""
    cuts = np.flatnonzero(apart)
    return places[np.concatenate(([0], cuts + 1))], places[np.concatenate((cuts, [-1]))]


def whole_runs(places: np.ndarray, lines: np.ndarray, least_words: int, count: int) -> np.ndarray:
    """Where runs of ``least_words`` words begin that another text may have while no text is known to.

    Given are the places of a text's shared seeds, in order, and the line of
    each: its first document, and how far it is shifted there. A run that
    another text has too has a shared seed among any ``SPARSITY`` neighbours.
    If all seeds from before a run to behind it are on one line, the first
    document has the whole run, and the seeds suffice to find it.
    """
    apart = np.diff(places) > SPARSITY
    first, last = stretches(places, apart)
    begin = np.maximum(first - SPARSITY + 1, 0)
    end = np.minimum(last + SEED_WORDS + SPARSITY - 1, count) - least_words + 1
    possible = np.unique(ragged(begin, np.maximum(end - begin, 0)))
    first, last = stretches(places, apart | (np.diff(lines) != 0))
    return np.setdiff1d(possible, ragged(first, np.maximum(last + SEED_WORDS - least_words + 1 - first, 0)))


def word_blocks(source: DataFrame, located: DataFrame, least_words: int) -> DataFrame:
    """The words around shared seeds, in blocks of ``BLOCK``.

    ``words`` has their hashes; ``runs`` the hashes, and ``run_starts`` the
    places within the block, of the runs of :func:`whole_runs` that begin there.
    Rows equal in id and text give equal blocks.
    """
    place = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    line = F.xxhash64("source_id", F.col("source_place") - F.col("place"))
    lists = located.groupBy(F.col("doc_id").alias("_id"), F.shiftright("place", 32).alias("_version")).agg(F.collect_set(F.struct(place.alias("place"), line.alias("line"))).alias("places"))
    found = source.join(lists, source["doc_id"].eqNullSafe(lists["_id"]) & (source["version"] == lists["_version"])).select("doc_id", "version", "places", "text")
    schema = fields(found, "doc_id", "version", block=IntegerType(), words=BinaryType(), runs=ArrayType(LongType()), run_starts=ArrayType(ShortType()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(*utf8(batch.column("text")))
            hashes = found.hashes.astype("<u4")
            power, inverse = powers(len(hashes) + 1)
            total = np.concatenate((np.zeros(1, U64), np.cumsum(found.hashes * power[:-1])))
            text, block, cut, runs, run_starts = [], [], [], [], []
            seeds = batch.column("places")
            all_places, all_lines = (seeds.values.field(i).to_numpy() for i in (0, 1))
            cuts = seeds.offsets.to_numpy()
            for i in range(batch.num_rows):
                first, last = found.bounds[i : i + 2].tolist()
                places, lines = all_places[cuts[i] : cuts[i + 1]].astype(np.int64), all_lines[cuts[i] : cuts[i + 1]]
                order = np.argsort(places)
                places = places[order]
                starts = whole_runs(places, lines[order], least_words, last - first)
                numbers = np.unique(places[:, None] // BLOCK + np.arange(-1, 2))
                numbers = np.union1d(numbers, starts // BLOCK)
                run = mix((total[first + starts + least_words] - total[first + starts]) * inverse[first + starts]).view(np.int64)
                for k in numbers[(numbers >= 0) & (numbers * BLOCK < last - first)].tolist():
                    text.append(i)
                    block.append(k)
                    cut.append(hashes[first + k * BLOCK : min(last, first + (k + 1) * BLOCK)].tobytes())
                    a, b = np.searchsorted(starts, (k * BLOCK, (k + 1) * BLOCK))
                    runs.append(run[a:b])
                    run_starts.append(starts[a:b] - k * BLOCK)
            owner = pa.array(text, pa.int64())
            lists = [pa.array(runs, pa.list_(pa.int64())), pa.array(run_starts, pa.list_(pa.int16()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(owner) for c in ("doc_id", "version")), pa.array(block, pa.int32()), pa.array(cut, pa.binary()), *lists], names=schema.names)

    return found.mapInArrow(rows, schema)


def aligned(found: DataFrame, blocks: DataFrame, least_words: int, least_equal: float) -> DataFrame:
    """The chains' passages of ``least_words`` or more, given the blocks of words around them."""
    found = found.withColumn("chain", F.monotonically_increasing_id()).checkpoint()
    needed = []
    for side, columns, places in ((0, ("doc_id", "version"), "at"), (1, ("source_id", "source_version"), "source_at")):
        # The blocks of the chain and one more on each side.
        numbers = F.sequence((F.element_at(places, 1) / BLOCK).cast("int") - 1, (F.element_at(places, -1) / BLOCK).cast("int") + 1)
        needed.append(found.select("chain", F.lit(side).alias("side"), F.col(columns[0]).alias("doc_id"), F.col(columns[1]).alias("version"), F.explode(numbers).alias("block")))
    needed = needed[0].union(needed[1]).where("block >= 0")
    blocks = blocks.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("block").alias("_block"), "words")
    match = needed["doc_id"].eqNullSafe(blocks["_id"]) & (needed["version"] == blocks["_version"]) & (needed["block"] == blocks["_block"])
    part = F.struct("side", "block", "words")
    parts = needed.join(blocks, match).groupBy("chain").agg(F.sort_array(F.collect_set(part)).alias("parts"))
    joined = found.join(parts, "chain")
    schema = fields(joined, "doc_id", "version", "source_id", start_word=IntegerType(), n_words=IntegerType(), source_word=IntegerType(), equal_share=DoubleType())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, passages = [], []
            for i, (at, source_at, parts) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("at", "source_at", "parts")))):
                sides = [[p for p in parts if p["side"] == side] for side in (0, 1)]
                first = [side[0]["block"] * BLOCK for side in sides]
                one, two = (np.frombuffer(b"".join(p["words"] for p in side), "<u4") for side in sides)
                begin, end, from_, to, equal = align(one, two, [x - first[0] for x in at], [x - first[1] for x in source_at])
                length = max(end - begin, to - from_)
                if end - begin >= least_words and equal >= least_equal * length:
                    kept.append(i)
                    passages.append((begin + first[0], end - begin, from_ + first[1], equal / length))
            columns = list(zip(*passages)) or [()] * 4
            own = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(own) for c in schema.names[:3]), *(pa.array(x, pa.int32()) for x in columns[:3]), pa.array(columns[3], pa.float64())], names=schema.names)

    return joined.mapInArrow(rows, schema)


def repeated(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose seeds occur more than once; checkpointed."""
    times = found.groupBy("seed").agg(F.count(F.lit(1)).alias("times"))
    return found.join(times.where("times > 1").select("seed"), "seed").checkpoint()


def first_places(shared: DataFrame) -> DataFrame:
    """Each place of a repeated seed with the seed's place in the first document that has it."""
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first")
    sources = shared.groupBy("seed").agg(first).where("first is not null").select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("source_place"))
    return shared.join(sources, "seed").select("doc_id", "place", "source_id", "source_place")


def shared_passages(docs: DataFrame, least_words: int = 50, least_equal: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of documents that a document with a smaller id has too.

    Returns doc_id, version (which tells texts with the same id apart),
    source_id, start_word and n_words of the passage, source_word where it
    begins in the source, and equal_share of its words. Words are compared
    without regard to the case of A-Z. Repeats within one text don't count,
    nor do rows equal in id and text. Texts with a NULL id are searched but
    never a source; NULL and short texts have no passages.
    """
    source = texts(docs, id_column, text_column).withColumn("version", F.xxhash64("text").bitwiseAND(0x7FFFFFFF)).where("text is not null")
    located = first_places(repeated(text_seeds(source)))
    blocks = word_blocks(source, located, least_words).checkpoint()
    runs = blocks.select("doc_id", (F.shiftleft("version", 32) + F.col("block") * BLOCK).alias("place"), F.explode(F.arrays_zip("runs", "run_starts")).alias("run"))
    runs = runs.select(F.col("run.runs").alias("seed"), "doc_id", (F.col("place") + F.col("run.run_starts")).alias("place"))
    other = ~F.col("doc_id").eqNullSafe(F.col("source_id")) | (F.shiftright("place", 32) != F.shiftright("source_place", 32))
    matches = located.union(first_places(repeated(runs))).where(other)
    version, word = (lambda place: F.shiftright(place, 32)), (lambda place: F.col(place).bitwiseAND(0xFFFFFFFF).cast("int"))
    keys = ["doc_id", version("place").alias("version"), "source_id", version("source_place").alias("source_version")]
    pairs = matches.groupBy(*keys).agg(F.collect_set(F.struct(word("place").alias("at"), word("source_place").alias("source_at"))).alias("matches"))
    return aligned(chains(pairs), blocks, least_words, least_equal)


@arrow_udf(StringType())
def cut_words(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without spans of words, given as (first word, number of words)."""
    out = []
    for value, cuts in zip(text, spans.to_pylist()):
        if cuts:
            data = value.as_py().encode()
            found = words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            kept, at = [], 0
            for cut in sorted(cuts, key=lambda x: x["start_word"]):
                first, last = cut["start_word"], cut["start_word"] + cut["n_words"]
                kept.append(data[at : max(at, int(found.starts[first]))])
                at = max(at, int(found.starts[last]) if last < len(found.starts) else len(data))
            out.append(b"".join([*kept, data[at:]]).decode())
        else:
            out.append(value.as_py())
    return pa.array(out, pa.string())


def without_shared_passages(docs: DataFrame, least_words: int = 50, least_equal: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, their texts without the passages of :func:`shared_passages`."""
    spans = shared_passages(docs, least_words, least_equal, id_column, text_column).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start_word", "n_words")).alias("_spans"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_spans")
    text = F.col(f"document.{text_column}").cast("string")
    source = docs.select(F.struct("*").alias("document"))
    match = source[f"document.{id_column}"].eqNullSafe(spans["_id"]) & (F.xxhash64(text).bitwiseAND(0x7FFFFFFF) == spans["_version"])
    columns = {c: F.col("document").getField(c) for c in docs.columns} | {text_column: cut_words(text, F.col("_spans"))}
    return source.join(spans, match, "left").select(*[c.alias(name) for name, c in columns.items()])
