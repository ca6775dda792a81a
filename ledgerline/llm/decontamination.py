"""Find and remove passages of benchmark items in training documents.

The distinct n-grams of all items are hashed, and the hashes are broadcast;
one pass over the documents looks up the window at every word. Only documents
with a hash in common are read again, to compare the words themselves.
Everything runs as DataFrame functions.

A word is a run of letters A-Z, digits and characters beyond ASCII, and case
matters only outside A-Z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.documents import texts

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hashes that are broadcast at most, about 64 MB; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def words(text: Column | str) -> Column:
    """The words of a text; NULL for NULL."""
    return F.array_remove(F.split(text, BETWEEN), "")


def folded(text: Column | str) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def window_hashes(hashes: str, length: int) -> Column:
    """A hash of the ``length`` words from each word on; towards the end, of those that are left."""
    return F.transform(hashes, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, length)]))


def item_windows(benchmark: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """Each distinct window: its words, ``key`` (their hash), ``items`` (the sorted ids of the items with it) and ``group`` (their hash)."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), words(folded(F.col(text_column).cast("string"))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = items.select("item", F.explode_outer(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
    hashed = windows.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.select("words", F.get(window_hashes("hashes", size), F.lit(0)).alias("key"), "items", F.xxhash64("items").alias("group")).checkpoint()


def candidates(source: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_words, ``copies`` (equal rows) and ``found``: word numbers from 0 where a window's hash occurs."""
    lengths = [r[0] for r in windows.select(F.size("words")).distinct().collect()]  # no more than a window has words
    keys = windows.select("key").distinct()
    if windows.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    hashed = source.select("doc_id", "text_hash", F.transform(words(folded("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    every = F.concat(*[window_hashes("hashes", n) for n in lengths]) if lengths else F.array().cast("array<bigint>")
    # The outer form keeps texts without words, and Spark from hashing all twice to look for empty lists.
    placed = hashed.select("doc_id", "text_hash", F.greatest(F.size("hashes"), F.lit(0)).alias("n_words"), F.posexplode_outer(every).alias("at", "hash"))
    looked_up = placed.join(keys, F.col("hash") == F.col("key"), "left")
    first = F.coalesce(F.col("at") == 0, F.lit(True))
    return (
        looked_up.where(first | F.col("key").isNotNull())
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(F.count_if(first).alias("copies"), F.collect_set(F.when(F.col("key").isNotNull(), F.col("at") % F.col("n_words"))).alias("found"))
        .checkpoint()
    )


def occurrences(source: DataFrame, found: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, start, length and ``group`` of each window that occurs, compared word by word."""
    some = found.where("size(found) > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "found")
    read = source.join(some, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    read = read.select("doc_id", "text_hash", "found", words(folded("text")).alias("all"))
    spans = read.select("doc_id", "text_hash", F.explode_outer(F.transform("found", lambda at: F.struct(at.alias("start"), F.slice("all", at + 1, size).alias("next")))).alias("span"))
    lengths = [r[0] for r in windows.select(F.size("words")).distinct().collect()]
    # A shorter item may begin where a longer one does.
    cut = F.explode(F.array_distinct(F.transform(F.array(*map(F.lit, lengths)), lambda n: F.slice("span.next", 1, n))))
    return spans.select("doc_id", "text_hash", "span.start", cut.alias("words")).join(windows, "words").select("doc_id", "text_hash", "start", F.size("words").alias("length"), "group")


def covered(spans: Column) -> Column:
    """The word ranges, as start and end, that sorted and possibly overlapping spans cover together."""
    begin = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        end = span["start"] + span["length"]
        new = F.array(F.struct(span["start"].alias("start"), end.alias("end")))
        joined = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end")))
        apart = (F.size(done) == 0) | (F.get(done, F.size(done) - 1)["end"] < span["start"])
        return F.when(apart, F.concat(done, new)).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), joined))

    return F.aggregate(spans, begin, add)


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How much of each document comes from benchmark items, and from which.

    Returns doc_id, text_hash, n_words, n_hit (words inside any occurrence of
    ``size`` consecutive words of an item, or of a shorter item as a whole),
    n_items, items_sha256 (of the items' ids, sorted as strings and joined by
    commas), contaminated, and ``ranges`` (the hit words, as start and end).

    One row per document, repeated rows and NULL ids included. NULL and empty
    texts have no words, items without words occur nowhere, and rows of one
    item id count as one item. An item without an id marks words but isn't counted.
    """
    source = texts(docs, id_column, text_column).withColumn("text_hash", F.xxhash64("text"))
    windows = item_windows(benchmark, size, item_column, item_text_column)
    found = candidates(source, windows)
    # Documents often share a source of contamination, so the ids are put together once for each combination of item lists.
    spans = occurrences(source, found, windows, size)
    hit = spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_sort(F.collect_set("group")).alias("groups"))
    hit = hit.select("doc_id", "text_hash", covered(F.col("spans")).alias("ranges"), "groups").checkpoint()
    lists = windows.select("group", "items").dropDuplicates(["group"])
    named = hit.select("groups").distinct().select("groups", F.explode("groups").alias("group")).join(lists, "group")
    named = named.groupBy("groups").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    hit = hit.join(named.select("groups", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")), "groups")
    hit = hit.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "ranges", "n_items", "items_sha256")
    joined = found.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash")), "left")
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    columns = [
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("_hash").isNotNull().alias("contaminated"),
        "ranges",
    ]
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id", "text_hash", *columns)


def without_ranges(text: Column, ranges: Column) -> Column:
    """The text without the words of the ranges and what follows each of them up to the next word."""
    gaps = F.split(text, WORD)
    parts = F.zip_with(words(text), F.slice(gaps, 2, F.greatest(F.size(gaps) - 1, F.lit(0))), lambda word, gap: F.concat(word, gap))
    starts = F.concat(F.array(F.lit(0)), F.transform(ranges, lambda r: r["end"]))
    ends = F.concat(F.transform(ranges, lambda r: r["start"]), F.array(F.size(parts)))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(parts, a + 1, b - a)))
    return F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, ""))


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, most_percent: int = 50, size: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with benchmark passages cut out of their texts.

    A document of whose words more than ``most_percent`` percent are hit goes
    as a whole; 0 removes every contaminated document. See
    :func:`contamination` for what counts as hit and for odd rows.
    """
    found = contamination(docs, benchmark, size, id_column, text_column, item_column, item_text_column).where("contaminated").dropDuplicates(["doc_id", "text_hash"])
    drop = (100 * F.col("n_hit") > most_percent * F.col("n_words")).alias("_drop")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "ranges", drop)
    text = F.col(f"document.{text_column}").cast("string")
    source = docs.select(F.struct("*").alias("document"))
    match = source[f"document.{id_column}"].eqNullSafe(found["_id"]) & (F.xxhash64(text) == found["_hash"])
    joined = source.join(found, match, "left").where("not coalesce(_drop, false)")
    cleaned = F.when(F.col("ranges").isNull(), text).otherwise(without_ranges(text, F.col("ranges")))
    return joined.select(*[cleaned.alias(c) if c == text_column else F.col("document").getField(c).alias(c) for c in docs.columns])
