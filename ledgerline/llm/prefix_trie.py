"""What conversations have in common from their start: the trie of their turns.

Every distinct sequence of first turns is a node. Figures on whole subtrees
come from an Euler tour: each node has an arc that enters it and one that
leaves it, and each arc is linked with the next one of a walk around the tree.
Ranking this list gives every arc its position, and a subtree is what lies
between its two arcs, so a difference of two prefix sums tells what it holds.
No step gathers a conversation, a node's members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.documents import fields
from ledgerline.operators.keys import dense_key
from ledgerline.operators.sequence import next_in_sequence

#: Rows of a block, the most that one task orders at a time.
BLOCK = 1 << 16
#: Ids that are put into one text before they are hashed.
IDS = 1 << 10
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "path_a", "path_b"]


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the row's number from 0 within its key, and ``_at``, its number in the whole table."""
    ranked = dense_key(rows, [F.col(c).asc_nulls_first() for c in (key, *order)], "_at")
    first = ranked.groupBy(F.col(key).alias("_key")).agg(F.min("_at").alias("_first"))
    return ranked.join(first, F.col(key) == F.col("_key")).withColumn(name, F.col("_at") - F.col("_first")).drop("_key", "_first")


def paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, words, and 128-bit hashes of the turns up to each one (path) and before it (parent).

    A path's hash is the exclusive or of a hash of each turn and its place. It
    is put together within blocks first, then over the blocks of a conversation.
    """
    placed = numbered(turns, "conv_id", ["turn", "role", "content"], "place").withColumn("block", F.floor(F.col("_at") / BLOCK))
    hashed = placed.select("conv_id", "_at", "block", "words", (F.col("place") + 1).alias("depth"), *[F.xxhash64(F.lit(salt), "place", "role", "content", "content_b").alias(f"own_{salt}") for salt in "ab"])
    inner, outer = Window.partitionBy("conv_id", "block").orderBy("_at"), Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{x}").alias(x) for x in "ab"])
    earlier = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(x).over(outer), F.lit(0)).alias(f"earlier_{x}") for x in "ab"])
    joined = hashed.join(earlier, ["conv_id", "block"])
    whole = joined.select("conv_id", "depth", "words", "own_a", "own_b", *[F.bit_xor(f"own_{x}").over(inner).bitwiseXOR(F.col(f"earlier_{x}")).alias(f"path_{x}") for x in "ab"])
    return whole.select("conv_id", "words", *NODE, *[F.col(f"path_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x in "ab"])


def nodes(members: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node: ``node`` (dense, from 0), its smallest member, its members' number, and its parent's node and smallest member."""
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("path_a", "path_b")], *[F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")], "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    others = members.groupBy(*NODE).agg(F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"))
    # Neighbours in this order are mostly neighbours in the tour.
    all_ = dense_key(root.unionByName(others), [F.col("conv_id"), F.col("depth")], "node").withColumn("node", F.col("node") - 1).checkpoint()
    parents = all_.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("path_a").alias("parent_a"), F.col("path_b").alias("parent_b"))
    return all_.join(parents, ["depth", "parent_a", "parent_b"], "left").drop("parent_a", "parent_b").checkpoint()


def tour(tree: DataFrame) -> DataFrame:
    """The arcs of the Euler tour (``2 * node`` enters, ``2 * node + 1`` leaves), each with the ``next`` one."""
    first = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    linked = next_in_sequence(tree.select("node", "parent"), "parent", ["node"], "node", "sibling").join(first, "node", "left")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next"))
    up = F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"))
    return linked.select(F.inline(F.array(down, up)))


def shortcut(block: pa.Table) -> pa.Table:
    """From each arc of a block, follow the links to the first arc outside it (NULL: the end) and count the steps."""
    block = block.sort_by("arc")
    arcs, following = block.column("arc").to_numpy(), block.column("next").fill_null(-1).to_numpy()
    at = np.minimum(np.searchsorted(arcs, following), len(arcs) - 1)
    inside = arcs[at] == following
    to, steps = np.where(inside, at, np.arange(len(arcs))), inside.astype(np.int64)
    while (steps[to] > 0).any():
        steps, to = steps + steps[to], to[to]
    target = following[to]
    return pa.table([pa.array(arcs), pa.array(target, mask=target < 0), pa.array(steps + 1)], names=["arc", "next", "steps"])


def ranked(links: DataFrame) -> DataFrame:
    """``arc`` and ``left``, the number of arcs from it to the end of the list, itself included.

    Each block of arcs is shortened to the links that leave it. On these, every
    arc takes over its target's link until all have reached the end, which
    doubles the distance covered each time.
    """
    short = links.groupBy(F.floor(F.col("arc") / BLOCK)).applyInArrow(shortcut, "arc long, next long, steps long").checkpoint()
    targets = short.where("next is not null").select(F.col("next").alias("arc")).distinct()
    jumps = short.join(targets, "arc").checkpoint()
    while not jumps.where("next is not null").isEmpty():
        for _ in range(2):
            beyond = jumps.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
            jumps = jumps.join(beyond, "next", "left").select("arc", F.col("_next").alias("next"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
        jumps = jumps.checkpoint()
    rest = jumps.select(F.col("arc").alias("next"), F.col("steps").alias("_steps"))
    return short.join(rest, "next", "left").select("arc", (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("left"))


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node's subtree."""
    entering = F.col("arc") % 2 == 0
    # Positions count from the end of the tour; a subtree's arcs are neighbours that way too.
    arcs = ranked(tour(tree)).withColumn("node", F.floor(F.col("arc") / 2)).join(tree.select("node", *values), "node")
    arcs = arcs.select("node", "left", entering.alias("entering"), F.floor(F.col("left") / BLOCK).alias("block"), *[F.when(entering, F.col(v)).otherwise(0).alias(v) for v in values]).checkpoint()
    inner, outer = Window.partitionBy("block").orderBy("left"), Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block.
    totals = arcs.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    earlier = totals.select("block", *[F.coalesce(F.sum(v).over(outer), F.lit(0)).alias(f"earlier_{v}") for v in values])
    sums = arcs.join(earlier, "block").select("node", "entering", *[(F.sum(v).over(inner) + F.col(f"earlier_{v}")).alias(v) for v in values])
    return sums.groupBy("node").agg(*[F.sum(F.when(F.col("entering"), F.col(v)).otherwise(-F.col(v))).alias(v) for v in values])


def end_hashes(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids that end at each node, in numeric order and joined by commas.

    Neighbouring ids are joined first, so the task that has a node's ids reads
    few rows, and it hashes them as they come.
    """
    chunks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        table = lambda: pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.string()])], names=schema.names)
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield table()
            done.clear()
        if node:
            done.append((*node, digest.hexdigest()))
            yield table()

    schema = fields(chunks, *NODE, ends_sha256=StringType())
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(hash_ids, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    conv_id: the smallest id of the conversations that start with it (its
    members); depth: its turns; parent_conv_id: the smallest member of the
    sequence without the last turn; n_convs: members; n_children: sequences with
    one more turn; n_leaves: sequences from here on that nothing continues;
    saved_tokens: words that needn't be processed again if every sequence from
    here on is processed once for all its members; ends_sha256: see :func:`end_hashes`.

    Turns are ordered by number, NULL first; equal numbers by role, then in a
    fixed order, and repeated rows are turns of their own. NULL roles and texts
    count as empty, and rows without an id take no part. ``conversations``
    lists the ids where some have no turns. Without any id there are no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    narrow = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.xxhash64(text).alias("content"),
        F.xxhash64(F.lit("b"), text).alias("content_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    members = paths(narrow).checkpoint()
    depths = members.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ids = depths.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id_column).cast("long"))).where("conv_id is not null").distinct()
    tree = nodes(members, ids)
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = tree.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    empty = ids.join(depths, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE])
    ends = end_hashes(members.join(depths, ["conv_id", "depth"]).select("conv_id", *NODE).union(empty))
    joined = tree.drop("n_leaves", "saved_tokens").join(sums, "node").join(ends, NODE, "left")
    return joined.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
