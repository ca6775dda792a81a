"""Benchmark passages found and removed, against a brute-force search on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHA_OF_NOTHING = hashlib.sha256(b"").hexdigest()


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            windows = {tuple(theirs[i : i + size]) for i in range(max(1, len(theirs) - size + 1))} if theirs else set()
            for length in {len(w) for w in windows}:
                for at in range(len(own) - length + 1):
                    if tuple(own[at : at + length]) in windows:
                        hit.update(range(at, at + length))
                        found.add(item_id)
        named = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(own), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    return out


def corpus():
    """Few distinct words, so that parts of items also occur by chance."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x1", "中文", "f", "gh"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([25, 12, 10, 9, 3, 3, 40, 30, 11, 4, 1])] + [(10, "one-word"), (11, None), (12, " .,"), (None, text(15)), (0, text(14)), (2, "É unlike é")]
    docs = [(i, text(rng.choice([2, 9, 10, 30, 120]))) for i in range(40)]
    docs += [(100 + i, f"{text(20)}; {(item or '').upper() if i % 2 else item}... {text(5)}") for i, (_, item) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, items[0][1]), (203, items[0][1]), (203, "another text"), (None, items[6][1]), (None, None), (204, (items[7][1] + " zz ") * 3000)]
    return docs, items


def test_overlap_equals_brute_force(spark):
    docs, items = corpus()
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id LONG, text STRING"), spark.createDataFrame(items, "item_id LONG, text STRING"))
    rows = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(expected(docs, items), key=str)


def test_passages_are_cut_and_copies_dropped(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing here\tcomes from a test. "
    docs = spark.createDataFrame(
        [(1, clean, "a"), (2, f"Before it: {passage.upper()}! {clean * 3}", "b"), (3, f"({passage})", "c"), (4, None, "d"), (5, f"{clean * 3}{passage}", "e")], "page LONG, body STRING, ranges STRING"
    )
    items = spark.createDataFrame([(1, passage)], "item_id INT, text STRING")
    left = decontamination.without_benchmarks(docs, items, id_column="page", text_column="body")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, clean, "a"), (2, f"Before it: {clean * 3}", "b"), (4, None, "d"), (5, clean * 3, "e")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "some")], "item_id LONG, text STRING")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    rows = decontamination.contamination(docs, items.limit(0)).drop("text_hash", "ranges").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 0, 0, SHA_OF_NOTHING, False), (2, 0, 0, 0, SHA_OF_NOTHING, False)]
