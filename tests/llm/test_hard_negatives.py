"""Hard negatives against a search over all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, positives STRING"


def expected(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, label in usable:
        if i % 10:
            continue
        ranked = sorted((-score(v, w), j, other) for j, w, other in usable)
        for s, p, _ in [x for x in ranked if x[2] == label and x[1] != i][:positives]:
            hard = [(n, t) for t, n, other in ranked if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(i, p, rank, n, -s, -t) for rank, (n, t) in enumerate(hard, 1)]
    return sorted(out)


def vectors(n=600, size=20):
    """Loose clusters, with copies of one vector under several labels."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, size))
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 4))
        v = centres[label] * 0.4 + rng.standard_normal(size) * 0.3 if i % 3 else np.ones(size) * 0.25
        rows.append((i, [float(np.float32(x)) for x in v], label, "x"))
    return rows


def test_equal_a_search_over_all_pairs(spark, monkeypatch):
    odd = [(1000, None, 1, "x"), (1010, [1.0, None], 1, "x"), (1020, [float("nan")], 1, "x"), (1030, [float("inf")], 2, "x"), (1040, [0.5], None, "x"), (1050, [0.5, 2.0], 1, None), (1060, [], 1, None), (None, [0.5], 1, None), (1070, [3e6] * 20, 2, None)]
    again = [(3, [9.0] * 20, 5, "y"), (10, vectors()[10][1], 6, "y"), vectors()[20]]  # of an id's rows, the smallest counts
    rows = vectors() + odd
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + again, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_intervals_hold_the_inner_product():
    rng = np.random.default_rng(1)
    for size in (64, 256):
        rows = rng.standard_normal((500, size)) * rng.choice([1e-3, 1, 300], (500, 1))
        query = rng.standard_normal(size) * 50
        codes, aligned = hard_negatives.encode(rows)
        low, high = hard_negatives.Queries(query[None]).intervals(0, codes.transpose(1, 2, 0), aligned.T)
        exact = rows @ query
        assert ((low <= exact) & (exact <= high)).all()
        assert np.median((high - low) / np.linalg.norm(rows, axis=1) / np.linalg.norm(query)) < 0.2


def test_tables_without_anchors(spark):
    rows = spark.createDataFrame(vectors(20), SCHEMA)
    assert hard_negatives.hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
