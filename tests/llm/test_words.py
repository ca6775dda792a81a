"""Hashing long texts takes little memory beyond the texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerline.llm.line_dedup import lines
from ledgerline.llm.words import span_hashes, utf8


def test_spans_are_hashed_a_small_part_at_a_time():
    data, _ = utf8(pa.array(["one two three\n" * 150_000]))
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    tracemalloc.start()
    try:
        hashes = span_hashes(data, starts, ends)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 << 20
    assert len(np.unique(hashes)) == 1 and hashes[0] == lines(*utf8(pa.array(["one two three"])))[0][0]
