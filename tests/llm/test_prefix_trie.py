"""The trie of conversations against one built turn by turn, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerline.llm import prefix_trie

SCHEMA = "conv_id LONG, turn INT, role STRING, text STRING, depth STRING"


def expected(rows, ids=()):
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, talk in sorted(talks.items()):
        ends[tuple(talk)].append(conv)
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """Leaves and savings; deepest nodes come first."""
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(sums[c][0] for c in children[node]) or 1, own + sum(sums[c][1] for c in children[node])

    sums = {}
    for node in sorted(members, key=len, reverse=True):
        sums[node] = below(node)
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *sums[n], digest(n)) for n in members)


def chats():
    """Few different turns, so that many chats start alike; one long chat, copies, odd rows."""
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "hello there", "", None, "what is\tnew ?"]))
    rows = [(c * 7, t, *turn(), "x") for c in range(150) for t in range(rng.randint(1, 5))]
    rows += [(5000 + c, t, "user", "the same", None) for c in range(60) for t in range(3)]
    rows += [(9, t, "user", "word " * (t % 3), None) for t in range(300)]
    return rows + [(10, None, "user", "first", None), (10, 0, "user", "second", None), (11, 4, "user", "twice", None), (11, 4, "user", "twice", None), (None, 1, "user", "lost", None)]


@pytest.mark.parametrize("block", [16, 1 << 16])
def test_equal_a_trie_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rows, silent = chats(), [(5001,), (20000,), (20001,), (None,)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(silent, "conv_id LONG"))
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect()) == expected(rows, [20000, 20001])


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    row = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id LONG")).collect()
    assert [tuple(r) for r in row] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
