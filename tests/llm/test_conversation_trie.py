"""The prefix trie of conversations against a plain version; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from gaugeflow.llm.conversation_trie import shared_prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def _plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(key)
        ends[path].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], digest(node))
        for node, m in members.items()
    )


def _family(rng, n, first_id):
    """Conversations that leave one long common path at random places, and many copies."""
    spine = [("user" if i % 2 == 0 else "assistant", f"turn {i} é") for i in range(30)]
    found = []
    for i in range(n):
        turns = spine[: rng.randint(0, 30)] + [("user", f"own {rng.randint(0, 3)}")] * rng.randint(0, 3)
        found.append((first_id + i * 70_000, turns))
    return found


@pytest.mark.parametrize("container_turns", [1, 40, 100_000])
def test_nodes_match_a_plain_version(spark, container_turns):
    rng = random.Random(4)
    rows = _family(rng, 300, 5) + [
        (1, []), (2, None), (-3, [("user", None), (None, "x")]), (4, [("user", ""), ("", "x")]), (4, [("user", "")]), (10**12, [("a", "1:b")]), (7, [("a1:", "b")]),
    ]
    got = shared_prefixes(spark.createDataFrame(rows, SCHEMA), container_turns)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows)


@pytest.mark.parametrize("rows", [[], [(None, [("user", "x")])]])
def test_no_conversations(spark, rows):
    assert shared_prefixes(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_only_empty_conversations(spark):
    rows = [(3, []), (2, None)]
    assert [tuple(r) for r in shared_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()] == _plain(rows)
