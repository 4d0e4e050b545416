"""The prefix tree of conversations against one built from dicts. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tradelens.llm import conversation_trie
from tradelens.llm.common import share_library
from tradelens.llm.conversation_trie import DoubleArray, shared_prefixes


def expected(conversations: dict) -> list[tuple]:
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture
def check(spark):
    share_library(spark)

    def run(conversations: dict, more: list = ()):
        rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame([*rows, *more], "conv_id long, turn long, role string, text string, path string, id string")
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        got = [tuple(-1 if v is None else v for v in r) for r in shared_prefixes(turns.repartition(5), ids).collect()]
        assert sorted(got) == expected(conversations)
    return run


def test_random_conversations(check, monkeypatch):
    """Shared openings, conversations inside others, equal ones, over several shards and partitions."""
    monkeypatch.setattr(conversation_trie, "LIST_BITS", 3)
    pick = random.Random(5)
    turns = [(role, text) for role in ("user", "assistant") for text in ("a", "bé", "c" * 40)]
    check({i * 3: [pick.choice(turns[:2 + depth]) for depth in range(pick.choice([0, 1, 2, 3, 4, 5]))] for i in range(400)})


def test_one_opening_of_all(check):
    system = [("system", "be brief")]
    check({i: system + [("user", str(i % 50))] * (i % 4) for i in range(300)} | {1000: system + [("user", str(i)) for i in range(700)]})


def test_odd_rows(check):
    """Null roles and texts are empty, null turns come first, rows without conv_id are left out."""
    check({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "b")], 3: [("", "")], 4: [], 5: [("ab", "c")], 6: [("a", "bc")]},
          more=[(None, 1, "user", "a", "", "")])


def test_null_turn_is_first(spark):
    share_library(spark)
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (2, 0, "", "")], "conv_id long, turn long, role string, text string")
    depths = [(r.depth, r.n_convs) for r in shared_prefixes(turns, turns.select("conv_id").distinct()).orderBy("depth").collect()]
    assert depths == [(0, 2), (1, 2), (2, 1)]


def test_no_rows(check):
    check({})


def test_small_shards_give_the_same_nodes():
    """However conversations are dealt to tries, the sums over all shards are those of one trie."""
    pick = random.Random(1)
    paths = sorted({b"".join(bytes([pick.randrange(3)]) * 16 for _ in range(pick.randrange(7))) for _ in range(200)})
    common = [0] + [conversation_trie._shared(a, b) for a, b in zip(paths, paths[1:])]
    leaf = [not b.startswith(a) for a, b in zip(paths, paths[1:])] + [True]
    rows = {"path": paths, "sizes": [np.arange(len(p) // 16) for p in paths], "conv_id": np.arange(len(paths)), "n": np.ones(len(paths), np.int64),
            "common": np.array(common), "leaf": np.array(leaf, np.int64)}

    def merged(size: int) -> dict:
        found = {}
        for lo in range(0, len(paths), size):
            for level in conversation_trie._nodes({k: v[lo:lo + size] for k, v in rows.items()}):
                for node, *sums in zip(level["id"], *(level[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))):
                    found[node] = np.add(found.get(node, 0), sums)
        return {k: v.tolist() for k, v in found.items()}
    assert merged(7) == merged(1) == merged(1000)


def test_double_array_keeps_children_apart():
    pick = np.random.default_rng(2)
    trie, known = DoubleArray(4), {(0,): 0}
    for _ in range(6):
        level = sorted((slot, label, (*path, int(label))) for path, slot in known.items()
                       for label in np.unique(pick.integers(0, 50, pick.integers(1, 6))) if (*path, int(label)) not in known and slot not in trie.check[1:])
        parents, labels = np.array([n[0] for n in level]), np.array([n[1] for n in level])
        trie.add(parents, labels)
        slots = trie.follow(parents, labels)
        assert (slots > 0).all()
        known |= {path: int(slot) for (_, _, path), slot in zip(level, slots)}
        if len(known) > 3000:
            break
    assert len(set(known.values())) == len(known)
