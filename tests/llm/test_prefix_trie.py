"""The conversation trie against one built in plain Python, and its slot table."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tempest.llm.prefix_trie import prefix_trie
from tempest.llm.slot_table import SlotTable

TURNS = "conv_id long, turn long, role string, text string, depth int, words string"
FACTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                    leaves[n], saved[n]) for n in members), key=str)


def made_conversations():
    """Made-up turns: shared beginnings, a very long conversation, one within it, empty texts and exact copies."""
    r = random.Random(5)
    made = {i: [("user", "hi there")] * (i % 3 > 0) + [(r.choice("ab"), r.choice(["", "x", "x y", "é  z"])) for _ in range(r.randrange(5))]
            for i in range(60)}
    made[100] = [("user", f"turn {i % 7}") for i in range(95)]
    made[101] = made[100][:40] + [("user", "else")]
    made[102] = made[100][:40]
    made[103] = made[100]
    return made


@pytest.mark.parametrize("shard_rows, segment", [(1 << 15, 1 << 13), (40, 8), (1 << 15, 1), (25, 40)])
def test_trie_equals_plain_one(spark, shard_rows, segment):
    made = made_conversations()
    rows = [(c, t, role, text or None, 5, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"), shard_rows, segment)
    assert sorted(map(tuple, nodes.select(*FACTS).collect()), key=str) == plain_trie(made)
    at = {r["conv_id"]: (r["high"], r["low"]) for r in ends.collect()}
    assert set(at) == set(made)
    assert all((at[a] == at[b]) == (made[a] == made[b]) for a in made for b in made)


def test_order_of_turns_and_odd_rows(spark):
    turns = spark.createDataFrame([
        (1, None, "user", "first", 0, ""), (1, -5, "user", "second", 0, ""), (2, 0, "user", "first", 0, ""), (2, 9, "user", "second", 0, ""),
        (3, 4, None, None, 0, ""), (4, 0, "", "", 0, ""), (None, 0, "user", "nowhere", 0, ""), (5, 1, "a", "b", 0, ""), (5, 1, "a", "b", 0, "")], TURNS)
    nodes, _ = prefix_trie(turns)
    got = sorted(map(tuple, nodes.select("conv_id", "depth", "n_convs").collect()))
    assert got == [(1, 0, 5), (1, 1, 2), (1, 2, 2), (3, 1, 2), (5, 1, 1), (5, 2, 1)]
    nodes, ends = prefix_trie(turns.limit(0))
    assert nodes.count() == ends.count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_slots_are_minimal_and_tell_strangers(n):
    random = np.random.default_rng(n)
    high, low = random.integers(0, 2**63, (2, n + 100)).astype(np.uint64)
    table = SlotTable(high[:n], low[:n])
    assert sorted(table.find(high[:n], low[:n])) == list(range(n))
    assert (table.find(high[n:], low[n:]) == -1).all()
