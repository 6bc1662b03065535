"""The prefix trie against one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from terrasift.llm.shared_turns import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """conversations: ID to its list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found_trie(spark, conversations, block, extra=()):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3)
    convs = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r[c] for c in COLUMNS) for r in prefix_trie(turns, convs, block).collect()), key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_a_trie_in_memory(spark, block):
    rng = random.Random(block)
    conversations = {5: [], 900: [("user", "é" * 40)] * 9, 901: [("user", "é" * 40)] * 8}
    for conv in range(10, 90):
        conversations[conv] = [(rng.choice(["user", ""]), rng.choice(["hi", "ok", ""])) for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 9]))]
    for conv in range(100, 130):
        conversations[conv] = conversations[12]
    assert found_trie(spark, conversations, block) == plain_trie(conversations)


def test_nulls_and_ties(spark):
    extra = [(None, 0, "user", "belongs to no conversation"), (3, None, None, None), (3, 7, "b", "x"), (3, 7, "b", "x"), (4, None, "", "")]
    want = {3: [("", ""), ("b", "x"), ("b", "x")], 4: [("", "")]}
    found = found_trie(spark, {}, 4, extra)
    assert found == plain_trie(want)


def test_empty_table(spark):
    assert found_trie(spark, {}, 4) == []
    assert found_trie(spark, {7: []}, 4) == plain_trie({7: []})
