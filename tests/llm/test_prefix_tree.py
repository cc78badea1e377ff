"""The tree of conversations' openings against a plain count; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattline.llm import contraction, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def expected(conversations):
    """Rows of the tree and the ids that end at each node, from a list of turns per id."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    kids = defaultdict(int)
    for path in members:
        if path:
            kids[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += kids[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    rows = []
    for path, convs in members.items():
        ends = [c for c in sorted(convs) if len(conversations[c]) == len(path)]
        rows.append((len(path), min(convs), min(members[path[:-1]]) if path else -1, len(convs), kids[path], leaves[path], saved[path], ends))
    return sorted(rows)


def found(tree, ends):
    lists = defaultdict(list)
    for r in ends.collect():
        lists[r.node].append(r.conv_id)
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(lists[r.node])) for r in tree.collect())


def rows_of(spark, conversations):
    return spark.createDataFrame([(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)], SCHEMA)


@pytest.mark.parametrize("block", [1024, 3])
def test_tree(spark, monkeypatch, block):
    """Random conversations, copies, a long one, and a small block so that many span several."""
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bcd"])) for _ in range(rng.randint(1, 9))] for c in range(40)}
    conversations |= {50 + c: conversations[1] for c in range(10)} | {70: [("user", "a")] * 40}
    numbered = prefix_tree.number_turns(rows_of(spark, conversations))
    assert found(*prefix_tree.prefix_tree(numbered)) == expected(conversations)


def test_odd_turns(spark):
    """Missing numbers, roles and texts, repeated rows, and a conversation without turns."""
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "", "b"), (2, 2, "", "a")]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (9,)], "conv_id long")
    want = {1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "a"), ("", "b")], 9: []}
    assert found(*prefix_tree.prefix_tree(prefix_tree.number_turns(frame), ids)) == expected(want)


def test_digests_of_ends(spark):
    conversations = {c: [("user", "a")] * (1 + c % 3 // 2) for c in range(12)}
    _, ends = prefix_tree.prefix_tree(prefix_tree.number_turns(rows_of(spark, conversations)))
    digests = {r.ends_sha256 for r in prefix_tree.end_digests(ends).collect()}
    lists = [[c for c in range(12) if len(conversations[c]) == n] for n in (1, 2)]
    assert digests == {hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in lists}


def test_no_conversations(spark):
    tree, ends = prefix_tree.prefix_tree(prefix_tree.number_turns(spark.createDataFrame([], SCHEMA)))
    assert tree.count() == ends.count() == prefix_tree.end_digests(ends).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_sums(spark, shape):
    rng, n = random.Random(5), 120
    up = {i: None if i == 0 else {"chain": i - 1, "star": 0, "random": rng.randrange(i)}[shape] for i in range(n)}
    up |= {n: None, n + 1: n}  # a second tree
    value = {i: rng.choice([None, 1, 5]) for i in up}
    total = defaultdict(int)
    for i in up:
        at = i
        while at is not None:
            total[at] += value[i] or 0
            at = up[at]
    tree = spark.createDataFrame([(i, up[i], value[i]) for i in up], "id long, above long, value long")
    assert {r.id: r.value for r in contraction.subtree_sums(tree, "id", "above", ["value"]).collect()} == {i: total[i] for i in up}
