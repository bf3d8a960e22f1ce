"""The tree of common openings against a plain Python version, on made-up turns."""

import hashlib
import random
from collections import defaultdict

from vinlake.llm import prefix_tree as module
from vinlake.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(spark, conversations):
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    want = plain_tree(conversations)
    assert len(got) == len(want) and set(got) == want


def test_random_conversations(spark, monkeypatch):
    draw = random.Random(3)
    texts = ["", "yes", "yes  no", "why\tnot so", "é  "]
    monkeypatch.setattr(module, "BLOCK", 2)
    check(spark, {c: [(draw.choice(["user", "assistant", ""]), draw.choice(texts))
                      for _ in range(draw.choice([0, 0, 1, 2, 3, 5]))] for c in range(-40, 9000, 37)})


def test_one_long_conversation_and_copies_of_its_opening(spark):
    long = [("user", f"turn {i}") for i in range(3000)]
    check(spark, {1: long[:3], 2: long[:3], 5: long[:60], 9: [], 12: [("user", "turn 0")]})
    got = {r.depth: r for r in prefix_tree(spark.createDataFrame(
        [(7, i, *t, "") for i, t in enumerate(long)] + [(3, i, *t, "") for i, t in enumerate(long[:2])], SCHEMA)).collect()}
    assert len(got) == 3001 and got[0].saved_tokens == 4 and got[2].conv_id == 3 and got[3].conv_id == 7


def test_order_repeats_and_missing_values(spark):
    rows = [(1, None, "user", "first", ""), (1, 2, "user", "b", ""), (1, 2, "user", "b", ""), (None, 1, "user", "x", ""),
            (2, 5, "user", "first", ""), (2, 6, "user", "b", "")]
    got = {(r.conv_id, r.depth): r for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert [got[1, d].n_convs for d in range(4)] == [2, 2, 2, 1]
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
