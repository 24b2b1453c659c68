"""The conversation trie against brute force.  All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from telegrid.llm.conversation_trie import Minima, block_nodes, prefix_trie, shared_turns

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def slow_trie(conversations):
    """``conversations``: id -> tuple of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(m[:-1] == node for m in members if m), sum(m not in parents for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def table(spark, conversations):
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def found(df):
    rows = [tuple(r) for r in df.select(COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=5), min_size=1, max_size=12))
def test_one_block(lists):
    lists = sorted(lists)
    conversations = {i * 7 % 13: tuple(("", "x" * (t + 1)) for t in turns) for i, turns in enumerate(lists)}
    ids = np.array(list(conversations))
    order = sorted(range(len(lists)), key=lambda i: (lists[i], ids[i]))
    turns = np.array([(t, t, t + 1) for i in order for t in lists[i]], np.int64).reshape(-1, 3)
    first = np.concatenate(([0], np.cumsum([len(lists[i]) for i in order])))
    got = block_nodes(ids[order], first, turns, -1, -1).select(COLUMNS).to_pylist()
    assert {tuple(r.values()) for r in got} == slow_trie(conversations) and len(got) == len(slow_trie(conversations))


@given(st.lists(st.integers(0, 5), min_size=1, max_size=20), st.data())
def test_minima(values, data):
    a = data.draw(st.integers(0, len(values) - 1))
    b = data.draw(st.integers(a + 1, len(values)))
    least = data.draw(st.integers(0, 6))
    minima, at = Minima(np.array(values)), np.array([a])
    assert minima.over(at, np.array([b])) == min(values[a:b])
    assert minima.reach_right(at, np.array([least])) == next((i for i in range(a, len(values)) if values[i] < least), len(values))
    assert minima.reach_left(np.array([b]), np.array([least])) == next((i + 1 for i in range(b - 1, -1, -1) if values[i] < least), 0)


def test_shared_turns():
    turns = np.array([[1], [2], [1], [2], [3], [1]])
    assert shared_turns(turns, np.array([0, 2, 5, 5, 6])).tolist() == [0, 2, 0, 0]


@pytest.mark.parametrize("block, most", [(1, 3), (40, 2), (1 << 20, 2)])
def test_many_blocks(spark, block, most):
    rng = random.Random(block)
    conversations = {c: tuple((rng.choice("ua"), "x" * rng.randint(0, most)) for _ in range(rng.choice([0, 1, 2, 3, 3, 4]))) for c in range(0, 900, 3)}
    conversations |= {c: (("u", "hello"), ("a", "hi")) for c in range(1, 900, 3)}  # one large group of copies
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(prefix_trie(*table(spark, conversations), block=block)) == slow_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    rows = [(1, 0, "u", "a", 1), (1, None, None, None, 1), (2, None, "", "", 1), (2, 5, "u", "a", 1), (3, 1, "u", "é🙂", 1), (3, 1, "u", "é🙂", 1),
            (None, 1, "u", "a", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    want = slow_trie({1: (("", ""), ("u", "a")), 2: (("", ""), ("u", "a")), 3: (("u", "é🙂"),) * 2})
    assert found(prefix_trie(turns)) == want
    assert prefix_trie(turns.limit(0)).collect() == []
    assert found(prefix_trie(turns.limit(0), turns.where("conv_id = 3"))) == slow_trie({3: ()})
