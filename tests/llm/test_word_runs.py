"""Runs and Lyndon words against brute force.  All texts are made up for the tests."""

import hashlib

import numpy as np
from hypothesis import given, settings, strategies as st

from telegrid.llm.word_runs import find_runs, lyndon_groups, repeated_stretches, run_digests, text_runs


def slow_lyndon(s):
    """Length of the longest prefix of each suffix that is smaller than all its own suffixes."""
    return [max(k for k in range(1, len(s) - i + 1) if all(s[i:i + k] < s[j:i + k] for j in range(i + 1, i + k))) for i in range(len(s))]


def slow_runs(s, least=6, power=4):
    found = set()
    for i in range(len(s)):
        for q in range(1, len(s) - i):
            j = i + q
            while j < len(s) and s[j] == s[j - q]:
                j += 1
            if i and s[i - 1] == s[i - 1 + q]:
                continue
            if j - i >= max(least, power * q) and not any(all(s[x] == s[x + p] for x in range(i, j - p)) for p in range(1, q)):
                found.add((i, j - i, q))
    return found


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_lyndon_words(s):
    sizes, groups = lyndon_groups(s)
    assert sizes == slow_lyndon(s)
    words = [tuple(s[i:i + n]) for i, n in enumerate(sizes)]
    assert len(set(zip(words, groups))) == len(set(words)) == len(set(groups))


PARTS = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)), max_size=6)


@settings(max_examples=500, deadline=None)
@given(PARTS)
def test_runs(parts):
    s = [x for phrase, times in parts for x in phrase * times]
    assert find_runs(s) == slow_runs(s)
    hashes = np.array(s, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    stretches = repeated_stretches(hashes, np.zeros(len(s), int))
    assert {(a + i, n, q) for a, b in stretches for i, n, q in find_runs(s[a:b])} == slow_runs(s)


def test_long_texts():
    fib = [0, 1]
    a, b = [0], [0, 1]
    while len(b) < 20_000:
        a, b = b, b + a
    assert find_runs(b) == set()  # a Fibonacci word repeats nothing four times
    assert find_runs(fib * 10_000) == {(0, 20_000, 2)}
    assert find_runs([7] * 20_000) == {(0, 20_000, 1)}


def test_texts(spark):
    rows = [(1, None, 1), (2, "", 1), (3, " \n\t", 1), (4, "go on " * 4 + "stop", 1), (4, "go on " * 4 + "stop", 1),
            (None, "a a a a a a b b b b b b", 1), (6, "A a A a a", 1), (7, "Haß\u00a0x " * 6 + "\n end", 1), (8, "x y z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in text_runs(docs).collect()]
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "go on stop"), (4, [(0, 8, 2)], "go on stop"),
                   (None, [(0, 6, 1), (6, 6, 1)], "a b"), (6, [], "A a A a a"), (7, [(0, 6, 1)], "Haß\u00a0x end"), (8, [], "x y z")]
    assert text_runs(docs.limit(0)).collect() == []


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c", ), (2, None)], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(first) == (1, 2, 9, 6, 1, 6000, sha("0,8,2\n9,6,1\n"), sha("a b x c"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha(""))
