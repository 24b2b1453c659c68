import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from telegrid.llm.components import connected_components
from telegrid.llm.jaccard import _tiles, bitmap, document_components, head, jaccard_components, overlap_bound

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Component of each row by trying all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect())


def test_matches_all_pairs_on_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    assert result(document_components(spark, f"{data_root}/sf0.01")) == brute_force(rows)


def test_chains_and_borderline_pairs(spark):
    """Texts that each change a few more words link in a chain; pairs lie on both sides of 75 %."""
    words = [f"w{i}" for i in range(60)]
    rows = []
    for n in range(30):
        text = list(words)
        for i in range(n):
            text[59 - i] = f"x{i}"
        rows.append((100 - n, " ".join(text)))
    rows += [(200 + i, " ".join(words[i:])) for i in range(0, 24, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(jaccard_components(df)) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "one two"), (7, "a b c d e"), (8, "a  b\tc d\ne"),
            (9, "a b c d e f"), (9, "a b c d e f"), (10, "É a b c d"), (11, "é a b c d"), (12, "x " * 5000), (13, "x " * 9), (14, "y" * 3_000_000)]
    df = spark.createDataFrame([(t, i, "z") for i, t in rows], "text string, doc_id long, root string")
    assert result(jaccard_components(df)) == brute_force(rows)
    none = jaccard_components(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in none] == [(None, 1, None)]
    assert jaccard_components(df.limit(0)).count() == 0


def test_copies_in_any_order(spark):
    """The smallest doc_id names a group wherever its row stands among the copies."""
    copy, near = "a b c d e f g h i j k l", "a b c d e f g h i j k l m"
    rows = [(298, copy), (3, copy), (691, copy), (40, "other words"), (7, near), (2, near), (39, "other words")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert result(jaccard_components(df)) == brute_force(rows)


def test_copies_without_an_id(spark):
    """A row without doc_id comes first among equal texts; the others still link."""
    copy, near = "a b c d e f g h i j k l", "a b c d e f g h i j k l m"
    df = spark.createDataFrame([(None, copy), (7, copy), (3, near)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_components(df).collect()} == {None: None, 7: 3, 3: 3}


def test_large_group_of_near_copies(spark):
    """Every text shares most shingles with every other; one outsider links with a single member."""
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base, f"u{i}"])) for i in range(10, 310)]
    rows.append((5, " ".join([f"v{i}" for i in range(12)] + base[:70])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(jaccard_components(df)) == brute_force(rows)


def test_linked_sets_are_found(spark):
    """Any two sets at or above the threshold have a head value in common, and the bitmaps allow them."""
    r = random.Random(7)
    for _ in range(20000):
        percent, union = r.choice([60, 75, 75, 90]), r.randint(2, 40)
        shared = -(-percent * union // 100)
        values = np.array(r.sample(range(1000), union), np.uint64)
        mine = np.array([r.random() < 0.5 for _ in range(union - shared)], bool)
        a = np.sort(np.concatenate((values[:shared], values[shared:][mine])))
        b = np.sort(np.concatenate((values[:shared], values[shared:][~mine])))
        assert shared == union or len(np.intersect1d(head(a, percent), head(b, percent)))
        assert overlap_bound(bitmap(a), len(a), bitmap(b), len(b)) >= shared


def test_texts_that_share_a_phrase_do_not_meet(spark):
    """A phrase that two texts have in common costs no comparison; near copies still meet."""
    rows = [(i, " ".join([*(f"t{i}w{k}" for k in range(60)), f"in case of {i // 2} doubt"])) for i in range(200)]
    rows.append((200, rows[0][1] + " indeed"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert _tiles(df, 5, 75).select("key").distinct().count() == 2


@pytest.mark.parametrize("edges, roots", [
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
    ([(5, 3), (3, 5), (9, 9), (8, 7), (7, -2)], {5: 3, 3: 3, 8: -2, 7: -2, -2: -2}),
    ([], {}),
])
def test_connected_components(spark, edges, roots):
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == {k: v for k, v in roots.items() if k != v}
    assert got.where(F.col("node") <= F.col("root")).count() == 0
