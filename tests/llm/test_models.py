"""Toxicity and quality models.  Insults in here are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from telegrid.llm.boosting import train_trees
from telegrid.llm.quality import COUNTS, document_quality, text_counts
from telegrid.llm.toxicity import document_toxicity, letters, suspicion, train, word_scores


def test_held_out_toxicity(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = document_toxicity(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 10000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    known = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in known]) > 0.95
    assert np.mean([p for p, y in known if y == 1]) > 0.75 and np.mean([p for p, y in known if y == 0]) < 0.02


def test_insults_with_gaps_are_known():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vel"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join([word() for _ in range(40)] + ["grumblefax", "zwiddler"] * (i % 2)) for i in range(200)]
    model = train(texts, [i % 2 for i in range(200)])
    score = lambda text: float(model.score(np.array(suspicion(word_scores([letters(t) for t in text.split()], model.weights)))))
    assert score("kalo grum-blefax z.w.i.d.d.l.e.r") > 0.5 and score("kalo grumblxefax zwiddlyer") > 0.5
    assert score("kalo miren tusa") < 0.5
    assert train(["a", "b"], [0, 0]).score(np.array([1.0]))[0] < 0.01


def naive_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts():
    texts = [None, "", " \n ", "a", "a b", "a b c a b c", "a a a a", "A b c a b c", "é x\n\né x\n é x", "x " * 9000, "### a|b\nq\nq\n", "a b c", "b c d", "y" * 2_000_000]
    assert [tuple(r[:5]) for r in text_counts(pa.array(texts, pa.string())).tolist()] == [naive_counts(t) for t in texts]


def test_quality_of_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{d}/labels.parquet").collect()}
    rows = document_quality(spark, d).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n = naive_counts(docs[r.doc_id])
        assert tuple(r[c] for c in COUNTS) == n and r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and not (r.kept and r.base_failed)
    known = [(r.kept, labels[r.doc_id]) for r in rows if r.doc_id in labels and not r.base_failed]
    assert np.mean([k == q for k, q in known]) > 0.95


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (4000, 3))
    y = (x[:, 0] + x[:, 1] ** 2 + 0.3 * rng.standard_normal(4000) > 0.3).astype(float)
    model = train_trees(x[:3000], y[:3000], np.array([1, 0, -1]))
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    grid = np.zeros((50, 3))
    for f, sign in ((0, 1), (2, -1)):
        for row in x[:40]:
            grid[:] = row
            grid[:, f] = np.linspace(-1, 1, 50)
            assert (sign * np.diff(model.score(grid)) >= -1e-12).all()
    assert train_trees(np.zeros((0, 3)), np.zeros(0), np.zeros(3)).score(x[:2]).shape == (2,)
