"""Stages of the corpus pipeline on small tables with odd rows (all texts are made up for the tests)."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

# ``copy``, ``key``, ``n`` and ``score`` are columns of the user's own.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, copy int, key string, n int, score string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", len(t or ""), 7, "k", 0, "s") for i, t, s in rows], SCHEMA)


def long_text(word, n=40):
    return " ".join(f"{word}{i}" for i in range(n))


def test_near_copies_leave_one_of_each_group(spark, sf_small):
    a, b = long_text("a"), long_text("b")
    docs = documents(spark, [(1, a, "x"), (None, a, "x"), (None, a + " end", "x"), (2, b, "x"), (2, long_text("c"), "x"), (3, b, "y"),
                             (None, long_text("d"), None), (4, None, "x"), (5, "", "x"), (None, None, "x"), (6, long_text("e"), "x"), (6, long_text("e"), "x")])
    got = pipeline.keep_one_of_near_copies(spark, docs, sf_small)
    assert got.columns == docs.columns
    firsts = Counter((r.text or "").split(" ")[0] for r in got.collect())
    assert firsts == {"a0": 1, "b0": 1, "c0": 1, "d0": 1, "e0": 1, "": 3}
    assert all(r.copy == 7 and r.key == "k" and r.n == 0 for r in got.collect())


def test_mix_takes_whole_rows(spark, sf_small):
    rows = [(i if i % 5 else None, long_text(f"w{i}x", 30), "ab"[i % 2]) for i in range(60)] + [(7, long_text("w7x", 30), "b")] * 2 + [(8, None, None)]
    docs = documents(spark, rows)
    got = pipeline.mix_sources(spark, docs, sf_small)
    assert got.columns == docs.columns
    rows = got.collect()
    words = Counter()
    for r in rows:
        words[r.source] += len((r.text or "").split())
    total = 62 * 30
    assert abs(words["a"] - total / 3) <= 30 and abs(words["b"] - total * 2 / 3) <= 30
    assert max(Counter(r.text for r in rows if r.text and not r.text.startswith("w7x")).values()) <= 3


def test_toxic_texts_go_whatever_their_id(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    kept = pipeline.drop_toxic(spark, docs, sf_mid)
    assert kept.columns == docs.columns
    toxic = docs.join(kept, "doc_id", "left_anti")
    assert 0 < toxic.count() < docs.count() / 5
    # The same texts without ids: learnt from the same table, judged alike.
    model = pipeline.fit_toxicity(docs, spark.read.parquet(f"{sf_mid}/labels.parquet"), ~pipeline.held_out())
    nameless = docs.selectExpr("cast(null as long) as doc_id", "text")
    assert pipeline.harmless(nameless, model).count() == kept.count()


def test_secrets_are_masked_in_place(spark, sf_small):
    docs = documents(spark, [(None, "password = hunter2hunter2 and more", "x"), (1, None, "x"), (1, "clean text", "x")])
    got = {r.text for r in pipeline.mask_found_secrets(spark, docs, sf_small).collect()}
    assert {None, "clean text"} < got and len(got) == 3 and not any("hunter2" in (t or "") for t in got)


@pytest.mark.parametrize("name,stage", pipeline.STAGES[1:])
def test_stages_take_empty_tables(spark, sf_small, name, stage):
    assert stage(spark, documents(spark, [(1, "a", "x")]).limit(0), sf_small).count() == 0
