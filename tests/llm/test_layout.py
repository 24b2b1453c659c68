"""Sharding, packing, page texts and nearest vectors."""

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telegrid.llm.html_text import extract_texts, page_text
from telegrid.llm.neighbours import nearest, nearest_vectors
from telegrid.llm.packing import cutting_patterns, document_pieces, pack_documents
from telegrid.llm.sharding import document_shards, shard_rows, write_shards


def check_shards(rows, limit):
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for name, members in shards.items():
        size = sum(m.bytes or 0 for m in members)
        assert size == members[0].shard_bytes and (size <= limit or len(members) == 1)
        # No other shard lies below this one, and its parent was over the limit.
        assert not any(s != name and s.startswith(name) for s in shards)
        if name:
            assert sum(m.bytes or 0 for s, ms in shards.items() if s.startswith(name[:-1]) for m in ms) > limit


def test_shards_fit_and_split_only_when_full(spark):
    table = spark.range(3000).select((F.col("id") * 7).alias("doc_id"), (F.col("id") % 97).alias("bytes"), F.lit("old").alias("shard"))
    odd = spark.createDataFrame([(None, 5, ""), (1, None, ""), (2, 50_000, "")], "doc_id long, bytes long, shard string")
    for limit in (10 ** 9, 9000, 700):
        rows = shard_rows(table.union(odd), "doc_id", F.col("bytes"), limit).collect()
        assert len(rows) == 3003
        check_shards(rows, limit)
    hot = shard_rows(spark.range(500).select(F.lit(1).alias("doc_id"), F.lit(10).alias("bytes")), "doc_id", F.col("bytes"), 100).collect()
    assert len(hot) == 500 and all(r.shard_bytes <= 100 for r in hot)
    assert shard_rows(table.limit(0), "doc_id", F.col("bytes")).count() == 0


def test_rows_that_share_all_bits_are_kept(spark):
    """Among 20,000 rows of one key, some pairs agree on all bits of their hash."""
    rows = shard_rows(spark.range(20_000).select("id", F.lit(1).alias("doc_id"), F.lit(10).alias("bytes")), "doc_id", F.col("bytes"), 15).collect()
    assert len({r.id for r in rows}) == len(rows) == len({r.shard for r in rows}) == 20_000
    assert any(len(r.shard) > 62 for r in rows)


def test_whole_documents_are_written_by_shard(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = document_shards(spark, f"{data_root}/sf0.001", f"{tmp_path}/one").collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} == {""}
    assert spark.read.parquet(f"{tmp_path}/one").select(docs.columns).exceptAll(docs).isEmpty()
    size = F.octet_length("text")
    shards = write_shards(docs, "doc_id", size, f"{tmp_path}/many", 50_000)
    check_shards(shards.withColumn("bytes", size).collect(), 50_000)
    assert docs.exceptAll(shards.select(docs.columns)).isEmpty()
    assert len(os.listdir(f"{tmp_path}/many")) > 2


def check_pieces(rows, texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert docs.keys() == texts.keys()
    for doc, pieces in docs.items():
        ids = np.array(model.encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) // 4 and p.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + p.length)])
            at += p.length
        assert at == len(ids) // 4
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096
    return sum(r.length for r in rows) / (4096 * len(sequences))


def test_packed_documents(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert check_pieces(document_pieces(spark, f"{data_root}/sf0.01").collect(), texts) > 0.97


def test_odd_texts_are_packed(spark):
    texts = {1: None, 2: "", 3: " \n \t", 4: "Été, it's <|endoftext|> x. İ é 日本 don't!!", 5: "word " * 20000, 6: "a,b.c A.B., 12,3"}
    df = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, length int")
    check_pieces(pack_documents(df).collect(), texts)
    assert pack_documents(df.limit(0)).count() == 0


def test_patterns_hold_the_demand():
    rng = np.random.default_rng(3)
    for size, room in ((np.arange(1, 33), 32), (np.array([5, 7, 16]), 16), (np.array([32]), 32)):
        demand = rng.integers(1, 200, len(size))
        patterns = cutting_patterns(size, demand, room)
        assert (sum(p * t for p, t in patterns) == demand).all() and all(p @ size <= room for p, _ in patterns)
        if len(size) == 32:
            # Items of more than half the room never share it; rounding costs a bin for each pattern at most.
            assert sum(t for _, t in patterns) <= 1.01 * max(demand @ size / room, demand[size > room / 2].sum()) + len(size)


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("a < b &amp; c", "a < b & c"), ("<p>one<p>two", "one\n\ntwo"), ("x<br><br>y", "x\n\ny"),
    ("<head><title>t</title></head><body>b<script>if (a</b) x('<p>')</script>c", "bc"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>z", "- a\n- b\n  1. c\n  2. d\n\nz"),
    ("<table><tr><th>name<th>n<tr><td>a long one<td>1</table>", "name        n\na long one  1"),
    ("<div hidden>no</div><p style='Display: none'>no</p><span title='>'>yes</span>", "yes"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<b>bold</b>ly  done<!-- no -->", "boldly done"), ("</p></div>text<", "text<"),
    ("<html><head><title>T</title><p>Hello", "Hello"), ("<head>\n<meta charset=utf-8><style>p {}</style>\nHello <b>you</b>", "Hello you"),
    ("so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>\\frac</annotation></semantics></math>.", "so x= 1 2 ."),
    ("<p>see <svg><title>t</title><defs><text>no</text></defs><defs/><path d='M0'/><text>in</text><text fill=none>out</text><text display=none>no</text></svg> here", "see in out here"),
    ("Note <textarea>a &lt; b\n <i>c</textarea> end<textarea hidden>no</textarea>", "Note\na < b\n <i>c\nend"),
])
def test_page_text(source, text):
    assert page_text(source) == text


def test_apostrophes_and_unclosed_elements():
    assert page_text("<p data-x=it's>Hello there</p><p>I don't go</p><p>end</p>").split("\n\n") == ["Hello there", "I don't go", "end"]
    assert page_text("""<p title = "a > b" class='x'y">one</p>""") == "one"
    start = time.time()
    assert page_text("<div>x" * 100_000).split() == ["x"] * 100_000
    assert time.time() - start < 20


def test_pages_and_deep_nesting(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    texts = extract_texts(pages).collect()
    assert len(texts) == pages.count() and all(t.text and "track(" not in t.text and "<p>" not in t.text for t in texts)
    assert page_text("<div>" * 50_000 + "deep").endswith("deep")


def brute_force(ids, vectors, k=20):
    best = {}
    for i, q in zip(ids, vectors):
        if i % 20 == 0:
            score = (vectors * q).sum(1)
            best[i] = [ids[j] for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
    return best


def test_recall_of_nearest_vectors(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    want = brute_force(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float))
    got = {}
    for r in nearest_vectors(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) > 0.9


def test_small_tables_give_all_candidates(spark):
    vectors = np.random.default_rng(5).standard_normal((10, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest(df, F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(i, j) for i in range(10) for j in range(10) if i != j} and len(rows) == 90


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(0, 60)] + [(100, [2.0, 1.0]), (101, None), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (105, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, score double")
    got = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[0] == [(100, 2.0), (1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)] and got[100] == [(i, 2.0) for i in range(5)] and len(got) == 4
    assert nearest(df.limit(0), F.lit(True)).count() == 0
