"""Token counts at every prefix against the tokenizer itself.  All texts are made up for the tests."""

import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from telegrid.llm.token_counts import PrefixCounter, count_tokens, prefix_token_counts

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
COUNTER = PrefixCounter(TOKENIZER)


def encoded(text):
    return len(TOKENIZER.encode(text, add_special_tokens=False).ids)


def check(text):
    assert COUNTER.counts(text).tolist() == [encoded(text[:i + 1]) for i in range(len(text))]


@pytest.mark.parametrize("text", [
    "", " ", "  ", "a", " a", "a b", "Hello, world!  Two  blanks\n\nand lines \n x\t\ty   ", "they'll we've you're I'd it's 'twas '", "\n's  's 're",
    "naïve café — übergrößen 日本語のテキスト 🙂🙂 　wide space", "------------------------------------ ====== \x1c \x1d\x00",
    "a<|endoftext|>b", "word <|endoftext|> <|endoftext|><|endo", "aaaaaaaaaaaaaaaaaaaaaabababababab", "            deep\n        indent\n",
    "12345678901234567890 0x7fffffff 3.14159", "supercalifragilisticexpialidocious antidisestablishmentarianism",
])
def test_each_prefix(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(list(" \n\t'-.,aeionrstlhd<|>19")), st.characters(exclude_categories=["Cs", "Cn"], max_codepoint=0x20000)), max_size=40))
def test_any_text(text):
    check(text)


def test_long_texts_stay_quick():
    text = "x7Qv" * 25_000
    assert COUNTER.counts(text)[-1] == encoded(text)


def test_budgets(spark):
    long = "One more word, " * 500
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "héllo wörld", None), (None, long, "x"), (5, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit, r.fit_chars) for r in count_tokens(docs, limit=100).collect()}
    fit = max(i for i in range(len(long) + 1) if i < 1000 and encoded(long[:i]) <= 100)
    assert got == {(1, 0, 0, False, 0), (2, 0, 0, False, 0), (3, 13, encoded("héllo wörld"), False, 11),
                   (None, len(long), encoded(long), True, fit), (5, len(long), encoded(long), True, fit)}
    assert count_tokens(docs, limit=100).count() == 6
    assert count_tokens(docs.limit(0)).collect() == []
    counts = {r.doc_id: r.counts for r in prefix_token_counts(docs).collect()}
    assert counts[1] == [] and counts[3] == [encoded("héllo wörld"[:i + 1]) for i in range(11)]


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert got == {r.doc_id: encoded(r.text or "") for r in docs.collect()}
