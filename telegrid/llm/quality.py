"""Quality of texts: plain limits on statistics, then boosted trees over them.

Trees learn from labelled texts.  More signs, repeated lines or repeated phrases can only
lower a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from telegrid.llm.boosting import BoostedTrees, train_trees
from telegrid.llm.samples import labelled_texts
from telegrid.llm.wordhash import byte_slices, hash_words, mix, text_bytes, word_bounds

SIGNS = b"#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 50
# Most labelled texts that training reads.
SAMPLE = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_distinct_words", "n_capitals", "n_digits", "n_lines")
# Of the features below, in their order: those that may only lower the score.
DIRECTION = np.array([0, 0, -1, -1, -1, 0, 0, 0, 0])

_IS_SIGN, _IS_CAPITAL, _IS_DIGIT = (np.isin(np.arange(256), list(c)) for c in (SIGNS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"))
_IS_FIRST = (np.arange(256) & 0xC0) != 0x80  # first byte of a character


def text_counts(texts: pa.Array) -> np.ndarray:
    """COUNTS and MORE of every text, a row for each; a null text has none of anything."""
    out = []
    for at, part in byte_slices(texts):
        raw, offsets = text_bytes(part)
        starts, ends = word_bounds(raw, offsets)
        words = hash_words(raw, starts, ends, fold=False)
        first = np.searchsorted(starts, offsets)
        runs = mix(words[:-2] + mix(words[1:-1] + mix(words[2:]))) if len(words) > 2 else words[:0]

        def total(marks: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks[raw], dtype=np.int64)))[offsets])

        chars = np.concatenate(([0], np.cumsum(_IS_FIRST[raw], dtype=np.int64)))
        held = np.concatenate(([0], np.cumsum(chars[ends] - chars[starts])))
        signs, capitals, digits = total(_IS_SIGN), total(_IS_CAPITAL), total(_IS_DIGIT)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            repeated = 0
            if b - a > 3:
                _, which, n = np.unique(runs[a:b - 2], return_inverse=True, return_counts=True)
                again = n[which] > 1
                covered = np.zeros(b - a, bool)
                for k in range(3):
                    covered[k:k + len(again)] |= again
                repeated = int(covered.sum())
            lines = raw[offsets[i]:offsets[i + 1]].tobytes().split(b"\n")
            full = [x for x in lines if x.strip(b" \t\n\r\x0b\x0c")] if len(lines) > 1 else []
            out.append((b - a, held[b] - held[a], signs[i], len(full) - len(set(full)), repeated,
                        len(np.unique(words[a:b])), capitals[i], digits[i], len(lines)))
    return np.array(out, np.int64).reshape(-1, len(COUNTS + MORE))


def features(counts: np.ndarray) -> np.ndarray:
    """Counts as shares of the words, so long and short texts compare."""
    n = np.maximum(1, counts[:, :1])
    return np.column_stack([np.log1p(counts[:, 0]), counts[:, 1:] / n])


def fit_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Trains on at most SAMPLE labelled texts, chosen by a hash of doc_id.  ``labels`` has
    doc_id and quality (1 is good); rows with nulls are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(list(text_counts(batch.column(1))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, batch.column(2)], ["doc_id", "counts", "quality"])

    known = labelled_texts(docs, labels, "quality", {(0, 1): SAMPLE}).select(F.col("doc_id").cast("long"), "text", "quality")
    rows = known.mapInArrow(count, "doc_id long, counts array<long>, quality int").groupBy("doc_id", "quality").agg(
        F.min("counts").alias("counts")).orderBy("doc_id", "quality").collect()
    counts = np.array([r.counts for r in rows], np.int64).reshape(-1, len(COUNTS + MORE))
    return train_trees(features(counts), np.array([r.quality for r in rows], float), DIRECTION)


def rate_texts(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Statistics and verdict of every whole text.

    Returns ``doc_id``, COUNTS, ``base_failed`` (under LEAST_WORDS words, or over MOST_REPEATED
    percent of them in repeated phrases), ``quality`` (0 to 1) and ``kept``.  A null text is
    one without words, so it fails.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(1))
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
            score = model.score(features(counts))
            columns = [batch.column(0), *(pa.array(c) for c in counts.T[:len(COUNTS)]), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "quality", "kept"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, quality double, kept boolean"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document of the folder, learnt from its labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return rate_texts(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
