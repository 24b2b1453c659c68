"""Exact token counts at every prefix of a text, by dynamic programming over its bytes.

Byte-pair encoding has a property that allows this: the tokens of a piece without its last
token are the tokens of the shorter piece.  So the last token at a byte is the one known token
that ends there and can follow the last token at the byte where it starts, and its count is
one more than the count there.  Whether two tokens can follow each other is asked once for a
pair.  Counts at all prefixes answer at once how many tokens a text has and where to cut it
for a budget; no prefix is encoded again.

The count is not monotone: one more letter can turn two tokens into one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

# Chunks and pairs of tokens that a task remembers, and the longest chunk it remembers.
KEPT = 500_000
LONGEST = 200
# A chunk starts at a blank that follows a word, so white space is never divided between two.
CHUNK = re.compile(r"(?<=\S) ")
SPLIT_SPACE = re.compile(r"\s ")
# Bytes of a piece whose counts serve all pieces that begin with them.
STEM = 6
# Letters below this character take one or two bytes and count as letters in every version of Unicode.
PLAIN = "\u0250"
# How byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves, the others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
WRITTEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
# The step of a piece of one token and character.
ONE = array("h", [1]).tobytes()


class PrefixCounter:
    """Counts the tokens at every prefix for a byte-level tokenizer that splits texts into pieces."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self.longest: dict[str, int] = {}  # token that ends in these three bytes
        for token in self.vocabulary:
            self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 0))
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.stems: dict[str, tuple[list[int], list[str]]] = {}
        self.first, self.later = _Chunks(self, ""), _Chunks(self, " ")

    def follows(self, a: str, b: str) -> bool:
        """Whether the text of two tokens is encoded as these two."""
        _trim(self.pairs)
        known = self.pairs[a, b] = [t.value for t in self.tokenize(a + b)] == [a, b]
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts after 0, 1, ... bytes of a piece, given as one character for each byte."""
        if len(piece) <= STEM:
            return self._extend(piece, [0], [""])[0]
        stem = piece[:STEM]
        known = self.stems.get(stem)
        if known is None:
            _trim(self.stems)
            known = self.stems[stem] = self._extend(stem, [0], [""])
        return self._extend(piece, known[0][:], known[1][:])[0]

    def _extend(self, piece: str, counts: list[int], last: list[str]) -> tuple[list[int], list[str]]:
        """Goes on from the counts and last tokens of a piece's first bytes to its end."""
        vocabulary, longest, pairs = self.vocabulary, self.longest, self.pairs
        for end in range(len(counts), len(piece) + 1):
            start = max(0, end - longest.get(piece[max(0, end - 3):end], 2))
            while True:
                token = piece[start:end]
                if token in vocabulary:
                    if not start:
                        break
                    known = pairs.get((last[start], token))
                    if known or known is None and self.follows(last[start], token):
                        break
                start += 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts, last

    def chunk_counts(self, text: str) -> list[int]:
        """Token counts after each character of a text without special tokens."""
        out, total, space = [], 0, None
        for piece, (start, end) in self.split(text):
            part, counts = text[start:end], self.piece_counts(piece)
            ends = range(1, len(part) + 1) if len(part) == len(piece) else np.cumsum([len(c.encode()) for c in part]).tolist()
            here = [total + counts[e] for e in ends]
            if part in ("'re", "'ve", "'ll"):  # without its last letter, the sign and the other letter stand alone
                here[1] = total + 2
            if space is not None and part[0].isspace():  # a text that ends here has all its white space in one piece
                before, blanks = space
                here[0] = before + self.piece_counts(blanks + piece[:ends[0]])[-1]
            space = (total, piece) if part.isspace() else None
            out += here
            total += counts[-1]
        return out

    def steps(self, text: str) -> np.ndarray:
        """The change of the token count with each character."""
        if not self.special or not self.special_pattern.search(text):
            return self._plain_steps(text)
        done, at = [], 0
        for found in self.special_pattern.finditer(text):
            before = int(self._plain_steps(text[at:found.start()]).sum(dtype=np.int64))
            steps = self._plain_steps(text[at:found.end() - 1]).astype(np.int64)
            done.append(np.append(steps, before + 1 - steps.sum()))
            at = found.end()
        return np.concatenate([*done, self._plain_steps(text[at:])])

    def _plain_steps(self, text: str) -> np.ndarray:
        chunks = CHUNK.split(text) if SPLIT_SPACE.search(text) else text.split(" ")
        _trim(self.first)
        _trim(self.later)
        return np.frombuffer(self.first[chunks[0]] + b"".join(map(self.later.__getitem__, chunks[1:])), np.int16)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of the first 1, 2, ... characters of a text."""
        return np.cumsum(self.steps(text), dtype=np.int64)


class _Chunks(dict):
    """Steps of chunks of text, as 16-bit numbers, computed once."""

    def __init__(self, counter: PrefixCounter, lead: str):
        super().__init__()
        self.counter, self.lead = counter, lead

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() and max(chunk) < PLAIN:  # one piece
            text = self.lead + chunk
            counts = self.counter.piece_counts(text.encode().decode("latin-1").translate(WRITTEN))
            if len(counts) > len(text) + 1:
                counts = [counts[e] for e in accumulate((1 if c < "\x80" else 2 for c in text), initial=0)]
        elif chunk[-1:] in (",", ".") and chunk[:-1].isalpha() and max(chunk) < PLAIN:
            return self[chunk[:-1]] + ONE
        else:
            line, _, rest = chunk.partition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():  # the line break is a piece of its own
                return self[line] + ONE + self.counter.first[rest]
            counts = [0, *self.counter.chunk_counts(self.lead + chunk)]
        steps = array("h", map(sub, counts[1:], counts)).tobytes()
        if len(chunk) <= LONGEST:
            self[chunk] = steps
        return steps


def _trim(known: dict) -> None:
    if len(known) > KEPT:  # frequent entries came first
        while len(known) > KEPT // 2:
            known.popitem()


@lru_cache(maxsize=1)
def prefix_counter(model: str) -> PrefixCounter:
    """The counter for a tokenizer file's content; what it has learnt serves all tasks of a worker."""
    return PrefixCounter(Tokenizer.from_str(model))


def tokenizer_text(tokenizer: str | None) -> str:
    """A tokenizer file's content, read by the driver; the default lies in the folder TOKENIZER_DIR."""
    return Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def count_tokens(docs: DataFrame, limit: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Counts the tokens of ``text`` and tells where to cut it for a budget of ``limit`` tokens.

    Returns for each row ``doc_id, n_bytes, n_tokens, over_limit, fit_chars``: the last is the
    length in characters of the longest prefix that has at most ``limit`` tokens.  A null text
    is empty and has no tokens.  Special tokens inside a text count as one.  Other columns are
    not read; repeated rows are counted each time; an empty table stays empty.
    """
    model = tokenizer_text(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model)
        for batch in batches:
            totals, fits = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                steps = counter.steps(text)
                totals.append(int(steps.sum(dtype=np.int64)))
                within = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit) if totals[-1] > limit else None
                fits.append(len(text) if within is None else int(within[-1]) + 1 if len(within) else 0)
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            total = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, total, pc.greater(total, limit), pa.array(fits, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")


def prefix_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token count at every prefix, to answer later questions about budgets without a tokenizer.

    Returns ``doc_id, counts`` for each row: ``counts[i]`` is the number of tokens of the
    first i + 1 characters.  A null or empty text has an empty list.
    """
    model = tokenizer_text(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                counts = pa.array([counter.counts(text.as_py() or "").astype(np.int32)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], pa.int64()), counts], ["doc_id", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, counts array<int>")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents of the folder, against a limit of 1024."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
