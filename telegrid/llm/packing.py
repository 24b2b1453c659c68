"""Packing of tokenized texts into fixed-length training sequences.

Texts longer than a sequence are cut into full ones and a rest.  How to combine the rest is
a cutting-stock problem on the histogram of lengths, in classes of 16 tokens: a linear
program over patterns of classes, solved by column generation.  Each new pattern comes from
a knapsack on the program's prices, by dynamic programming.  Patterns are rounded down, what
remains is filled greedily, and texts take the places of their class by rank.

Only the histogram (one row for each class) reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from telegrid.session import written

CAPACITY = 4096
CLASS = 16
END = 2
BINS = 1024
# Words whose ids a task keeps at a time.
KEPT = 1_000_000


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, computed once.

    The vocabulary splits texts at white space and between letters and signs and reads
    capitals as small letters, so the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes() if word.islower() else self[word.lower()]
        elif len(word) > 1 and word[-1] in ",." and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > KEPT:  # frequent words came first
            while len(self) > KEPT // 2:
                self.popitem()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Cuts the ids of every text, closed by the id ``end``, into pieces of ``capacity`` and a rest.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` for each piece.  A null text is
    empty: its only id is ``end``.  ``tokenizer`` is the path of a tokenizer file that the
    driver reads; it must be one for which WordIds holds.
    """
    model = Path(tokenizer).read_text()
    close = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(Tokenizer.from_str(model))
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + close
                n = len(ids) // 4
                rows += [(doc, i, min(capacity, n - i), zlib.crc32(ids[4 * i:4 * (i + capacity)]), n) for i in range(0, n, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(value: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``room`` with items, each as often as wanted."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        n = np.searchsorted(size, space, side="right")
        if n:
            total = value[:n] + best[space - size[:n]]
            i = int(np.argmax(total))
            if total[i] > best[space]:
                best[space], last[space] = total[i], i
    pattern, space = np.zeros(len(value)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= size[last[space]]
    return best[room], pattern


def cutting_patterns(size: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size, times used) that hold the demand in few bins of ``room``.

    ``size`` rises, from 1 to ``room``.  Column generation ends when no pattern can save more
    than the share ``gap`` of the bins.
    """
    n = len(size)
    patterns = np.diag((room // size).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(50 * n):
        value, pattern = _best_pattern(inverse.sum(0), size, room)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        rises = change > 1e-9
        ratio = np.where(rises, used / np.where(rises, change, 1), np.inf)
        out = int(np.argmin(ratio))
        used -= ratio[out] * change
        used[out] = ratio[out]
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(n) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    times = np.floor(np.maximum(used, 0) + 1e-7).astype(int)
    left = demand - (patterns @ times).astype(int)
    for i in np.flatnonzero(left < 0):  # a use that rounding let slip above the demand
        while left[i] < 0:
            j = int(np.flatnonzero((patterns[i] > 0) & (times > 0))[0])
            times[j] -= 1
            left += patterns[:, j].astype(int)
    result = [(patterns[:, j].astype(int), int(t)) for j, t in enumerate(times) if t]
    while left.any():  # largest first
        fill, space = np.zeros(n, int), room
        for i in np.flatnonzero(left)[::-1]:
            fill[i] = min(left[i], space // size[i])
            space -= fill[i] * size[i]
        t = int((left[fill > 0] // fill[fill > 0]).min())
        result.append((fill, t))
        left = left - t * fill
    return result


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    No sequence exceeds ``capacity`` and its pieces leave no gaps.  Columns of these two names
    are replaced; an empty table stays empty.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*names).alias("row"), "length", F.ceil(F.col("length") / CLASS).cast("int").alias("class"),
                         F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(BINS)).alias("bin"))
    rows = written(rows, "pieces")
    bins = rows.groupBy("class", "bin").agg(F.count("*").alias("n"))
    histogram = sorted((r["class"], r.n) for r in bins.groupBy("class").agg(F.sum("n").alias("n")).collect())

    # Places of each class: ranks from `first` on fill `each` places in every sequence from `sequence` on.
    places, sequence, first = [], 0, dict.fromkeys((c for c, _ in histogram), 0)
    if histogram:
        size, demand = np.array(histogram).T
        for pattern, times in cutting_patterns(size, demand, capacity // CLASS):
            for c, each in zip(size.tolist(), pattern.tolist()):
                if each:
                    places.append((c, first[c], first[c] + each * times, each, sequence))
                    first[c] += each * times
            sequence += times
    table = pieces.sparkSession.createDataFrame(places, "class int, first long, stop long, each long, sequence long")

    before = bins.withColumn("before", F.sum("n").over(Window.partitionBy("class").orderBy("bin")) - F.col("n")).drop("n")
    ranked = rows.join(before, ["class", "bin"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("class", "bin").orderBy("length", "row")) - 1)
    # At most as many patterns as twice the classes, each with as many rows as its classes.
    placed = ranked.join(F.broadcast(table), "class").where("rank >= first and rank < stop").withColumn(
        "sequence_id", F.expr("sequence + (rank - first) div each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "class", "rank")
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).select("row.*", "sequence_id", "offset")


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """All documents of the folder, packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packs ``text`` of every row; the tokenizer file defaults to that of TOKENIZER_DIR."""
    return pack_pieces(tokenize_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
