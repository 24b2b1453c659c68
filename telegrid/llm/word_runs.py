"""Periodic runs in the words of a text: stretches in which a phrase repeats back to back.

Every run is made of copies of a Lyndon word, its root: the smallest rotation of the repeated
phrase, under the order of words or under the reverse order.  The longest Lyndon word at each
place comes from the first phase of Baier's suffix sorter: suffixes start in one group for
each word, and groups are taken from the greatest down.  The nearest suffix of a lower group
before a member leads into it, so its own Lyndon word grows by the member's and it moves to a
new group right above its old one.  At the end each group holds the places where the same
longest Lyndon word starts.  Equal roots that follow each other are then extended to both
sides as far as words agree with those one period away.

Long texts hold few places that could lie in a run, as the words around them would have to
occur again nearby.  Only stretches in which they do are grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from telegrid.llm.wordhash import byte_slices, hash_words, mix, text_bytes, word_bounds

# Least length of a run in words and in periods.
LEAST, POWER = 6, 4


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """The length of the longest Lyndon word at each place, and a number for each such word.

    ``ranks`` holds one number for each word of the text; smaller numbers come first.
    """
    n = len(ranks)
    order = sorted(range(n), key=ranks.__getitem__)
    place = [0] * n  # of each suffix in order
    group = [0] * n  # of each suffix: where its group starts in order
    stop, size = [0] * (n + 1), [1] * (n + 1)  # of each group: its end in order, and the length of its Lyndon word
    start = 0
    for at, i in enumerate(order):
        if ranks[i] != ranks[order[start]]:
            start = at
        place[i], group[i], stop[start] = at, start, at + 1
    before = [-1] * n  # the nearest suffix of a lower group
    end = n
    while end:
        current = group[order[end - 1]]
        leads: dict[int, int] = {}
        for i in sorted(order[current:end]):
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = before[j]
            before[i] = j
            if j >= 0:
                leads[j] = leads.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in leads.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(moves):  # those with more copies behind them come later in order
            members = moves[times, old]
            last = stop[old]
            new = last - len(members)
            for at, j in enumerate(members, new):
                other = order[at]
                order[at], order[place[j]] = j, other
                place[other], place[j] = place[j], at
            stop[old], stop[new] = new, last
            size[new] = size[old] - times * size[current]
            for j in members:
                group[j] = new
        end = current
    return [size[g] for g in group], group


def find_runs(words: list, least: int = LEAST, power: int = POWER) -> set[tuple[int, int, int]]:
    """All runs of at least ``least`` words and ``power`` periods, as start, length and period.

    ``words`` may hold any values that can be ordered; ``power`` is 3 or more.
    """
    runs = set()
    for sign in (1, -1):
        rank = {w: sign * r for r, w in enumerate(sorted(set(words)))}
        sizes, groups = lyndon_groups([rank[w] for w in words])
        for i, q in enumerate(sizes):
            j = i + q
            if j >= len(words) or groups[j] != groups[i] or i >= q and groups[i - q] == groups[i]:
                continue  # not the first of several equal roots
            while j + q < len(words) and groups[j + q] == groups[i]:
                j += q
            start, stop = i, j + q
            while start and words[start - 1] == words[start - 1 + q]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - q]:
                stop += 1
            if stop - start >= max(least, power * q):
                runs.add((start, stop - start, q))
    return runs


def repeated_stretches(hashes: np.ndarray, texts: np.ndarray, least: int = LEAST, power: int = POWER) -> list[tuple[int, int]]:
    """Stretches of words that may hold a run; no run lies outside them.

    In a run, each phrase of ``width`` words occurs again one period away, so within the same
    stretch.  Places where this fails divide stretches, until none is left to divide.
    ``texts`` tells which text a word belongs to.
    """
    width = min(max(least, power * q) - q for q in range(1, least + 1))
    if len(hashes) < least:
        return []
    odd = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    at = np.flatnonzero(texts[width - 1:] == texts[:len(texts) - width + 1])
    phrases = np.zeros(len(at), np.uint64)
    for i in range(width):
        phrases += hashes[at + i] * odd[i]
    phrases, part = mix(phrases), texts[at].astype(np.uint64)
    while len(at):
        key = phrases ^ mix(part + np.uint64(1))
        ordered = np.sort(key)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        found = np.searchsorted(twice, key)
        again = twice[np.minimum(found, len(twice) - 1)] == key if len(twice) else np.zeros(len(key), bool)
        if again.all():
            break
        at, phrases, part = at[again], phrases[again], part[again]
        part = np.cumsum(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(part) != 0)))[:len(at)]).astype(np.uint64)
    if not len(at):
        return []
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(part) != 0)) + 1
    starts, stops = at[np.concatenate(([0], cut))], at[np.concatenate((cut, [len(at)])) - 1] + width
    return [(int(a), int(b)) for a, b in zip(starts, stops) if b - a >= least]


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def batch_runs(texts: pa.Array, least: int = LEAST, power: int = POWER) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text, its runs in order and its words without the repeats, joined by one blank."""
    for _, part in byte_slices(texts):
        raw, offsets = text_bytes(part)
        starts, ends = word_bounds(raw, offsets)
        hashes = hash_words(raw, starts, ends, fold=False)
        first = np.searchsorted(starts, offsets)
        owner = np.repeat(np.arange(len(part)), np.diff(first))
        runs: dict[int, set[tuple[int, int, int]]] = {}
        for a, b in repeated_stretches(hashes, owner, least, power):
            text = int(owner[a])
            found = find_runs(hashes[a:b].tolist(), least, power)
            runs.setdefault(text, set()).update((a - int(first[text]) + s, n, q) for s, n, q in found)
        data = raw.tobytes()
        for i in range(len(part)):
            words = data[offsets[i]:offsets[i + 1]].split()
            own = sorted(runs.get(i, ()), key=lambda r: (r[0], r[2]))
            if own:
                kept = np.ones(len(words), bool)
                for s, n, q in own:
                    kept[s + q:s + n] = False
                words = [w for w, keep in zip(words, kept.tolist()) if keep]
            yield own, b" ".join(words)


def text_runs(docs: DataFrame, least: int = LEAST, power: int = POWER) -> DataFrame:
    """The runs of every ``text``, and the text without the repeats.

    Words are divided by blanks and the control characters 09 to 0D; capitals differ from small
    letters.  Returns for each row ``doc_id``, ``runs`` (an array of ``start, length, period``
    in words from 0, by start and period) and ``collapsed``: the words joined by one blank,
    without those that any run repeats.  A null or empty text has no runs and an empty
    ``collapsed``.  Repeated rows are kept, other columns are not read.  A text is handled
    whole in its task.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, texts = [], []
            for own, text in batch_runs(batch.column(1), least, power):
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
                texts.append(text.decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the number of runs, the run with the most periods, and digests.

    ``start, length, period, exponent_milli`` describe the run with the greatest length in
    periods, the first of several; they are null without a run.  ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text without repeats.
    """
    # Of two lengths in periods, 64-bit products tell the greater exactly.
    best = F.expr("""reduce(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) ->
        if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    return text_runs(docs).select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
