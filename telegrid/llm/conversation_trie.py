"""The prefix trie of conversations: which of them begin with the same turns, and what that saves.

Conversations are sorted by their turns, so those below a node of the trie stand side by side.
Between neighbours, the number of turns that they share (LCP) is known, and a table of range
minima over powers of two answers how far any prefix reaches.  The trie's branching points and
ends are candidate prefixes: the shared turns of each pair of neighbours and each whole
conversation.  Every candidate searches its left and its right extent on its own, by halving
steps.  All figures of a node follow from sums over its interval.

The sorted conversations are dealt over partitions by range, however many of them are alike, and
each partition is read in blocks.  A node within one block is complete.  Only those that reach
a block's first or last conversation are added up across blocks.  Texts do not travel: a turn
is two 64-bit hashes and a length, so two different turns are taken for one with a chance of
about 2**-128.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from telegrid.session import materialize, written

# Turns that a task handles at a time, and ids in one piece of a hashed list.
BLOCK = 1 << 20
PIECE = 256

NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string, ends array<string>, first_end long, node binary, parent binary"""
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Minima:
    """Range minima over an array, from minima over all ranges of 1, 2, 4, ... entries."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The minima from ``start`` to before ``stop``; no range is empty."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((stop - start).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][stop[at] - (1 << int(k))])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each start, the first place from there on whose value is below ``least``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(at + (1 << k) <= len(self.levels[0]))
            go = fits[self.levels[k][at[fits]] >= least[fits]]
            at[go] += 1 << k
        return at

    def reach_left(self, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each stop, the start of the longest range before it with no value below ``least``."""
        at = stop.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(at >= 1 << k)
            go = fits[self.levels[k][at[fits] - (1 << k)] >= least[fits]]
            at[go] -= 1 << k
        return at


def shared_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it (the first: 0).

    ``turns`` has a row for each turn, ``first`` the n + 1 bounds of the conversations.
    """
    size = np.diff(first)
    both = np.minimum(size[1:], size[:-1])
    starts = np.concatenate(([0], np.cumsum(both)))
    step = np.arange(starts[-1]) - np.repeat(starts[:-1], both)
    differs = (turns[np.repeat(first[1:-1], both) + step] != turns[np.repeat(first[:-2], both) + step]).any(1)
    where = np.append(np.flatnonzero(differs), starts[-1])
    return np.concatenate(([0], np.minimum(where[np.searchsorted(where, starts[:-1])], starts[1:]) - starts[:-1]))


def _id_pieces(ids: np.ndarray) -> list[str]:
    return [",".join(map(str, ids[i:i + PIECE].tolist())) for i in range(0, len(ids), PIECE)]


def _path_keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for turn in turns[:depth]:
        keys.append(running.copy().digest())
        running.update(turn.tobytes())
    return [*keys, running.digest()] if depth >= 0 else []


def block_nodes(ids: np.ndarray, first: np.ndarray, turns: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The trie nodes of neighbouring conversations: ``ids``, the bounds of their turns, and a
    row of two hashes and a length for each turn.

    ``before`` and ``after`` are the numbers of turns shared with the conversations around
    them, -1 if there are none.  A node that goes on there carries a key (``node``) and the
    list of conversations that end at it; one below such a node carries that node's key
    (``parent``) in place of its conversation.
    """
    n, size = len(ids), np.diff(first)
    lcp = np.append(shared_turns(turns, first), -1)  # lcp[i]: shared by i - 1 and i, here alone
    lcp[0] = -1
    minima, smallest = Minima(lcp), Minima(ids)

    def extent(conv: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return minima.reach_left(conv + 1, depth) - 1, minima.reach_right(conv + 1, depth)

    conv, deepest = np.concatenate((np.arange(1, n), np.arange(n))), np.concatenate((lcp[1:n], size))
    left, right = extent(conv, deepest)
    _, once = np.unique(left * (deepest.max() + 1) + deepest, return_index=True)
    left, right, deepest = left[once], right[once], deepest[once]
    # Prefixes down to a candidate from the next one above it have the same members.
    above = np.maximum(lcp[left], lcp[right])
    count = deepest - above
    start = np.cumsum(count) - count
    left, right = np.repeat(left, count), np.repeat(right, count)
    depth = np.arange(count.sum()) + np.repeat(above + 1 - start, count)
    members = right - left

    known = np.append(before, lcp[1:n])  # turns of each conversation that the one before it has too
    chars = np.concatenate(([0], np.cumsum(turns[:, 2])))

    def chars_to(conv: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return chars[first[conv] + np.maximum(depth, 0)] - chars[first[conv]]

    whole = chars[first[1:]] - chars[first[:-1]]
    all_chars = np.concatenate(([0], np.cumsum(whole)))
    new_chars = np.concatenate(([0], np.cumsum(whole - chars_to(np.arange(n), known))))
    copied = all_chars[right] - all_chars[left] - members * chars_to(left, depth - 1)
    stored = new_chars[right] - new_chars[left + 1] + whole[left] - chars_to(left, np.maximum(depth - 1, known[left]))
    # A leaf is the last of equal conversations that the next one does not go on from.
    leaves = np.concatenate(([0], np.cumsum(np.append(lcp[1:n], after) < size)))
    # Children begin with the first member, and where neighbours share no more than the node.
    branch = np.sort((lcp[:n] * (n + 1) + np.arange(n))[lcp[:n] < size])
    branches = np.searchsorted(branch, depth * (n + 1) + right) - np.searchsorted(branch, depth * (n + 1) + left + 1)
    children = branches + ((size[left] > depth) & (known[left] <= depth))

    # The members that end at a node are equal and come first, by id.
    other = np.flatnonzero(np.append((lcp[1:n] < size[1:]) | (lcp[1:n] < size[:-1]), True)) + 1
    ends = np.where(size[left] == depth, other[np.searchsorted(other, left, side="right")] - left, 0)

    def goes_on(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (left == 0) & (before >= depth) | (right == n) & (after >= depth)

    head, tail = _path_keys(turns[first[0]:first[1]], before), _path_keys(turns[first[n - 1]:first[n]], after)

    def keys(left: np.ndarray, depth: np.ndarray, wanted: np.ndarray) -> list[bytes | None]:
        out: list[bytes | None] = [None] * len(depth)
        for i in np.flatnonzero(wanted).tolist():
            out[i] = head[depth[i]] if left[i] == 0 and depth[i] <= before else tail[depth[i]]
        return out

    is_open, up = goes_on(left, right, depth), np.maximum(depth - 1, 0)
    up_left, up_right = extent(left, up)
    up_open = (depth > 0) & goes_on(up_left, up_right, up)
    hashes: list[str] = [NO_ENDS] * len(depth)
    pieces: list[list[str] | None] = [None] * len(depth)
    for i in np.flatnonzero(ends).tolist():
        own = _id_pieces(ids[left[i]:left[i] + ends[i]])
        if is_open[i]:
            pieces[i] = own
        else:
            hashes[i] = hashlib.sha256(",".join(own).encode()).hexdigest()
    columns = {
        "conv_id": smallest.over(left, right), "depth": depth,
        "parent_conv_id": pa.array(smallest.over(up_left, up_right), mask=up_open | (depth == 0)), "n_convs": members,
        "n_children": children, "n_leaves": leaves[right] - leaves[left], "saved_tokens": copied - stored,
        "ends_sha256": pa.array(hashes, pa.string()), "ends": pa.array(pieces, pa.list_(pa.string())), "first_end": ids[left],
        "node": pa.array(keys(left, depth, is_open), pa.binary()), "parent": pa.array(keys(up_left, up, up_open), pa.binary())}
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bounds and turns of sorted conversations."""
    table = pa.Table.from_batches(batches).combine_chunks()
    turns = pa.concat_arrays(table["turns"].chunks)
    flat = turns.flatten()
    return (table["conv_id"].to_numpy(), np.concatenate(([0], np.cumsum(turns.value_lengths().to_numpy().astype(np.int64)))),
            np.column_stack([flat.field(i).to_numpy() for i in range(3)]).reshape(-1, 3))


def _shared(a: Column, b: Column) -> Column:
    """How many first entries two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def partition_nodes(ordered: DataFrame, block: int = BLOCK) -> DataFrame:
    """Trie nodes of conversations sorted over all partitions, complete but for those with a key ``node``."""
    ordered = ordered.withColumn("part", F.spark_partition_id())
    # One row for each partition, whatever the number of conversations.
    row, order = F.struct("turns", "conv_id"), Window.orderBy("part")
    edges = ordered.groupBy("part").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    around = {r.part: (r.before, r.after) for r in edges.select(
        "part", F.coalesce(_shared(F.lag("high.turns").over(order), F.col("low.turns")), F.lit(-1)).alias("before"),
        F.coalesce(_shared(F.lead("low.turns").over(order), F.col("high.turns")), F.lit(-1)).alias("after")).collect()}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, before, end = [], 0, -1, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            if not held:
                before, end = around[batch.column("part")[0].as_py()]
            elif count >= block:
                _, first, turns = _columns([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)])
                after = int(shared_turns(turns, first)[1])
                yield from _slices(block_nodes(*_columns(held), before, after))
                held, count, before = [], 0, after
            held.append(batch)
            count += len(batch.column("turns").flatten())
        if held:
            yield from _slices(block_nodes(*_columns(held), before, end))

    return ordered.select("conv_id", "turns", "part").mapInArrow(nodes, NODE)


def _slices(batch: pa.RecordBatch, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from the pieces of its list, which come in order."""
    node, running = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if key != node:
                if node is not None:
                    yield row()
                node, running = key, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
    if node is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The trie of all conversations: a node for each distinct sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``,
    null first, and equal numbers by a hash.  A null role or text is empty.  ``conversations``
    may name further ``conv_id`` that have no turns; they end at the root.  Rows without a
    conv_id belong to no conversation and are left out.  Other columns are not read, repeated
    rows are repeated turns, and without conversations there is no node.

    Returns for each node ``conv_id`` (its smallest member), ``depth`` (the root has 0),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children from it down), ``saved_tokens`` (characters that need no second reading if each
    node's text is read once, from it down) and ``ends_sha256`` (a digest of the conversations
    that end there, their ids in order, joined by commas).

    A conversation's turns take 24 bytes each in its task, without texts; members of a node are
    never gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("n"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sequences = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        F.transform("t", lambda t: F.struct(t.a, t.b, t.n)).alias("turns"), "conv_id")
    ordered = materialize(sequences.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"))
    nodes = written(partition_nodes(ordered, block), "trie-nodes")

    parts = nodes.where("node is not null")
    ends = parts.select("node", "first_end", F.posexplode("ends").alias("at", "piece")).repartition("node").sortWithinPartitions(
        "node", "first_end", "at").select("node", "piece").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # A few nodes for each block: those on the way to its first and last conversation.
    merged = written(parts.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *sums).join(ends, "node", "left")
                     .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "trie-edges")
    whole = nodes.where("node is null").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
