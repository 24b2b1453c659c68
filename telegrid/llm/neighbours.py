"""Approximate nearest neighbours by multi-probe p-stable hashing.

A hash table cuts the values of a few random (Gaussian, so 2-stable) projections into
steps; vectors that agree on all steps share a bucket.  A query visits the buckets around
its own in the order of their estimated chance of holding a neighbour, until these chances
add up to ``SUCCESS`` and it has enough candidates.  Candidates of all tables are merged and ranked by their exact inner
product.

Largest inner product becomes smallest distance by one more component that gives every
vector the length of the longest.  Queries meet the index in blocks: each task holds one
block of either side, and only the best of each query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from telegrid.session import written

TABLES, PROJECTIONS, STEP = 2, 5, 1.2
# Chance that a table's visited buckets hold a given neighbour of inner product NEAR (at unit length).
SUCCESS, NEAR = 0.85, 0.35
INDEX_BLOCK, QUERY_BLOCK = 32768, 256


def _blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Rows of up to ``most`` vectors: their ids and components as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []

        def row() -> pa.RecordBatch:
            i, v = np.concatenate(ids), np.concatenate(parts)
            ids[:], parts[:] = [i[most:]], [v[most:]]
            return pa.RecordBatch.from_arrays([pa.array([i[:most].tobytes()], pa.binary()), pa.array([v[:most].tobytes()], pa.binary())], ["ids", "vectors"])

        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            parts.append(batch.column(1).flatten().to_numpy().reshape(len(batch), -1))
            while sum(map(len, ids)) >= most:
                yield row()
        if sum(map(len, ids)):
            yield row()

    return vectors.select("vec_id", "vector").mapInArrow(pack, "ids binary, vectors binary")


class _Table:
    """One hash table over a block of unit vectors."""

    def __init__(self, points: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((points.shape[1], PROJECTIONS))
        self.shift = rng.uniform(0, STEP, PROJECTIONS)
        steps = np.floor((points @ self.lines + self.shift) / STEP).astype(np.int64)
        self.codes, bucket, count = np.unique(steps, axis=0, return_inverse=True, return_counts=True)
        self.members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(count)[:-1])

    def visits(self, queries: np.ndarray, least: int) -> np.ndarray:
        """Queries by buckets: whether a unit query visits a bucket.  Buckets go by falling
        chance that a neighbour of the query, scattered around it, has fallen into them, and
        hold at least ``least`` vectors together, or all."""
        low = int(self.codes.min())
        edges = np.arange(low, self.codes.max() + 2)[:, None] * STEP - self.shift
        z = (edges - NEAR * (queries @ self.lines)[:, None]) / np.sqrt(1 - NEAR ** 2)
        steps = np.diff(_normal(z), axis=1)
        chance = np.ones((len(queries), len(self.codes)))
        for i in range(PROJECTIONS):
            chance *= steps[:, self.codes[:, i] - low, i]
        order = np.argsort(-chance, axis=1, kind="stable")
        total = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        needed = total - np.take_along_axis(chance, order, 1) < SUCCESS * total[:, -1:]
        # No bucket is empty, so the first ``least`` buckets hold enough.
        held = np.array([len(m) for m in self.members])[order[:, :least]]
        needed[:, :least] |= np.cumsum(held, axis=1) - held < least
        out = np.zeros(chance.shape, bool)
        np.put_along_axis(out, order, needed, 1)
        return out


def _normal(z: np.ndarray) -> np.ndarray:
    """Distribution function of the standard normal, good to about 1e-4."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * z + 0.070566 * z ** 3, -500, 500)))


def _unit(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(1)))
    return np.column_stack([vectors, rest]) / longest


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> Iterator[tuple]:
    """For each query, its best ``k`` candidates of a block: (query id, ids, inner products)."""
    points = _unit(vectors, longest)
    probes = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
    score = np.full((len(queries), len(ids)), -np.inf)
    for seed in range(TABLES):
        table = _Table(points, seed)
        for visitors, members in zip(table.visits(probes, k + 1).T, table.members):
            at = np.flatnonzero(visitors)
            score[np.ix_(at, members)] = queries[at] @ vectors[members].T
    score[query_ids[:, None] == ids] = -np.inf
    # Rounding can differ between equal vectors here, so some more are kept and summed alike.
    keep = min(len(ids), 3 * k + 4)
    for own, query, row in zip(query_ids, queries, score):
        at = np.argpartition(-row, keep - 1)[:keep]
        at = at[row[at] > -np.inf]
        exact = (vectors[at] * query).sum(1)
        best = np.lexsort((ids[at], -exact))[:k]
        yield own, ids[at[best]], exact[best]


def nearest(vectors: DataFrame, query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Nearness is the largest inner product, in
    double precision; ties go to the smaller vec_id.  Returns ``query_id, rank, vec_id, score``
    with rank from 1.  Rows with a null vec_id, and vectors that are null, zero, hold a null
    or non-finite component or differ in length from the rest, take no part.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = written(vectors.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", whole.alias("vector"), F.coalesce(query, F.lit(False)).alias("asks")), "vectors")
    shape = clean.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).orderBy(F.desc("rows"), "n").first()
    width, longest = (shape.n, float(np.sqrt(shape.square))) if shape else (0, 1.0)
    clean = clean.where(F.size("vector") == width)

    # Of equal vectors, a query can only need the first k besides itself.
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    index = clean.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    # As many partitions as blocks, so each but the last few is full.
    index = index.repartition(1 + (shape.rows if shape else 0) // INDEX_BLOCK)
    pairs = _blocks(index, INDEX_BLOCK).crossJoin(_blocks(clean.where("asks").coalesce(1 + (shape.rows if shape else 0) // INDEX_BLOCK), QUERY_BLOCK).toDF("query_ids", "queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(search_block(np.frombuffer(ids, np.int64), np.frombuffer(block).reshape(-1, width),
                                          np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, width), longest, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism).mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the folder, searched among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("vec_id", F.col("vec_id").cast("long"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
