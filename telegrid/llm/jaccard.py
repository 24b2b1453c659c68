"""Exact similarity join of texts on the Jaccard index of their word n-grams.

Two texts link when their sets of distinct shingles (five words in a row) share at
least 75 % of their union.  The join finds every such link between groups that are
not yet connected, so the components are exact:

1. Shingles held by many texts are listed once.  They come last in the order of
   shingles, so rare ones decide who meets whom.
2. Two linked texts must share two neighbours in that order, and the first half of
   each text's neighbours is enough to find them.  Texts that share such neighbours form
   a tile; unrelated texts, which share a single phrase now and then, hardly ever do.
   Sizes in a tile are banded, as a text links only with texts of 3/4 to 4/3 of its size.
3. Each text carries a bitmap of the parity of its hashed shingles.  Bits that differ
   bound the overlap from above, which rules out most pairs of a tile.
4. The rest are decided by intersecting the sorted shingles of both whole texts.

A tile first tries each text against one hub, and again with other hubs while that helps.  Only
texts that are then still in different components are tried with each other, so a tile
of a hundred thousand near copies costs some hundred thousand pairs, not their square.  Texts with equal sets are
one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from telegrid.llm.components import connected_components
from telegrid.llm.wordhash import mix, shingle_sets
from telegrid.session import written

WIDTH = 5
PERCENT = 75
# Length of the list of common shingles (8 bytes each).
COMMON = 1 << 20
# Most texts of one side of a pair of blocks into which a large tile is cut.
SIDE = 1024
# Tiles that each text is known by, so that a pair of several tiles is reported in few of them.
KNOWN = 4
_BLOCK_DOCS, _BLOCK_SHINGLES = 8192, 4_000_000


def least_overlap(a: int, b: int, percent: int) -> int:
    """Smallest intersection of sets of ``a`` and ``b`` elements that links them."""
    return -(-percent * (a + b) // (100 + percent))


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the shingles that many texts hold.

    Every text is counted, block by block; blocks report what at least three of their
    texts share, and the COMMON most frequent are listed.  The list only sets the order
    of shingles, so results never depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            keep = n >= 3
            return pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(n[keep])], ["shingle", "texts"])

        total = 0
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                held.append(s)
                total += len(s)
                if len(held) >= _BLOCK_DOCS or total >= _BLOCK_SHINGLES:
                    yield report()
                    held, total = [], 0
        if held:
            yield report()

    rows = (docs.select("text").mapInArrow(count, "shingle long, texts long")
            .groupBy("shingle").agg(F.sum("texts").alias("texts"))
            .orderBy(F.desc("texts"), "shingle").limit(COMMON).select("shingle"))
    return np.sort(rows.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def bitmap(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit, in a power of two of bits, at least one for each."""
    n = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def overlap_bound(a: bytes, size_a: int, b: bytes, size_b: int) -> int:
    """An upper bound on the intersection: each bit that differs stands for a shingle
    that one side lacks.  The longer bitmap is folded to the shorter."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    n = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, n), axis=0) if len(v) > n else v for v in (x, y))
    return min(size_a, size_b, (size_a + size_b - int(np.bitwise_count(x ^ y).sum())) // 2)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of the set; equal sets have equal keys."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def head(shingles: np.ndarray, percent: int) -> np.ndarray:
    """What a set is found by: two different sets that link have one of these values in common.

    ``shingles`` are in the order that all sets follow.  Of the u shingles of two linked sets at
    least u * percent / 100 are shared, and each other one parts at most two shared neighbours.
    Below 75 % small sets may share no neighbours, so single shingles are used.
    """
    n = len(shingles)
    if percent < 75:
        return shingles[:n - -(-percent * n // 100) + 1]
    shared = max(1, -(-(2 * percent - 100) * n // 100) - 1)
    return mix(mix(shingles[:-1]) + shingles[1:])[:max(0, n - shared)]


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, key of its set and bitmap.  Of equal sets in a task
    only the first has a bitmap."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            size, key, bits = [], [], []
            for doc, s in zip(batch.column(0), shingle_sets(batch.column(1), width)):
                size.append(len(s))
                key.append(k := set_key(s) if len(s) else None)
                new = k is not None and k not in seen and doc.is_valid
                bits.append(bitmap(s) if new else None)
                if new:
                    seen.add(k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "key", "bits"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, key long, bits binary")


def _tiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The values of ``head`` that several sets have (``shingle``), with the key of each such set.

    The values are made from the texts on the way into the shuffle, so they are on disk only once.
    """
    common = _common_shingles(docs, width)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[int] = []
        found: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            key = np.repeat(np.array(keys, np.int64), [len(h) for h in found])
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.concatenate(found).view(np.int64))], ["key", "shingle"])

        for batch in batches:
            total = 0
            for s in shingle_sets(batch.column(0), width):
                if not len(s) or (k := set_key(s)) in seen:
                    continue
                seen.add(k)
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    often = common[at] == s
                    s = np.concatenate((s[~often], s[often]))
                keys.append(k)
                found.append(head(s, percent))
                total += len(found[-1])
                if total >= _BLOCK_SHINGLES // 8:
                    yield rows()
                    keys, found, total = [], [], 0
            if found:
                yield rows()
                keys, found = [], []

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by shingle and key, each different one whose neighbour has the same shingle."""
        last, again = np.zeros((2, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate((last, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])), axis=1)
            rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(0)))] if rows.size else rows
            if not rows.size:
                continue
            same = rows[1, 1:] == rows[1, :-1]
            keep = np.concatenate(([again], same)) | np.concatenate((same, [False]))
            # The last row waits for its next neighbour.
            last, again = rows[:, -1:], bool(keep[-1])
            yield pa.RecordBatch.from_arrays([pa.array(c[:-1][keep[:-1]]) for c in rows], ["key", "shingle"])
        if again:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in last], ["key", "shingle"])

    return (docs.where("doc_id is not null").select("text").mapInArrow(heads, "key long, shingle long")
            .repartition("shingle").sortWithinPartitions("shingle", "key").mapInArrow(shared, "key long, shingle long"))


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of set keys (a, b) whose sizes and bitmaps allow a link, with the document of each."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("key").alias(name), F.col("doc").alias(f"doc_{name}"),
                              F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.to_pydict()
            keep = [overlap_bound(p, m, q, n) >= least_overlap(m, n, percent)
                    for p, m, q, n in zip(x["bits_a"], x["n_a"], x["bits_b"], x["n_b"])]
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(keep, pa.bool_()))

    banded = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent))
    return banded.select("a", "b", "doc_a", "doc_b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(
        bound, "a long, b long, doc_a long, doc_b long")


def _within(members: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Positions of the members of one tile that may link, are in different components and
    lie on different sides, if the tile has two."""
    side, root, size = (members.column(c).to_numpy() for c in ("side", "root", "n_shingles"))
    bits = [np.frombuffer(b, np.uint64) for b in members.column("bits").to_pylist()]
    length = np.array([len(b) for b in bits])
    two = members.column("lo")[0].as_py() != members.column("hi")[0].as_py()
    tile = members.column("shingle")[0].as_py()
    earlier = np.full((len(bits), KNOWN), tile)
    for row, known in zip(earlier, members.column("known").to_pylist()):
        row[:len(known)] = known
    for words in np.unique(length):
        # Every longer bitmap is folded to this length and held against those of this length.
        at = np.flatnonzero((length == words) | (length == 2 * words))
        folded = np.stack([np.bitwise_xor.reduce(bits[i].reshape(-1, words), axis=0) for i in at])
        for i, x in zip(at, folded):
            if length[i] != words:
                continue
            fit = (root[at] != root[i]) & ((length[at] != words) | (at > i))
            fit &= (100 * size[at] >= percent * size[i]) & (percent * size[at] <= 100 * size[i])
            if two:
                fit &= side[at] != side[i]
            near = np.flatnonzero(fit)
            if len(near):
                y, n = folded[near], size[at[near]]
                most = (size[i] + n - np.bitwise_count(x ^ y).sum(1, dtype=np.int64)) // 2
                allowed = at[near[most * (100 + percent) >= percent * (size[i] + n)]]
                # An earlier tile that holds both texts reports the pair.
                for j in allowed[~np.isin(earlier[allowed], earlier[i][earlier[i] < tile]).any(1)]:
                    yield i, j


def _plausible_within(tiles: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Like _plausible, for all pairs of a tile that are in different components.

    A tile of more than SIDE texts is cut into blocks, and each two blocks meet in a task of
    their own.  Only pairs that the bitmaps allow leave the task, and only
    from the first tile they share, as far as the KNOWN first tiles of either text tell.
    """
    order = Window.partitionBy("key").orderBy("shingle")
    known = tiles.select("key", "shingle", F.row_number().over(order).alias("at")).where(F.col("at") <= KNOWN).groupBy("key").agg(
        F.collect_list("shingle").alias("known"))
    sides = tiles.groupBy("shingle").agg(F.ceil(F.count("*") / SIDE).cast("int").alias("sides"))
    dealt = (tiles.join(sides, "shingle")
             .withColumn("side", F.pmod(F.xxhash64("key"), "sides").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
             .join(classes.join(known, "key"), "key")
             .select("shingle", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"),
                     "side", "key", "root", "doc", "n_shingles", "bits", "known"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
            found = [(a + i, a + j) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1
                     for i, j in _within(table.slice(a, b - a), percent)]
            i, j = np.array(found, np.int64).reshape(-1, 2).T
            key, doc = table.column("key").to_numpy(), table.column("doc").to_numpy()
            more = key[i] > key[j]
            i, j = np.where(more, i, j), np.where(more, j, i)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (key[i], key[j], doc[i], doc[j])], ["a", "b", "doc_a", "doc_b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([rest, table]) if rest else table).combine_chunks()
            place = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("shingle", "lo", "hi")])
            cuts = np.concatenate(([0], np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1))
            yield pairs(table, cuts)
            rest = table.slice(cuts[-1])
        if rest:
            yield pairs(rest, np.array([0, len(rest)]))

    return (dealt.repartition("shingle", "lo", "hi").sortWithinPartitions("shingle", "lo", "hi")
            .mapInArrow(meet, "a long, b long, doc_a long, doc_b long").distinct())


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The plausible pairs (a, b) that link, decided on the whole texts."""
    pairs = written(pairs, "jaccard-pairs")
    ids = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct()
    texts = written(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "jaccard-texts")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, mine = None, None
        for batch in batches:
            keep = []
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i, s in enumerate(shingle_sets(batch.column(3), width)):
                text = batch.column(2)[i].as_py()
                if text != hub:
                    hub, mine = text, next(shingle_sets(batch.column(2).slice(i, 1), width))
                keep.append(set_key(mine) == a[i] and set_key(s) == b[i] and
                            len(np.intersect1d(mine, s, assume_unique=True)) >= least_overlap(len(mine), len(s), percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    other = texts.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b"))
    first = texts.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a"))
    both = pairs.join(other, "doc_b").join(first, "doc_a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(decide, "a long, b long")


def _still_apart(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Tiles whose texts lie in more than one component, with the new roots."""
    rooted = tiles.drop("root").join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "shingle", "key", F.coalesce("root", "key").alias("root"))
    apart = rooted.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("shingle")
    return written(rooted.join(apart, "shingle"), "jaccard-tiles")


def jaccard_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Groups documents whose word shingles overlap, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns a row for each row of ``docs``:
    ``doc_id``, ``n_shingles`` (distinct shingles; 1 for a text of fewer than ``width``
    words) and ``component_id``, the smallest doc_id reachable by links.  A null text or
    one without words has no shingles and links with nothing.  Rows whose doc_id is null
    keep a null component.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(_signatures(docs, width), "jaccard-signatures")
    named = signed.where("doc_id is not null and key is not null")
    # The smallest doc_id may be that of a row without a bitmap; equal sets have equal bitmaps.
    classes = written(named.groupBy("key").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bits", ignorenulls=True).alias("bits")), "jaccard-classes")

    tiles = written(_tiles(docs, width, percent).withColumn("root", F.col("key")), "jaccard-tiles")
    # Of shingles that the same texts share, one is enough.
    same = tiles.groupBy("shingle").agg(F.bit_xor(F.xxhash64("key")).alias("texts"), F.count("*").alias("n"))
    tiles = written(tiles.join(same.groupBy("texts", "n").agg(F.min("shingle").alias("shingle")).select("shingle"), "shingle"), "jaccard-tiles")

    links, turn, more = None, 0, True
    while more:
        hubs = tiles.groupBy("shingle").agg(F.min_by(F.struct("key", "root"), F.xxhash64("key", F.lit(turn))).alias("hub"))
        tried = _plausible(tiles.join(hubs, "shingle").where("root != hub.root").select(
            F.greatest("key", "hub.key").alias("a"), F.least("key", "hub.key").alias("b")).distinct(), classes, percent)
        found = written(_linked(tried, docs, width, percent), "jaccard-links")
        links = links.unionByName(found) if links else found
        tiles = _still_apart(tiles, connected_components(links))
        turn += 1
        # Another hub pays while it connects many of the texts that are still apart.
        more = 20 * found.count() > tiles.select("key").distinct().count()
    roots = connected_components(links.unionByName(_linked(_plausible_within(tiles, classes, percent), docs, width, percent)))

    at = F.coalesce("root", "key")
    rooted = classes.select("key", "doc").join(roots.withColumnRenamed("node", "key"), "key", "left").select("key", "doc", at.alias("root"))
    named_roots = rooted.groupBy("root").agg(F.min("doc").alias("component"))
    found = rooted.join(named_roots, "root").select("key", "component")
    return signed.select("doc_id", "n_shingles", "key").join(found, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def document_components(spark, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents of the folder."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
