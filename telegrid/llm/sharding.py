"""Sharding of rows by extendible hashing.

A directory maps the first bits of a row's hash to a shard.  It starts as one shard; only
a shard over its byte limit splits, on one more bit, until every shard fits.  The hash is
that of the key for 40 bits and then one of the row, so rows that share a key part too when
the key alone exceeds the limit.  Rows that all bits leave together over the limit are numbered,
and each is a shard of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from telegrid.session import new_work_dir, written
from telegrid.sinks.files import read_partitioned, write_partitioned

LIMIT = 32 << 20
KEY_BITS, BITS = 40, 62
# Bits looked at beyond those that equal shards would need, before a closer look.
EXTRA = 3


def _directory(rows: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """The shard of each prefix of ``stop`` bits: (fine, depth, prefix, shard_bytes), where
    prefixes of ``start`` bits are known not to fit.  Prefixes over the limit at ``stop`` bits
    have a null depth."""
    fine = rows.groupBy(F.expr(f"shiftrightunsigned(code, {BITS - stop})").alias("fine")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    levels = fine.select("fine", "bytes", "n", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(fine, {stop} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n")).where(
        (F.col("shard_bytes") <= limit) | (F.col("n") == 1)).drop("n")
    # The first depth at which a prefix fits is that of its shard.
    first = levels.select("fine", "depth", "prefix").join(fits, ["depth", "prefix"], "left").groupBy("fine").agg(
        F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "prefix", "shard_bytes"))).alias("s"))
    return first.select("fine", "s.*")


def shard_rows(table: DataFrame, key: str, size: Column, limit: int = LIMIT) -> DataFrame:
    """Adds ``shard`` (the bits of its hash prefix; empty for a single shard) and
    ``shard_bytes`` to every row.

    ``size`` gives a row's bytes, null counting as 0; ``key`` names the column to hash, null
    being a key like others.  No shard exceeds ``limit`` bytes unless it is a single row.
    Columns of these two names are replaced.  An empty table stays empty.
    """
    names = [c for c in table.columns if c not in ("shard", "shard_bytes")]
    kept = table.select(*names)
    # Equal rows share all bits; they are numbered below if they don't fit together.
    content = F.xxhash64(*[c for c, kind in kept.dtypes if "map<" not in kind and "variant" not in kind])
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - KEY_BITS), BITS - KEY_BITS)
    coded = table.select(F.struct(*names).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
                         high.bitwiseOR(F.shiftrightunsigned(content, 64 - BITS + KEY_BITS)).alias("code"))

    def fine(bits: int) -> Column:
        return F.expr(f"shiftrightunsigned(code, {BITS - bits})")

    # The directory needs hashes and sizes alone.
    todo = written(coded.select("code", "bytes"), "shard-codes")
    total = todo.agg(F.sum("bytes")).first()[0] or 0
    start, stop = 0, min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + EXTRA)
    rows, names_found, bytes_found = coded, [], []
    while True:
        found = written(_directory(todo, start, stop, limit), "shard-directory")
        name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
        names_found.append(f"shard_{stop}")
        bytes_found.append(f"bytes_{stop}")
        rows = rows.withColumn("fine", fine(stop)).join(found.where("depth is not null").select(
            "fine", name.alias(names_found[-1]), F.col("shard_bytes").alias(bytes_found[-1])), "fine", "left").drop("fine")
        over = found.where("depth is null").select("fine")
        full = not over.isEmpty()
        if not full or stop == BITS:
            break
        todo = written(todo.withColumn("fine", fine(stop)).join(over, "fine", "left_semi").drop("fine"), "shard-codes")
        start, stop = stop + 1, min(BITS, stop + 8)
    placed = rows.select("row", "code", "bytes", F.coalesce(*names_found).alias("shard"), F.coalesce(*bytes_found).alias("shard_bytes"))
    if not full:
        return placed.select("row.*", "shard", "shard_bytes")
    same = Window.partitionBy("code")
    alone = placed.where("shard is null").select(
        "row", "code", "bytes", (F.row_number().over(same.orderBy("bytes")) - 1).alias("at"), (F.count("*").over(same) - 1).alias("last"))
    name = F.expr(f"concat(lpad(bin(code), {BITS}, '0'), lpad(bin(at), length(bin(last)), '0'))")
    return placed.where("shard is not null").select("row", "shard", "shard_bytes").unionByName(
        alone.select("row", name.alias("shard"), F.col("bytes").alias("shard_bytes"))).select("row.*", "shard", "shard_bytes")


def write_shards(table: DataFrame, key: str, size: Column, path: str, limit: int = LIMIT) -> DataFrame:
    """Writes whole rows to ``path``, a folder for each shard, and returns them as read from there.

    See ``shard_rows`` for the rest.
    """
    placed = shard_rows(table, key, size, limit)
    # All rows of a shard meet in one task, so it is one file.
    write_partitioned(placed.repartition("shard"), path, "shard")
    return read_partitioned(table.sparkSession, path, placed.schema, "shard")


def document_shards(spark, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the documents of the folder by shard; returns the shard of each, by the bytes of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    shards = write_shards(docs, "doc_id", F.octet_length("text"), out_dir or new_work_dir(spark, "shards"))
    return shards.select("doc_id", F.octet_length("text").cast("long").alias("bytes"), "shard", "shard_bytes")
