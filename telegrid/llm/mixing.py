"""Mixing sources of documents to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, but at most ``most`` times what it
holds; what it can't take goes to the others.  A source then takes each document as often
as its share says: the whole part of that number as certain copies, the rest as the chance
of one copy more.  For that copy, documents are ranked by the odds of a random draw divided
by the odds of their own chance (Pareto order sampling), and taken in this order until the
source's words are reached.  So the mix has a fixed size, unlike independent draws, and
documents keep their unequal chances.

Ranks are summed over bins of the ranking value first; only the bin in which a source
reaches its words is put in order row by row, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from telegrid.session import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST = 3
BINS = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources weigh ``weights``, repeating, by code
    point with null last.  Targets share the words of all sources by weight; a target stops
    at ``most`` times its source's size and the others share the excess.  The sources, a row
    each, are put in order in one task.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources reach their limit in this order as the level (words for each unit of weight) rises.
    limit = most * F.col("source_size")
    reach = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    rest = reach.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = reach.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    return totals.withColumn("level", level).select(
        "source", "source_size",
        F.least(limit.cast("double"), F.col("weight") * F.max("level").over(every)).alias("target"))


def _draw(row_hash: Column) -> Column:
    """A number strictly between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(row_hash, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST,
                  preference: str | None = None, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  ``preference`` may name a positive
    column: within a source, a document with twice the value is taken twice as often on
    average.  Returns, for each row, ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted), ``copies`` (0 to
    ``most``) and ``text_hash``.  A source comes as near to its target as one more document
    allows.  The choice depends on doc_id, text and seed alone, so reruns agree; between
    rows equal in all columns it is arbitrary.  A null source is a source of its own.
    """
    liked = F.coalesce(F.greatest(F.col(preference).cast("double"), F.lit(0.0)), F.lit(1.0)) if preference else F.lit(1.0)
    sizes = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        liked.alias("liked"), F.xxhash64("text").alias("text_hash"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash")), "mix-sizes")
    mean = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    shares = written(source_targets(sizes, weights, most).alias("t").join(
        mean.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source"))).select("t.*", "liked_size"), "mix-sources")

    wanted = F.when(F.col("liked_size") > 0, F.least(F.lit(float(most)), F.col("target") * F.col("liked") / F.col("liked_size"))).otherwise(0.0)
    chance = F.col("wanted") - F.col("whole")
    odds = _draw(F.col("hash"))
    ranked = (sizes.alias("d").join(shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("d.*", "source_size", "target", wanted.alias("wanted"))
              .withColumn("whole", F.floor("wanted"))
              .withColumn("chance", chance)
              # odds of the draw over odds of the chance, as q / (1 + q): order is kept, range is 0 to 1
              .withColumn("rank", F.when(F.col("chance") > 0, odds * (1 - F.col("chance")) / (
                  odds * (1 - F.col("chance")) + (1 - odds) * F.col("chance"))).otherwise(1.0))
              # documents without a chance of one copy more are not ranked
              .withColumn("bin", F.when(F.col("chance") > 0, F.floor(F.col("rank") * BINS)).otherwise(-1)))

    bins = ranked.groupBy("source", "bin").agg(
        F.sum(F.when(F.col("bin") >= 0, F.col("size")).otherwise(0)).alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("target"))
    source = Window.partitionBy("source")
    left = F.col("target") - F.sum("certain").over(source)
    passed = F.sum("words").over(source.orderBy("bin"))
    cuts = written(bins.where("bin <= " + str(BINS)).withColumns({"left": left, "passed": passed}).groupBy("source", "left").agg(
        F.min(F.when((F.col("bin") >= 0) & (F.col("passed") > F.col("left")), F.col("bin"))).alias("cut"),
        F.coalesce(F.max(F.when(F.col("passed") <= F.col("left"), F.col("passed"))), F.lit(0)).alias("before")), "mix-cuts")

    placed = ranked.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select("d.*", "left", "cut", "before")
    in_order = Window.partitionBy("source").orderBy("rank", "hash", "row")
    edge = placed.where("bin = cut").withColumn("extra", (F.col("before") + F.sum("size").over(in_order) <= F.col("left")) & (F.col("chance") > 0))
    clear = placed.where("cut is null or bin != cut").withColumn("extra", (F.col("cut").isNull() | (F.col("bin") < F.col("cut"))) & (F.col("chance") > 0))
    chosen = written(edge.unionByName(clear).select(
        "row", "doc_id", "source", "size", "source_size", "target", "text_hash", "hash", "whole", "chance", "left", "extra"), "mix-chosen")

    # One more document for each source, if its size closes the gap to the target further.
    gap = chosen.groupBy("source").agg((F.first("left") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = (chosen.where("not extra and chance > 0 and size > 0").alias("d")
              .join(gap.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source"))).where(miss < F.col("gap"))
              .groupBy("d.source").agg(F.min_by("row", F.struct(miss, "hash", "row")).alias("row")).select("row", F.lit(1).alias("fills")))
    copies = F.col("whole") + F.when(F.col("extra") | F.col("fills").isNotNull(), 1).otherwise(0)
    return chosen.join(filler, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.cast("int").alias("copies"), "text_hash")


def document_mix(spark, sf_dir: str) -> DataFrame:
    """The mix of all documents of the folder, with sources weighing 1, 2, 3, repeating."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
