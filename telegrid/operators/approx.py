"""Estimates: distinct counts, quantiles and heavy hitters.

Distinct counts and quantiles come from summaries of bounded size that tasks build and
merge (HyperLogLog and Greenwald-Khanna), so no group is ever held whole.  Heavy hitters
are counted in full: counts per word are summed inside tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Registers of a distinct-count sketch, as a power of two: a relative error of about 0.8%.
SKETCH_BITS = 14
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group_cols: list[str], col: str, alias: str) -> DataFrame:
    """Estimated number of distinct ``col`` values per group, as a double; nulls do not count.

    Small groups are close to exact.  Values are hashed first, as the sketch skips empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(col), F.lit(SKETCH_BITS))
    return df.where(F.col(col).isNotNull()).groupBy(*group_cols).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, group_cols: list[str], col: str, qs: list[float],
                     names: list[str], cast: str) -> DataFrame:
    """Exact count ``n`` and estimated quantiles of ``col`` per group."""
    g = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_q"))
    return g.select(*group_cols, "n", *[F.col("_q")[i].cast(cast).alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(words: DataFrame, min_share: float) -> DataFrame:
    """Words whose share of all tokens is at least ``min_share``, with their counts.

    ``words`` has one row per token (column ``word``).
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("n"))  # a single row
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_count") >= min_share * F.col("n")).select("word", "est_count")
