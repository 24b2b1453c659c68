"""Parallelism guard for small inputs with CPU-heavy rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task, which then
    parses every JSON body alone.  On a real input (many files, many row
    groups) the scan already has more partitions than cores and this is a
    no-op, so the extra shuffle only happens when it is small.
    """
    sc = df.sparkSession.sparkContext
    target = min_partitions or 2 * sc.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
