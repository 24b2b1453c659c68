"""Forward fill on a regular time grid, partitioned so no task holds a whole key.

Input: at most one row per key and grid time.  Output: those rows plus, for
every empty grid step after a row, a copy of the latest earlier row under the
step's own time, flagged ``is_filled``.

Each key's timeline is cut into chunks of ``chunk_steps`` grid steps.  The next
non-empty step is found with a window over (key, chunk) -- bounded by the chunk
width, never by the volume of a key -- and, for the last row of a chunk, from a
per-chunk summary (one row per key and non-empty chunk).  Long gaps are
expanded in two levels (chunks of steps, then steps), so no single array grows
with the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CHUNK_COL = "_chunk"


def floor_div(c: Column, n: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((c - F.pmod(c, F.lit(n).cast("bigint"))) / F.lit(n)).cast("bigint")


def add_chunk(rows: DataFrame, time_col: str, cycle_ms: int, chunk_steps: int) -> DataFrame:
    """Tag each row with the chunk of the grid it falls in."""
    return rows.withColumn(CHUNK_COL, floor_div(F.col(time_col), cycle_ms * chunk_steps))


def with_next(rows: DataFrame, keys: list[str], time_col: str, cycle_ms: int, *,
              chunk_steps: int = 720, partitioned: bool = False) -> DataFrame:
    """Add ``_next``: the key's next row time (null for its last row).

    ``partitioned``: rows already carry ``_chunk`` and are hash partitioned by
    ``keys + [_chunk]`` (saves a shuffle).
    """
    if not partitioned:
        rows = add_chunk(rows, time_col, cycle_ms, chunk_steps).repartition(*keys, CHUNK_COL)
    in_chunk = Window.partitionBy(*keys, CHUNK_COL).orderBy(time_col)
    rows = rows.withColumn("_next_in_chunk", F.lead(time_col).over(in_chunk))
    firsts = rows.groupBy(*keys, CHUNK_COL).agg(F.min(time_col).alias("_first"))
    firsts = firsts.select(
        *keys, CHUNK_COL,
        F.lead("_first").over(Window.partitionBy(*keys).orderBy(CHUNK_COL)).alias("_next_chunk_first"))
    rows = rows.join(firsts, on=[*keys, CHUNK_COL], how="left")
    return (rows.withColumn("_next", F.coalesce("_next_in_chunk", "_next_chunk_first"))
            .drop("_next_in_chunk", "_next_chunk_first"))


def fill_gaps(rows: DataFrame, keys: list[str], time_col: str, cycle_ms: int, *,
              end_ms: int | None = None, max_fill: int | None = None,
              chunk_steps: int = 720, partitioned: bool = False, end_col: str | None = None) -> DataFrame:
    """Repeat each row across the empty grid steps that follow it.

    ``end_ms``: last grid time to produce; rows after it are removed and the
    last row of a key is repeated up to it.  Without it a key ends at its last
    row.  ``max_fill``: at most this many repeated steps after a row.
    ``partitioned``: as for ``with_next``.  ``end_col``: a per-row last grid
    time instead of ``end_ms`` (constant per key).
    """
    D = int(cycle_ms)
    t = F.col(time_col)
    if end_ms is not None:
        rows = rows.where(t <= F.lit(end_ms))
    if end_col is not None:
        rows = rows.where(t <= F.col(end_col))
    rows = with_next(rows, keys, time_col, D, chunk_steps=chunk_steps, partitioned=partitioned)
    if end_col is not None:
        default_stop = F.col(end_col) + F.lit(D)
    else:
        default_stop = t + F.lit(D) if end_ms is None else F.lit(end_ms + D)
    stop = F.coalesce(F.col("_next"), default_stop)
    if max_fill is not None:
        stop = F.least(stop, t + F.lit((int(max_fill) + 1) * D))
    return repeat_until(rows, time_col, D, stop, chunk_steps).drop("_next", CHUNK_COL)


def repeat_until(rows: DataFrame, time_col: str, cycle_ms: int, stop: Column, chunk_steps: int = 720) -> DataFrame:
    """Each row, and a copy flagged ``is_filled`` for every grid step after it and before ``stop``."""
    t, D = F.col(time_col), int(cycle_ms)
    rows = rows.withColumn("_n", ((stop - t) / F.lit(D)).cast("bigint"))
    outer = F.explode(F.sequence(F.lit(0).cast("bigint"), floor_div(F.col("_n") - 1, chunk_steps)))
    rows = rows.withColumn("_c", outer)
    lo = F.col("_c") * F.lit(chunk_steps)
    inner = F.explode(F.sequence(lo, F.least(F.col("_n") - 1, lo + F.lit(chunk_steps - 1))))
    rows = rows.withColumn("_k", inner)
    return (rows.withColumn("is_filled", F.col("_k") > 0)
            .withColumn(time_col, t + F.col("_k") * F.lit(D))
            .drop("_n", "_c", "_k"))
