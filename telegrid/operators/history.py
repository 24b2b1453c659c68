"""Long-term history of the store: condensed forms of old points, and the points that continue it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.grid import bucket
from ..functions.keys import measurement_name
from ..schemas import TAG_COLUMNS
from ..session import materialize
from .align import AlignSpec, bucket_points, drop_late, point_field_structs
from .fill import CHUNK_COL, add_chunk, fill_gaps
from .points import FIELD_LISTS, SERIES_COLUMNS, field_structs

STAMP = "storage_time"


def numeric_figures(points: DataFrame, period_ms: int = 3600000) -> DataFrame:
    """Per series, period and field: count, least, greatest, mean and last of its finite numbers.

    Whole numbers and doubles count together as doubles.  The storage stamp is left out, and so
    are periods without a number.  Rows are summed up inside each task before they are shuffled.
    """
    numbers = F.expr(f"""filter(transform(arrays_zip(fields, kind, l, d), z -> named_struct(
        'field', z.fields, 'x', CASE z.kind WHEN 'long' THEN cast(z.l AS double) WHEN 'double' THEN z.d END)),
        f -> f.field <> '{STAMP}' AND abs(f.x) < double('Infinity'))""")
    rows = points.select(*SERIES_COLUMNS, "time_ms", bucket("time_ms", period_ms).alias("hour_ms"), F.inline(numbers))
    # The sum of huge numbers may overflow where their mean does not.
    scale = 2.0 ** 64
    mean = F.avg("x")
    return rows.groupBy(*SERIES_COLUMNS, "hour_ms", "field").agg(
        F.count("x").alias("n_values"), F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.when(F.abs(mean) < float("inf"), mean).otherwise(F.avg(F.col("x") / scale) * scale).alias("mean_value"),
        F.max_by("x", "time_ms").alias("last_value"))


def value_stretches(points: DataFrame, cycle_ms: int = 5000, chunk_steps: int = 720) -> DataFrame:
    """Per series and field: stretches of points, one a grid step, that hold the same kind and value.

    A missing step, a point without the field, another kind or another value ends a stretch; NaN
    equals NaN and -0.0 equals 0.0.  The storage stamp is left out.

    Points are compared with their neighbours within chunks of the time line, so no task holds a
    whole series, and only the first and last point of a stretch go on.  Stretches that reach the
    edge of their chunk are then joined with their continuation, at most two a chunk and field.
    """
    fields = F.filter(field_structs(points), lambda f: f["name"] != STAMP)
    rows = add_chunk(points.select(*SERIES_COLUMNS, "time_ms", fields.alias("_f")), "time_ms", cycle_ms, chunk_steps)
    chunk = [*SERIES_COLUMNS, CHUNK_COL]
    in_chunk = Window.partitionBy(*chunk).orderBy("time_ms")

    def neighbour(shift) -> Column:
        return shift(F.struct("time_ms", "_f")).over(in_chunk)

    rows = rows.withColumn("_before", neighbour(F.lag)).withColumn("_after", neighbour(F.lead))
    ends = F.expr(f"""filter(transform(_f, f -> named_struct('v', f,
        'starts', NOT coalesce(_before.time_ms = time_ms - {cycle_ms} AND array_contains(_before._f, f), false),
        'ends', NOT coalesce(_after.time_ms = time_ms + {cycle_ms} AND array_contains(_after._f, f), false))),
        e -> e.starts OR e.ends)""")
    rows = rows.select(*chunk, "time_ms", F.col("_before").isNull().alias("_first"), F.col("_after").isNull().alias("_last"),
                       F.inline(ends)).withColumn("field", F.col("v.name"))
    by_field = Window.partitionBy(*chunk, "field").orderBy("time_ms")
    end = F.struct("time_ms", "_last")
    pieces = (rows.withColumn("_end", F.when(F.col("ends"), end).otherwise(F.lead(end).over(by_field))).where("starts")
              .select(*chunk, "field", "v", F.col("time_ms").alias("from_ms"), F.col("_end.time_ms").alias("to_ms"),
                      "_first", F.col("_end._last").alias("_last")))

    # Pieces inside a chunk are whole and stay with it; those at an edge meet in one group.
    group = [*SERIES_COLUMNS, "field", "_group"]
    pieces = pieces.withColumn("_group", F.when(~F.col("_first") & ~F.col("_last"), F.col(CHUNK_COL)))
    in_group = Window.partitionBy(*group).orderBy("from_ms")
    before = F.lag(F.struct("to_ms", "v", "_last")).over(in_group)
    pieces = pieces.withColumn("_before", before).withColumn("_new", ~F.coalesce(
        F.col("_first") & F.col("_before._last") & (F.col("_before.to_ms") == F.col("from_ms") - cycle_ms)
        & (F.col("_before.v") == F.col("v")), F.lit(False)))
    pieces = pieces.withColumn("_stretch", F.sum(F.col("_new").cast("int")).over(in_group))
    whole = pieces.groupBy(*group, "_stretch").agg(
        F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"), F.min_by("v", "from_ms").alias("v"))
    n_points = F.expr(f"(to_ms - from_ms) div {cycle_ms} + 1")
    return whole.select(*SERIES_COLUMNS, "field", "from_ms", "to_ms", n_points.alias("n_points"),
                        *[F.col(f"v.{c}").alias(c) for c in FIELD_LISTS])


def last_points(stored: DataFrame) -> DataFrame:
    """Per device: its latest stored point; of several, the first by name and tags, nulls first."""
    order = F.struct((-F.col("time_ms")).alias("age"), *SERIES_COLUMNS, field_structs(stored).alias("_f"))
    last = stored.groupBy("device_id").agg(F.min(order).alias("p"))
    return last.select(*[F.col(f"p.{c}").alias(c) for c in SERIES_COLUMNS], (-F.col("p.age")).alias("time_ms"), F.col("p._f").alias("_f"))


def catch_up_points(readings: DataFrame, stored: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """The points that continue the store: for each device, one a grid step from its last stored
    point (or its first reading, if it has none) to its newest bucket with readings.

    Steps without readings repeat the point before them, at first the stored one.  Devices without
    buckets after their last stored point have no rows, so once these points are stored, the next
    run finds none.  Returned as stored points (parallel lists, fields by name) with ``is_filled``:
    a point is put together before it is repeated, so repeated points are never shuffled.
    """
    last = last_points(stored)
    ends = last.select(F.col("device_id").alias("_device"), F.col("time_ms").alias("_end"))
    new = bucket_points(drop_late(readings, spec), spec)
    new = new.select(measurement_name(F.col("template_id")).alias("name"), *TAG_COLUMNS, F.col("bucket").alias("time_ms"),
                     point_field_structs(new).alias("_f"))
    new = new.join(ends, F.col("device_id").eqNullSafe(F.col("_device")), "left").where("_end IS NULL OR time_ms > _end")
    # Written once: the gap fill reads the rows twice.
    rows = new.drop("_device").unionByName(last.withColumn("_end", F.col("time_ms"))).withColumn("_f", F.sort_array("_f"))
    rows = materialize(rows.select(*SERIES_COLUMNS, F.col("_f.name").alias("fields"), *[F.col(f"_f.{c}").alias(c) for c in FIELD_LISTS], "time_ms", "_end"))
    filled = fill_gaps(rows, ["device_id"], "time_ms", spec.D, chunk_steps=spec.chunk_steps)
    return filled.where("_end IS NULL OR time_ms > _end").drop("_end")
