"""Alignment of device readings onto a regular per-device time grid.

Semantics (``D`` the cycle, ``L`` the allowed lateness, both in ms):

* ``bucket(t) = t - pmod(t, D)``; ``ord = (arrival_ms, partition, offset, pos)``.
* A reading is late, and dropped, when ``bucket(time_ms) < bucket(arrival_ms) - L``.
* Per key (default ``device_id``) and bucket: name and tags come from the
  lowest-``ord`` reading, each property's value from its highest-``ord`` reading
  (a null value included), ``storage_time`` is the highest ``arrival_ms``.
* Every empty bucket between two non-empty ones repeats the previous bucket's
  whole row (``is_filled``); output starts at the key's first non-empty bucket
  and ends at its last one, or at the last bucket due by ``until_ms``.

Exact repeated records change nothing (ties in ``ord`` carry equal values),
so no de-duplication shuffle is needed before aligning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.grid import bucket, parse_cycle
from ..functions.keys import measurement_name
from ..functions.lineproto import encode_line
from ..schemas import ALIGNED_COLUMNS, TAG_COLUMNS, VALUE_COLUMNS
from ..session import materialize
from .fill import CHUNK_COL, add_chunk, fill_gaps


# Taken from a bucket's first-arriving reading.
HEADER_COLUMNS = ["template_id", "tenant_id", "gateway_id", "equipment_id", "direction"]


@dataclass(frozen=True)
class AlignSpec:
    """Alignment parameters.

    cycle: grid step ('5s', '1h' or ms).  lateness_ms: allowed lateness, a
    multiple of the cycle (default six cycles).  key_cols: series key, default
    the device id alone; add 'tenant_id' to keep tenants apart.  until_ms: the
    clock; only buckets due by then (``b + D + L <= until_ms``) are produced and
    every key is filled up to the last one.  max_fill: at most this many
    repeated buckets after a non-empty one.
    """
    cycle: object = 5000
    lateness_ms: int | None = None
    key_cols: tuple[str, ...] = ("device_id",)
    until_ms: int | None = None
    max_fill: int | None = None
    chunk_steps: int = 720

    @property
    def D(self) -> int:
        return parse_cycle(self.cycle)

    @property
    def L(self) -> int:
        L = 6 * self.D if self.lateness_ms is None else int(self.lateness_ms)
        if L < 0 or L % self.D:
            raise ValueError(f"lateness {L} ms must be a non-negative multiple of the cycle {self.D} ms")
        return L

    @property
    def end_bucket(self) -> int | None:
        """Last bucket due at ``until_ms``: ``floor(until/D)*D - D - L``."""
        if self.until_ms is None:
            return None
        return (int(self.until_ms) // self.D) * self.D - self.D - self.L


def late_limit(arrival_ms: Column, spec: AlignSpec) -> Column:
    """Oldest bucket still accepted for a reading arriving at ``arrival_ms``."""
    return bucket(arrival_ms, spec.D) - F.lit(spec.L)


def is_late(spec: AlignSpec, time_col: str = "time_ms", arrival_col: str = "arrival_ms") -> Column:
    """True when the reading's bucket is behind the accepted window."""
    return bucket(time_col, spec.D) < late_limit(F.col(arrival_col), spec)


def lateness(spec: AlignSpec, time_col: str = "time_ms", arrival_col: str = "arrival_ms") -> Column:
    """How far (ms) a reading's bucket is behind the accepted window."""
    return late_limit(F.col(arrival_col), spec) - bucket(time_col, spec.D)


def late_readings(readings: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """The readings the alignment drops, with ``lateness_ms`` (always positive)."""
    return (readings.where(is_late(spec))
            .select("partition", "offset", "pos", "device_id", "prop_id", "time_ms", "arrival_ms",
                    lateness(spec).alias("lateness_ms")))


def drop_late(readings: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """The on-time readings."""
    return readings.where(~is_late(spec))


def cut_after_first_late(decoded: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Stricter lateness on decoded records: a late sample drops itself and every
    later sample (higher ``pos``) of the same record.  Row-local, no shuffle."""
    D, L = spec.D, spec.L
    limit = f"(arrival_ms - pmod(arrival_ms, {D}L) - {L}L)"
    first_late = F.expr(
        f"array_min(transform(filter(samples, s -> s.time_ms - pmod(s.time_ms, {D}L) < {limit}), s -> s.pos))")
    return decoded.withColumn(
        "samples",
        F.when(first_late.isNull(), F.col("samples"))
         .otherwise(F.filter("samples", lambda s: s["pos"] < first_late)))


def single_values(on_time: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Each reading as the ``property_values`` row that it alone would give; ``merge_property_values`` merges them."""
    r = on_time.withColumn("bucket", bucket("time_ms", spec.D))
    if spec.end_bucket is not None:
        r = r.where(F.col("bucket") <= F.lit(spec.end_bucket))
    ord_ = F.struct("arrival_ms", "partition", "offset", "pos")
    return r.select(*spec.key_cols, "bucket", "prop_id", F.struct(ord_.alias("ord"), *VALUE_COLUMNS).alias("_last"),
                    F.struct(ord_.alias("ord"), *HEADER_COLUMNS).alias("_first"), F.col("arrival_ms").alias("_arrival"))


def property_values(on_time: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Per key, bucket and property: last value (``_last``), first header
    (``_first``) and latest arrival (``_arrival``).

    Fixed-size buffers with map-side partial aggregation, so a hot device is
    reduced inside each task before the shuffle.  The result merges with
    itself (max of ``_last``, min of ``_first``, max of ``_arrival``), which
    the streaming aligner uses to carry open buckets across micro-batches.
    """
    return merge_property_values(single_values(on_time, spec), spec)


def merge_property_values(per_prop: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Re-merge partial ``property_values`` rows of the same key, bucket and property."""
    return per_prop.groupBy(*spec.key_cols, "bucket", "prop_id").agg(
        F.max("_last").alias("_last"), F.min("_first").alias("_first"), F.max("_arrival").alias("_arrival"))


def merge_buckets(per_prop: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """One row per key and non-empty bucket: header columns, ``storage_time``, ``props``.

    Input bounded by the properties per bucket; output hash partitioned by
    (key, chunk) for the gap fill.
    """
    keys = list(spec.key_cols)
    per_prop = add_chunk(per_prop, "bucket", spec.D, spec.chunk_steps).repartition(*keys, CHUNK_COL)
    prop_value = F.struct("prop_id", *[F.col(f"_last.{c}").alias(c) for c in VALUE_COLUMNS])
    merged = per_prop.groupBy(*keys, CHUNK_COL, "bucket").agg(
        F.min("_first").alias("_first"),
        F.max("_arrival").alias("storage_time"),
        F.collect_list(prop_value).alias("props"),
    )
    header_cols = [c for c in HEADER_COLUMNS if c not in keys]
    return merged.select(*keys, CHUNK_COL, "bucket", *[F.col(f"_first.{c}").alias(c) for c in header_cols],
                         "storage_time", "props")


def bucket_points(on_time: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Merged non-empty buckets (see ``property_values`` and ``merge_buckets``)."""
    return merge_buckets(property_values(on_time, spec), spec)


def aligned_points(readings: DataFrame, spec: AlignSpec = AlignSpec(), *, late_dropped: bool = False) -> DataFrame:
    """Aligned points: one row per key and grid bucket, with the header columns,
    ``storage_time``, ``is_filled`` and ``props`` (array of property values)."""
    on_time = readings if late_dropped else drop_late(readings, spec)
    # Written once: the gap fill reads the bucket rows twice (rows and per-chunk summary).
    buckets = materialize(bucket_points(on_time, spec))
    return fill_gaps(buckets, list(spec.key_cols), "bucket", spec.D, end_ms=spec.end_bucket,
                     max_fill=spec.max_fill, chunk_steps=spec.chunk_steps, partitioned=True)


def align_readings(readings: DataFrame, spec: AlignSpec = AlignSpec(), *, late_dropped: bool = False) -> DataFrame:
    """Aligned points in long form: one row per key, bucket and property."""
    filled = aligned_points(readings, spec, late_dropped=late_dropped)
    out = filled.select(
        *spec.key_cols, F.col("bucket").alias("time_ms"), F.inline("props"),
        measurement_name(F.col("template_id")).alias("name"),
        *[c for c in HEADER_COLUMNS if c not in spec.key_cols and c != "template_id"],
        "storage_time", "is_filled",
    )
    return out.select(*ALIGNED_COLUMNS)


def point_field_structs(points: DataFrame) -> Column:
    """Fields of an aligned point as ``array<struct<name, kind, l, d, b, s>>``:
    its properties plus ``storage_time`` (kind long), the stamp replacing a
    property of that name."""
    return F.expr("""concat(
        transform(filter(props, p -> p.prop_id <> 'storage_time'), p -> named_struct(
            'name', p.prop_id, 'kind', p.value_kind, 'l', p.value_long, 'd', p.value_double,
            'b', p.value_bool, 's', p.value_string)),
        array(named_struct('name', 'storage_time', 'kind', 'long', 'l', storage_time,
            'd', cast(null AS double), 'b', cast(null AS boolean), 's', cast(null AS string))))""")


def point_lines(points: DataFrame) -> DataFrame:
    """Aligned points as line protocol: ``name, device_id, time_ms, line``."""
    return (points.withColumn("name", measurement_name("template_id")).withColumn("_f", point_field_structs(points))
            .select("name", "device_id", F.col("bucket").alias("time_ms"), encode_line("name", TAG_COLUMNS, "_f", "bucket").alias("line")))


def bucket_rows(readings: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Merged non-empty buckets in long form, before any gap filling."""
    buckets = bucket_points(drop_late(readings, spec), spec)
    return buckets.select(
        *spec.key_cols, F.col("bucket").alias("time_ms"), F.inline("props"),
        measurement_name(F.col("template_id")).alias("name"),
        *[c for c in HEADER_COLUMNS if c not in spec.key_cols and c != "template_id"],
        "storage_time",
    ).select(*[c for c in ALIGNED_COLUMNS if c != "is_filled"])


def bucket_first_tags(readings: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Per key and non-empty bucket: the record and tags of the first-arriving reading,
    with the number of readings and of distinct records in the bucket."""
    keys = list(spec.key_cols)
    r = drop_late(readings, spec).withColumn("bucket", bucket("time_ms", spec.D))
    first = F.min(F.struct(F.struct("arrival_ms", "partition", "offset", "pos").alias("ord"),
                           "template_id", "tenant_id", "gateway_id", "equipment_id"))
    agg = r.groupBy(*keys, "bucket").agg(
        first.alias("f"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("partition", "offset").alias("n_records"),
    )
    return agg.select(
        *keys, F.col("bucket").alias("time_ms"),
        F.col("f.ord.partition").alias("first_partition"), F.col("f.ord.offset").alias("first_offset"),
        measurement_name(F.col("f.template_id")).alias("name"),
        F.col("f.tenant_id").alias("tenant_id"), F.col("f.gateway_id").alias("gateway_id"),
        F.col("f.equipment_id").alias("equipment_id"), "n_readings", "n_records")


def property_dropouts(readings: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Per key and property: how often a property in one non-empty bucket is missing
    from the key's next non-empty bucket.

    Filling repeats whole rows, so such a property vanishes from the aligned
    output until it is sent again.  Each bucket row is joined to the key's next
    bucket row on (key, bucket) -- distinct keys, so no skew.
    """
    from .fill import with_next
    keys = list(spec.key_cols)
    rows = materialize(bucket_points(drop_late(readings, spec), spec))
    names = F.transform("props", lambda p: p["prop_id"])
    cur = with_next(rows.select(*keys, CHUNK_COL, "bucket", names.alias("props")), keys, "bucket", spec.D,
                    chunk_steps=spec.chunk_steps, partitioned=True).where(F.col("_next").isNotNull())
    nxt = rows.select(*keys, F.col("bucket").alias("_next"), names.alias("next_props"))
    gone = (cur.join(nxt, [*keys, "_next"])
            .select(*keys, "_next", F.explode(F.array_except("props", "next_props")).alias("prop_id")))
    return gone.groupBy(*keys, "prop_id").agg(
        F.count(F.lit(1)).alias("n_dropouts"), F.max("_next").alias("last_dropout_ms"))
