"""Alignment judged by the processing clock, as a live job on machine time runs it.

Per device: the first record processed sets the cursor to the processing time
rounded down to the cycle, minus the allowed lateness.  A reading whose bucket
is behind the device's cursor is late and ends its record: the rest of that
record is dropped, and the record does not start the device's timer.  The
timer ticks every cycle from the first complete record on; each tick emits the
cursor's bucket (or repeats the last emitted row), advances the cursor one
cycle, and once more if the cursor lags the tick by more than the allowed
lateness (one bucket of catch-up per tick).  ``storage_time`` is the processing
time of the record that last touched the bucket.

Each micro-batch is processed at one clock value: ticks due by then fire
first, then the batch's records are merged.  The clock is the machine clock by
default; a replay can use the batch's largest arrival time instead.  State is
versioned by batch id as in ``streaming.align``.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.align import AlignSpec, merge_buckets, merge_property_values, single_values
from ..operators.decode import explode_readings, parse_messages
from ..operators.fill import CHUNK_COL, fill_gaps
from ..session import remove_own_folder
from .align import _last_schema, _open_schema, newest_rows, write_points


def wall_clock(batch: DataFrame) -> int:
    """The machine clock in epoch ms."""
    return int(time.time() * 1000)


def replay_clock(batch: DataFrame) -> int | None:
    """For replays: the batch's largest arrival time stands for the processing time."""
    return batch.agg(F.max(F.unix_millis("timestamp"))).first()[0]


def _device_schema(spec: AlignSpec) -> str:
    return ", ".join([f"{k} string" for k in spec.key_cols] + ["cursor bigint", "next_tick bigint"])


class WallClockAligner:
    """``foreachBatch`` handler aligning by the processing clock."""

    def __init__(self, out_dir: str, spec: AlignSpec = AlignSpec(), clock=wall_clock):
        self.out_dir = out_dir.rstrip("/")
        self.spec = spec
        self._written: set[int] = set()
        self.clock = clock

    def _state(self, batch_id: int) -> str:
        return f"{self.out_dir}/state/v={batch_id}"

    def _retire(self, spark: SparkSession, batch_id: int) -> None:
        """Record version ``batch_id`` as written by this run and remove the
        version two batches back if this run wrote it (the next batch reads only
        the latest; one more is kept for a re-run of the latest batch)."""
        self._written.add(batch_id)
        old = batch_id - 2
        if old in self._written:
            remove_own_folder(spark, self._state(old))
            self._written.discard(old)

    def _read(self, spark: SparkSession, batch_id: int):
        spec = self.spec
        if batch_id == 0:
            return (spark.createDataFrame([], _open_schema(spec)), spark.createDataFrame([], _last_schema(spec)),
                    spark.createDataFrame([], _device_schema(spec)))
        base = self._state(batch_id - 1)
        return (spark.read.schema(_open_schema(spec)).parquet(f"{base}/open"),
                spark.read.schema(_last_schema(spec)).parquet(f"{base}/last"),
                spark.read.schema(_device_schema(spec)).parquet(f"{base}/devices"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spec, keys, D, L = self.spec, list(self.spec.key_cols), self.spec.D, self.spec.L
        open_pp, last, devices = self._read(spark, batch_id)
        now = self.clock(batch)
        if now is None:
            # an empty batch under a replay clock: nothing happens, state carries over
            base = self._state(batch_id)
            open_pp.write.mode("overwrite").parquet(f"{base}/open")
            last.write.mode("overwrite").parquet(f"{base}/last")
            devices.write.mode("overwrite").parquet(f"{base}/devices")
            self._retire(spark, batch_id)
            return

        # 1. Ticks due by now: n ticks, plus one catch-up bucket per tick while lagging.
        n = F.when(F.col("next_tick") <= F.lit(now),
                   F.floor((F.lit(now) - F.col("next_tick")) / F.lit(D)).cast("bigint") + 1).otherwise(F.lit(0))
        lag = F.col("next_tick") - F.col("cursor") - F.lit(D) - F.lit(L)
        extra = F.least(n, F.greatest(F.lit(0), F.ceil(lag / F.lit(D)).cast("bigint")))
        ticked = (devices.withColumn("_n", n).withColumn("_x", extra)
                  .withColumn("_new_cursor", F.col("cursor") + (F.col("_n") + F.col("_x")) * F.lit(D))
                  .withColumn("_new_tick", F.col("next_tick") + F.col("_n") * F.lit(D))).persist(StorageLevel.DISK_ONLY)
        try:
            firing = ticked.where(F.col("_n") > 0).select(
                *keys, F.col("cursor").alias("_from"), (F.col("_new_cursor") - F.lit(D)).alias("_to"))
            # Rows: open buckets up to each device's emission end, and the last emitted row as a seed.
            due_pp = open_pp.join(firing, keys).where(F.col("bucket") <= F.col("_to")).drop("_from", "_to")
            rows = merge_buckets(due_pp, spec).drop(CHUNK_COL)
            seeds = last.select(*rows.columns)
            # Kept without the filled points, which are many times as many.
            cand = rows.unionByName(seeds).join(firing, keys).where(F.col("bucket") <= F.col("_to")).persist(StorageLevel.DISK_ONLY)
            try:
                filled = fill_gaps(cand, keys, "bucket", D, end_col="_to", chunk_steps=spec.chunk_steps)
                write_points(filled.where(F.col("bucket") >= F.col("_from")).drop("_from", "_to"), self.out_dir, batch_id)
                new_last = newest_rows(cand, keys, F.col("_to")).drop("_from", "_to")
                last_next = new_last.unionByName(last.join(new_last.select(*keys), keys, "left_anti"))
                remaining = open_pp.join(ticked.select(*keys, "_new_cursor"), keys, "left").where(
                    F.col("_new_cursor").isNull() | (F.col("bucket") >= F.col("_new_cursor"))).drop("_new_cursor")

                # 2. The batch's records at clock ``now``.
                devs = ticked.select(*keys, F.col("_new_cursor").alias("cursor"), F.col("_new_tick").alias("next_tick"))
                self._merge_records(spark, batch, batch_id, now, devs, remaining, last_next)
            finally:
                cand.unpersist()
        finally:
            ticked.unpersist()

    def _merge_records(self, spark, batch, batch_id, now, devs, remaining, last_next):
        spec, keys, D, L = self.spec, list(self.spec.key_cols), self.spec.D, self.spec.L
        decoded = parse_messages(batch)
        start_cursor = (now // D) * D - L
        per_record = decoded.select("partition", "offset", "tenant_id", "template_id", "device_id", "msg_id",
                                    "gateway_id", "equipment_id", "reason", "samples")
        per_record = per_record.join(devs, keys, "left").withColumn(
            "_cursor", F.coalesce(F.col("cursor"), F.lit(start_cursor)))
        first_late = F.expr(f"array_min(transform(filter(samples, s -> s.time_ms - pmod(s.time_ms, {D}L) < _cursor), "
                            f"s -> s.pos))")
        per_record = (per_record.withColumn("_first_late", first_late)
                      .withColumn("samples", F.when(F.col("_first_late").isNull(), F.col("samples"))
                                  .otherwise(F.filter("samples", lambda s: s["pos"] < F.col("_first_late"))))
                      .withColumn("arrival_ms", F.lit(now)).persist(StorageLevel.DISK_ONLY))
        try:
            readings = explode_readings(per_record)
            new_pp = single_values(readings, spec)
            merged = merge_property_values(remaining.unionByName(new_pp), spec)
            # Devices: new ones get the start cursor; a complete record starts the timer.
            # Only records with readings reach the aligner; a record cut by a late
            # reading does not start the timer.
            with_readings = per_record.where(F.col("reason").isNull() & (F.size("samples") > 0)
                                             | F.col("_first_late").isNotNull())
            started = with_readings.groupBy(*keys).agg(F.max(F.col("_first_late").isNull()).alias("_complete"))
            devices = (devs.join(started, keys, "full")
                       .select(*keys,
                               F.coalesce(F.col("cursor"), F.lit(start_cursor)).alias("cursor"),
                               F.coalesce(F.col("next_tick"),
                                          F.when(F.col("_complete"), F.lit((now // D) * D + D))).alias("next_tick")))
            base = self._state(batch_id)
            merged.write.mode("overwrite").parquet(f"{base}/open")
            last_next.write.mode("overwrite").parquet(f"{base}/last")
            devices.write.mode("overwrite").parquet(f"{base}/devices")
            self._retire(spark, batch_id)
        finally:
            per_record.unpersist()


def start_wall_clock_alignment(messages: DataFrame, out_dir: str, checkpoint: str, spec: AlignSpec = AlignSpec(),
                               clock=wall_clock, trigger: dict | None = None) -> StreamingQuery:
    """Run the processing-clock aligner; points land under ``out_dir/points``."""
    w = messages.writeStream.foreachBatch(WallClockAligner(out_dir, spec, clock)).option(
        "checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": f"{spec.D // 1000} seconds"})).start()
