"""Telemetry jobs over a folder holding ``telemetry_messages.parquet``.

Each function takes a session and the folder, reads the whole table and
returns the result as a DataFrame with flat columns.  Jobs that write output
(aligned points, set-aside records, side outputs) write into a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..operators import audit, reading_stats
from ..operators.align import (AlignSpec, align_readings, aligned_points, bucket_first_tags as _bucket_first_tags,
                               bucket_points, bucket_rows as _bucket_rows, cut_after_first_late,
                               drop_late, late_readings as _late_readings)
from ..operators.decode import (decode_messages, distinct_records, empty_messages as _empty_messages,
                                explode_readings, parse_messages, payload_summary,
                                quarantine, read_records)
from ..functions.keys import measurement_name
from ..operators.backfill import late_repair
from ..operators.fill import with_next
from ..schemas import ALIGNED_COLUMNS, READING_COLUMNS
from ..session import materialize, new_work_dir
from ..sinks import write_partitioned, write_table
from ..sources import read_messages

FIVE_SECONDS = AlignSpec(cycle=5000, lateness_ms=30000)
ONE_HOUR = AlignSpec(cycle=3600000, lateness_ms=21600000)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, f"{data_dir.rstrip('/')}/telemetry_messages.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every decodable record, each (partition, offset) once."""
    return explode_readings(distinct_records(parse_messages(messages(spark, data_dir))))


# ---------------------------------------------------------------- decoding

def message_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and body as UTF-8 text and arrival in epoch ms."""
    return read_records(messages(spark, data_dir)).select(
        "partition", "offset", "arrival_ms", "key_text", "body_text")


def message_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant, template and device ids of every record key."""
    return audit.message_key_parts(messages(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies, written and read back."""
    out = out_dir or new_work_dir(spark, "quarantine")
    write_table(distinct_records(quarantine(parse_messages(messages(spark, data_dir)))), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def message_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per property of every decodable record."""
    return readings(spark, data_dir)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header ids and a sample summary of every decodable record."""
    return payload_summary(distinct_records(decode_messages(messages(spark, data_dir))))


def empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records without readings (dropped before alignment)."""
    return distinct_records(_empty_messages(parse_messages(messages(spark, data_dir))))


def message_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all records: a readings table and a quarantine table with reasons.

    Records are decoded once (persisted), both tables are written, and the
    readings are returned as read back.  Writing again replaces both tables.
    """
    out = out_dir or new_work_dir(spark, "landing")
    decoded = distinct_records(parse_messages(messages(spark, data_dir))).persist(StorageLevel.DISK_ONLY)
    try:
        # one folder per arrival hour, so time-bounded reads skip the rest
        hour = (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(3600000))).alias("arrival_hour")
        # and rows in ranges of hours, so a folder gets few files
        by_hour = explode_readings(decoded).select("*", hour).repartitionByRange("arrival_hour", "partition", "offset")
        write_partitioned(by_hour, f"{out}/readings", "arrival_hour")
        write_table(quarantine(decoded), f"{out}/quarantine")
    finally:
        decoded.unpersist()
    return decoded.sparkSession.read.parquet(f"{out}/readings").select(*READING_COLUMNS)


# ---------------------------------------------------------------- lateness and buckets

def late_side_output(readings_df: DataFrame, spec: AlignSpec = FIVE_SECONDS) -> DataFrame:
    """Late readings, each (partition, offset, pos) once.

    Filtered before de-duplicating, so only the late rows are shuffled.
    """
    return _late_readings(readings_df, spec).dropDuplicates(["partition", "offset", "pos"])


def late_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings dropped as too late, written as a side output and read back."""
    out = out_dir or new_work_dir(spark, "late")
    readings_all = explode_readings(parse_messages(messages(spark, data_dir)))
    write_table(late_side_output(readings_all, FIVE_SECONDS), f"{out}/late_readings")
    return spark.read.parquet(f"{out}/late_readings")


def late_share_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.late_share_by_device(readings(spark, data_dir), FIVE_SECONDS)


def late_by_gateway_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.late_by_gateway_hour(readings(spark, data_dir), FIVE_SECONDS)


def bucket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged non-empty 5 s buckets per device, before gap filling."""
    return _bucket_rows(explode_readings(parse_messages(messages(spark, data_dir))), FIVE_SECONDS)


def bucket_first_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bucket_first_tags(readings(spark, data_dir), FIVE_SECONDS)


def device_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.device_latest_values(
        explode_readings(parse_messages(messages(spark, data_dir))), FIVE_SECONDS)


# ---------------------------------------------------------------- alignment

def _aligned(spark: SparkSession, data_dir: str, spec: AlignSpec) -> DataFrame:
    # Exact repeated records cannot change an alignment, so no de-duplication.
    return align_readings(explode_readings(parse_messages(messages(spark, data_dir))), spec)


class UndecodableRecords(ValueError):
    """Raised by a strict job when records cannot be decoded."""


def run_alignment(spark: SparkSession, messages_df: DataFrame, out_dir: str, spec: AlignSpec = FIVE_SECONDS,
                  strict: bool = False) -> DataFrame:
    """The telemetry job: decode, set aside bad records, drop late readings, align,
    write points partitioned by measurement.  Returns the written points in long form.

    Points are written one row per device and bucket (properties as a list),
    a fifth of the rows of the long form, and expanded when read.  With
    ``strict`` the job stops with ``UndecodableRecords`` (counts per reason)
    after writing the quarantine table, instead of aligning without them.
    """
    decoded = parse_messages(messages_df).persist(StorageLevel.DISK_ONLY)
    try:
        write_table(distinct_records(quarantine(decoded)), f"{out_dir}/quarantine")
        if strict:
            reasons = spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count().collect()
            if reasons:
                raise UndecodableRecords(", ".join(f"{r.reason}: {r['count']}" for r in reasons))
        write_table(late_side_output(explode_readings(decoded), spec), f"{out_dir}/late_readings")
        pts = aligned_points(explode_readings(decoded), spec)
        write_partitioned(pts.withColumn("name", measurement_name("template_id")), f"{out_dir}/points", "name")
    finally:
        decoded.unpersist()
    return read_aligned_points(spark, f"{out_dir}/points")


def read_aligned_points(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Written aligned points in long form (one row per device, bucket and property).
    ``schema`` is needed when there may be none."""
    return ((spark.read.schema(schema) if schema else spark.read).parquet(path)
            .select("device_id", F.col("bucket").alias("time_ms"), F.inline("props"), "name", "tenant_id",
                    "gateway_id", "equipment_id", "direction", "storage_time", "is_filled")
            .select(*ALIGNED_COLUMNS))


def telemetry_align_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship job on a 5 s grid with 30 s allowed lateness."""
    return run_alignment(spark, messages(spark, data_dir), out_dir or new_work_dir(spark, "align"), FIVE_SECONDS)


def late_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The points to publish again because of late readings, written by measurement and read back."""
    out = out_dir or new_work_dir(spark, "backfill")
    decoded = parse_messages(messages(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        pts = late_repair(explode_readings(decoded), FIVE_SECONDS).withColumn("name", measurement_name("template_id"))
        write_partitioned(pts, f"{out}/points", "name")
    finally:
        decoded.unpersist()
    return read_aligned_points(spark, f"{out}/points", pts.schema)


def telemetry_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition, what became of every message record and reading."""
    decoded = parse_messages(messages(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        return materialize(audit.telemetry_accounting(decoded, FIVE_SECONDS))
    finally:
        decoded.unpersist()


def telemetry_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned points on the 5 s grid, without writing anything."""
    return _aligned(spark, data_dir, FIVE_SECONDS)


def telemetry_align_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment on a one-hour grid with six hours of allowed lateness."""
    return _aligned(spark, data_dir, ONE_HOUR)


AS_OF_MS = 1772420400000  # 2026-03-02 03:00 UTC


def aligned_as_of(spark: SparkSession, data_dir: str, clock_ms: int = AS_OF_MS) -> DataFrame:
    """The aligned output as it stood at ``clock_ms``: records that arrived by then,
    buckets due by then, silent devices filled up to the last due bucket."""
    spec = AlignSpec(cycle=5000, lateness_ms=30000, until_ms=clock_ms)
    # arrival_ms <= clock, written on the raw timestamp so the scan can skip row groups
    arrived = messages(spark, data_dir).where(F.col("timestamp") < F.timestamp_millis(F.lit(clock_ms + 1)))
    r = explode_readings(parse_messages(arrived))
    return align_readings(r, spec)


def aligned_max_fill(spark: SparkSession, data_dir: str, max_fill: int = 12) -> DataFrame:
    """Alignment that repeats a silent device's last row for at most ``max_fill`` cycles."""
    return _aligned(spark, data_dir, AlignSpec(cycle=5000, lateness_ms=30000, max_fill=max_fill))


def aligned_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment keyed by (tenant, device), so tenants sharing a device id stay apart."""
    return _aligned(spark, data_dir, AlignSpec(cycle=5000, lateness_ms=30000,
                                               key_cols=("tenant_id", "device_id")))


def aligned_rest_of_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment where a late reading also discards the rest of its record."""
    decoded = cut_after_first_late(parse_messages(messages(spark, data_dir)), FIVE_SECONDS)
    return align_readings(explode_readings(decoded), FIVE_SECONDS, late_dropped=True)


def bucket_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: how long after a bucket starts its data was last stored."""
    b = bucket_points(drop_late(explode_readings(parse_messages(messages(spark, data_dir))), FIVE_SECONDS),
                      FIVE_SECONDS)
    lag = F.col("storage_time") - F.col("bucket")
    return b.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_buckets"), F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"), F.avg(lag).alias("mean_lag_ms"))


def device_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: aligned buckets, filled buckets, span and the longest filled run.

    Computed from the non-empty buckets and the distance to the next one, the
    same figures the filled output gives, without expanding it.
    """
    spec = FIVE_SECONDS
    b = materialize(bucket_points(drop_late(explode_readings(parse_messages(messages(spark, data_dir))), spec), spec))
    b = with_next(b.select("device_id", "_chunk", "bucket"), ["device_id"], "bucket", spec.D,
                  chunk_steps=spec.chunk_steps, partitioned=True)
    run = F.coalesce(F.col("_next") - F.col("bucket") - F.lit(spec.D), F.lit(0))
    g = b.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_nonempty"), F.min("bucket").alias("first_ms"),
        F.max("bucket").alias("last_ms"), F.max(run).alias("longest_gap_ms"))
    n_buckets = ((F.col("last_ms") - F.col("first_ms")) / F.lit(spec.D)).cast("bigint") + 1
    return g.select("device_id", n_buckets.alias("n_buckets"), (n_buckets - F.col("_nonempty")).alias("n_filled"),
                    "first_ms", "last_ms", F.col("longest_gap_ms").cast("bigint").alias("longest_gap_ms"))


# ---------------------------------------------------------------- reading statistics

def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.arrival_delay_stats(readings(spark, data_dir))


def clock_ahead_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.clock_ahead_devices(readings(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.field_type_conflicts(readings(spark, data_dir))


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_stats.property_catalog(readings(spark, data_dir))


# ---------------------------------------------------------------- ingestion audits

def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_deliveries(messages(spark, data_dir))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.producer_retries(messages(spark, data_dir))


def message_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.message_id_repeats(parse_messages(messages(spark, data_dir), "value"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.offset_gaps(messages(spark, data_dir))


def malformed_keys_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.malformed_keys_by_partition(messages(spark, data_dir))


def tenant_device_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.tenant_device_collisions(messages(spark, data_dir))


def ingest_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ingest_rate_by_minute(parse_messages(audit.record_bytes(messages(spark, data_dir)), "n_bytes"))


# The offset audits stated in SQL (DuckDB, table ``telemetry_messages``); tests compare both.
DUPLICATE_DELIVERIES_SQL = """
  SELECT "partition", "offset", count(*) AS copies FROM telemetry_messages
  GROUP BY "partition", "offset" HAVING count(*) >= 2"""

OFFSET_GAPS_SQL = """
  SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
         count(DISTINCT "offset") AS n_offsets,
         max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
  FROM telemetry_messages GROUP BY "partition" """


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateways silent for more than five minutes, with the records of the first minute back."""
    return audit.gateway_outages(parse_messages(messages(spark, data_dir)))


def property_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and property: non-empty 5 s buckets that lack a property the
    device's previous non-empty bucket had (it then vanishes from the filled output)."""
    from ..operators.align import property_dropouts as _dropouts
    return _dropouts(explode_readings(parse_messages(messages(spark, data_dir))), FIVE_SECONDS)


# The key audits stated in SQL (DuckDB, table ``telemetry_messages``); tests compare both.
# Keys are valid UTF-8 in these tables, so ``decode`` reads them as Spark does.
_KEYS_SQL = """
  WITH recs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key,
                       epoch_ms("timestamp") AS arrival_ms
                FROM telemetry_messages),
  parts AS (SELECT *, decode(key) AS key_text, string_split(rtrim(decode(key), '/'), '/') AS p FROM recs)
  SELECT "partition", "offset", key_text,
         CASE WHEN key_text IS NULL THEN NULL WHEN len(p) = 3 THEN p[1] ELSE '' END AS tenant_id,
         CASE WHEN key_text IS NULL THEN NULL WHEN len(p) = 3 THEN p[2] ELSE '' END AS template_id,
         CASE WHEN key_text IS NULL THEN NULL WHEN len(p) = 3 THEN p[3] ELSE '' END AS device_id,
         coalesce(key_text IS NOT NULL AND len(p) = 3, false) AS key_valid
  FROM parts"""

MESSAGE_KEY_PARTS_SQL = _KEYS_SQL

MALFORMED_KEYS_BY_PARTITION_SQL = f"""
  WITH k AS ({_KEYS_SQL})
  SELECT "partition", count(*) AS n_records,
         count(*) FILTER (WHERE key_text IS NULL) AS n_null_key,
         count(*) FILTER (WHERE key_text IS NOT NULL AND NOT key_valid) AS n_invalid_key,
         count(*) FILTER (WHERE key_valid AND (tenant_id = '' OR template_id = '' OR device_id = '')) AS n_empty_part
  FROM k GROUP BY "partition" """

TENANT_DEVICE_COLLISIONS_SQL = f"""
  WITH k AS ({_KEYS_SQL})
  SELECT device_id, count(DISTINCT tenant_id) AS n_tenants,
         list_sort(list(DISTINCT tenant_id)) AS tenants, count(*) AS n_records
  FROM k WHERE key_valid GROUP BY device_id HAVING count(DISTINCT tenant_id) >= 2"""

PRODUCER_RETRIES_SQL = """
  WITH recs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value,
                       epoch_us("timestamp") // 1000 AS arrival_ms
                FROM telemetry_messages WHERE key IS NOT NULL AND value IS NOT NULL),
  g AS (SELECT min({'p': "partition", 'o': "offset"}) AS first, any_value(key) AS key, count(*) AS n_records,
               min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
        FROM recs GROUP BY key, value HAVING count(*) >= 2)
  SELECT first.p AS first_partition, first.o AS first_offset, decode(key) AS key_text, n_records,
         first_arrival_ms, last_arrival_ms
  FROM g"""
