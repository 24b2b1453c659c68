"""Ingestion audits over raw message records: repeats, retries, offsets, keys, traffic.

Each audit works on the projected columns it needs only, and removes repeated
deliveries of a (partition, offset) where counts would otherwise double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.grid import bucket
from .align import AlignSpec, drop_late
from .decode import distinct_records, explode_readings, read_records, rows_where, with_key_parts


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """(partition, offset) pairs present in two or more input rows, with the count."""
    return (messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: offset range read, distinct offsets, and how many are missing.

    Distinct offsets are counted exactly with a two-step aggregation (distinct
    (partition, offset) first, then per partition), which keeps a large
    partition from landing in one task before it is reduced.
    """
    per = messages.select("partition", "offset").distinct()
    return (per.groupBy("partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_offsets"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")))


def byte_digest(col: str) -> "F.Column":
    """SHA-256 of a byte column plus its length: a 40-byte stand-in for the bytes
    when grouping, so a shuffle moves digests instead of whole bodies."""
    return F.struct(F.sha2(F.col(col), 256).alias("sha256"), F.length(col).alias("n"))


def producer_retries(messages: DataFrame) -> DataFrame:
    """Groups of records whose key and value bytes are equal, stored at several offsets.

    Bodies are replaced by digests (SHA-256 and length) before anything is
    shuffled, whatever their size.
    """
    recs = distinct_records(messages.where("key is not null and value is not null").select(
        "partition", "offset", "key", byte_digest("value").alias("_v"), F.unix_millis("timestamp").alias("arrival_ms")))
    g = recs.groupBy(byte_digest("key").alias("_k"), "_v").agg(
        F.min(F.struct("partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        F.first("key").alias("key"))
    return (g.where(F.col("n_records") >= 2)
            .select(F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"),
                    F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
                    "n_records", "first_arrival_ms", "last_arrival_ms"))


def message_key_parts(messages: DataFrame) -> DataFrame:
    """Key text and its tenant, template and device parts, once per record."""
    recs = distinct_records(read_records(messages).select("partition", "offset", "key_text"))
    return with_key_parts(recs).select("partition", "offset", "key_text", "tenant_id", "template_id",
                                       "device_id", "key_valid")


def malformed_keys_by_partition(messages: DataFrame) -> DataFrame:
    """Per partition: records, null keys, keys without three parts, valid keys with an empty part."""
    k = message_key_parts(messages)
    empty_part = (F.col("tenant_id") == "") | (F.col("template_id") == "") | (F.col("device_id") == "")
    return k.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("key_text").isNull(), 1)).alias("n_null_key"),
        F.count(F.when(F.col("key_text").isNotNull() & ~F.col("key_valid"), 1)).alias("n_invalid_key"),
        F.count(F.when(F.col("key_valid") & empty_part, 1)).alias("n_empty_part"))


def tenant_device_collisions(messages: DataFrame) -> DataFrame:
    """Device ids seen under two or more tenants (valid keys only)."""
    k = message_key_parts(messages).where("key_valid")
    per_pair = k.groupBy("device_id", "tenant_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_tenants"),
        F.sort_array(F.collect_list("tenant_id")).alias("tenants"),
        F.sum("n").alias("n_records"))
        .where(F.col("n_tenants") >= 2))


def message_id_repeats(decoded: DataFrame) -> DataFrame:
    """Body ids held by two or more decodable records.

    Input: decoded records carrying the raw ``value`` bytes; distinct bodies
    are counted on their digests (see ``byte_digest``).
    """
    d = distinct_records(rows_where(decoded, "reason IS NULL AND msg_id IS NOT NULL",
                                    ["partition", "offset", "msg_id", "device_id", "value"])
                         .withColumn("value", byte_digest("value")))
    return (d.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count_distinct("value").alias("n_bodies"))
        .where(F.col("n_records") >= 2))


def ingest_rate_by_minute(decoded_with_bytes: DataFrame) -> DataFrame:
    """Traffic per arrival minute: records, bytes, readings, set-aside records.

    Input: decoded records with ``n_bytes`` (key plus value length).
    """
    d = distinct_records(decoded_with_bytes.select(
        "partition", "offset", "arrival_ms", "n_bytes", "reason",
        F.when(F.col("reason").isNull(), F.size("samples")).otherwise(0).alias("n_samples")))
    minute = (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(60000))).alias("minute_ms")
    return d.groupBy(minute).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_samples").cast("bigint").alias("n_readings"),
        F.count("reason").alias("n_quarantined"))


def record_bytes(messages: DataFrame) -> DataFrame:
    """Messages with ``n_bytes``: key plus value byte length, null counting 0."""
    return messages.withColumn(
        "n_bytes", (F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))).cast("bigint"))


def gateway_outages(decoded: DataFrame, min_gap_ms: int = 300000) -> DataFrame:
    """Silent stretches of each gateway longer than ``min_gap_ms``, and the burst after.

    Input: decoded records.  Arrivals are first reduced per (gateway, minute) --
    earliest, latest and count -- so a gateway carrying a large share of all
    records is pre-aggregated in every task; the ordering window then runs
    over one row per active minute of a gateway, bounded by the time span.
    A gap is measured between real arrivals: the last one before the silence
    and the first one after it.
    """
    recs = distinct_records(rows_where(decoded, "reason IS NULL", ["partition", "offset", "arrival_ms", "gateway_id"]))
    minute = (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(60000))).alias("minute_ms")
    per_minute = recs.groupBy("gateway_id", minute).agg(
        F.min("arrival_ms").alias("first_ms"), F.max("arrival_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy("gateway_id").orderBy("minute_ms")
    seq = per_minute.withColumn("prev_last_ms", F.lag("last_ms").over(w))
    gaps = seq.where(F.col("first_ms") - F.col("prev_last_ms") > F.lit(min_gap_ms))
    return gaps.select("gateway_id", F.col("prev_last_ms").alias("last_seen_ms"),
                       F.col("first_ms").alias("resumed_ms"),
                       (F.col("first_ms") - F.col("prev_last_ms")).alias("gap_ms"),
                       F.col("n_records").alias("n_records_first_minute"))


def telemetry_accounting(decoded: DataFrame, spec: AlignSpec = AlignSpec()) -> DataFrame:
    """Per log partition, what became of every record and reading of the alignment.

    ``n_rows = n_repeats + n_quarantined + n_empty + n_decoded`` for records, and
    ``n_readings = n_late + n_overwritten + n_published`` for readings: a reading is published
    if it is the last one of its device, bucket and property, and else overwritten, perhaps by
    one from another partition.  ``decoded`` holds a row for each delivery.  Only counts and
    the places of readings are shuffled, no values.
    """
    D, L = spec.D, spec.L
    late = f"size(filter(samples, s -> s.time_ms - pmod(s.time_ms, {D}L) < arrival_ms - pmod(arrival_ms, {D}L) - {L}L))"
    records = decoded.select("partition", "offset", F.col("reason").isNotNull().alias("bad"),
                             F.expr("coalesce(size(samples), 0)").alias("n"), F.expr(f"coalesce({late}, 0)").alias("late"))
    once = records.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("n_rows"), *[F.max(c).alias(c) for c in ("bad", "n", "late")])
    good = ~F.col("bad")
    fates = once.groupBy("partition").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("n_rows") - 1).alias("n_repeats"), F.count_if("bad").alias("n_quarantined"),
        F.count_if(good & (F.col("n") == 0)).alias("n_empty"), F.count_if(good & (F.col("n") > 0)).alias("n_decoded"),
        F.sum(F.when(good, F.col("n")).otherwise(0)).alias("n_readings"), F.sum(F.when(good, F.col("late")).otherwise(0)).alias("n_late"))

    on_time = drop_late(explode_readings(decoded), spec)
    last = F.max(F.struct("arrival_ms", "partition", "offset", "pos")).alias("last")
    published = on_time.groupBy(*spec.key_cols, bucket("time_ms", D).alias("bucket"), "prop_id").agg(last).groupBy(
        F.col("last.partition").alias("partition")).agg(F.count(F.lit(1)).alias("n_published"))
    n_published = F.coalesce("n_published", F.lit(0))
    return fates.join(published, "partition", "left").select(
        *fates.columns, (F.col("n_readings") - F.col("n_late") - n_published).alias("n_overwritten"), n_published.alias("n_published"))
