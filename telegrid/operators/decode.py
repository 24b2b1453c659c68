"""Message decoding operators: records -> key parts, quarantine, readings.

All steps are row-local expressions (no shuffle) except ``distinct_records``,
which removes repeated deliveries of the same (partition, offset).  Exact
copies never change an alignment result, so the alignment skips that shuffle;
counting outputs apply it after projecting to the few columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import key_parts
from ..functions.payload import parse_bodies, type_readings, type_samples
from ..functions.text import epoch_ms, utf8_text
from ..schemas import READING_COLUMNS


def read_records(messages: DataFrame, *extra: str) -> DataFrame:
    """Key and body as text, arrival as epoch ms; one row per input row.

    ``extra`` names further input columns to carry along.
    """
    return messages.select(
        "partition", "offset", *extra,
        epoch_ms("timestamp").alias("arrival_ms"),
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("body_text"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset): a record delivered again is kept once."""
    return df.dropDuplicates(["partition", "offset"])


def with_key_parts(records: DataFrame) -> DataFrame:
    """Add ``tenant_id``, ``template_id``, ``device_id`` and ``key_valid`` from ``key_text``."""
    return records.withColumn("_k", key_parts("key_text")).select("*", "_k.*").drop("_k")


def parse_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """Decoded records whose samples hold their values as parsed; ``explode_readings`` types them.
    For jobs that need no typed values within a record, this is the faster form."""
    return parse_bodies(with_key_parts(read_records(messages, *extra)))


def decode_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """Decoded records: key parts, ``reason`` (null when decodable), header ids, typed samples."""
    return type_samples(parse_messages(messages, *extra))


def rows_where(decoded: DataFrame, cond: str, cols: list[str]) -> DataFrame:
    """``cols`` of the decoded rows where ``cond`` holds.

    Written as a generator over a one-element array instead of a filter: a
    filter would be pushed below the decode and parse every body twice, while
    a filter on a generator's output stays above it.
    """
    picked = F.expr(f"CASE WHEN {cond} THEN array(named_struct("
                    + ", ".join(f"'{c}', `{c}`" for c in cols) + ")) END")
    return decoded.select(F.inline_outer(picked)).where(F.col(cols[0]).isNotNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records set aside with the first reason that applies."""
    return rows_where(decoded, "reason IS NOT NULL", ["partition", "offset", "arrival_ms", "key_text", "reason"])


def explode_readings(decoded: DataFrame) -> DataFrame:
    """One reading per kept sample of every decodable record (parsed or decoded), direction 'up'."""
    # ``samples`` is null for set-aside records.  The outer generator plus a
    # filter on its output keeps the optimizer from pushing a size check (and
    # with it a second JSON parse) below the decode.
    rows = (decoded
            .select("partition", "offset", "arrival_ms", "tenant_id", "template_id", "device_id",
                    "msg_id", "gateway_id", "equipment_id", F.inline_outer("samples"))
            .where(F.col("pos").isNotNull()))
    return ((type_readings(rows) if "variant" in rows.columns else rows)
            .withColumn("direction", F.lit("up"))
            .select(*READING_COLUMNS))


def message_readings(messages: DataFrame) -> DataFrame:
    """Readings of every decodable record, each (partition, offset) once."""
    return explode_readings(distinct_records(parse_messages(messages)))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Set-aside records, each (partition, offset) once, with their reason."""
    return distinct_records(quarantine(parse_messages(messages)))


def payload_summary(decoded: DataFrame) -> DataFrame:
    """Header ids and a summary of the samples of each decodable record."""
    return (rows_where(decoded, "reason IS NULL", ["partition", "offset", "msg_id", "gateway_id",
                                                    "equipment_id", "samples"])
            .select("partition", "offset", "msg_id", "gateway_id", "equipment_id",
                    F.size("samples").alias("n_fields"),
                    F.expr("array_min(transform(samples, s -> s.time_ms))").alias("min_time_ms"),
                    F.expr("array_max(transform(samples, s -> s.time_ms))").alias("max_time_ms"),
                    F.expr("size(filter(samples, s -> s.value_kind = 'null'))").alias("n_null_values")))


def empty_messages(decoded: DataFrame) -> DataFrame:
    """Decodable records whose fields object has no entries."""
    return rows_where(decoded, "reason IS NULL AND size(samples) = 0",
                      ["partition", "offset", "arrival_ms", "tenant_id", "template_id", "device_id"])
