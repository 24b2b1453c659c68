"""Readers for keyed telemetry message records.

Batch and streaming readers return the same columns (``MESSAGE_SCHEMA``), so
every downstream operator runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import MESSAGE_SCHEMA
from .spread import spread


def read_messages(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Message records stored as Parquet (a replay of the log), spread over at
    least ``min_partitions`` tasks (default: twice the cores) for decoding."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path), min_partitions)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message records arriving as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", group_id: str | None = None,
                   extra_options: dict[str, str] | None = None) -> DataFrame:
    """Message records from a Kafka topic as a stream.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked in
    the streaming checkpoint, so a restarted job resumes where it stopped;
    ``starting_offsets`` only applies to the first run.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
