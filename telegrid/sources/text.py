"""Readers for the text feed: one row per received line with its arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import TEXT_LINE_SCHEMA
from .spread import spread


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Received lines stored as Parquet (``value``, ``timestamp``), spread over
    at least ``min_partitions`` tasks (default: twice the cores) for tokenizing."""
    return spread(spark.read.schema(TEXT_LINE_SCHEMA).parquet(path), min_partitions)


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received lines arriving as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(TEXT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files dropped into a folder, stamped with the time they are read."""
    return (spark.readStream.text(path)
            .withColumn("timestamp", F.current_timestamp()))


def socket_text_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with the time they are read.

    Spark's socket source keeps no replayable offsets; use it for demos only.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load())
