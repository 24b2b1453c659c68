"""File sinks: tables partitioned by measurement, and plain text lines.

Writes replace the measurement folders they produce (dynamic partition
overwrite), so re-running a job over the same input leaves the same content
and never appends copies; folders of other measurements are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, partition_col: str = "name", fmt: str = "parquet", compression: str | None = None) -> None:
    """Write ``df`` with one folder per value of ``partition_col``, replacing those folders."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if compression:
        w = w.option("compression", compression)
    w.partitionBy(partition_col).format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_col: str = "name") -> DataFrame:
    """Read what ``write_partitioned`` wrote, with the columns of ``schema`` in order.

    The schema keeps texts that look like numbers (``007``) as they are.  Folder names cannot
    tell an empty text from null, so both come back as an empty text.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) if c == partition_col else c for c in schema.names]
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_col: str | None = None) -> None:
    """Write ``df`` as one table at ``path``, replacing what an earlier run wrote there."""
    w = df.write.mode("overwrite").format(fmt)
    (w.partitionBy(partition_col) if partition_col else w).save(path)


def write_text_lines(df: DataFrame, path: str, line_col: str = "line", partition_col: str | None = None,
                     compression: str | None = None) -> None:
    """Write one text line per row (``line_col``), optionally one folder per ``partition_col``
    and compressed (e.g. ``gzip``)."""
    cols = [line_col] + ([partition_col] if partition_col else [])
    w = df.select(*cols).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    if partition_col:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    w.text(path)
