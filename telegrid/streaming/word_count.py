"""Windowed word count as a Structured Streaming job.

Tumbling windows on a line's arrival time.  Each micro-batch writes the counts of its own
lines to a folder of its own; the count of a window is the sum over the batches.  So a line
counts however far it lags behind others, no state is kept, and a batch that runs again
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.text import window_word_counts


def start_word_count(lines: DataFrame, out_dir: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Count words per window under ``out_dir``; ``read_word_counts`` adds the parts up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        window_word_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per window and word (``window_start_ms``, ``word``, ``count``) over all lines so far."""
    return spark.read.parquet(out_dir).groupBy("window_start_ms", "word").agg(F.sum("count").alias("count"))
