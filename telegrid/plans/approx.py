"""Small-memory estimates over the message readings and the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.keys import measurement_name
from ..functions.tokens import tokenize, window_start_ms
from ..operators import approx as ops
from ..operators.decode import read_records, with_key_parts
from ..operators.reading_stats import valid_key
from .telemetry import messages, readings
from .text import lines


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail arrival delay per device template."""
    r = readings(spark, data_dir).withColumn("delay_ms", F.col("arrival_ms") - F.col("time_ms"))
    q = ops.approx_quantiles(r, ["template_id"], "delay_ms", [0.5, 0.9, 0.99], ["p50_ms", "p90_ms", "p99_ms"], "bigint")
    return q.withColumnRenamed("n", "n_readings")


def approx_devices_by_tenant_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per tenant and arrival hour (valid keys)."""
    # Repeated deliveries cannot change a distinct count, so no de-duplication.
    k = with_key_parts(read_records(messages(spark, data_dir))).where("key_valid")
    hour = (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(3600000))).alias("hour_ms")
    return ops.approx_distinct(k.select("tenant_id", hour, "device_id"), ["tenant_id", "hour_ms"],
                               "device_id", "est_devices")


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per 5 s window."""
    toks = lines(spark, data_dir).select(window_start_ms("timestamp").alias("window_start_ms"),
                                         F.explode(tokenize("value")).alias("word"))
    return ops.approx_distinct(toks, ["window_start_ms"], "word", "est_words")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with their counts."""
    toks = lines(spark, data_dir).select(F.explode(tokenize("value")).alias("word"))
    return ops.heavy_hitters(toks, min_share=0.001)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st, 50th and 99th percentile of each numeric property per measurement."""
    r = (readings(spark, data_dir).where(valid_key() & F.col("value_kind").isin("double", "long"))
         .withColumn("measurement", measurement_name("template_id"))
         .withColumn("v", F.coalesce(F.col("value_double"), F.col("value_long").cast("double"))))
    return ops.approx_quantiles(r, ["measurement", "prop_id"], "v", [0.01, 0.5, 0.99], ["p01", "p50", "p99"], "double")
