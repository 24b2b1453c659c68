"""Word count jobs over a folder holding ``text_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import text as ops
from ..session import new_work_dir
from ..sinks import write_text_lines
from ..sources import read_text_lines


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_lines(spark, f"{data_dir.rstrip('/')}/text_lines.parquet")


def text_line_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received line unchanged, with its arrival in epoch microseconds."""
    return lines(spark, data_dir).select(F.col("value").alias("line"), F.unix_micros("timestamp").alias("arrival_us"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_tokens(lines(spark, data_dir))


def word_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count job: counts per word and 5 s tumbling window."""
    return ops.window_word_counts(lines(spark, data_dir))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_totals(lines(spark, data_dir))


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words_per_window(lines(spark, data_dir), k=10)


def window_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.window_text_stats(lines(spark, data_dir))


def word_count_print(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windowed counts written as '(word,count)' text lines; returns the lines
    with their window and word."""
    out = out_dir or new_work_dir(spark, "word-count-print")
    printed = ops.print_lines(ops.window_word_counts(lines(spark, data_dir)))
    write_text_lines(printed, f"{out}/lines", "line")
    return printed


# The word counts stated in SQL (DuckDB, table ``text_lines``); tests compare both.
_TOKENS_SQL = """
  WITH toks AS (
    SELECT (epoch_us("timestamp") // 1000) - ((epoch_us("timestamp") // 1000) % 5000) AS window_start_ms,
           unnest(list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda x: x <> '')) AS word
    FROM text_lines)"""

WORD_COUNT_WINDOWS_SQL = _TOKENS_SQL + """
  SELECT window_start_ms, word, count(*) AS count FROM toks GROUP BY window_start_ms, word"""

WORD_TOTALS_SQL = _TOKENS_SQL + """
  SELECT word, count(*) AS count, count(DISTINCT window_start_ms) AS n_windows FROM toks GROUP BY word"""

TOP_WORDS_PER_WINDOW_SQL = _TOKENS_SQL + """,
  counts AS (SELECT window_start_ms, word, count(*) AS count FROM toks GROUP BY window_start_ms, word),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, word) AS rank
             FROM counts)
  SELECT window_start_ms, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 10"""

WINDOW_TEXT_STATS_SQL = """
  WITH per_line AS (
    SELECT (epoch_us("timestamp") // 1000) - ((epoch_us("timestamp") // 1000) % 5000) AS window_start_ms,
           list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
    FROM text_lines),
  words AS (SELECT window_start_ms, count(DISTINCT w) AS n_words
            FROM (SELECT window_start_ms, unnest(toks) AS w FROM per_line) GROUP BY window_start_ms)
  SELECT p.window_start_ms, count(*) AS n_lines, count(*) FILTER (WHERE len(toks) = 0) AS n_empty,
         sum(len(toks)) AS n_tokens, coalesce(any_value(w.n_words), 0) AS n_words
  FROM per_line p LEFT JOIN words w USING (window_start_ms)
  GROUP BY p.window_start_ms"""

TEXT_LINE_READ_SQL = """SELECT value AS line, epoch_us("timestamp") AS arrival_us FROM text_lines"""
