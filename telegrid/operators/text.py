"""Word count operators over the text feed (``value`` line, ``timestamp`` arrival).

Counting is a plain aggregation with map-side partial sums, so a very frequent
word is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.tokens import tokenize, window_start_ms

WINDOW_MS = 5000


def line_tokens(lines: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """One row per token: arrival (epoch us), window start, position in the line, token."""
    return lines.select(
        F.unix_micros("timestamp").alias("arrival_us"),
        window_start_ms("timestamp", width_ms).alias("window_start_ms"),
        F.posexplode(tokenize("value")).alias("pos", "token"))


def window_word_counts(lines: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Occurrences of each word in each tumbling window."""
    toks = lines.select(window_start_ms("timestamp", width_ms).alias("window_start_ms"),
                        F.explode(tokenize("value")).alias("word"))
    return toks.groupBy("window_start_ms", "word").agg(F.count(F.lit(1)).alias("count"))


def word_totals(lines: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Each word's total count and the number of windows it occurs in."""
    per_window = window_word_counts(lines, width_ms)
    return per_window.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"),
                                          F.count(F.lit(1)).alias("n_windows"))


def top_words_per_window(lines: DataFrame, k: int = 10, width_ms: int = WINDOW_MS, salts: int = 64) -> DataFrame:
    """The ``k`` most frequent words of each window (ties by word), with their rank.

    Two stages so no window is ranked whole in one task: words of a window are
    spread over ``salts`` groups by a hash of the word, each group keeps its own
    top ``k`` (the overall top ``k`` is among them), then at most ``salts * k``
    candidates per window are ranked.
    """
    counts = window_word_counts(lines, width_ms).withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(salts)))
    order = [F.col("count").desc(), F.col("word").asc()]
    local = (counts.withColumn("_r", F.row_number().over(Window.partitionBy("window_start_ms", "_salt").orderBy(*order)))
             .where(F.col("_r") <= k))
    w = Window.partitionBy("window_start_ms").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start_ms", F.col("rank").cast("int").alias("rank"), "word", "count"))


def window_text_stats(lines: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Per window: lines, lines without tokens, tokens and distinct words."""
    per_line = lines.select(window_start_ms("timestamp", width_ms).alias("window_start_ms"),
                            tokenize("value").alias("toks"))
    lines_agg = per_line.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.size("toks") == 0, 1)).alias("n_empty"),
        F.sum(F.size("toks")).cast("bigint").alias("n_tokens"))
    words = (per_line.select("window_start_ms", F.explode("toks").alias("word")).distinct()
             .groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("n_words")))
    return (lines_agg.join(words, "window_start_ms", "left")
            .select("window_start_ms", "n_lines", "n_empty", "n_tokens",
                    F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words")))


def print_lines(counts: DataFrame) -> DataFrame:
    """Word counts rendered as the text lines '(word,count)'."""
    return counts.select("window_start_ms", "word",
                         F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line"))
