"""Word tokenizer of the word count: lower-case, split on non-word ASCII runs."""

from pyspark.sql import Column, functions as F

# A token is a maximal run of ASCII letters, digits and underscore after
# lower-casing; everything else (accented letters, CJK, emoji, punctuation,
# blanks) separates tokens.
SEPARATOR_PATTERN = "[^a-z0-9_]+"


def tokenize(line: str | Column) -> Column:
    """The non-empty tokens of a line, in order."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.lower(c), SEPARATOR_PATTERN, -1), lambda t: F.length(t) > 0)


def window_start_ms(ts: str | Column, width_ms: int = 5000) -> Column:
    """Start of the tumbling window holding a timestamp, in epoch ms."""
    c = F.col(ts) if isinstance(ts, str) else ts
    ms = F.unix_millis(c)
    return ms - F.pmod(ms, F.lit(width_ms).cast("bigint"))
