"""Byte-to-text conversion shared by all readers of message bytes."""

from pyspark.sql import Column, functions as F


def utf8_text(col: str | Column) -> Column:
    """Bytes read as UTF-8; each invalid byte sequence becomes U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def epoch_ms(col: str | Column) -> Column:
    """A timestamp as epoch milliseconds (sub-millisecond digits are cut)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def epoch_us(col: str | Column) -> Column:
    """A timestamp as epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)
