"""Time grid arithmetic on epoch milliseconds."""

from pyspark.sql import Column, functions as F


def bucket(t: str | Column, cycle_ms: int) -> Column:
    """Round a time down to the grid of ``cycle_ms`` (toward minus infinity)."""
    c = F.col(t) if isinstance(t, str) else t
    return c - F.pmod(c, F.lit(cycle_ms).cast("bigint"))


def parse_cycle(cycle) -> int:
    """A cycle as positive milliseconds: an int, or text like '5s', '1h', '250ms'."""
    if isinstance(cycle, int):
        ms = cycle
    else:
        text = str(cycle).strip().lower()
        units = [("ms", 1), ("s", 1000), ("m", 60_000), ("h", 3_600_000), ("d", 86_400_000)]
        for suffix, factor in units:
            number = text[: -len(suffix)]
            if text.endswith(suffix) and number.isdigit():
                ms = int(number) * factor
                break
        else:
            raise ValueError(f"unknown cycle {cycle!r}; use e.g. '5s', '1h' or milliseconds")
    if ms <= 0:
        raise ValueError(f"cycle must be positive, got {cycle!r}")
    return ms
