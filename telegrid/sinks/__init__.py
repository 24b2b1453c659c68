"""Writers for aligned points, line protocol and text output."""

from .files import read_partitioned, write_partitioned, write_table, write_text_lines

__all__ = ["read_partitioned", "write_partitioned", "write_table", "write_text_lines"]
