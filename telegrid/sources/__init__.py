"""Batch and streaming readers for the three inputs."""

from .messages import kafka_messages, read_messages, stream_messages
from .text import read_text_lines, socket_text_lines, stream_text_files, stream_text_lines

__all__ = [
    "kafka_messages", "read_messages", "stream_messages",
    "read_text_lines", "socket_text_lines", "stream_text_files", "stream_text_lines",
]
