"""Structured Streaming jobs: alignment with versioned state, processing-clock alignment,
windowed word count, landing and side outputs."""
