"""telegrid: device telemetry alignment and text-feed word counts on Apache Spark.

The library turns keyed JSON telemetry messages into a regular per-device time
grid (late readings dropped, gaps filled with the previous row), encodes the
result as time-series line protocol, and counts words of a text feed in tumbling
windows.  Every operator is a DataFrame function, so the same logic runs in
batch over files and in Structured Streaming over a live source.

Modules:
    sources    readers for message records, text lines and stored points
    functions  column expressions (key split, JSON payload typing, tokens, grid)
    operators  DataFrame -> DataFrame building blocks (decode, align, text, store)
    sinks      file and line-protocol writers
    streaming  Structured Streaming jobs with checkpointed state
    plans      end-to-end jobs over a folder of tables, one per reported result
"""

__version__ = "0.1.0"
