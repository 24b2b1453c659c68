"""Command line: run a telegrid job over a folder of tables.

    python -m telegrid align      --tables DIR --out DIR [--cycle 5s] [--lateness-ms N] [--by-tenant]
    python -m telegrid land       --tables DIR --out DIR
    python -m telegrid word-count --tables DIR --out DIR
    python -m telegrid export     --tables DIR --out DIR
    python -m telegrid send       --tables DIR --store URL --database NAME [--user NAME]
    python -m telegrid align-stream      --source DIR --out DIR --checkpoint DIR [--once] [--hold-ms N]
    python -m telegrid word-count-stream --source DIR --out DIR --checkpoint DIR [--once]

``--tables`` holds ``telemetry_messages.parquet`` / ``text_lines.parquet``;
``--source`` is a folder where Parquet files of the same schema keep arriving.
Instead of it, align-stream reads a Kafka topic (``--kafka HOST:PORT --topic NAME
[--start earliest]``), and word-count-stream plain text files (``--text DIR``) or a socket
(``--socket HOST:PORT``).  ``--partitions`` tells align-stream how many partitions the log has,
so that it waits for slow ones.  With ``--store``, align-stream also sends each point to a
time-series store over HTTP; the user's password comes from the variable STORE_PASSWORD.
The session comes from ``spark-submit`` (master, memory, spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import os

from .operators.align import AlignSpec
from .session import build_session
from .sinks.timeseries import HttpLineTransport


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="telegrid")
    ap.add_argument("job", choices=["align", "land", "word-count", "export", "send", "align-stream", "word-count-stream"])
    ap.add_argument("--tables")
    ap.add_argument("--source")
    ap.add_argument("--kafka", help="align-stream: bootstrap servers")
    ap.add_argument("--topic", help="align-stream: topic to read with --kafka")
    ap.add_argument("--start", default="latest",
                    help="with --kafka: earliest, latest, or offsets as JSON; a restarted job goes on where it stopped")
    ap.add_argument("--partitions", type=int, default=0, help="align-stream: number of log partitions to wait for")
    ap.add_argument("--idle-batches", type=int, help="align-stream: no longer wait for a partition silent in so many micro-batches")
    ap.add_argument("--store", help="URL of the time-series store")
    ap.add_argument("--database", default="telemetry")
    ap.add_argument("--user")
    ap.add_argument("--text", help="word-count-stream: folder where text files keep arriving")
    ap.add_argument("--socket", help="word-count-stream: host:port that sends lines")
    ap.add_argument("--out")
    ap.add_argument("--checkpoint")
    ap.add_argument("--cycle", default="5s")
    ap.add_argument("--lateness-ms", type=int)
    ap.add_argument("--by-tenant", action="store_true")
    ap.add_argument("--once", action="store_true", help="streams: process what is there, then stop")
    ap.add_argument("--hold-ms", type=int, default=0,
                    help="align-stream: delay emission past the due time, for partitions that lag each other")
    a = ap.parse_args(argv)
    if a.job == "send" and not a.store or a.job != "send" and not a.out:
        ap.error("--store is required" if a.job == "send" else "--out is required")
    spark = build_session(f"telegrid-{a.job}")
    keys = ("tenant_id", "device_id") if a.by_tenant else ("device_id",)
    spec = AlignSpec(cycle=a.cycle, lateness_ms=a.lateness_ms, key_cols=keys)
    trigger = {"availableNow": True} if a.once else {"processingTime": f"{max(1, spec.D // 1000)} seconds"}
    transport = HttpLineTransport(a.store, a.database, a.user, os.environ.get("STORE_PASSWORD")) if a.store else None
    if a.job == "align":
        from .plans.telemetry import messages, run_alignment
        run_alignment(spark, messages(spark, a.tables), a.out, spec)
    elif a.job == "land":
        from .plans.telemetry import message_landing
        message_landing(spark, a.tables, a.out)
    elif a.job == "word-count":
        from .plans.text import lines
        from .operators.text import window_word_counts
        from .sinks import write_table
        write_table(window_word_counts(lines(spark, a.tables)), a.out)
    elif a.job == "export":
        from .plans.store import telemetry_points_export
        telemetry_points_export(spark, a.tables, a.out)
    elif a.job == "send":
        from .plans.store import send_aligned_points
        send_aligned_points(spark, a.tables, transport, spec)
    elif a.job == "align-stream":
        from .sources import kafka_messages, stream_messages
        from .streaming.align import start_alignment_stream
        records = kafka_messages(spark, a.kafka, a.topic, a.start) if a.kafka else stream_messages(spark, a.source)
        start_alignment_stream(records, a.out, a.checkpoint, spec, trigger, a.hold_ms, range(a.partitions),
                               a.idle_batches, transport).awaitTermination()
    elif a.job == "word-count-stream":
        from .sources import socket_text_lines, stream_text_files, stream_text_lines
        from .streaming.word_count import start_word_count
        if a.socket:
            host, port = a.socket.rsplit(":", 1)
            lines = socket_text_lines(spark, host, int(port))
        else:
            lines = stream_text_files(spark, a.text) if a.text else stream_text_lines(spark, a.source)
        start_word_count(lines, a.out, a.checkpoint, trigger=trigger).awaitTermination()


if __name__ == "__main__":
    main()
