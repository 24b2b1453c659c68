"""Small input frames built inside tests (all rows are made up for the tests)."""

import datetime
import json

from telegrid.schemas import MESSAGE_SCHEMA, TEXT_LINE_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def ts(ms: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(milliseconds=ms)


def _bytes(x):
    if x is None or isinstance(x, bytes):
        return x
    if isinstance(x, (dict, list)):
        x = json.dumps(x)
    return x.encode("utf-8")


def messages(spark, rows):
    """rows: (key, body, partition, offset, arrival_ms); key/body as text, bytes, dict or None."""
    data = [(_bytes(k), _bytes(b), "topic", p, o, ts(a), 0) for k, b, p, o, a in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def body(fields, gateway="g1", equipment="e1", msg_id="m"):
    out = {"id": msg_id, "gateway": gateway, "equipment": equipment, "fields": fields}
    if gateway is None:
        del out["gateway"]
    return out


def text_lines(spark, rows):
    """rows: (line, arrival_ms)."""
    return spark.createDataFrame([(v, ts(a)) for v, a in rows], TEXT_LINE_SCHEMA)
