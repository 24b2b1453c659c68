import urllib.error

import duckdb
import pytest
from pyspark.sql import functions as F
from telegrid.plans import store as plans

FIELD = "struct<name:string,kind:string,l:bigint,d:double,b:boolean,s:string>"


def _views(d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stored_points AS SELECT * FROM '{d}/stored_points.parquet'")
    return con


def _norm(rows):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,sql", [
    ("series_cardinality", plans.SERIES_CARDINALITY_SQL),
    ("stored_series_gaps", plans.STORED_SERIES_GAPS_SQL),
    ("stored_point_fields", plans.STORED_POINT_FIELDS_SQL),
    ("latest_stored_points", plans.LATEST_STORED_POINTS_SQL),
    ("gap_fill_points", plans.GAP_FILL_POINTS_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_store_queries_match_sql(spark, request, name, sql, which):
    d = request.getfixturevalue(which)
    exp = _norm(_views(d).execute(sql).fetchall())
    got = _norm(getattr(plans, name)(spark, d).collect())
    assert got == exp


def test_file_sink_round_trip(spark, sf_small, tmp_path):
    back = plans.points_file_sink(spark, sf_small, str(tmp_path / "sink"))
    assert _norm(back.collect()) == _norm(plans.stored_point_fields(spark, sf_small).collect())
    assert sorted(p.name.split("=")[1] for p in (tmp_path / "sink" / "points").iterdir() if p.name.startswith("name=")) \
        == sorted(r.name for r in plans.stored(spark, sf_small).select("name").distinct().collect())


def test_file_sink_keeps_names(spark, tmp_path):
    from telegrid.sinks import read_partitioned, write_partitioned
    points = spark.createDataFrame([("007", 1), ("", 2), ("a b=c/d", 3)], "name string, time_ms long")
    write_partitioned(points, str(tmp_path / "p"))
    back = read_partitioned(spark, str(tmp_path / "p"), points.schema)
    assert sorted(map(tuple, back.collect())) == [("", 2), ("007", 1), ("a b=c/d", 3)]


def test_exported_text_is_small(spark, sf_small, tmp_path):
    lines = plans.telemetry_points_export(spark, sf_small, str(tmp_path))
    size = sum(f.stat().st_size for f in (tmp_path / "lines").rglob("part-*"))
    assert size < sum(len(r.line) for r in lines.collect()) / 3


def test_telemetry_export_lines(spark, sf_small, tmp_path):
    out = str(tmp_path / "export")
    lines = plans.telemetry_points_export(spark, sf_small, out)
    rows = lines.collect()
    assert rows and all("\n" not in r.line and r.line.startswith(r.name.replace(" ", "\\ ")) for r in rows)
    assert all(" storage_time=" in r.line or ",storage_time=" in r.line for r in rows)
    text = spark.read.text(f"{out}/lines")
    assert text.count() == len(rows)
    assert text.select("name").distinct().count() == lines.select("name").distinct().count()
    assert lines.select(F.col("device_id"), "time_ms").distinct().count() == len(rows)


class Refusing:
    """Answers like a store that never accepts a request."""

    def __init__(self, code):
        self.code, self.requests = code, []

    def __call__(self, request, timeout=None):
        self.requests.append(request)
        raise urllib.error.HTTPError(request.full_url, self.code, "no", None, None) if self.code else ConnectionRefusedError()


def test_aligned_points_reach_the_store(spark, sf_small):
    got = plans.points_http_write(spark, sf_small).collect()
    assert sorted(r.line for r in got) == sorted(r.line for r in plans.telemetry_points_export(spark, sf_small).collect())


def _py_line(name, tags, fields, time_ms):
    """Line protocol written directly in Python, as the format defines it."""
    import numpy as np

    def esc(s, chars):
        s = s.replace("\n", "\\n")
        for ch in chars:
            s = s.replace(ch, "\\" + ch)
        return s

    def val(kind, l, d, b, s):
        if kind == "long":
            return f"{l}i"
        if kind == "double":
            return np.format_float_positional(d, unique=True, trim="0")
        if kind == "boolean":
            return "true" if b else "false"
        return '"' + s.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") + '"'

    out = esc(name, ", ")
    for k, v in tags:
        if v:
            out += "," + esc(k, ",= ") + "=" + esc(v, ",= ")
    parts = [esc(f, ",= ") + "=" + val(*rest) for f, *rest in sorted(fields) if rest[0] != "null"]
    return f"{out} {','.join(parts)} {time_ms}"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exported_lines_match_python_encoder(spark, request, which, tmp_path):
    sf_small = request.getfixturevalue(which)
    import naive_align
    import naive_decode
    readings = naive_decode.decode(f"{sf_small}/telemetry_messages.parquet")[0]
    points = {}
    for r in naive_align.align(readings, 5000, 30000):
        dev, t, prop, kind, l, d, b, s, name, tenant, gw, eq, direction, stamp, _ = r
        p = points.setdefault((dev, t), {"name": name, "tags": [("device_id", dev), ("direction", direction),
                                                                 ("equipment_id", eq), ("gateway_id", gw),
                                                                 ("tenant_id", tenant)],
                                          "fields": [("storage_time", "long", stamp, None, None, None)]})
        if prop != "storage_time":
            p["fields"].append((prop, kind, l, d, b, s))
    expected = {k: _py_line(p["name"], p["tags"], p["fields"], k[1]) for k, p in points.items()}
    got = {(r.device_id, r.time_ms): r.line for r in
           plans.telemetry_points_export(spark, sf_small, str(tmp_path / "x")).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stored_lines_match_python_encoder(spark, request, which):
    d = request.getfixturevalue(which)
    tag_cols = ["device_id", "direction", "equipment_id", "gateway_id", "tenant_id"]
    got = sorted(r.line for r in plans.point_line_protocol(spark, d).collect())
    expected = sorted(
        _py_line(p.name, [(c, p[c]) for c in tag_cols], list(zip(p.fields, p.kind, p.l, p.d, p.b, p.s)), p.time_ms)
        for p in plans.stored(spark, d).collect())
    assert got == expected
