"""History of the store: condensed points, the points that continue it, field types and imports."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from telegrid.operators import history
from telegrid.plans import store as plans, telemetry
from telegrid.schemas import STORED_POINT_SCHEMA
from telegrid.sinks import write_text_lines
from telegrid.sources.line_protocol import line_fields, parse_lines, unreadable_lines

import naive_align
import naive_decode

T0 = 1704067200000


def norm(rows):
    """Rows in one order, with numbers to 12 digits and NaN comparable."""
    return sorted((tuple(f"{x + 0.0:.12g}" if isinstance(x, float) else x for x in r) for r in rows), key=repr)


def stored(spark, rows):
    """rows: (device, time_ms, {field: value}); made-up points of one measurement."""
    def lists(fields):
        kinds = {bool: "boolean", int: "long", float: "double", str: "string", type(None): "null"}
        v = list(fields.values())
        return [list(fields), [kinds[type(x)] for x in v], *[[x if type(x) is t else None for x in v] for t in (int, float, bool, str)]]
    return spark.createDataFrame([("m", d, None, "", "g", "t", *lists(f), t) for d, t, f in rows], STORED_POINT_SCHEMA)


@pytest.mark.parametrize("name,sql", [("points_downsample", plans.POINTS_DOWNSAMPLE_SQL),
                                      ("stored_value_stretches", plans.STORED_VALUE_STRETCHES_SQL)])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_condensed_points_match_sql(spark, request, name, sql, which):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stored_points AS SELECT * FROM '{d}/stored_points.parquet'")
    got = getattr(plans, name)(spark, d)
    exp = con.execute(sql)
    assert got.columns == [c[0] for c in exp.description]
    assert norm(got.collect()) == norm(exp.fetchall())


def test_figures_of_odd_numbers(spark):
    rows = stored(spark, [("a", T0, {"x": 1e308, "y": math.nan, "s": "1"}), ("a", T0 + 5000, {"x": 1e308, "y": 2}),
                          ("a", T0 + 3600000, {"x": math.inf, "y": None})])
    got = {r.field: r for r in history.numeric_figures(rows).collect()}
    assert set(got) == {"x", "y"}
    assert (got["x"].n_values, got["x"].mean_value) == (2, 1e308)
    assert (got["y"].n_values, got["y"].last_value) == (1, 2.0)
    assert history.numeric_figures(rows.limit(0)).collect() == []


@pytest.mark.parametrize("chunk_steps", [1, 3, 720])
def test_stretches_do_not_depend_on_chunks(spark, chunk_steps):
    rng = random.Random(5)
    rows, expected = [], []
    for device in ("a", "b"):
        open_ = {}
        for i in range(60):
            t = T0 + i * 5000
            fields = {f: rng.choice([v, v, v, None, 1]) for f, v in (("x", 1.0), ("y", "on"), ("z", math.nan)) if rng.random() < 0.9}
            if rng.random() < 0.1:
                fields = None
            else:
                rows.append((device, t, fields))
            for f in ("x", "y", "z"):
                key = (type(fields[f]).__name__, repr(fields[f])) if fields and f in fields else None
                if f in open_ and open_[f][2] == key:
                    open_[f][1] = t
                    continue
                if f in open_:
                    expected.append((device, f, *open_.pop(f)[:2]))
                if key:
                    open_[f] = [t, t, key]
        expected += [(device, f, *v[:2]) for f, v in open_.items()]
    got = history.value_stretches(stored(spark, rows), chunk_steps=chunk_steps).collect()
    assert sorted((r.device_id, r.field, r.from_ms, r.to_ms) for r in got) == sorted(expected)
    assert all(r.n_points == (r.to_ms - r.from_ms) // 5000 + 1 for r in got)


def test_catch_up_continues_the_store(spark, sf_small, tmp_path):
    messages = telemetry.messages(spark, sf_small)
    readings, _ = naive_decode.decode(f"{sf_small}/telemetry_messages.parquet")
    aligned = defaultdict(dict)
    for r in naive_align.align(readings, 5000, 30000):
        aligned[r[0]].setdefault(r[1], []).append(r)
    devices = sorted(aligned)
    # One device is stored up to the middle of its points, one is complete, the others are new.
    middle = sorted(aligned[devices[0]])[len(aligned[devices[0]]) // 2]
    newest = max(t for t, rows in aligned[devices[1]].items() if not rows[0][-1])
    held = stored(spark, [(devices[0], middle - 5000, {"old": 0}), (devices[0], middle, {"old": 1, "storage_time": 7}),
                          (devices[1], newest, {"old": 2})])
    got = plans.catch_up(spark, messages, held, str(tmp_path / "first")).collect()

    expected = set()
    for device in devices:
        new = {t: rows for t, rows in aligned[device].items() if not rows[0][-1] and (device != devices[0] or t > middle)}
        if device == devices[1] or not new:
            continue
        last = [("old", "long", 1), ("storage_time", "long", 7)]
        for t in range(middle + 5000 if device == devices[0] else min(new), max(new) + 1, 5000):
            if t in new:
                last = [(r[2], r[3], next((v for v in r[4:8] if v is not None), None)) for r in new[t] if r[2] != "storage_time"]
                last.append(("storage_time", "long", new[t][0][13]))
            expected |= {(device, t, f, kind, repr(v), t not in new) for f, kind, v in last}
    assert {(r.device_id, r.time_ms, r.field, r.kind, repr(next((v for v in (r.l, r.d, r.b, r.s) if v is not None), None)), r.is_filled)
            for r in got} == expected
    assert len(got) == len(expected)

    # Written once, as whole points.
    assert [f.name for f in (tmp_path / "first").iterdir()] == ["points"]
    added = spark.read.schema(STORED_POINT_SCHEMA).parquet(str(tmp_path / "first/points"))
    assert added.count() == len({(r.device_id, r.time_ms) for r in got})
    assert plans.catch_up(spark, messages, held.unionByName(added), str(tmp_path / "second")).count() == 0


def test_one_type_per_field(spark, sf_mid, tmp_path):
    got = plans.points_type_repair(spark, sf_mid, str(tmp_path))
    assert got.count() == telemetry.read_aligned_points(spark, str(tmp_path / "aligned/points")).count()
    kinds = got.where("status <> 'set_aside' AND value_kind <> 'null'").groupBy("name", "prop_id").agg({"value_kind": "approx_count_distinct"})
    assert kinds.where("`approx_count_distinct(value_kind)` > 1").count() == 0


def imported(fields):
    """Stored fields as they come back from text: no nulls, no empty tags, JSON as text."""
    return Counter((r[0], *[t or None for t in r[1:6]], r.time_ms, r.field, "string" if r.kind == "json" else r.kind, r.l, repr(r.d), r.b, r.s)
                   for r in fields.collect() if r.kind != "null")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_exported_lines_come_back(spark, request, tmp_path, which):
    d = request.getfixturevalue(which)
    write_text_lines(plans.point_line_protocol(spark, d), str(tmp_path / "lines"))
    got = plans.import_lines(spark, str(tmp_path / "lines"), str(tmp_path / "out"))
    assert imported(got) == imported(plans.stored_point_fields(spark, d))


def test_unreadable_lines_are_set_aside(spark):
    # made-up lines, most of them broken on purpose
    lines = {"m,device_id=d x=1i,y=t,z=-.5e1 5": None, "m x=1 5": None, "": "not_a_point", "m x=1": "not_a_point", "m x= 5": "not_a_point",
             'm x="open 5': "not_a_point", "m,device_id= x=1 5": "not_a_point", "m x=1 99999999999999999999": "bad_time",
             "m,room=1 x=1 5": "unknown_tag", "m x=1,y=9223372036854775808i 5": "bad_value", "m x=1d 5": "bad_value", None: "not_a_point"}
    parsed = parse_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {r.value: r.reason for r in parsed.collect()} == lines
    assert unreadable_lines(parsed).count() == len(lines) - 2
    assert sorted((r.field, r.l, r.d, r.b) for r in line_fields(parsed).where("device_id = 'd'").collect()) == [
        ("x", 1, None, None), ("y", None, None, True), ("z", None, -5.0, None)]
