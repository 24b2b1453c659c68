import pytest
from pyspark.sql import functions as F

from telegrid.functions.grid import parse_cycle
from telegrid.operators.align import (AlignSpec, align_readings, cut_after_first_late, late_readings, merge_property_values,
                                      property_values, single_values)
from telegrid.operators.decode import decode_messages, explode_readings, message_readings
from telegrid.sources import read_messages

from builders import T0, body, messages
import naive_align
import naive_decode

SPEC = AlignSpec(cycle=5000, lateness_ms=30000)

# A traced example: one device, readings out of order, late ones, a gap.
TRACE = [
    (1, 2000, "g1", {"temp": (1000, 20.5), "hum": (1500, 40)}),
    (2, 4500, "g2", {"temp": (4000, 21.5)}),
    (3, 6000, "g2", {"temp": (3000, 19.5)}),
    (4, 17000, "g2", {"hum": (16000, 42)}),
    (5, 36000, "g2", {"temp": (4900, 99.5)}),
    (6, 44900, "g3", {"on": (10000, True)}),
    (7, 45100, "g3", {"on": (14999, False)}),
]


def trace_messages(spark, key="t1/m1/d1"):
    rows = []
    for off, arr, gw, fields in TRACE:
        f = {k: {"time": T0 + t, "value": v} for k, (t, v) in fields.items()}
        rows.append((key, body(f, gateway=gw, equipment="e1"), 0, off, T0 + arr))
    return messages(spark, rows)


def points(df):
    """{(time offset): (gateway, {prop: value}, storage offset, filled)}"""
    out = {}
    for r in df.collect():
        v = {"long": r.value_long, "double": r.value_double, "boolean": r.value_bool}.get(r.value_kind, r.value_string)
        p = out.setdefault(r.time_ms - T0, [r.gateway_id, {}, r.storage_time - T0, r.is_filled, r.name])
        p[1][r.prop_id] = v
    return {k: tuple(v[:4]) + (v[4],) for k, v in out.items()}


def test_traced_example(spark):
    r = explode_readings(decode_messages(trace_messages(spark)))
    got = points(align_readings(r, AlignSpec(cycle=5000, lateness_ms=30000, until_ms=T0 + 60100)))
    name = "io_m1_property"
    assert got == {
        0: ("g1", {"hum": 40, "temp": 19.5}, 6000, False, name),
        5000: ("g1", {"hum": 40, "temp": 19.5}, 6000, True, name),
        10000: ("g3", {"on": True}, 44900, False, name),
        15000: ("g2", {"hum": 42}, 17000, False, name),
        20000: ("g2", {"hum": 42}, 17000, True, name),
        25000: ("g2", {"hum": 42}, 17000, True, name),
    }
    # Without a clock the output ends at the last non-empty bucket.
    assert sorted(points(align_readings(r, SPEC))) == [0, 5000, 10000, 15000]
    # A repeat stops after max_fill empty buckets.
    capped = points(align_readings(r, AlignSpec(cycle=5000, lateness_ms=30000, until_ms=T0 + 60100, max_fill=1)))
    assert sorted(capped) == [0, 5000, 10000, 15000, 20000]


def test_late_side_output(spark):
    r = explode_readings(decode_messages(trace_messages(spark)))
    late = {(x.offset, x.prop_id): x.lateness_ms for x in late_readings(r, SPEC).collect()}
    assert late == {(5, "temp"): 5000, (7, "on"): 5000}


def test_rest_of_message_policy(spark):
    f = {"a": {"time": T0 + 40000, "value": 1}, "b": {"time": T0, "value": 2}, "c": {"time": T0 + 40000, "value": 3}}
    m = messages(spark, [("t/m/d", body(f), 0, 1, T0 + 41000)])
    plain = {x.prop_id for x in align_readings(explode_readings(decode_messages(m)), SPEC).collect()}
    strict = {x.prop_id for x in align_readings(
        explode_readings(cut_after_first_late(decode_messages(m), SPEC)), SPEC, late_dropped=True).collect()}
    assert plain == {"a", "c"} and strict == {"a"}


def test_edge_cases(spark):
    # all readings late: no rows; a far-ahead reading is kept as is
    f_late = {"a": {"time": T0, "value": 1}}
    f_ahead = {"a": {"time": T0 + 100000, "value": 1}}
    m = messages(spark, [("t/m/dl", body(f_late), 0, 1, T0 + 100000),
                         ("t/m/da", body(f_ahead), 0, 2, T0 + 1000)])
    rows = align_readings(explode_readings(decode_messages(m)), SPEC).collect()
    assert [(x.device_id, x.time_ms - T0) for x in rows] == [("da", 100000)]
    # the same device id under two tenants: one series, or two when keyed by tenant
    m2 = messages(spark, [("t1/m1/d1", body({"a": {"time": T0, "value": 1}}), 0, 1, T0),
                          ("t2/m2/d1", body({"b": {"time": T0 + 1, "value": 2}}), 0, 2, T0 + 1)])
    r2 = explode_readings(decode_messages(m2))
    one = align_readings(r2, SPEC).collect()
    assert {x.tenant_id for x in one} == {"t1"} and len({(x.device_id, x.time_ms) for x in one}) == 1
    two = align_readings(r2, AlignSpec(cycle=5000, lateness_ms=30000, key_cols=("tenant_id", "device_id"))).collect()
    assert {(x.tenant_id, x.prop_id) for x in two} == {("t1", "a"), ("t2", "b")}


def test_hourly_cycle_fills_between(spark):
    m = messages(spark, [("t/m/d", body({"a": {"time": T0, "value": 1}}), 0, 1, T0),
                         ("t/m/d", body({"a": {"time": T0 + 7200000, "value": 2}}), 0, 2, T0 + 7200000)])
    rows = align_readings(explode_readings(decode_messages(m)), AlignSpec(cycle="1h")).collect()
    assert sorted((x.time_ms - T0, x.is_filled, x.value_long) for x in rows) == [
        (0, False, 1), (3600000, True, 1), (7200000, False, 2)]


def test_storage_time_property_and_long_gap(spark):
    # a gap longer than one chunk of grid steps is expanded completely
    spec = AlignSpec(cycle=5000, lateness_ms=30000, chunk_steps=4)
    m = messages(spark, [("t/m/d", body({"storage_time": {"time": T0, "value": 7}}), 0, 1, T0),
                         ("t/m/d", body({"x": {"time": T0 + 50000, "value": 1}}), 0, 2, T0 + 50000)])
    rows = align_readings(explode_readings(decode_messages(m)), spec).collect()
    assert sorted(x.time_ms - T0 for x in rows) == list(range(0, 55000, 5000))
    assert all(x.storage_time == T0 for x in rows if x.time_ms < T0 + 50000)


def test_parse_cycle():
    assert parse_cycle("5s") == 5000 and parse_cycle("1h") == 3600000 and parse_cycle(250) == 250
    with pytest.raises(ValueError):
        parse_cycle("5x")
    with pytest.raises(ValueError):
        AlignSpec(cycle=5000, lateness_ms=1234).L


def _norm(rows):
    # floats by their text, so -0.0 and 0.0 (and nan) are told apart
    return sorted((tuple(repr(x) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("variant", [
    dict(),
    dict(max_fill=12),
    dict(by_tenant=True),
    dict(until=1772420400000, arrival_max=1772420400000),
    dict(rest_of_message=True),
])
def test_alignment_matches_plain_python(spark, request, which, variant):
    path = f"{request.getfixturevalue(which)}/telemetry_messages.parquet"
    exp = naive_align.align(naive_decode.decode(path)[0], 5000, 30000, **variant)
    m = read_messages(spark, path)
    if "arrival_max" in variant:
        m = m.where(F.unix_millis("timestamp") <= variant["arrival_max"])
    spec = AlignSpec(cycle=5000, lateness_ms=30000, max_fill=variant.get("max_fill"),
                     until_ms=variant.get("until"),
                     key_cols=("tenant_id", "device_id") if variant.get("by_tenant") else ("device_id",))
    decoded = decode_messages(m)
    if variant.get("rest_of_message"):
        got = align_readings(explode_readings(cut_after_first_late(decoded, spec)), spec, late_dropped=True)
    else:
        got = align_readings(explode_readings(decoded), spec)
    assert _norm(got.collect()) == _norm(exp)


def test_repeated_records_change_nothing(spark, sf_small):
    m = read_messages(spark, f"{sf_small}/telemetry_messages.parquet")
    once = align_readings(message_readings(m), SPEC)
    twice = align_readings(explode_readings(decode_messages(m.unionByName(m))), SPEC)
    assert _norm(once.collect()) == _norm(twice.collect())


def test_strict_job_stops_on_bad_records(spark, tmp_path):
    from telegrid.plans.telemetry import UndecodableRecords, run_alignment
    m = messages(spark, [("t/m/d", body({"a": {"time": T0, "value": 1}}), 0, 1, T0), ("t/m/d", "{bad", 0, 2, T0)])
    with pytest.raises(UndecodableRecords, match="bad_json: 1"):
        run_alignment(spark, m, str(tmp_path / "strict"), SPEC, strict=True)
    points = run_alignment(spark, m, str(tmp_path / "lenient"), SPEC)
    assert [r.prop_id for r in points.collect()] == ["a"]


def test_property_dropouts_match_plain_python(spark, sf_small):
    from telegrid.plans.telemetry import property_dropouts
    readings = naive_decode.decode(f"{sf_small}/telemetry_messages.parquet")[0]
    aligned = naive_align.align(readings, 5000, 30000)
    props = {}
    for r in aligned:
        if not r[-1]:
            props.setdefault(r[0], {}).setdefault(r[1], set()).add(r[2])
    exp = {}
    for dev, buckets in props.items():
        ts = sorted(buckets)
        for a, b in zip(ts, ts[1:]):
            for p in buckets[a] - buckets[b]:
                n, last = exp.get((dev, p), (0, None))
                exp[(dev, p)] = (n + 1, b if last is None else max(last, b))
    got = {(r.device_id, r.prop_id): (r.n_dropouts, r.last_dropout_ms) for r in property_dropouts(spark, sf_small).collect()}
    assert got == exp and got


def test_new_readings_merge_with_open_buckets_unmerged(spark):
    readings = explode_readings(decode_messages(trace_messages(spark)))
    early, rest = readings.where("arrival_ms % 2000 = 0"), readings.where("arrival_ms % 2000 <> 0")
    merged = merge_property_values(property_values(early).unionByName(single_values(rest)))
    assert sorted(merged.collect(), key=repr) == sorted(property_values(readings).collect(), key=repr)
