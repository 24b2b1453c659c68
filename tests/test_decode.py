import pytest
from pyspark.sql import functions as F

from telegrid.functions.keys import key_parts
from telegrid.operators.decode import (decode_messages, explode_readings, message_quarantine, message_readings,
                                       parse_messages, payload_summary, read_records)
from telegrid.sources import read_messages

from builders import T0, body, messages
import naive_decode


@pytest.mark.parametrize("key,expected", [
    ("t1/m1/d1", ("t1", "m1", "d1", True)),
    ("t1/m1/d1/", ("t1", "m1", "d1", True)),
    ("t1/m1/d1///", ("t1", "m1", "d1", True)),
    ("/m1/d1", ("", "m1", "d1", True)),
    ("t1//d1", ("t1", "", "d1", True)),
    ("t1/m1/", ("", "", "", False)),
    ("t1/m1", ("", "", "", False)),
    ("a/b/c/d", ("", "", "", False)),
    ("", ("", "", "", False)),
    ("Tn /Mé,x/D 1", ("Tn ", "Mé,x", "D 1", True)),
    (None, (None, None, None, False)),
])
def test_key_parts(spark, key, expected):
    df = spark.createDataFrame([(key,)], "k string").select(key_parts("k").alias("p"))
    assert tuple(df.first().p) == expected


def _decode(spark, rows):
    return {(r.partition, r.offset): r for r in decode_messages(messages(spark, rows)).collect()}


def test_payload_kinds_and_order(spark):
    fields = {"i": {"time": T0, "value": 1}, "f": {"time": T0, "value": 1.0},
              "s": {"time": T0, "value": "1"}, "b": {"time": T0, "value": True},
              "j": {"time": T0, "value": {"z": 1, "a": [1, 2.5]}}, "n": {"time": T0, "value": None},
              "m": {"time": T0}}
    d = _decode(spark, [("t1/m1/d1", body(fields), 0, 1, T0 + 5)])[(0, 1)]
    assert d.reason is None and d.msg_id == "m" and d.gateway_id == "g1"
    got = [(s.pos, s.prop_id, s.value_kind) for s in d.samples]
    assert got == [(0, "i", "long"), (1, "f", "double"), (2, "s", "string"), (3, "b", "boolean"),
                   (4, "j", "json"), (5, "n", "null"), (6, "m", "null")]
    by = {s.prop_id: s for s in d.samples}
    assert by["i"].value_long == 1 and by["f"].value_double == 1.0 and by["s"].value_string == "1"
    assert by["b"].value_bool is True and by["j"].value_string == '{"z":1,"a":[1,2.5]}'


def test_negative_zero_keeps_its_sign(spark):
    raw = '{"fields":{"a":{"time":1,"value":-0.0},"b":{"time":1,"value":0.0},"c":{"time":1,"value":-0}}}'
    d = _decode(spark, [("t/m/d", raw, 0, 1, 10)])[(0, 1)]
    got = {s.prop_id: (s.value_kind, repr(s.value_double), s.value_long) for s in d.samples}
    assert got == {"a": ("double", "-0.0", None), "b": ("double", "0.0", None), "c": ("long", "None", 0)}


def test_repeated_property_keeps_last(spark):
    raw = '{"id":"x","fields":{"a":{"time":1,"value":1},"b":{"time":2,"value":2},"a":{"time":3,"value":"q"}}}'
    d = _decode(spark, [("t/m/d", raw, 0, 1, 10)])[(0, 1)]
    assert [(s.pos, s.prop_id, s.time_ms, s.value_string) for s in d.samples] == [(1, "b", 2, None), (2, "a", 3, "q")]


@pytest.mark.parametrize("key,raw,reason", [
    (None, '{"fields":{}}', "null_key"),
    ("t/m/d", None, "null_body"),
    ("t/m/d", "{bad", "bad_json"),
    ("t/m/d", '{"id":"x","fields":{"a":{"time":1,', "bad_json"),
    ("t/m/d", "[1,2]", "bad_json"),
    ("t/m/d", '{"a":1} x', "bad_json"),
    ("t/m/d", '{"a":1}{"b":2}', "bad_json"),
    ("t/m/d", "", "bad_json"),
    ("t/m/d", '{"id":"x"}', "no_fields"),
    ("t/m/d", '{"fields":[]}', "no_fields"),
    ("t/m/d", '{"fields":null}', "no_fields"),
    ("t/m/d", '{"fields":{"a":null}}', "bad_sample"),
    ("t/m/d", '{"fields":{"a":{"value":1}}}', "bad_sample"),
    ("t/m/d", '{"fields":{"a":{"time":"12","value":1}}}', "bad_sample"),
    ("t/m/d", '{"fields":{"a":{"time":12.5,"value":1}}}', "bad_sample"),
    ("t/m/d", '{"fields":{"a":5}}', "bad_sample"),
    ("t/m/d", '{"fields":{"a":{"time":null,"value":1}}}', "bad_sample"),
    ("t/m/d", '{"fields":{}}', None),
    ("t/m/d", '{\n  "fields": {"a": {"value": 2, "time": -5}}\n}', None),
])
def test_quarantine_reasons(spark, key, raw, reason):
    d = _decode(spark, [(key, raw, 0, 1, 10)])[(0, 1)]
    assert d.reason == reason


def test_invalid_utf8_is_replaced(spark):
    raw = b'{"id":"x","gateway":"G\xe9","fields":{"a":{"time":1,"value":"v\xff"}}}'
    d = _decode(spark, [(b"t/m/d\xe9", raw, 0, 1, 10)])[(0, 1)]
    assert d.reason is None and d.gateway_id == "G�" and d.device_id == "d�"
    assert d.samples[0].value_string == "v�"


def test_empty_fields_and_summary(spark):
    rows = [("t/m/d", body({}), 0, 1, 10),
            ("t/m/d", body({"a": {"time": 5, "value": None}, "b": {"time": 3, "value": 1}}), 0, 2, 10)]
    s = {(r.partition, r.offset): r for r in payload_summary(decode_messages(messages(spark, rows))).collect()}
    assert (s[(0, 1)].n_fields, s[(0, 1)].min_time_ms) == (0, None)
    assert (s[(0, 2)].n_fields, s[(0, 2)].min_time_ms, s[(0, 2)].max_time_ms, s[(0, 2)].n_null_values) == (2, 3, 5, 1)


def _norm(rows):
    # floats by their text, so -0.0 and 0.0 (and nan) are told apart
    return sorted((tuple(repr(x) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_decoder_matches_plain_python(spark, request, which):
    path = f"{request.getfixturevalue(which)}/telemetry_messages.parquet"
    m = read_messages(spark, path)
    exp_r, exp_q = naive_decode.decode(path)
    assert _norm(message_readings(m).collect()) == _norm(exp_r)
    assert _norm(message_quarantine(m).collect()) == _norm(exp_q)


def test_message_read_keeps_copies(spark, sf_small):
    m = read_messages(spark, f"{sf_small}/telemetry_messages.parquet")
    assert read_records(m).count() == m.count()
    assert read_records(m).where(F.col("arrival_ms").isNull()).count() == 0


def test_only_whole_json_objects_are_accepted(spark):
    """Bodies made up for the test, each with the reason it is set aside for."""
    sample = '{"a": {"time": 1, "value": %s}}'
    cases = [
        ('{"fields":{}}] junk', "bad_json"), ('{"fields":{}} {"fields":{}}', "bad_json"), ("{'fields': {}}", "bad_json"),
        ('{"fields": ' + sample % "NaN" + "}", "bad_json"), ('{"fields": "{}"}', "no_fields"),
        ('{"fields": "{\\"a\\": {\\"time\\": 1, \\"value\\": 1}}"}', "no_fields"), ('{"fields": ' + sample % "1" + "}", None),
    ]
    rows = messages(spark, [("t/m/d", text, 0, i, T0) for i, (text, _) in enumerate(cases)])
    assert {r.offset: r.reason for r in decode_messages(rows).collect()} == {i: reason for i, (_, reason) in enumerate(cases)}


def test_object_with_a_repeated_member_stays_json(spark):
    rows = messages(spark, [("t/m/d", '{"fields": {"a": {"time": 1, "value": {"x": 1, "x": 2}}}}', 0, 1, T0)])
    reading = explode_readings(decode_messages(rows)).first()
    assert (reading.value_kind, reading.value_string) == ("json", '{"x":1,"x":2}')


def test_values_are_typed_alike_in_rows_and_in_records(spark):
    values = ["1", "1.5", "-0.0", "0.0", "-0", '"-0"', '"{"', "null", "true", '{"b":-0.0,"a":1}', '[1,"x"]', '{"x":1,"x":2}']
    fields = ", ".join(f'"p{i}": {{"time": {i}, "value": {v}}}' for i, v in enumerate(values))
    rows = messages(spark, [("t/m/d", '{"fields": {' + fields + "}}", 0, 1, T0)])
    parsed = parse_messages(rows)
    assert _norm(explode_readings(parsed).collect()) == _norm(explode_readings(decode_messages(rows)).collect())


def test_both_ways_of_reading_a_body_agree(spark):
    # made-up values; a member name written with an escape makes the decoder read the body step by step
    values = ["1", "1.50", "-0.0", "1e2", "1E400", "-1E400", '"x"', "true", "null", '{"b":1.10,"a":[-0.0]}', "0.12345678901234567", "12345678901234567890"]
    plain = '{"id":7,"gateway":"g","fields":{"p":{"time":5,"value":%s},"q":{"time":6,"value":1},"q":{"time":7}}}'
    rows = [("t/m/d", text % v, p, i, T0) for i, v in enumerate(values) for p, text in enumerate((plain, plain.replace("fields", "fi\\u0065lds")))]
    got = _decode(spark, rows)
    for i, v in enumerate(values):
        a, b = got[0, i], got[1, i]
        assert a.reason is None and repr((a.msg_id, a.gateway_id, a.samples)) == repr((b.msg_id, b.gateway_id, b.samples)), v
