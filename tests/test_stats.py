"""Reading statistics and audits checked against pandas over plainly decoded rows."""

import math

import pandas as pd
import pytest

from telegrid.plans import approx, telemetry

import naive_decode

COLS = ["partition", "offset", "pos", "arrival_ms", "tenant_id", "template_id", "device_id", "msg_id",
        "gateway_id", "equipment_id", "direction", "prop_id", "time_ms", "value_kind", "value_long",
        "value_double", "value_bool", "value_string"]


@pytest.fixture(scope="module")
def naive(sf_mid):
    readings, quarantine = naive_decode.decode(f"{sf_mid}/telemetry_messages.parquet")
    r = pd.DataFrame(readings, columns=COLS)
    b = lambda t: t - t % 5000
    r["late"] = b(r.time_ms) < b(r.arrival_ms) - 30000
    return r, quarantine


def rows(df):
    return sorted((tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in t)
                   for t in df.itertuples(index=False)), key=repr)


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_share_and_delays(spark, sf_mid, naive):
    r, _ = naive
    g = r.groupby("device_id")
    exp = pd.DataFrame({"n_readings": g.size(), "n_late": g.late.sum()}).reset_index()
    exp["late_share"] = exp.n_late / exp.n_readings
    assert spark_rows(telemetry.late_share_by_device(spark, sf_mid)) == rows(exp)
    r = r.assign(delay=r.arrival_ms - r.time_ms)
    g = r.groupby("device_id").delay
    got = {x.device_id: x for x in telemetry.arrival_delay_stats(spark, sf_mid).collect()}
    for dev, s in g:
        x = got.pop(dev)
        assert (x.n_readings, x.min_delay_ms, x.max_delay_ms) == (len(s), s.min(), s.max())
        assert x.mean_delay_ms == pytest.approx(s.mean())
    assert not got


def test_late_readings_side_output(spark, sf_mid, naive, tmp_path):
    r, _ = naive
    late = r[r.late]
    got = spark_rows(telemetry.late_readings(spark, sf_mid, str(tmp_path / "late")))
    b = lambda t: t - t % 5000
    exp = late.assign(lateness_ms=b(late.arrival_ms) - 30000 - b(late.time_ms))[
        ["partition", "offset", "pos", "device_id", "prop_id", "time_ms", "arrival_ms", "lateness_ms"]]
    assert got == rows(exp) and all(x[-1] > 0 for x in got)


def test_latest_values(spark, sf_mid, naive):
    r, _ = naive
    on = r[~r.late].sort_values(["arrival_ms", "partition", "offset", "pos"])
    last = on.groupby(["device_id", "prop_id"]).tail(1)
    exp = last[["device_id", "prop_id", "value_kind", "value_long", "value_double", "value_bool", "value_string",
                "time_ms", "arrival_ms"]]
    got = telemetry.device_latest_values(spark, sf_mid).collect()
    assert len(got) == len(exp)
    e = {(a.device_id, a.prop_id): (a.value_kind, a.time_ms, a.arrival_ms) for a in exp.itertuples()}
    assert {(x.device_id, x.prop_id): (x.value_kind, x.time_ms, x.arrival_ms) for x in got} == e


def test_catalog_and_conflicts(spark, sf_mid, naive):
    r, _ = naive
    cat = {(x.template_id, x.prop_id): x for x in telemetry.property_catalog(spark, sf_mid).collect()}
    for (t, p), s in r.groupby(["template_id", "prop_id"]):
        x = cat.pop((t, p))
        assert (x.n_readings, x.n_devices, x.kinds) == (len(s), s.device_id.nunique(), sorted(set(s.value_kind)))
    assert not cat
    valid = r[~((r.tenant_id == "") & (r.template_id == "") & (r.device_id == ""))]
    exp = {}
    for (t, p), s in valid.groupby(["template_id", "prop_id"]):
        kinds = sorted(set(s.value_kind) - {"null"})
        if len(kinds) >= 2:
            exp[("io_" + t + "_property", p)] = (kinds, len(s), s.device_id.nunique())
    got = {(x.measurement, x.prop_id): (x.kinds, x.n_readings, x.n_devices)
           for x in telemetry.field_type_conflicts(spark, sf_mid).collect()}
    assert got == exp


def test_quarantine_and_ingest(spark, sf_mid, naive):
    r, q = naive
    got = spark_rows(telemetry.message_quarantine(spark, sf_mid))
    assert got == sorted(q, key=repr)
    minutes = {x.minute_ms: x for x in telemetry.ingest_rate_by_minute(spark, sf_mid).collect()}
    per_min = (r.arrival_ms - r.arrival_ms % 60000).value_counts()
    assert sum(x.n_readings for x in minutes.values()) == len(r)
    assert all(minutes[m].n_readings == c for m, c in per_min.items())
    assert sum(x.n_quarantined for x in minutes.values()) == len(q)


def test_estimates_within_bounds(spark, sf_mid, naive):
    r, _ = naive
    r = r.assign(delay=r.arrival_ms - r.time_ms)
    for x in approx.approx_delay_quantiles(spark, sf_mid).collect():
        s = sorted(r[r.template_id == x.template_id].delay)
        n = len(s)
        assert x.n_readings == n
        for q, v in ((50, x.p50_ms), (90, x.p90_ms), (99, x.p99_ms)):
            lo = sum(1 for y in s if y < v)
            hi = sum(1 for y in s if y <= v)
            target = q / 100 * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf_mid):
    from telegrid.plans.text import word_totals
    totals = {x.word: x["count"] for x in word_totals(spark, sf_mid).collect()}
    n = sum(totals.values())
    got = {x.word: x.est_count for x in approx.approx_top_words(spark, sf_mid).collect()}
    for w, c in totals.items():
        if c >= 0.001 * n:
            assert w in got
        if w in got:
            assert c >= 0.0005 * n and c <= got[w] <= c + 0.0005 * n


def test_distinct_estimates(spark, sf_mid):
    from telegrid.plans.text import window_text_stats
    exact = {x.window_start_ms: x.n_words for x in window_text_stats(spark, sf_mid).collect() if x.n_words > 0}
    est = {x.window_start_ms: x.est_words for x in approx.approx_distinct_words_per_window(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_retries_and_id_repeats(spark, sf_mid, naive):
    import collections
    import datetime
    import json

    import pyarrow.parquet as pq
    rows = pq.read_table(f"{sf_mid}/telemetry_messages.parquet").to_pylist()
    recs = {(r["partition"], r["offset"]): r for r in rows}
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    groups = collections.defaultdict(list)
    for (p, o), r in recs.items():
        if r["key"] is not None and r["value"] is not None:
            groups[(r["key"], r["value"])].append((p, o, (r["timestamp"] - epoch) // datetime.timedelta(milliseconds=1)))
    exp = sorted((min(v)[0], min(v)[1], k[0].decode("utf-8", "replace"), len(v), min(x[2] for x in v),
                  max(x[2] for x in v)) for k, v in groups.items() if len(v) >= 2)
    assert sorted(tuple(r) for r in telemetry.producer_retries(spark, sf_mid).collect()) == exp

    bad = {(q[0], q[1]) for q in naive[1]}
    ids = collections.defaultdict(list)
    for (p, o), r in recs.items():
        if (p, o) in bad:
            continue
        mid = json.loads(r["value"].decode("utf-8", "replace")).get("id")
        if mid is None:
            continue
        mid = mid if isinstance(mid, str) else json.dumps(mid, separators=(",", ":"))
        ids[mid].append((naive_decode.key_parts(r["key"].decode("utf-8", "replace"))[2], r["value"]))
    exp = sorted((m, len(v), len({x[0] for x in v}), len({x[1] for x in v})) for m, v in ids.items() if len(v) >= 2)
    assert sorted(tuple(r) for r in telemetry.message_id_repeats(spark, sf_mid).collect()) == exp


def test_gateway_outages(spark, sf_mid, naive):
    import pyarrow.parquet as pq
    import json
    import datetime
    bad = {(q[0], q[1]) for q in naive[1]}
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    recs = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{sf_mid}/telemetry_messages.parquet").to_pylist()}
    arrivals = {}
    for (p, o), r in recs.items():
        if (p, o) in bad:
            continue
        gw = json.loads(r["value"].decode("utf-8", "replace")).get("gateway")
        arrivals.setdefault(gw, []).append((r["timestamp"] - epoch) // datetime.timedelta(milliseconds=1))
    exp = []
    for gw, ts in arrivals.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if b - a > 300000:
                first_minute = b - b % 60000
                exp.append((gw, a, b, b - a, sum(1 for t in ts if first_minute <= t < first_minute + 60000)))
    got = [tuple(r) for r in telemetry.gateway_outages(spark, sf_mid).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
