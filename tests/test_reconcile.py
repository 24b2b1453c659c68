"""Late repair, store comparison and accounting against plain Python."""

import math
from bisect import bisect
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from telegrid.plans import store, telemetry
from telegrid.schemas import TAG_COLUMNS

from builders import  messages
from naive_align import align, bucket
from naive_decode import decode

D, L = 5000, 30000
IDENTITY = "name string, " + ", ".join(f"{c} string" for c in TAG_COLUMNS) + ", time_ms long, digest long"


def _norm(rows):
    return sorted((tuple(repr(x) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


def late(r):
    return bucket(r[12], D) < bucket(r[3], D) - L


def slow_repair(readings):
    """Merges each bucket with a late reading by itself, then goes through the published fillers."""
    buckets = defaultdict(list)
    for r in readings:
        buckets[r[6], bucket(r[12], D)].append(r)
    repaired = {k: align(rs, D, 10**15) for k, rs in buckets.items() if any(map(late, rs))}  # nothing is late by this limit
    times = defaultdict(list)
    for device, t in sorted(buckets):
        times[device].append(t)
    out = [row for rows in repaired.values() for row in rows]
    for device, t in {(r[0], r[1]) for r in align(readings, D, L)} - buckets.keys():
        before = times[device][bisect(times[device], t) - 1]
        out += [(device, t, *row[2:-1], True) for row in repaired.get((device, before), [])]
    return out


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_late_repair(spark, request, which):
    d = request.getfixturevalue(which)
    expected = slow_repair(decode(f"{d}/telemetry_messages.parquet")[0])
    assert _norm(telemetry.late_backfill(spark, d).collect()) == _norm(expected)


def contents(fields):
    """Fields that count in a comparison; floats by value, so both zeros are equal."""
    return frozenset((n, k, v) for n, k, v in fields if n != "storage_time" and k != "null")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_store_replay_audit(spark, request, which):
    d = request.getfixturevalue(which)
    replayed, stored = defaultdict(list), defaultdict(set)
    for r in align(decode(f"{d}/telemetry_messages.parquet")[0], D, L):
        device, t, prop, kind, l, dbl, b, s, name, tenant, gateway, equipment, direction = r[:13]
        value = next((v for v in (l, dbl, b, s) if v is not None), None)
        replayed[(name, *(x or None for x in (device, direction, equipment, gateway, tenant)), t)].append((prop, kind, value))
    for r in pq.read_table(f"{d}/stored_points.parquet").to_pylist():
        fields = [(n, k, next((v for v in vs if v is not None), None)) for n, k, *vs in zip(r["fields"], r["kind"], r["l"], r["d"], r["b"], r["s"])]
        stored[(r["name"], *(r[c] or None for c in TAG_COLUMNS), r["time_ms"])].add(contents(fields))
    expected = {(*k, "missing") for k in replayed.keys() - stored.keys()} | {(*k, "unexpected") for k in stored.keys() - replayed.keys()}
    expected |= {(*k, "different") for k in replayed.keys() & stored.keys() if contents(replayed[k]) not in stored[k]}
    got = [tuple(r) for r in store.store_replay_audit(spark, d).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_accounting(spark, request, which):
    d = request.getfixturevalue(which)
    path = f"{d}/telemetry_messages.parquet"
    readings, quarantined = decode(path)
    rows = Counter(r["partition"] for r in pq.read_table(path, columns=["partition"]).to_pylist())
    records = {(r["partition"], r["offset"]) for r in pq.read_table(path, columns=["partition", "offset"]).to_pylist()}
    last = {}
    for r in readings:
        if not late(r):
            key = (r[6], bucket(r[12], D), r[11])
            last[key] = max(last.get(key, (-math.inf,)), (r[3], r[0], r[1], r[2]))
    n = {"records": Counter(p for p, _ in records), "bad": Counter(q[0] for q in quarantined), "readings": Counter(r[0] for r in readings),
         "full": Counter(p for p, _ in {(r[0], r[1]) for r in readings}), "late": Counter(r[0] for r in readings if late(r)),
         "published": Counter(o[1] for o in last.values())}
    got = telemetry.telemetry_accounting(spark, d).collect()
    assert {r.partition for r in got} == set(rows)
    for r in got:
        p = r.partition
        assert (r.n_rows, r.n_repeats, r.n_quarantined, r.n_decoded) == (rows[p], rows[p] - n["records"][p], n["bad"][p], n["full"][p])
        assert (r.n_readings, r.n_late, r.n_published) == (n["readings"][p], n["late"][p], n["published"][p])
        assert r.n_rows == r.n_repeats + r.n_quarantined + r.n_empty + r.n_decoded
        assert r.n_readings == r.n_late + r.n_overwritten + r.n_published
