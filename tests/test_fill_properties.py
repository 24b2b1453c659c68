"""Property tests of the chunked gap fill against a direct Python fill."""

from hypothesis import HealthCheck, given, settings, strategies as st

from telegrid.operators.fill import fill_gaps

D = 5000

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=-30, max_value=60), st.integers(0, 99)),
    min_size=1, max_size=25)


def naive_fill(rows, end_step=None, max_fill=None):
    out = set()
    by_key = {}
    for k, step, v in rows:
        by_key.setdefault(k, {})[step] = v
    for k, steps in by_key.items():
        keep = sorted(s for s in steps if end_step is None or s <= end_step)
        if not keep:
            continue
        last = keep[-1] if end_step is None else end_step
        for i, s in enumerate(keep):
            stop = keep[i + 1] if i + 1 < len(keep) else last + 1
            if max_fill is not None:
                stop = min(stop, s + max_fill + 1)
            for t in range(s, stop):
                out.add((k, t * D, steps[s], t != s))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, chunk=st.sampled_from([1, 2, 3, 7, 720]), parts=st.integers(1, 5),
       end_step=st.one_of(st.none(), st.integers(-10, 70)), max_fill=st.one_of(st.none(), st.integers(0, 4)))
def test_fill_matches_direct_fill(spark, rows, chunk, parts, end_step, max_fill):
    uniq = {}
    for k, s, v in rows:
        uniq[(k, s)] = v
    data = [(k, s * D, v) for (k, s), v in uniq.items()]
    df = spark.createDataFrame(data, "k string, t bigint, v int").repartition(parts)
    got = fill_gaps(df, ["k"], "t", D, end_ms=None if end_step is None else end_step * D, max_fill=max_fill,
                    chunk_steps=chunk)
    result = {(r.k, r.t, r.v, r.is_filled) for r in got.collect()}
    assert result == naive_fill([(k, s, v) for (k, s), v in uniq.items()], end_step, max_fill)
    # one row per key and step
    assert len(result) == got.count()
