"""Series operators against brute-force Python on random series."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from netgauge.operators import latest_n, resample, rolling

EPOCH = dt.datetime(2024, 1, 7)
SCHEMA = ("key string, window_start timestamp, avg_download_speed double, "
          "avg_upload_speed double, count_of_test long")

means = st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False))
series_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 400), means, means, st.integers(0, 5)),
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(k, EPOCH + dt.timedelta(seconds=5 * t), d, u, c) for k, t, d, u, c in rows]
    return spark.createDataFrame(data, SCHEMA)


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9,
                                                                                          abs_tol=1e-9))


@SLOW
@given(rows=series_rows, width_s=st.sampled_from([5, 10, 60, 120]), block_s=st.sampled_from([5, 30, 600]))
def test_rolling_matches_brute_force(spark, rows, width_s, block_s):
    got = {(r.key, r.window_start): r for r in
           rolling(_frame(spark, rows), width_s, keys=["key"], block=block_s).collect()}
    assert len(got) == len(rows)
    for k, t, _d, _u, _c in rows:
        frame = [r for r in rows if r[0] == k and t - width_s / 5 < r[1] <= t]
        g = got[(k, EPOCH + dt.timedelta(seconds=5 * t))]
        assert _close(g.avg_download_speed, _mean([r[2] for r in frame]))
        assert _close(g.avg_upload_speed, _mean([r[3] for r in frame]))
        assert g.count_of_test == sum(r[4] for r in frame)


@SLOW
@given(rows=series_rows, width_s=st.sampled_from([30, 60, 300]))
def test_resample_matches_brute_force(spark, rows, width_s):
    buckets = {}
    for k, t, d, u, c in rows:
        start = (5 * t) // width_s * width_s
        buckets.setdefault((k, start), []).append((d, u, c))
    want = {}
    for (k, start), members in buckets.items():
        d, u = _mean([m[0] for m in members]), _mean([m[1] for m in members])
        if d is not None and u is not None:
            want[(k, EPOCH + dt.timedelta(seconds=start))] = (d, u, sum(m[2] for m in members))
    got = {(r.key, r.window_start): (r.avg_download_speed, r.avg_upload_speed, r.count_of_test)
           for r in resample(_frame(spark, rows), width_s, keys=["key"]).collect()}
    assert set(got) == set(want)
    for key, (d, u, c) in want.items():
        assert _close(got[key][0], d) and _close(got[key][1], u) and got[key][2] == c


@SLOW
@given(rows=series_rows, n=st.integers(1, 4), spread=st.sampled_from([1, 3, 16]))
def test_keyed_latest_n_matches_brute_force(spark, rows, n, spread):
    got = sorted((r.key or "", r.window_start) for r in
                 latest_n(_frame(spark, rows), n, keys=["key"], spread=spread).collect())
    want = []
    for k in {r[0] for r in rows}:
        times = sorted((r[1] for r in rows if r[0] == k), reverse=True)[:n]
        want += [(k or "", EPOCH + dt.timedelta(seconds=5 * t)) for t in times]
    assert got == sorted(want)
