"""Resampling and rolling follow their rules for every dashboard setting."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from netgauge.operators import resample, rolling, trend
from netgauge.operators.durations import seconds
from netgauge.operators.series import RESAMPLE_SETTINGS, ROLLING_SETTINGS, trend_settings
from netgauge.plans.dashboard import recent_windows_batch

AS_OF = "2026-06-29 00:00:00"
EPOCH = dt.datetime(1970, 1, 1)


def expected_trend(rows: list[tuple], r: str, w: str) -> dict:
    """The trend by its rules: buckets [b, b + r) of means, then the mean over (t - w, t] of those."""
    if r != "raw":
        step = dt.timedelta(seconds=seconds(r))
        buckets: dict = {}
        for t, *values in rows:
            buckets.setdefault(EPOCH + (t - EPOCH) // step * step, []).append(values)
        rows = []
        for t, held in sorted(buckets.items()):
            down, up = ([v[i] for v in held if v[i] is not None] for i in (0, 1))
            if down and up:
                rows.append((t, math.fsum(down) / len(down), math.fsum(up) / len(up), sum(v[2] for v in held)))
    if w == "raw":
        return {t: tuple(values) for t, *values in rows}
    out = {}
    for t, *_ in rows:
        frame = [v for s, *v in rows if t - dt.timedelta(seconds=seconds(w)) < s <= t]
        down, up = ([v[i] for v in frame if v[i] is not None] for i in (0, 1))
        out[t] = (math.fsum(down) / len(down) if down else None, math.fsum(up) / len(up) if up else None, sum(v[2] for v in frame))
    return out


def found_trend(df) -> dict:
    return {r.window_start: (r.avg_download_speed, r.avg_upload_speed, r.count_of_test) for r in df}


def assert_close(got: dict, want: dict, label) -> None:
    assert set(got) == set(want), label
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert (g is None and w is None) or (
                g is not None and w is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
            ), (label, key, got[key], values)


@pytest.fixture(scope="module")
def windows(spark, medium_dir):
    return recent_windows_batch(spark, medium_dir, AS_OF).cache()


def test_every_setting_matches_its_rules(spark, windows):
    start = dt.datetime.fromisoformat(AS_OF) - dt.timedelta(hours=1)
    rows = sorted((t, *values) for t, values in found_trend(windows.collect()).items() if t >= start)
    combined = trend_settings(windows, AS_OF).collect()
    assert len({(r["resample"], r["rolling"]) for r in combined}) == 30
    for r in RESAMPLE_SETTINGS:
        for w in ROLLING_SETTINGS:
            want = expected_trend(rows, r, w)
            single = trend(windows, AS_OF, r, w).collect()
            assert [x.window_start for x in single] == sorted(want), "the trend comes in the order of time"
            assert_close(found_trend(single), want, (r, w))
            assert_close(found_trend(x for x in combined if (x["resample"], x["rolling"]) == (r, w)), want, (r, w))


def test_keyed_rolling_equals_per_key_rolling(spark, medium_dir):
    from netgauge.plans.common import curated_measurements
    from netgauge.operators import tumbling_windows

    cur = curated_measurements(spark, medium_dir)
    keyed = tumbling_windows(cur, "5s", keys=["isp"]).cache()
    together = {(r.isp, r.window_start): (r.avg_download_speed, r.count_of_test)
                for r in rolling(keyed, "10min", keys=["isp"], block="20min").collect()}
    isps = [r.isp for r in keyed.select("isp").distinct().collect()][:4]
    for isp in isps:
        one = keyed.where(keyed.isp.eqNullSafe(isp)).drop("isp")
        for r in rolling(one, "10min", block="1d").collect():
            assert together[(isp, r.window_start)] == (r.avg_download_speed, r.count_of_test)
    assert len(resample(keyed, "1min", keys=["isp"]).columns) == 5
