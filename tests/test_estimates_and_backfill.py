"""Approximate queries stay within their error bounds; backfill writes both tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from netgauge.operators import curate
from netgauge.plans import history, ingest
from netgauge.plans.common import curated_measurements
from tests.oracle import duckdb_result


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_percentiles_within_rank_error(spark, medium_dir):
    got = {r.dayofweek: r for r in history.approx_speed_percentiles_by_weekday(spark, medium_dir).collect()}
    values = defaultdict(lambda: ([], []))
    for r in curated_measurements(spark, medium_dir).where("dayofweek IS NOT NULL").collect():
        if r.download_Mbytes is not None:
            values[r.dayofweek][0].append(r.download_Mbytes)
        if r.upload_Mbytes is not None:
            values[r.dayofweek][1].append(r.upload_Mbytes)
    assert set(got) == set(values)
    for day, (down, up) in values.items():
        row = got[day]
        assert _rank_ok(down, row.p50_download, 0.5) and _rank_ok(down, row.p90_download, 0.9)
        assert _rank_ok(up, row.p50_upload, 0.5) and _rank_ok(up, row.p90_upload, 0.9)


def test_distinct_probes_within_ten_percent(spark, medium_dir):
    got = {r.date: r.approx_probes for r in history.approx_distinct_probes_by_day(spark, medium_dir).collect()}
    exact = duckdb_result(history.EXACT_DISTINCT_PROBES_BY_DAY_SQL, medium_dir)
    want = dict(zip(exact["date"], exact["exact_probes"]))
    assert set(got) == set(want)
    for date, n in want.items():
        assert abs(got[date] - n) <= 0.1 * n, date


def test_backfill_writes_raw_and_curated(spark, medium_dir, scratch_dir):
    out = ingest.backfill_history(spark, medium_dir, target=scratch_dir)
    raw = ingest.landing_rows(spark, medium_dir).unionByName(ingest.replay_rows(spark, medium_dir))
    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    assert bag(spark.read.parquet(f"{scratch_dir}/raw_measurements")) == bag(raw)
    assert bag(out) == bag(curate(raw))
