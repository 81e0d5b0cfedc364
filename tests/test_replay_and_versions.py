"""Gauges of the past, published versions and the wider raw table against plain replays."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from netgauge.operators import curate, weekday_summary
from netgauge.operators.replay import gauge_history
from netgauge.plans import ingest
from netgauge.plans.profiles import publish_weekday_version, weekday_profile_versions, weekday_sums
from netgauge.schema import RAW_COLUMNS, RAW_SCHEMA, WIDE_RAW_SCHEMA
from netgauge.sources.sinks import append_table
from netgauge.sources.tables import load_table, scan_fresh
from tests.helpers import raw_rows

START = dt.datetime(2026, 6, 3, 10)


def band(value):
    return None if value is None else "low" if value < 50 else "mid" if value < 150 else "high"


def replayed(rows, start, end):
    """Each refresh worked out from scratch."""
    out, t = [], start
    while t <= end:
        windows = {}
        for at, landed, down, up in rows:
            if at is not None and landed is not None and landed <= t:
                begin = at - dt.timedelta(seconds=at.second % 5, microseconds=at.microsecond)
                if begin >= t - dt.timedelta(hours=1) and begin + dt.timedelta(seconds=5) <= t:
                    windows.setdefault(begin, []).append((down, up))
        latest = [windows[w] for w in sorted(windows)[-3:]]
        for i, metric in enumerate(("download", "upload")):
            means = [sum(v) / len(v) for v in ([r[i] for r in w if r[i] is not None] for w in latest) if v]
            value = sum(means) / len(means) if means else None
            if latest:
                out.append((t, metric, value and round(value, 6), band(value)))
        t += dt.timedelta(seconds=15)
    return sorted(out)


def test_gauges_of_every_refresh_equal_a_replay(spark):
    r = random.Random(2)
    rows = []
    for _ in range(500):
        # Made-up tests in bursts with gaps of over an hour; some land late, some are dated ahead.
        at = START + dt.timedelta(seconds=r.choice([0, 0, 600, 9000]) + r.uniform(0, 900))
        delay = r.choice([0.2, 1, 5, 15, 40, 300, 2000, 5000, -30])
        rows.append((at, at + dt.timedelta(seconds=delay), r.choice([None, 10.0, 80.0, 300.0]), r.choice([None, 5.0, 70.0])))
    rows += [(None, START, 1.0, 1.0), (START, None, 1.0, 1.0), (dt.datetime(1970, 1, 1), START, 1.0, 1.0), (dt.datetime(2036, 1, 1), START, 1.0, 1.0),
             (START + dt.timedelta(seconds=5), START + dt.timedelta(seconds=15), 500.0, None)] + rows[:20]
    curated = spark.createDataFrame(rows, "timestamp timestamp, landed timestamp, download_Mbytes double, upload_Mbytes double")
    for first, end in ((START - dt.timedelta(minutes=5), START + dt.timedelta(hours=4)), (START + dt.timedelta(seconds=607), START + dt.timedelta(seconds=700))):
        got = gauge_history(curated, first, end).collect()
        start = first + dt.timedelta(seconds=-(first.minute * 60 + first.second) % 15)
        assert sorted((t, m, v and round(v, 6), b) for t, m, v, b in got) == replayed(rows, start, end)
    assert gauge_history(curated.limit(0), START, START).collect() == []


def test_publishing_again_changes_nothing(spark, scratch_dir):
    day = dt.date(2026, 6, 1)
    catalog = "versions_" + os.path.basename(scratch_dir).replace("-", "_")
    for table in (f"{scratch_dir}/weekday", catalog):
        none = weekday_sums(curate(raw_rows(spark, [])))
        one = weekday_sums(curate(raw_rows(spark, [("a", "2026-06-01T00:00:00Z", 4_000_000, None)])))
        two = weekday_sums(curate(raw_rows(spark, [("b", "2026-06-01T10:00:00Z", 8_000_000, 2_000_000), (None, None, None, None)])))
        publish_weekday_version(spark, table, day, none)
        assert scan_fresh(spark, table).collect() == []
        publish_weekday_version(spark, table, day + dt.timedelta(1), one)
        first = scan_fresh(spark, table)
        for _ in range(2):
            publish_weekday_version(spark, table, day + dt.timedelta(2), two)
        publish_weekday_version(spark, table, day, two)
        assert [tuple(r) for r in first.collect()] == [(2, 4.0, None, 1, "Lunes", "Monday")]
        assert {tuple(r) for r in scan_fresh(spark, table).select(*first.columns).collect()} == {
            (2, 6.0, 2.0, 2, "Lunes", "Monday"), (None, None, None, 0, None, None)}


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_the_wider_table_holds_all_rows_of_both_widths(spark, small_dir):
    got = ingest.widen_raw_schema(spark, small_dir)
    assert got.schema == WIDE_RAW_SCHEMA
    narrow = [F.when(F.col(f.name).isNotNull(), F.struct(*(F.col(f"{f.name}.{c}") for c in f.dataType.names))).alias(f.name)
              if hasattr(f.dataType, "names") else F.col(f.name) for f in RAW_SCHEMA.fields]
    assert bag(got.select(*narrow)) == bag(load_table(spark, small_dir, "speed_tests").unionByName(ingest.landing_rows(spark, small_dir)))
    assert got.where("download.latency is not null and server.id is not null").count() > 0


def test_old_readers_and_a_repeated_migration(spark, scratch_dir):
    # Made-up landed documents: fields of the wrong type, and one without a latency object.
    bodies = ['{"download": {"bytes": 5, "latency": {"iqm": 1, "low": "x", "high": 2.5}}, "server": {"id": 7}, "packetLoss": 0, "more": 1}',
              '{"download": {"bytes": 6, "latency": 12}, "server": {"id": "7"}, "level": "error", "message": "no route"}', '{"upload": null}', "{"]
    spark.createDataFrame([(b,) for b in bodies], "body string").write.parquet(f"{scratch_dir}/landing_files.parquet")
    table = f"{scratch_dir}/raw"
    old = raw_rows(spark, [("a", "2026-06-01T00:00:00Z", 4, None)])
    append_table(old, table)
    for _ in range(2):
        got = ingest.ingest_in_full(spark, scratch_dir, table)
    rows = {str(r.download and r.download.bytes): r for r in got.where("type is null").collect() if r.download}
    assert got.count() == 5
    assert tuple(rows["5"].download.latency) == (1.0, None, 2.5, None) and (rows["5"].server.id, rows["5"].packetLoss) == (7, 0.0)
    assert rows["6"].download.latency is None and rows["6"].server.id is None and (rows["6"].level, rows["6"].message) == ("error", "no route")
    assert bag(got.where("type = 'result'").select("upload", "packetLoss", "download.latency")) == Counter([(None, None, None)])
    before = spark.read.schema(RAW_SCHEMA).parquet(table)
    assert before.columns == RAW_COLUMNS and bag(before.where("type = 'result'")) == bag(old)
    assert sorted(r.bytes for r in before.select("download.bytes").collect() if r.bytes) == [4, 5, 6]
