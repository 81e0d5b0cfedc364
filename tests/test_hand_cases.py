"""Hand-worked cases: six measurements on Sunday 2024-01-07, times, scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netgauge.operators import (
    curate,
    resample,
    rolling,
    tumbling_windows,
    weekday_summary,
)
from netgauge.operators.series import recent
from tests.helpers import raw_rows

MB = 1_000_000
# Six made-up measurements on Sunday 2024-01-07, chosen so each rule shows.
SIX = [
    ("a", "2024-01-07T12:00:00Z", 100 * MB, 10 * MB),
    ("b", "2024-01-07T12:00:04Z", 300 * MB, 20 * MB),
    ("c", "2024-01-07T12:00:05Z", 50 * MB, 6 * MB),
    ("d", "2024-01-07T12:00:30Z", 80 * MB, 30 * MB),
    ("e", "2024-01-07T12:01:00Z", 20 * MB, 3 * MB),
    (None, "2024-01-07T12:03:00Z", 50 * MB, None),
]


def t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-01-07T" + hms)


def as_map(df):
    return {r.window_start: (r.avg_download_speed, r.avg_upload_speed, r.count_of_test) for r in df.collect()}


@pytest.fixture
def six(spark):
    return curate(raw_rows(spark, SIX))


def test_five_second_windows(six):
    got = as_map(tumbling_windows(six, "5s"))
    assert got == {
        t("12:00:00"): (200.0, 15.0, 2),
        t("12:00:05"): (50.0, 6.0, 1),
        t("12:00:30"): (80.0, 30.0, 1),
        t("12:01:00"): (20.0, 3.0, 1),
        t("12:03:00"): (50.0, None, 0),
    }


def test_resample_is_unweighted_and_drops_incomplete(six):
    got = as_map(resample(tumbling_windows(six, "5s"), "30s"))
    assert got == {
        t("12:00:00"): (125.0, 10.5, 3),
        t("12:00:30"): (80.0, 30.0, 1),
        t("12:01:00"): (20.0, 3.0, 1),
    }


def test_rolling_frame_excludes_left_edge(six):
    got = as_map(rolling(tumbling_windows(six, "5s"), "1min"))
    assert got == {
        t("12:00:00"): (200.0, 15.0, 2),
        t("12:00:05"): (125.0, 10.5, 3),
        t("12:00:30"): (110.0, 17.0, 4),
        t("12:01:00"): (50.0, 13.0, 3),
        t("12:03:00"): (50.0, None, 0),
    }


def test_rolling_with_small_blocks_equals_one_block(six):
    windows = tumbling_windows(six, "5s")
    assert as_map(rolling(windows, "1min", block="1min")) == as_map(rolling(windows, "1min", block="1d"))


# Made-up time texts around the part-of-day edges, with offsets and fractions.
TIMES = [
    ("2024-01-07T04:59:59Z", "Night", 1),
    ("2024-01-07T21:00:00Z", "Night", 1),
    ("2024-01-07T05:00:00Z", "Morning", 1),
    ("2024-01-07T11:59:59Z", "Morning", 1),
    ("2024-01-07T12:00:00Z", "Afternoon", 1),
    ("2024-01-07T16:59:59Z", "Afternoon", 1),
    ("2024-01-07T17:00:00Z", "Evening", 1),
    ("2024-01-07T20:59:59Z", "Evening", 1),
    ("2024-01-07T23:30:00-05:00", "Night", 2),
    ("2024-01-07 23:30:00", "Night", 1),
    ("2024-01-07T23:30:00.250000Z", "Night", 1),
]
BAD_TIMES = ["not a time", "", "2026-06-31T25:61:00Z", "06/14/2026 10:00", " 2024-01-07T12:00:00Z",
             "2024-01-07", "2024-01-07T12:00", "2024-01-07T12:00:00+0500", "2024-01-07T24:00:00Z", None]


def test_time_parsing_parts_and_weekday(spark):
    rows = [(str(i), text, 1, 1) for i, (text, _p, _d) in enumerate(TIMES)]
    got = {r.id: r for r in curate(raw_rows(spark, rows)).collect()}
    for i, (_text, part, dow) in enumerate(TIMES):
        assert (got[str(i)].part_of_the_day, got[str(i)].dayofweek) == (part, dow), TIMES[i]
    offset = got["8"]
    assert offset.timestamp == dt.datetime(2024, 1, 8, 4, 30)
    assert (offset.date, offset.time, offset.hour) == ("2024-01-08", "04:30:00", 4)
    assert got["10"].second == 0 and got["10"].time == "23:30:00"


def test_bad_times_are_null_and_night(spark):
    rows = [(str(i), text, 1, 1) for i, text in enumerate(BAD_TIMES)]
    for r in curate(raw_rows(spark, rows)).collect():
        assert r.timestamp is None and r.dayofweek is None and r.date is None, r
        assert r.part_of_the_day == "Night"
    ws = weekday_summary(curate(raw_rows(spark, rows))).collect()
    assert [(r.dayofweek, r.esp, r.eng, r.count_of_test) for r in ws] == [(None, None, None, len(BAD_TIMES))]
    assert tumbling_windows(curate(raw_rows(spark, rows)), "5s").count() == 0


def test_recent_bound_is_inclusive_without_upper_bound(spark):
    rows = [("in", "2024-01-07T12:00:00Z", 1, 1), ("future", "2024-01-07T13:05:00Z", 1, 1),
            ("old", "2024-01-07T11:59:59Z", 1, 1), ("none", None, 1, 1)]
    kept = recent(curate(raw_rows(spark, rows)), "2024-01-07 13:00:00", "60min")
    assert sorted(r.id for r in kept.collect()) == ["future", "in"]


def test_count_is_of_ids(spark):
    rows = [("x", "2024-01-07T12:00:00Z", 1 * MB, 1 * MB), ("x", "2024-01-07T12:00:01Z", 3 * MB, None),
            (None, "2024-01-07T12:00:02Z", 5 * MB, 2 * MB)]
    w = tumbling_windows(curate(raw_rows(spark, rows)), "5s").collect()[0]
    assert (w.avg_download_speed, w.avg_upload_speed, w.count_of_test) == (3.0, 1.5, 2)


def test_text_without_offset_is_utc_in_any_session_zone(spark):
    from netgauge.functions import event_time

    texts = [("2024-01-07 12:00:00",), ("2024-01-07T12:00:00Z",), ("2024-01-07T07:00:00-05:00",),
             ("2024-01-07T12:00:00.5",)]
    df = spark.createDataFrame(texts, "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        secs = [r.s for r in df.select(F.unix_micros(event_time("t")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2024, 1, 7, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert secs == [base, base, base, base + 500_000]
