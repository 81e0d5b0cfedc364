"""Physical plans: built-in expressions only, pushed filters, pruned columns,
broadcast only of the day names, and no single-partition windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from netgauge.plans import dashboard, history, quality
from tests.helpers import AS_OF, at_close


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    history.weekday_summary, history.daily_summary, history.rolling_by_probe, history.rolling_windows,
    history.resample_windows, history.approx_speed_percentiles_by_weekday, dashboard.trend_all_settings,
    dashboard.trend_by_isp, dashboard.gauges_by_probe, dashboard.weekday_heatmap, dashboard.dashboard_gauges,
    quality.landing_file_audit, quality.undeclared_field_report, quality.repeated_result_ids,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small_dir, job):
    text = plan_text(at_close(job)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_day_names_are_broadcast(spark, small_dir):
    text = plan_text(history.weekday_summary(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LocalTableScan" in text


def test_recent_jobs_push_the_time_bound_to_the_scan(spark, small_dir):
    text = plan_text(dashboard.recent_windows_batch(spark, small_dir, AS_OF))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2026-06-26)]" in text


def test_curation_reads_only_used_leaves(spark, small_dir):
    text = plan_text(history.weekday_summary(spark, small_dir))
    assert "ReadSchema: struct<download:struct<bytes:bigint>,upload:struct<bytes:bigint>," \
           "result:struct<id:string>,timestamp:string>" in text


def test_rolling_partitions_by_key_and_time_block(spark, small_dir):
    text = plan_text(history.rolling_by_probe(spark, small_dir))
    assert "hashpartitioning(mac_addr" in text and "_blk" in text
    assert "SinglePartition" not in text


def test_all_trend_settings_share_one_scan(spark, small_dir):
    df = dashboard.trend_all_settings(spark, small_dir)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text(df), flags=re.M)) == 1


def test_recent_measurements_push_the_time_bound_to_the_scan(spark, small_dir):
    text = plan_text(history.recent_measurements(spark, small_dir, AS_OF))
    assert "GreaterThanOrEqual(timestamp,2026-06-26)" in text


def test_repeated_ids_take_one_scan_and_address_changes_no_join(spark, small_dir):
    text = plan_text(quality.repeated_result_ids(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Join" not in plan_text(history.vpn_address_changes(spark, small_dir))


def test_the_audit_exchanges_no_bodies(spark, small_dir):
    text = plan_text(quality.landing_file_audit(spark, small_dir))
    exchanged = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text, flags=re.M)
    assert exchanged and not any("body" in columns for columns in exchanged)
