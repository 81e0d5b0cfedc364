"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from netgauge.plans import dashboard, evidence, history, quality, spells
from tests.helpers import at_close
from tests.oracle import assert_same_rows

CASES = [
    (history.curated_history, history.CURATED_HISTORY_SQL),
    (history.weekday_summary, history.WEEKDAY_SUMMARY_SQL),
    (history.daily_summary, history.DAILY_SUMMARY_SQL),
    (history.hourly_summary, history.HOURLY_SUMMARY_SQL),
    (history.part_of_day_summary, history.PART_OF_DAY_SUMMARY_SQL),
    (history.isp_summary, history.ISP_SUMMARY_SQL),
    (history.server_summary, history.SERVER_SUMMARY_SQL),
    (history.probe_summary, history.PROBE_SUMMARY_SQL),
    (history.vpn_summary, history.VPN_SUMMARY_SQL),
    (history.weekday_hour_summary, history.WEEKDAY_HOUR_SUMMARY_SQL),
    (history.summarize_history, history.SUMMARIZE_BY_YEAR_MONTH_PART_SQL),
    (history.bandwidth_by_weekday, history.BANDWIDTH_BY_WEEKDAY_SQL),
    (history.weekday_by_isp, history.WEEKDAY_BY_ISP_SQL),
    (history.weekday_by_probe, history.WEEKDAY_BY_PROBE_SQL),
    (history.recent_measurements, history.RECENT_MEASUREMENTS_SQL),
    (history.tumbling_windows_history, history.TUMBLING_WINDOWS_HISTORY_SQL),
    (history.resample_windows, history.RESAMPLE_WINDOWS_5MIN_SQL),
    (history.rolling_windows, history.ROLLING_WINDOWS_10MIN_SQL),
    (history.rolling_by_isp, history.ROLLING_BY_ISP_SQL),
    (history.rolling_by_probe, history.ROLLING_BY_PROBE_SQL),
    (dashboard.recent_windows_batch, dashboard.RECENT_WINDOWS_SQL),
    (dashboard.recent_windows_by_isp_batch, dashboard.RECENT_WINDOWS_BY_ISP_SQL),
    (dashboard.dashboard_trend, dashboard.DASHBOARD_TREND_SQL),
    (dashboard.dashboard_gauges, dashboard.DASHBOARD_GAUGES_SQL),
    (dashboard.weekday_scores, dashboard.WEEKDAY_SCORES_SQL),
    (dashboard.weekday_heatmap, dashboard.WEEKDAY_HEATMAP_SQL),
    (dashboard.heatmap_by_isp, dashboard.HEATMAP_BY_ISP_SQL),
    (dashboard.trend_by_isp, dashboard.TREND_BY_ISP_SQL),
    (dashboard.gauges_by_isp, dashboard.GAUGES_BY_ISP_SQL),
    (dashboard.gauges_by_probe, dashboard.GAUGES_BY_PROBE_SQL),
    (dashboard.trend_all_settings, dashboard.TREND_ALL_SETTINGS_SQL),
    (history.ping_quality_by_server, history.PING_QUALITY_BY_SERVER_SQL),
    (history.vpn_address_changes, history.VPN_ADDRESS_CHANGES_SQL),
    (quality.repeated_result_ids, quality.REPEATED_RESULT_IDS_SQL),
    (quality.unparsed_timestamps, quality.UNPARSED_TIMESTAMPS_SQL),
    (spells.slow_spells, spells.SLOW_SPELLS_SQL),
    (spells.shared_slowdowns, spells.SHARED_SLOWDOWNS_SQL),
    (evidence.trusted_measurements, evidence.TRUSTED_MEASUREMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    n = assert_same_rows(at_close(job)(spark, medium_dir), sql, medium_dir)
    assert n > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(at_close(job)(spark, odd_dir), sql, odd_dir)
