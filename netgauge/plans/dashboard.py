"""Dashboard views: recent windows, trend, gauges, weekday scores and heatmap.

The trend is the last hour of 5-second windows, resampled first and rolled
second; the gauges take the trend's latest three points; the heatmap scores
each weekday's means against fixed caps.  Keyed variants run every step
separately per provider or per probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import (
    curate,
    gauges,
    heatmap,
    recent,
    trend,
    tumbling_windows,
    weekday_scores as _scores,
    weekday_summary as _weekday,
)
from netgauge.operators.durations import is_none, seconds
from netgauge.operators.replay import gauge_history as _gauge_history
from netgauge.operators.series import RESAMPLE_SETTINGS, ROLLING_SETTINGS, trend_settings
from netgauge.plans.common import CURATED_SQL, raw_measurements, raw_since
from netgauge.plans.history import WEEKDAY_BY_ISP_SQL, WEEKDAY_SUMMARY_SQL
from netgauge.sources.sinks import replace_table
from netgauge.sources.json_docs import parse_documents
from netgauge.sources.tables import load_table, scan_fresh
from netgauge.session import run_folder, use_utc


def recent_curated(spark: SparkSession, tables_dir: str, as_of=None,
                   lookback: str = "60min", extra=None) -> DataFrame:
    """Curated rows admitted to the recent windows: time >= as_of - lookback."""
    raw = raw_since(raw_measurements(spark, tables_dir), as_of, lookback)
    return recent(curate(raw, extra), as_of, lookback)


def recent_windows_batch(spark: SparkSession, tables_dir: str, as_of=None,
                         lookback: str = "60min") -> DataFrame:
    """The recent table computed in one batch: 5-second windows of admitted rows."""
    return tumbling_windows(recent_curated(spark, tables_dir, as_of, lookback), "5s")


RECENT_WINDOWS_SQL = CURATED_SQL + """
SELECT to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
       to_timestamp((epoch_us("timestamp") // 5000000) * 5 + 5)::TIMESTAMP AS window_end,
       avg(download_Mbytes) AS avg_download_speed, avg(upload_Mbytes) AS avg_upload_speed,
       count(id)::BIGINT AS count_of_test
FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE
GROUP BY 1, 2
"""


def recent_windows_by_isp_batch(spark: SparkSession, tables_dir: str, as_of=None,
                                lookback: str = "60min") -> DataFrame:
    """Recent 5-second windows formed separately per provider."""
    return tumbling_windows(recent_curated(spark, tables_dir, as_of, lookback), "5s", keys=["isp"])


RECENT_WINDOWS_BY_ISP_SQL = CURATED_SQL + """
SELECT isp, to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
       to_timestamp((epoch_us("timestamp") // 5000000) * 5 + 5)::TIMESTAMP AS window_end,
       avg(download_Mbytes) AS avg_download_speed, avg(upload_Mbytes) AS avg_upload_speed,
       count(id)::BIGINT AS count_of_test
FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
"""


def serve_trend(spark: SparkSession, recent_table: str, as_of=None, resample_width=None,
                rolling_width=None) -> DataFrame:
    """The trend over the current contents of the recent table, read fresh."""
    return trend(scan_fresh(spark, recent_table), as_of, resample_width, rolling_width)


def publish_recent_table(spark: SparkSession, tables_dir: str, as_of=None) -> str:
    """Write the recent table for ``as_of`` into a fresh run folder; return its path."""
    path = run_folder(spark, "recent") + "/last_hour_windows"
    replace_table(recent_windows_batch(spark, tables_dir, as_of), path)
    return path


def dashboard_trend(spark: SparkSession, tables_dir: str, as_of=None,
                    resample_width="30s", rolling_width="2min") -> DataFrame:
    """Last-hour trend as the dashboard serves it.

    The recent table is published first, then read fresh and smoothed:
    resampled to ``resample_width`` buckets, then rolled over
    ``rolling_width``.
    """
    table = publish_recent_table(spark, tables_dir, as_of)
    return serve_trend(spark, table, as_of, resample_width, rolling_width)


# DuckDB: the trend for R = 30 s, W = 2 min.
DASHBOARD_TREND_SQL = CURATED_SQL + """,
w5 AS (
  SELECT to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS d, avg(upload_Mbytes) AS u, count(id)::BIGINT AS c
  FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1
),
r AS (
  SELECT * FROM (
    SELECT to_timestamp((epoch_us(window_start) // 30000000) * 30)::TIMESTAMP AS window_start,
           avg(d) AS d, avg(u) AS u, sum(c)::BIGINT AS c
    FROM w5 WHERE window_start >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1)
  WHERE d IS NOT NULL AND u IS NOT NULL
)
SELECT window_start, avg(d) OVER w AS avg_download_speed, avg(u) OVER w AS avg_upload_speed,
       (sum(c) OVER w)::BIGINT AS count_of_test
FROM r
WINDOW w AS (ORDER BY window_start RANGE BETWEEN INTERVAL 119999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""


def gauge_history(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """The gauges at every refresh from ``start`` to ``end``, each from the files landed by then."""
    use_utc(spark)
    rows = parse_documents(load_table(spark, tables_dir, "landing_files"), keep=["modified"])
    return _gauge_history(curate(rows, {"landed": "modified"}), start, end)


def dashboard_gauges(spark: SparkSession, tables_dir: str, as_of=None,
                     resample_width=None, rolling_width=None) -> DataFrame:
    """The two gauges: download and upload level from the trend's latest three points."""
    series = trend(recent_windows_batch(spark, tables_dir, as_of), as_of, resample_width,
                   rolling_width, ordered=False)
    return gauges(series)


DASHBOARD_GAUGES_SQL = CURATED_SQL + """,
w5 AS (
  SELECT to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS d, avg(upload_Mbytes) AS u
  FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1
),
top3 AS (SELECT * FROM w5 ORDER BY window_start DESC LIMIT 3),
lv AS (SELECT avg(d) AS download, avg(u) AS upload FROM top3),
g AS (SELECT 'download' AS metric, download AS value FROM lv
      UNION ALL SELECT 'upload', upload FROM lv)
SELECT metric, value, value - 150 AS delta,
       CASE WHEN value IS NULL THEN NULL WHEN value < 50 THEN 'low'
            WHEN value < 150 THEN 'mid' ELSE 'high' END AS band
FROM g
"""


def weekday_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday scores in wide form: mean / cap, capped at 1 (600 MB down, 15 MB up)."""
    return _scores(_weekday(curate(raw_measurements(spark, tables_dir))))


WEEKDAY_SCORES_SQL = "WITH ws AS (" + WEEKDAY_SUMMARY_SQL + """)
SELECT dayofweek,
  (CASE WHEN avg_download_speed > 600 THEN 600 ELSE avg_download_speed END) / 600 AS download,
  (CASE WHEN avg_upload_speed > 15 THEN 15 ELSE avg_upload_speed END) / 15 AS upload,
  eng
FROM ws
"""


def weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap cells: one score per weekday and direction, 0 for a missing mean."""
    return heatmap(_weekday(curate(raw_measurements(spark, tables_dir))))


WEEKDAY_HEATMAP_SQL = "WITH ws AS (" + WEEKDAY_SUMMARY_SQL + """)
SELECT dayofweek, eng, 'download' AS variable,
  coalesce((CASE WHEN avg_download_speed > 600 THEN 600 ELSE avg_download_speed END) / 600, 0) AS value
FROM ws
UNION ALL
SELECT dayofweek, eng, 'upload',
  coalesce((CASE WHEN avg_upload_speed > 15 THEN 15 ELSE avg_upload_speed END) / 15, 0)
FROM ws
"""


def heatmap_by_isp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap cells per provider and weekday, in long form."""
    return heatmap(_weekday(curate(raw_measurements(spark, tables_dir)), keys=["isp"]), keys=["isp"])


HEATMAP_BY_ISP_SQL = "WITH ws AS (" + WEEKDAY_BY_ISP_SQL + """)
SELECT isp, dayofweek, eng, 'download' AS variable,
  coalesce((CASE WHEN avg_download_speed > 600 THEN 600 ELSE avg_download_speed END) / 600, 0) AS value
FROM ws
UNION ALL
SELECT isp, dayofweek, eng, 'upload',
  coalesce((CASE WHEN avg_upload_speed > 15 THEN 15 ELSE avg_upload_speed END) / 15, 0)
FROM ws
"""


def trend_by_isp(spark: SparkSession, tables_dir: str, as_of=None,
                 resample_width="30s", rolling_width="2min") -> DataFrame:
    """The last-hour trend computed separately for every provider."""
    windows = tumbling_windows(recent_curated(spark, tables_dir, as_of), "5s", keys=["isp"])
    return trend(windows, as_of, resample_width, rolling_width, keys=["isp"])


TREND_BY_ISP_SQL = CURATED_SQL + """,
w5 AS (
  SELECT isp, to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS d, avg(upload_Mbytes) AS u, count(id)::BIGINT AS c
  FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1, 2
),
r AS (
  SELECT * FROM (
    SELECT isp, to_timestamp((epoch_us(window_start) // 30000000) * 30)::TIMESTAMP AS window_start,
           avg(d) AS d, avg(u) AS u, sum(c)::BIGINT AS c
    FROM w5 GROUP BY 1, 2)
  WHERE d IS NOT NULL AND u IS NOT NULL
)
SELECT isp, window_start, avg(d) OVER w AS avg_download_speed, avg(u) OVER w AS avg_upload_speed,
       (sum(c) OVER w)::BIGINT AS count_of_test
FROM r
WINDOW w AS (PARTITION BY isp ORDER BY window_start
             RANGE BETWEEN INTERVAL 119999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""


def gauges_by_isp(spark: SparkSession, tables_dir: str, as_of=None,
                  resample_width=None, rolling_width=None) -> DataFrame:
    """Download and upload gauges per provider from each provider's own trend."""
    windows = tumbling_windows(recent_curated(spark, tables_dir, as_of), "5s", keys=["isp"])
    series = trend(windows, as_of, resample_width, rolling_width, keys=["isp"])
    return gauges(series, keys=["isp"])


def _keyed_gauges_sql(key: str) -> str:
    return CURATED_SQL + f""",
w5 AS (
  SELECT {key}, to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS d, avg(upload_Mbytes) AS u
  FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY window_start DESC) AS rk FROM w5
),
lv AS (SELECT {key}, avg(d) AS download, avg(u) AS upload FROM ranked WHERE rk <= 3 GROUP BY 1),
g AS (SELECT {key}, 'download' AS metric, download AS value FROM lv
      UNION ALL SELECT {key}, 'upload', upload FROM lv)
SELECT {key}, metric, value, value - 150 AS delta,
       CASE WHEN value IS NULL THEN NULL WHEN value < 50 THEN 'low'
            WHEN value < 150 THEN 'mid' ELSE 'high' END AS band
FROM g
"""


GAUGES_BY_ISP_SQL = _keyed_gauges_sql("isp")


def gauges_by_probe(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each probe's current download and upload level from its latest recent windows."""
    cur = recent_curated(spark, tables_dir, as_of, extra={"mac_addr": "interface.macAddr"})
    windows = tumbling_windows(cur, "5s", keys=["mac_addr"])
    return gauges(windows, keys=["mac_addr"])


GAUGES_BY_PROBE_SQL = _keyed_gauges_sql("mac_addr")


def trend_all_settings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The last-hour trend for all 30 resample and rolling settings in one job."""
    return trend_settings(recent_windows_batch(spark, tables_dir, as_of), as_of)


def _setting_sql(resample_name: str, rolling_name: str) -> str:
    """DuckDB rows of one (resample, rolling) setting over the ``w5`` windows."""
    if is_none(resample_name):
        bucketed = "SELECT window_start, d, u, c FROM w5"
    else:
        width = seconds(resample_name)
        bucketed = f"""SELECT * FROM (
      SELECT to_timestamp((epoch_us(window_start) // {width * 1_000_000}) * {width})::TIMESTAMP AS window_start,
             avg(d) AS d, avg(u) AS u, sum(c)::BIGINT AS c
      FROM w5 GROUP BY 1) WHERE d IS NOT NULL AND u IS NOT NULL"""
    if is_none(rolling_name):
        rolled = "SELECT window_start, d, u, c FROM b"
    else:
        back = seconds(rolling_name) * 1_000_000 - 1
        rolled = f"""SELECT window_start, avg(d) OVER w AS d, avg(u) OVER w AS u, (sum(c) OVER w)::BIGINT AS c
      FROM b WINDOW w AS (ORDER BY window_start
                          RANGE BETWEEN INTERVAL {back} MICROSECOND PRECEDING AND CURRENT ROW)"""
    return f"""SELECT '{resample_name}' AS resample, '{rolling_name}' AS rolling, window_start,
         d AS avg_download_speed, u AS avg_upload_speed, c AS count_of_test
  FROM (WITH b AS ({bucketed}) {rolled})"""


# DuckDB: all 30 trend settings, one UNION ALL branch per setting.
TREND_ALL_SETTINGS_SQL = CURATED_SQL + """,
w5 AS (
  SELECT to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS d, avg(upload_Mbytes) AS u, count(id)::BIGINT AS c
  FROM curated WHERE "timestamp" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE GROUP BY 1
)
""" + "\nUNION ALL\n".join(_setting_sql(r, w) for r in RESAMPLE_SETTINGS for w in ROLLING_SETTINGS)
