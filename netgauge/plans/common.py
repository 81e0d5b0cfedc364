"""Shared pieces of the jobs: loading curated rows, and the curated SQL."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import curate
from netgauge.operators.durations import seconds
from netgauge.session import use_utc
from netgauge.sources.tables import load_table

def raw_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "speed_tests")


def curated_measurements(spark: SparkSession, tables_dir: str, extra=None) -> DataFrame:
    """Curated rows of the ``speed_tests`` raw table (optionally with extra columns)."""
    return curate(raw_measurements(spark, tables_dir), extra)


def _as_of_datetime(as_of) -> _dt.datetime | None:
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, _dt.datetime):
        return as_of
    text = str(as_of).replace("T", " ").rstrip("Z")
    try:
        return _dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def raw_since(raw: DataFrame, as_of, lookback: str | int = "60min") -> DataFrame:
    """Keep raw rows whose time text could lie at or after ``as_of - lookback``.

    A coarse, exact-safe filter on the stored text, so it reaches the Parquet
    scan and skips row groups: every accepted time text starts with its local
    date, and no offset moves an instant by more than a day, so a text dated
    two days before the bound cannot be admitted.  Texts that are not times
    are dropped later anyway.  The precise filter runs after parsing.
    """
    when = _as_of_datetime(as_of)
    if when is None:
        return raw
    floor = (when - _dt.timedelta(seconds=seconds(lookback)) - _dt.timedelta(days=2)).date()
    return raw.where(F.col("timestamp") >= F.lit(floor.isoformat()))


# DuckDB: curated rows of speed_tests, with extra raw columns kept for keyed
# reports.  Event-time text must match the ISO shape; text without an offset
# is UTC; impossible dates give NULL.
CURATED_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp",
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
    END AS ts
  FROM speed_tests
),
curated AS (
  SELECT
    "result".id AS id,
    isp,
    ts AS "timestamp",
    strftime(ts, '%Y-%m-%d') AS date,
    strftime(ts, '%H:%M:%S') AS time,
    year(ts)::INTEGER AS year,
    month(ts)::INTEGER AS month,
    day(ts)::INTEGER AS day,
    hour(ts)::INTEGER AS hour,
    minute(ts)::INTEGER AS minute,
    second(ts)::INTEGER AS second,
    CASE WHEN hour(ts) >= 5 AND hour(ts) < 12 THEN 'Morning'
         WHEN hour(ts) >= 12 AND hour(ts) < 17 THEN 'Afternoon'
         WHEN hour(ts) >= 17 AND hour(ts) < 21 THEN 'Evening'
         ELSE 'Night' END AS part_of_the_day,
    (dayofweek(ts) + 1)::INTEGER AS dayofweek,
    "download".bytes / 1e6 AS download_Mbytes,
    "upload".bytes / 1e6 AS upload_Mbytes,
    "interface".macAddr AS mac_addr,
    "interface".isVpn AS is_vpn,
    "server".host AS server_host,
    "download".bandwidth AS download_bandwidth,
    "upload".bandwidth AS upload_bandwidth
  FROM parsed
),
day_names(dayofweek, esp, eng) AS (
  VALUES (1, 'Domingo', 'Sunday'), (2, 'Lunes', 'Monday'), (3, 'Martes', 'Tuesday'),
         (4, 'Miércoles', 'Wednesday'), (5, 'Jueves', 'Thursday'), (6, 'Viernes', 'Friday'),
         (7, 'Sábado', 'Saturday')
)
"""

CURATED_COLUMNS_SQL = (
    'id, isp, "timestamp", date, time, year, month, day, hour, minute, second, '
    "part_of_the_day, dayofweek, download_Mbytes, upload_Mbytes"
)

# DuckDB: the metric triple over a grouped set of curated rows.
TRIPLE_SQL = (
    "avg(download_Mbytes) AS avg_download_speed, avg(upload_Mbytes) AS avg_upload_speed, "
    "count(id)::BIGINT AS count_of_test"
)
