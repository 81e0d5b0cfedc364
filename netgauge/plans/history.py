"""All-history summaries of the measurement table.

Each job curates the raw ``speed_tests`` table and summarises every row,
without a time filter: the metric triple (mean download and upload
megabytes, count of tests with an id) per key.  NULL is a key value of its
own and keys compare exactly (no trimming, case folding or Unicode
normalisation), so reported provider names that differ only in spacing or
accents stay apart.  Aggregations are partial on the map side, so a hot key
(one probe holds a tenth of the rows, one server over 40%) reaches the
shuffle as one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import curate, resample, rolling, summarize_by, tumbling_windows, weekday_summary as _weekday
from netgauge.operators.series import recent
from netgauge.operators.summaries import with_day_names
from netgauge.plans.common import (
    CURATED_COLUMNS_SQL,
    CURATED_SQL,
    TRIPLE_SQL,
    curated_measurements,
    raw_measurements,
    raw_since,
)


def curated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw measurement as a curated row (batch form of curation)."""
    return curated_measurements(spark, tables_dir)


CURATED_HISTORY_SQL = CURATED_SQL + f"SELECT {CURATED_COLUMNS_SQL} FROM curated"


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-history profile per day of week (NULL day included) with day names."""
    return _weekday(curated_measurements(spark, tables_dir))


WEEKDAY_SUMMARY_SQL = CURATED_SQL + f"""
SELECT s.dayofweek, s.avg_download_speed, s.avg_upload_speed, s.count_of_test, n.esp, n.eng
FROM (SELECT dayofweek, {TRIPLE_SQL} FROM curated GROUP BY dayofweek) s
LEFT JOIN day_names n ON s.dayofweek = n.dayofweek
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per calendar date (UTC ``yyyy-MM-dd``)."""
    return summarize_by(curated_measurements(spark, tables_dir), ["date"])


DAILY_SUMMARY_SQL = CURATED_SQL + f"SELECT date, {TRIPLE_SQL} FROM curated GROUP BY date"


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per calendar date and hour of day."""
    return summarize_by(curated_measurements(spark, tables_dir), ["date", "hour"])


HOURLY_SUMMARY_SQL = CURATED_SQL + f"SELECT date, hour, {TRIPLE_SQL} FROM curated GROUP BY date, hour"


def part_of_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per part of day; rows without a time count as Night."""
    return summarize_by(curated_measurements(spark, tables_dir), ["part_of_the_day"])


PART_OF_DAY_SUMMARY_SQL = CURATED_SQL + (
    f"SELECT part_of_the_day, {TRIPLE_SQL} FROM curated GROUP BY part_of_the_day"
)


def isp_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per provider name exactly as reported."""
    return summarize_by(curated_measurements(spark, tables_dir), ["isp"])


ISP_SUMMARY_SQL = CURATED_SQL + f"SELECT isp, {TRIPLE_SQL} FROM curated GROUP BY isp"


def server_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per test server host (upper-case hosts stay apart)."""
    cur = curated_measurements(spark, tables_dir, {"server_host": "server.host"})
    return summarize_by(cur, ["server_host"])


SERVER_SUMMARY_SQL = CURATED_SQL + f"SELECT server_host, {TRIPLE_SQL} FROM curated GROUP BY server_host"


def probe_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per probe interface, keyed by its MAC address."""
    cur = curated_measurements(spark, tables_dir, {"mac_addr": "interface.macAddr"})
    return summarize_by(cur, ["mac_addr"])


PROBE_SUMMARY_SQL = CURATED_SQL + f"SELECT mac_addr, {TRIPLE_SQL} FROM curated GROUP BY mac_addr"


def vpn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple by whether the test ran over a VPN."""
    cur = curated_measurements(spark, tables_dir, {"is_vpn": "interface.isVpn"})
    return summarize_by(cur, ["is_vpn"])


VPN_SUMMARY_SQL = CURATED_SQL + f"SELECT is_vpn, {TRIPLE_SQL} FROM curated GROUP BY is_vpn"


def weekday_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric triple per day of week and hour of day (a week-by-hour profile)."""
    return summarize_by(curated_measurements(spark, tables_dir), ["dayofweek", "hour"])


WEEKDAY_HOUR_SUMMARY_SQL = CURATED_SQL + (
    f"SELECT dayofweek, hour, {TRIPLE_SQL} FROM curated GROUP BY dayofweek, hour"
)


def summarize_history(spark: SparkSession, tables_dir: str,
                      keys: Sequence[str] = ("year", "month", "part_of_the_day")) -> DataFrame:
    """Metric triple over any list of curated columns as keys."""
    return summarize_by(curated_measurements(spark, tables_dir), list(keys))


SUMMARIZE_BY_YEAR_MONTH_PART_SQL = CURATED_SQL + (
    f"SELECT year, month, part_of_the_day, {TRIPLE_SQL} FROM curated "
    "GROUP BY year, month, part_of_the_day"
)


def bandwidth_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday profile on the measured rates (bytes per second), with day names.

    Zero rates count in the means; NULL rates do not.
    """
    cur = curated_measurements(
        spark, tables_dir,
        {"download_bandwidth": "download.bandwidth", "upload_bandwidth": "upload.bandwidth"},
    )
    summary = cur.groupBy("dayofweek").agg(
        F.avg("download_bandwidth").alias("avg_download_bandwidth"),
        F.avg("upload_bandwidth").alias("avg_upload_bandwidth"),
        F.count("id").alias("count_of_test"),
    )
    return with_day_names(summary).select(
        "dayofweek", "avg_download_bandwidth", "avg_upload_bandwidth", "count_of_test", "esp", "eng"
    )


BANDWIDTH_BY_WEEKDAY_SQL = CURATED_SQL + """
SELECT s.dayofweek, s.avg_download_bandwidth, s.avg_upload_bandwidth, s.count_of_test, n.esp, n.eng
FROM (SELECT dayofweek, avg(download_bandwidth) AS avg_download_bandwidth,
             avg(upload_bandwidth) AS avg_upload_bandwidth, count(id)::BIGINT AS count_of_test
      FROM curated GROUP BY dayofweek) s
LEFT JOIN day_names n ON s.dayofweek = n.dayofweek
"""


def weekday_by_isp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday profile per provider, with day names."""
    return _weekday(curated_measurements(spark, tables_dir), keys=["isp"])


WEEKDAY_BY_ISP_SQL = CURATED_SQL + f"""
SELECT s.isp, s.dayofweek, s.avg_download_speed, s.avg_upload_speed, s.count_of_test, n.esp, n.eng
FROM (SELECT isp, dayofweek, {TRIPLE_SQL} FROM curated GROUP BY isp, dayofweek) s
LEFT JOIN day_names n ON s.dayofweek = n.dayofweek
"""


def weekday_by_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday profile per probe interface (MAC address), with day names."""
    cur = curated_measurements(spark, tables_dir, {"mac_addr": "interface.macAddr"})
    return _weekday(cur, keys=["mac_addr"])


WEEKDAY_BY_PROBE_SQL = CURATED_SQL + f"""
SELECT s.mac_addr, s.dayofweek, s.avg_download_speed, s.avg_upload_speed, s.count_of_test, n.esp, n.eng
FROM (SELECT mac_addr, dayofweek, {TRIPLE_SQL} FROM curated GROUP BY mac_addr, dayofweek) s
LEFT JOIN day_names n ON s.dayofweek = n.dayofweek
"""


def recent_measurements(spark: SparkSession, tables_dir: str, as_of=None,
                        lookback: str = "60min") -> DataFrame:
    """Curated rows with an event time at or after ``as_of - lookback``.

    There is no upper bound: future-dated rows stay.  NULL times drop out.
    """
    return recent(curate(raw_since(raw_measurements(spark, tables_dir), as_of, lookback)), as_of, lookback)


RECENT_MEASUREMENTS_SQL = CURATED_SQL + (
    f"SELECT {CURATED_COLUMNS_SQL} FROM curated "
    "WHERE \"timestamp\" >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 60 MINUTE"
)


def tumbling_windows_history(spark: SparkSession, tables_dir: str, width: str = "5s") -> DataFrame:
    """All history in epoch-aligned 5-second event-time windows."""
    return tumbling_windows(curated_measurements(spark, tables_dir), width)


# DuckDB: 5-second windows over all curated rows with a time.
WINDOWS_5S_SQL = """
windows AS (
  SELECT to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS avg_download_speed, avg(upload_Mbytes) AS avg_upload_speed,
         count(id)::BIGINT AS count_of_test
  FROM curated WHERE "timestamp" IS NOT NULL GROUP BY 1
)
"""

TUMBLING_WINDOWS_HISTORY_SQL = CURATED_SQL + "," + WINDOWS_5S_SQL + """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end,
       avg_download_speed, avg_upload_speed, count_of_test
FROM windows
"""


def resample_windows(spark: SparkSession, tables_dir: str, width: str = "5min") -> DataFrame:
    """The 5-second window history coarsened to wider buckets.

    Unweighted means of the window means, summed counts; buckets lacking
    either mean are dropped.
    """
    return resample(tumbling_windows_history(spark, tables_dir), width)


RESAMPLE_WINDOWS_5MIN_SQL = CURATED_SQL + "," + WINDOWS_5S_SQL + """
SELECT * FROM (
  SELECT to_timestamp((epoch_us(window_start) // 300000000) * 300)::TIMESTAMP AS window_start,
         avg(avg_download_speed) AS avg_download_speed, avg(avg_upload_speed) AS avg_upload_speed,
         sum(count_of_test)::BIGINT AS count_of_test
  FROM windows GROUP BY 1)
WHERE avg_download_speed IS NOT NULL AND avg_upload_speed IS NOT NULL
"""


def rolling_windows(spark: SparkSession, tables_dir: str, width: str = "10min") -> DataFrame:
    """The 5-second window history smoothed over a trailing ``(t - width, t]``."""
    return rolling(tumbling_windows_history(spark, tables_dir), width)


# DuckDB: trailing 10-minute frame, left edge excluded (599.999999 s back).
ROLLING_WINDOWS_10MIN_SQL = CURATED_SQL + "," + WINDOWS_5S_SQL + """
SELECT window_start,
  avg(avg_download_speed) OVER w AS avg_download_speed,
  avg(avg_upload_speed) OVER w AS avg_upload_speed,
  sum(count_of_test) OVER w ::BIGINT AS count_of_test
FROM windows
WINDOW w AS (ORDER BY window_start RANGE BETWEEN INTERVAL 599999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""


def _rolling_by(spark: SparkSession, tables_dir: str, key: str, raw_path: str | None,
                width: str) -> DataFrame:
    extra = {key: raw_path} if raw_path else None
    cur = curated_measurements(spark, tables_dir, extra)
    windows = tumbling_windows(cur, "5s", keys=[key])
    return rolling(windows, width, keys=[key])


def rolling_by_isp(spark: SparkSession, tables_dir: str, width: str = "10min") -> DataFrame:
    """Per provider: all-history 5-second windows, then a trailing rolling."""
    return _rolling_by(spark, tables_dir, "isp", None, width)


def rolling_by_probe(spark: SparkSession, tables_dir: str, width: str = "10min") -> DataFrame:
    """Per probe (MAC address): all-history 5-second windows, then a trailing rolling.

    One probe holds about a tenth of the rows; its series is cut into time
    blocks by :func:`netgauge.operators.rolling`, so it spreads over tasks.
    """
    return _rolling_by(spark, tables_dir, "mac_addr", "interface.macAddr", width)


def _keyed_windows_sql(key: str) -> str:
    return f"""
windows AS (
  SELECT {key}, to_timestamp((epoch_us("timestamp") // 5000000) * 5)::TIMESTAMP AS window_start,
         avg(download_Mbytes) AS avg_download_speed, avg(upload_Mbytes) AS avg_upload_speed,
         count(id)::BIGINT AS count_of_test
  FROM curated WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
"""


def _keyed_rolling_sql(key: str) -> str:
    return CURATED_SQL + "," + _keyed_windows_sql(key) + f"""
SELECT {key}, window_start,
  avg(avg_download_speed) OVER w AS avg_download_speed,
  avg(avg_upload_speed) OVER w AS avg_upload_speed,
  sum(count_of_test) OVER w ::BIGINT AS count_of_test
FROM windows
WINDOW w AS (PARTITION BY {key} ORDER BY window_start
             RANGE BETWEEN INTERVAL 599999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""


ROLLING_BY_ISP_SQL = _keyed_rolling_sql("isp")
ROLLING_BY_PROBE_SQL = _keyed_rolling_sql("mac_addr")


def approx_speed_percentiles_by_weekday(spark: SparkSession, tables_dir: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of download and upload megabytes per weekday.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), whose rank
    error is at most ``1 / accuracy`` of the group size, so the sketches
    combine across partitions instead of sorting each day's rows.
    """
    cur = curated_measurements(spark, tables_dir).where(F.col("dayofweek").isNotNull())
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = cur.groupBy("dayofweek").agg(
        F.percentile_approx("download_Mbytes", q, accuracy).alias("_d"),
        F.percentile_approx("upload_Mbytes", q, accuracy).alias("_u"),
    )
    return agg.select(
        "dayofweek",
        F.col("_d")[0].alias("p50_download"),
        F.col("_d")[1].alias("p90_download"),
        F.col("_u")[0].alias("p50_upload"),
        F.col("_u")[1].alias("p90_upload"),
    )


def approx_distinct_probes_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct probe interfaces (MAC addresses) per day.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across partitions;
    ``rsd`` is the relative standard deviation of the estimate.
    """
    cur = curated_measurements(spark, tables_dir, {"mac_addr": "interface.macAddr"})
    return (
        cur.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("mac_addr", rsd).alias("approx_probes"))
    )


# Exact counterparts of the two estimates, to check them against.
EXACT_DISTINCT_PROBES_BY_DAY_SQL = CURATED_SQL + (
    "SELECT date, count(DISTINCT mac_addr)::BIGINT AS exact_probes FROM curated "
    "WHERE date IS NOT NULL GROUP BY date"
)


def ping_quality_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping quality per test server host: tests with ping statistics, mean
    latency and jitter, lowest low and highest high (ms).

    Rows without ping statistics are left out; hosts compare exactly.
    """
    raw = raw_measurements(spark, tables_dir).where(F.col("ping").isNotNull())
    return raw.groupBy(F.col("server.host").alias("server_host")).agg(
        F.count(F.lit(1)).alias("tests"),
        F.avg("ping.latency").alias("avg_latency_ms"),
        F.avg("ping.jitter").alias("avg_jitter_ms"),
        F.min("ping.low").alias("min_low_ms"),
        F.max("ping.high").alias("max_high_ms"),
    )


PING_QUALITY_BY_SERVER_SQL = """
SELECT "server".host AS server_host, count(*)::BIGINT AS tests,
       avg(ping.latency) AS avg_latency_ms, avg(ping.jitter) AS avg_jitter_ms,
       min(ping.low) AS min_low_ms, max(ping.high) AS max_high_ms
FROM speed_tests WHERE ping IS NOT NULL GROUP BY 1
"""


def vpn_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe (MAC address): how often a test's external address differs
    from the probe's usual one, and how that lines up with the VPN flag.

    The usual address is the probe's most frequent non-NULL external
    address (ties go to the smallest).  Counts are over tests with a non-NULL
    external address: ``tests``, ``changed_tests`` (address differs from the
    usual one), ``vpn_tests`` (flagged VPN) and ``changed_without_vpn``
    (differs but not flagged), which points at VPN use the flag misses.
    Address counts are aggregated per (probe, address) first, so the probe
    holding a tenth of the rows reaches the shuffle pre-aggregated.
    """
    raw = raw_measurements(spark, tables_dir)
    tests = raw.select(
        F.col("interface.macAddr").alias("mac_addr"),
        F.col("interface.externalIp").alias("ip"),
        F.coalesce(F.col("interface.isVpn"), F.lit(False)).alias("vpn"),
    ).where(F.col("ip").isNotNull())
    flagged = F.col("vpn").cast("long")
    per_ip = tests.groupBy("mac_addr", "ip").agg(F.count(F.lit(1)).alias("n"), F.sum(flagged).alias("v"))
    totals = per_ip.groupBy("mac_addr").agg(
        F.min(F.struct((-F.col("n")).alias("order"), "ip", "n", "v")).alias("usual"),
        F.sum("n").alias("tests"), F.sum("v").alias("vpn_tests"),
    )
    changed = F.col("tests") - F.col("usual.n")
    return totals.select(
        "mac_addr", F.col("usual.ip").alias("usual_ip"), "tests", changed.alias("changed_tests"), "vpn_tests",
        (changed - (F.col("vpn_tests") - F.col("usual.v"))).alias("changed_without_vpn"),
    )


VPN_ADDRESS_CHANGES_SQL = """
WITH t AS (
  SELECT interface.macAddr AS mac_addr, interface.externalIp AS ip, coalesce(interface.isVpn, false) AS vpn
  FROM speed_tests WHERE interface.externalIp IS NOT NULL
),
per_ip AS (SELECT mac_addr, ip, count(*) AS n FROM t GROUP BY ALL),
usual AS (
  SELECT mac_addr, ip AS usual_ip FROM (
    SELECT *, row_number() OVER (PARTITION BY mac_addr ORDER BY n DESC, ip) AS rk FROM per_ip)
  WHERE rk = 1
)
SELECT t.mac_addr, u.usual_ip, count(*)::BIGINT AS tests,
       count(*) FILTER (WHERE t.ip <> u.usual_ip)::BIGINT AS changed_tests,
       count(*) FILTER (WHERE t.vpn)::BIGINT AS vpn_tests,
       count(*) FILTER (WHERE t.ip <> u.usual_ip AND NOT t.vpn)::BIGINT AS changed_without_vpn
FROM t JOIN usual u ON t.mac_addr IS NOT DISTINCT FROM u.mac_addr
GROUP BY 1, 2
"""
