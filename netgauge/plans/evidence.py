"""Tables of trusted and of quarantined measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators.evidence import judged_measurements, with_providers
from netgauge.session import run_folder, use_utc
from netgauge.sources.sinks import replace_table
from netgauge.sources.tables import load_table, scan_fresh


def build_trusted_tables(raw: DataFrame, folder: str, start, end) -> None:
    """Write the tables ``trusted`` and ``quarantined`` into a folder.

    Each distinct raw row goes to exactly one: a clean one to ``trusted``, under its
    provider's one name, any other to ``quarantined`` with the reason and all its raw
    columns.  ``start`` and ``end`` bound the times that a right clock can give.
    """
    # Read twice below: once for the names, once for the rows.
    replace_table(judged_measurements(raw, start, end), f"{folder}/judged")
    judged = scan_fresh(raw.sparkSession, f"{folder}/judged")
    values = ["id", "mac_addr", "timestamp", "download_Mbytes", "upload_Mbytes"]
    replace_table(with_providers(judged.where("reason is null")).select(*values, "provider"), f"{folder}/trusted")
    # Raw and curated times share a name, so the raw columns stay together.
    replace_table(judged.where("reason is not null").select("reason", *values, "raw"), f"{folder}/quarantined")


def trusted_measurements(spark: SparkSession, tables_dir: str, start="2026-06-01 00:00:00", end="2026-06-29 00:00:00") -> DataFrame:
    """Judge all raw measurements, write both tables and return them as one, with the reason."""
    use_utc(spark)
    folder = run_folder(spark, "evidence")
    build_trusted_tables(load_table(spark, tables_dir, "speed_tests"), folder, start, end)
    columns = ["id", "mac_addr", "provider", "timestamp", "download_Mbytes", "upload_Mbytes", "reason"]
    trusted = scan_fresh(spark, f"{folder}/trusted").withColumn("reason", F.lit(None).cast("string"))
    apart = scan_fresh(spark, f"{folder}/quarantined").withColumn("provider", F.lit(None).cast("string"))
    return trusted.select(*columns).union(apart.select(*columns))


# DuckDB: the same rows.
TRUSTED_MEASUREMENTS_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM speed_tests),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
    END AS ts
  FROM rows
),
judged AS (
  SELECT "result".id AS id, "interface".macAddr AS mac_addr, ts AS "timestamp",
    "download".bytes / 1e6 AS download_Mbytes, "upload".bytes / 1e6 AS upload_Mbytes,
    nullif(regexp_replace(nfc_normalize(isp), '^\s+|\s+$', '', 'g'), '') AS tidy,
    CASE WHEN coalesce("download"::VARCHAR, "upload"::VARCHAR, "ping"::VARCHAR, "server"::VARCHAR, "result"::VARCHAR,
                       rows."timestamp", "interface"::VARCHAR, isp, "type") IS NULL THEN 'unreadable'
         WHEN "type" IS DISTINCT FROM 'result' THEN 'not a result'
         WHEN ts IS NULL THEN 'no time'
         WHEN ts < TIMESTAMP '2026-06-01' OR ts > TIMESTAMP '2026-06-29' THEN 'clock error'
         WHEN "download".bytes IS NULL AND "upload".bytes IS NULL THEN 'no speed' END AS reason
  FROM parsed AS rows
),
counted AS (SELECT tidy, lower(tidy) AS one, count(*) AS n FROM judged WHERE reason IS NULL AND tidy IS NOT NULL GROUP BY 1),
named AS (SELECT one, tidy AS provider FROM counted QUALIFY row_number() OVER (PARTITION BY one ORDER BY n DESC, encode(tidy)) = 1)
SELECT id, mac_addr, CASE WHEN reason IS NULL THEN provider END AS provider, "timestamp", download_Mbytes, upload_Mbytes, reason
FROM judged LEFT JOIN named ON lower(tidy) = one
"""
