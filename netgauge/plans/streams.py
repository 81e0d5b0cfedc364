"""Streaming jobs run to completion over a folder of tables.

Each job starts the streaming queries it needs with their own checkpoints in
a fresh run folder, processes everything available (upstream query first),
stops, and returns the table it keeps.  The ``speed_tests`` table is the raw
table these streams read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netgauge.schema import CURATED_SCHEMA
from netgauge.session import run_folder, use_utc
from netgauge.sources.sinks import ensure_table
from netgauge.sources.tables import scan_fresh
from netgauge.streaming import (
    drain,
    latest_revisions,
    start_bounded_recent_windows,
    start_curation,
    start_recent_windows,
    start_weekday_summary,
)

# A pattern, as streams read a single file only by one; it fits a folder of part files too.
RAW_TABLE = "speed_tests.parque[t]"


def _curation(spark: SparkSession, tables_dir: str, run: str):
    curated = f"{run}/curated_measurements"
    ensure_table(spark, curated, CURATED_SCHEMA)
    query = start_curation(spark, f"{tables_dir}/{RAW_TABLE}", curated, f"{run}/checkpoints/curated_logs")
    return curated, query


def curate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into the curated table and return the curated rows."""
    use_utc(spark)
    run = run_folder(spark, "curate")
    curated, query = _curation(spark, tables_dir, run)
    drain([query])
    return spark.read.schema(CURATED_SCHEMA).parquet(curated)


def recent_windows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stream curation and the recent-window aggregate; return the recent table."""
    use_utc(spark)
    run = run_folder(spark, "recent")
    curated, curation = _curation(spark, tables_dir, run)
    table = f"{run}/last_hour_windows"
    windows = start_recent_windows(spark, curated, table, f"{run}/checkpoints/last_hour_windows", as_of=as_of)
    drain([curation, windows])
    return scan_fresh(spark, table)


def recent_windows_by_isp(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stream the recent windows formed separately per provider; return that table."""
    use_utc(spark)
    run = run_folder(spark, "recent-isp")
    curated, curation = _curation(spark, tables_dir, run)
    table = f"{run}/last_hour_windows_by_isp"
    windows = start_recent_windows(spark, curated, table, f"{run}/checkpoints/last_hour_windows_by_isp",
                                   as_of=as_of, keys=["isp"], name="last_hour_windows_by_isp_stream")
    drain([curation, windows])
    return scan_fresh(spark, table)


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream curation and the running weekday aggregate; return the weekday table."""
    use_utc(spark)
    run = run_folder(spark, "weekday")
    curated, curation = _curation(spark, tables_dir, run)
    table = f"{run}/day_of_week"
    summary = start_weekday_summary(spark, curated, table, f"{run}/checkpoints/day_of_week")
    drain([curation, summary])
    return scan_fresh(spark, table)


def bounded_state_windows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recent windows kept with bounded state; the latest revision of each window."""
    use_utc(spark)
    run = run_folder(spark, "bounded")
    curated, curation = _curation(spark, tables_dir, run)
    revisions = f"{run}/window_revisions"
    windows = start_bounded_recent_windows(spark, curated, revisions, f"{run}/checkpoints/window_revisions",
                                           as_of=as_of)
    drain([curation, windows])
    return latest_revisions(spark, revisions)
