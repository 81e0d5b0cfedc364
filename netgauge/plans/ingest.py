"""Batch ingestion, backfill and export jobs.

The landed result files and the JSON Lines exports are given as tables that
hold each file's path, landing time and full text.  These jobs read them in
one batch with the same semantics as the file readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import curate
from netgauge.schema import WIDE_RAW_SCHEMA
from netgauge.session import run_folder, use_utc
from netgauge.sources.json_docs import parse_documents, parse_json_lines
from netgauge.sources.sinks import append_table, export_json_lines as _export, read_export
from netgauge.sources.tables import load_table, scan_fresh, spread


def landing_rows(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw rows of every landed file, each read as one JSON document.

    ``partitions`` deals the files out first (see :func:`netgauge.sources.tables.spread`).
    """
    use_utc(spark)
    return parse_documents(spread(load_table(spark, tables_dir, "landing_files"), partitions))


def replay_rows(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw rows of every JSON Lines export file, one per line."""
    use_utc(spark)
    return parse_json_lines(spread(load_table(spark, tables_dir, "replay_files"), partitions))


def backfill_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the raw and curated tables in one batch.

    Landed documents and replay exports are read once, unioned with every
    repeat kept, appended to the raw table, curated and appended to the
    curated table.  ``target`` is the folder holding both tables (a fresh run
    folder by default).  Returns the curated table as written.
    """
    target = target or run_folder(spark, "backfill")
    raw = landing_rows(spark, tables_dir).unionByName(replay_rows(spark, tables_dir))
    append_table(raw, f"{target}/raw_measurements")
    written = spark.read.parquet(f"{target}/raw_measurements")
    append_table(curate(written), f"{target}/curated_measurements")
    return spark.read.parquet(f"{target}/curated_measurements")


def ingest_in_full(spark: SparkSession, tables_dir: str, raw_table: str) -> DataFrame:
    """Append the landed files to a raw table with all fields that producers write.

    ``raw_table`` is a folder of Parquet files that may hold rows of the nine declared
    columns.  They stay as they are: a file lacks the new fields, which read as NULL,
    and readers that ask for the nine columns get them from all files.  Nothing has
    to be rewritten, and a repeated call changes nothing.

    Returns the whole table under the wider schema.
    """
    use_utc(spark)
    files = load_table(spark, tables_dir, "landing_files")
    append_table(parse_documents(files, schema=WIDE_RAW_SCHEMA), raw_table, name="landed-in-full")
    return scan_fresh(spark, raw_table, schema=WIDE_RAW_SCHEMA)


def widen_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widen a copy of the raw table ``speed_tests`` and ingest the landed files in full."""
    use_utc(spark)
    raw_table = run_folder(spark, "widen") + "/raw_measurements"
    append_table(load_table(spark, tables_dir, "speed_tests"), raw_table, name="history")
    return ingest_in_full(spark, tables_dir, raw_table)


def export_json_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export the raw table as JSON Lines and read the folder back.

    The rows read back equal the raw table as a multiset.
    """
    use_utc(spark)
    target = target or (run_folder(spark, "export") + "/speed_tests_jsonl")
    _export(load_table(spark, tables_dir, "speed_tests"), target)
    return read_export(spark, target)
