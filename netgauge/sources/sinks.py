"""Sinks: JSON Lines export, table appends and whole-table snapshots."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from netgauge.schema import RAW_SCHEMA
from netgauge.sources.json_docs import read_json_lines_folder
from netgauge.sources.tables import file_exists, file_system, is_path


def export_json_lines(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write raw measurements as UTF-8 JSON Lines files, one object per row.

    NULL fields are left out and nested columns stay nested objects, so the
    files replay through the JSON Lines reader into the same rows (an
    all-NULL row is written as ``{}``).  Doubles are written in their
    shortest exact form and text byte for byte.  JSON has no NaN or infinity: they are
    written as text, which reads as NULL under the declared schema.
    """
    (
        raw.select(*[c.name for c in RAW_SCHEMA.fields])
        .write.mode(mode)
        .option("ignoreNullFields", True)
        .option("encoding", "UTF-8")
        .option("compression", "none")
        .json(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder back, one record per line."""
    return read_json_lines_folder(spark, path)


def ensure_namespace(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the namespace of a ``namespace.table`` name when it is missing."""
    parts = table.split(".")
    if len(parts) < 2:
        return
    ns = ".".join(parts[:-1])
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> str:
    """Replace a table's contents with ``df``; return the folder written.

    Each replacement is a folder of its own, so readers of the one before aren't
    disturbed.  A path gets it as a subfolder, from which
    :func:`netgauge.sources.tables.scan_fresh` picks the newest complete one.  A
    catalog table keeps its versions beside the other tables of its namespace and
    is pointed at the new one.
    """
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}"
    if is_path(table):
        df.write.format(fmt).save(f"{table}/{version}")
        return f"{table}/{version}"
    ensure_namespace(spark, table)
    namespace, _, name = table.rpartition(".")
    described = spark.sql(f"DESCRIBE NAMESPACE {namespace or 'default'}").collect()
    home = next(r[1] for r in described if r[0] == "Location")
    folder = f"{home.rstrip('/')}/{name}_versions/{version}"
    df.write.format(fmt).save(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source=fmt, schema=df.schema)
    return folder


def remove_versions(spark: SparkSession, folders: list[str], keep: int) -> None:
    """Remove all but the newest ``keep`` of the versions that this run wrote."""
    while len(folders) > keep:
        fs, where = file_system(spark, folders.pop(0))
        fs.delete(where, True)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    if is_path(table):
        return table.rstrip("/")
    described = spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    return next(r.data_type for r in described if r.col_name == "Location").rstrip("/")


def append_once(df: DataFrame, table: str, name: str, fmt: str = "parquet") -> str | None:
    """Append rows to a table of files under a name that counts once.

    Returns the name's log folder if this call made it.

    Any number of streams and batch jobs may append to one table at the same time,
    each under names of its own.  The rows are first written out of readers' sight,
    under ``_written``, and their files then moved into the table one by one.  A
    call that repeats one that was stopped moves the files that are left, and one
    that repeats a finished call does nothing, so no row is lost or doubled.
    """
    spark = df.sparkSession
    folder = table_folder(spark, table)
    if file_exists(spark, f"{folder}/_spark_metadata"):
        raise ValueError(f"{folder} has a log of Spark's file sink, which hides the files of other writers; append to a new table")
    log = f"{folder}/_written/{name}"
    fs, where = file_system(spark, log)
    tries = [str(s.getPath()) for s in fs.listStatus(where)] if fs.exists(where) else []
    whole = [t for t in tries if file_exists(spark, f"{t}/_SUCCESS")]
    made = log if not tries else None
    if not whole:
        whole = [f"{log}/{uuid.uuid4().hex}"]
        df.write.format(fmt).save(whole[0])
    for status in fs.listStatus(file_system(spark, whole[0])[1]):
        file = status.getPath().getName()
        if not file.startswith(("_", ".")) and not fs.rename(status.getPath(), file_system(spark, f"{folder}/{file}")[1]):
            raise OSError(f"{status.getPath()} can't be moved into {folder}")
    if not is_path(table):
        spark.catalog.refreshTable(table)
    return made


def append_table(df: DataFrame, table: str, fmt: str = "parquet", name: str | None = None) -> None:
    """Append ``df`` to a table (a catalog name or a path), also while others write to it.

    With ``name`` the rows are appended once, however often the job is repeated.
    """
    ensure_table(df.sparkSession, table, df.schema, fmt=fmt)
    append_once(df, table, name or f"load-{uuid.uuid4().hex}", fmt)


def ensure_table(spark: SparkSession, table: str, schema, location: str | None = None, fmt: str = "parquet") -> None:
    """Create an empty table of files with ``schema`` when it is missing; a path only gets its folder."""
    if is_path(table):
        fs, where = file_system(spark, table)
        fs.mkdirs(where)
        return
    ensure_namespace(spark, table, location)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source=fmt, schema=schema)
