"""Table loading.

Tables are Parquet.  A folder of tables holds one ``<name>.parquet`` per
table; reads go through ``spark.read`` so filters and column selections reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def is_path(table: str) -> bool:
    """Whether a table is named by its folder; otherwise it is a catalog name."""
    return "/" in table or ":" in table


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object of a folder in any store that Spark reaches."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def latest_version(spark: SparkSession, table: str) -> str:
    """The folder of a replaced table's newest complete contents."""
    fs, where = file_system(spark, table)
    found = sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory()) if fs.exists(where) else []
    for name in reversed(found):
        if name.startswith("v") and file_exists(spark, f"{table}/{name}/_SUCCESS"):
            return f"{table}/{name}"
    return table


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, where = file_system(spark, path)
    return fs.exists(where)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether a catalog table, or the folder of a path, is there."""
    return file_exists(spark, table) if is_path(table) else spark.catalog.tableExists(table)


def scan_fresh(spark: SparkSession, table: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Current contents of a table, never served from cached file listings.

    ``table`` is a catalog name or a path.  Of a path that is replaced again and
    again (:func:`netgauge.sources.sinks.replace_table`), the newest complete
    version is read; a read that has begun keeps its version.  ``fmt`` is the file
    format of a path; ``schema`` reads it as that, with missing columns NULL.
    """
    if is_path(table):
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.format(fmt).load(latest_version(spark, table))
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows out evenly over ``partitions`` tasks before heavy work on each row.

    Worth its exchange for a table stored as few Parquet row groups, which few
    tasks would read and parse.  By default rows stay where they are read.
    """
    return df.repartition(partitions) if partitions else df
