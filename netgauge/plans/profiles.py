"""The weekday table as a series of published versions.

Each version adds one day's files to the sums of the version before, so a day
costs as much as its own files, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import curate
from netgauge.operators.summaries import _keys, with_day_names
from netgauge.session import run_folder, use_utc
from netgauge.sources.json_docs import parse_documents
from netgauge.sources.sinks import append_table, replace_table
from netgauge.sources.tables import load_table, scan_fresh, table_exists

SUMS = ["downloads", "n_downloads", "uploads", "n_uploads", "n"]
STATE = "dayofweek int, downloads double, n_downloads long, uploads double, n_uploads long, n long, version date"


def weekday_sums(curated: DataFrame, keys=()) -> DataFrame:
    """Sums and counts per weekday, which add up over any parts of the rows."""
    return curated.groupBy(*_keys(keys), "dayofweek").agg(
        F.sum("download_Mbytes").alias("downloads"), F.count("download_Mbytes").alias("n_downloads"),
        F.sum("upload_Mbytes").alias("uploads"), F.count("upload_Mbytes").alias("n_uploads"), F.count("id").alias("n"))


def publish_weekday_version(spark: SparkSession, table: str, version: dt.date, new: DataFrame) -> None:
    """Replace the weekday table with a version that also counts ``new``, the sums of one more day.

    The sums so far are kept in ``<table>_sums``, with the last version they hold.
    Versions come in date order; publishing the last one again, as after a stop,
    changes nothing, nor does an earlier one.  Reads that have begun keep the version
    that they opened.
    """
    state = f"{table}_sums"
    sums = scan_fresh(spark, state) if table_exists(spark, state) else spark.createDataFrame([], STATE)
    published = sums.agg(F.max("version")).first()[0]
    if published is None or published < version:
        both = sums.drop("version").unionByName(new.select("dayofweek", *SUMS))
        total = both.groupBy("dayofweek").agg(*(F.sum(c).alias(c) for c in SUMS))
        replace_table(total.withColumn("version", F.lit(version)), state)
        sums = scan_fresh(spark, state)
    elif published > version:
        return
    means = sums.select("dayofweek", F.try_divide("downloads", "n_downloads").alias("avg_download_speed"),
                        F.try_divide("uploads", "n_uploads").alias("avg_upload_speed"), F.col("n").alias("count_of_test"))
    replace_table(with_day_names(means, spark), table)


def weekday_profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a version of the weekday table for each day on which files landed.

    Returns what readers get who open each version while it is the newest and fetch
    its rows after all replacements.
    """
    use_utc(spark)
    run = run_folder(spark, "profiles")
    files = load_table(spark, tables_dir, "landing_files").withColumn("landed", F.to_date("modified"))
    append_table(weekday_sums(curate(parse_documents(files, keep=["landed"]), {"landed": "landed"}), ["landed"]), f"{run}/daily")
    daily = spark.read.parquet(f"{run}/daily")
    opened = []
    for day in sorted(r.landed for r in files.select("landed").distinct().collect()):
        publish_weekday_version(spark, f"{run}/day_of_week", day, daily.where(F.col("landed") == F.lit(day)))
        opened.append(scan_fresh(spark, f"{run}/day_of_week").select(F.lit(day).alias("version_date"), "*"))
    columns = ["version_date", "dayofweek", "avg_download_speed", "avg_upload_speed", "count_of_test", "esp", "eng"]
    result = spark.createDataFrame([], "version_date date, dayofweek int, avg_download_speed double, avg_upload_speed double, "
                                       "count_of_test long, esp string, eng string")
    for version in opened:
        result = result.union(version.select(*columns))
    return result
