"""Summaries: the metric triple per key, weekday names, 5-second windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netgauge.operators.durations import interval_text

# Day-of-week numbers (1 = Sunday) with Spanish and English names.
DAY_NAMES = [
    (1, "Domingo", "Sunday"),
    (2, "Lunes", "Monday"),
    (3, "Martes", "Tuesday"),
    (4, "Miércoles", "Wednesday"),
    (5, "Jueves", "Thursday"),
    (6, "Viernes", "Friday"),
    (7, "Sábado", "Saturday"),
]

_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("esp", T.StringType()),
        T.StructField("eng", T.StringType()),
    ]
)


def _keys(keys: str | Column | Sequence[str | Column] | None) -> list:
    if keys is None:
        return []
    if isinstance(keys, (str, Column)):
        return [keys]
    return list(keys)


def metric_aggregates(download: str = "download_Mbytes", upload: str = "upload_Mbytes",
                      id_col: str = "id") -> list[Column]:
    """Mean download, mean upload (NULLs ignored) and the count of non-NULL ids."""
    return [
        F.avg(download).alias("avg_download_speed"),
        F.avg(upload).alias("avg_upload_speed"),
        F.count(id_col).alias("count_of_test"),
    ]


def summarize_by(curated: DataFrame, keys, download: str = "download_Mbytes",
                 upload: str = "upload_Mbytes", id_col: str = "id") -> DataFrame:
    """The metric triple per key combination.

    NULL is a key value of its own.  ``count_of_test`` counts rows with a
    non-NULL id, so repeated rows and repeated ids each count, and a row
    without an id moves the means but not the count.  The aggregation is
    partial on the map side, so a key holding a large share of the rows
    does not concentrate raw rows in one task.
    """
    return curated.groupBy(*_keys(keys)).agg(*metric_aggregates(download, upload, id_col))


def weekday_names(spark: SparkSession) -> DataFrame:
    """Seven rows: ``dayofweek`` (1 = Sunday), Spanish ``esp``, English ``eng``.

    Built as a SQL ``VALUES`` relation, so it is planned as a local table.
    """
    values = ", ".join(f"({n}, '{esp}', '{eng}')" for n, esp, eng in DAY_NAMES)
    names = spark.sql(f"SELECT * FROM VALUES {values} AS names(dayofweek, esp, eng)")
    return names.select(*[names[f.name].cast(f.dataType).alias(f.name) for f in _NAMES_SCHEMA.fields])


def with_day_names(summary: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Left-join the day names on ``dayofweek``; the NULL day keeps NULL names.

    The names table has exactly seven rows, so it is broadcast.
    """
    spark = spark or summary.sparkSession
    return summary.join(F.broadcast(weekday_names(spark)), "dayofweek", "left")


def weekday_summary(curated: DataFrame, keys=(), download: str = "download_Mbytes",
                    upload: str = "upload_Mbytes") -> DataFrame:
    """All-history profile per day of week (and optional extra keys), with names.

    One row per key combination and day present, the NULL day (rows without
    an event time) included with NULL names.
    """
    keys = _keys(keys)
    summary = summarize_by(curated, [*keys, "dayofweek"], download, upload)
    return with_day_names(summary).select(
        *keys, "dayofweek", "avg_download_speed", "avg_upload_speed", "count_of_test", "esp", "eng"
    )


def tumbling_windows(curated: DataFrame, width: str | int = "5s", keys=(),
                     time_col: str = "timestamp") -> DataFrame:
    """The metric triple per epoch-aligned event-time window ``[start, end)``.

    Rows without an event time are left out, and only non-empty windows
    appear.  Works on batch and streaming DataFrames.
    """
    keys = _keys(keys)
    grouped = (
        curated.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.window(time_col, interval_text(width)).alias("window"))
        .agg(*metric_aggregates())
    )
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_download_speed",
        "avg_upload_speed",
        "count_of_test",
    )
