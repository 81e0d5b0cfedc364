"""Curation: raw nested measurements -> one flat row per measurement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.functions import (
    calendar_parts,
    date_text,
    day_of_week,
    event_time,
    megabytes,
    part_of_day,
    time_text,
)


def curated_columns(raw_time: Column | None = None) -> list[Column]:
    """The 15 curated columns as expressions over the raw columns."""
    ts = event_time(raw_time if raw_time is not None else F.col("timestamp"))
    parts = calendar_parts(ts)
    return [
        F.col("result.id").alias("id"),
        F.col("isp"),
        ts.alias("timestamp"),
        date_text(ts).alias("date"),
        time_text(ts).alias("time"),
        *[expr.alias(name) for name, expr in parts.items()],
        part_of_day(parts["hour"]).alias("part_of_the_day"),
        day_of_week(ts).alias("dayofweek"),
        megabytes(F.col("download.bytes")).alias("download_Mbytes"),
        megabytes(F.col("upload.bytes")).alias("upload_Mbytes"),
    ]


def curate(raw: DataFrame, extra: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Flatten raw measurements into the curated table.

    One row per input row; nothing is dropped or de-duplicated.  ``id`` is
    ``result.id`` and ``isp`` is kept exactly as reported.  The event time is
    parsed from its text (NULL when invalid) and split into date and time text,
    calendar parts, part of day and day of week (1 = Sunday), all in UTC.
    Download and upload volumes are converted from bytes to megabytes.

    ``extra`` adds columns of the raw row under new names, for example
    ``{"mac_addr": "interface.macAddr"}``, so keyed reports can group by them.
    Only the raw leaves that are used are read from a columnar source.
    """
    cols = curated_columns()
    for name, expr in (extra or {}).items():
        cols.append((F.col(expr) if isinstance(expr, str) else expr).alias(name))
    return raw.select(*cols)
