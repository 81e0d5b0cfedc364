"""Schemas of the measurement tables.

The raw schema is fixed and declared: nine top-level fields and 27 leaves, all
nullable.  It is never inferred, and fields outside it are ignored on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The declared raw measurement document, as a speed-test client writes it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(
            "download",
            T.StructType(
                [
                    T.StructField("bandwidth", T.LongType()),  # bytes per second
                    T.StructField("bytes", T.LongType()),  # bytes moved
                    T.StructField("elapsed", T.LongType()),  # milliseconds
                ]
            ),
        ),
        T.StructField(
            "upload",
            T.StructType(
                [
                    T.StructField("bandwidth", T.LongType()),
                    T.StructField("bytes", T.LongType()),
                    T.StructField("elapsed", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "ping",
            T.StructType(
                [
                    T.StructField("jitter", T.DoubleType()),
                    T.StructField("latency", T.DoubleType()),
                    T.StructField("low", T.DoubleType()),
                    T.StructField("high", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "server",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("location", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("host", T.StringType()),
                    T.StructField("port", T.LongType()),
                    T.StructField("ip", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("url", T.StringType()),
                    T.StructField("persisted", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("timestamp", T.StringType()),  # event time as the producer wrote it
        T.StructField(
            "interface",
            T.StructType(
                [
                    T.StructField("internalIp", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("macAddr", T.StringType()),
                    T.StructField("isVpn", T.BooleanType()),
                    T.StructField("externalIp", T.StringType()),
                ]
            ),
        ),
        T.StructField("isp", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Struct-valued top-level fields of the raw document.
RAW_STRUCTS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StructType)]


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = prefix + field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


# (dotted path, Spark type) of the 27 declared leaves.
RAW_LEAVES = _leaves(RAW_SCHEMA)

# What clients write beyond the declared document, by the struct it belongs to.
_LATENCY = T.StructType([T.StructField(name, T.DoubleType()) for name in ("iqm", "low", "high", "jitter")])
FURTHER_FIELDS = {
    "download": [T.StructField("latency", _LATENCY)],
    "upload": [T.StructField("latency", _LATENCY)],
    "server": [T.StructField("id", T.LongType())],
    "": [T.StructField("packetLoss", T.DoubleType()), T.StructField("level", T.StringType()), T.StructField("message", T.StringType())],
}

# The raw document with those fields.  Tables of either width read as the other.
WIDE_RAW_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StructType([*f.dataType.fields, *FURTHER_FIELDS[f.name]]) if f.name in FURTHER_FIELDS else f.dataType)
        for f in RAW_SCHEMA.fields
    ]
    + FURTHER_FIELDS[""]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("isp", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("part_of_the_day", T.StringType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("download_Mbytes", T.DoubleType()),
        T.StructField("upload_Mbytes", T.DoubleType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# The metric triple every summary returns.
METRIC_COLUMNS = ["avg_download_speed", "avg_upload_speed", "count_of_test"]
