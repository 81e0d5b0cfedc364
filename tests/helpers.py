"""Small builders for hand-made test rows."""

from __future__ import annotations

import inspect
from functools import partial

from pyspark.sql import SparkSession

from netgauge.schema import RAW_SCHEMA


def raw_rows(spark: SparkSession, rows):
    """Raw measurement rows from (id, time text, download bytes, upload bytes) tuples."""
    data = []
    for rid, text, down, up in rows:
        data.append((
            None if down is None else (None, down, None),
            None if up is None else (None, up, None),
            None,
            None,
            None if rid is None else (rid, None, None),
            text,
            None,
            "Example Net",
            "result",
        ))
    return spark.createDataFrame(data, RAW_SCHEMA)


# The close of the month that the test tables hold.
AS_OF = "2026-06-29 00:00:00"


def at_close(job):
    """The job looking back from AS_OF, if it looks back at all."""
    return partial(job, as_of=AS_OF) if "as_of" in inspect.signature(job).parameters else job
