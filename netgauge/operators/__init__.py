"""DataFrame -> DataFrame operators.

Each operator is a plain function with no I/O, so it serves batch DataFrames
and streaming DataFrames alike where Spark allows it.
"""

from netgauge.operators.curate import curate
from netgauge.operators.series import (
    latest_n,
    recent,
    resample,
    rolling,
    trend,
    trend_settings,
)
from netgauge.operators.summaries import (
    summarize_by,
    tumbling_windows,
    weekday_names,
    weekday_summary,
    with_day_names,
)

__all__ = [
    "curate",
    "latest_n",
    "recent",
    "resample",
    "rolling",
    "summarize_by",
    "trend",
    "trend_settings",
    "tumbling_windows",
    "weekday_names",
    "weekday_summary",
    "with_day_names",
]
