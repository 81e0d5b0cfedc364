"""Column expressions used across the library.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from netgauge.functions.measures import (
    capped_ratio,
    fill_zero,
    megabytes,
    quality_band,
    target_delta,
)
from netgauge.functions.timeparse import (
    ISO_EVENT_TIME,
    calendar_parts,
    date_text,
    day_of_week,
    event_time,
    part_of_day,
    time_text,
)

__all__ = [
    "ISO_EVENT_TIME",
    "calendar_parts",
    "capped_ratio",
    "date_text",
    "day_of_week",
    "event_time",
    "fill_zero",
    "megabytes",
    "part_of_day",
    "quality_band",
    "target_delta",
    "time_text",
]
