"""Durations written as text, e.g. ``"30s"``, ``"5min"``, ``"2 minutes"``."""

from __future__ import annotations

import re

_UNITS = {
    "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
}

# Widths that mean "skip this step".
NONE_WIDTHS = (None, "", "raw", "none")


def seconds(width: str | int | float) -> int:
    """Whole seconds of a duration given as a number of seconds or as text."""
    if isinstance(width, (int, float)):
        return int(width)
    m = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", width)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a duration: {width!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def is_none(width) -> bool:
    return width in NONE_WIDTHS or (isinstance(width, str) and width.strip().lower() in NONE_WIDTHS)


def interval_text(width: str | int | float) -> str:
    """Duration as Spark interval text, e.g. ``"30 seconds"``."""
    return f"{seconds(width)} seconds"
