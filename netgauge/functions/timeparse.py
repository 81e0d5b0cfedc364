"""Event-time parsing and calendar parts.

Producers write the event time as ISO-8601 text.  Accepted: a date and a time
joined by ``T`` or a space, an optional fraction of a second and an optional
``Z`` or ``+HH:MM``/``-HH:MM`` offset; no offset means UTC.  Anything else,
an impossible date or time, or NULL converts to NULL instead of failing the
job.  Calendar parts are taken in the session time zone, which the jobs pin
to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event-time text.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """ISO-8601 text -> TIMESTAMP (an instant), NULL when the text is not valid.

    A text without an offset is read as UTC whatever the session zone is.
    Once the text has the accepted shape, an offset is either a final ``Z``
    or a sign six characters from the end, so plain string tests find it
    without a second regular expression.
    """
    t = _col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of an instant."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def time_text(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of an instant."""
    return F.date_format(_col(ts), "HH:mm:ss")


def day_of_week(ts: Column | str) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_col(ts)).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day, hour, minute and second of an instant, as ints."""
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
        "minute": F.minute(t).cast("int"),
        "second": F.second(t).cast("int"),
    }


def part_of_day(hour: Column | str) -> Column:
    """Hours 5-11 Morning, 12-16 Afternoon, 17-20 Evening; anything else Night.

    A NULL hour (no event time) is Night as well.
    """
    h = _col(hour)
    return (
        F.when((h >= 5) & (h < 12), F.lit("Morning"))
        .when((h >= 12) & (h < 17), F.lit("Afternoon"))
        .when((h >= 17) & (h < 21), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )
