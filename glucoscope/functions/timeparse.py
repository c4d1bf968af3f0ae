"""Device date and time text to zone-less timestamps.

Pumps and sensors write local device time as two text fields, a date and
hour:minute:second, with or without leading zeros depending on the export
style. Dates are month/day/year unless the caller names another format. The
parse yields null for anything that is not a real calendar date and time, so
callers can quarantine such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: By format: the separator, the places of year, month and day, and the whole pattern.
DATE_FORMATS = {
    "month_first": ("/", (2, 0, 1), r"^\d{1,2}/\d{1,2}/\d{4}$"),
    "day_first": ("/", (2, 1, 0), r"^\d{1,2}/\d{1,2}/\d{4}$"),
    "iso": ("-", (0, 1, 2), r"^\d{4}-\d{1,2}-\d{1,2}$"),
}
TIME_PATTERN = r"^\d{1,2}:\d{1,2}:[0-5]?\d$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(text: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0, 1 or 2) of three ``sep``-separated fields, as an int."""
    if index == 0:
        part = F.substring_index(text, sep, 1)
    elif index == 1:
        part = F.substring_index(F.substring_index(text, sep, 2), sep, -1)
    else:
        part = F.substring_index(text, sep, -1)
    return part.cast("int")


def device_timestamp(date_col: str | Column, time_col: str | Column, date_format: str = "month_first") -> Column:
    """``timestamp_ntz`` from date text in one of ``DATE_FORMATS`` and H:m:s text; null when either does not parse.

    The patterns guarantee three digit fields on each side, so the fields are
    cut with ``substring_index``, which is cheaper per row than a regex split.
    """
    d, t = _col(date_col), _col(time_col)
    separator, places, pattern = DATE_FORMATS[date_format]
    parsed = F.try_make_timestamp_ntz(
        *[_field(d, separator, place) for place in places],
        _field(t, ":", 0), _field(t, ":", 1), _field(t, ":", 2),
    )
    return F.when(d.rlike(pattern) & t.rlike(TIME_PATTERN), parsed)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL null, so comparisons such as ``g > 180`` stay false for it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` for zone-less timestamps."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )
