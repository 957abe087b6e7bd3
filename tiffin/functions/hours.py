"""Opening hours: free text to intervals of the day, and whether a time falls inside.

Accepted forms, as found in the restaurants table:

- ``"10:00-22:00"``: 24-hour clock; an end at or before the start runs past
  midnight (``"18:00-02:00"``); ``"24:00"`` as an end is midnight.
- ``"11:00 AM - 11:00 PM"``: 12-hour clock with AM/PM on each side.
- ``"12:00-15:00, 19:00-23:30"``: several ranges separated by commas.
- ``"24 hours"``: open all day.

Anything else, or null, gives null: the hours are unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANGE = r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\s*-\s*(\d{1,2}):(\d{2})\s*([AaPp][Mm])?\z"
ALL_DAY = "24 hours"
DAY = 86400


def _clock(hour: Column, minute: Column, meridiem: Column) -> Column:
    """Seconds after midnight; null when the clock reading is impossible."""
    h, m, ampm = hour.cast("int"), minute.cast("int"), F.upper(meridiem)
    twelve = (h % 12 + F.when(ampm == "PM", 12).otherwise(0)) * 3600 + m * 60
    plain = h * 3600 + m * 60
    valid_12 = (h >= 1) & (h <= 12) & (m < 60)
    valid_24 = ((h < 24) & (m < 60)) | ((h == 24) & (m == 0))
    return F.when(ampm == "", F.when(valid_24, plain)).otherwise(F.when(valid_12, twelve))


def opening_intervals(text: Column | str) -> Column:
    """``array<struct<start:int, end:int>>`` of open ranges in seconds, or null when not understood."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, ",")

    def to_interval(part: Column) -> Column:
        p = F.trim(part)

        def group(i: int) -> Column:
            return F.regexp_extract(p, _RANGE, i)

        ok = p.rlike(_RANGE)
        start = _clock(group(1), group(2), group(3))
        end = _clock(group(4), group(5), group(6))
        return F.when(ok & start.isNotNull() & end.isNotNull(),
                      F.struct(start.alias("start"), end.alias("end")))

    intervals = F.transform(parts, to_interval)
    understood = F.forall(intervals, lambda i: i.isNotNull())
    return (F.when(F.lower(F.trim(text)) == ALL_DAY, F.array(F.struct(F.lit(0).alias("start"),
                                                                        F.lit(DAY).alias("end"))))
            .when(understood, intervals))


def is_open(intervals: Column | str, seconds: Column | str) -> Column:
    """True when ``seconds`` after midnight falls in one of the intervals; null for unknown hours."""
    intervals = F.col(intervals) if isinstance(intervals, str) else intervals
    t = F.col(seconds) if isinstance(seconds, str) else seconds

    def inside(i: Column) -> Column:
        s, e = i["start"], i["end"]
        return F.when(s < e, (t >= s) & (t < e)).otherwise((t >= s) | (t < e))

    return F.exists(intervals, inside)
