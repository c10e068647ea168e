"""Event time parsing for the log's ``requestdate`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# requestdate counts only in exactly this shape, with ASCII digits.
EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parts(text: Column) -> list[Column]:
    """Year, month, day, hour, minute and second of ``yyyy-MM-dd HH:mm:ss`` text."""
    return [F.substring(text, pos, length).cast("int") for pos, length in
            ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]


def event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, NULL for anything else.

    Read with no time zone.  Text that has the shape but names no real time
    (month 13, 30 February, hour 24) is NULL as well.
    """
    y, mo, d, h, mi, sec = _parts(text)
    made = F.try_make_timestamp_ntz(y, mo, d, h, mi, sec.cast("decimal(16,6)"))
    # make_timestamp would roll second 60 over into the next minute.
    return F.when(text.rlike(EVENT_TIME_SHAPE) & (sec < 60), made)


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970 to a TIMESTAMP_NTZ, whatever the session zone and its daylight-saving changes."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts))


def from_epoch_seconds(seconds: Column) -> Column:
    """The TIMESTAMP_NTZ that lies ``seconds`` after 1970 began."""
    start = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return start + F.make_dt_interval(F.floor(seconds / 86_400).cast("int"), F.lit(0), F.lit(0),
                                      F.pmod(seconds, F.lit(86_400)).cast("decimal(18,6)"))


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, without passing through a time zone.

    ``date_trunc`` returns a session-zone timestamp, which would shift wall
    clock hours (and break around daylight-saving changes) when the session
    zone is not UTC.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0).cast("decimal(16,6)"))


def event_hour(text: Column) -> Column:
    """Event time truncated to the hour (TIMESTAMP_NTZ) or NULL.

    Built from the same text fields as the event time (shared by common
    subexpression elimination) rather than by taking the time apart again.
    """
    y, mo, d, h, _, _ = _parts(text)
    start = F.make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(event_time(text).isNotNull(), start)


def event_date(text: Column) -> Column:
    """Event date or NULL."""
    return F.to_date(event_time(text))


def file_hour(file_name: Column) -> Column:
    """Start of the hour named by a raw log file path ``.../yyyy-MM-dd/HH/...``."""
    day = F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/[^/]*$", 1)
    hour = F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/[^/]*$", 2)
    return event_time(F.concat(day, F.lit(" "), hour, F.lit(":00:00")))
