"""Date and time expressions.

All warehouse times are wall-clock values without a zone (TIMESTAMP_NTZ), so
every expression here avoids the session time zone: nothing is shifted, and
the results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_STAMP_FORMAT = "yyyy_MM_dd"


def calendar_date(ts: Column | str) -> Column:
    """The calendar day of an NTZ timestamp as written (23:59:59.999999 stays
    on its day, 00:00:00 starts the next)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def whole_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of an NTZ wall-clock value, with
    the fraction dropped; independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.datediff(F.to_date(c), _epoch_date()).cast("long") * 86400
        + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    )


# Epoch seconds of the first and last instant with a four-digit year.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def epoch_to_utc_ntz(seconds: Column | str) -> Column:
    """Whole epoch seconds as the UTC wall-clock NTZ timestamp; NULL outside the
    years 1 to 9999 (milliseconds taken for seconds, for one)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor(s / 86400).cast("int")
    at = _epoch_ntz() + F.make_dt_interval(days=days, secs=(s - days.cast("long") * 86400).cast("decimal(18,6)"))
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), at)


def epoch_to_datetime(seconds: Column | str, zone: str = "UTC") -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' wall-clock time in ``zone``."""
    utc = epoch_to_utc_ntz(seconds)
    local = utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.date_format(local, WALL_CLOCK_FORMAT)


def full_hour(ts: str) -> Column:
    """The start of the clock hour of an NTZ timestamp, whatever the session zone."""
    return F.col(ts) - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), F.col(ts)))


def day_stamp(ts: Column | str) -> Column:
    """The 'yyyy_MM_dd' day stamp of an NTZ timestamp, used to name daily files."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, DAY_STAMP_FORMAT)


def epoch_day_stamp(seconds: Column | str) -> Column:
    """The UTC day stamp 'yyyy_MM_dd' of epoch seconds."""
    return day_stamp(epoch_to_utc_ntz(seconds))


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket that holds an NTZ timestamp."""
    return F.floor(whole_epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")
