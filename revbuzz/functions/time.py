"""Date and time column functions that do not depend on the session time zone.

Day labels are computed from epoch microseconds, so a job gives the same days
whatever spark.sql.session.timeZone the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def written_date(c: Column | str) -> Column:
    """The date written in the first ten characters (yyyy-MM-dd), no zone conversion.

    Null if those characters are not a valid calendar date.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def submission_instant(c: Column | str) -> Column:
    """Instant of an ISO 8601 time with milliseconds and an offset or Z."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})$"),
                  F.try_to_timestamp(s, F.lit(ISO_MILLIS_OFFSET)))


def local_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone `tz` (daylight saving applied)."""
    t = _col(ts)
    if tz.upper() != "UTC":
        t = F.from_utc_timestamp(t, tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    return local_day(ts, "UTC")


def day_label(ts: Column | str, tz: str = "UTC") -> Column:
    """yyyy-MM-dd label of an instant's date in `tz`."""
    return F.date_format(local_day(ts, tz), "yyyy-MM-dd")


def epoch_ms_day(ms: Column | str, tz: str = "UTC") -> Column:
    """yyyy-MM-dd label of an epoch-milliseconds instant in `tz`."""
    return day_label(F.timestamp_millis(_col(ms)), tz)


def week_monday(d: Column | str) -> Column:
    """Monday of the ISO week holding date `d`."""
    return F.date_trunc("week", _col(d)).cast("date")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from `start` to `end`, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
