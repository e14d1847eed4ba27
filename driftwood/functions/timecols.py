"""Time expressions: UTC hours, hourly bucket names and access-log times.

Hours and bucket names are computed from epoch microseconds, so they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Folder name format of hourly buckets: yyyy-MM-dd--HH (UTC).
BUCKET_FORMAT = "yyyy-MM-dd--HH"


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hour_bucket(ts: Column) -> Column:
    """The UTC hour of a timestamp as ``yyyy-MM-dd--HH``."""
    micros = F.unix_micros(ts)
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # Exact integer division: the numerator is a whole number of days.
    day = F.date_from_unix_date(((micros - in_day) / _MICROS_PER_DAY).cast("int"))
    hour = ((in_day - F.pmod(in_day, F.lit(_MICROS_PER_HOUR))) / _MICROS_PER_HOUR).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"),
                    F.lpad(hour.cast("string"), 2, "0"))


def parse_access_time(text: Column) -> Column:
    """An access-log time as a timestamp, or null.

    After trimming spaces the text is ``yyyy-MM-dd HH:mm:ss`` in UTC,
    optionally followed by `` +0000``, or whole epoch seconds.
    """
    trimmed = F.trim(text)
    wall = F.regexp_extract(trimmed, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})( \+0000)?\z", 1)
    from_wall = F.when(wall != "", F.try_to_timestamp(
        F.concat(wall, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
    seconds = F.when(trimmed.rlike(r"\A[0-9]{1,12}\z"), trimmed.try_cast("bigint"))
    from_epoch = F.when(seconds.isNotNull(), F.timestamp_seconds(seconds))
    return F.coalesce(from_wall, from_epoch)
