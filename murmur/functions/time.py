"""Time helpers; the session time zone is UTC (see murmur.session.use_utc)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record time format of the feed: whole seconds with a +0000 offset.
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
RECORD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+0000$"


def hour_of(c: Column) -> Column:
    return F.date_trunc("hour", c)


def utc_time_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+0000`` of a timestamp, in UTC."""
    return F.concat(F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss"), F.lit("+0000"))


def parse_record_time(c: Column) -> Column:
    """Parse the feed's record time; null when it does not match exactly."""
    return F.when(c.rlike(RECORD_TIME_PATTERN), F.try_to_timestamp(c, F.lit(RECORD_TIME_FORMAT)))
