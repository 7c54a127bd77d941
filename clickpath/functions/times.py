"""Time parsing for the raw tables.

Raw times are text written as ``yyyy-MM-dd HH:mm:ss`` wall clock (UTC).  The
loaders are lenient the way the original batch jobs were: single-digit fields
are accepted, anything after the seconds (``.250``, a zone suffix) is ignored,
and text that is not a real date gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date-time accepted by the loaders: year, month, day, hour, minute,
# second, where all but the year may have one digit.
DATETIME_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"


def parse_event_time(text: Column | str) -> Column:
    """Parse raw time text to a timestamp with whole seconds; null when unreadable.

    Impossible dates such as ``2023-11-31`` and text without a leading
    date-time (``n/a``, epoch numbers, ISO ``T`` forms) give null.  The
    leading date-time is cut out with a regular expression and converted
    with Spark's built-in string-to-timestamp cast, which accepts one- or
    two-digit fields and checks the calendar; it is several times cheaper
    than a pattern-based formatter.
    """
    text = F.col(text) if isinstance(text, str) else text
    prefix = F.regexp_extract(text, DATETIME_PREFIX, 1)
    return prefix.try_cast("timestamp")


def truncate_to_second(ts: Column | str) -> Column:
    """Drop sub-second digits of a timestamp, keeping the timestamp type."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as a long (whole seconds)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts.cast("timestamp"))


def week_start(ts_or_date: Column | str) -> Column:
    """The Monday on or before the calendar date of a timestamp or date."""
    c = F.col(ts_or_date) if isinstance(ts_or_date, str) else ts_or_date
    return F.date_trunc("week", c).cast("date")
