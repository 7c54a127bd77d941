"""Calendar partition columns and session ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month", "date")


def with_calendar_columns(df: DataFrame, ts: str = "purchaseTime") -> DataFrame:
    """Add ``year``, ``month`` and ``date`` (day of month) of a timestamp column.

    All three are null when the timestamp is null.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(t).cast("int"),
            "month": F.month(t).cast("int"),
            "date": F.dayofmonth(t).cast("int"),
        }
    )


def session_id(user: Column | str, seq: Column | str) -> Column:
    """Session id ``<user>#<n>`` for the user's n-th app open.

    Ids are derived from the data, so recomputing a partition after a lost
    executor, or re-running the job, produces the same ids.
    """
    user = F.col(user) if isinstance(user, str) else user
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.concat_ws("#", user, seq.cast("string"))
