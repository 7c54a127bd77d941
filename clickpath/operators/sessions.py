"""Sessionization of the clickstream.

A session runs from one ``app_open`` to the same user's next open; there is
no inactivity timeout and closes do not end it.  Each user's events are
ordered by event time, opens before other events of the same second, then by
event id (then by attribute text, so even the order of re-delivered copies is
fixed).  The n-th open of a user starts session ``<user>#<n>``; events before
a user's first open belong to no session (``seq`` 0).

Events whose user or time is missing, or whose type is not one of the listed
names (case and spaces matter), are not used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import attribute, decode_attributes
from clickpath.functions.calendar import session_id
from clickpath.functions.times import parse_event_time
from clickpath.operators.scan import ordered_scan, time_chunk

# Sort key of a user's events.
ORDER = ("eventTime", "typeRank", "eventId", "attributesText")


def order_columns() -> list:
    return [F.col(c) for c in ORDER]


def used_events(
    raw_clicks: DataFrame,
    event_types: tuple[str, ...] = (config.APP_OPEN, config.PURCHASE),
) -> DataFrame:
    """Events used by attribution, from raw clickstream rows.

    Keeps rows with a user, a readable time and one of ``event_types``
    (exact text).  The type and user filters run on the raw columns, so they
    reach the Parquet scan.  Attribute text stays undecoded here: decoding
    is done by :func:`with_attributes` after the rows are shuffled, and only
    for the rows that need it.

    Columns: userId, eventId, eventType, eventTime, attributesText,
    typeRank, isOpen.
    """
    rows = raw_clicks.where(
        F.col("userId").isNotNull() & F.col("eventType").isin(*event_types)
    ).select(
        "userId",
        "eventId",
        "eventType",
        parse_event_time("eventTime").alias("eventTime"),
        F.col("attributes").alias("attributesText"),
    )
    return rows.where(F.col("eventTime").isNotNull()).select(
        "*",
        F.when(F.col("eventType") == config.APP_OPEN, 0).otherwise(1).alias("typeRank"),
        (F.col("eventType") == config.APP_OPEN).alias("isOpen"),
    )


def with_attributes(
    df: DataFrame,
    text: str = "attributesText",
    decode: Callable[[Column | str], Column] = decode_attributes,
) -> DataFrame:
    """Decode attribute text once and add attributes, campaignId, channelId, purchaseId."""
    decoded = df.withColumn("attributes", decode(text))
    return decoded.withColumns(
        {
            "campaignId": attribute("attributes", config.CAMPAIGN_ID),
            "channelId": attribute("attributes", config.CHANNEL_ID),
            "purchaseId": attribute("attributes", config.PURCHASE_ID),
        }
    )


def assign_sessions(
    events: DataFrame,
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
    with_position: bool = False,
    opens: Column | None = None,
) -> DataFrame:
    """Add each event's session to :func:`used_events` rows.

    Adds ``seq`` (the user's opens up to and including the event, 0 before
    the first open), ``sessionId`` (``<user>#<seq>``, null when ``seq`` is 0)
    and ``open``: the session's open as a struct (openAttributes text,
    openTime, openEventId), null before the first open.  Use
    :func:`with_open_attributes` to decode the open's campaign and channel.
    With ``with_position`` also adds ``position``, the event's 1-based place
    in the user's order.  ``opens`` says how many opens a row stands for, if an
    open may stand for earlier ones too.

    The scan is split into time chunks of ``chunk_seconds`` per user, so a
    user with a huge history is processed by many tasks.
    """
    open_info = F.when(
        F.col("isOpen"),
        F.struct(
            F.col("attributesText").alias("openAttributes"),
            F.col("eventTime").alias("openTime"),
            F.col("eventId").alias("openEventId"),
        ),
    )
    scanned = ordered_scan(
        events,
        key=["userId"],
        order=order_columns(),
        chunk=time_chunk("eventTime", chunk_seconds),
        sums={
            "seq": F.col("isOpen").cast("long") if opens is None else opens,
            **({"position": F.lit(1).cast("long")} if with_position else {}),
        },
        lasts={"open": open_info},
    )
    return scanned.withColumn(
        "sessionId", F.when(F.col("seq") > 0, session_id("userId", "seq"))
    )


def with_open_attributes(
    sessions: DataFrame, decode: Callable[[Column | str], Column] = decode_attributes
) -> DataFrame:
    """Add openCampaignId and openChannelId, decoded from the session's open.

    A session's campaign and channel always come from its own open, null when
    that open has none (never from an earlier open).
    """
    decoded = sessions.withColumn("openMap", decode(F.col("open.openAttributes")))
    return decoded.withColumns(
        {
            "openCampaignId": attribute("openMap", config.CAMPAIGN_ID),
            "openChannelId": attribute("openMap", config.CHANNEL_ID),
        }
    ).drop("openMap")


def session_assignment(raw_clicks: DataFrame, chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The session of every used open and purchase event, repeats kept.

    Columns: userId, eventId, eventType, eventTime, seq, sessionId.
    """
    return assign_sessions(used_events(raw_clicks), chunk_seconds).select(
        "userId", "eventId", "eventType", "eventTime", "seq", "sessionId"
    )


def purchase_event_attribution(
    raw_clicks: DataFrame, chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Campaign and channel of every purchase event's session, before joining billing.

    One row per used purchase event that follows an open, repeats kept.
    Columns: purchaseId, sessionId, campaignId, channelId.
    """
    sessions = assign_sessions(used_events(raw_clicks), chunk_seconds)
    purchases = sessions.where(~F.col("isOpen") & (F.col("seq") > 0))
    return with_open_attributes(with_attributes(purchases)).select(
        "purchaseId",
        "sessionId",
        F.col("openCampaignId").alias("campaignId"),
        F.col("openChannelId").alias("channelId"),
    )
