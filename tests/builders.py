"""Small input tables built inside tests.

All rows here are made up for the tests: user, event and purchase ids,
campaigns and channels are invented values in the shape of the real feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources import schemas

DAY = "2021-07-26"


def t(clock: str, day: str = DAY) -> str:
    return f"{day} {clock}"


def open_(user, event, when, campaign=None, channel=None, text=None):
    """An app_open row; attribute text built like the app writes it."""
    if text is None:
        parts = []
        if campaign is not None:
            parts.append(f"'campaign_id': {campaign}")
        if channel is not None:
            parts.append(f"'channel_id': '{channel}'")
        text = "{" + ", ".join(parts) + "}" if parts else None
    return (user, event, "app_open", when, text, None)


def buy(user, event, when, purchase):
    return (user, event, "purchase", when, f"{{'purchase_id': '{purchase}'}}", None)


def close(user, event, when):
    return (user, event, "app_close", when, None, None)


def clicks(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_CLICKSTREAM)


def billing(spark: SparkSession, rows) -> DataFrame:
    """Rows of (purchaseId, purchaseTime text, billingCost, isConfirmed[, arrived_at])."""
    full = [tuple(r) + (None,) * (5 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_PURCHASES)


def projection_rows(spark: SparkSession, rows) -> DataFrame:
    """Stored projection rows (purchaseId, billingCost, isConfirmed, sessionId, campaignId, channelId)."""
    import datetime as dt

    stamp = dt.datetime(2021, 7, 26, 8, 0, 0)
    full = [(p, stamp, c, ok, s, camp, ch, 2021, 7, 26) for p, c, ok, s, camp, ch in rows]
    return spark.createDataFrame(full, schemas.STORED_PROJECTION)
