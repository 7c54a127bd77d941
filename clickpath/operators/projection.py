"""Purchase attribution: the projection.

Two attribution rules are offered:

* session level (:func:`purchase_projection`): each purchase event is credited
  to the campaign and channel of the open that began its session;
* user level (:func:`purchase_projection_by_user`): each user's events are
  merged into one attribute set, giving at most one purchase id and one
  campaign and channel per user.

Either way, attribution rows are joined to billing rows on the purchase id.
The join is an inner equi-join: null or unmatched ids drop out and repeated
ids on either side multiply, so a purchase re-listed by billing is counted
again.  Both inputs grow with the data, so the join is left to the planner
(adaptive execution picks broadcast only when a side is measured small, and
splits skewed partitions).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import decode_attributes
from clickpath.functions.calendar import session_id
from clickpath.operators.sessions import (
    ORDER,
    assign_sessions,
    used_events,
    with_attributes,
    with_open_attributes,
)
from clickpath.sources.readers import type_purchases
from clickpath.sources.schemas import PROJECTION_COLUMNS

ORPHAN_RULES = ("drop", "keep", "first_as_open")


def join_purchases(
    attributions: DataFrame, purchases: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Join attribution rows (purchaseId, sessionId, campaignId, channelId) to typed purchases.

    ``keep`` names further columns of the attribution rows to carry along.
    """
    billing = purchases.select("purchaseId", "purchaseTime", "billingCost", "isConfirmed")
    return attributions.join(billing, on="purchaseId", how="inner").select(*PROJECTION_COLUMNS, *keep)


def session_attributions(
    raw_clicks: DataFrame,
    orphans: str = "drop",
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
    decode: Callable[[Column | str], Column] = decode_attributes,
) -> DataFrame:
    """Attribution rows of purchase events under the session-level rule.

    Columns: userId, eventTime, purchaseId, sessionId, campaignId, channelId.

    ``orphans`` decides purchase events that come before the user's first open:

    * ``"drop"``: they are left out;
    * ``"keep"``: they are kept with null session, campaign and channel;
    * ``"first_as_open"``: the historical behaviour.  They form one session
      with the empty id; its first event is taken for the session's open and
      yields no row, and later purchases take campaign and channel from that
      first event's attributes.

    ``decode`` turns attribute text into a map.
    """
    if orphans not in ORPHAN_RULES:
        raise ValueError(f"orphans must be one of {ORPHAN_RULES}")
    events = used_events(raw_clicks)
    sessions = assign_sessions(events, chunk_seconds, with_position=orphans == "first_as_open")
    purchases = with_attributes(sessions.where(~F.col("isOpen")), decode=decode)
    attributed = with_open_attributes(purchases.where(F.col("seq") > 0), decode).select(
        "userId",
        "eventTime",
        "purchaseId",
        "sessionId",
        F.col("openCampaignId").alias("campaignId"),
        F.col("openChannelId").alias("channelId"),
    )
    if orphans == "drop":
        return attributed
    early = purchases.where(F.col("seq") == 0)
    if orphans == "keep":
        return attributed.unionByName(
            early.select(
                "userId",
                "eventTime",
                "purchaseId",
                F.lit(None).cast("string").alias("sessionId"),
                F.lit(None).cast("string").alias("campaignId"),
                F.lit(None).cast("string").alias("channelId"),
            )
        )
    # first_as_open: the user's very first used event (position 1, a purchase
    # here) heads the empty session and yields no row; the others take its
    # campaign and channel.
    head = early.where(F.col("position") == 1).select(
        "userId",
        F.col("campaignId").alias("headCampaignId"),
        F.col("channelId").alias("headChannelId"),
    )
    orphan_rows = (
        early.where(F.col("position") > 1)
        .join(head, on="userId", how="inner")
        .select(
            "userId",
            "eventTime",
            "purchaseId",
            F.lit("").alias("sessionId"),
            F.col("headCampaignId").alias("campaignId"),
            F.col("headChannelId").alias("channelId"),
        )
    )
    return attributed.unionByName(orphan_rows)


def purchase_projection(
    raw_clicks: DataFrame,
    raw_purchases: DataFrame,
    orphans: str = "drop",
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
    keep_user: bool = False,
    decode: Callable[[Column | str], Column] = decode_attributes,
) -> DataFrame:
    """Session-level attribution projection from raw clickstream and billing rows.

    One row per purchase event and billing row with equal purchase ids.
    ``purchaseTime`` is the billing row's parsed time.  See
    :func:`session_attributions` for ``orphans`` and ``decode``.  With ``keep_user`` the
    purchasing user is kept as a last column.
    """
    attributions = session_attributions(raw_clicks, orphans, chunk_seconds, decode)
    keep = ("userId",) if keep_user else ()
    return join_purchases(attributions, type_purchases(raw_purchases), keep)


def merged_user_attributes(events: DataFrame) -> DataFrame:
    """Per user, the last value of each attribution key over the user's events in order.

    Null maps add nothing.  Computed with an ordinary grouped aggregate, which
    Spark pre-aggregates on each executor before the shuffle, so a user with
    a huge history costs one row per task.
    Columns: userId, purchaseId, campaignId, channelId.
    """
    keys = {
        "purchaseId": config.PURCHASE_ID,
        "campaignId": config.CAMPAIGN_ID,
        "channelId": config.CHANNEL_ID,
    }
    # Time, opens first, event id; the value itself breaks any remaining tie,
    # so the (possibly long) attribute text stays out of the aggregate buffers.
    order = [F.col(c) for c in ORDER if c != "attributesText"]
    aggs = []
    for out, key in keys.items():
        value = F.try_element_at(F.col("attributes"), F.lit(key))
        has_key = F.coalesce(F.map_contains_key(F.col("attributes"), F.lit(key)), F.lit(False))
        latest = F.max(F.when(has_key, F.struct(*order, value.alias("value"))))
        aggs.append(latest["value"].alias(out))
    return events.groupBy("userId").agg(*aggs)


def user_attributions(
    raw_clicks: DataFrame, decode: Callable[[Column | str], Column] = decode_attributes
) -> DataFrame:
    """Attribution rows under the user-level rule: at most one purchase id per user.

    ``sessionId`` is ``<user>#all``; the campaign may come from an open that
    happened after the purchase.
    """
    merged = merged_user_attributes(with_attributes(used_events(raw_clicks), decode=decode))
    return merged.where(F.col("purchaseId").isNotNull()).select(
        "userId",
        "purchaseId",
        session_id("userId", F.lit("all")).alias("sessionId"),
        "campaignId",
        "channelId",
    )


def purchase_projection_by_user(
    raw_clicks: DataFrame,
    raw_purchases: DataFrame,
    decode: Callable[[Column | str], Column] = decode_attributes,
) -> DataFrame:
    """User-level attribution projection from raw clickstream and billing rows."""
    return join_purchases(user_attributions(raw_clicks, decode), type_purchases(raw_purchases))
