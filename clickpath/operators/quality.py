"""Ingestion quality: validation, quarantine, de-duplication and status upserts.

Raw clickstream rows are valid when they have a user, a readable event time
and one of the five event types (exact text).  Invalid rows are kept aside
with the first reason they fail.  Valid rows are de-duplicated by event id,
keeping the earliest-arrived copy; billing rows are merged into one current
row per purchase id, later loads replacing earlier ones.

De-duplication is an ordinary grouped minimum over a struct whose field
order is the preference order, so the choice never depends on input order or
partitioning and Spark pre-aggregates copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import decode_attributes
from clickpath.functions.times import parse_event_time

RAW_CLICK_COLUMNS = ("userId", "eventId", "eventType", "eventTime", "attributes", "arrived_at")


def rejection_reason() -> F.Column:
    """The first check a raw clickstream row fails, or null when it is valid."""
    return (
        F.when(F.col("userId").isNull(), F.lit("null_user"))
        .when(parse_event_time("eventTime").isNull(), F.lit("bad_time"))
        .when(~F.coalesce(F.col("eventType").isin(*config.EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
    )


def quarantined_events(raw_clicks: DataFrame) -> DataFrame:
    """Raw rows that ingestion rejects, unchanged, with the first failing reason."""
    return (
        raw_clicks.select(*RAW_CLICK_COLUMNS, rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_events(raw_clicks: DataFrame) -> DataFrame:
    """Raw rows that pass validation, unchanged."""
    return raw_clicks.select(*RAW_CLICK_COLUMNS).where(rejection_reason().isNull())


def first_arrivals(raw_clicks: DataFrame) -> DataFrame:
    """One raw row per eventId: the earliest-arrived copy.

    Remaining ties go to the row smallest by userId, eventType, eventTime
    text, then attributes text, nulls first.
    """
    best = F.min(F.struct(*[F.col(c) for c in ("arrived_at", "userId", "eventType", "eventTime", "attributes")]))
    return raw_clicks.groupBy("eventId").agg(best.alias("row")).select(
        F.col("row.userId").alias("userId"),
        "eventId",
        F.col("row.eventType").alias("eventType"),
        F.col("row.eventTime").alias("eventTime"),
        F.col("row.attributes").alias("attributes"),
        F.col("row.arrived_at").alias("arrived_at"),
    )


def clean_events(raw_clicks: DataFrame) -> DataFrame:
    """Validated, de-duplicated and decoded clickstream rows with their event day.

    Columns: userId, eventId, eventType, eventTime (timestamp), attributes
    (map, null when malformed), arrived_at, event_date.
    """
    deduped = first_arrivals(valid_events(raw_clicks))
    typed = deduped.select(
        "userId",
        "eventId",
        "eventType",
        parse_event_time("eventTime").alias("eventTime"),
        decode_attributes("attributes").alias("attributes"),
        "arrived_at",
    )
    return typed.withColumn("event_date", F.to_date("eventTime"))


PURCHASE_COLUMNS = ("purchaseId", "purchaseTime", "billingCost", "isConfirmed", "arrived_at")


def current_raw_purchases(raw_purchases: DataFrame) -> DataFrame:
    """The winning raw billing row per purchase id (raw time text kept).

    The latest ``arrived_at`` wins; on a tie a confirmed row beats an
    unconfirmed one, which beats a null flag, then the larger cost (nulls
    last), then the smaller purchase time text (nulls last).  Applying the
    same rows again, or in another order, gives the same result.
    """
    rank_flag = F.when(F.col("isConfirmed"), 2).when(~F.col("isConfirmed"), 1).otherwise(0)
    preference = F.struct(
        (-F.unix_micros("arrived_at")).alias("late_first"),
        (-rank_flag).alias("confirmed_first"),
        F.coalesce(-F.col("billingCost"), F.lit(float("inf"))).alias("costly_first"),
        F.col("purchaseTime").isNull().alias("time_missing"),
        *[F.col(c) for c in PURCHASE_COLUMNS],
    )
    best = (
        raw_purchases.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(F.min(preference).alias("row"))
    )
    return best.select(*[F.col(f"row.{c}").alias(c) for c in PURCHASE_COLUMNS])


def current_purchases(raw_purchases: DataFrame) -> DataFrame:
    """One current row per purchase id, later loads replacing earlier ones.

    See :func:`current_raw_purchases` for the rule.
    Columns: purchaseId, purchaseTime (parsed), billingCost, isConfirmed, arrived_at.
    """
    return current_raw_purchases(raw_purchases).select(
        "purchaseId",
        parse_event_time("purchaseTime").alias("purchaseTime"),
        "billingCost",
        "isConfirmed",
        "arrived_at",
    )
