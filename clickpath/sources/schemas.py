"""Schemas of the raw inputs, the projection and the metric outputs."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw clickstream rows as delivered (times are text).  ``arrived_at`` is the
# load time of the row's file; files from the original CSV feed lack it.
RAW_CLICKSTREAM = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventTime", StringType()),
        StructField("attributes", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Column order of the clickstream CSV feed (CSV binds columns by position).
CLICKSTREAM_CSV = StructType(RAW_CLICKSTREAM.fields[:5])

# Raw billing rows as delivered.
RAW_PURCHASES = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", StringType()),
        StructField("billingCost", DoubleType()),
        StructField("isConfirmed", BooleanType()),
        StructField("arrived_at", TimestampType()),
    ]
)

PURCHASES_CSV = StructType(RAW_PURCHASES.fields[:4])

# Typed clickstream.
CLICKSTREAM = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

# Typed purchases.
PURCHASES = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DoubleType()),
        StructField("isConfirmed", BooleanType()),
    ]
)

# The attribution projection: one row per attributed purchase.
PROJECTION = StructType(
    PURCHASES.fields
    + [
        StructField("sessionId", StringType()),
        StructField("campaignId", StringType()),
        StructField("channelId", StringType()),
    ]
)
PROJECTION_COLUMNS = tuple(f.name for f in PROJECTION.fields)

# The projection as stored: partitioned by year, month and day of month.
STORED_PROJECTION = StructType(
    PROJECTION.fields
    + [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("date", IntegerType()),
    ]
)
STORED_PROJECTION_COLUMNS = tuple(f.name for f in STORED_PROJECTION.fields)

TOP_CAMPAIGNS = StructType(
    [StructField("campaignId", StringType()), StructField("revenue", DoubleType())]
)

TOP_CHANNELS = StructType(
    [StructField("campaignId", StringType()), StructField("channelId", StringType())]
)
