"""Continuously maintained session-level attribution.

Clickstream and billing rows arrive as files, late rows included.  A late
open can split a session and a late billing row can complete a join, so the
projection of a user may change with every arrival.  Each micro-batch:

1. lands its rows, of the clickstream opens and purchases only, under a folder named after the batch (a replay
   rewrites the same folder, so landing is idempotent), clickstream rows
   typed and bucketed by user, billing rows and a purchase-id -> user index
   bucketed by purchase id;
2. finds the users whose earlier purchases may change: users with an event no
   later than their last one, and users whose earlier purchase events carry a
   newly billed purchase id (read from the index buckets of the new ids only);
3. scans the whole landed history of those users (only their user buckets are
   read).  All others continue from what earlier batches left of them, their
   number of opens and last open, so only their new events are scanned;
4. joins the purchases found to the billing rows of their purchase ids and
   replaces, in the projection table partitioned by day and user bucket, only
   the partitions that get or lose rows.  The new partitions are staged whole
   first; a batch that was stopped while it replaced them only finishes that.

Arrivals only add rows, so a purchase never leaves its day and every touched
partition keeps at least one row; overwriting exactly those partitions is
enough.
The result after all rows have arrived equals the batch projection over the
whole tables, whatever the batch boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clickpath import config
from clickpath.functions.attributes import attribute, decode_attributes
from clickpath.functions.calendar import PARTITION_COLUMNS, with_calendar_columns
from clickpath.operators.metrics import top_campaigns
from clickpath.operators.projection import join_purchases
from clickpath.operators.sessions import assign_sessions, used_events, with_open_attributes
from clickpath.sources import schemas
from clickpath.sources.readers import type_purchases
from clickpath.sources.writers import create_marker, path_exists
from clickpath.streaming.sources import latest_version, write_version

EVENT_COLUMNS = schemas.RAW_CLICKSTREAM.fieldNames()
PURCHASE_COLUMNS = schemas.RAW_PURCHASES.fieldNames()
TABLE_COLUMNS = [*schemas.STORED_PROJECTION_COLUMNS, "userId"]
TABLE_SCHEMA = StructType([*schemas.STORED_PROJECTION.fields, StructField("userId", StringType())])
TABLE_SCHEMA_WITH_BUCKET = StructType([*TABLE_SCHEMA.fields, StructField("ub", IntegerType())])
# Empty file in a staged copy whose partitions all reached the table.
PUBLISHED = "_PUBLISHED"
INDEX_SCHEMA = StructType([StructField("purchaseId", StringType()), StructField("userId", StringType())])
# Landed clickstream rows: typed, purchases with their purchase id.
LANDED_EVENTS = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("attributesText", StringType()),
        StructField("typeRank", IntegerType()),
        StructField("isOpen", BooleanType()),
        StructField("purchaseId", StringType()),
    ]
)
# What is left of a user's events: the time of the last one, the number of opens and the last open.
USERS = (
    "userId string, lastTime timestamp, opens long, "
    "open struct<eventTime: timestamp, eventId: string, attributesText: string>"
)


def arrivals(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One stream of both inputs, tagged by ``kind``, with only the events that attribution uses."""
    used = F.col("userId").isNotNull() & F.col("eventType").isin(config.APP_OPEN, config.PURCHASE)
    tagged_events = events.where(used).select(F.lit("event").alias("kind"), *EVENT_COLUMNS)
    tagged_purchases = purchases.select(
        F.lit("purchase").alias("kind"),
        *[F.col(c).alias(f"p_{c}") for c in PURCHASE_COLUMNS if c != "arrived_at"],
        F.col("arrived_at"),
    )
    return tagged_events.unionByName(tagged_purchases, allowMissingColumns=True)


def _bucket(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class ProjectionMaintainer:
    """``foreachBatch`` handler keeping a day-partitioned projection table current.

    Landed clickstream rows are partitioned by a bucket of the user id,
    billing rows and a purchase-id -> user index by a bucket of the purchase
    id, and the table by day and user bucket.  Each batch collects only the
    bucket numbers it needs (at most ``buckets`` values) and reads or
    rewrites only those partitions, so a small late batch touches a small
    part of the history.  Size ``buckets`` (landing) and ``table_buckets``
    to the data: more buckets prune more but write more, smaller files per
    batch.  ``ranking_path``, when given, receives a refreshed top-``n``
    campaign ranking (as a new version) after every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_path: str,
        table_path: str,
        ranking_path: str | None = None,
        n: int = config.TOP_CAMPAIGNS_LIMIT,
        buckets: int = 16,
        table_buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.landing = f"{work_path}/landing"
        self.staging = f"{work_path}/staging"
        self.users = f"{work_path}/users"
        self.table = table_path
        self.ranking = ranking_path
        self.n = n
        self.buckets = buckets
        self.table_buckets = table_buckets

    def _nothing(self, schema) -> DataFrame:
        """No rows; the limit lets Spark leave out what would be joined to them."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _landed(
        self, kind: str, schema, bucket_column: str, buckets: list[int], before: int | None = None
    ) -> DataFrame:
        """Landed rows of ``kind`` in the given buckets only (partition pruning), or those of earlier batches."""
        location = f"{self.landing}/{kind}"
        if not buckets or not path_exists(self.spark, location):
            return self._nothing(schema)
        # With the schema given, folders that hold no rows yet can be read too.
        stored = StructType(
            [*schema.fields, StructField("batch", LongType()), StructField(bucket_column, IntegerType())]
        )
        rows = self.spark.read.schema(stored).parquet(location).where(F.col(bucket_column).isin(buckets))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _bucket_list(self, df: DataFrame, column: str, buckets: int | None = None) -> list[int]:
        return [r[0] for r in df.select(_bucket(column, buckets or self.buckets)).distinct().collect()]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = f"{self.staging}/batch={batch_id:012d}"
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            self._stage(batch, batch_id, staged)
        # A staged copy is whole; after a stop the table may not be.
        if not path_exists(self.spark, f"{staged}/{PUBLISHED}"):
            self._publish(staged)
        if self.ranking is not None:
            write_version(top_campaigns(self.read_table(), self.n), self.ranking, batch_id)

    def _land(self, batch: DataFrame, tag: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Write the batch's events, billing rows and purchase-id index, and return them as landed."""
        spark = self.spark
        # The micro-batch is split into its two inputs; keep it for both writes.
        batch.persist()
        purchase_id = attribute(decode_attributes("attributesText"), config.PURCHASE_ID)
        events = used_events(batch.where(F.col("kind") == "event").select(*EVENT_COLUMNS)).withColumn(
            "purchaseId", F.when(~F.col("isOpen"), purchase_id)
        )
        purchases = batch.where(F.col("kind") == "purchase").select(
            *[F.col(f"p_{c}").alias(c) for c in PURCHASE_COLUMNS if c != "arrived_at"], "arrived_at"
        )
        (
            events.select(*LANDED_EVENTS.names, _bucket("userId", self.buckets).alias("ub"))
            .write.mode("overwrite").partitionBy("ub").parquet(f"{self.landing}/events/{tag}")
        )
        (
            purchases.withColumn("pb", _bucket("purchaseId", self.buckets))
            .write.mode("overwrite").partitionBy("pb").parquet(f"{self.landing}/purchases/{tag}")
        )
        batch.unpersist()
        landed_events = spark.read.schema(LANDED_EVENTS).parquet(f"{self.landing}/events/{tag}")
        landed_purchases = spark.read.schema(schemas.RAW_PURCHASES).parquet(f"{self.landing}/purchases/{tag}")
        (
            landed_events.where(F.col("purchaseId").isNotNull())
            .select("purchaseId", "userId")
            .distinct()
            .withColumn("pb", _bucket("purchaseId", self.buckets))
            .write.mode("overwrite").partitionBy("pb").parquet(f"{self.landing}/index/{tag}")
        )
        index = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.landing}/index/{tag}")
        return landed_events.select(*LANDED_EVENTS.names), landed_purchases, index.select(*INDEX_SCHEMA.names)

    def _users(self, batch_id: int) -> DataFrame:
        """What batches before this one left of each user's events."""
        location = latest_version(self.spark, self.users, batch_id)
        if location is None:
            return self._nothing(USERS)
        return self.spark.read.schema(USERS).parquet(location)

    def _stage(self, batch: DataFrame, batch_id: int, staged: str) -> None:
        """Write the table's partitions that the batch changes, as they will be."""
        new, new_purchases, new_index = self._land(batch, f"batch={batch_id:012d}")
        users = self._users(batch_id)

        # Users to scan from their first event on: events came late, or earlier purchases were billed now.
        firsts = new.groupBy("userId").agg(F.min("eventTime").alias("firstTime"))
        late = firsts.join(users, "userId").where("firstTime <= lastTime").select("userId")
        new_ids = new_purchases.where(F.col("purchaseId").isNotNull()).select("purchaseId").distinct()
        index = self._landed(
            "index", INDEX_SCHEMA, "pb", self._bucket_list(new_ids, "purchaseId"), before=batch_id
        )
        owners = index.join(new_ids, "purchaseId", "left_semi").select("userId")
        again = late.union(owners).distinct().persist()
        history = self._landed("events", LANDED_EVENTS, "ub", self._bucket_list(again, "userId"))
        # The last open of the others stands for all opens before it.
        continued = (
            users.where("opens > 0")
            .join(firsts, "userId", "left_semi")
            .join(again, "userId", "left_anti")
            .select("userId", "open.*", "opens")
            .withColumns(
                {
                    "typeRank": F.lit(0),
                    "isOpen": F.lit(True),
                    "purchaseId": F.lit(None).cast("string"),
                }
            )
        )
        events = (
            history.join(again, "userId", "left_semi")
            .unionByName(new.join(again, "userId", "left_anti"))
            .withColumn("opens", F.col("isOpen").cast("long"))
            .unionByName(continued)
            .persist()
        )
        last_open = F.max(F.when(F.col("isOpen"), F.struct("eventTime", "eventId", "attributesText")))
        changed = events.groupBy("userId").agg(
            F.max("eventTime").alias("lastTime"), F.sum("opens").alias("opens"), last_open.alias("open")
        )
        write_version(
            users.join(firsts.select("userId").union(again), "userId", "left_anti").unionByName(changed),
            self.users,
            batch_id,
        )

        ids = self._landed("index", INDEX_SCHEMA, "pb", list(range(self.buckets))).join(again, "userId", "left_semi")
        billing = self._landed(
            "purchases", schemas.RAW_PURCHASES, "pb", self._bucket_list(ids.unionByName(new_index), "purchaseId")
        )
        sessions = assign_sessions(events, opens=F.col("opens"))
        attributed = with_open_attributes(sessions.where(~F.col("isOpen") & (F.col("seq") > 0))).select(
            "userId",
            "purchaseId",
            "sessionId",
            F.col("openCampaignId").alias("campaignId"),
            F.col("openChannelId").alias("channelId"),
        )
        found = with_calendar_columns(join_purchases(attributed, type_purchases(billing), ("userId",))).select(
            *TABLE_COLUMNS
        ).withColumn("ub", _bucket("userId", self.table_buckets))
        # Read twice: for the partitions that it touches, and for the table.
        found.persist()

        parts = [*PARTITION_COLUMNS, "ub"]
        if path_exists(self.spark, self.table):
            owners = again.union(found.select("userId"))
            current = (
                self.spark.read.schema(TABLE_SCHEMA_WITH_BUCKET)
                .parquet(self.table)
                .where(F.col("ub").isin(self._bucket_list(owners, "userId", self.table_buckets)))
            )
            stale = current.join(again, "userId", "left_semi")
            touched = stale.select(*parts).union(found.select(*parts)).distinct()
            same_partition = reduce(
                lambda a, b: a & b, [current[c].eqNullSafe(touched[c]) for c in parts]
            )
            kept = current.join(again, "userId", "left_anti").join(touched, same_partition, "left_semi")
            content = kept.select(*TABLE_COLUMNS, "ub").unionByName(found)
        else:
            content = found
        # Each day's rows meet first, so that a partition gets few files.
        content.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(staged)
        for kept_in_memory in (found, events, again):
            kept_in_memory.unpersist()

    def _publish(self, staged: str) -> None:
        """Replace the table's partitions by the staged ones, then mark them as published."""
        (
            self.spark.read.schema(TABLE_SCHEMA_WITH_BUCKET)
            .parquet(staged)
            .select(*TABLE_COLUMNS, "ub")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS, "ub")
            .parquet(self.table)
        )
        create_marker(self.spark, f"{staged}/{PUBLISHED}")

    def read_table(self) -> DataFrame:
        """The maintained projection (without the internal user columns)."""
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], schemas.STORED_PROJECTION)
        return (
            self.spark.read.schema(TABLE_SCHEMA_WITH_BUCKET)
            .parquet(self.table)
            .select(*schemas.STORED_PROJECTION_COLUMNS)
        )
