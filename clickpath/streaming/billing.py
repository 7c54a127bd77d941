"""Tables that the billing stream keeps current: purchases by id, and confirmed revenue by hour.

Purchases lie in buckets by purchase id.  A micro-batch rewrites only the
buckets of the ids it brings, each merged with the rows it held before, under a
folder named after the batch.  A small index says which batch wrote each bucket
last, so readers open current rows only, however long the stream has run.

Revenue by hour is adjusted, not recomputed: what the touched purchases
contributed before is taken back, and what they contribute now is added.

A batch reads only what earlier batches wrote.  One that is replayed after a
restart therefore writes the same tables again.  The tables belong to the
stream's checkpoint: a new checkpoint needs a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.money import AMOUNT_DECIMAL, amount
from clickpath.functions.times import parse_event_time
from clickpath.operators import quality
from clickpath.sources import schemas
from clickpath.streaming.sources import latest_version, write_version

INDEX = "bucket int, version long"
HOURS = "window_start timestamp, confirmed_purchases long, revenue decimal(38,8)"


class BillingTables:
    """Merges micro-batches of raw billing rows into both tables (for ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self._spark = spark
        self._path = path
        self._buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("purchaseId"), F.lit(self._buckets)).alias("bucket")
        new = batch.where(F.col("purchaseId").isNotNull()).persist()
        # No more numbers than there are buckets.
        touched = sorted(r["bucket"] for r in new.select(bucket).distinct().collect())
        index = self._index(batch_id)
        before = self._rows({b: v for b, v in index.items() if b in touched})
        merged = quality.current_raw_purchases(before.unionByName(new.select(*before.columns)))
        (
            merged.select("*", bucket)
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(self._version(batch_id))
        )
        index |= dict.fromkeys(touched, batch_id)
        write_version(
            self._spark.createDataFrame(list(index.items()), INDEX).coalesce(1), f"{self._path}/index", batch_id
        )
        ids = new.select("purchaseId").distinct()
        after = self._rows(dict.fromkeys(touched, batch_id))
        changes = _by_hour(before.join(ids, "purchaseId", "left_semi"), -1).unionByName(
            _by_hour(after.join(ids, "purchaseId", "left_semi"), 1)
        )
        hours = self._hours(batch_id).unionByName(changes).groupBy("window_start").agg(
            F.sum("confirmed_purchases").alias("confirmed_purchases"),
            F.sum("revenue").cast("decimal(38,8)").alias("revenue"),
        )
        write_version(hours.where("confirmed_purchases > 0"), f"{self._path}/hours", batch_id)
        new.unpersist()

    def _version(self, batch_id: int) -> str:
        return f"{self._path}/rows/v={batch_id:012d}"

    def _index(self, before: int | None = None) -> dict[int, int]:
        """Which batch wrote each bucket last, of those earlier than ``before``."""
        location = latest_version(self._spark, f"{self._path}/index", before)
        if location is None:
            return {}
        return {r["bucket"]: r["version"] for r in self._spark.read.schema(INDEX).parquet(location).collect()}

    def _rows(self, index: dict[int, int]) -> DataFrame:
        if not index:
            return self._spark.createDataFrame([], schemas.RAW_PURCHASES)
        paths = [f"{self._version(version)}/bucket={bucket}" for bucket, version in sorted(index.items())]
        return self._spark.read.schema(schemas.RAW_PURCHASES).parquet(*paths)

    def _hours(self, before: int | None = None) -> DataFrame:
        location = latest_version(self._spark, f"{self._path}/hours", before)
        if location is None:
            return self._spark.createDataFrame([], HOURS)
        return self._spark.read.schema(HOURS).parquet(location)

    def purchases(self) -> DataFrame:
        """The current row of every purchase id."""
        return self._rows(self._index()).select(
            "purchaseId",
            parse_event_time("purchaseTime").alias("purchaseTime"),
            "billingCost",
            "isConfirmed",
            "arrived_at",
        )

    def revenue_by_hour(self) -> DataFrame:
        """Confirmed purchases and revenue of every clock hour that has any.

        Amounts from 1e20 on count as purchases without revenue, since they
        could not be taken back exactly.
        """
        return self._hours().select(
            "window_start", "confirmed_purchases", F.col("revenue").cast("double").alias("confirmed_revenue")
        )


def _by_hour(purchases: DataFrame, sign: int) -> DataFrame:
    """What confirmed purchases contribute to their hours, times ``sign``."""
    hour = F.date_trunc("hour", parse_event_time("purchaseTime"))
    return (
        purchases.where(F.col("isConfirmed"))
        .select(
            hour.alias("window_start"),
            F.lit(sign).cast("long").alias("confirmed_purchases"),
            (amount("billingCost").cast(AMOUNT_DECIMAL) * F.lit(sign)).cast("decimal(38,8)").alias("revenue"),
        )
        .where(F.col("window_start").isNotNull())
    )
