"""Campaign and channel metrics over an attribution projection.

* Campaign revenue sums the cost of confirmed purchases (a null flag counts
  as not confirmed; a null cost counts as 0 unless SQL summation is asked
  for).  The null campaign is an ordinary group and repeated rows each count.
* Channel sessions count the distinct purchasing sessions of each campaign
  and channel, confirmed or not; a null session id counts as one value and
  the empty id as another.
* Leaders: exactly one channel per campaign (ties to the smallest id), every
  jointly leading channel, or the historical "no channel beats it" rule in
  which the null campaign keeps all its channels.

Each metric is also given as SQL over a caller-supplied projection; the
DataFrame is bound to the query by ``spark.sql`` keyword arguments, so
concurrent callers never share or overwrite a view name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.money import exact_sum


def confirmed(projection: DataFrame) -> DataFrame:
    """Rows whose purchase is confirmed; a null flag is not confirmed."""
    return projection.where(F.col("isConfirmed"))


def campaign_revenue(projection: DataFrame, null_cost_as_zero: bool = True) -> DataFrame:
    """Confirmed revenue of every campaign with a confirmed row, unranked.

    Partial sums are computed before the shuffle, so a very popular campaign
    sends one row per task.  Columns: campaignId, revenue.
    """
    return (
        confirmed(projection)
        .groupBy("campaignId")
        .agg(exact_sum("billingCost", null_cost_as_zero).alias("revenue"))
    )


def top_campaigns(
    projection: DataFrame, n: int = config.TOP_CAMPAIGNS_LIMIT, null_cost_as_zero: bool = True
) -> DataFrame:
    """The ``n`` campaigns with the highest confirmed revenue, in rank order.

    Ties go to the campaign id in text order, null last.  Planned as a
    top-k (each task keeps its best ``n``), not a global sort.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("campaignId")]
    return campaign_revenue(projection, null_cost_as_zero).orderBy(*order).limit(int(n))


def distinct_sessions(projection: DataFrame) -> DataFrame:
    """Distinct (campaignId, channelId, sessionId) triples."""
    return projection.select("campaignId", "channelId", "sessionId").distinct()


def channel_sessions(projection: DataFrame) -> DataFrame:
    """Distinct purchasing sessions per campaign and channel.

    De-duplicating whole triples first spreads one huge campaign's sessions
    over all tasks; the count that follows is pre-aggregated per task.
    Columns: campaignId, channelId, sessions.
    """
    return (
        distinct_sessions(projection)
        .groupBy("campaignId", "channelId")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def top_channel(projection: DataFrame) -> DataFrame:
    """Exactly one leading channel per campaign; ties go to the smallest channel id, null last."""
    ranked = Window.partitionBy("campaignId").orderBy(
        F.desc("sessions"), F.asc_nulls_last("channelId")
    )
    return (
        channel_sessions(projection)
        .withColumn("rn", F.row_number().over(ranked))
        .where(F.col("rn") == 1)
        .select("campaignId", "channelId")
    )


def top_channels_with_ties(projection: DataFrame) -> DataFrame:
    """Every channel whose sessions equal its campaign's maximum (null campaign a group)."""
    ranked = Window.partitionBy("campaignId").orderBy(F.desc("sessions"))
    return (
        channel_sessions(projection)
        .withColumn("rk", F.rank().over(ranked))
        .where(F.col("rk") == 1)
        .select("campaignId", "channelId")
    )


def unbeaten_channels(projection: DataFrame) -> DataFrame:
    """Channels that no channel of an equal, non-null campaign beats.

    A left anti join with an equality and a ``>`` condition; since null
    equals nothing, every channel of the null campaign is kept.
    """
    counts = channel_sessions(projection)
    a, b = counts.alias("a"), counts.alias("b")
    beaten_by = (F.col("a.campaignId") == F.col("b.campaignId")) & (
        F.col("b.sessions") > F.col("a.sessions")
    )
    return a.join(b, beaten_by, "left_anti").select("a.campaignId", "a.channelId")


# Top campaigns as SQL.  SUM follows SQL: null costs are skipped and a
# campaign whose confirmed costs are all null has null revenue, ranked last;
# with :null_cost_as_zero they count as 0.  Costs are summed as decimals, and
# those too large for one as doubles.
TOP_CAMPAIGNS_SQL = """
WITH costs AS (
  SELECT campaignId, IF(:null_cost_as_zero, COALESCE(billingCost, 0D), billingCost) AS cost
  FROM {projection}
  WHERE isConfirmed
)
SELECT campaignId,
       CAST(SUM(IF(ABS(cost) >= 1E20, 0, CAST(cost AS DECIMAL(28,8)))) AS DOUBLE)
         + SUM(IF(ABS(cost) < 1E20, 0D, cost)) AS revenue
FROM costs
GROUP BY campaignId
ORDER BY revenue DESC NULLS LAST, campaignId ASC NULLS LAST
LIMIT :n
"""

# Leading channels (ties kept) as SQL, with a CTE for the session counts.
TOP_CHANNELS_SQL = """
WITH channel_sessions AS (
  SELECT campaignId, channelId, COUNT(*) AS sessions
  FROM (SELECT DISTINCT campaignId, channelId, sessionId FROM {projection})
  GROUP BY campaignId, channelId
), ranked AS (
  SELECT campaignId, channelId,
         RANK() OVER (PARTITION BY campaignId ORDER BY sessions DESC) AS rk
  FROM channel_sessions
)
SELECT campaignId, channelId FROM ranked WHERE rk = 1
"""


def top_campaigns_sql(
    spark: SparkSession,
    projection: DataFrame,
    n: int = config.TOP_CAMPAIGNS_LIMIT,
    null_cost_as_zero: bool = False,
) -> DataFrame:
    """Top campaigns by confirmed revenue, as SQL over the given projection."""
    args = {"n": int(n), "null_cost_as_zero": null_cost_as_zero}
    return spark.sql(TOP_CAMPAIGNS_SQL, args=args, projection=projection)


def top_channels_sql(spark: SparkSession, projection: DataFrame) -> DataFrame:
    """Leading channels with ties, as SQL over the given projection."""
    return spark.sql(TOP_CHANNELS_SQL, projection=projection)
