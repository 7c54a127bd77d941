"""Reports on the products that app users look at, for choosing what ads show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import attribute, decode_attributes
from clickpath.operators.sessions import assign_sessions, used_events

# A session's products are paired in cells of about so many.
PRODUCTS_PER_CELL = 100


def with_product(views: DataFrame) -> DataFrame:
    """Product views with their ``productId``; views without one are left out."""
    product = attribute(decode_attributes("attributesText"), config.PRODUCT_ID)
    return views.withColumn("productId", product).where("productId <> ''")


def abandoned_product_views(raw_clicks: DataFrame) -> DataFrame:
    """Products that users viewed without any purchase event since.

    A purchase event at the time of the view or later counts, billed or not.
    Columns: userId, productId, views, last_viewed_at.
    """
    events = used_events(raw_clicks, (config.VIEW_PRODUCT_DETAILS, config.PURCHASE))
    bought = (
        events.where(F.col("eventType") == config.PURCHASE)
        .groupBy("userId")
        .agg(F.max("eventTime").alias("last_purchase"))
    )
    open_views = (
        events.where(F.col("eventType") == config.VIEW_PRODUCT_DETAILS)
        .join(bought, "userId", "left")
        .where(F.col("last_purchase").isNull() | (F.col("eventTime") > F.col("last_purchase")))
    )
    return (
        with_product(open_views)
        .groupBy("userId", "productId")
        .agg(F.count(F.lit(1)).alias("views"), F.max("eventTime").alias("last_viewed_at"))
    )


def session_products(raw_clicks: DataFrame) -> DataFrame:
    """The distinct products viewed in each app session: ``sessionId``, ``productId``."""
    events = used_events(raw_clicks, (config.APP_OPEN, config.VIEW_PRODUCT_DETAILS))
    views = assign_sessions(events).where(~F.col("isOpen") & (F.col("seq") > 0))
    return with_product(views).select("sessionId", "productId").distinct()


def products_seen_together(seen: DataFrame) -> DataFrame:
    """``a``, ``b`` (a < b) and in how many sessions both were viewed.

    The products of a session are dealt into cells, and each cell meets all
    products of the session.  So a session with thousands of products, such as
    that of a crawler, is paired by many tasks.
    """
    cells = F.floor((F.count(F.lit(1)) - 1) / PRODUCTS_PER_CELL) + 1
    sized = seen.join(seen.groupBy("sessionId").agg(cells.alias("cells")), "sessionId")
    one = sized.select(
        "sessionId",
        F.pmod(F.xxhash64("productId"), F.col("cells")).alias("cell"),
        F.col("productId").alias("a"),
    )
    other = sized.select(
        "sessionId",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"),
        F.col("productId").alias("b"),
    )
    return (
        one.join(other, ["sessionId", "cell"])
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("sessions_together"))
    )


def related_products(raw_clicks: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` others most often viewed in the same sessions.

    Similarity is the share of the sessions with either product that have
    both.  Ties go to more common sessions, then to the smaller product id.
    Columns: productId, rank, relatedProductId, sessions_together, similarity.
    """
    seen = session_products(raw_clicks)
    sessions = seen.groupBy("productId").agg(F.count(F.lit(1)).alias("sessions"))
    pairs = (
        products_seen_together(seen)
        .join(sessions.toDF("a", "sessions_a"), "a")
        .join(sessions.toDF("b", "sessions_b"), "b")
        .withColumn(
            "similarity",
            F.col("sessions_together")
            / (F.col("sessions_a") + F.col("sessions_b") - F.col("sessions_together")),
        )
    )
    both_ways = F.explode(
        F.array(
            F.struct(F.col("a").alias("productId"), F.col("b").alias("relatedProductId")),
            F.struct(F.col("b").alias("productId"), F.col("a").alias("relatedProductId")),
        )
    )
    best = Window.partitionBy("productId").orderBy(
        F.desc("similarity"), F.desc("sessions_together"), "relatedProductId"
    )
    return (
        pairs.select(both_ways.alias("pair"), "sessions_together", "similarity")
        .select("pair.*", "sessions_together", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("productId", "rank", "relatedProductId", "sessions_together", "similarity")
    )
