"""Reports over the stored projection and the clickstream.

All reports are grouped aggregates, so Spark pre-aggregates on each task
before shuffling and a very popular campaign or a very active user never
concentrates raw rows in one task.  Where a report needs the order of one
user's events it uses the chunked scan of :mod:`clickpath.operators.scan`;
distinct counts are computed as distinct rows first, which spreads a hot key
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.attributes import attribute, decode_attributes
from clickpath.functions.money import exact_sum, exact_sum_if
from clickpath.functions.times import epoch_seconds, parse_event_time, week_start
from clickpath.operators.metrics import confirmed
from clickpath.operators.scan import ordered_scan, time_chunk
from clickpath.operators.sessions import (
    assign_sessions,
    order_columns,
    used_events,
    with_attributes,
    with_open_attributes,
)


def _is_confirmed():
    return F.coalesce(F.col("isConfirmed"), F.lit(False))

# Channels that get their own column in the revenue pivot, with the column names.
PIVOT_CHANNELS = {
    "search_ads": "SearchAds",
    "social_ads": "SocialAds",
    "video_ads": "VideoAds",
    "display_network": "DisplayNetwork",
    "email_digest": "EmailDigest",
    "affiliate_links": "AffiliateLinks",
    "push_notice": "PushNotice",
    "cafe_partners": "CaféPartners",
}


def _timed(projection: DataFrame) -> DataFrame:
    return projection.where(F.col("purchaseTime").isNotNull())


# --- stored projection ----------------------------------------------------------


def daily_channel_revenue(projection: DataFrame) -> DataFrame:
    """Daily purchases and confirmed revenue per channel."""
    return (
        _timed(projection)
        .groupBy(F.to_date("purchaseTime").alias("day"), "channelId")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(_is_confirmed()).alias("confirmed_purchases"),
            exact_sum_if(_is_confirmed(), "billingCost").alias("confirmed_revenue"),
        )
    )


def top_campaigns_per_day(projection: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` campaigns with the most confirmed revenue on each day.

    The ranking window runs over one row per (day, campaign), which is
    bounded by days times campaigns.
    """
    daily = (
        confirmed(_timed(projection))
        .groupBy(F.to_date("purchaseTime").alias("day"), "campaignId")
        .agg(exact_sum("billingCost").alias("revenue"))
    )
    ranking = Window.partitionBy("day").orderBy(F.desc("revenue"), F.asc_nulls_last("campaignId"))
    return (
        daily.withColumn("rank", F.row_number().over(ranking).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "campaignId", "revenue")
    )


def campaign_channel_rollup(projection: DataFrame) -> DataFrame:
    """Confirmed revenue by campaign and channel, campaign subtotals and a grand total."""
    rolled = (
        confirmed(projection)
        .rollup("campaignId", "channelId")
        .agg(
            exact_sum("billingCost").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
            F.grouping_id().alias("gid"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "campaign_channel")
        .when(F.col("gid") == 1, "campaign")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "campaignId", "channelId", "revenue", "purchases")


def channel_revenue_pivot(projection: DataFrame) -> DataFrame:
    """One row per campaign with its confirmed revenue in a column per known channel."""
    known = list(PIVOT_CHANNELS.values())
    columns = [
        exact_sum_if(_is_confirmed() & (F.col("channelId") == channel), "billingCost").alias(name)
        for name, channel in PIVOT_CHANNELS.items()
    ]
    other = _is_confirmed() & ~F.coalesce(F.col("channelId").isin(*known), F.lit(False))
    columns.append(exact_sum_if(other, "billingCost").alias("other_channels"))
    return projection.groupBy("campaignId").agg(*columns)


def projection_partition_summary(projection: DataFrame) -> DataFrame:
    """Rows, distinct purchases and confirmed revenue per day partition."""
    return projection.groupBy("year", "month", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("purchaseId").alias("purchases"),
        exact_sum_if(_is_confirmed(), "billingCost").alias("confirmed_revenue"),
    )


def weekly_channel_share(projection: DataFrame) -> DataFrame:
    """Each channel's share of distinct purchasing sessions per week (Monday start)."""
    triples = (
        _timed(projection)
        .select(week_start("purchaseTime").alias("week"), "channelId", "sessionId")
        .distinct()
    )
    counts = triples.groupBy("week", "channelId").agg(F.count(F.lit(1)).alias("sessions"))
    per_week = Window.partitionBy("week")
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(per_week))


def hourly_purchase_heatmap(projection: DataFrame) -> DataFrame:
    """Purchases and confirmed revenue by weekday (1 = Monday) and hour."""
    return (
        _timed(projection)
        .groupBy(
            (F.weekday("purchaseTime") + 1).cast("int").alias("weekday"),
            F.hour("purchaseTime").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            exact_sum_if(_is_confirmed(), "billingCost").alias("confirmed_revenue"),
        )
    )


def revenue_anomalies(projection: DataFrame, lookback_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Campaign days whose confirmed revenue exceeds the trailing mean by ``sigmas`` deviations.

    Every date between a campaign's first and last day counts (missing dates
    are 0).  The baseline is the mean and population standard deviation of
    the previous ``lookback_days`` daily revenues.
    """
    rows = _timed(projection).where(F.col("campaignId").isNotNull())
    daily = rows.groupBy("campaignId", F.to_date("purchaseTime").alias("day")).agg(
        exact_sum_if(_is_confirmed(), "billingCost").alias("revenue")
    )
    spans = daily.groupBy("campaignId").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select(
        "campaignId", F.explode(F.sequence("first", "last")).alias("day")
    )
    filled = calendar.join(daily, ["campaignId", "day"], "left").select(
        "campaignId", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    trailing = Window.partitionBy("campaignId").orderBy("day").rowsBetween(-lookback_days, -1)
    scored = filled.select(
        "campaignId",
        "day",
        "revenue",
        F.count(F.lit(1)).over(trailing).alias("n"),
        F.avg("revenue").over(trailing).alias("baseline_mean"),
        F.stddev_pop("revenue").over(trailing).alias("baseline_std"),
    )
    return scored.where(
        (F.col("n") == lookback_days)
        & (F.col("baseline_std") > 0)
        & (F.col("revenue") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select("campaignId", "day", "revenue", "baseline_mean", "baseline_std")


def approx_cost_quantiles(projection: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of confirmed amounts per campaign.

    ``percentile_approx`` keeps a bounded sketch per campaign and task (rank
    error about 1/``accuracy``), so a huge campaign costs no more memory than
    a small one.
    """
    rows = confirmed(projection).where(F.col("billingCost").isNotNull())
    q = F.percentile_approx("billingCost", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("campaignId").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "campaignId",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# --- clickstream ------------------------------------------------------------------


def used_opens(raw_clicks: DataFrame) -> DataFrame:
    """Used opens with their decoded campaign and channel."""
    return with_attributes(used_events(raw_clicks, (config.APP_OPEN,)))


def campaign_activity_span(raw_clicks: DataFrame) -> DataFrame:
    """First and last open, active days and opens of every campaign."""
    return used_opens(raw_clicks).groupBy("campaignId").agg(
        F.min("eventTime").alias("first_open"),
        F.max("eventTime").alias("last_open"),
        F.count_distinct(F.to_date("eventTime")).alias("active_days"),
        F.count(F.lit(1)).alias("opens"),
    )


def campaign_reach(raw_clicks: DataFrame) -> DataFrame:
    """Exact distinct users reached by each campaign through opens, and its opens."""
    return used_opens(raw_clicks).groupBy("campaignId").agg(
        F.count_distinct("userId").alias("users"), F.count(F.lit(1)).alias("opens")
    )


def approx_campaign_reach(raw_clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per campaign with a HyperLogLog++ sketch (fixed memory)."""
    return used_opens(raw_clicks).groupBy("campaignId").agg(
        F.approx_count_distinct("userId", rsd).alias("approx_users")
    )


def cross_channel_overlap(raw_clicks: DataFrame) -> DataFrame:
    """Distinct users reached through both channels of each channel pair.

    Each user's channel set is bounded by the number of channels; users are
    first counted per distinct set, and only the (few) distinct sets are
    expanded into pairs, so the work never grows with a user's activity.
    """
    opens = used_opens(raw_clicks).where(F.col("channelId").isNotNull())
    per_user = opens.select("userId", "channelId").distinct().groupBy("userId").agg(
        F.array_sort(F.collect_list("channelId")).alias("channels")
    )
    per_set = per_user.groupBy("channels").agg(F.count(F.lit(1)).alias("users"))
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("channels"), F.lit(1))),
            lambda i: F.transform(
                F.slice("channels", i + 1, F.greatest(F.size("channels") - i, F.lit(0))),
                lambda b: F.struct(F.element_at("channels", i).alias("a"), b.alias("b")),
            ),
        )
    )
    return (
        per_set.select(F.explode(pairs).alias("pair"), "users")
        .groupBy(F.col("pair.a").alias("channel_a"), F.col("pair.b").alias("channel_b"))
        .agg(F.sum("users").alias("users"))
    )


def heavy_user_detection(spark: SparkSession, raw_clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users producing at least ``min_share`` of all clickstream rows (with a user)."""
    rows = raw_clicks.where(F.col("userId").isNotNull()).select("userId")
    return spark.sql(
        """
        SELECT userId, COUNT(*) AS events,
               COUNT(*) / (SELECT COUNT(*) FROM {rows}) AS share
        FROM {rows}
        GROUP BY userId
        HAVING COUNT(*) >= :min_share * (SELECT COUNT(*) FROM {rows})
        """,
        args={"min_share": float(min_share)},
        rows=rows,
    )


def late_arrival_report(raw_clicks: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per event day: rows, rows arriving more than the allowance late, and the worst lateness."""
    timed = raw_clicks.select(parse_event_time("eventTime").alias("t"), "arrived_at").where(
        F.col("t").isNotNull()
    )
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("t")) / F.lit(1e6)
    return (
        timed.withColumn("lateness", lateness)
        .groupBy(F.to_date("t").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness") > late_after_seconds).alias("late_rows"),
            F.max("lateness").alias("max_lateness_s"),
        )
    )


def attribute_key_profile(raw_clicks: DataFrame) -> DataFrame:
    """Per event type and attribute key: rows carrying it and its distinct values.

    Adds, per event type, one row with a null key counting rows whose
    non-null text fails to decode.
    """
    decoded = raw_clicks.select(
        "eventType", F.col("attributes").alias("text"), decode_attributes("attributes").alias("m")
    )
    keyed = decoded.select("eventType", F.explode("m").alias("attr_key", "value"))
    per_key = keyed.groupBy("eventType", "attr_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("distinct_values")
    )
    failed = (
        decoded.where(F.col("text").isNotNull() & F.col("m").isNull())
        .groupBy("eventType")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "eventType",
            F.lit(None).cast("string").alias("attr_key"),
            "rows",
            F.lit(0).cast("long").alias("distinct_values"),
        )
    )
    return per_key.unionByName(failed)


def _valid_events(raw_clicks: DataFrame) -> DataFrame:
    return used_events(raw_clicks, config.EVENT_TYPES)


def session_activity(raw_clicks: DataFrame, chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per app session: campaign, channel, span and counts of each kind of event.

    Events of all five types are placed in the session of the open before
    them; events before a user's first open belong to none.
    """
    sessions = assign_sessions(_valid_events(raw_clicks), chunk_seconds).where(F.col("seq") > 0)
    per_session = sessions.groupBy("sessionId").agg(
        F.first("userId").alias("userId"),
        F.max("seq").alias("seq"),
        F.max("open").alias("open"),
        F.max("eventTime").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("eventType") == config.PURCHASE).alias("purchase_events"),
        F.count_if(F.col("eventType") == config.SEARCH_PRODUCT).alias("searches"),
        F.count_if(F.col("eventType") == config.VIEW_PRODUCT_DETAILS).alias("views"),
    )
    return with_open_attributes(per_session).select(
        "sessionId",
        "userId",
        F.col("openCampaignId").alias("campaignId"),
        F.col("openChannelId").alias("channelId"),
        F.col("open.openTime").alias("opened_at"),
        "last_event_at",
        "events",
        "purchase_events",
        "searches",
        "views",
        "seq",
    )


def session_summary(raw_clicks: DataFrame, chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per app session: campaign, channel, time span, events and purchase events."""
    return session_activity(raw_clicks, chunk_seconds).select(
        "sessionId", "userId", "campaignId", "channelId", "opened_at",
        "last_event_at", "events", "purchase_events",
    )


def campaign_funnel(raw_clicks: DataFrame) -> DataFrame:
    """Per campaign: sessions reaching search, product view and purchase, and conversion rate."""
    per_session = session_activity(raw_clicks)
    return (
        per_session.groupBy("campaignId")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("searches") > 0).alias("with_search"),
            F.count_if(F.col("views") > 0).alias("with_view"),
            F.count_if(F.col("purchase_events") > 0).alias("with_purchase"),
        )
        .withColumn("conversion_rate", F.col("with_purchase") / F.col("sessions"))
    )


def time_to_purchase(raw_clicks: DataFrame) -> DataFrame:
    """Per campaign: purchase events after a session open, mean and lower-median delay.

    The exact median is found from counts per distinct delay with a running
    total, so no campaign's delays are ever gathered in one place.
    """
    sessions = assign_sessions(used_events(raw_clicks)).where(~F.col("isOpen") & (F.col("seq") > 0))
    delays = with_open_attributes(sessions).select(
        F.col("openCampaignId").alias("campaignId"),
        (epoch_seconds("eventTime") - epoch_seconds(F.col("open.openTime"))).alias("delay"),
    )
    per_delay = delays.groupBy("campaignId", "delay").agg(F.count(F.lit(1)).alias("k"))
    per_campaign = Window.partitionBy("campaignId")
    running = per_campaign.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_delay.select(
        "campaignId",
        "delay",
        F.sum("k").over(running).alias("upto"),
        F.sum("k").over(per_campaign).alias("n"),
        F.sum(F.col("k") * F.col("delay")).over(per_campaign).alias("total"),
    )
    return (
        ranked.where(F.col("upto") >= F.ceil(F.col("n") / 2))
        .groupBy("campaignId")
        .agg(
            F.first("n").alias("purchase_events"),
            (F.first("total") / F.first("n")).alias("mean_delay_s"),
            F.min("delay").alias("median_delay_s"),
        )
    )


def orphan_purchase_report(raw_clicks: DataFrame) -> DataFrame:
    """Users whose purchase events come before any open, with count and earliest time."""
    early = assign_sessions(used_events(raw_clicks)).where(~F.col("isOpen") & (F.col("seq") == 0))
    return early.groupBy("userId").agg(
        F.count(F.lit(1)).alias("orphan_purchases"), F.min("eventTime").alias("first_orphan_time")
    )


def inactivity_sessions(raw_clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Engagement sessions split after more than ``gap_seconds`` without an event.

    Rows are first reduced to one row per user and distinct time (with a
    count), which makes each user's order strict.  Two chunked scans follow:
    the first finds each time's previous time, the second carries the start
    of the session each time belongs to.  Users with very many rows are told
    by the raw rows, so that neither scan's input is computed just to be counted.
    """
    known = raw_clicks.where(F.col("userId").isNotNull())
    users = known.select("userId")
    times = (
        known.select("userId", parse_event_time("eventTime").alias("eventTime"))
        .where(F.col("eventTime").isNotNull())
        .groupBy("userId", "eventTime")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("eventTime")]
    chunk = time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS)
    with_prev = ordered_scan(
        times, ["userId"], order, chunk, lasts_before={"previous": F.col("eventTime")}, counted=users
    )
    starts = with_prev.withColumn(
        "starts",
        F.col("previous").isNull()
        | ((epoch_seconds("eventTime") - epoch_seconds("previous")) > gap_seconds),
    )
    carried = ordered_scan(
        starts,
        ["userId"],
        order,
        chunk,
        lasts={"session_start": F.when(F.col("starts"), F.col("eventTime"))},
        counted=users,
    )
    return carried.groupBy("userId", "session_start").agg(
        F.max("eventTime").alias("session_end"), F.sum("n").alias("events")
    )


def cohort_retention(raw_clicks: DataFrame) -> DataFrame:
    """Weekly retention of users grouped by the week of their first activity."""
    active = (
        raw_clicks.where(F.col("userId").isNotNull())
        .select("userId", week_start(parse_event_time("eventTime")).alias("week"))
        .where(F.col("week").isNotNull())
        .distinct()
    )
    # At most one row per user and week, so this window is small per user.
    first = Window.partitionBy("userId")
    weeks = active.withColumn("cohort_week", F.min("week").over(first))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = (
        weeks.where(F.col("week") == F.col("cohort_week"))
        .groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size"
    )


def purchase_conversions(raw_clicks: DataFrame, raw_purchases_typed: DataFrame) -> DataFrame:
    """Used purchase events joined to confirmed billing rows (repeats multiply)."""
    events = with_attributes(used_events(raw_clicks, (config.PURCHASE,)))
    billing = confirmed(raw_purchases_typed).select("purchaseId", "billingCost")
    return events.select("userId", "eventId", "eventTime", "purchaseId").join(billing, "purchaseId")


def user_rfm(raw_clicks: DataFrame, raw_purchases_typed: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary value of each purchasing user."""
    conversions = purchase_conversions(raw_clicks, raw_purchases_typed)
    return (
        conversions.groupBy("userId")
        .agg(
            F.max("eventTime").alias("last_purchase_time"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum("billingCost").alias("monetary"),
        )
        .select(
            "userId",
            "last_purchase_time",
            F.datediff(F.lit(as_of).cast("date"), F.to_date("last_purchase_time")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def unmatched_purchase_report(raw_clicks: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Purchase ids seen on only one side of the clickstream/billing join."""
    events = (
        with_attributes(used_events(raw_clicks, (config.PURCHASE,)))
        .where(F.col("purchaseId").isNotNull() & (F.col("purchaseId") != ""))
        .groupBy("purchaseId")
        .agg(F.count(F.lit(1)).alias("event_rows"))
    )
    records = (
        raw_purchases.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(F.count(F.lit(1)).alias("record_rows"))
    )
    both = events.join(records, "purchaseId", "full_outer")
    return both.where(F.col("event_rows").isNull() | F.col("record_rows").isNull()).select(
        "purchaseId",
        F.when(F.col("record_rows").isNull(), "event_only").otherwise("record_only").alias("side"),
        F.coalesce("event_rows", "record_rows").alias("rows"),
    )


def duplicate_purchase_report(raw_purchases: DataFrame) -> DataFrame:
    """Purchase ids listed more than once by billing, with how their copies differ."""
    return (
        raw_purchases.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("isConfirmed").alias("confirmed_states"),
            F.count_distinct("billingCost").alias("costs"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("copies") >= 2)
    )


def first_touch_attribution(raw_clicks: DataFrame, purchases_typed: DataFrame) -> DataFrame:
    """Credit each purchase to the user's first open instead of its session's open.

    The first open travels along the same chunked scan that numbers the
    sessions, so no per-user table is joined back to the events.
    """
    events = used_events(raw_clicks)
    first_open = F.when(
        F.col("isOpen"), F.struct(F.col("eventTime").alias("openTime"), F.col("attributesText").alias("text"))
    )
    scanned = ordered_scan(
        events,
        ["userId"],
        order_columns(),
        time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS),
        firsts={"firstOpen": first_open},
    )
    purchases = with_attributes(scanned.where(~F.col("isOpen") & F.col("firstOpen").isNotNull()))
    credited = purchases.select(
        "purchaseId",
        F.col("firstOpen.openTime").alias("first_open_time"),
        decode_attributes(F.col("firstOpen.text")).alias("m"),
    )
    billing = purchases_typed.select("purchaseId", "billingCost", "isConfirmed")
    return credited.join(billing, "purchaseId").select(
        "purchaseId",
        "billingCost",
        "isConfirmed",
        attribute("m", config.CAMPAIGN_ID).alias("campaignId"),
        attribute("m", config.CHANNEL_ID).alias("channelId"),
        "first_open_time",
    )


def user_journey_paths(raw_clicks: DataFrame) -> DataFrame:
    """For every purchase event, the ordered channels of the user's opens since the previous purchase.

    A chunked scan numbers each user's journeys (purchases so far); opens are
    grouped by journey, and only journeys that end in a purchase are built.
    """
    events = used_events(raw_clicks)
    is_purchase = (~F.col("isOpen")).cast("long")
    scanned = ordered_scan(
        events,
        ["userId"],
        order_columns(),
        time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS),
        sums={"purchases": is_purchase},
    )
    journey = F.col("purchases") - is_purchase
    purchases = with_attributes(scanned.where(~F.col("isOpen"))).select(
        "userId", "eventId", "purchaseId", journey.alias("journey")
    )
    wanted = purchases.select("userId", "journey").distinct()
    opens = with_attributes(scanned.where(F.col("isOpen"))).select(
        "userId", journey.alias("journey"), F.struct(*order_columns(), "channelId").alias("touch")
    ).join(wanted, ["userId", "journey"], "left_semi")
    paths = opens.groupBy("userId", "journey").agg(
        F.transform(F.array_sort(F.collect_list("touch")), lambda t: t["channelId"]).alias("path")
    )
    return purchases.join(paths, ["userId", "journey"], "left").select(
        "userId",
        "eventId",
        "purchaseId",
        F.coalesce("path", F.array().cast("array<string>")).alias("path"),
        F.size(F.coalesce("path", F.array().cast("array<string>"))).cast("long").alias("touches"),
    )



def attribution_coverage(raw_clicks: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per day of purchase event time: how purchase events fare through attribution.

    purchase_events counts used purchase events; attributed_events those
    following an open; orphan_events those before the user's first open;
    billed_events those whose purchase id has a billing row; projected_events
    those both attributed and billed (each gives at least one projection row).
    Billing ids are reduced to distinct ids before the join.
    """
    sessions = with_attributes(assign_sessions(used_events(raw_clicks)).where(~F.col("isOpen")))
    billed_ids = (
        raw_purchases.where(F.col("purchaseId").isNotNull())
        .select("purchaseId")
        .distinct()
        .withColumn("billed", F.lit(True))
    )
    flagged = sessions.join(billed_ids, "purchaseId", "left").select(
        F.to_date("eventTime").alias("day"),
        (F.col("seq") > 0).alias("attributed"),
        F.coalesce(F.col("billed"), F.lit(False)).alias("billed"),
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_if("attributed").alias("attributed_events"),
        F.count_if(~F.col("attributed")).alias("orphan_events"),
        F.count_if("billed").alias("billed_events"),
        F.count_if(F.col("attributed") & F.col("billed")).alias("projected_events"),
    )


def channel_assisted_conversions(raw_clicks: DataFrame) -> DataFrame:
    """How many converting journeys each channel assists, beside those it closes.

    A journey is the channels of a user's opens since their previous purchase
    event, ended by the next one; opens without a channel are skipped.
    """
    events = used_events(raw_clicks)
    is_purchase = (~F.col("isOpen")).cast("long")
    scanned = ordered_scan(
        events,
        ["userId"],
        order_columns(),
        time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS),
        sums={"purchases": is_purchase},
    ).withColumn("journey", F.col("purchases") - is_purchase)
    ended = scanned.where(~F.col("isOpen")).select("userId", "journey")
    # One row per channel of a journey, with the place of its last touch.
    touches = (
        with_attributes(scanned.where(F.col("isOpen")))
        .where(F.col("channelId").isNotNull())
        .groupBy("userId", "journey", "channelId")
        .agg(F.max(F.struct(*order_columns())).alias("place"))
        .join(ended, ["userId", "journey"], "left_semi")
    )
    closes = F.col("place") == F.max("place").over(Window.partitionBy("userId", "journey"))
    return (
        touches.select("channelId", closes.alias("closes"))
        .groupBy("channelId")
        .agg(
            F.count_if(~F.col("closes")).alias("assisted_conversions"),
            F.count_if("closes").alias("last_touch_conversions"),
        )
    )


def campaign_ltv(raw_clicks: DataFrame, purchases_typed: DataFrame) -> DataFrame:
    """Confirmed revenue per acquired user, week by week after their first open.

    A user belongs to the campaign of their first open.  Weeks run from 0 to
    the last one in which any of the campaign's users bought something.
    """
    first_opens = (
        used_events(raw_clicks, (config.APP_OPEN,))
        .groupBy("userId")
        .agg(F.min(F.struct(*order_columns())).alias("first"))
        .select("userId", F.col("first.eventTime").alias("openTime"), F.col("first.attributesText").alias("text"))
    )
    acquired = with_attributes(first_opens, "text").select("userId", "openTime", "campaignId")
    age = F.unix_seconds("eventTime") - F.unix_seconds("openTime")
    weekly = (
        purchase_conversions(raw_clicks, purchases_typed)
        .join(acquired, "userId")
        .where(age >= 0)
        .groupBy("campaignId", F.floor(age / (7 * 86400)).cast("int").alias("week"))
        .agg(exact_sum("billingCost").alias("revenue"))
        .groupBy(F.col("campaignId").alias("campaign"))
        .agg(
            F.max("week").alias("last_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "revenue"))).alias("revenues"),
        )
    )
    campaigns = acquired.groupBy("campaignId").agg(F.count(F.lit(1)).alias("users"))
    weeks = F.sequence(F.lit(0), F.coalesce("last_week", F.lit(0)))
    so_far = Window.partitionBy("campaignId").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (
        campaigns.join(weekly, F.col("campaignId").eqNullSafe(F.col("campaign")), "left")
        .select("campaignId", F.explode(weeks).alias("week"), "users", "revenues")
        .select(
            "campaignId",
            "week",
            "users",
            F.coalesce(F.try_element_at("revenues", F.col("week")), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("ltv", F.sum("revenue").over(so_far) / F.col("users"))
    )
