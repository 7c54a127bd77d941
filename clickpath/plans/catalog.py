"""Table-level entry points: each function reads the tables of a data folder.

Every function takes a session and a folder holding ``app_events``,
``purchase_records``, ``attributed_purchases`` and, for reports across accounts
and platforms, ``device_sign_ins`` Parquet tables and returns
a DataFrame (lazily; nothing is collected).  They are thin compositions of
the operators, named after the report or table they produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions import attributes as attribute_functions
from clickpath.operators import accounts, metrics, models, multitouch, products, projection, reports
from clickpath.operators import sessions, sketches, value
from clickpath.plans import jobs
from clickpath.session import fresh_path
from clickpath.sources import readers


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clickstream rows of the folder with the fixed raw schema."""
    return readers.read_raw_clickstream(spark, table_path(data_dir, config.APP_EVENTS))


def raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw billing rows of the folder with the fixed raw schema."""
    return readers.read_raw_purchases(spark, table_path(data_dir, config.PURCHASE_RECORDS))


def stored_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's stored projection, read as the metric jobs read it."""
    return readers.scan_projection(spark, table_path(data_dir, config.ATTRIBUTED_PURCHASES))


# --- attribution -------------------------------------------------------------


def purchase_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-level attribution projection."""
    return projection.purchase_projection(raw_clicks(spark, data_dir), raw_purchases(spark, data_dir))


def purchase_projection_keep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-level attribution keeping purchases made before the user's first open."""
    return projection.purchase_projection(
        raw_clicks(spark, data_dir), raw_purchases(spark, data_dir), orphans="keep"
    )


def purchase_projection_historical_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-level attribution with the historical handling of early purchases."""
    return projection.purchase_projection(
        raw_clicks(spark, data_dir), raw_purchases(spark, data_dir), orphans="first_as_open"
    )


def purchase_projection_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-level attribution projection."""
    return projection.purchase_projection_by_user(
        raw_clicks(spark, data_dir), raw_purchases(spark, data_dir)
    )


def session_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session of every used open and purchase event."""
    return sessions.session_assignment(raw_clicks(spark, data_dir))


def purchase_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and channel of every purchase event's session."""
    return sessions.purchase_event_attribution(raw_clicks(spark, data_dir))


def attribution_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose campaigns differ between session-level and user-level attribution.

    Both projections are reduced to a sorted list of campaigns per purchase
    id first, then compared with a full outer join on the id.  The rules agree
    on equal lists that are not empty.
    """

    def campaigns(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("purchaseId").agg(F.array_sort(F.collect_set("campaignId")).alias(name))

    names = ("session_campaigns", "user_campaigns")
    both = campaigns(purchase_projection(spark, data_dir), names[0]).join(
        campaigns(purchase_projection_by_user(spark, data_dir), names[1]), "purchaseId", "full_outer"
    )
    none = F.array().cast("array<string>")
    compared = both.select("purchaseId", *[F.coalesce(n, none).alias(n) for n in names])
    return compared.where((F.size(names[0]) == 0) | (F.col(names[0]) != F.col(names[1])))


# --- accounts and devices -------------------------------------------------------


def sign_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's log of accounts signing in on devices."""
    return readers.read_parquet(spark, table_path(data_dir, config.DEVICE_SIGN_INS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by the devices they share, directly or through others."""
    return accounts.linked_accounts(sign_ins(spark, data_dir))


def cross_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the latest open by any account that shares devices with the buyer."""
    return accounts.cross_account_attribution(
        raw_clicks(spark, data_dir), raw_purchases(spark, data_dir), sign_ins(spark, data_dir)
    )


def platform_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed purchases and revenue by platform, campaign and channel."""
    return accounts.platform_attribution(
        raw_clicks(spark, data_dir), raw_purchases(spark, data_dir), sign_ins(spark, data_dir)
    )


# --- metrics over the stored projection ---------------------------------------


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns by confirmed revenue in the stored projection."""
    return metrics.top_campaigns(stored_projection(spark, data_dir))


def top_campaigns_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns as SQL over the stored projection (SQL null summation)."""
    return metrics.top_campaigns_sql(spark, stored_projection(spark, data_dir))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue of every campaign in the stored projection."""
    return metrics.campaign_revenue(stored_projection(spark, data_dir))


def channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasing sessions per campaign and channel."""
    return metrics.channel_sessions(stored_projection(spark, data_dir))


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one leading channel per campaign."""
    return metrics.top_channel(stored_projection(spark, data_dir))


def top_channels_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every jointly leading channel per campaign."""
    return metrics.top_channels_with_ties(stored_projection(spark, data_dir))


def top_channels_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading channels with ties as SQL over the stored projection."""
    return metrics.top_channels_sql(spark, stored_projection(spark, data_dir))


def unbeaten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels no channel of an equal campaign beats; the null campaign keeps all."""
    return metrics.unbeaten_channels(stored_projection(spark, data_dir))


def top_channels_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading channels computed straight from raw rows through session attribution."""
    return metrics.top_channels_with_ties(purchase_projection(spark, data_dir))


def top_campaigns_by_user_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns when purchases are attributed by the user-level rule."""
    return metrics.top_campaigns(purchase_projection_by_user(spark, data_dir))


# --- loaders -----------------------------------------------------------------


def load_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream: times parsed, attributes decoded, every row kept."""
    return readers.load_clickstream(spark, table_path(data_dir, config.APP_EVENTS))


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed billing rows: purchase time parsed, every row kept."""
    return readers.load_purchases(spark, table_path(data_dir, config.PURCHASE_RECORDS))


def scan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored projection with uniform columns and times cut to seconds."""
    return stored_projection(spark, data_dir)


def decode_attributes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clickstream row with its attribute text decoded as lenient JSON."""
    return raw_clicks(spark, data_dir).select(
        "userId", "eventId", "eventType", "attributes",
        attribute_functions.decode_attributes_json("attributes").alias("attributes_map"),
    )


# --- jobs (each run writes to fresh locations under the session's work folder) --


def _inputs(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, config.APP_EVENTS), table_path(data_dir, config.PURCHASE_RECORDS)


def projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session-level projection job into a fresh location and return the stored rows."""
    clicks, purchases = _inputs(data_dir)
    return jobs.projection_job(spark, clicks, purchases, fresh_path(spark, "projection"))


def projection_job_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-level projection job into a fresh location and return the stored rows."""
    clicks, purchases = _inputs(data_dir)
    return jobs.projection_job(spark, clicks, purchases, fresh_path(spark, "projection-by-user"), rule="user")


def top_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored projection's campaigns into a fresh location; rows in rank order."""
    stored = table_path(data_dir, config.ATTRIBUTED_PURCHASES)
    return jobs.top_campaigns_job(spark, stored, fresh_path(spark, "top-campaigns"))


def top_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored projection's leading channels (ties kept) into a fresh location."""
    stored = table_path(data_dir, config.ATTRIBUTED_PURCHASES)
    return jobs.top_channels_job(spark, stored, fresh_path(spark, "top-channels"))


def attribution_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows to projection, top campaigns and leading channels; returns the ranking."""
    clicks, purchases = _inputs(data_dir)
    run = fresh_path(spark, "reports")
    return jobs.attribution_reports_run(
        spark, clicks, purchases, f"{run}/projection", f"{run}/top_campaigns", f"{run}/top_channels"
    )


def projection_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored projection into few files per day with one schema."""
    stored = table_path(data_dir, config.ATTRIBUTED_PURCHASES)
    return jobs.compact_projection(spark, stored, fresh_path(spark, "compacted"))


def _ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    run = fresh_path(spark, "ingest")
    return jobs.ingest_clickstream(
        spark, table_path(data_dir, config.APP_EVENTS), f"{run}/events", f"{run}/quarantine"
    )


def clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated clickstream table written partitioned by event day."""
    return _ingest(spark, data_dir)[0]


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clickstream rows rejected by ingestion, with their reason."""
    return _ingest(spark, data_dir)[1]


def purchase_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows merged into one current row per purchase id, stored as a keyed table."""
    batch = raw_purchases(spark, data_dir)
    return jobs.upsert_purchases(spark, None, batch, fresh_path(spark, "purchases-current"))


# --- reports -------------------------------------------------------------------


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases and confirmed revenue per channel."""
    return reports.daily_channel_revenue(stored_projection(spark, data_dir))


def top_campaigns_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three campaigns with the most confirmed revenue on each day."""
    return reports.top_campaigns_per_day(stored_projection(spark, data_dir))


def campaign_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue by campaign and channel with subtotals and a total."""
    return reports.campaign_channel_rollup(stored_projection(spark, data_dir))


def channel_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign in one column per known channel."""
    return reports.channel_revenue_pivot(stored_projection(spark, data_dir))


def projection_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct purchases and confirmed revenue per day partition."""
    return reports.projection_partition_summary(stored_projection(spark, data_dir))


def weekly_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of distinct purchasing sessions per week."""
    return reports.weekly_channel_share(stored_projection(spark, data_dir))


def hourly_purchase_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and confirmed revenue by weekday and hour."""
    return reports.hourly_purchase_heatmap(stored_projection(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign days far above the trailing fourteen-day mean."""
    return reports.revenue_anomalies(stored_projection(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confirmed amounts per campaign."""
    return reports.approx_cost_quantiles(stored_projection(spark, data_dir))


def campaign_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last open, active days and opens of every campaign."""
    return reports.campaign_activity_span(raw_clicks(spark, data_dir))


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users reached by each campaign through opens."""
    return reports.campaign_reach(raw_clicks(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per campaign (HyperLogLog++)."""
    return reports.approx_campaign_reach(raw_clicks(spark, data_dir))


def cross_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users reached through both channels of each channel pair."""
    return reports.cross_channel_overlap(raw_clicks(spark, data_dir))


def heavy_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users producing at least 1% of all clickstream rows."""
    return reports.heavy_user_detection(spark, raw_clicks(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, late rows and the worst lateness."""
    return reports.late_arrival_report(raw_clicks(spark, data_dir))


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute keys per event type, their distinct values, and undecodable text."""
    return reports.attribute_key_profile(raw_clicks(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app session with its campaign, channel, span and counts."""
    return reports.session_summary(raw_clicks(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching search, view and purchase per campaign."""
    return reports.campaign_funnel(raw_clicks(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from session open to purchase events per campaign."""
    return reports.time_to_purchase(raw_clicks(spark, data_dir))


def orphan_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose purchase events come before any open."""
    return reports.orphan_purchase_report(raw_clicks(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement sessions split after thirty idle minutes."""
    return reports.inactivity_sessions(raw_clicks(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by week of first activity."""
    return reports.cohort_retention(raw_clicks(spark, data_dir))


def user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each purchasing user."""
    return reports.user_rfm(raw_clicks(spark, data_dir), readers.type_purchases(raw_purchases(spark, data_dir)))


def unmatched_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids seen only in the clickstream or only in billing."""
    return reports.unmatched_purchase_report(raw_clicks(spark, data_dir), raw_purchases(spark, data_dir))


def duplicate_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids billed more than once and how their copies differ."""
    return reports.duplicate_purchase_report(raw_purchases(spark, data_dir))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase credited to the user's first open."""
    return reports.first_touch_attribution(
        raw_clicks(spark, data_dir), readers.type_purchases(raw_purchases(spark, data_dir))
    )


def user_journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels of the opens between consecutive purchases of each user."""
    return reports.user_journey_paths(raw_clicks(spark, data_dir))


def abandoned_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each user viewed without buying anything since."""
    return products.abandoned_product_views(raw_clicks(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often viewed in the same sessions as each product."""
    return products.related_products(raw_clicks(spark, data_dir))


# --- multi-touch attribution -----------------------------------------------------


def _billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.type_purchases(raw_purchases(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed value split equally among the opens of the 30 days before."""
    return multitouch.linear_attribution(raw_clicks(spark, data_dir), _billing(spark, data_dir))


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """40/20/40 split of confirmed value among the opens before a purchase."""
    return multitouch.position_based_attribution(raw_clicks(spark, data_dir), _billing(spark, data_dir))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed value split by a seven-day half-life over the opens before."""
    return multitouch.time_decay_attribution(spark, raw_clicks(spark, data_dir), _billing(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each campaign and channel under five attribution models."""
    return multitouch.attribution_model_comparison(raw_clicks(spark, data_dir), _billing(spark, data_dir))


def channel_assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting journeys each channel assists and closes."""
    return reports.channel_assisted_conversions(raw_clicks(spark, data_dir))


def campaign_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per acquired user by campaign and week since their first open."""
    return reports.campaign_ltv(raw_clicks(spark, data_dir), _billing(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel removal effects in a first-order Markov chain of journeys."""
    return multitouch.markov_channel_attribution(spark, raw_clicks(spark, data_dir))


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley credit of conversions to channels over journey channel sets."""
    return multitouch.shapley_channel_attribution(raw_clicks(spark, data_dir))


# --- sketches and models ---------------------------------------------------------


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign pairs with strongly overlapping audiences (MinHash estimate)."""
    return sketches.approx_campaign_overlap(raw_clicks(spark, data_dir))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sessions before the cut, save the model, score later sessions."""
    return models.purchase_propensity(raw_clicks(spark, data_dir), fresh_path(spark, "model-propensity"))


def user_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on history before the cut, save the model, estimate each user's next thirty days."""
    return value.user_value(
        raw_clicks(spark, data_dir), _billing(spark, data_dir), fresh_path(spark, "model-value")
    )


def confirmation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on purchases before the cut, save the model, score later purchases."""
    return models.confirmation_risk(raw_purchases(spark, data_dir), fresh_path(spark, "model-confirmation"))


def user_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means user segments on activity features."""
    return models.user_segments(raw_clicks(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day confirmed revenue forecast per campaign."""
    return models.daily_revenue_forecast(stored_projection(spark, data_dir))


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: purchase events attributed, made before any open, billed, projected."""
    return reports.attribution_coverage(raw_clicks(spark, data_dir), raw_purchases(spark, data_dir))


# --- building blocks, each over the tables ------------------------------------------


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored projection read as plain Parquet (all stored columns)."""
    return readers.read_parquet(spark, table_path(data_dir, config.ATTRIBUTED_PURCHASES))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored projection bound to the projection schema (extra columns dropped)."""
    return readers.conform_projection(scan_parquet(spark, data_dir))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign revenue written as Parquet to a fresh location (refusing an existing one), read back."""
    target = fresh_path(spark, "campaign-revenue")
    from clickpath.sources import writers

    writers.write_parquet(campaign_revenue(spark, data_dir), target)
    return spark.read.parquet(target)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored projection rewritten partitioned by year, month and date, read back."""
    from clickpath.functions.calendar import PARTITION_COLUMNS
    from clickpath.sources import schemas, writers

    target = fresh_path(spark, "partitioned")
    writers.write_partitioned(stored_projection(spark, data_dir), target, PARTITION_COLUMNS)
    return spark.read.schema(schemas.STORED_PROJECTION).parquet(target)


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used opens and purchases: known user, readable time, exact type."""
    return sessions.used_events(raw_clicks(spark, data_dir)).select(
        "userId", "eventId", "eventType", "eventTime", "attributesText"
    )


def filter_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored projection rows of confirmed purchases."""
    return metrics.confirmed(stored_projection(spark, data_dir))


def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and amount of every confirmed row, a missing amount as 0."""
    return metrics.confirmed(stored_projection(spark, data_dir)).select(
        "campaignId", F.coalesce("billingCost", F.lit(0.0)).alias("revenue")
    )


def user_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-level attribution rows before joining billing."""
    return projection.user_attributions(raw_clicks(spark, data_dir)).select(
        "purchaseId", "sessionId", "campaignId", "channelId"
    )


def merge_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the last value of each attribution key over the user's events."""
    return projection.merged_user_attributes(
        sessions.with_attributes(sessions.used_events(raw_clicks(spark, data_dir)))
    )


def join_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session attribution rows joined to typed billing rows on the purchase id."""
    return projection.join_purchases(
        projection.session_attributions(raw_clicks(spark, data_dir)).drop("userId", "eventTime"),
        readers.type_purchases(raw_purchases(spark, data_dir)),
    )


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (campaign, channel, session) triples of the stored projection."""
    return metrics.distinct_sessions(stored_projection(spark, data_dir))


def order_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every used event with its 1-based position in its user's order."""
    events = sessions.used_events(raw_clicks(spark, data_dir))
    ordered = sessions.assign_sessions(events, with_position=True)
    return ordered.select("userId", "eventId", "eventType", "eventTime", "position")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clickstream time text next to its parsed timestamp."""
    from clickpath.functions.times import parse_event_time

    return raw_clicks(spark, data_dir).select(
        "eventId", F.col("eventTime").alias("eventTimeText"), parse_event_time("eventTime").alias("eventTime")
    )


def decode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw attribute text next to its decoded map."""
    return raw_clicks(spark, data_dir).select(
        "eventId", "attributes", attribute_functions.decode_attributes("attributes").alias("attributes_map")
    )


def lookup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign, channel and purchase id looked up in every event's decoded attributes."""
    decoded = raw_clicks(spark, data_dir).select(
        "eventId", "eventType", attribute_functions.decode_attributes("attributes").alias("m")
    )
    return decoded.select(
        "eventId",
        "eventType",
        attribute_functions.attribute("m", config.CAMPAIGN_ID).alias("campaignId"),
        attribute_functions.attribute("m", config.CHANNEL_ID).alias("channelId"),
        attribute_functions.attribute("m", config.PURCHASE_ID).alias("purchaseId"),
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-level projection with year, month and day of month of the purchase time."""
    from clickpath.functions.calendar import with_calendar_columns

    return with_calendar_columns(purchase_projection(spark, data_dir))
