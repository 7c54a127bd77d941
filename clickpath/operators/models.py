"""Models: purchase propensity, confirmation risk, user segments and revenue forecast.

Models are Spark ML pipelines trained on the cluster; features are built
with DataFrame expressions from the same sessionized and de-duplicated
tables the reports use.  Trained models are saved so later scoring runs can
load them instead of retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.money import exact_sum_if
from clickpath.functions.times import parse_event_time
from clickpath.operators.quality import current_purchases
from clickpath.operators.reports import session_activity
from clickpath.session import work_dir

TRAIN_CUTOFF = "2023-12-01 00:00:00"


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _probability(scored: DataFrame):
    return vector_to_array(scored["probability"])[1]


def session_features(raw_clicks: DataFrame) -> DataFrame:
    """Per session: label (holds a purchase event) and features known without its purchases."""
    sessions = session_activity(raw_clicks)
    return sessions.select(
        "sessionId",
        "opened_at",
        F.coalesce("campaignId", F.lit("none")).alias("campaign"),
        F.coalesce("channelId", F.lit("none")).alias("channel"),
        F.hour("opened_at").cast("string").alias("hour"),
        F.weekday("opened_at").cast("string").alias("weekday"),
        F.log1p("searches").alias("searches"),
        F.log1p("views").alias("views"),
        F.log1p(F.col("seq") - 1).alias("earlier_sessions"),
        (F.col("purchase_events") > 0).cast("double").alias("label"),
    )


def purchase_propensity(raw_clicks: DataFrame, model_path: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Train on sessions opened before ``cutoff``, save the model, score the later sessions.

    The feature table is checkpointed once, so the pipeline's several
    passes (indexing, encoding, optimisation) do not recompute sessions.
    """
    work_dir(raw_clicks.sparkSession)
    rows = session_features(raw_clicks).checkpoint()
    cut = F.lit(cutoff).cast("timestamp")
    pipeline = _classifier(
        ["campaign", "channel", "hour", "weekday"], ["searches", "views", "earlier_sessions"], "label"
    )
    model = pipeline.fit(rows.where(F.col("opened_at") < cut))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows.where(F.col("opened_at") >= cut))
    return scored.select("sessionId", _probability(scored).alias("purchase_probability"))


def confirmation_features(raw_purchases: DataFrame) -> DataFrame:
    """Current purchases with a flag, cost and time: label and amount/time features."""
    rows = current_purchases(raw_purchases).where(
        F.col("isConfirmed").isNotNull() & F.col("billingCost").isNotNull() & F.col("purchaseTime").isNotNull()
    )
    return rows.select(
        "purchaseId",
        "purchaseTime",
        F.log1p(F.greatest(F.col("billingCost"), F.lit(0.0))).alias("log_cost"),
        F.hour("purchaseTime").cast("string").alias("hour"),
        F.weekday("purchaseTime").cast("string").alias("weekday"),
        F.col("isConfirmed").cast("double").alias("label"),
    )


def confirmation_risk(raw_purchases: DataFrame, model_path: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Train on purchases before ``cutoff``, save the model, score the later purchases."""
    work_dir(raw_purchases.sparkSession)
    rows = confirmation_features(raw_purchases).checkpoint()
    cut = F.lit(cutoff).cast("timestamp")
    pipeline = _classifier(["hour", "weekday"], ["log_cost"], "label")
    model = pipeline.fit(rows.where(F.col("purchaseTime") < cut))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows.where(F.col("purchaseTime") >= cut))
    return scored.select("purchaseId", _probability(scored).alias("confirm_probability"))


def user_activity_features(raw_clicks: DataFrame) -> DataFrame:
    """Per user: log counts of opens, all valid events and purchases (repeats counted)."""
    rows = raw_clicks.where(
        F.col("userId").isNotNull()
        & F.col("eventType").isin(*config.EVENT_TYPES)
        & parse_event_time("eventTime").isNotNull()
    )
    return rows.groupBy("userId").agg(
        F.log1p(F.count_if(F.col("eventType") == config.APP_OPEN)).alias("f_opens"),
        F.log1p(F.count(F.lit(1))).alias("f_events"),
        F.log1p(F.count_if(F.col("eventType") == config.PURCHASE)).alias("f_purchases"),
    )


FEATURES = ["f_opens", "f_events", "f_purchases"]


def _nearest(centers: list[list[float]]) -> F.Column:
    """Index of the nearest center (ties to the lower index), as a column expression."""
    distances = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)) for c in centers
    ]
    best = F.lit(0)
    best_distance = distances[0]
    for i in range(1, len(distances)):
        closer = distances[i] < best_distance
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_distance = F.when(closer, distances[i]).otherwise(best_distance)
    return best


def user_segments(raw_clicks: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments of users, refined until centers are the means of their members.

    Spark ML's k-means (k-means|| start) gives the first centers; Lloyd
    rounds then alternate assigning users to the nearest center and moving
    centers to their members' means until no user moves.  A segment that loses
    all its users starts again at the user farthest from their center.  Only
    the k centers travel to the driver each round.  The features table is checkpointed so
    rounds do not recompute it.
    """
    work_dir(raw_clicks.sparkSession)
    features = user_activity_features(raw_clicks).checkpoint()
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    fitted = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(assembled)
    centers = [list(map(float, c)) for c in fitted.clusterCenters()]
    assigned = features.withColumn("cluster", _nearest(centers)).checkpoint()
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        by_cluster = {r["cluster"]: [r[f] for f in FEATURES] for r in means}
        centers = [by_cluster.get(i, centers[i]) for i in range(k)]
        for empty in set(range(k)) - by_cluster.keys():
            gaps = [
                F.when(F.col("cluster") == i, sum((F.col(f) - c[j]) ** 2 for j, f in enumerate(FEATURES)))
                for i, c in enumerate(centers)
            ]
            farthest = assigned.select(*FEATURES, F.coalesce(*gaps).alias("gap")).orderBy(
                F.desc("gap"), *FEATURES
            ).first()
            if farthest and farthest["gap"] > 0:
                centers[empty] = [farthest[f] for f in FEATURES]
                break
        moved = assigned.withColumn("next", _nearest(centers)).checkpoint()
        changed = moved.where(F.col("next") != F.col("cluster")).count()
        assigned = moved.drop("cluster").withColumnRenamed("next", "cluster")
        if changed == 0:
            break
    return assigned.select("userId", *FEATURES, F.col("cluster").cast("int").alias("cluster"))


def _covered_days(daily: DataFrame, most_idle_days: int):
    """First and last day of the longest stretch without a gap of more than ``most_idle_days``.

    A few purchases with a wrong date lie far from all others and open stretches
    of their own.  There is one row per calendar day, so one task orders them.
    """
    in_order = Window.orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_order)) > most_idle_days
    return (
        daily.select("day")
        .distinct()
        .withColumn("opens", F.coalesce(gap.cast("int"), F.lit(0)))
        .withColumn("stretch", F.sum("opens").over(in_order))
        .groupBy("stretch")
        .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first"), F.max("day").alias("last"))
        .orderBy(F.desc("days"), F.desc("last"))
        .select("first", "last")
        .first()
    )


def daily_revenue_forecast(
    projection: DataFrame, horizon_days: int = 14, most_idle_days: int = 90
) -> DataFrame:
    """Forecast each campaign's daily confirmed revenue for the next ``horizon_days`` days.

    Seasonal mean: the forecast for a future day is the mean confirmed revenue
    of the same weekday over the whole history (days without purchases count
    as 0).  History runs from the first to the last day in the data; days that lie
    more than ``most_idle_days`` apart from the rest, such as a purchase dated
    years ahead, are left out.
    Columns: campaignId, day, forecast_revenue.
    """
    rows = projection.where(F.col("purchaseTime").isNotNull() & F.col("campaignId").isNotNull())
    confirmed_flag = F.coalesce(F.col("isConfirmed"), F.lit(False))
    daily = rows.groupBy("campaignId", F.to_date("purchaseTime").alias("day")).agg(
        exact_sum_if(confirmed_flag, "billingCost").alias("revenue")
    )
    first_day, last_day = _covered_days(daily, most_idle_days) or (None, None)
    daily = daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    # How often the weekday occurs from the first to the last day.
    skipped = F.pmod(F.col("weekday") - F.weekday(first), F.lit(7))
    occurrences = F.floor((F.date_diff(last, first) - skipped) / 7) + 1
    per_weekday = (
        daily.withColumn("weekday", F.weekday("day"))
        .groupBy("campaignId", "weekday")
        .agg(F.sum("revenue").alias("revenue"))
        .select("campaignId", "weekday", (F.col("revenue") / occurrences).alias("forecast_revenue"))
    )
    campaigns = daily.select("campaignId").distinct()
    future = campaigns.select(
        "campaignId",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day"),
    ).withColumn("weekday", F.weekday("day"))
    return future.join(per_weekday, ["campaignId", "weekday"], "left").select(
        "campaignId", "day", F.coalesce("forecast_revenue", F.lit(0.0)).alias("forecast_revenue")
    )

