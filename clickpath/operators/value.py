"""How much confirmed revenue each app user will bring in the next weeks.

Most users bring nothing, so the estimate has two parts: the chance of any
revenue, and the amount where there is some.  Both are regressions on the
user's history up to a day, learnt from the last period that is over, and
their product is scaled so that its total over that period is the actual one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.money import exact_sum_if
from clickpath.operators.reports import purchase_conversions
from clickpath.operators.sessions import used_events
from clickpath.rounds import RoundTable

CUT = "2023-12-01 00:00:00"
DAYS = 30


def _days(earlier: Column, later: Column) -> Column:
    return (F.unix_seconds(later) - F.unix_seconds(earlier)) / 86400


def log_start(events: DataFrame) -> Column:
    """When the log begins; a few events with much earlier, wrong dates don't matter."""
    seconds = events.agg(F.percentile_approx(F.unix_seconds("eventTime"), 0.001, 10_000)).first()[0]
    return F.timestamp_seconds(F.lit(seconds).cast("long"))


def user_history(
    events: DataFrame, conversions: DataFrame, until: Column, start: Column, days: int = DAYS
) -> DataFrame:
    """Features of every user with an event before ``until``, from what happened before it.

    Counts cover the last ``days``, the last week, and the whole log since
    ``start`` as a rate per ``days``.  No feature grows with the time the log
    covers, so a model learnt at one day holds at a later one.
    """
    # How many times ``days`` the log covers.
    covered = F.greatest(F.coalesce(_days(start, until), F.lit(0.0)) / days, F.lit(1.0))
    spans = {"month": days, "week": 7}
    since = {
        name: F.col("eventTime") >= until - F.make_dt_interval(F.lit(span)) for name, span in spans.items()
    }
    activity = events.where(F.col("eventTime") < until).groupBy("userId").agg(
        *[
            F.log1p(F.count_if((F.col("eventType") == kind) & within)).alias(f"{name}_{kind}")
            for name, within in since.items()
            for kind in config.EVENT_TYPES
        ],
        *[
            F.log1p(F.count_if(F.col("eventType") == kind) / covered).alias(f"usual_{kind}")
            for kind in config.EVENT_TYPES
        ],
        F.log1p(F.least(_days(F.max("eventTime"), until), F.lit(float(days)))).alias("idle"),
        F.log1p(F.least(_days(F.min("eventTime"), until), F.lit(float(days)))).alias("known"),
    )
    revenue = F.greatest(exact_sum_if(since["month"], "billingCost"), F.lit(0.0))
    paid = conversions.where(F.col("eventTime") < until).groupBy("userId").agg(
        F.log1p(revenue).alias("month_revenue")
    )
    return activity.join(paid, "userId", "left").na.fill(0.0)


def revenue_from(conversions: DataFrame, start: Column, days: int = DAYS) -> DataFrame:
    """``userId`` and ``revenue``: confirmed revenue in the ``days`` from ``start``."""
    end = start + F.make_dt_interval(F.lit(days))
    within = conversions.where((F.col("eventTime") >= start) & (F.col("eventTime") < end))
    return within.groupBy("userId").agg(exact_sum_if(F.lit(True), "billingCost").alias("revenue"))


def fit_user_value(history: DataFrame) -> PipelineModel:
    """Learn ``predicted_revenue`` from rows of features with their later ``revenue``."""
    names = [c for c in history.columns if c not in ("userId", "revenue")]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    rows = assembler.transform(history).select(
        "features",
        "revenue",
        (F.col("revenue") > 0).cast("double").alias("pays"),
        F.log1p(F.greatest("revenue", F.lit(0.0))).alias("log_revenue"),
    )
    found = rows.agg(F.avg("pays"), F.max("log_revenue"), F.sum("revenue")).first()
    share, most, total = (value or 0.0 for value in found)
    if not 0 < share < 1:
        # Nobody to tell apart: everybody brings the mean, which is 0 without any revenue.
        mean = rows.agg(F.avg("revenue")).first()[0] or 0.0
        constant = SQLTransformer(statement=f"SELECT *, {max(mean, 0.0)!r}D AS predicted_revenue FROM __THIS__")
        return PipelineModel([assembler, constant])
    chance = GeneralizedLinearRegression(
        family="binomial", labelCol="pays", predictionCol="chance", regParam=0.01
    ).fit(rows)
    amount = LinearRegression(labelCol="log_revenue", predictionCol="log_amount", regParam=0.1).fit(
        rows.where("pays = 1")
    )
    # No amount is predicted that nobody has reached.
    expected = f"chance * EXPM1(LEAST(GREATEST(log_amount, 0D), {most!r}D))"
    both = PipelineModel([assembler, chance, amount])
    predicted = both.transform(history).agg(F.sum(F.expr(expected))).first()[0]
    scale = max(total, 0.0) / predicted if predicted else 0.0
    scaled = SQLTransformer(statement=f"SELECT *, {scale!r}D * {expected} AS predicted_revenue FROM __THIS__")
    return PipelineModel([*both.stages, scaled])


def user_value(
    raw_clicks: DataFrame, purchases: DataFrame, model_path: str, cut: str = CUT, days: int = DAYS
) -> DataFrame:
    """Estimate each user's confirmed revenue in the ``days`` from ``cut``.

    The model learns from events before the cut only: what users did up to
    ``days`` before it, and what they then brought in until the cut.  It is
    saved under ``model_path``.  Scores every user with an event before the cut.
    Columns: userId, predicted_revenue.
    """
    at = F.lit(cut).cast("timestamp")
    before = at - F.make_dt_interval(F.lit(days))
    known = F.col("eventTime") < at
    events = used_events(raw_clicks, config.EVENT_TYPES).where(known).select("userId", "eventType", "eventTime")
    conversions = RoundTable("conversions").write(
        purchase_conversions(raw_clicks, purchases).where(known).select("userId", "eventTime", "billingCost")
    )
    start = log_start(events)
    past = user_history(events, conversions, before, start, days).join(
        revenue_from(conversions, before, days), "userId", "left"
    )
    model = fit_user_value(RoundTable("user-history").write(past.na.fill(0.0, ["revenue"])))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(user_history(events, conversions, at, start, days))
    return scored.select("userId", "predicted_revenue")
