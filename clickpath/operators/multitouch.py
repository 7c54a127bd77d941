"""Multi-touch and data-driven channel attribution.

A conversion is a used purchase event joined to a confirmed billing row
(repeats multiply); its value is the billing cost (null as 0).  Its touches
are the same user's opens ordered before it whose time is at most the
lookback (30 days) earlier.  Opens sort before purchases of the same second,
so the touches of a conversion at time ``t`` are exactly the opens with time
in ``[t - lookback, t]``.

Credit is never computed per (conversion, touch) pair: one very active user
could have millions of such pairs.  Instead:

* each user's opens are numbered in order (``seq``), so a conversion's
  touches are the contiguous range ``[lo, hi]`` of open numbers, found with
  running open counts at two query points;
* linear and position-based credit are range additions over that range,
  done with a difference array and a running sum over open numbers;
* time-decay credit uses exponentially weighted running sums within blocks of
  time as long as the lookback, for each conversion's weights and each open's
  credit.

All running sums use the chunked scan, so the work stays balanced however
active one user is.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.money import exact_sum
from clickpath.operators.metrics import confirmed
from clickpath.operators.scan import ordered_scan, time_chunk
from clickpath.operators.sessions import ORDER, used_events, with_attributes
from clickpath.session import fresh_path

LOOKBACK_SECONDS = 30 * 24 * 3600
HALF_LIFE_SECONDS = 7 * 24 * 3600
SEQ_CHUNK = 4096


def _seconds(ts):
    return F.unix_seconds(ts)


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, as it is needed more than once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conversion_groups(events: DataFrame, purchases_typed: DataFrame) -> DataFrame:
    """Conversions grouped by user and second: total value V and count K.

    All conversions of one user in one second share the same touches.
    """
    purchase_events = with_attributes(events.where(~F.col("isOpen"))).select(
        "userId", "eventTime", "purchaseId"
    )
    billing = confirmed(purchases_typed).select("purchaseId", "billingCost")
    return (
        purchase_events.join(billing, "purchaseId")
        .groupBy("userId", "eventTime")
        .agg(exact_sum("billingCost").alias("V"), F.count(F.lit(1)).alias("K"))
    )


def touch_ranges(
    events: DataFrame, conversions: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Open numbers per user and the touch range of every conversion group.

    Returns ``(opens, ranges)``: opens with ``seq`` (1-based per user) and
    their decoded campaign and channel; ranges with userId, eventTime, V, K,
    ``lo``, ``hi`` and ``n`` (number of touches, possibly 0).
    """
    base = events.select(
        "userId", "eventTime", "typeRank", "eventId", "attributesText", "isOpen",
        F.lit(None).cast("string").alias("probe"),
    )
    probes = conversions.select("userId", F.col("eventTime").alias("convTime"))
    queries = probes.select(
        "userId",
        F.col("convTime").alias("eventTime"),
        F.lit(1).alias("typeRank"),
        F.lit(None).cast("string").alias("eventId"),
        F.lit(None).cast("string").alias("attributesText"),
        F.lit(False).alias("isOpen"),
        F.lit("hi").alias("probe"),
    ).unionByName(
        probes.select(
            "userId",
            F.timestamp_seconds(_seconds("convTime") - F.lit(lookback + 1)).alias("eventTime"),
            F.lit(1).alias("typeRank"),
            F.lit(None).cast("string").alias("eventId"),
            F.lit(None).cast("string").alias("attributesText"),
            F.lit(False).alias("isOpen"),
            F.lit("lo").alias("probe"),
        )
    )
    stream = base.unionByName(queries).withColumn(
        "convTime",
        F.when(F.col("probe") == "hi", F.col("eventTime")).when(
            F.col("probe") == "lo", F.timestamp_seconds(_seconds("eventTime") + F.lit(lookback + 1))
        ),
    )
    scanned = ordered_scan(
        stream,
        ["userId"],
        [F.col(c) for c in ORDER],
        time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS),
        sums={"seq": F.col("isOpen").cast("long")},
        # A purchase event adds two probes at most.
        counted=events.select(
            "userId", F.explode(F.array_repeat(F.lit(0), F.when(F.col("isOpen"), 1).otherwise(3)))
        ),
    )
    opens = with_attributes(scanned.where(F.col("isOpen"))).select(
        "userId", "seq", "eventTime", "campaignId", "channelId"
    )
    answers = (
        scanned.where(F.col("probe").isNotNull())
        .groupBy("userId", F.col("convTime").alias("eventTime"))
        .pivot("probe", ["lo", "hi"])
        .agg(F.max("seq"))
    )
    ranges = conversions.join(answers, ["userId", "eventTime"]).select(
        "userId",
        "eventTime",
        "V",
        "K",
        (F.col("lo") + 1).alias("lo"),
        F.col("hi").alias("hi"),
        (F.col("hi") - F.col("lo")).alias("n"),
    )
    return opens, ranges


def _range_adds(ranges: DataFrame, adds: list[tuple]) -> DataFrame:
    """Difference-array rows for range additions over open numbers, in one pass.

    ``adds`` holds ``(condition, lo, hi, revenue, conversions, covers)``; for
    each range row meeting ``condition`` the amounts are added to open numbers
    ``lo..hi``.  ``covers`` marks the addition that counts, exactly in
    integers, the conversion groups having the open among their touches.
    """
    entries = []
    for condition, lo, hi, revenue, conversions, covers in adds:
        one = F.lit(1 if covers else 0).cast("long")
        for at, sign in ((lo, 1), (hi + 1, -1)):
            entries.append(
                F.when(
                    condition,
                    F.struct(
                        at.cast("long").alias("seq"),
                        (revenue * sign).cast("double").alias("r"),
                        (conversions * sign).cast("double").alias("k"),
                        (one * sign).alias("c"),
                    ),
                )
            )
    rows = ranges.select("userId", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("d"))
    return rows.select("userId", "d.seq", "d.r", "d.k", "d.c")


def _credit_opens(opens: DataFrame, diffs: DataFrame) -> DataFrame:
    """Apply difference rows to opens by a running sum over open numbers; group by channel."""
    diff_rows = diffs.groupBy("userId", "seq").agg(
        F.sum("r").alias("r"), F.sum("k").alias("k"), F.sum("c").alias("c")
    )
    stream = diff_rows.select(
        "userId", "seq", F.lit(0).alias("kind"), "r", "k", "c",
        F.lit(None).cast("string").alias("campaignId"),
        F.lit(None).cast("string").alias("channelId"),
    ).unionByName(
        opens.select(
            "userId", "seq", F.lit(1).alias("kind"),
            F.lit(0.0).alias("r"), F.lit(0.0).alias("k"), F.lit(0).cast("long").alias("c"),
            "campaignId", "channelId",
        )
    )
    scanned = ordered_scan(
        stream,
        ["userId"],
        [F.col("seq"), F.col("kind")],
        F.floor(F.col("seq") / F.lit(SEQ_CHUNK)),
        sums={"credit_r": F.col("r"), "credit_k": F.col("k"), "covering": F.col("c")},
        counted=diffs.select("userId").unionByName(opens.select("userId")),
    )
    return (
        scanned.where((F.col("kind") == 1) & (F.col("covering") > 0))
        .groupBy("campaignId", "channelId")
        .agg(
            F.sum("credit_r").alias("credited_revenue"),
            F.sum("credit_k").alias("credited_conversions"),
        )
    )


def _linear_credit(opens: DataFrame, ranges: DataFrame) -> DataFrame:
    n, lo, hi = F.col("n"), F.col("lo"), F.col("hi")
    diffs = _range_adds(ranges, [(n >= 1, lo, hi, F.col("V") / n, F.col("K") / n, True)])
    return _credit_opens(opens, diffs)


def linear_attribution(
    raw_clicks: DataFrame, purchases_typed: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Split each confirmed purchase's value equally among its touches."""
    events = used_events(raw_clicks)
    return _linear_credit(
        *touch_ranges(events, conversion_groups(events, purchases_typed), lookback)
    )


def _position_credit(opens: DataFrame, ranges: DataFrame) -> DataFrame:
    n, lo, hi = F.col("n"), F.col("lo"), F.col("hi")
    V, K = F.col("V"), F.col("K")
    middle = F.lit(0.2) / (n - 2)
    ends = F.lit(0.4) - middle
    zero = F.lit(0.0)
    diffs = _range_adds(
        ranges,
        [
            (n >= 1, lo, hi, zero, zero, True),
            (n >= 3, lo, hi, V * middle, K * middle, False),
            (n >= 3, lo, lo, V * ends, K * ends, False),
            (n >= 3, hi, hi, V * ends, K * ends, False),
            (n == 2, lo, lo, V * 0.5, K * 0.5, False),
            (n == 2, hi, hi, V * 0.5, K * 0.5, False),
            (n == 1, hi, hi, V, K, False),
        ],
    )
    return _credit_opens(opens, diffs)


def position_based_attribution(
    raw_clicks: DataFrame, purchases_typed: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """40% to the first and last touch, 20% shared by the touches between.

    One touch gets everything; two touches get half each.
    """
    events = used_events(raw_clicks)
    return _position_credit(
        *touch_ranges(events, conversion_groups(events, purchases_typed), lookback)
    )


def _decayed_sums(
    rows: DataFrame,
    probes: DataFrame,
    values: list[str],
    lookback: int,
    half_life: int,
    places: DataFrame | None = None,
) -> DataFrame:
    """For each probe, the sum of decayed ``values`` over the rows at most ``lookback`` before it.

    ``rows`` (userId, at, values) and ``probes`` (userId, at) lie on a line of
    whole seconds; a row ``d`` seconds before a probe counts 2^(-d / half_life).
    Returns userId, at, the sums and ``met``, the number of rows found; probes
    that meet none are left out.  ``places`` (userId, at) may stand in for
    ``rows`` where they are only counted, if those are costly to compute.

    The line is cut into blocks one second longer than the lookback, so a
    probe reaches into its own block, of which it needs all rows before it,
    and the block before, of which it needs the last rows.  Both are running
    sums within one block, one forwards and one backwards, with weights
    relative to the block's start.  Nothing is subtracted, and distant events
    do not matter.
    """
    width = lookback + 1
    block = F.floor(F.col("at") / F.lit(width))
    start = F.col("block") * F.lit(width)

    def decay(seconds):
        return F.pow(F.lit(2.0), seconds / F.lit(float(half_life)))

    def sides(df: DataFrame, kind: int, own, back, amounts: list) -> DataFrame:
        side = F.explode(F.array(own, back)).alias("side")
        return df.select("userId", "at", side, *amounts).select(
            "userId", "at", "side.*", F.lit(kind).alias("kind"), *values, "met"
        )

    def side(back: bool, of_block, position):
        return F.struct(
            F.lit(back).alias("back"),
            of_block.cast("long").alias("block"),
            position.cast("long").alias("position"),
        )

    at = F.col("at")
    weight = decay(at - block * F.lit(width))
    points = sides(
        rows, 0, side(False, block, at), side(True, block, -at),
        [*[(F.col(v) * weight).alias(v) for v in values], F.lit(1).cast("long").alias("met")],
    )
    asked = sides(
        probes, 1, side(False, block, at), side(True, block - 1, F.lit(lookback) - at),
        [*[F.lit(0.0).alias(v) for v in values], F.lit(0).cast("long").alias("met")],
    )

    def keys(df: DataFrame, back):
        side = F.explode(F.array(*[
            F.struct(F.lit(is_back).alias("back"), of_block.cast("long").alias("block"))
            for is_back, of_block in ((False, block), (True, back))
        ])).alias("side")
        return df.select("userId", side).select("userId", "side.*")

    scanned = ordered_scan(
        points.unionByName(asked),
        ["userId", "back", "block"],
        [F.col("position"), F.col("kind")],
        F.floor(F.col("position") / F.lit(config.DEFAULT_CHUNK_SECONDS)),
        sums={f"sum_{v}": F.col(v) for v in [*values, "met"]},
        counted=keys(rows if places is None else places, block).unionByName(keys(probes, block - 1)),
    )
    return (
        scanned.where(F.col("kind") == 1)
        .groupBy("userId", "at")
        .agg(
            *[F.sum(F.col(f"sum_{v}") * decay(start - at)).alias(v) for v in values],
            F.sum("sum_met").alias("met"),
        )
        .where("met > 0")
    )


def _decay_credit(opens: DataFrame, conversions: DataFrame, lookback: int, half_life: int) -> DataFrame:
    """Time-decay credit of decoded ``opens`` for conversions grouped by user and second."""
    conversions = conversions.select("userId", _seconds("eventTime").alias("at"), "V", "K")
    opens = _kept(
        opens.groupBy("userId", _seconds("eventTime").alias("at"), "campaignId", "channelId").agg(
            F.count(F.lit(1)).cast("double").alias("opens")
        ),
        "opens",
    )

    weights = _decayed_sums(
        opens, conversions.select("userId", "at"), ["opens"], lookback, half_life
    ).select("userId", "at", F.col("opens").alias("weight"))
    shares = conversions.join(weights, ["userId", "at"]).select(
        "userId",
        (-F.col("at")).alias("at"),
        (F.col("V") / F.col("weight")).cast("double").alias("revenue"),
        (F.col("K") / F.col("weight")).cast("double").alias("conversions"),
    )
    times = opens.select("userId", (-F.col("at")).alias("at")).distinct()
    places = conversions.select("userId", (-F.col("at")).alias("at"))
    credits = _decayed_sums(shares, times, ["revenue", "conversions"], lookback, half_life, places)
    return (
        opens.join(credits.withColumn("at", -F.col("at")), ["userId", "at"])
        .groupBy("campaignId", "channelId")
        .agg(
            F.sum(F.col("opens") * F.col("revenue")).alias("credited_revenue"),
            F.sum(F.col("opens") * F.col("conversions")).alias("credited_conversions"),
        )
    )


def time_decay_attribution(
    spark: SparkSession,
    raw_clicks: DataFrame,
    purchases_typed: DataFrame,
    lookback: int = LOOKBACK_SECONDS,
    half_life: int = HALF_LIFE_SECONDS,
) -> DataFrame:
    """Credit touches in proportion to 2^(-age / half_life), normalised per conversion.

    A conversion's weights are added up over its touches; an open's credit is
    the decayed sum of value over weight of the conversions that follow it
    within the lookback.  The second sum is the first one with time reversed.
    """
    events = used_events(raw_clicks)
    return _decay_credit(
        with_attributes(events.where("isOpen")),
        conversion_groups(events, purchases_typed),
        lookback,
        half_life,
    )


def _end_credit(opens: DataFrame, ranges: DataFrame, end: str) -> DataFrame:
    """All of a conversion's value to the touch at one ``end`` (``lo`` or ``hi``) of its range."""
    values = (
        ranges.where("n >= 1")
        .groupBy("userId", F.col(end).alias("seq"))
        .agg(F.sum(F.col("V").cast("double")).alias("value"))
    )
    return (
        opens.join(values, ["userId", "seq"])
        .groupBy("campaignId", "channelId")
        .agg(F.sum("value").alias("credited_revenue"))
    )


def attribution_model_comparison(
    raw_clicks: DataFrame,
    purchases_typed: DataFrame,
    lookback: int = LOOKBACK_SECONDS,
    half_life: int = HALF_LIFE_SECONDS,
) -> DataFrame:
    """What each campaign and channel earns under five attribution models, side by side.

    Last touch and first touch give a conversion's whole value to one open;
    linear, time decay and position based split it.  All five share one
    preparation of opens and conversions, so their columns have equal totals.
    """
    events = used_events(raw_clicks)
    opens, ranges = touch_ranges(events, conversion_groups(events, purchases_typed), lookback)
    opens, ranges = _kept(opens, "touches"), _kept(ranges.where("n >= 1"), "touch-ranges")
    credits = {
        "last_touch": _end_credit(opens, ranges, "hi"),
        "first_touch": _end_credit(opens, ranges, "lo"),
        "linear": _linear_credit(opens, ranges),
        "time_decay": _decay_credit(opens, ranges, lookback, half_life),
        "position_based": _position_credit(opens, ranges),
    }
    rows = [
        credit.select("campaignId", "channelId", F.lit(model).alias("model"), "credited_revenue")
        for model, credit in credits.items()
    ]
    return (
        functools.reduce(DataFrame.unionByName, rows)
        .groupBy("campaignId", "channelId")
        .pivot("model", list(credits))
        .agg(F.sum("credited_revenue"))
        .fillna(0.0, list(credits))
    )


# --- journeys: Markov removal effects and Shapley values ----------------------------

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def _journey_scan(raw_clicks: DataFrame) -> DataFrame:
    """Used events with the last touch and the last purchase strictly before each.

    A touch is an open with a channel.  An event is in the same journey as
    the previous touch when no purchase came between them, which is known
    from the order keys of the two carried values - one chunked scan.
    """
    events = with_attributes(used_events(raw_clicks))
    key = F.struct(*[F.col(c) for c in ORDER])
    touch = F.col("isOpen") & F.col("channelId").isNotNull()
    scanned = ordered_scan(
        events,
        ["userId"],
        [F.col(c) for c in ORDER],
        time_chunk("eventTime", config.DEFAULT_CHUNK_SECONDS),
        lasts_before={
            "prevTouch": F.when(touch, F.struct(key.alias("k"), F.col("channelId").alias("c"))),
            "prevPurchase": F.when(~F.col("isOpen"), key),
        },
    )
    same = F.col("prevTouch").isNotNull() & (
        F.col("prevPurchase").isNull() | (F.col("prevPurchase") < F.col("prevTouch.k"))
    )
    return scanned.withColumns({"isTouch": touch, "sameJourney": same, "orderKey": key})


def journey_steps(raw_clicks: DataFrame) -> DataFrame:
    """Transition counts of user journeys, one row per (from_state, to_state).

    A journey is the channels of a user's opens (null channels skipped)
    since their previous purchase event; it ends in conversion at a purchase
    event, or in null when opens follow the user's last purchase.  Journeys
    without channels are ignored.
    """
    scanned = _journey_scan(raw_clicks)
    same = F.col("sameJourney")
    to_channel = scanned.where(F.col("isTouch")).select(
        F.when(same, F.col("prevTouch.c")).otherwise(F.lit(START)).alias("from_state"),
        F.col("channelId").alias("to_state"),
    )
    to_conversion = scanned.where(~F.col("isOpen") & same).select(
        F.col("prevTouch.c").alias("from_state"), F.lit(CONVERSION).alias("to_state")
    )
    # Per user: the last touch and the last purchase; a touch after the last
    # purchase starts a journey that never converts.
    last = scanned.groupBy("userId").agg(
        F.max(F.when(F.col("isTouch"), F.struct(F.col("orderKey").alias("k"), F.col("channelId").alias("c")))).alias("t"),
        F.max(F.when(~F.col("isOpen"), F.col("orderKey"))).alias("p"),
    )
    to_null = last.where(F.col("t").isNotNull() & (F.col("p").isNull() | (F.col("p") < F.col("t.k")))).select(
        F.col("t.c").alias("from_state"), F.lit(NULL).alias("to_state")
    )
    return (
        to_channel.unionByName(to_conversion).unionByName(to_null)
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def _conversion_probability(probabilities: dict, states: list, removed: str | None = None) -> float:
    """Probability of reaching conversion from start, optionally with one channel removed."""
    import numpy as np

    index = {s: i for i, s in enumerate(states)}
    size = len(states)
    q = np.zeros((size, size))
    r = np.zeros(size)
    for (src, dst), p in probabilities.items():
        if src == removed:
            continue
        if dst == removed:
            continue  # a step into the removed channel goes to null
        if dst == CONVERSION:
            r[index[src]] += p
        elif dst != NULL:
            q[index[src], index[dst]] += p
    solution = np.linalg.lstsq(np.eye(size) - q, r, rcond=None)[0]
    return float(solution[index[START]])


def markov_channel_attribution(spark: SparkSession, raw_clicks: DataFrame) -> DataFrame:
    """Channel removal effects in a first-order Markov chain over user journeys.

    The transition counts are aggregated by Spark; the chain itself has one
    state per channel plus start, conversion and null, so solving it is a
    small dense linear system.  ``attributed_conversions`` splits the number
    of converting journeys in proportion to the removal effects.
    """
    counts = journey_steps(raw_clicks).collect()
    out_totals: dict = {}
    for row in counts:
        out_totals[row.from_state] = out_totals.get(row.from_state, 0) + row.steps
    probabilities = {(r.from_state, r.to_state): r.steps / out_totals[r.from_state] for r in counts}
    channels = sorted({s for r in counts for s in (r.from_state, r.to_state)} - {START, CONVERSION, NULL})
    schema = "channelId string, removal_effect double, attributed_conversions double"
    conversions = sum(r.steps for r in counts if r.to_state == CONVERSION)
    if not channels:
        return spark.createDataFrame([], schema)
    states = [START, *channels]
    base = _conversion_probability(probabilities, states)
    effects = {
        c: (1.0 - _conversion_probability(probabilities, states, c) / base) if base > 0 else 0.0
        for c in channels
    }
    total = sum(effects.values())
    rows = [
        (c, effects[c], conversions * effects[c] / total if total > 0 else 0.0) for c in channels
    ]
    return spark.createDataFrame(rows, schema)


def shapley_channel_attribution(raw_clicks: DataFrame) -> DataFrame:
    """Shapley credit of conversions to channels over journey channel sets.

    The coalition value of a channel set S is the number of converting
    journeys whose channel set is contained in S.  That game is a sum of
    unanimity games, one per distinct journey set T weighted by its
    conversions, so each channel's Shapley value is the sum over sets T
    containing it of conversions(T) / |T| - exact, with no enumeration of
    subsets.  Columns: channelId, journeys, conversions, shapley_conversions,
    share.
    """
    scanned = _journey_scan(raw_clicks)
    # A journey is identified by the purchase before it (null for the first).
    channels = (
        scanned.where(F.col("isTouch"))
        .select("userId", F.col("prevPurchase").alias("journey"), "channelId")
        .distinct()
    )
    ended = (
        scanned.where(~F.col("isOpen") & F.col("sameJourney"))
        .select("userId", F.col("prevPurchase").alias("journey"))
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    per_journey = (
        channels.groupBy("userId", "journey")
        .agg(F.array_sort(F.collect_list("channelId")).alias("channels"))
        .join(ended, [channels.userId == ended.userId, channels.journey.eqNullSafe(ended.journey)], "left")
        .select("channels", "converted")
    )
    per_set = per_journey.groupBy("channels").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count(F.col("converted")).alias("conversions"),
    )
    credited = per_set.select(
        F.explode("channels").alias("channelId"),
        "journeys",
        "conversions",
        (F.col("conversions") / F.size("channels")).alias("credit"),
    )
    result = credited.groupBy("channelId").agg(
        F.sum("journeys").alias("journeys"),
        F.sum("conversions").alias("conversions"),
        F.sum("credit").alias("shapley_conversions"),
    )
    total = result.agg(F.sum("shapley_conversions")).scalar()
    share = F.try_divide(F.col("shapley_conversions"), F.lit(total).cast("double"))
    return result.withColumn("share", F.coalesce(share, F.lit(0.0)))
