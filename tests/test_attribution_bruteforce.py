"""Attribution and order-dependent reports against brute-force Python versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from clickpath.operators import multitouch, reports
from clickpath.operators.sessions import ORDER, used_events, with_attributes
from clickpath.sources import readers
from tests.builders import billing, buy, clicks, open_, t

L, H = 30 * 86400, 7 * 86400


def _inputs(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    # Odd rows made up for the test: a burst of opens and repeated purchases
    # by one user, same-second ties and an open with no attributes.
    extra = clicks(
        spark,
        [
            open_("zz", "o1", t("08:00:00", "2023-11-01"), 1, "A"),
            open_("zz", "o2", t("08:00:00", "2023-11-01"), 2, "B"),
            open_("zz", "o3", t("09:00:00", "2023-11-20")),
            buy("zz", "b1", t("09:00:00", "2023-11-20"), "9990001"),
            buy("zz", "b1", t("09:00:00", "2023-11-20"), "9990001"),
            open_("zz", "o4", t("10:00:00", "2023-12-30"), 3, "C"),
            buy("zz", "b2", t("10:00:05", "2023-12-30"), "9990002"),
        ],
    )
    bills = billing(
        spark,
        [("9990001", "2023-11-20 09:00:00", 30.0, True), ("9990002", "2023-12-30 10:00:05", None, True)],
    )
    raw_all = raw.unionByName(extra)
    purchases = readers.type_purchases(
        spark.read.parquet(f"{small_dir}/purchase_records.parquet").unionByName(bills)
    )
    return raw_all, purchases


def _brute(spark, raw, purchases):
    ev = with_attributes(used_events(raw)).select("userId", "eventTime", "isOpen", "campaignId", "channelId", "purchaseId").toPandas()
    ev["t"] = ev.eventTime.map(lambda x: int(pd.Timestamp(x).timestamp()))
    bill = purchases.where("isConfirmed").toPandas()
    opens = {u: g for u, g in ev[ev.isOpen].groupby("userId")}
    conv = ev[~ev.isOpen].merge(bill[["purchaseId", "billingCost"]], on="purchaseId")
    out = {"linear": {}, "position": {}, "decay": {}}
    for c in conv.itertuples():
        g = opens.get(c.userId)
        if g is None:
            continue
        touch = g[(g.t <= c.t) & (g.t >= c.t - L)].sort_values("t", kind="mergesort")
        n = len(touch)
        if n == 0:
            continue
        v = 0.0 if pd.isna(c.billingCost) else c.billingCost
        pos = [1.0] if n == 1 else [0.5, 0.5] if n == 2 else [0.4] + [0.2 / (n - 2)] * (n - 2) + [0.4]
        w = np.power(2.0, -(c.t - touch.t.values) / H)
        w = w / w.sum()
        for i, key in enumerate(zip(touch.campaignId, touch.channelId)):
            for name, share in (("linear", 1 / n), ("position", pos[i]), ("decay", w[i])):
                acc = out[name].setdefault(key, [0.0, 0.0])
                acc[0] += v * share
                acc[1] += share
    return out


@pytest.fixture(scope="module")
def brute(spark, small_dir):
    raw, purchases = _inputs(spark, small_dir)
    return raw, purchases, _brute(spark, raw, purchases)


@pytest.mark.parametrize("name", ["linear", "position", "decay"])
def test_multi_touch_matches_brute_force(spark, brute, name):
    raw, purchases, expected = brute
    fn = {
        "linear": lambda: multitouch.linear_attribution(raw, purchases),
        "position": lambda: multitouch.position_based_attribution(raw, purchases),
        "decay": lambda: multitouch.time_decay_attribution(spark, raw, purchases),
    }[name]
    got = {(r.campaignId, r.channelId): (r.credited_revenue, r.credited_conversions) for r in fn().collect()}
    exp = expected[name]
    assert set(got) == set(exp)
    for key, values in exp.items():
        assert np.allclose(got[key], values, rtol=1e-7, atol=1e-9), key
    converted = sum(v[1] for v in got.values())
    assert converted == pytest.approx(sum(v[1] for v in exp.values()))


def test_time_decay_is_exact_beside_distant_events(spark):
    # Made-up users: one with an event of 1970, one whose open is a second too old to count.
    raw = clicks(
        spark,
        [
            open_("old", "o0", t("00:00:10", "1970-01-01"), 9, "Z"),
            open_("a", "o1", t("08:00:00", "2023-11-01"), 1, "A"),
            buy("a", "b1", t("08:00:00", "2023-12-01"), "1"),
            buy("a", "b2", t("08:00:01", "2023-12-01"), "2"),
            open_("b", "o2", t("09:00:00", "2023-11-05"), 1, "B"),
            buy("b", "b3", t("09:00:00", "2023-11-06"), "3"),
        ],
    )
    bills = readers.type_purchases(
        billing(spark, [(str(i), "2023-12-01 09:00:00", 100.0, True) for i in (1, 2, 3)])
    )
    got = {r.channelId: (r[2], r[3]) for r in multitouch.time_decay_attribution(spark, raw, bills).collect()}
    assert got == {"A": pytest.approx((100, 1)), "B": pytest.approx((100, 1))}


def test_markov_steps_match_brute_force(spark, brute):
    raw, _, _ = brute
    ev = with_attributes(used_events(raw)).select("userId", *ORDER, "isOpen", "channelId").toPandas()
    ev = ev.sort_values(["userId", *ORDER], na_position="first", kind="mergesort")
    steps: dict = {}

    def add(a, b):
        steps[(a, b)] = steps.get((a, b), 0) + 1

    for _, g in ev.groupby("userId", sort=False):
        path: list = []
        for r in g.itertuples():
            if r.isOpen:
                if r.channelId is not None:
                    path.append(r.channelId)
                continue
            if path:
                add(multitouch.START, path[0])
                for a, b in zip(path, path[1:]):
                    add(a, b)
                add(path[-1], multitouch.CONVERSION)
            path = []
        if path:
            add(multitouch.START, path[0])
            for a, b in zip(path, path[1:]):
                add(a, b)
            add(path[-1], multitouch.NULL)
    got = {(r.from_state, r.to_state): r.steps for r in multitouch.journey_steps(raw).collect()}
    assert got == steps
    effects = multitouch.markov_channel_attribution(spark, raw).collect()
    converting = sum(v for (a, b), v in steps.items() if b == multitouch.CONVERSION)
    assert sum(r.attributed_conversions for r in effects) == pytest.approx(converting)


def test_inactivity_sessions_match_brute_force(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    got = sorted(tuple(r) for r in reports.inactivity_sessions(raw).collect())
    rows = raw.where("userId is not null").selectExpr("userId", "eventTime").toPandas()
    parsed = spark.createDataFrame(rows).selectExpr("userId", "try_to_timestamp(regexp_extract(eventTime, '^(\\\\d{4}-\\\\d{1,2}-\\\\d{1,2} \\\\d{1,2}:\\\\d{1,2}:\\\\d{1,2})', 1), 'yyyy-M-d H:m:s') as t").where("t is not null").toPandas()
    expected = []
    for user, g in parsed.groupby("userId"):
        times = sorted(g.t)
        start = prev = times[0]
        n = 0
        for x in times:
            if (x - prev).total_seconds() > 1800:
                expected.append((user, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = x, 0
            n += 1
            prev = x
        expected.append((user, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert got == sorted(expected)


def test_journey_paths_match_brute_force(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    got = sorted((r.userId, r.eventId, tuple(r.path)) for r in reports.user_journey_paths(raw).collect())
    ev = with_attributes(used_events(raw)).select("userId", *ORDER, "isOpen", "channelId").toPandas()
    ev = ev.sort_values(["userId", *ORDER], na_position="first", kind="mergesort")
    expected = []
    for user, g in ev.groupby("userId"):
        path: list = []
        for r in g.itertuples():
            if r.isOpen:
                path.append(r.channelId)
            else:
                expected.append((user, r.eventId, tuple(path)))
                path = []
    assert got == sorted(expected)
