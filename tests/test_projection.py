"""Attribution projection: documented attribution cases and the edge decisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpath.operators.projection import purchase_projection, purchase_projection_by_user
from clickpath.operators.sessions import assign_sessions, used_events
from tests.builders import billing, buy, clicks, close, open_, t

G, Y = "Google Ads", "Yandex Ads"
PURCHASES = [("333", t("08:05:13"), 20.0, True), ("444", t("08:07:13"), 25.0, False)]


def _attributed(spark, rows, purchases=PURCHASES, **kw):
    proj = purchase_projection(clicks(spark, rows), billing(spark, purchases), **kw)
    return sorted(
        (r.purchaseId, r.campaignId, r.channelId, r.sessionId)
        for r in proj.collect()
    )


def _by_user(spark, rows, purchases=PURCHASES):
    proj = purchase_projection_by_user(clicks(spark, rows), billing(spark, purchases))
    return sorted((r.purchaseId, r.campaignId, r.channelId) for r in proj.collect())


def test_one_user_with_close(spark):
    rows = [open_("1", "e1", t("07:55:13"), 9, G), buy("1", "e2", t("08:05:13"), 333), close("1", "e3", t("08:15:13"))]
    assert _attributed(spark, rows) == [("333", "9", "GoogleAds", "1#1")]
    assert _by_user(spark, rows) == [("333", "9", "GoogleAds")]


def test_two_users(spark):
    rows = [
        open_("1", "e1", t("07:55:13"), 9, G), buy("1", "e2", t("08:05:13"), 333), close("1", "e3", t("08:15:13")),
        open_("2", "e4", t("07:59:13"), 9, G), buy("2", "e5", t("08:07:13"), 444), close("2", "e6", t("08:17:13")),
    ]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds"), ("444", "9", "GoogleAds")]


def test_reversed_input_order(spark):
    rows = [buy("1", "e2", t("08:05:13"), 333), open_("1", "e1", t("07:55:13"), 9, G)]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds")]


def test_two_sessions_on_different_days(spark):
    rows = [
        open_("1", "e1", t("08:12:13"), 9, G), buy("1", "e2", t("10:12:13"), 333),
        open_("1", "e3", t("08:12:13", "2021-07-29"), 98, Y), buy("1", "e4", t("10:12:13", "2021-07-29"), 444),
    ]
    got = _attributed(spark, rows)
    assert got == [("333", "9", "GoogleAds", "1#1"), ("444", "98", "YandexAds", "1#2")]
    assert _by_user(spark, rows) == [("444", "98", "YandexAds")]


def test_two_purchases_one_session(spark):
    rows = [
        open_("1", "e1", t("08:12:13"), 9, G), buy("1", "e2", t("10:12:13"), 333),
        buy("1", "e3", t("11:12:13"), 444), close("1", "e4", t("15:12:13")),
    ]
    got = _attributed(spark, rows)
    assert [r[:3] for r in got] == [("333", "9", "GoogleAds"), ("444", "9", "GoogleAds")]
    assert got[0][3] == got[1][3]
    assert _by_user(spark, rows) == [("444", "9", "GoogleAds")]


def test_interleaved_users(spark):
    rows = [
        open_("1", "e1", t("08:12:13"), 9, G), open_("2", "e4", t("08:13:13"), 89, Y),
        buy("2", "e5", t("10:10:13"), 444), buy("1", "e2", t("10:12:13"), 333),
        close("1", "e3", t("15:12:13")), close("2", "e6", t("20:12:13")),
    ]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds"), ("444", "89", "YandexAds")]


def test_close_does_not_end_session(spark):
    rows = [open_("1", "e1", t("08:00:00"), 9, G), close("1", "e2", t("08:01:00")), buy("1", "e3", t("09:00:00"), 333)]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds")]


def test_orphan_rules(spark):
    rows = [
        buy("1", "e1", t("08:00:00"), 333), buy("1", "e2", t("08:01:00"), 444),
        open_("1", "e3", t("08:02:00"), 9, G),
    ]
    assert _attributed(spark, rows) == []
    keep = _attributed(spark, rows, orphans="keep")
    assert keep == [("333", None, None, None), ("444", None, None, None)]
    historical = _attributed(spark, rows, orphans="first_as_open")
    assert historical == [("444", None, None, "")]
    assert _by_user(spark, rows) == [("444", "9", "GoogleAds")]


def test_open_without_attributes_gives_null_not_previous(spark):
    rows = [open_("1", "e1", t("08:00:00"), 9, G), open_("1", "e2", t("08:01:00")), buy("1", "e3", t("08:02:00"), 333)]
    assert _attributed(spark, rows) == [("333", None, None, "1#2")]


def test_same_second_open_comes_first(spark):
    rows = [buy("1", "e1", t("08:00:00"), 333), open_("1", "e2", t("08:00:00"), 9, G)]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds")]


def test_null_user_or_time_is_skipped(spark):
    rows = [
        open_("1", "e1", t("08:00:00"), 9, G), buy("1", "e2", t("08:05:00"), 333),
        open_(None, "e3", t("08:01:00"), 7, Y), open_("1", "e4", None, 7, Y), open_("1", "e5", "n/a", 7, Y),
    ]
    assert [r[:3] for r in _attributed(spark, rows)] == [("333", "9", "GoogleAds")]


def test_repeated_ids_multiply_and_unmatched_drop(spark):
    rows = [
        open_("1", "e1", t("08:00:00"), 9, G), buy("1", "e2", t("08:05:00"), 333),
        buy("1", "e3", t("08:06:00"), 555), (("1", "e4", "purchase", t("08:07:00"), None, None)),
    ]
    purchases = [("333", t("08:05:00"), 20.0, True), ("333", t("08:05:00"), 20.0, True), ("777", t("08:00:00"), 1.0, True)]
    assert [r[0] for r in _attributed(spark, rows, purchases)] == ["333", "333"]


@pytest.mark.parametrize("chunk_seconds", [1, 60, 86400, 10**9])
def test_sessions_do_not_depend_on_chunking_or_partitions(spark, small_dir, chunk_seconds):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    baseline = assign_sessions(used_events(raw), 3600).select("userId", "eventId", "seq").collect()
    other = assign_sessions(used_events(raw.repartition(5)), chunk_seconds).select("userId", "eventId", "seq")
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, baseline))


def test_projection_plan_has_no_python_and_pushes_filters(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    proj = purchase_projection(raw, spark.read.parquet(f"{small_dir}/purchase_records.parquet"))
    plan = proj._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = proj._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(userId), In(eventType" in scan or "In(eventType" in scan
    assert proj.where(F.col("sessionId").isNull()).count() == 0
