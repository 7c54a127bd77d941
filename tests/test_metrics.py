"""Campaign and channel metrics on small projections."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickpath.operators import metrics
from tests.builders import projection_rows


def _ranked(df):
    return [(r.campaignId, r.revenue) for r in df.collect()]


def _pairs(df):
    return sorted(((r.campaignId, r.channelId) for r in df.collect()), key=lambda p: (p[0] is None, p))


R7 = [
    ("444", 25.0, False, "2", "8", "G"), ("444", 25.0, False, "1", "8", "G"), ("444", 25.0, True, "1", "8", "Y"),
    ("333", 20.0, True, "1", "7", "G"), ("444", 25.0, True, "1", "7", "Y"), ("444", 150.0, True, "1", "10", "Y"),
]


def test_top_campaigns_ordered_sums(spark: SparkSession):
    proj = projection_rows(spark, R7)
    expected = [("10", 150.0), ("7", 45.0), ("8", 25.0)]
    assert _ranked(metrics.top_campaigns(proj, 3)) == expected
    assert _ranked(metrics.top_campaigns_sql(spark, proj, 3)) == expected


def test_top_campaigns_confirmed_only_and_empty(spark):
    proj = projection_rows(spark, [("444", 25.0, False, "2", "8", "G"), ("444", 25.0, True, "1", "9", "G")])
    assert _ranked(metrics.top_campaigns(proj)) == [("9", 25.0)]
    none = projection_rows(spark, [("444", 25.0, False, "2", "8", "G"), ("444", 25.0, False, "1", "9", "G")])
    assert _ranked(metrics.top_campaigns(none)) == []
    assert _ranked(metrics.top_campaigns_sql(spark, none)) == []


def test_null_costs_flags_and_ties(spark):
    proj = projection_rows(
        spark,
        [
            ("1", None, True, "s", "5", "G"), ("2", 10.0, None, "s", "5", "G"),
            ("3", 7.0, True, "s", "9", "G"), ("4", 7.0, True, "s", "10", "G"), ("5", 7.0, True, "s", None, "G"),
        ],
    )
    assert _ranked(metrics.top_campaigns(proj, 10)) == [("10", 7.0), ("9", 7.0), (None, 7.0), ("5", 0.0)]
    assert _ranked(metrics.top_campaigns_sql(spark, proj, 10)) == [("10", 7.0), ("9", 7.0), (None, 7.0), ("5", None)]
    assert _ranked(metrics.top_campaigns(proj, 1)) == [("10", 7.0)]


R10 = [
    ("333", 20.0, True, "1", "9", "G"), ("444", 25.0, False, "1", "9", "G"), ("444", 25.0, False, "1", "9", "G"),
    ("444", 25.0, False, "2", "9", "Y"), ("444", 25.0, False, "3", "9", "Y"), ("444", 25.0, False, "2", "8", "G"),
    ("444", 25.0, False, "1", "8", "G"), ("444", 25.0, False, "1", "8", "Y"),
]


def test_distinct_sessions_decide(spark):
    proj = projection_rows(spark, R10)
    expected = [("8", "G"), ("9", "Y")]
    assert _pairs(metrics.top_channel(proj)) == expected
    assert _pairs(metrics.top_channels_with_ties(proj)) == expected
    assert _pairs(metrics.top_channels_sql(spark, proj)) == expected
    assert _pairs(metrics.unbeaten_channels(proj)) == expected


def test_ties_and_null_campaign(spark):
    proj = projection_rows(
        spark,
        [
            ("1", 1.0, True, "a", "9", "G"), ("2", 1.0, True, "b", "9", "Y"),
            ("3", 1.0, True, "c", None, "G"), ("4", 1.0, True, "d", None, "G"), ("5", 1.0, True, "e", None, "Y"),
        ],
    )
    assert _pairs(metrics.top_channel(proj)) == [("9", "G"), (None, "G")]
    ties = _pairs(metrics.top_channels_with_ties(proj))
    assert ties == [("9", "G"), ("9", "Y"), (None, "G")]
    assert set(_pairs(metrics.top_channel(proj))) <= set(ties)
    assert _pairs(metrics.unbeaten_channels(proj)) == [("9", "G"), ("9", "Y"), (None, "G"), (None, "Y")]


def test_null_session_counts_once(spark):
    proj = projection_rows(
        spark, [("1", 1.0, True, "s1", "9", "G"), ("2", 1.0, True, None, "9", "G"), ("3", 1.0, True, None, "9", "G")]
    )
    assert [r.sessions for r in metrics.channel_sessions(proj).collect()] == [2]


def test_revenue_law(spark, small_dir):
    from clickpath.sources import scan_projection

    proj = scan_projection(spark, f"{small_dir}/attributed_purchases.parquet")
    total = sum(r.revenue for r in metrics.campaign_revenue(proj).collect())
    confirmed = sum((r.billingCost or 0.0) for r in proj.where("isConfirmed").collect())
    assert abs(total - confirmed) < 1e-6
    top = _ranked(metrics.top_campaigns(proj, 5))
    ordered = sorted(_ranked(metrics.campaign_revenue(proj)), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
    assert top == ordered[:5]


def test_both_rankings_take_any_amount(spark):
    rows = [("1", 2e14, True, "s", "a", "x"), ("2", 1e21, True, "s", "b", "x"), ("3", None, True, "s", "c", "x"),
            ("4", 1.25, True, "s", "a", "x"), ("5", float("inf"), True, "s", "d", "x")]
    stored = projection_rows(spark, rows)
    expected = [("d", float("inf")), ("b", 1e21), ("a", 2e14 + 1.25)]
    ranked = [tuple(r) for r in metrics.top_campaigns(stored).collect()]
    assert ranked == [*expected, ("c", 0.0)]
    assert [tuple(r) for r in metrics.top_campaigns_sql(spark, stored, null_cost_as_zero=True).collect()] == ranked
    assert [tuple(r) for r in metrics.top_campaigns_sql(spark, stored).collect()] == [*expected, ("c", None)]
