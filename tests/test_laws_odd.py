"""Laws between queries, checked on the odd table set (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpath.plans import catalog


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keep_orphans_minus_unattributed_is_projection(spark, odd):
    kept = catalog.purchase_projection_keep_orphans(spark, odd)
    assert _rows(kept.where(F.col("sessionId").isNotNull())) == _rows(catalog.purchase_projection(spark, odd))


def test_one_leader_is_among_tied_leaders(spark, odd):
    one = set(_rows(catalog.top_channel(spark, odd)))
    ties = set(_rows(catalog.top_channels_with_ties(spark, odd)))
    assert one <= ties
    assert set(_rows(catalog.top_channels_sql(spark, odd))) == ties
    unbeaten = _rows(catalog.unbeaten_channels(spark, odd))
    assert [r for r in unbeaten if r[0] is not None] == sorted((r for r in ties if r[0] is not None), key=repr)


def test_campaign_revenue_adds_up_and_ranks(spark, odd):
    stored = catalog.stored_projection(spark, odd)
    total = stored.where("isConfirmed").agg(F.sum(F.coalesce("billingCost", F.lit(0.0)))).first()[0]
    revenue = catalog.campaign_revenue(spark, odd).collect()
    assert sum(r.revenue for r in revenue) == pytest.approx(total)
    ranked = sorted(revenue, key=lambda r: (-r.revenue, r.campaignId is None, r.campaignId or ""))
    assert [tuple(r) for r in catalog.top_campaigns(spark, odd).collect()] == [tuple(r) for r in ranked[:10]]


def test_rollup_levels_add_up(spark, odd):
    rows = catalog.campaign_channel_rollup(spark, odd).collect()
    total = [r.revenue for r in rows if r.level == "total"]
    assert len(total) == 1
    for level in ("campaign", "campaign_channel"):
        assert sum(r.revenue for r in rows if r.level == level) == pytest.approx(total[0])


def test_weekly_shares_add_to_one(spark, odd):
    shares = catalog.weekly_channel_share(spark, odd).groupBy("week").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_cohort_offset_zero_is_the_cohort(spark, odd):
    rows = catalog.cohort_retention(spark, odd).where("week_offset = 0").collect()
    assert rows and all(r.active_users == r.cohort_size for r in rows)


def test_ingest_splits_every_row(spark, odd):
    raw = catalog.raw_clicks(spark, odd)
    quarantined = catalog.event_quarantine(spark, odd).count()
    valid_ids = catalog.clickstream_ingest(spark, odd).count()
    from clickpath.operators import quality

    assert quarantined + quality.valid_events(raw).count() == raw.count()
    assert valid_ids == quality.valid_events(raw).select("eventId").distinct().count()
