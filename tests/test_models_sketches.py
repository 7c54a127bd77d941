"""Models, sketches and approximate reports: held-out quality and error laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpath.operators import models, multitouch, reports, sketches
from clickpath.sources import readers


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().values
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def raw(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/app_events.parquet")


@pytest.fixture(scope="module")
def billing_rows(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/purchase_records.parquet")


def test_purchase_propensity_held_out(spark, raw, tmp_path):
    scored = models.purchase_propensity(raw, str(tmp_path / "model")).toPandas()
    labels = models.session_features(raw).select("sessionId", "label", "opened_at").toPandas()
    both = scored.merge(labels, on="sessionId")
    assert len(both) == len(scored) == (labels.opened_at >= pd.Timestamp("2023-12-01")).sum()
    assert scored.purchase_probability.between(0, 1).all()
    assert _auc(both.label.values, both.purchase_probability.values) >= 0.62
    share = both.label.mean()
    assert abs(both.purchase_probability.mean() - share) <= 0.2 * share


def test_confirmation_risk_held_out(spark, billing_rows, tmp_path):
    scored = models.confirmation_risk(billing_rows, str(tmp_path / "model")).toPandas()
    labels = models.confirmation_features(billing_rows).select("purchaseId", "label").toPandas()
    both = scored.merge(labels, on="purchaseId")
    assert len(both) == len(scored)
    assert _auc(both.label.values, both.confirm_probability.values) >= 0.60
    share = both.label.mean()
    assert abs(both.confirm_probability.mean() - share) <= 0.1 * share


def test_kmeans_laws(spark, raw):
    seg = models.user_segments(raw).toPandas()
    x = seg[list(models.FEATURES)].values
    assert sorted(seg.cluster.unique()) == [0, 1, 2, 3, 4]
    centers = np.array([x[seg.cluster == c].mean(axis=0) for c in range(5)])
    distances = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    own = distances[np.arange(len(x)), seg.cluster.values]
    assert np.all(own <= distances.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_approx_reach_within_bounds(spark, raw):
    exact = {r.campaignId: r.users for r in reports.campaign_reach(raw).collect()}
    approx = {r.campaignId: r.approx_users for r in reports.approx_campaign_reach(raw).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_cost_quantiles_within_rank_error(spark, medium_dir):
    stored = readers.scan_projection(spark, f"{medium_dir}/attributed_purchases.parquet")
    got = {r.campaignId: r for r in reports.approx_cost_quantiles(stored).collect()}
    rows = stored.where(F.col("isConfirmed") & F.col("billingCost").isNotNull()).select("campaignId", "billingCost").toPandas()
    for key, g in rows.groupby(rows.campaignId.fillna("<null>")):
        costs = np.sort(g.billingCost.values)
        n = len(costs)
        row = got[None if key == "<null>" else key]
        assert row.rows == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = costs[max(math.ceil((q - 0.01) * n), 1) - 1]
            hi = costs[min(math.ceil((q + 0.01) * n), n) - 1]
            assert lo <= value <= hi, (key, q)


def test_overlap_laws(spark, raw):
    opens = reports.used_opens(raw).where(F.col("campaignId").isNotNull()).select("campaignId", "userId").distinct().toPandas()
    sets = {c: set(g.userId) for c, g in opens.groupby("campaignId")}
    keys = sorted(sets)
    exact = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.campaign_a, r.campaign_b): r.jaccard for r in sketches.approx_campaign_overlap(raw).collect()}
    assert {k for k, v in exact.items() if v >= 0.3} <= set(got)
    for key, estimate in got.items():
        assert exact[key] >= 0.15
        assert abs(estimate - exact[key]) <= 0.25 * exact[key]


def test_shapley_credits_every_converting_journey(spark, raw):
    rows = multitouch.shapley_channel_attribution(raw).collect()
    steps = multitouch.journey_steps(raw).collect()
    converting = sum(r.steps for r in steps if r.to_state == multitouch.CONVERSION)
    assert sum(r.shapley_conversions for r in rows) == pytest.approx(converting)
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_forecast_shape(spark, medium_dir):
    stored = readers.scan_projection(spark, f"{medium_dir}/attributed_purchases.parquet")
    fc = models.daily_revenue_forecast(stored).toPandas()
    campaigns = stored.where("campaignId is not null and purchaseTime is not null").select("campaignId").distinct().count()
    assert len(fc) == 14 * campaigns
    assert (fc.forecast_revenue >= 0).all()
    assert fc.groupby("campaignId").day.nunique().eq(14).all()
