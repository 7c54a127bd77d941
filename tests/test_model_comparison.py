"""Five attribution models side by side."""

from __future__ import annotations

import pytest

from clickpath.operators import multitouch
from clickpath.sources import readers
from tests.builders import billing, buy, clicks, open_, t

MODELS = ["last_touch", "first_touch", "linear", "time_decay", "position_based"]


def _compared(raw, purchases) -> dict:
    rows = multitouch.attribution_model_comparison(raw, purchases).collect()
    return {(r.campaignId, r.channelId): [r[m] for m in MODELS] for r in rows}


def test_each_model_splits_the_same_value(spark):
    # Made up for the test: two opens of one second, one a week later, one outside the lookback.
    raw = clicks(
        spark,
        [
            open_("u", "e0", t("08:00:00", "2023-09-01"), 9, "old"),
            open_("u", "e2", t("08:00:00", "2023-11-01"), 2, "B"),
            open_("u", "e1", t("08:00:00", "2023-11-01"), 1, "A"),
            open_("u", "e3", t("08:00:00", "2023-11-08")),
            buy("u", "e4", t("08:00:00", "2023-11-08"), "p1"),
            open_("v", "e5", t("08:00:00", "2023-11-08"), 1, "A"),
            buy("v", "e6", t("08:00:01", "2023-11-08"), "p2"),
            buy("w", "e7", t("08:00:01", "2023-11-08"), "p3"),
        ],
    )
    bills = [(p, "2023-11-08 08:00:00", cost, True) for p, cost in (("p1", 40.0), ("p2", 7.0), ("p3", 5.0))]
    got = _compared(raw, readers.type_purchases(billing(spark, bills)))
    # A single touch earns the 7.0 in every model.
    assert got == {
        ("1", "A"): pytest.approx([7.0, 47.0, 7 + 40 / 3, 17.0, 23.0]),
        ("2", "B"): pytest.approx([0.0, 0.0, 40 / 3, 10.0, 8.0]),
        (None, None): pytest.approx([40.0, 0.0, 40 / 3, 20.0, 16.0]),
    }


def test_columns_equal_the_single_models_and_have_one_total(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/app_events.parquet")
    purchases = readers.type_purchases(spark.read.parquet(f"{small_dir}/purchase_records.parquet"))
    got = _compared(raw, purchases)
    single = {
        "linear": multitouch.linear_attribution(raw, purchases),
        "time_decay": multitouch.time_decay_attribution(spark, raw, purchases),
        "position_based": multitouch.position_based_attribution(raw, purchases),
    }
    for model, credit in single.items():
        expected = {(r.campaignId, r.channelId): r.credited_revenue for r in credit.collect()}
        assert {k: v[MODELS.index(model)] for k, v in got.items()} == pytest.approx(expected)
    totals = [sum(column) for column in zip(*got.values(), strict=True)]
    assert totals == pytest.approx([totals[0]] * 5)
    assert totals[0] > 0
