"""Product reports against plain Python, and the value model on later revenue.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickpath.operators import products, value
from clickpath.plans import catalog
from tests.builders import DAY, buy, clicks, open_


def view(user, event, when, product):
    text = None if product is None else f"{{'product_id': '{product}', 'price': 1.5}}"
    return (user, event, "view_product_details", when, text, None)


def test_views_since_the_last_purchase(spark):
    rows = [
        view("a", "1", f"{DAY} 08:00:00", "p"), buy("a", "2", f"{DAY} 09:00:00", "x"),
        view("a", "3", f"{DAY} 09:00:00", "p"), view("a", "4", f"{DAY} 09:00:01", "q"),
        view("a", "5", f"{DAY} 10:00:00", "q"), view("b", "6", f"{DAY} 07:00:00", "p"),
        view("b", "7", f"{DAY} 07:00:00", ""), view("b", "8", f"{DAY} 07:00:00", None),
        view("c", "9", f"{DAY} 07:00:00", "p"), buy("c", "10", f"{DAY} 07:30:00", "x"),
    ]
    found = products.abandoned_product_views(clicks(spark, rows)).collect()
    assert sorted((r[0], r[1], r[2], str(r[3])) for r in found) == [
        ("a", "q", 2, f"{DAY} 10:00:00"), ("b", "p", 1, f"{DAY} 07:00:00")
    ]


@pytest.mark.parametrize("per_cell", [products.PRODUCTS_PER_CELL, 2])
def test_related_products_equal_brute_force(spark, data_root, monkeypatch, per_cell):
    monkeypatch.setattr(products, "PRODUCTS_PER_CELL", per_cell)
    raw = catalog.raw_clicks(spark, f"{data_root}/odd")
    # One more session, with very many products.
    crawl = [open_("crawler", "0", f"{DAY} 08:00:00"), *(view("crawler", str(i), f"{DAY} 09:00:00", f"P{i}") for i in range(250))]
    raw = raw.unionByName(clicks(spark, crawl))
    baskets = defaultdict(set)
    for r in products.session_products(raw).collect():
        baskets[r["sessionId"]].add(r["productId"])
    assert max(map(len, baskets.values())) == 250
    alone, together = defaultdict(int), defaultdict(int)
    for basket in baskets.values():
        for p in basket:
            alone[p] += 1
        for a, b in combinations(sorted(basket), 2):
            together[a, b] += 1
            together[b, a] += 1
    ranked = defaultdict(list)
    for (a, b), n in together.items():
        ranked[a].append((-Fraction(n, alone[a] + alone[b] - n), -n, b))
    expected = {
        (a, rank): (b, -n, float(-s))
        for a, rows in ranked.items() for rank, (s, n, b) in enumerate(sorted(rows)[:10], 1)
    }
    found = {(r[0], r[1]): tuple(r[2:]) for r in products.related_products(raw).collect()}
    assert found == expected


@pytest.mark.parametrize("size, users", [("sf0.01", 500), ("sf0.1", 5000)])
def test_value_model_tells_payers_and_meets_the_total(spark, data_root, size, users):
    folder = f"{data_root}/{size}"
    found = catalog.user_value_model(spark, folder)
    conversions = catalog.reports.purchase_conversions(
        catalog.raw_clicks(spark, folder), catalog._billing(spark, folder)
    )
    actual = value.revenue_from(conversions, F.lit(value.CUT).cast("timestamp"))
    rows = found.join(actual, "userId", "left").na.fill(0.0).toPandas()
    assert len(rows) > users and rows["userId"].is_unique
    assert (rows["predicted_revenue"] >= 0).all()
    pays = rows["revenue"] > 0
    ranks = rows["predicted_revenue"].rank()
    area = (ranks[pays].sum() - pays.sum() * (pays.sum() + 1) / 2) / (pays.sum() * (~pays).sum())
    assert area >= 0.62
    assert 0.5 < rows["predicted_revenue"].sum() / rows["revenue"].sum() < 2


def test_value_model_without_revenue(spark):
    events = clicks(spark, [open_("a", "1", "2023-10-05 08:00:00"), open_("b", "2", "2023-11-05 08:00:00")])
    history = value.user_history(
        events.select("userId", "eventType", F.col("eventTime").cast("timestamp").alias("eventTime")),
        spark.createDataFrame([], "userId string, eventTime timestamp, billingCost double"),
        F.lit("2023-12-01").cast("timestamp"),
        F.lit("2023-10-01").cast("timestamp"),
    )
    model = value.fit_user_value(history.withColumn("revenue", F.lit(0.0)))
    assert {r["userId"]: r["predicted_revenue"] for r in model.transform(history).collect()} == {"a": 0, "b": 0}
