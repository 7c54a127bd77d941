"""Account groups, attribution across them and the split by platform, against plain Python.

All ids, devices and events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpath.operators import accounts, metrics
from clickpath.operators import scan
from clickpath.operators.components import connected_components
from clickpath.operators.projection import purchase_projection
from clickpath.plans import catalog
from tests.builders import DAY, billing, buy, clicks, open_

SIGN_INS = "deviceId long, userId string, platform string, signedInAt timestamp"


def union_find(links) -> dict:
    above: dict = {}

    def top(node):
        while above.setdefault(node, node) != node:
            node = above[node]
        return node

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return {node: top(node) for node in above}


def test_components_of_chains_stars_and_random_links(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in pick.sample(range(100), 100)]
    star = [(500, 501 + i) for i in range(300)]
    loose = [(pick.randrange(1000, 1400), pick.randrange(1000, 1400)) for _ in range(180)]
    links = [*chain, *star, *loose, (3, 3), (0, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {n: c for n, c in union_find(links).items() if n != c}
    assert {r["node"]: r["component"] for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_accounts_equal_union_find(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    pairs = {(r["userId"], r["deviceId"]) for r in catalog.sign_ins(spark, folder).collect() if r["userId"] is not None}
    groups = union_find((("user", u), ("user-device", d)) for u, d in pairs)
    members, devices = defaultdict(set), defaultdict(set)
    for user, device in pairs:
        members[groups["user", user]].add(user)
        devices[groups["user", user]].add(device)
    expected = sorted(
        (u, min(users), len(users), len(devices[g])) for g, users in members.items() for u in users
    )
    assert sorted(map(tuple, catalog.linked_accounts(spark, folder).collect())) == expected


def test_accounts_of_one_device_are_spread(spark):
    pairs = spark.range(20_000).select(
        F.lit(1).alias("deviceId"), F.format_string("u%05d", "id").alias("userId")
    )
    links = accounts.account_links(pairs)
    assert links.groupBy("b").count().agg(F.max("count")).first()[0] < 2 * accounts.CELLS
    assert connected_components(links).where("component = 'u00000'").count() == 19_999


def test_purchase_is_credited_across_accounts(spark):
    events = clicks(spark, [
        open_("ann", "1", f"{DAY} 08:00:00", 1, "Search Ads"),
        open_("bob", "2", f"{DAY} 09:00:00", 2, "Mail"),
        buy("ann", "3", f"{DAY} 09:00:00", "p1"),
        buy("cid", "4", f"{DAY} 09:30:00", "p2"),
        buy("dan", "5", f"{DAY} 09:30:00", "p3"),
        open_("dan", "6", f"{DAY} 10:00:00", 3, "Mail"),
        buy("dan", "7", f"{DAY} 10:00:01", "p1"),
    ])
    bills = billing(spark, [("p1", None, 2.0, True), ("p2", None, None, None), ("p3", None, 1.0, True)])
    shared = spark.createDataFrame(
        [(1, "ann", None, None), (1, "bob", None, None), (2, "bob", None, None), (2, "cid", None, None), (3, None, None, None)],
        SIGN_INS,
    )
    found = accounts.cross_account_attribution(events, bills, shared)
    assert found.columns == ["purchaseId", "userId", "openUserId", "campaignId", "channelId", "billingCost", "isConfirmed"]
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("p1", "ann", "bob", "2", "Mail", 2.0, True),
        ("p1", "dan", "dan", "3", "Mail", 2.0, True),
        ("p2", "cid", "bob", "2", "Mail", None, None),
    ]


def test_every_credited_purchase_is_credited_across_accounts(spark, data_root):
    folder = f"{data_root}/odd"
    alone = purchase_projection(catalog.raw_clicks(spark, folder), catalog.raw_purchases(spark, folder), keep_user=True)
    within = Counter(map(tuple, alone.select("purchaseId", "userId").collect()))
    across = catalog.cross_account_attribution(spark, folder)
    assert within <= Counter(map(tuple, across.select("purchaseId", "userId").collect()))


@pytest.mark.parametrize("rows_per_task", [scan.ROWS_PER_TASK, 3])
def test_latest_change_before_each_row(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(scan.ordered_scan, "__defaults__", (*scan.ordered_scan.__defaults__[:-1], rows_per_task))
    pick = random.Random(5)
    start = dt.datetime(2023, 10, 1)

    def when():
        return start + dt.timedelta(seconds=600 * pick.randrange(40))

    rows = [(i, pick.choice("ab"), when()) for i in range(60)] + [(99, "c", start)]
    log = [(pick.choice(["a", "b", None]), pick.choice([when(), None]), pick.randrange(3), pick.choice(["x", "y", None]))
           for _ in range(60)]
    found = accounts.latest_before(
        spark.createDataFrame(rows, "id long, user string, at timestamp"),
        spark.createDataFrame(log, "user string, since timestamp, device long, name string"),
        key=["user"], time="at", changed_at="since", ties=["device", "name"], values=["name"],
    )
    expected = {}
    for i, user, at in rows:
        before = [(since, device, name or "") for u, since, device, name in log if u == user and since and since <= at]
        expected[i] = (max(before)[2] or None) if before else None
    assert {r["id"]: r["name"] for r in found.collect()} == expected


def test_platforms_add_up_to_the_unsplit_revenue(spark, data_root):
    folder = f"{data_root}/odd"
    found = catalog.platform_attribution(spark, folder).collect()
    assert {r["platform"] for r in found} >= {"android", "ios", "web"}
    assert all(p is None or (p == p.strip().lower() and p) for p in (r["platform"] for r in found))
    whole = metrics.confirmed(catalog.purchase_projection(spark, folder)).groupBy("campaignId", "channelId").agg(
        F.count(F.lit(1)), F.sum(F.coalesce("billingCost", F.lit(0.0)))
    )
    parts: dict = defaultdict(lambda: [0, 0.0])
    for r in found:
        parts[r["campaignId"], r["channelId"]][0] += r["purchases"]
        parts[r["campaignId"], r["channelId"]][1] += r["revenue"]
    assert dict(parts) == {(c, ch): [n, pytest.approx(v)] for c, ch, n, v in whole.collect()}
