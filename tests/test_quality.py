"""Ingestion validation, quarantine, de-duplication and purchase upserts."""

from __future__ import annotations

import datetime as dt

from clickpath.operators import quality
from tests.builders import billing, clicks

T0 = dt.datetime(2023, 10, 1, 10, 0, 0)
T1 = dt.datetime(2023, 10, 1, 12, 0, 0)


def test_quarantine_reasons_and_first_arrival(spark):
    # Made-up raw rows: copies of one event, a null user, an impossible date,
    # a misspelt type and an empty attribute map.
    rows = [
        ("u1", "e1", "app_open", "2023-10-01 09:00:00", "{'campaign_id': 1}", T1),
        ("u1", "e1", "app_open", "2023-10-01 09:00:00", "{'campaign_id': 1}", T0),
        ("u1", "e1", "app_open", "2023-10-01 09:00:00", "{'campaign_id': 1}", T0),
        (None, "e2", "app_open", "bad", None, T0),
        ("u2", "e3", "app_open", "2023-11-31 10:00:00", None, T0),
        ("u2", "e4", "App_Open", "2023-10-01 09:00:00", None, T0),
        ("u2", "e5", "purchase", "2023-10-01 09:00:00", "{}", T0),
    ]
    raw = clicks(spark, rows)
    reasons = sorted((r.eventId, r.reason) for r in quality.quarantined_events(raw).collect())
    assert reasons == [("e2", "null_user"), ("e3", "bad_time"), ("e4", "unknown_type")]
    clean = {r.eventId: r for r in quality.clean_events(raw).collect()}
    assert sorted(clean) == ["e1", "e5"]
    assert clean["e1"].arrived_at == T0 and clean["e1"].attributes == {"campaign_id": "1"}
    assert clean["e5"].attributes is None and clean["e5"].event_date == dt.date(2023, 10, 1)


def test_current_purchase_rule_and_idempotence(spark):
    # Made-up billing rows: status updates, ties on arrival and a null id.
    rows = [
        ("p1", "2023-10-01 10:00:00", 10.0, False, T0),
        ("p1", "2023-10-01 10:00:00", 10.0, True, T1),
        ("p2", "2023-10-01 10:00:00", 5.0, None, T1),
        ("p2", "2023-10-01 10:00:00", 5.0, False, T1),
        ("p3", "2023-10-01 10:00:01", 7.0, True, T1),
        ("p3", "2023-10-01 10:00:00", 7.0, True, T1),
        ("p3", "2023-10-01 10:00:00", None, True, T1),
        (None, "2023-10-01 10:00:00", 1.0, True, T1),
    ]
    raw = billing(spark, rows)
    current = {r.purchaseId: r for r in quality.current_purchases(raw).collect()}
    assert sorted(current) == ["p1", "p2", "p3"]
    assert current["p1"].isConfirmed is True
    assert current["p2"].isConfirmed is False
    assert current["p3"].purchaseTime == dt.datetime(2023, 10, 1, 10, 0, 0) and current["p3"].billingCost == 7.0
    again = quality.current_purchases(raw.unionByName(raw)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, current.values()))
