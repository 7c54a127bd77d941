"""Streaming jobs: results equal the batch rules and survive a restart."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from clickpath.streaming.attribution import ProjectionMaintainer, arrivals
from clickpath.streaming.billing import BillingTables
from tests.builders import billing, buy, clicks, open_, t


def _land(spark, table, folder, parts):
    rows = spark.read.parquet(table)
    ordered = rows.withColumn("m", F.unix_micros("arrived_at"))
    bounds = ordered.approxQuantile("m", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("m") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("m") < edges[i + 1])
        part.drop("m").coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_status_changes_move_revenue_and_replays_change_nothing(spark, tmp_path):
    def at(hour):
        return dt.datetime(2021, 7, 27, hour)

    tables = BillingTables(spark, f"{tmp_path}/t", buckets=4)
    early = billing(spark, [("1", t("08:10:00"), 5.0, True, at(1)), ("2", t("08:20:00"), 2.5, True, at(1)),
                            ("3", t("09:00:00"), None, None, at(1)), (None, t("09:00:00"), 9.0, True, at(1))])
    later = billing(spark, [("1", t("08:10:00"), 5.0, False, at(2)), ("3", t("10:30:00"), 4.0, True, at(2)),
                            ("2", t("08:20:00"), 1.0, True, at(0))])
    tables(early, 0)
    assert [tuple(r)[1:] for r in tables.revenue_by_hour().collect()] == [(2, 7.5)]
    for _ in range(2):
        tables(later, 1)
        hours = sorted((r[0].hour, *r[1:]) for r in tables.revenue_by_hour().collect())
        assert hours == [(8, 1, 2.5), (10, 1, 4.0)]
        assert sorted((r.purchaseId, r.isConfirmed) for r in tables.purchases().collect()) == [
            ("1", False), ("2", True), ("3", True)
        ]
    # Readers open one file set per bucket, not what earlier batches wrote.
    files = tables.purchases().inputFiles()
    assert len({f.split("bucket=")[1].split("/")[0] for f in files}) == len({f.rsplit("/", 1)[0] for f in files})


def _batch(spark, events=(), bills=()):
    return arrivals(clicks(spark, events), billing(spark, bills))


def test_maintained_projection_takes_billing_rows_first(spark, tmp_path):
    keep = ProjectionMaintainer(spark, f"{tmp_path}/work", f"{tmp_path}/table")
    keep(_batch(spark, bills=[("1", t("08:00:00"), 5.0, True)]), 0)
    assert keep.read_table().count() == 0
    keep(_batch(spark, [open_("u", "o", t("07:00:00"), 1, "A"), buy("u", "b", t("08:00:00"), "1")]), 1)
    assert [(r.purchaseId, r.campaignId) for r in keep.read_table().collect()] == [("1", "1")]


def test_maintained_projection_survives_a_stop_while_publishing(spark, tmp_path):
    keep = ProjectionMaintainer(spark, f"{tmp_path}/work", f"{tmp_path}/table")
    bills = [("1", t("08:00:00"), 5.0, True), ("2", t("09:00:00"), 6.0, True)]
    keep(_batch(spark, [open_("u", "o", t("07:00:00"), 1, "A"), buy("u", "b", t("08:00:00"), "1")], bills), 0)
    later = _batch(spark, [open_("v", "p", t("07:00:00"), 2, "B"), buy("v", "c", t("09:00:00"), "2")])
    publish = keep._publish

    def stop(staged):
        # The day's old partition is gone and the new one is not there yet.
        for file in (tmp_path / "table").rglob("*.parquet"):
            file.unlink()
        raise RuntimeError("stopped")

    keep._publish = stop
    with pytest.raises(RuntimeError, match="stopped"):
        keep(later, 1)
    keep._publish = publish
    keep(later, 1)
    assert sorted(r.purchaseId for r in keep.read_table().collect()) == ["1", "2"]


def test_only_events_that_attribution_uses_are_landed(spark, tmp_path):
    keep = ProjectionMaintainer(spark, f"{tmp_path}/work", f"{tmp_path}/table")
    search = ("u", "s", "search_product", t("07:30:00"), None, None)
    keep(_batch(spark, [open_("u", "o", t("07:00:00"), 1, "A"), search, buy("u", "b", t("08:00:00"), "1")],
                [("1", t("08:00:00"), 5.0, True)]), 0)
    landed = spark.read.parquet(f"{tmp_path}/work/landing/events")
    assert sorted(r.eventId for r in landed.collect()) == ["b", "o"]
    assert [r.purchaseId for r in keep.read_table().collect()] == ["1"]


def test_users_continue_from_earlier_arrivals(spark, tmp_path):
    from clickpath.operators import projection

    keep = ProjectionMaintainer(spark, f"{tmp_path}/work", f"{tmp_path}/table")
    # Made-up events: "u" only goes on, "v" gets a late open, "w" is billed late, "x" buys before any open.
    steps = [
        ([open_("u", "o1", t("07:00:00"), 1, "A"), buy("u", "b1", t("07:10:00"), "1"),
          open_("v", "p1", t("07:00:00"), 1, "A"), buy("v", "c1", t("07:30:00"), "2"),
          open_("w", "q1", t("07:00:00"), 3, "C"), buy("w", "d1", t("07:10:00"), "3"),
          buy("x", "e1", t("07:00:00"), "4")],
         [(n, t("08:00:00"), 5.0, True) for n in ("1", "2", "4", "5")]),
        ([buy("u", "b2", t("08:00:00"), "5"), open_("u", "o2", t("08:10:00"), 2, "B"),
          open_("v", "p2", t("07:20:00"), 2, "B"), open_("x", "r1", t("09:00:00"), 4, "D")],
         [("3", t("08:00:00"), 5.0, True)]),
        ([buy("u", "b3", t("09:00:00"), "6"), buy("x", "e2", t("09:10:00"), "7")],
         [(n, t("09:00:00"), 5.0, True) for n in ("6", "7")]),
    ]
    histories, landed = [], keep._landed

    def spy(kind, schema, column, buckets, before=None):
        if kind == "events":
            histories.append(len(buckets))
        return landed(kind, schema, column, buckets, before)

    keep._landed = spy
    for number, (events, bills) in enumerate(steps):
        # The second time as after a restart, which must change nothing.
        keep(_batch(spark, events, bills), number)
        keep(_batch(spark, events, bills), number)
    whole = projection.purchase_projection(
        clicks(spark, [e for events, _ in steps for e in events]), billing(spark, [b for _, bills in steps for b in bills])
    )
    assert _rows(keep.read_table().select(*whole.columns)) == _rows(whole)
    # Only "v" and "w" were scanned from their first event on.
    assert histories == [0, 2, 0]
