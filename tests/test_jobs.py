"""File-to-file jobs: inputs, refusals, partition layout, restarts, merges."""

from __future__ import annotations

import gzip
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from clickpath.functions.attributes import decode_attributes, decode_attributes_json
from clickpath.functions.calendar import PARTITION_COLUMNS
from clickpath.plans import jobs
from clickpath.sources import readers, schemas, writers


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clickpath-test-")


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_feed_to_projection_and_metrics(spark, scratch):
    # Made-up clickstream and billing files in the CSV feed format.
    _write_gz(
        f"{scratch}/clicks/part-0.csv.gz",
        [
            "userId,eventId,eventType,eventTime,attributes",
            "u1,e1,app_open,2021-07-26 08:00:00,\"{'campaign_id': 9, 'channel_id': 'Google Ads'}\"",
            "u1,e2,purchase,2021-07-26 08:05:00,{'purchase_id': '333'}",
            "u1,e3,app_close,2021-07-26 08:06:00,",
        ],
    )
    with open(f"{scratch}/clicks/notes.txt", "w") as f:
        f.write("not a data file\n")
    _write_gz(
        f"{scratch}/purchases/part-0.csv.gz",
        ["purchaseId,purchaseTime,billingCost,isConfirmed", "333,2021-07-26 23:59:59.500,20.0,true"],
    )
    out = f"{scratch}/out"
    stored = jobs.projection_job(
        spark, f"{scratch}/clicks", f"{scratch}/purchases", f"{out}/projection", input_format="csv"
    )
    rows = [tuple(r) for r in stored.collect()]
    assert len(rows) == 1
    assert rows[0][0] == "333" and rows[0][4:] == ("u1#1", "9", "GoogleAds", 2021, 7, 26)
    assert os.path.isdir(f"{out}/projection/year=2021/month=7/date=26")
    top = jobs.top_campaigns_job(spark, f"{out}/projection", f"{out}/top")
    assert [tuple(r) for r in top.collect()] == [("9", 20.0)]
    leaders = jobs.top_channels_job(spark, f"{out}/projection", f"{out}/channels")
    assert [tuple(r) for r in leaders.collect()] == [("9", "GoogleAds")]
    with pytest.raises(FileExistsError):
        jobs.top_campaigns_job(spark, f"{out}/projection", f"{out}/top")
    with pytest.raises(FileNotFoundError):
        jobs.projection_job(spark, f"{scratch}/missing", f"{scratch}/purchases", f"{out}/other")
    assert not os.path.exists(f"{out}/other")


def test_run_refuses_before_any_write(spark, small_dir, scratch):
    clicks, purchases = f"{small_dir}/app_events.parquet", f"{small_dir}/purchase_records.parquet"
    os.makedirs(f"{scratch}/channels")
    with pytest.raises(FileExistsError):
        jobs.attribution_reports_run(
            spark, clicks, purchases, f"{scratch}/projection", f"{scratch}/top", f"{scratch}/channels"
        )
    assert not os.path.exists(f"{scratch}/projection") and not os.path.exists(f"{scratch}/top")


def test_stored_projection_with_mixed_files(spark, small_dir, scratch):
    stored = readers.scan_projection(spark, f"{small_dir}/attributed_purchases.parquet")
    with_id = stored.withColumn("id", F.col("purchaseId"))
    with_id.where(F.col("month") == 10).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{scratch}/table")
    stored.where((F.col("month") != 10) | F.col("month").isNull()).write.mode("append").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(f"{scratch}/table")
    back = readers.scan_projection(spark, f"{scratch}/table")
    assert back.columns == stored.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    compacted = jobs.compact_projection(spark, f"{scratch}/table", f"{scratch}/compacted")
    assert compacted.count() == stored.count()
    assert "id" not in spark.read.parquet(f"{scratch}/compacted").columns


def test_restart_after_stopped_attempt(spark, small_dir, scratch):
    clicks, purchases = f"{small_dir}/app_events.parquet", f"{small_dir}/purchase_records.parquet"
    target = f"{scratch}/projection"
    table = jobs.build_projection(readers.read_raw_clickstream(spark, clicks), readers.read_raw_purchases(spark, purchases))
    # Leftovers of an attempt that stopped after writing some days.
    writers.write_partitioned(table.where(F.col("date") < 10), writers.staging_path(target), PARTITION_COLUMNS)
    result = jobs.projection_job(spark, clicks, purchases, target)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
    with pytest.raises(FileExistsError):
        jobs.projection_job(spark, clicks, purchases, target)


def test_incremental_merge_is_idempotent(spark, small_dir, scratch):
    stored = readers.scan_projection(spark, f"{small_dir}/attributed_purchases.parquet")
    writers.write_partitioned(stored, f"{scratch}/table", PARTITION_COLUMNS)
    clicks, purchases = f"{small_dir}/app_events.parquet", f"{small_dir}/purchase_records.parquet"
    since = "2023-12-01 00:00:00"
    once = sorted(map(tuple, jobs.merge_day_partitions(spark, f"{scratch}/table", clicks, purchases, since).collect()), key=repr)
    twice = sorted(map(tuple, jobs.merge_day_partitions(spark, f"{scratch}/table", clicks, purchases, since).collect()), key=repr)
    assert once == twice
    cut = F.lit(since).cast("timestamp")
    batch = jobs.build_projection(
        readers.read_raw_clickstream(spark, clicks).where(F.col("arrived_at") >= cut),
        readers.read_raw_purchases(spark, purchases).where(F.col("arrived_at") >= cut),
    )
    days = {(r.year, r.month, r.date) for r in batch.select(*PARTITION_COLUMNS).distinct().collect()}
    kept = [tuple(r) for r in stored.collect() if (r.year, r.month, r.date) not in days]
    expected = sorted(kept + [tuple(r) for r in batch.collect()], key=repr)
    assert once == expected


def test_csv_header_check_rejects_reordered_columns(spark, scratch):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    # Made-up feed whose header lists the time before the type.
    _write_gz(
        f"{scratch}/reordered/part-0.csv.gz",
        ["userId,eventId,eventTime,eventType,attributes", "u1,e1,2021-07-26 08:00:00,app_open,"],
    )
    lenient = readers.read_csv_gz(spark, f"{scratch}/reordered", schemas.CLICKSTREAM_CSV).first()
    assert lenient.eventType == "2021-07-26 08:00:00"
    with pytest.raises((PySparkException, Py4JJavaError)):
        readers.read_csv_gz(spark, f"{scratch}/reordered", schemas.CLICKSTREAM_CSV, enforce_header=True).collect()


def test_loader_options(spark, scratch):
    """Header check and attribute format, on rows made up for the test."""
    rows = [("u", "e", "purchase", "2020-01-01 00:00:00", '{"note": "a, b: c"}')]
    columns = ["userId", "eventId", "eventType", "eventTime", "attributes"]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/json")
    found = readers.load_clickstream(spark, f"{scratch}/json", decode=decode_attributes_json).first()
    assert found["attributes"] == {"note": "a, b: c"}
    broken = [(*rows[0][:4], "not a map")]
    spark.createDataFrame(broken, columns).write.parquet(f"{scratch}/broken")
    assert readers.load_clickstream(spark, f"{scratch}/broken").first()["attributes"] is None
    with pytest.raises(Exception):
        strict = partial(decode_attributes, strict=True)
        readers.load_clickstream(spark, f"{scratch}/broken", decode=strict).collect()
    names = [f.name for f in schemas.CLICKSTREAM_CSV.fields]
    os.makedirs(f"{scratch}/turned")
    _write_gz(f"{scratch}/turned/a.csv.gz", [",".join(reversed(names)), ",".join(["x"] * len(names))])
    assert readers.load_clickstream(spark, f"{scratch}/turned", "csv").count() == 1
    with pytest.raises(Exception):
        readers.load_clickstream(spark, f"{scratch}/turned", "csv", enforce_header=True).collect()


def test_command_line_run(spark, small_dir, scratch):
    from clickpath.__main__ import main

    clicks, purchases = f"{small_dir}/app_events.parquet", f"{small_dir}/purchase_records.parquet"
    assert main(["run", "--clickstream", clicks, "--purchases", purchases, "--output-dir", f"{scratch}/out"]) == 0
    for name in ("projection", "top_campaigns", "top_channels"):
        assert os.path.isdir(f"{scratch}/out/{name}")
    with pytest.raises(FileExistsError):
        main(["top-campaigns", "--projection", f"{scratch}/out/projection", "--output", f"{scratch}/out/top_campaigns"])


def _feed(spark, folder: str, texts: list[str], header: str = "userId,eventId,eventType,eventTime,attributes") -> tuple[str, str]:
    """A made-up CSV feed: per text, an open that carries it and a purchase a minute later."""
    lines = [header]
    for i, text in enumerate(texts):
        lines.append(f'u{i},a{i},app_open,2021-07-26 08:00:00,"{text}"')
        lines.append(f"u{i},b{i},purchase,2021-07-26 08:01:00,{{'purchase_id': 'p{i}'}}")
    bills = [f"p{i},2021-07-26 08:01:00,1.5,true" for i in range(len(texts))]
    _write_gz(f"{folder}/clicks/part-0.csv.gz", lines)
    _write_gz(f"{folder}/purchases/part-0.csv.gz", ["purchaseId,purchaseTime,billingCost,isConfirmed", *bills])
    return f"{folder}/clicks", f"{folder}/purchases"


def test_projection_from_json_style_feed(spark, scratch):
    texts = ["{'campaign_id': 7, 'channel_id': 'Search, Ads: x', 'campaign_id': 8}", "{'campaign_id': 7} tail",
             "{campaign_id: 7}", "{'campaign_id': 7}] }", "{'campaign_id': 7}, {'channel_id': 'x'}", "[]", "{}"]
    clicks, purchases = _feed(spark, f"{scratch}/feed", texts)
    options = {"input_format": "csv", "attributes": "json", "enforce_header": True}
    stored = jobs.projection_job(spark, clicks, purchases, f"{scratch}/fed", **options)
    found = {r["purchaseId"]: (r["campaignId"], r["channelId"]) for r in stored.collect()}
    assert found == {"p0": ("8", "Search, Ads: x"), **{f"p{i}": (None, None) for i in range(1, 7)}}
    with pytest.raises(ValueError, match="malformed attributes"):
        jobs.projection_job(spark, clicks, purchases, f"{scratch}/strict/out", strict=True, **options)
    with pytest.raises(ValueError):
        jobs.projection_job(spark, clicks, purchases, f"{scratch}/strict/out", attributes="xml")
    good, purchases = _feed(spark, f"{scratch}/good", texts[:1])
    jobs.projection_job(spark, good, purchases, f"{scratch}/strict-good", strict=True, **options)
    assert not os.path.exists(f"{scratch}/strict")


@pytest.mark.parametrize("header", [
    "userId,eventId,eventTime,eventType,attributes",
    "userId,eventId,eventType,eventTime,attribute",
    "userId,eventId,eventType,eventTime,attributes,arrived_at",
])
def test_wrong_header_stops_the_job_before_it_writes(spark, scratch, header):
    folder = f"{scratch}/{len(header)}{header[-1]}"
    clicks, purchases = _feed(spark, folder, ["{}"], header)
    with pytest.raises(Exception, match="CSV header|FAILED_READ_FILE"):
        jobs.projection_job(spark, clicks, purchases, f"{folder}/out/table", input_format="csv", enforce_header=True)
    assert not [name for _, _, files in os.walk(f"{folder}/out") for name in files]
