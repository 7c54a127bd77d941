"""Column functions: time parsing, attribute decoding, money sums."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickpath.functions import decode_attributes, decode_attributes_json, exact_sum, parse_event_time


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(parse_event_time("t")).collect()]


def test_parse_event_time_lenient_rules(spark):
    got = _parse(
        spark,
        [
            "2021-07-26 08:12:13",
            "2021-7-6 8:12:13",
            "2023-10-5 8:3:7",
            "2021-07-26 08:12:13.456",
            "bad",
            "2021-02-30 08:12:13",
            "2023-11-31 10:00:00",
            "2023-10-05T10:11:12",
            "1700000000",
            "",
            None,
            "2023-13-01 00:00:00",
        ],
    )
    assert got == [
        dt.datetime(2021, 7, 26, 8, 12, 13),
        dt.datetime(2021, 7, 6, 8, 12, 13),
        dt.datetime(2023, 10, 5, 8, 3, 7),
        dt.datetime(2021, 7, 26, 8, 12, 13),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def _decode(spark, values, fn=decode_attributes):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    return [r[0] for r in df.select(fn("a")).collect()]


def test_decode_dict_style_rules(spark):
    got = _decode(
        spark,
        [
            "{'campaign_id': 9, 'channel_id': 'Google Ads'}",
            "{'c': 'Google Ads', 'a': 1, 'a': 2}",
            "{'purchase_id': ''}",
            "{'a': 1,}",
            "{,,}",
            '{"campaign_id": "224"}',
        ],
    )
    assert got == [
        {"campaign_id": "9", "channel_id": "GoogleAds"},
        {"c": "GoogleAds", "a": "2"},
        {"purchase_id": ""},
        {"a": "1"},
        {},
        {"campaign_id": '"224"'},
    ]


def test_decode_malformed_gives_null(spark):
    got = _decode(
        spark, ["{}", "{'a': 'x,y'}", "{'a': 'http://x'}", None, "x", "{'a':}", "{a:1}", "{'a': '}", "{'a':1,,'b':2}"]
    )
    assert got == [None] * 9


def test_decode_strict_raises(spark):
    df = spark.createDataFrame([("{}",)], "a string")
    with pytest.raises(PySparkException):
        df.select(decode_attributes("a", strict=True)).collect()


def test_decode_json_keeps_spaces_commas_colons(spark):
    got = _decode(spark, ["{'a': 'x,y'}", "{'a': 'http://x'}", "{'c': 'Google Ads'}"], decode_attributes_json)
    assert got == [{"a": "x,y"}, {"a": "http://x"}, {"c": "Google Ads"}]


def test_exact_sum_is_order_independent(spark):
    values = [0.1] * 10 + [1e6, -1e6] + [0.2] * 5 + [None]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    one = df.repartition(1).agg(exact_sum("c")).first()[0]
    many = df.repartition(7).agg(exact_sum("c")).first()[0]
    assert one == many == pytest.approx(2.0, abs=1e-12)
    sql_style = df.where(F.col("c").isNull()).agg(exact_sum("c", null_as_zero=False)).first()[0]
    assert sql_style is None
