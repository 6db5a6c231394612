"""Column expressions on hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from channelscope.functions import (
    display_label,
    display_label_text,
    duration_seconds,
    fixed_country_bucket,
    format_percent,
    normalize_header,
    normalize_header_text,
    parse_daily_date,
    parse_publish_date,
    relative_change,
    round_half_even,
    safe_divide,
    sign_class,
    thumbnail_url,
)


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


@pytest.mark.parametrize(
    "raw,kind,name",
    [
        ("RPM (USD)", "video_totals", "rpm_in_usd"),
        ("Impressions click-through rate (%)", "video_totals", "impressions_click_through_rate"),
        ("Com­ments added", "video_totals", "comments_added"),
        ("Vide­o publish time", "video_totals", "video_publish_time"),
        ("Watch time (hours)", "video_totals", "watch_time_in_hours"),
        ("External Video ID", "daily_performance", "external_video_id"),
        ("Is Subscribed", "audience_splits", "is_subscribed"),
        ("VidId", "video_comments", "vid_id"),
        ("Comment_ID", "video_comments", "comment_id"),
    ],
)
def test_header_names(spark, raw, kind, name):
    assert normalize_header_text(raw, kind) == name
    got = _one(spark, normalize_header(F.col("h"), F.col("k")), [(raw, kind)], "h string, k string")
    assert got == [name]


@pytest.mark.parametrize(
    "name,label",
    [
        ("rpm_in_usd", "Rpm In USD"),
        ("comments_added", "Comments"),
        ("average_percentage_viewed", "Avg. % Viewed"),
        ("impressions_click_through_rate", "Impressions CTR"),
        ("average_duration_in_sec", "Avg. Duration In Sec"),
        ("views_per_sub_gained", "Views Per Sub Gained"),
        ("external_video_id", "External Video Id"),
        ("user's_3rd-try", "User'S 3Rd-Try"),
    ],
)
def test_display_labels(spark, name, label):
    assert display_label_text(name) == label
    assert _one(spark, display_label(F.col("n")), [(name,)], "n string") == [label]


def test_publish_dates(spark):
    rows = [("May 8, 2020",), ("May 08, 2020",), ("Sept 1, 2020",), ("Feb 30, 2020",), (" May 8, 2020",), (None,)]
    got = _one(spark, parse_publish_date("s"), rows, "s string")
    assert got == [dt.date(2020, 5, 8), dt.date(2020, 5, 8), None, None, None, None]


def test_daily_dates(spark):
    rows = [
        ("2021-03-04",), ("2021-3-4",), ("Mar 4, 2021",), ("4 Mar 2021",), ("4 Sept 2021",), ("4 June 2021",),
        ("4 March 2021",), ("4 September 2021",), ("3/4/2021",), ("",), ("n/a",), ("2022-02-30",), ("31/31/2021",),
        ("TOTAL",), ("13/2/2021",),
    ]
    got = _one(spark, parse_daily_date("s"), rows, "s string")
    d = dt.date
    assert got == [
        d(2021, 3, 4), d(2021, 3, 4), d(2021, 3, 4), d(2021, 3, 4), d(2021, 9, 4), d(2021, 6, 4),
        d(2021, 3, 4), d(2021, 9, 4), d(2021, 3, 4), None, None, None, None, None, None,
    ]


def test_durations(spark):
    rows = [("0:03:25",), ("1:00:01",), ("24:00:00",), ("3:25",), ("0:60:00",), (None,), ("12:34:56",)]
    assert _one(spark, duration_seconds("s"), rows, "s string") == [205, 3601, None, None, None, None, 45296]


def test_safe_divide(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0), (float("inf"), float("inf"))]
    got = _one(spark, safe_divide("a", "b"), rows, "a double, b double")
    assert got == [math.inf, -math.inf, None, None, 1.5, None]


def test_relative_change_keeps_sign_of_negative_base(spark):
    got = _one(spark, relative_change("x", "m"), [(1.0, -2.0), (0.0, 0.0), (5.0, 0.0)], "x double, m double")
    assert got == [-1.5, None, math.inf]


def test_rounding_and_percent(spark):
    rows = [(0.25,), (0.35,), (0.0625,), (None,), (float("inf"),), (-1 / 3,), (-0.0004,)]
    assert _one(spark, round_half_even("x", 1), rows, "x double")[:5] == [0.2, 0.4, 0.1, None, math.inf]
    assert _one(spark, format_percent("x", 1), rows, "x double") == [
        "25.0%", "35.0%", "6.2%", None, "inf%", "-33.3%", "-0.0%"
    ]
    assert _one(spark, format_percent("x", 2), [(5 / 3,), (float("-inf"),), (12345.678,)], "x double") == [
        "166.67%", "-inf%", "1234567.80%"
    ]


def test_sign_bucket_thumbnail(spark):
    assert _one(spark, sign_class("x"), [(-0.1,), (0.0,), (0.1,), (None,)], "x double") == ["negative", None, "positive", None]
    assert _one(spark, fixed_country_bucket("c"), [("US",), ("IN",), ("DE",), (None,), ("us",)], "c string") == [
        "USA", "India", "Other", "Other", "Other"
    ]
    assert _one(spark, thumbnail_url("v"), [("abc",)], "v string") == ["https://i.ytimg.com/vi/abc/hqdefault.jpg"]


def test_named_ratios_and_numeric_selection(spark):
    from channelscope.functions import engagement_ratio, views_per_sub_gained
    from channelscope.schema import normalize_headers, select_numeric

    df = spark.createDataFrame([(1, 2, 3, 4, 10, 0, "x")], "c long, s long, l long, d long, v long, g long, t string")
    row = df.select(engagement_ratio("c", "s", "l", "d", "v").alias("e"), views_per_sub_gained("v", "g").alias("p")).first()
    assert (row["e"], row["p"]) == (1.0, math.inf)
    assert select_numeric(df).columns == ["c", "s", "l", "d", "v", "g"]
    raw = spark.createDataFrame([(1,)], "`RPM (USD)` long")
    assert normalize_headers(raw, "video_totals").columns == ["rpm_in_usd"]


def test_display_orderings(spark):
    from channelscope.operators.audience import order_audience
    from channelscope.operators.lifecycle import order_by_age

    seg = spark.createDataFrame(
        [("T", True, "India", "IN", 30), ("T", False, "Other", "X", 405), ("T", True, "United States", "US", 50), ("T", None, "Other", None, 1)],
        "video_title string, is_subscribed boolean, country string, country_code string, views long",
    )
    got = [(r["position"], r["is_subscribed"], r["views"]) for r in order_audience(seg).orderBy("position").collect()]
    assert got == [(1, False, 405), (2, True, 30), (3, True, 50), (4, None, 1)]
    curve = spark.createDataFrame([("v", 3, 1), ("v", 0, 5), ("w", 1, 2)], "video string, days_published int, views long")
    got = sorted((r["video"], r["days_published"], r["position"]) for r in order_by_age(curve).collect())
    assert got == [("v", 0, 1), ("v", 3, 2), ("w", 1, 1)]
