"""Reports on small hand-made tables with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from channelscope.plans import aggregate_page, audience, video_page
from channelscope.sources import clean_audience, clean_videos, current_daily, videos_quarantine
from tests import rows as R


@pytest.fixture(scope="module")
def videos(spark):
    return clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))


@pytest.fixture(scope="module")
def daily(spark):
    return current_daily(spark.createDataFrame(R.DAILY_ROWS, R.DAILY_COLUMNS))


def test_derived_ratios(videos):
    got = {r["video"]: r for r in videos.collect()}
    assert [got[v]["engagement_ratio"] for v in ("v1", "v2", "v3", "v4", "v5")] == [0.1, 0.05, 0.1, None, 0.02]
    assert [got[v]["views_per_sub_gained"] for v in ("v1", "v2", "v3", "v4", "v5")] == [100, math.inf, 20, None, 300]
    assert got["v1"]["average_duration_in_sec"] == 205
    assert got["v1"]["video_publish_time"] == dt.date(2022, 8, 31)
    assert "Total" not in got


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        R.VIDEO_ROWS
        + [R.VIDEO_ROWS[1], R.video("v9", "Bad", "2022-08-01", 1, 1, 1, 1, 1, 1)]
        + [R.video("v8", "One", "Jan 1, 2022", 1, 1, 1, 1, 1, 1), R.video("v8", "Two", "Jan 1, 2022", 2, 1, 1, 1, 1, 1)],
        R.VIDEO_COLUMNS,
    )
    got = sorted((r["video"], r["reason"]) for r in videos_quarantine(raw).collect())
    assert got == [("Total", "summary"), ("v8", "conflicting_id"), ("v8", "conflicting_id"), ("v9", "bad_publish_time")]
    kept = sorted(r["video"] for r in clean_videos(raw).collect())
    assert kept == ["v1", "v2", "v3", "v4", "v5"]


def test_window_medians_count_infinity(videos):
    med = {r["metric"]: r for r in aggregate_page.trailing_metric_medians(videos).collect()}
    assert med["views_per_sub_gained"]["median_12_months"] == 100
    assert med["views"]["median_6_months"] == 2000
    assert med["views"]["median_12_months"] == 750


def test_kpi_summary_views(videos):
    kpi = {r["metric"]: r for r in aggregate_page.kpi_summary(videos).collect()}
    v = kpi["views"]
    assert (v["median_recent"], v["median_baseline"], v["value"], v["delta_pct"]) == (2000, 750, 2000, "166.67%")
    assert kpi["comments_added"]["label"] == "Comments"
    assert [r["metric"] for r in aggregate_page.kpi_summary(videos).collect()].__len__() == 10


def test_video_deviation_views(videos):
    dev = {r["video"]: r["views"] for r in aggregate_page.video_deviation(videos).collect()}
    expected = {"v1": 1 / 3, "v2": 3.0, "v3": -1 / 3, "v4": -1.0, "v5": 11.0}
    for k, x in expected.items():
        assert dev[k] == pytest.approx(x)


def test_catalog_positions(videos):
    got = [(r["position"], r["video"]) for r in aggregate_page.video_catalog(videos).orderBy("position").collect()]
    assert got == [(1, "v1"), (2, "v2"), (3, "v3"), (4, "v4"), (5, "v5")]


def test_bands_and_curve(videos, daily):
    bands = {r["days_published"]: r for r in video_page.view_benchmark(daily, videos).collect()}
    assert sorted(bands) == [0, 1, 30]
    b0, b1, b30 = bands[0], bands[1], bands[30]
    assert (b0["mean_views"], b0["p20_views"], b0["median_views"], b0["p80_views"]) == (25, 16, 25, 34)
    assert b1["mean_views"] == pytest.approx(70 / 3)
    assert (b1["p20_views"], b1["median_views"], b1["p80_views"]) == pytest.approx((14, 20, 32))
    assert (b1["cum_p20_views"], b1["cum_median_views"], b1["cum_p80_views"]) == pytest.approx((30, 45, 66))
    assert (b30["cum_p20_views"], b30["cum_median_views"], b30["cum_p80_views"]) == pytest.approx((37, 52, 73))
    cmp = video_page.view_comparison(daily, videos)
    v1 = [(r["days_published"], r["cum_views"]) for r in cmp.where("video = 'v1'").orderBy("days_published").collect()]
    assert v1 == [(0, 10), (1, 50), (30, 57)]
    v5 = cmp.where("video = 'v5'").collect()
    assert [(r["days_published"], r["cum_views"], r["cum_median_views"]) for r in v5] == [(0, 1000, 25)]
    assert cmp.where("video = 'gone1'").count() == 0


def test_audience_breakdown_top_three(spark):
    aud = clean_audience(spark.createDataFrame(R.AUDIENCE_ROWS, R.AUDIENCE_COLUMNS))
    countries = spark.createDataFrame(R.COUNTRY_ROWS, "alpha_2 string, name string")
    got = {(r["is_subscribed"], r["country"]): r["views"] for r in video_page.audience_breakdown(aud, countries, k=3).collect()}
    assert got == {
        (True, "United States"): 50,
        (True, "India"): 30,
        (False, "United States"): 500,
        (False, "India"): 100,
        (False, "Other"): 405,
    }
    by_status = {(r["video_title"], r["is_subscribed"]): r["views"] for r in audience.views_by_subscription(aud).collect()}
    assert by_status == {("Alpha", True): 80, ("Alpha", False): 1005}
    named = {r["country_code"]: r["country_name"] for r in audience.audience_with_country_name(aud, countries).collect()}
    assert named == {"US": "United States", "IN": "India", "DE": "Germany", None: None}


def test_namibia_is_a_code(spark):
    aud = clean_audience(spark.createDataFrame([("T", "v1", "NA", "true", 7, None)], R.AUDIENCE_COLUMNS))
    countries = spark.createDataFrame(R.COUNTRY_ROWS, "alpha_2 string, name string")
    row = audience.audience_with_country_name(aud, countries).collect()[0]
    assert (row["country_code"], row["country_name"], row["is_subscribed"]) == ("NA", "Namibia", True)


def test_page_shares_medians(videos):
    medians = aggregate_page.headline_medians(videos)
    assert sorted(aggregate_page.kpi_summary(videos, medians=medians).collect()) == sorted(
        aggregate_page.kpi_summary(videos).collect()
    )
    assert sorted(aggregate_page.video_deviation(videos, medians=medians).collect()) == sorted(
        aggregate_page.video_deviation(videos).collect()
    )
    page = aggregate_page.aggregate_metrics_page(videos)
    assert page.kpis.count() == 10 and page.deviation.count() == 5 and page.funnel.count() == 5
    assert "Avg. % Viewed" in page.deviation.columns and "Thumbnail" in page.funnel.columns


def test_comment_script_mix(spark):
    from channelscope.plans.comments import comment_script_mix

    # Made-up comments for the test, one per writing system, plus a tie and an emoji-only text.
    rows = [
        ("c1", "v1", "u1", "great video", 0, 0, dt.datetime(2021, 1, 1)),
        ("c2", "v1", "u2", "спасибо!", 0, 0, dt.datetime(2021, 1, 1)),
        ("c3", "v1", "u3", "धन्यवाद", 0, 0, dt.datetime(2021, 1, 1)),
        ("c4", "v1", "u4", "分かりやすい ok", 0, 0, dt.datetime(2021, 1, 1)),
        ("c5", "v1", "u5", "ab да", 0, 0, dt.datetime(2021, 1, 1)),
        ("c6", "v1", "u6", "😀 123", 0, 0, dt.datetime(2021, 1, 1)),
        ("c7", "v2", "u7", None, 0, 0, dt.datetime(2021, 1, 1)),
    ]
    schema = "comment_id string, vid_id string, user_id string, comments string, like_count bigint, reply_count bigint, date timestamp"
    got = {(r["vid_id"], r["script"]): (r["comments"], r["share"]) for r in comment_script_mix(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("v1", "latin"): (2, 2 / 6),
        ("v1", "cyrillic"): (1, 1 / 6),
        ("v1", "devanagari"): (1, 1 / 6),
        ("v1", "cjk"): (1, 1 / 6),
        ("v1", "none"): (1, 1 / 6),
        ("v2", "none"): (1, 1.0),
    }


def test_page_cells_hold_all_three_parts(videos):
    page = aggregate_page.page_cells(aggregate_page.aggregate_metrics_page(videos))
    parts = {r["section"]: r["n"] for r in page.groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert parts["kpi"] == 20 and set(parts) == {"kpi", "deviation", "funnel"}
