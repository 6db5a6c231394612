"""Reports on metrics, words, time codes, months and forecasts, on hand-made rows; all titles and comments are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from channelscope.plans import aggregate_page, audience, calendar, comments, correlations, video_page
from channelscope.sources import clean_audience_months, clean_comments, clean_videos, current_daily
from tests import rows as R

COMMENT_COLUMNS = "comment_id string, vid_id string, user_id string, comments string, like_count bigint, reply_count bigint, date timestamp"


def comment_table(spark, texts, vid="v1"):
    at = dt.datetime(2022, 8, 31, 12)
    rows = [t if isinstance(t, tuple) else (vid, t) for t in texts]
    return clean_comments(spark.createDataFrame([(f"c{i}", v, "u", t, i + 1, 0, at) for i, (v, t) in enumerate(rows)], COMMENT_COLUMNS))


def test_rank_correlations_with_ties_gaps_and_infinity(spark):
    columns = "video string, video_title string, x double, y bigint, z double, w int"
    rows = [
        ("a", "t", 1.0, 10, math.inf, 1),
        ("b", "t", 2.0, 20, 3.0, 1),
        ("c", "t", 2.0, 40, 2.0, 1),
        ("d", "t", 4.0, 30, None, 1),
        ("e", "t", float("nan"), 50, 1.0, None),
    ]
    got = {(r["metric_a"], r["metric_b"]): (r["videos"], r["correlation"]) for r in correlations.metric_correlations(spark.createDataFrame(rows, columns)).collect()}
    # x ranks 1, 2.5, 2.5, 4 against y ranks 1, 2, 4, 3.
    assert got["x", "y"] == (4, pytest.approx(3 / math.sqrt(4.5 * 5)))
    # Without d, x ranks 1, 2.5, 2.5 and z ranks 3, 2, 1.
    assert got["x", "z"] == (3, pytest.approx(-1.5 / math.sqrt(1.5 * 2)))
    assert got["y", "z"] == (4, pytest.approx(-1))
    assert got["w", "x"] == (4, None)
    assert len(got) == 6
    # A strictly increasing function of a metric changes nothing.
    grown = spark.createDataFrame(rows, columns).withColumn("y", F.exp(F.col("y") / 10))
    again = {(r["metric_a"], r["metric_b"]): r["correlation"] for r in correlations.metric_correlations(grown).collect()}
    assert again == {pair: c if c is None else pytest.approx(c) for pair, (_, c) in got.items()}
    none = correlations.metric_correlations(spark.createDataFrame([], columns)).collect()
    assert {(r["videos"], r["correlation"]) for r in none} == {(0, None)} and len(none) == 6


def test_keywords_set_videos_apart(spark):
    texts = [("v1", "Great GUITAR, great!"), ("v1", "guitar?! 🎸"), ("v1", "zebra yak"), ("v2", "great drums"), ("v2", "Café café ́x 1٣"), (None, "lost"), ("v3", "…")]
    got = [tuple(r) for r in comments.comment_keywords(comment_table(spark, texts)).orderBy("vid_id", "rank").collect()]
    ln2 = pytest.approx(math.log(2))
    assert got == [
        ("v1", 1, "guitar", 2, 1, pytest.approx(2 * math.log(2))),
        ("v1", 2, "yak", 1, 1, ln2),
        ("v1", 3, "zebra", 1, 1, ln2),
        ("v2", 1, "1٣", 1, 1, ln2),
        ("v2", 2, "café", 1, 1, ln2),
        ("v2", 3, "café", 1, 1, ln2),
        ("v2", 4, "drums", 1, 1, ln2),
        ("v2", 5, "x", 1, 1, ln2),
    ]


def test_comments_come_once_and_by_video(spark):
    # Made-up comments, each exported twice; one video has far more than the others.
    rows = [(f"c{i}", "hot" if i < 400 else f"v{i % 5}", f"text {i}") for i in range(500)] + [("n1", None, "lost"), ("n2", "v1", None)]
    raw = spark.createDataFrame(rows * 2, "comment_id string, vid_id string, comments string")
    placed = comments.comments_by_video(raw, limit=200).collect()
    assert sorted((r["comment_id"], r["vid_id"], r["comments"]) for r in placed) == sorted(rows[:500])
    report = comments.comment_keywords(comments.comments_by_video(raw, limit=200))
    assert {r["comments"] for r in report.where("word != 'text'").collect()} == {1}
    # The words are counted by one part of the plan, which has no subquery that counts them again.
    assert "subquery" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_only_ten_keywords_and_a_hot_video(spark):
    texts = [("hot", f"same word{i % 40:02d}") for i in range(4000)] + [("other", "same")]
    report = comments.comment_keywords(comment_table(spark, texts))
    got = [(r["rank"], r["word"], r["comments"]) for r in report.orderBy("rank").collect()]
    assert got == [(i + 1, f"word{i:02d}", 100) for i in range(10)]
    assert "WindowGroupLimit" in report._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("text", "minutes"),
    [
        ("3:25", [3]),
        ("(03:25)", [3]),
        ("0:03:25", [3]),
        ("1:02:10", [62]),
        ("3:5", []),
        ("3:75", []),
        ("1:2:30", []),
        ("at 3:25 and 3:59, then 12:00!", [3, 12]),
        ("x3:25y 99:59", [3, 99]),
        (":3:25 3:25: 123:45 1:60:00 1:00:00:00", []),
        ("٣:25", []),
        ("long " * 20_000 + "7:07", [7]),
        ("", []),
        (None, []),
    ],
)
def test_time_codes(spark, text, minutes):
    got = comments.comment_time_codes(comment_table(spark, [text])).orderBy("minute").collect()
    assert [tuple(r) for r in got] == [("v1", m, 1, 1) for m in minutes]


def test_comments_of_a_minute_add_up(spark):
    got = comments.comment_time_codes(comment_table(spark, ["1:00 1:30", "1:59 2:00", (None, "1:00")])).orderBy("minute").collect()
    assert [tuple(r) for r in got] == [("v1", 1, 2, 3), ("v1", 2, 1, 2)]


def forecast(spark, latest: str, views: dict[str, dict[int, int]]):
    published = {"full": dt.date(2022, 7, 1), "slow": dt.date(2022, 7, 2), "part": dt.date(2022, 8, 20), "new": dt.date(2022, 8, 31)}
    videos = [R.video(v, v, f"{d:%b} {d.day}, {d.year}", 1, 1, 1, 1, 1, 1) for v, d in published.items()]
    daily = [R.daily((published[v] + dt.timedelta(days=age)).isoformat(), v, v, n) for v, ages in views.items() for age, n in ages.items()]
    tables = current_daily(spark.createDataFrame(daily, R.DAILY_COLUMNS)), clean_videos(spark.createDataFrame(videos, R.VIDEO_COLUMNS))
    return {r["video"]: r for r in video_page.first_week_forecast(*tables, F.lit(dt.date.fromisoformat(latest))).collect()}


def test_forecast_of_full_and_partial_months(spark):
    views = {"full": {0: 60, 6: 40, 7: 100, 31: 9}, "slow": {2: 10, 30: 30}, "part": {0: 5, 8: 50}, "new": {0: 7}}
    got = forecast(spark, "2022-09-03", views)
    # Growth is the median of 200 / 100 and 40 / 10.
    assert set(got) == {"full", "slow", "part"}
    assert [got["full"][c] for c in ("week_views", "growth", "forecast_views", "month_views", "outcome")] == [100, 3.0, 300.0, 200, pytest.approx(2 / 3)]
    assert [got["part"][c] for c in ("week_views", "forecast_views", "month_views", "outcome")] == [5, 15.0, None, None]
    # A month is complete on its thirtieth day after publishing, not before.
    early = forecast(spark, "2022-07-31", views)
    assert (early["full"]["month_views"], early["slow"]["month_views"], early["full"]["growth"]) == (200, None, 2.0)
    assert "part" not in early


def test_forecast_without_complete_months(spark):
    got = forecast(spark, "2022-07-20", {"full": {0: 0}, "slow": {9: 5}})
    assert set(got) == {"full"}
    assert [got["full"][c] for c in ("week_views", "growth", "forecast_views", "month_views", "outcome")] == [0, None, None, None, None]


def test_audience_mix_after_a_gap_and_for_new_segments(spark):
    columns = "month string, external_video_id string, country_code string, is_subscribed string, video_title string, views bigint, average_watch_time double"
    rows = [
        ("2021-01", "v", "US", "True", "t", 30, 1.0),
        ("2021-01", "v", "US", "True", "t", 30, 1.0),
        ("2021-01", "w", None, "False", "t", 10, 1.0),
        ("2021-02", "v", "US", "True", "t", 50, 1.0),
        ("2021-02", "v", "NA", "False", "t", 50, 1.0),
        ("2021-04", "v", "US", "True", "t", 0, 1.0),
        ("2021-05", "v", "US", "True", "t", 5, 1.0),
        ("2021-13", "v", "US", "True", "t", 5, 1.0),
        ("2021-1", "v", "US", "True", "t", 5, 1.0),
    ]
    report = audience.audience_mix_by_month(clean_audience_months(spark.createDataFrame(rows, columns)))
    got = {(r["month"].month, r["country_code"]): (r["views"], r["share"], r["previous_share"]) for r in report.collect()}
    assert got == {
        (1, "US"): (30, 0.75, None),
        (1, None): (10, 0.25, None),
        (2, "US"): (50, 0.5, 0.75),
        (2, "NA"): (50, 0.5, 0.0),
        (4, "US"): (0, None, None),
        (5, "US"): (5, 1.0, None),
    }


def test_months_of_a_single_source_appear(spark):
    videos = clean_videos(spark.createDataFrame([R.video("v1", "A", "Jan 31, 2022", 1, 1, 1, 1, 1, 1)], R.VIDEO_COLUMNS))
    days = [("2022-03-02", "v1", 5, 7, 2), ("2022-03-03", "v1", 6, 0, 4), ("2022-03-09", "gone", None, 1, 0), ("2022-06-01", "gone", 8, 0, 9)]
    rows = [(*R.daily(day, v, "A", n)[:6], plus, minus, *R.daily(day, v, "A", n)[8:]) for day, v, n, plus, minus in days]
    daily = current_daily(spark.createDataFrame(rows, R.DAILY_COLUMNS))
    report = calendar.monthly_channel_report(daily, videos, comment_table(spark, [(None, "hi"), ("x", "yo")]))
    assert [tuple(r) for r in report.orderBy("month").collect()] == [
        (dt.date(2022, 1, 1), 1, 0, 0, 0, 0, 0),
        (dt.date(2022, 3, 1), 0, 11, 5, 2, 2, 0),
        (dt.date(2022, 6, 1), 0, 8, 0, -9, -7, 0),
        (dt.date(2022, 8, 1), 0, 0, 0, 0, -7, 2),
    ]


def test_title_words(spark):
    titles = [("a", "Learn SQL, learn!", 100), ("b", "SQL: 10 tips", 300), ("c", None, 900), ("d", "learn 🎸 10", 0)]
    rows = [R.video(v, t, "Aug 1, 2022", n, 1, 1, 1, 1, 1) for v, t, n in titles]
    report = aggregate_page.title_word_performance(clean_videos(spark.createDataFrame(rows, R.VIDEO_COLUMNS)))
    got = {r["word"]: (r["videos"], r["median_views"], r["views_deviation"], r["median_ctr"], r["ctr_deviation"]) for r in report.collect()}
    assert got == {"learn": (2, 50.0, -0.75, 5.0, 0.0), "sql": (2, 200.0, 0.0, 5.0, 0.0), "10": (2, 150.0, -0.25, 5.0, 0.0), "tips": (1, 300.0, 0.5, 5.0, 0.0)}


def test_chart_lines(spark):
    videos = clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))
    daily = current_daily(spark.createDataFrame(R.DAILY_ROWS, R.DAILY_COLUMNS))
    lines = {}
    for r in video_page.first_month_chart(daily, videos).orderBy("position").collect():
        lines.setdefault((r["line"], r["video"]), []).append((r["position"], r["days_published"], r["cum_views"]))
    assert lines["Current Video", "v1"] == [(1, 0, 10.0), (2, 1, 50.0), (3, 30, 57.0)]
    assert [p[:2] for p in lines["50th Percentile", None]] == [(1, 0), (2, 1), (3, 30)]
    assert set(lines) == {("Current Video", f"v{i}") for i in range(1, 6)} | {(f"{p}th Percentile", None) for p in (20, 50, 80)}
