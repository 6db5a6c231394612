"""Trends, commenters and revenue on hand-made rows; all titles, users and comments are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.plans import audience, commenters, sentiment, trends
from channelscope.sources import clean_audience_months, clean_comments, clean_videos, current_daily
from tests import rows as R

COMMENT_COLUMNS = "comment_id string, vid_id string, user_id string, comments string, like_count bigint, reply_count bigint, date timestamp"


def videos_of(spark, published: dict[str, str]):
    dates = {v: dt.date.fromisoformat(d) for v, d in published.items()}
    return clean_videos(spark.createDataFrame([R.video(v, v.upper(), f"{d:%b} {d.day}, {d.year}", 1, 1, 1, 1, 1, 1) for v, d in dates.items()], R.VIDEO_COLUMNS))


def daily_of(spark, rows):
    return current_daily(spark.createDataFrame([R.daily(day, v, title, views) for day, v, title, views in rows], R.DAILY_COLUMNS))


def comments_of(spark, rows):
    return clean_comments(spark.createDataFrame([(i, v, u, t, 0, 0, dt.datetime.fromisoformat(at)) for i, v, u, t, at in rows], COMMENT_COLUMNS))


def test_revived_videos_after_the_first_month(spark):
    # Monday 2022-03-07 is 31 days after 2022-02-04 and 30 days after 2022-02-05.
    videos = videos_of(spark, {"a": "2022-02-04", "b": "2022-02-05", "c": "2021-01-01", "d": "2021-01-01"})
    rows = [("2022-03-14", v, "t", 50) for v in "abc"] + [("2022-03-13", "c", "t", 10), ("2022-03-20", "d", "t", 50), ("2022-03-28", "d", "t", 7), ("2022-03-15", "d", "t", None)]
    got = trends.revived_videos(daily_of(spark, rows), videos).orderBy("week", "rank").collect()
    assert [(str(r["week"]), r["rank"], r["video"], r["views"], r["previous_views"], r["gain"]) for r in got] == [
        ("2022-03-07", 1, "c", 10, 0, 10),
        ("2022-03-14", 1, "a", 50, 0, 50),
        ("2022-03-14", 2, "d", 50, 0, 50),
        ("2022-03-14", 3, "c", 50, 10, 40),
        ("2022-03-28", 1, "d", 7, 0, 7),
    ]


def test_title_change_against_age(spark):
    videos = videos_of(spark, {"a": "2022-01-01", "b": "2022-01-01"})
    rows = [("2022-01-02", "a", "old", 10), ("2022-01-05", "a", "new", 30), ("2022-01-06", "a", "new", None), ("2022-02-02", "a", "new", 99)]
    rows += [("2022-01-02", "b", "same", 30), ("2022-01-05", "b", "same", 10)]
    got = trends.title_change_effect(daily_of(spark, rows), videos).collect()
    assert [tuple(r) for r in got] == [("a", dt.date(2022, 1, 5), "old", "new", 10, 30, 20.0, 20.0, pytest.approx(3))]


def test_forecast_learns_from_the_past_only(spark):
    # Views halve every thirty days.
    start = dt.date(2022, 1, 1)
    videos = videos_of(spark, {"a": "2022-01-01", "b": "2022-01-01", "new": "2022-06-20", "later": "2022-08-01"})
    days = [(start + dt.timedelta(days=i)) for i in range(181)]
    rows = [(d.isoformat(), v, "t", n >> (i + 29) // 30) for v, n in (("a", 6400), ("b", 640)) for i, d in enumerate(days)]
    daily, latest = daily_of(spark, rows), F.lit(days[-1])
    got = {r["video"]: r for r in trends.next_month_forecast(daily, videos, latest).collect()}
    assert set(got) == {"a", "b", "new"}
    assert (got["new"]["backtest_forecast"], got["new"]["backtest_views"]) == (None, None) and got["new"]["forecast_views"] >= 0
    last = sum(n for day, v, _, n in rows if v == "a" and dt.date.fromisoformat(day) > days[-1] - dt.timedelta(days=30))
    assert got["a"]["backtest_views"] == last
    assert got["a"]["backtest_forecast"] == pytest.approx(10 * got["b"]["backtest_forecast"], rel=0.02)
    changed = daily.withColumn("views", F.when(F.col("date") > F.date_sub(latest, 30), F.col("views") * 7 + 1).otherwise(F.col("views")))
    again = {r["video"]: r["backtest_forecast"] for r in trends.next_month_forecast(changed, videos, latest).collect()}
    assert again == {v: r["backtest_forecast"] for v, r in got.items()}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    report = jobs.next_month_forecast(spark, f"{data_root}/sf0.1").where("backtest_views IS NOT NULL")
    daily = jobs._daily_views(spark, f"{data_root}/sf0.1")
    ago = F.datediff(jobs._latest_day(spark, f"{data_root}/sf0.1"), "date")
    month_before = daily.where(ago.between(30, 59)).groupBy(F.col("external_video_id").alias("video")).agg(F.sum("views").alias("repeated"))
    errors = report.join(month_before, "video", "left").select(
        F.sum(F.abs(F.col("backtest_forecast") - F.col("backtest_views"))).alias("forecast"),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("backtest_views"))).alias("repeated"),
    )
    row = errors.first()
    assert 0 < row["forecast"] < 0.4 * row["repeated"]


def test_returning_commenters(spark):
    rows = [
        ("1", "v", "ann", "x", "2021-11-30T10:00"), ("2", None, "ann", None, "2021-11-30T11:00"), ("3", "v", "ann", "x", "2022-01-01T00:00"),
        ("4", "v", "bob", "x", "2021-11-01T00:00"), ("5", "v", "cyd", "x", "2022-01-31T23:59"),
    ]
    got = commenters.commenter_retention(comments_of(spark, rows)).orderBy("first_month", "months_later").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2021, 11, 1), 0, 2, 2, 1.0),
        (dt.date(2021, 11, 1), 1, 2, 0, 0.0),
        (dt.date(2021, 11, 1), 2, 2, 1, 0.5),
        (dt.date(2022, 1, 1), 0, 1, 1, 1.0),
    ]


def test_accounts_that_copy(spark):
    text = "This video finally made it click, thank you"
    rows = [
        ("b", "v1", "ann", text, "2022-01-01T00:00"),
        ("c", "v2", "bot", f"　{text.upper()} \n", "2022-01-01T00:00"),
        ("d", None, "bot", text.replace(" ", " \t"), "2022-01-03T00:00"),
        ("e", "v2", "bot", text + "!", "2022-01-04T00:00"),
        ("f", "v2", "ann", text, "2022-01-05T00:00"),
        ("g", "v2", "cyd", "First!", "2022-01-05T00:00"),
        ("h", "v2", "dan", "First!", "2022-01-06T00:00"),
        ("i", "v2", "dan", None, "2022-01-06T00:00"),
    ]
    got = commenters.copying_accounts(comments_of(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("bot", 3, 2, pytest.approx(2 / 3), 1, dt.datetime(2022, 1, 3))]


def test_revenue_by_upload_month(spark):
    columns = "month string, external_video_id string, country_code string, is_subscribed string, video_title string, views bigint, average_watch_time double"
    rows = [("2022-03", "a", "US", "True", "t", 1000, 1.0)] * 2 + [("2022-03", "a", None, "True", "t", 1000, 1.0), ("2022-03", "b", "US", "True", "t", 2000, 1.0)]
    rows += [("2022-03", "free", "US", "True", "t", 5, 1.0), ("2022-04", "free", "US", "True", "t", 5, 1.0), ("2022-03", "gone", "US", "True", "t", 9, 1.0)]
    videos = videos_of(spark, {"a": "2022-01-31", "b": "2022-03-01", "free": "2022-01-01"})
    videos = videos.withColumn("rpm_in_usd", F.when(F.col("video") != "free", F.col("rpm_in_usd")))
    report = audience.monthly_revenue(clean_audience_months(spark.createDataFrame(rows, columns)), videos)
    assert sorted(tuple(r) for r in report.collect()) == [
        (dt.date(2022, 3, 1), dt.date(2022, 1, 1), 2, 2005, 5.0, 0.5),
        (dt.date(2022, 3, 1), dt.date(2022, 3, 1), 1, 2000, 5.0, 0.5),
        (dt.date(2022, 4, 1), dt.date(2022, 1, 1), 1, 5, 0.0, None),
    ]


def test_sentiment_by_marks_and_learned_words(spark):
    texts = [("a", "THANKS, great!"), ("a", "boring and useless"), ("a", "とても分かりやすい"), ("a", "greatest badge"), ("a", "great but boring"), ("a", None), ("a", ""), (None, "great")]
    # "blorvo" and "quimpt" are made-up words of a language that has no marks of its own.
    texts += [("b", f"blorvo x{i} ❤️") for i in range(40)] + [("c", f"quimpt y{i} 👎") for i in range(40)]
    texts += [("d", "blorvo"), ("d", "Quimpt!"), ("d", "blorvo quimpt"), ("d", "x1")]
    rows = [(str(i), v, "u", t, "2022-01-01T00:00") for i, (v, t) in enumerate(texts)]
    got = {r["vid_id"]: r for r in sentiment.comment_sentiment(comments_of(spark, rows)).collect()}
    counts = {v: tuple(r[c] for c in ("comments", "favourable", "critical", "neither")) for v, r in got.items()}
    assert counts == {"a": (7, 2, 1, 4), "b": (40, 40, 0, 0), "c": (40, 0, 40, 0), "d": (4, 1, 1, 2)}
    assert got["d"]["neither_share"] == 0.5
    assert sentiment.comment_sentiment(comments_of(spark, rows[:0])).collect() == []
