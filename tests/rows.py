"""Small hand-made channel tables for the tests.

All ids, titles and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

VIDEO_COLUMNS = (
    "video string, video_title string, video_publish_time string, average_view_duration string, views bigint, "
    "likes bigint, dislikes bigint, comments_added bigint, shares bigint, subscribers_gained bigint, "
    "subscribers bigint, rpm_in_usd double, average_percentage_viewed double, impressions bigint, "
    "impressions_click_through_rate double, watch_time_in_hours double"
)


def video(vid, title, published, views, likes, dislikes, comments, shares, gained, duration="0:03:25", subscribers=1):
    return (vid, title, published, duration, views, likes, dislikes, comments, shares, gained, subscribers, 2.5, 40.0, 1000, 5.0, 10.0)


# A summary row first, as the export writes it, then five videos covering
# the window edges and zero denominators.
VIDEO_ROWS = [
    ("Total", None, None, "0:05:00", 13500, 390, 17, 45, 28, 65, 5, 3.0, 35.0, 5000, 5.0, 50.0),
    video("v1", "Alpha", "Aug 31, 2022", 1000, 80, 5, 10, 5, 10),
    video("v2", "Beta", "Feb 28, 2022", 3000, 120, 0, 20, 10, 0),
    video("v3", "Gamma", "Feb 27, 2022", 500, 40, 2, 5, 3, 25),
    video("v4", "Delta", "Aug 31, 2021", 0, 0, 0, 0, 0, 0),
    video("v5", "Alpha", "Aug 30, 2021", 9000, 150, 10, 10, 10, 30),
]

DAILY_COLUMNS = (
    "date string, external_video_id string, video_title string, views bigint, video_likes_added bigint, "
    "video_dislikes_added bigint, user_subscriptions_added bigint, user_subscriptions_removed bigint, "
    "average_view_percentage double, average_watch_time double, user_comments_added bigint, export_id bigint, "
    "extracted_at timestamp"
)

T1 = dt.datetime(2022, 9, 10, 6, 0, 0)
T2 = dt.datetime(2022, 9, 20, 6, 0, 0)


def daily(date, vid, title, views, export_id=1, extracted_at=T1):
    return (date, vid, title, views, 0, 0, 0, 0, 40.0, 1.0, 0, export_id, extracted_at)


def _day(published: dt.date, age: int) -> str:
    return (published + dt.timedelta(days=age)).isoformat()


_PUB = {
    "v1": dt.date(2022, 8, 31),
    "v2": dt.date(2022, 2, 28),
    "v3": dt.date(2022, 2, 27),
    "v4": dt.date(2021, 8, 31),
    "v5": dt.date(2021, 8, 30),
}

# Views by video and age; a missing age has no row.
DAILY_VIEWS = {
    "v1": {-1: 5, 0: 10, 1: 40, 30: 7, 31: 9},
    "v2": {0: 20, 1: 10},
    "v3": {0: 30, 1: 20},
    "v4": {0: 40},
    "v5": {0: 1000},
}

TITLES = {"v1": "Alpha", "v2": "Beta", "v3": "Gamma", "v4": "Delta", "v5": "Alpha"}

DAILY_ROWS = [
    daily(_day(_PUB[v], age), v, TITLES[v], n) for v, ages in DAILY_VIEWS.items() for age, n in ages.items()
] + [daily("2022-09-01", "gone1", "Deleted video", 3)]

AUDIENCE_COLUMNS = (
    "video_title string, external_video_id string, country_code string, is_subscribed string, views bigint, "
    "average_watch_time double"
)

AUDIENCE_ROWS = [
    ("Alpha", "v1", "US", "True", 50, 1.0),
    ("Alpha", "v1", "IN", "True", 30, 1.0),
    ("Alpha", "v1", "US", "False", 500, 1.0),
    ("Alpha", "v1", "DE", "False", 400, 1.0),
    ("Alpha", "v1", "IN", "False", 100, 1.0),
    ("Alpha", "v1", None, "False", 5, 1.0),
]

COUNTRY_ROWS = [("US", "United States"), ("IN", "India"), ("DE", "Germany"), ("NA", "Namibia")]
