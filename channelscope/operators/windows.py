"""Trailing publish-date windows anchored to the channel's latest video.

The windows are anchored to the data, not to today's date: the anchor is the
latest publish date of all cleaned videos, and a window of n months keeps the
videos published on or after the anchor minus n calendar months (the day is
clamped to the month end, so Aug 31 minus 6 months is Feb 28).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions import months_before


def latest_publish_date(videos: DataFrame) -> Column:
    """The channel's latest publish date, as a scalar subquery over ``videos``."""
    return videos.agg(F.max("video_publish_time")).scalar()


def cutoff(videos: DataFrame, months: int, anchor: Column | None = None) -> Column:
    """First publish date inside the trailing ``months``-month window."""
    return months_before(latest_publish_date(videos) if anchor is None else anchor, months)


def publish_anchor(videos: DataFrame, months: tuple[int, ...] = (6, 12)) -> DataFrame:
    """Exactly one row: the latest publish date and one cutoff per window."""
    top = videos.agg(F.max("video_publish_time").alias("latest_publish_date"))
    return top.select(
        "latest_publish_date",
        *[months_before("latest_publish_date", m).alias(f"cutoff_{m}_months") for m in months],
    )


def with_window_flags(videos: DataFrame, months: tuple[int, ...] = (6, 12), prefix: str = "in_") -> DataFrame:
    """Add one boolean column ``in_<m>_months`` per window; cutoffs are inclusive."""
    anchored = videos.select("*", latest_publish_date(videos).alias("_anchor"))
    return anchored.select(
        *[F.col(c) for c in videos.columns],
        *[(F.col("video_publish_time") >= months_before("_anchor", m)).alias(f"{prefix}{m}_months") for m in months],
    )
