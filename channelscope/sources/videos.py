"""Ingest of the per-video export: typing, derived metrics and quarantine.

A row is set aside, with a reason, when it is the export's summary row (id
``Total``), when its publish date cannot be read, or when its id still has
several different rows after exact repeats are removed. Every other video
becomes one typed row with three derived metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import duration_seconds, engagement_ratio, parse_publish_date, views_per_sub_gained
from channelscope.schema import bind_columns

SUMMARY_VIDEO_ID = "Total"

_REASON = "_reason"
_PUBLISH_DATE = "_publish_date"


def tag_videos(video_totals: DataFrame) -> DataFrame:
    """Distinct export rows with the parsed publish date and a quarantine reason.

    The reason is NULL for rows that are kept. ``conflicting_id`` is decided
    among the rows that passed the summary and date checks.
    """
    # Partitioning by id once serves both the distinct and the per-id window,
    # so cleaning costs one shuffle; ids are near-unique, so no task is hot.
    rows = bind_columns(video_totals, "video_totals").repartition("video").distinct()
    published = parse_publish_date("video_publish_time")
    first_reason = F.when(F.col("video") == SUMMARY_VIDEO_ID, F.lit("summary")).when(
        published.isNull(), F.lit("bad_publish_time")
    )
    tagged = rows.withColumn(_PUBLISH_DATE, published).withColumn(_REASON, first_reason)
    passing = F.count(F.when(F.col(_REASON).isNull(), 1)).over(Window.partitionBy("video"))
    return tagged.withColumn(
        _REASON,
        F.coalesce(F.col(_REASON), F.when(passing > 1, F.lit("conflicting_id"))),
    )


def _with_derived(kept: DataFrame) -> DataFrame:
    source_columns = [c for c in kept.columns if c not in (_REASON, _PUBLISH_DATE)]
    return kept.select(
        *[F.col(_PUBLISH_DATE).alias(c) if c == "video_publish_time" else F.col(c) for c in source_columns],
        duration_seconds("average_view_duration").alias("average_duration_in_sec"),
        engagement_ratio("comments_added", "shares", "likes", "dislikes", "views").alias("engagement_ratio"),
        views_per_sub_gained("views", "subscribers_gained").alias("views_per_sub_gained"),
    )


def clean_videos(video_totals: DataFrame | None = None, tagged: DataFrame | None = None) -> DataFrame:
    """One typed row per kept video, with duration in seconds and two ratios.

    ``average_duration_in_sec`` reads ``H:MM:SS``; ``engagement_ratio`` is
    (comments + shares + likes + dislikes) / views and
    ``views_per_sub_gained`` is views / subscribers gained, both by the
    division rule of :func:`channelscope.functions.safe_divide`.
    """
    if tagged is None:
        tagged = tag_videos(video_totals)
    return _with_derived(tagged.where(F.col(_REASON).isNull()))


def videos_quarantine(video_totals: DataFrame | None = None, tagged: DataFrame | None = None) -> DataFrame:
    """The export rows that cleaning sets aside, with the reason for each."""
    if tagged is None:
        tagged = tag_videos(video_totals)
    return tagged.where(F.col(_REASON).isNotNull()).select(
        "video",
        "video_title",
        "video_publish_time",
        "views",
        F.col(_REASON).alias("reason"),
    )
