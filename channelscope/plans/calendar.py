"""The channel month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import days_between
from channelscope.operators.lifecycle import FIRST_MONTH_DAYS

MONTHLY_COUNTS = ("videos_published", "views", "first_month_views", "net_subscribers", "comments")


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month").alias("month")


def monthly_channel_report(daily: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Uploads, views, net subscribers and comments of every calendar month that has any of them.

    ``first_month_views`` are the views of videos up to 30 days after publishing. Daily rows and comments
    of unknown videos count in the other columns. Each source is summed by month before the months are put together, so
    only a few rows per source meet.
    """
    published = videos.select(F.col("video").alias("_video"), F.col("video_publish_time").alias("_published"))
    dated = daily.join(published, F.col("external_video_id") == F.col("_video"), "left")
    young = days_between("date", "_published").between(0, FIRST_MONTH_DAYS)
    sources = [
        videos.groupBy(_month("video_publish_time")).agg(F.count(F.lit(1)).alias("videos_published")),
        dated.groupBy(_month("date")).agg(
            F.sum("views").alias("views"),
            F.sum(F.when(young, F.col("views"))).alias("first_month_views"),
            (F.sum("user_subscriptions_added") - F.sum("user_subscriptions_removed")).alias("net_subscribers"),
        ),
        comments.groupBy(_month(F.to_utc_timestamp("date", F.current_timezone()))).agg(F.count(F.lit(1)).alias("comments")),
    ]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    report = months.where(F.col("month").isNotNull()).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in MONTHLY_COUNTS]
    )
    # One row per month of the channel's life.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "month",
        "videos_published",
        "views",
        "first_month_views",
        "net_subscribers",
        F.sum("net_subscribers").over(so_far).alias("total_net_subscribers"),
        "comments",
    )
