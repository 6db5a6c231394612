"""Audience reports: views by subscriber status, country and title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import fixed_country_bucket, safe_divide
from channelscope.operators.audience import OTHER, rank_audience, with_country_name


def views_by_subscription(audience: DataFrame) -> DataFrame:
    """Total views per title from subscribed and from other viewers."""
    return audience.groupBy("video_title", "is_subscribed").agg(F.sum("views").alias("views"))


def audience_with_country_name(audience: DataFrame, countries: DataFrame) -> DataFrame:
    """Every audience row with the ISO name of its country code."""
    return with_country_name(audience, countries)


def top_audience_rows(audience: DataFrame, k: int = 10) -> DataFrame:
    """Each title's first k audience rows in ranking order."""
    top = rank_audience(audience, k)
    return top.select("video_title", F.col("rank").cast("int").alias("rank"), "country_code", "is_subscribed", "views")


def simple_country_buckets(audience: DataFrame) -> DataFrame:
    """Views per title and status in three fixed buckets: USA, India and Other."""
    bucketed = audience.withColumn("bucket", fixed_country_bucket("country_code"))
    return bucketed.groupBy("video_title", "is_subscribed", "bucket").agg(F.sum("views").alias("views"))


def channel_country_views(audience: DataFrame, countries: DataFrame) -> DataFrame:
    """Channel-wide views per country and status, with each segment's share of all views."""
    named = with_country_name(audience, countries)
    country = F.coalesce(F.col("country_name"), F.lit(OTHER))
    segments = named.groupBy(country.alias("country"), "is_subscribed").agg(F.sum("views").alias("views"))
    # At most one row per known country (plus Other) and status: a window
    # over all segments is bounded and reuses the aggregation for the total.
    total = F.sum("views").over(Window.partitionBy())
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("views") / total)
    return segments.select("country", "is_subscribed", "views", share.alias("share"))


def subscriber_share_by_video(audience: DataFrame) -> DataFrame:
    """Per title: all audience views, the subscribed part and its share."""
    per_title = audience.groupBy("video_title").agg(
        F.sum("views").alias("total_views"),
        F.coalesce(F.sum(F.when(F.col("is_subscribed"), F.col("views"))), F.lit(0)).alias("subscribed_views"),
    )
    share = F.when(F.col("total_views") == 0, F.lit(None).cast("double")).otherwise(
        safe_divide("subscribed_views", "total_views")
    )
    return per_title.select("video_title", "total_views", "subscribed_views", share.alias("subscribed_share"))


def audience_watch_time_by_country(audience: DataFrame, countries: DataFrame) -> DataFrame:
    """Views and view-weighted average watch time per country and subscriber status.

    Rows without a watch time (no views) add views but no watch time; the
    average is NULL when no row of the segment has one.
    """
    named = with_country_name(audience, countries)
    country = F.coalesce(F.col("country_name"), F.lit(OTHER))
    timed = F.col("average_watch_time").isNotNull()
    segments = named.groupBy(country.alias("country"), "is_subscribed").agg(
        F.sum("views").alias("views"),
        F.sum(F.when(timed, F.col("views") * F.col("average_watch_time"))).alias("_minutes"),
        F.sum(F.when(timed, F.col("views"))).alias("_timed_views"),
    )
    return segments.select(
        "country",
        "is_subscribed",
        "views",
        F.col("_minutes").alias("watch_minutes"),
        safe_divide("_minutes", "_timed_views").alias("average_watch_time"),
    )


def audience_mix_by_month(audience_months: DataFrame) -> DataFrame:
    """Views per month, country and subscriber status, their share of the month, and the share a month before.

    Unknown countries and statuses are segments of their own. A segment's ``previous_share`` is 0 when only other
    segments had views in the calendar month before, and NULL when that month has no rows or no views.
    """
    segments = audience_months.groupBy("month", "country_code", "is_subscribed").agg(F.sum("views").alias("views"))
    # A month has one row per country and status, and the calendar bounds a segment's months.
    totals = segments.groupBy("month").agg(F.sum("views").alias("_total"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("_total").alias("_total_before"))
    joined = segments.join(totals, "month").join(before, "month", "left")
    history = Window.partitionBy("country_code", "is_subscribed").orderBy("month")
    adjacent = F.lag("month").over(history) == F.add_months("month", -1)
    views_before = F.when(adjacent, F.lag("views").over(history)).otherwise(0)
    return joined.select(
        "month",
        "country_code",
        "is_subscribed",
        "views",
        F.try_divide("views", "_total").alias("share"),
        F.try_divide(views_before, F.col("_total_before")).alias("previous_share"),
    )


def monthly_revenue(audience_months: DataFrame, videos: DataFrame) -> DataFrame:
    """Per month and month of upload, the videos watched, their views and revenue, and the share of the month's revenue.

    A video earns its revenue per thousand views; one without such a figure earns nothing but still counts in videos and
    views. Views of unknown videos are left out. The share is NULL in a month without revenue.
    """
    watched = audience_months.groupBy("month", "external_video_id").agg(F.sum("views").alias("views"))
    uploads = videos.select("video", "rpm_in_usd", F.trunc("video_publish_time", "month").alias("upload_month"))
    earned = F.coalesce(F.nanvl("rpm_in_usd", F.lit(0.0)), F.lit(0.0)) * F.col("views") / 1000
    report = watched.join(uploads, F.col("external_video_id") == F.col("video")).groupBy("month", "upload_month").agg(
        F.count("*").alias("videos"), F.sum("views").alias("views"), F.sum(earned).alias("revenue_usd")
    )
    total = F.sum("revenue_usd").over(Window.partitionBy("month"))
    return report.withColumn("share", F.try_divide("revenue_usd", total))
