"""Data-quality reports: reconciliations, orphans, renames, lateness and headers.

These expose what the dashboard silently drops or mixes: daily rows of
unknown ids, titles shared by several videos, renamed videos, late and
restated daily rows, and export files whose headers miss required columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions import display_label, normalize_header, safe_divide
from channelscope.schema import REQUIRED_COLUMNS


def daily_views_reconciliation(videos: DataFrame, daily: DataFrame) -> DataFrame:
    """Lifetime views of each video against the sum of its current daily views."""
    per_video = daily.groupBy("external_video_id").agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("daily_views"),
        F.count(F.lit(1)).alias("daily_rows"),
    )
    joined = videos.select("video", F.col("views").alias("lifetime_views")).join(
        per_video, F.col("video") == F.col("external_video_id"), "left"
    )
    daily_views = F.coalesce(F.col("daily_views"), F.lit(0))
    return joined.select(
        "video",
        "lifetime_views",
        daily_views.alias("daily_views"),
        F.coalesce(F.col("daily_rows"), F.lit(0)).alias("daily_rows"),
        (F.col("lifetime_views") - daily_views).alias("difference"),
    )


def audience_views_reconciliation(videos: DataFrame, audience: DataFrame) -> DataFrame:
    """Lifetime views of each video against its views split by country and status (by id)."""
    per_video = audience.groupBy("external_video_id").agg(
        F.sum("views").alias("audience_views"),
        F.sum(F.when(F.col("is_subscribed"), F.col("views"))).alias("subscribed_views"),
        F.count(F.lit(1)).alias("audience_rows"),
    )
    joined = videos.select("video", F.col("views").alias("lifetime_views")).join(
        per_video, F.col("video") == F.col("external_video_id"), "left"
    )
    audience_views = F.coalesce(F.col("audience_views"), F.lit(0))
    return joined.select(
        "video",
        "lifetime_views",
        audience_views.alias("audience_views"),
        F.coalesce(F.col("subscribed_views"), F.lit(0)).alias("subscribed_views"),
        F.coalesce(F.col("audience_rows"), F.lit(0)).alias("audience_rows"),
        (F.col("lifetime_views") - audience_views).alias("difference"),
    )


def comment_count_reconciliation(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Reported comments of each video against the comments present in the export."""
    per_video = comments.where(F.col("vid_id").isNotNull()).groupBy("vid_id").agg(
        F.count(F.lit(1)).alias("exported_comments")
    )
    joined = videos.select("video", "comments_added").join(per_video, F.col("video") == F.col("vid_id"), "left")
    exported = F.coalesce(F.col("exported_comments"), F.lit(0))
    return joined.select(
        "video",
        "comments_added",
        exported.alias("exported_comments"),
        safe_divide(exported, "comments_added").alias("coverage"),
    )


def orphan_daily_rows(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Current daily data of ids that match no cleaned video."""
    orphans = daily.join(videos.select(F.col("video").alias("external_video_id")), "external_video_id", "left_anti")
    return orphans.groupBy("external_video_id").agg(
        F.max_by("video_title", "date").alias("video_title"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def shared_titles(videos: DataFrame) -> DataFrame:
    """Titles held by two or more videos, compared exactly, with their sorted ids."""
    per_title = videos.where(F.col("video_title").isNotNull()).groupBy("video_title").agg(
        F.count(F.lit(1)).alias("videos"),
        F.array_sort(F.collect_list("video")).alias("video_ids"),
        F.max("video_publish_time").alias("latest_publish_time"),
    )
    return per_title.where(F.col("videos") >= 2)


def title_renames(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos whose daily rows carry another title than their current one."""
    current = videos.select(F.col("video"), F.col("video_title").alias("current_title"))
    joined = daily.join(current, daily["external_video_id"] == current["video"], "inner")
    renamed = joined.where(~F.col("video_title").eqNullSafe(F.col("current_title")))
    return renamed.groupBy("video", "current_title", F.col("video_title").alias("other_title")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def late_daily_rows(parsed_daily: DataFrame, export_files: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per daily export file: its parsed rows, how many are late, and its oldest day.

    A row is late when its day is more than ``lateness_days`` before the UTC
    date the file was extracted. Files without rows report zeros. The file
    list has one row per export file, so joining it to the rows costs no
    shuffle of the rows when Spark broadcasts it.
    """
    files = export_files.where(F.col("file_kind") == "daily_performance").select("export_id", "extracted_at")
    extracted_day = files.select("export_id", utc_date("extracted_at").alias("_extracted_day"))
    rows = parsed_daily.select("export_id", "date").join(extracted_day, "export_id")
    late = F.datediff(F.col("_extracted_day"), F.col("date")) > lateness_days
    per_file = rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.min("date").alias("oldest_date"),
    )
    return files.join(per_file, "export_id", "left").select(
        "export_id",
        "extracted_at",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).alias("late_rows"),
        "oldest_date",
    )


def restated_days(parsed_daily: DataFrame) -> DataFrame:
    """Video-days sent again in a later file with different views.

    One value per (video, day, file) first, so the comparison works on files
    rather than rows; a file holding different rows for a day contributes
    one of them.
    """
    key = ["external_video_id", "date"]
    per_file = parsed_daily.groupBy(*key, "export_id", "extracted_at").agg(F.max("views").alias("views"))
    order = F.struct("extracted_at", "export_id")
    per_day = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by("views", order).alias("first_views"),
        F.max_by("views", order).alias("final_views"),
    )
    changed = ~F.col("first_views").eqNullSafe(F.col("final_views"))
    return per_day.where((F.col("files") >= 2) & changed).select(*key, "files", "first_views", "final_views", changed.alias("changed"))


def header_normalization(export_files: DataFrame) -> DataFrame:
    """Every raw header of every export file with its column name and display label."""
    exploded = export_files.select(
        "export_id", "file_kind", F.posexplode("raw_headers").alias("_pos", "raw_header")
    )
    name = normalize_header("raw_header", "file_kind")
    return exploded.select(
        "export_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        name.alias("column_name"),
        display_label(name).alias("display_label"),
    )


def _required_for(kind: F.Column) -> F.Column:
    result = None
    for k, cols in REQUIRED_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        result = F.when(kind == k, arr) if result is None else result.when(kind == k, arr)
    return result.otherwise(F.array().cast("array<string>"))


def export_schema_check(export_files: DataFrame) -> DataFrame:
    """Per export file: required columns its header lacks and extra columns it carries."""
    kind = F.col("file_kind")
    names = F.transform("raw_headers", lambda h: normalize_header(h, kind))
    required = _required_for(kind)
    checked = export_files.select(
        "export_id",
        "file_kind",
        F.array_sort(F.filter(required, lambda r: ~F.array_contains(names, r))).alias("missing_columns"),
        F.filter(names, lambda n: ~F.array_contains(required, n)).alias("extra_columns"),
    )
    return checked.withColumn("valid", F.size("missing_columns") == 0)


def subscriber_reconciliation(videos: DataFrame, daily: DataFrame) -> DataFrame:
    """Each video's net subscribers against its daily subscriptions added minus removed."""
    per_video = daily.groupBy("external_video_id").agg(
        F.sum("user_subscriptions_added").alias("daily_added"),
        F.sum("user_subscriptions_removed").alias("daily_removed"),
    )
    joined = videos.select("video", "subscribers").join(per_video, F.col("video") == F.col("external_video_id"), "left")
    added = F.coalesce(F.col("daily_added"), F.lit(0))
    removed = F.coalesce(F.col("daily_removed"), F.lit(0))
    return joined.select(
        "video",
        "subscribers",
        added.alias("daily_added"),
        removed.alias("daily_removed"),
        (added - removed).alias("daily_net"),
        (F.col("subscribers") - (added - removed)).alias("difference"),
    )
