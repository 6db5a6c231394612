"""Runnable jobs: each takes a Spark session and a directory of channel tables.

The directory holds one Parquet table per export (``video_totals``,
``audience_splits``, ``daily_performance``, ``video_comments``,
``export_files``, ``country_codes``). Each job cleans what it needs and
returns its report as a lazy DataFrame; jobs that write tables put them
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelscope.operators.lifecycle import order_by_age
from channelscope.operators.store import merge_export_files
from channelscope.plans import aggregate_page, audience, calendar, commenters, comments, correlations, quality, refresh, sentiment, trends, video_page
from channelscope.schema import select_numeric
from channelscope.session import job_dir, run_dir
from channelscope.sources import (
    ChannelTables,
    clean_audience,
    clean_audience_months,
    clean_comments,
    clean_videos,
    current_daily,
    daily_quarantine as quarantine_daily_rows,
    parse_daily,
    videos_quarantine as quarantine_video_rows,
)
from channelscope.sources.tables import read_table


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_videos(read_table(spark, tables_dir, "video_totals"))


def _audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_audience(read_table(spark, tables_dir, "audience_splits"))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_daily(read_table(spark, tables_dir, "daily_performance"))


def _daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_daily(read_table(spark, tables_dir, "daily_performance"), columns=("views",))


def _daily_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    numbers = ("views", "user_subscriptions_added", "user_subscriptions_removed")
    return current_daily(read_table(spark, tables_dir, "daily_performance"), columns=numbers)


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_comments(read_table(spark, tables_dir, "video_comments"))


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")


def _first_video(videos: DataFrame) -> Row | None:
    """The newest video's id, the page's default choice (ties to the smaller id)."""
    row = videos.orderBy(F.col("video_publish_time").desc_nulls_last(), F.col("video").asc()).select("video", "video_title").first()
    return row


# Ingest. Each job writes its cleaned table to a new folder under the shared root and returns the table.


def _written(cleaned: DataFrame, job: str, tables_dir: str) -> DataFrame:
    spark = cleaned.sparkSession
    path = run_dir(spark, job, tables_dir)
    cleaned.write.parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path)


def numeric_video_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns of every cleaned video, beside its id."""
    videos = _videos(spark, tables_dir)
    return videos.select("video", *select_numeric(videos).columns)


def videos_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated per-video rows with duration and engagement ratios."""
    return _written(_videos(spark, tables_dir), "videos_ingest", tables_dir)


def videos_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video export rows set aside by cleaning, with the reason."""
    return quarantine_video_rows(read_table(spark, tables_dir, "video_totals"))


def audience_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed audience rows, exact repeats removed."""
    return _written(_audience(spark, tables_dir), "audience_ingest", tables_dir)


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily rows: one per video and day, from the latest export file."""
    return _written(_daily(spark, tables_dir), "daily_ingest", tables_dir)


def daily_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export rows whose date cannot be read."""
    return quarantine_daily_rows(read_table(spark, tables_dir, "daily_performance"))


def comments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment, text unchanged."""
    return _written(_comments(spark, tables_dir), "comments_ingest", tables_dir)


# Aggregate page


def latest_publish_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.latest_publish_date(_videos(spark, tables_dir))


def recent_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.recent_videos(_videos(spark, tables_dir))


def trailing_metric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.trailing_metric_medians(_videos(spark, tables_dir))


def median_deviation_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.median_deviation_all_metrics(_videos(spark, tables_dir))


def video_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.video_metrics_long(_videos(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.kpi_summary(_videos(spark, tables_dir))


def kpi_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.kpi_summary(_videos(spark, tables_dir), exact=False)


def video_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.video_deviation(_videos(spark, tables_dir))


def video_deviation_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.video_deviation_display(aggregate_page.video_deviation(_videos(spark, tables_dir)))


def video_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.video_performance(_videos(spark, tables_dir))


def video_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.video_catalog(_videos(spark, tables_dir))


def aggregate_metrics_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate page as shown: the text of every KPI tile and every cell of its two tables."""
    return aggregate_page.page_cells(aggregate_page.aggregate_metrics_page(_videos(spark, tables_dir)))


def title_word_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_page.title_word_performance(_videos(spark, tables_dir))


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlations.metric_correlations(_videos(spark, tables_dir))


# Video page


def daily_with_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.daily_with_age(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def view_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.view_benchmark(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def view_benchmark_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.view_benchmark_approx(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def view_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.view_comparison(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def benchmark_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.benchmark_position(view_comparison(spark, tables_dir))


def first_month_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.first_month_outcome(view_comparison(spark, tables_dir))


def individual_video_page(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """The video page for ``title``; by default the newest video's title, as the page opens.

    Returns the curves and writes the title's audience breakdown to ``audience`` in the job's folder.
    """
    videos = _videos(spark, tables_dir)
    if title is None:
        first = _first_video(videos)
        title = None if first is None else first["video_title"]
    page = video_page.individual_video_page(
        _daily(spark, tables_dir), videos, _audience(spark, tables_dir), _countries(spark, tables_dir), title
    )
    page.audience.write.mode("overwrite").parquet(f"{job_dir(spark, 'individual_video_page', tables_dir)}/audience")
    return page.comparison


def audience_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.audience_breakdown(_audience(spark, tables_dir), _countries(spark, tables_dir))


def audience_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.audience_chart(_audience(spark, tables_dir), _countries(spark, tables_dir))


def first_month_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.first_month_chart(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def _latest_day(spark: SparkSession, tables_dir: str) -> Column:
    # Every date that can be read has a current row, so the latest one needs no de-duplication.
    return parse_daily(read_table(spark, tables_dir, "daily_performance")).agg(F.max("date")).scalar()


def first_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_day(spark, tables_dir)
    return video_page.first_week_forecast(_daily_views(spark, tables_dir), _videos(spark, tables_dir), latest)


def next_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_day(spark, tables_dir)
    return trends.next_month_forecast(_daily_views(spark, tables_dir), _videos(spark, tables_dir), latest)


def revived_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revived_videos(_daily_views(spark, tables_dir), _videos(spark, tables_dir))


def title_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ("views", "user_subscriptions_added", "user_subscriptions_removed", "video_title")
    daily = current_daily(read_table(spark, tables_dir, "daily_performance"), columns=columns)
    return trends.title_change_effect(daily, _videos(spark, tables_dir))


def view_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video's points of its first-month curve, numbered by age."""
    return order_by_age(view_comparison(spark, tables_dir))


# Audience


def views_by_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.views_by_subscription(_audience(spark, tables_dir))


def audience_with_country_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_with_country_name(_audience(spark, tables_dir), _countries(spark, tables_dir))


def top_audience_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.top_audience_rows(_audience(spark, tables_dir))


def simple_country_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.simple_country_buckets(_audience(spark, tables_dir))


def channel_country_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.channel_country_views(_audience(spark, tables_dir), _countries(spark, tables_dir))


def subscriber_share_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.subscriber_share_by_video(_audience(spark, tables_dir))


def audience_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_mix_by_month(clean_audience_months(read_table(spark, tables_dir, "audience_months")))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = clean_audience_months(read_table(spark, tables_dir, "audience_months"))
    return audience.monthly_revenue(months, _videos(spark, tables_dir))


def audience_watch_time_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_watch_time_by_country(_audience(spark, tables_dir), _countries(spark, tables_dir))


def engagement_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.engagement_by_age(_daily(spark, tables_dir), _videos(spark, tables_dir))


# Comments


def comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_counts(_comments(spark, tables_dir))


def comments_for_video(spark: SparkSession, tables_dir: str, video_id: str | None = None) -> DataFrame:
    """Comments of ``video_id``; by default of the newest video, as the page opens."""
    if video_id is None:
        first = _first_video(_videos(spark, tables_dir))
        video_id = None if first is None else first["video"]
    # Copies of a comment share its video id, so the id filter may run before
    # de-duplication, where it reaches the Parquet scan.
    raw = read_table(spark, tables_dir, "video_comments").where(F.col("vid_id") == video_id)
    return comments.comments_for_video(clean_comments(raw), video_id)


def retention_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_page.retention_by_age(_daily(spark, tables_dir), _videos(spark, tables_dir))


def top_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.top_commenters(_comments(spark, tables_dir))


def comment_script_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_script_mix(_comments(spark, tables_dir))


def comment_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_keywords(comments.comments_by_video(read_table(spark, tables_dir, "video_comments")))


def comment_time_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a comment share its text, so comments without a colon can go before
    # de-duplication, where few texts are left to shuffle.
    raw = read_table(spark, tables_dir, "video_comments").where(F.col("comments").contains(":"))
    return comments.comment_time_codes(clean_comments(raw))


def comment_activity_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_activity_by_age(_comments(spark, tables_dir), _videos(spark, tables_dir))


def commenter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a comment change nothing here, so the export needs no de-duplication.
    return commenters.commenter_retention(read_table(spark, tables_dir, "video_comments"))


def copying_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commenters.copying_accounts(_comments(spark, tables_dir))


def comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.comment_sentiment(_comments(spark, tables_dir))


def monthly_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, views, net subscribers and comments of every month."""
    daily = _daily_subscriptions(spark, tables_dir)
    return calendar.monthly_channel_report(daily, _videos(spark, tables_dir), _comments(spark, tables_dir))


# Data quality


def daily_views_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_views_reconciliation(_videos(spark, tables_dir), _daily_views(spark, tables_dir))


def audience_views_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audience_views_reconciliation(_videos(spark, tables_dir), _audience(spark, tables_dir))


def comment_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comment_count_reconciliation(_videos(spark, tables_dir), _comments(spark, tables_dir))


def subscriber_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.subscriber_reconciliation(_videos(spark, tables_dir), _daily_subscriptions(spark, tables_dir))


def orphan_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_daily_rows(_daily(spark, tables_dir), _videos(spark, tables_dir))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_titles(_videos(spark, tables_dir))


def title_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.title_renames(_daily(spark, tables_dir), _videos(spark, tables_dir))


def late_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_daily_rows(
        parse_daily(read_table(spark, tables_dir, "daily_performance")), read_table(spark, tables_dir, "export_files")
    )


def restated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.restated_days(parse_daily(read_table(spark, tables_dir, "daily_performance")))


def header_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.header_normalization(read_table(spark, tables_dir, "export_files"))


def export_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.export_schema_check(read_table(spark, tables_dir, "export_files"))


# Runs that write tables under the session's shared folder


def channel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and write all four exports; rows read, kept and quarantined per table."""
    return refresh.channel_load(
        spark, ChannelTables.from_parquet_dir(spark, tables_dir), job_dir(spark, "channel_load", tables_dir)
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven dashboard report tables; one row per written table."""
    return refresh.dashboard_refresh(
        spark, ChannelTables.from_parquet_dir(spark, tables_dir), job_dir(spark, "dashboard_refresh", tables_dir)
    )


def daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily export files one at a time into the current daily table."""
    raw = read_table(spark, tables_dir, "daily_performance")
    return merge_export_files(spark, raw, job_dir(spark, "daily_upsert", tables_dir))
