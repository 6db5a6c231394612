"""Reports of the individual-video page and the first-month growth curves.

For every video at once, its cumulative views over days 0 to 30 are set
against the channel's cumulative 20th, 50th and 80th percentile bands. A
single title is an optional filter applied after the bands are built, so
the bands always describe the whole channel.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators.audience import bucket_top_countries, order_audience, with_country_label
from channelscope.operators.lifecycle import (
    FIRST_MONTH_DAYS,
    against_bands,
    cumulative_views,
    view_bands,
    with_age,
)
from channelscope.operators.percentiles import exact_percentiles

VideoPage = namedtuple("VideoPage", ["comparison", "audience"])

BAND_LABELS = ("below_p20", "p20_to_median", "median_to_p80", "above_p80")


def daily_with_age(daily: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """Daily rows of known videos with publish date, age, cohort and first-month flags."""
    aged = with_age(daily, videos, cohort_months)
    return aged.select(
        "external_video_id", "date", "views", "video_publish_time", "days_published", "in_cohort", "in_first_month"
    )


def view_benchmark(daily: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """The channel's exact daily percentile bands for ages 0-30 and their running sums."""
    return view_bands(with_age(daily, videos, cohort_months), exact=True)


def view_benchmark_approx(daily: DataFrame, videos: DataFrame, cohort_months: int = 12, accuracy: int = 10000) -> DataFrame:
    """The bands of :func:`view_benchmark` with sketch-estimated percentiles."""
    return view_bands(with_age(daily, videos, cohort_months), exact=False, accuracy=accuracy)


def _comparison(aged_curves: DataFrame, bands: DataFrame) -> DataFrame:
    return against_bands(aged_curves, bands).select(
        F.col("external_video_id").alias("video"),
        F.col("current_title").alias("video_title"),
        "days_published",
        "views",
        "cum_views",
        "cum_p20_views",
        "cum_median_views",
        "cum_p80_views",
    )


def _first_month(daily: DataFrame, videos: DataFrame, cohort_months: int) -> DataFrame:
    """Aged daily rows of ages 0-30, from which both the bands and the curves are made."""
    return with_age(daily, videos, cohort_months).where(F.col("in_first_month"))


def view_comparison(daily: DataFrame, videos: DataFrame, cohort_months: int = 12, bands: DataFrame | None = None) -> DataFrame:
    """Every video's cumulative views over days 0-30 beside the channel's bands.

    Videos of every age get a curve, not only the cohort behind the bands.
    """
    first = _first_month(daily, videos, cohort_months)
    if bands is None:
        bands = view_bands(first)
    return _comparison(cumulative_views(first), bands)


CHART_LINES = {
    "cum_p20_views": "20th Percentile",
    "cum_median_views": "50th Percentile",
    "cum_p80_views": "80th Percentile",
}
VIDEO_LINE = "Current Video"


def first_month_chart(daily: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """The first-month chart as lines to draw: the channel's three percentile curves and one curve per video.

    The percentile curves stand once, without a video. ``position`` numbers the points of a line by age; a missing day leaves
    no gap in it. A line has at most 31 points.
    """
    first = _first_month(daily, videos, cohort_months)
    bands = view_bands(first).select("days_published", *[F.col(c).alias(line) for c, line in CHART_LINES.items()])
    channel = bands.unpivot("days_published", [f"`{line}`" for line in CHART_LINES.values()], "line", "cum_views")
    curves = cumulative_views(first).select(
        F.lit(VIDEO_LINE).alias("line"),
        F.col("external_video_id").alias("video"),
        F.col("days_published").cast("int").alias("days_published"),
        F.col("cum_views").cast("double").alias("cum_views"),
    )
    points = channel.withColumn("video", F.lit(None).cast("string")).unionByName(curves)
    place = F.row_number().over(Window.partitionBy("line", "video").orderBy("days_published"))
    return points.select("line", "video", place.alias("position"), "days_published", "cum_views")


def first_week_forecast(daily: DataFrame, videos: DataFrame, latest: Column, cohort_months: int = 12) -> DataFrame:
    """Every video's first-month views as forecast from its first week, beside how complete months ended.

    ``latest`` is the last date with daily rows. Until a video's first week is complete it has no row, and until its first
    month is, no ``month_views``. The forecast multiplies the week by the
    channel's ``growth``: the exact median ratio of month to week over the cohort's videos with complete months.
    """
    aged = _first_month(daily, videos, cohort_months)
    weekly = F.when(F.col("days_published") < 7, F.col("views"))
    per_video = aged.groupBy(F.col("external_video_id").alias("video")).agg(
        F.max("current_title").alias("video_title"),
        F.max("video_publish_time").alias("publish_date"),
        F.bool_or("in_cohort").alias("_in_cohort"),
        F.sum(weekly).alias("week_views"),
        F.sum("views").alias("_views"),
    )
    dated = per_video.withColumn("_latest", latest)
    complete = F.date_add("publish_date", FIRST_MONTH_DAYS) <= F.col("_latest")
    dated = dated.withColumn("month_views", F.when(complete, F.col("_views")))
    learned = dated.where("_in_cohort and month_views is not null and week_views > 0")
    ratios = learned.select(F.lit(0).alias("channel"), (F.col("month_views") / F.col("week_views")).alias("ratio"))
    growth = exact_percentiles(ratios, ["channel"], "ratio", {"growth": 0.5}).select("growth").scalar()
    shown = dated.where(F.col("week_views").isNotNull() & (F.date_add("publish_date", 6) <= F.col("_latest")))
    forecast = shown.withColumn("growth", growth).withColumn("forecast_views", F.col("week_views") * F.col("growth"))
    return forecast.select(
        "video",
        "video_title",
        "publish_date",
        "week_views",
        "growth",
        "forecast_views",
        "month_views",
        F.try_divide("month_views", "forecast_views").alias("outcome"),
    )


def band_of(cum: str = "cum_views") -> F.Column:
    """Which band a cumulative value falls in; NULL when any input is NULL."""
    v, p20, p50, p80 = F.col(cum), F.col("cum_p20_views"), F.col("cum_median_views"), F.col("cum_p80_views")
    any_null = v.isNull() | p20.isNull() | p50.isNull() | p80.isNull()
    return (
        F.when(any_null, F.lit(None).cast("string"))
        .when(v < p20, F.lit(BAND_LABELS[0]))
        .when(v < p50, F.lit(BAND_LABELS[1]))
        .when(v <= p80, F.lit(BAND_LABELS[2]))
        .otherwise(F.lit(BAND_LABELS[3]))
    )


def benchmark_position(comparison: DataFrame) -> DataFrame:
    """For every video and age, the band its cumulative views fall in."""
    return comparison.select("video", "days_published", "cum_views", band_of().alias("band"))


def first_month_outcome(comparison: DataFrame) -> DataFrame:
    """Each video's cumulative views and band on its last day within the first month."""
    positioned = comparison.select("video", "video_title", "days_published", "cum_views", band_of().alias("band"))
    last = positioned.groupBy("video").agg(
        F.max_by(F.struct("video_title", "days_published", "cum_views", "band"), "days_published").alias("_last")
    )
    return last.select(
        "video",
        F.col("_last.video_title").alias("video_title"),
        F.col("_last.days_published").alias("last_day"),
        F.col("_last.cum_views").alias("cum_views"),
        F.col("_last.band").alias("band"),
        (F.col("_last.days_published") == 30).alias("reached_day_30"),
    )


def audience_breakdown(audience: DataFrame, countries: DataFrame, k: int = 10, title: str | None = None) -> DataFrame:
    """Views per title, subscriber status and country, naming each title's top countries.

    The top list and the totals are computed per title over all its rows;
    ``title`` only filters the titles reported.
    """
    src = audience if title is None else audience.where(F.col("video_title") == title)
    bucketed = bucket_top_countries(src, countries, k)
    return bucketed.groupBy("video_title", "is_subscribed", "country").agg(F.sum("views").alias("views"))


def audience_chart(audience: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The pieces of each title's subscribed and non-subscribed bars, one per audience row, in chart order.

    Countries are labelled as in :func:`audience_breakdown`; summing the pieces of a label gives its row there.
    """
    pieces = audience.select("video_title", "is_subscribed", "country_code", "views")
    return order_audience(with_country_label(pieces, audience, countries, k)).select(
        "video_title", "position", "is_subscribed", "country", "country_code", "views"
    )


def individual_video_page(
    daily: DataFrame,
    videos: DataFrame,
    audience: DataFrame,
    countries: DataFrame,
    title: str,
    cohort_months: int = 12,
    k: int = 10,
) -> VideoPage:
    """The individual-video page for one title, matched exactly.

    Curves come only from daily rows whose own title is ``title``: each video
    id with such rows gets its own curve, and a renamed video's days under
    another title are left out. The bands use the whole channel.
    """
    first = _first_month(daily, videos, cohort_months)
    bands = view_bands(first)
    own = first.where(F.col("video_title") == title).withColumn("current_title", F.lit(title))
    comparison = _comparison(cumulative_views(own), bands)
    return VideoPage(comparison=comparison, audience=audience_breakdown(audience, countries, k, title))


ENGAGEMENT_COLUMNS = {
    "video_likes_added": "median_likes",
    "user_comments_added": "median_comments",
    "net_subscriptions": "median_net_subscriptions",
}


def engagement_by_age(daily: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """Median daily likes, comments and net subscriptions per age 0-30 over the cohort.

    The engagement counterpart of the view bands: the same cohort and ages,
    exact medians of each daily count.
    """
    aged = with_age(daily, videos, cohort_months).where(F.col("in_cohort") & F.col("in_first_month"))
    rows = aged.select(
        "days_published",
        "video_likes_added",
        "user_comments_added",
        (F.col("user_subscriptions_added") - F.col("user_subscriptions_removed")).alias("net_subscriptions"),
    )
    # One pass for all three counts: one row per (age, measure, value).
    long = rows.select(
        "days_published", *[F.col(c).cast("double").alias(c) for c in ENGAGEMENT_COLUMNS]
    ).unpivot(["days_published"], list(ENGAGEMENT_COLUMNS), "measure", "value")
    medians = exact_percentiles(long, ["days_published", "measure"], "value", {"median": 0.5})
    wide = medians.groupBy("days_published").pivot("measure", list(ENGAGEMENT_COLUMNS)).agg(F.first("median"))
    return wide.select(
        F.col("days_published").cast("int").alias("days_published"),
        *[F.col(c).alias(name) for c, name in ENGAGEMENT_COLUMNS.items()],
    )


RETENTION_COLUMNS = {
    "average_view_percentage": "median_view_percentage",
    "average_watch_time": "median_watch_time",
}


def retention_by_age(daily: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """Median daily retention (share of the video watched, minutes watched) per age 0-30 over the cohort."""
    aged = with_age(daily, videos, cohort_months).where(F.col("in_cohort") & F.col("in_first_month"))
    long = aged.select("days_published", *RETENTION_COLUMNS).unpivot(
        ["days_published"], list(RETENTION_COLUMNS), "measure", "value"
    )
    medians = exact_percentiles(long, ["days_published", "measure"], "value", {"median": 0.5})
    wide = medians.groupBy("days_published").pivot("measure", list(RETENTION_COLUMNS)).agg(F.first("median"))
    return wide.select(
        F.col("days_published").cast("int").alias("days_published"),
        *[F.col(c).alias(name) for c, name in RETENTION_COLUMNS.items()],
    )
