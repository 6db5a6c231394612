"""Daily views re-indexed by video age, growth bands and running sums.

A daily row becomes an age in days since its video was published. The
channel's bands are the 20th, 50th and 80th percentiles of daily views at
each age 0 to 30 over the videos of the trailing 12 months, summed over the
ages up to each day. A video's curve is the running sum of its own daily
views over the same ages. Missing days are not filled with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import days_between
from channelscope.operators.percentiles import approx_percentiles, exact_percentiles
from channelscope.operators.windows import cutoff

FIRST_MONTH_DAYS = 30

# Output names of the daily band percentiles and the share each one marks.
BAND_PERCENTILES = {"p20_views": 0.2, "median_views": 0.5, "p80_views": 0.8}
CUMULATIVE_BANDS = {"p20_views": "cum_p20_views", "median_views": "cum_median_views", "p80_views": "cum_p80_views"}


def with_age(daily: DataFrame, videos: DataFrame, cohort_months: int = 12, days: int = FIRST_MONTH_DAYS) -> DataFrame:
    """Pair daily rows with their video by id and tag age, cohort and first month.

    Daily rows of unknown ids drop out. The cohort cutoff is anchored to the
    latest publish date of all of ``videos``. Spark picks the join strategy:
    the video table is small per channel but not bounded in general.
    """
    pub = videos.select(
        F.col("video").alias("_video"),
        F.col("video_title").alias("_video_title"),
        F.col("video_publish_time").alias("_publish"),
    )
    joined = daily.join(pub, daily["external_video_id"] == pub["_video"], "inner")
    age = days_between("date", "_publish")
    return joined.select(
        *[F.col(c) for c in daily.columns],
        F.col("_video_title").alias("current_title"),
        F.col("_publish").alias("video_publish_time"),
        age.alias("days_published"),
        (F.col("_publish") >= cutoff(videos, cohort_months)).alias("in_cohort"),
        age.between(0, days).alias("in_first_month"),
    )


def _cumulate_bands(stats: DataFrame) -> DataFrame:
    # At most days + 1 rows: a single ordered window is the plain way here.
    w = Window.orderBy("days_published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stats.select(
        "days_published",
        "mean_views",
        *BAND_PERCENTILES,
        *[F.sum(daily).over(w).alias(cum) for daily, cum in CUMULATIVE_BANDS.items()],
    )


def view_bands(aged: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """The channel's daily percentile bands for ages 0-30 and their running sums."""
    cohort = aged.where(F.col("in_cohort") & F.col("in_first_month")).select("days_published", "views")
    if exact:
        stats = exact_percentiles(cohort, ["days_published"], "views", BAND_PERCENTILES, mean="mean_views")
    else:
        views = F.col("views")
        mean = (F.sum(views).cast("double") / F.count(views)).alias("mean_views")
        wanted = {name: (p, views) for name, p in BAND_PERCENTILES.items()}
        stats = approx_percentiles(cohort, ["days_published"], wanted, [mean], accuracy)
    return _cumulate_bands(stats).select(
        F.col("days_published").cast("int").alias("days_published"),
        "mean_views",
        *BAND_PERCENTILES,
        *CUMULATIVE_BANDS.values(),
    )


def cumulative_views(aged: DataFrame, id_col: str = "external_video_id") -> DataFrame:
    """Each video's running sum of views over its rows at ages 0-30.

    A video has at most one row per age, so each window partition holds at
    most 31 rows however skewed the channel is.
    """
    first = aged.where(F.col("in_first_month"))
    w = Window.partitionBy(id_col).orderBy("days_published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.withColumn("cum_views", F.sum("views").over(w))


def against_bands(curves: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach the cumulative bands of the same age; NULL where the bands have none.

    ``bands`` has at most one row per age 0-30, so broadcasting it is bounded.
    """
    b = bands.select("days_published", *CUMULATIVE_BANDS.values())
    return curves.join(F.broadcast(b), "days_published", "left")


def order_by_age(df: DataFrame, id_col: str = "video") -> DataFrame:
    """Rows of each video by age, as its curve is drawn, with a ``position`` column.

    The position counts within each video (at most 31 rows per video).
    """
    w = Window.partitionBy(id_col).orderBy(F.col("days_published").asc_nulls_last(), F.col("views").asc_nulls_last())
    return df.withColumn("position", F.row_number().over(w))
