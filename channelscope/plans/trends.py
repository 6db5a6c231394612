"""How videos do over time: revivals, the effect of new titles, and next month's views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import days_between
from channelscope.operators.lifecycle import FIRST_MONTH_DAYS


def _views_of(daily: DataFrame, videos: DataFrame) -> DataFrame:
    """Daily rows of known videos with the video's id, current title and publish date."""
    known = videos.select("video", F.col("video_title").alias("current_title"), F.col("video_publish_time").alias("published"))
    return daily.join(known, F.col("external_video_id") == F.col("video"))


def revived_videos(daily: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k older videos whose views rose most over the week before.

    Weeks start on Monday. A video takes part once the week before lies wholly after its first month. Equal
    gains go to the smaller id, and weeks in which no such video gained are absent.
    """
    weekly = daily.groupBy("external_video_id", F.trunc("date", "week").alias("week")).agg(F.sum("views").alias("views"))
    weekly = _views_of(weekly.fillna(0, "views"), videos)
    history = Window.partitionBy("video").orderBy("week")
    adjacent = F.lag("week").over(history) == F.date_sub("week", 7)
    compared = weekly.withColumn("previous_views", F.when(adjacent, F.lag("views").over(history)).otherwise(0))
    gained = compared.withColumn("gain", F.col("views") - F.col("previous_views")).where(
        (F.col("gain") > 0) & (days_between(F.date_sub("week", 7), "published") > FIRST_MONTH_DAYS)
    )
    best = Window.partitionBy("week").orderBy(F.col("gain").desc(), "video")
    ranked = gained.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("week", "rank", "video", F.col("current_title").alias("video_title"), "views", "previous_views", "gain")


def title_change_effect(daily: DataFrame, videos: DataFrame, days: int = 28) -> DataFrame:
    """Per title change, the video's views in the ``days`` before it and from it on, against what its age explains.

    A change is a daily row with another title than the video's row before it. What age explains is the channel's mean
    views at the age of each row. ``effect`` is above 1 where the video did better after the change than its age
    explains, and NULL where views or expected views are missing. Days without a view count take no part.
    """
    aged = _views_of(daily, videos).withColumn("age", days_between("date", "published"))
    # One row per day of a video's life.
    usual = aged.where(F.col("views").isNotNull()).groupBy("age").agg(F.avg("views").alias("usual"))
    expected = aged.join(usual, "age", "left").withColumn("usual", F.when(F.col("views").isNotNull(), F.col("usual")))
    history = Window.partitionBy("video").orderBy(F.unix_date("date"))
    spans = {"before": history.rangeBetween(-days, -1), "after": history.rangeBetween(0, days - 1)}
    sums = {
        f"{name}_{span}": F.coalesce(F.sum(column).over(window), F.lit(0))
        for name, column in (("views", "views"), ("expected", "usual"))
        for span, window in spans.items()
    }
    titled = expected.withColumns({"old_title": F.lag("video_title").over(history), "earlier": F.lag("date").over(history), **sums})
    changed = titled.where(F.col("earlier").isNotNull() & ~F.col("old_title").eqNullSafe(F.col("video_title")))
    after, before = (F.try_divide(f"views_{span}", f"expected_{span}") for span in ("after", "before"))
    return changed.select(
        "video", F.col("date").alias("change_date"), "old_title", F.col("video_title").alias("new_title"), *sums,
        F.try_divide(after, before).alias("effect"),
    )


FORECAST_DAYS = 30
RECENT_DAYS = 7
PAST_MONTHS = 12


def _age_group(age: Column) -> Column:
    """Groups of ages that widen with age, as views change fast at first and slowly later."""
    return F.floor(F.log1p(age) * 2)


def next_month_forecast(daily: DataFrame, videos: DataFrame, latest: Column) -> DataFrame:
    """Per video, forecast views of the 30 days after ``latest``, and the same forecast made 30 days earlier with its outcome.

    A forecast is the video's views of its last 7 days times the rate at which such views went on in the following
    30 days, for videos of its age, in the 12 months before the forecast. Videos without recent views get the mean of what
    such videos brought. Nothing dated after a forecast enters it. Without any history, the last 7 days simply go on.
    """
    # Month 0 ends on ``latest``, month 1 thirty days before it, and so on.
    ago = days_between(latest, "date")
    monthly = daily.groupBy("external_video_id", F.floor(ago / FORECAST_DAYS).alias("month")).agg(
        F.sum("views").alias("views"), F.sum(F.when(ago % FORECAST_DAYS < RECENT_DAYS, F.col("views"))).alias("recent")
    )
    age = days_between(latest, "video_publish_time")
    months = F.sequence(F.lit(0), F.least(F.floor(age / FORECAST_DAYS), F.lit(PAST_MONTHS + 1)).cast("int"))
    lives = videos.where(age >= 0).select("video", age.alias("age"), F.explode(months).alias("month"))
    seen = lives.join(monthly.withColumnRenamed("external_video_id", "video"), ["video", "month"], "left").fillna(0, ["views", "recent"])
    points = seen.select(
        "video",
        "month",
        "recent",
        F.lag("views").over(Window.partitionBy("video").orderBy("month")).alias("following"),
        _age_group(F.col("age") - F.col("month") * FORECAST_DAYS).alias("age_group"),
        (F.col("recent") > 0).alias("active"),
    )
    # A forecast at the end of month 0 or 1 learns from the months before it.
    learned = points.withColumn("made", F.explode(F.array(F.lit(0), F.lit(1)))).where(
        F.col("month").between(F.col("made") + 1, F.col("made") + PAST_MONTHS)
    )
    rates = learned.groupBy("made", "age_group", "active").agg(
        F.when(F.col("active"), F.sum("following") / F.sum("recent")).otherwise(F.avg("following")).alias("rate")
    )
    made = points.where("month <= 1").withColumnRenamed("month", "made").join(rates, ["made", "age_group", "active"], "left")
    rate = F.coalesce("rate", F.when(F.col("active"), FORECAST_DAYS / RECENT_DAYS).otherwise(0.0))
    forecast = F.greatest(F.when(F.col("active"), F.col("recent") * rate).otherwise(rate), F.lit(0.0))
    at = lambda month, value: F.max(F.when(F.col("made") == month, value))
    return made.groupBy("video").agg(
        at(0, forecast).alias("forecast_views"), at(1, forecast).alias("backtest_forecast"), at(1, F.col("following")).alias("backtest_views")
    )
