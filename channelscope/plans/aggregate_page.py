"""Reports of the aggregate dashboard page.

The page compares recent videos with the channel: headline medians of the
last 6 months against the last 12, every video's metrics relative to the
12-month median, and the funnel from impressions to engagement.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions import (
    display_label,
    display_label_text,
    distinct_words,
    format_percent,
    relative_change,
    round_half_even,
    sign_class,
    thumbnail_url,
)
from channelscope.operators.ordering import global_position
from channelscope.operators.percentiles import approx_percentiles, exact_percentiles, percentiles_of_counts, value_counts
from channelscope.operators.windows import publish_anchor, with_window_flags
from channelscope.schema import HEADLINE_METRICS, VIDEO_NUMERIC_COLUMNS

FUNNEL_COLUMNS = (
    "video_title",
    "video_publish_time",
    "impressions",
    "impressions_click_through_rate",
    "average_percentage_viewed",
    "average_duration_in_sec",
    "views",
    "likes",
    "dislikes",
    "comments_added",
    "shares",
    "subscribers_gained",
    "engagement_ratio",
    "views_per_sub_gained",
)

AggregatePage = namedtuple("AggregatePage", ["kpis", "deviation", "funnel"])


def latest_publish_date(videos: DataFrame) -> DataFrame:
    """One row: the latest publish date and the 6- and 12-month cutoffs."""
    return publish_anchor(videos, (6, 12))


def recent_videos(videos: DataFrame) -> DataFrame:
    """Videos of the trailing 12 months, flagged when also in the last 6."""
    flagged = with_window_flags(videos, (6, 12))
    return flagged.where("in_12_months").select(
        "video", "video_title", "video_publish_time", F.col("in_6_months")
    )


def metrics_long(videos: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS, keep: Sequence[str] = ("video",)) -> DataFrame:
    """One row per video and metric: ``metric`` and its ``value`` as a double."""
    typed = videos.select(*keep, *[F.col(m).cast("double").alias(m) for m in metrics])
    return typed.unpivot(list(keep), list(metrics), "metric", "value")


def window_medians(
    videos: DataFrame,
    metrics: Sequence[str] = VIDEO_NUMERIC_COLUMNS,
    months: tuple[int, ...] = (6, 12),
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Median of each metric over each trailing window: ``metric, median_<m>_months...``.

    Infinity counts as a value; NULLs are skipped; a window without values
    gives NULL. The exact medians count each distinct value once per metric,
    with one weight per window, so all windows share one aggregation; the
    estimated ones use one quantile sketch per window.
    """
    months = tuple(dict.fromkeys(months))
    flags = [f"in_{m}_months" for m in months]
    long = metrics_long(with_window_flags(videos, months), metrics, keep=flags)
    if exact:
        weights = {f"_w{m}": F.col(flag) & F.col("value").isNotNull() for m, flag in zip(months, flags)}
        counts = value_counts(long, ["metric"], "value", weights)
        wanted = {f"median_{m}_months": (0.5, f"_w{m}") for m in months}
        medians = percentiles_of_counts(counts, ["metric"], "value", wanted)
    else:
        wanted = {f"median_{m}_months": (0.5, F.when(F.col(flag), F.col("value"))) for m, flag in zip(months, flags)}
        medians = approx_percentiles(long, ["metric"], wanted, accuracy=accuracy)
    names = F.array(*[F.lit(x) for x in metrics])
    every_metric = videos.sparkSession.range(1).select(F.explode(names).alias("metric"))
    return every_metric.join(F.broadcast(medians), "metric", "left")


def trailing_metric_medians(videos: DataFrame) -> DataFrame:
    """Exact 6- and 12-month medians of every numeric video column."""
    return window_medians(videos, VIDEO_NUMERIC_COLUMNS, (6, 12))


def _kpi_rows(medians: DataFrame, recent: int, baseline: int) -> DataFrame:
    r, b = F.col(f"median_{recent}_months"), F.col(f"median_{baseline}_months")
    delta = relative_change(r, b)
    return medians.select(
        "metric",
        display_label("metric").alias("label"),
        r.alias("median_recent"),
        b.alias("median_baseline"),
        round_half_even(r, 1).alias("value"),
        delta.alias("delta"),
        format_percent(delta, 2).alias("delta_pct"),
    )


def kpi_summary(
    videos: DataFrame,
    recent: int = 6,
    baseline: int = 12,
    exact: bool = True,
    accuracy: int = 10000,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Headline KPIs: the recent median, rounded, and its change from the baseline median."""
    if medians is None:
        medians = window_medians(videos, HEADLINE_METRICS, (recent, baseline), exact=exact, accuracy=accuracy)
    return _kpi_rows(medians, recent, baseline)


def headline_medians(videos: DataFrame) -> DataFrame:
    """6- and 12-month medians of the ten headline metrics, shared by the page's reports."""
    return window_medians(videos, HEADLINE_METRICS, (6, 12))


def _baseline_struct(videos: DataFrame, metrics: Sequence[str], months: int, medians: DataFrame | None = None):
    if medians is None:
        medians = window_medians(videos, metrics, (months,))
    one_row = medians.groupBy().pivot("metric", list(metrics)).agg(F.first(f"median_{months}_months"))
    return one_row.select(F.struct(*[F.col(m) for m in metrics])).scalar()


def relative_to_median(
    videos: DataFrame,
    metrics: Sequence[str],
    months: int = 12,
    keep: Sequence[str] = ("video", "video_title"),
    medians: DataFrame | None = None,
) -> DataFrame:
    """Every metric replaced by ``(x - median) / median`` of its trailing-window median.

    The medians are one row, read by the main query as a scalar subquery.
    ``medians`` may pass in a :func:`window_medians` result that covers the
    window, so that pages showing several reports aggregate once.
    """
    base = _baseline_struct(videos, metrics, months, medians)
    # One reference to the subquery; the metrics read its fields from a column.
    with_base = videos.select(*keep, *metrics, base.alias("_base"))
    return with_base.select(
        *keep,
        *[relative_change(F.col(m), F.col("_base").getField(m)).alias(m) for m in metrics],
    )


def median_deviation_all_metrics(videos: DataFrame, months: int = 12) -> DataFrame:
    """All fifteen numeric columns of every video relative to the 12-month medians."""
    return relative_to_median(videos, VIDEO_NUMERIC_COLUMNS, months, keep=("video", "video_title", "video_publish_time"))


def video_deviation(videos: DataFrame, months: int = 12, medians: DataFrame | None = None) -> DataFrame:
    """The ten headline metrics of every video relative to the 12-month medians."""
    dev = relative_to_median(
        videos, HEADLINE_METRICS, months, keep=("video", "video_title", "video_publish_time"), medians=medians
    )
    return dev.withColumnRenamed("video_publish_time", "publish_date")


def video_deviation_display(deviation: DataFrame) -> DataFrame:
    """The deviation table as shown: label, one-decimal percent text and sign per cell."""
    long = deviation.unpivot(
        ["video", "video_title", "publish_date"], list(HEADLINE_METRICS), "metric", "deviation"
    )
    return long.select(
        "video",
        "video_title",
        "publish_date",
        "metric",
        display_label("metric").alias("label"),
        "deviation",
        format_percent("deviation", 1).alias("deviation_pct"),
        sign_class("deviation").alias("sign"),
    )


def video_metrics_long(videos: DataFrame) -> DataFrame:
    """The ten headline metrics of every video, one row per video and metric."""
    return metrics_long(videos, HEADLINE_METRICS)


def title_word_performance(videos: DataFrame, months: int = 12) -> DataFrame:
    """Per word of a title: its videos, their median click-through rate and views, and both against the channel's medians.

    The word's medians cover videos of every age, the channel's those of the last ``months`` months. A video counts once for
    each different word of its title.
    """
    metrics = {"impressions_click_through_rate": "ctr", "views": "views"}
    titled = videos.select(
        F.explode(distinct_words("video_title")).alias("word"), *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    counts = titled.groupBy("word").agg(F.count(F.lit(1)).alias("videos"))
    long = titled.unpivot("word", list(metrics), "metric", "value")
    medians = exact_percentiles(long, ["word", "metric"], "value", {"median": 0.5})
    medians = medians.groupBy("word").pivot("metric", list(metrics)).agg(F.first("median"))
    rows = counts.join(medians, "word").withColumn("_base", _baseline_struct(videos, list(metrics), months, None))
    return rows.select(
        "word",
        "videos",
        *[F.col(m).alias(f"median_{name}") for m, name in metrics.items()],
        *[relative_change(F.col(m), F.col("_base").getField(m)).alias(f"{name}_deviation") for m, name in metrics.items()],
    )


def video_performance(videos: DataFrame) -> DataFrame:
    """Funnel table: thumbnail link, reach, click-through, retention and engagement."""
    return videos.select(thumbnail_url("video").alias("thumbnail"), *FUNNEL_COLUMNS)


def video_catalog(videos: DataFrame) -> DataFrame:
    """Every video newest first with its 1-based position; repeated titles kept."""
    rows = videos.select("video", "video_title", "video_publish_time")
    return global_position(rows, {"video_publish_time": "desc"}, [F.col("video").asc_nulls_last()])


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename every column to its dashboard label (``rpm_in_usd`` -> ``Rpm In USD``)."""
    return df.toDF(*[display_label_text(c) for c in df.columns])


def deviation_table(deviation: DataFrame) -> DataFrame:
    """The formatted deviation grid: labelled columns holding one-decimal percent text."""
    cells = deviation.select(
        "video_title",
        "publish_date",
        *[format_percent(m, 1).alias(m) for m in HEADLINE_METRICS],
    )
    return with_display_labels(cells)


def aggregate_metrics_page(videos: DataFrame) -> AggregatePage:
    """The whole aggregate page from one cleaned video table.

    ``kpis`` are the ten tiles, ``deviation`` the formatted grid and
    ``funnel`` the labelled funnel table. The medians are aggregated once for
    the tiles and the grid.
    """
    medians = headline_medians(videos)
    return AggregatePage(
        kpis=kpi_summary(videos, medians=medians),
        deviation=deviation_table(video_deviation(videos, medians=medians)),
        funnel=with_display_labels(video_performance(videos)),
    )


def page_cells(page: AggregatePage) -> DataFrame:
    """The whole page as one table: ``section``, ``item`` (its row's first cell: a metric, video title or thumbnail), ``label`` and the ``text`` shown."""

    def cells(df: DataFrame, section: str) -> DataFrame:
        # Labels may hold dots, so columns are named in back quotes.
        item, *shown = [f"`{c}`" for c in df.columns]
        texts = df.select(F.col(item).alias("item"), *[F.col(c).cast("string").alias(c.strip("`")) for c in shown])
        long = texts.unpivot("item", shown, "_label", "text")
        return long.select(F.lit(section).alias("section"), "item", F.col("_label").alias("label"), "text")

    return (
        cells(page.kpis.select(F.col("label").alias("metric"), "value", "delta_pct"), "kpi")
        .unionByName(cells(page.deviation, "deviation"))
        .unionByName(cells(page.funnel, "funnel"))
    )


__all__ = [
    "AggregatePage",
    "aggregate_metrics_page",
    "deviation_table",
    "headline_medians",
    "kpi_summary",
    "latest_publish_date",
    "median_deviation_all_metrics",
    "metrics_long",
    "page_cells",
    "recent_videos",
    "relative_to_median",
    "title_word_performance",
    "trailing_metric_medians",
    "video_catalog",
    "video_deviation",
    "video_deviation_display",
    "video_metrics_long",
    "video_performance",
    "window_medians",
    "with_display_labels",
]
