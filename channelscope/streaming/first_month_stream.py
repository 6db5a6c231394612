"""Streaming first-month curves and channel bands.

Daily files stream in; each row is parsed, paired with its video from a
fixed table of cleaned videos, and kept when its age is 0 to 30 days. A
micro-batch writes these rows to its own partition of a log. A snapshot
carried from batch to batch keeps one row per video and age (latest extracted
file, ties to the larger export id, then to more views), so a late or restated
day replaces what was there, and a video never has more than 31 of them, however
many files repeat its days. The snapshot is all the stream remembers: there is no
state store with files for every shuffle partition. The channel's bands are rebuilt
from it after each batch; running sums are made when curves are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelscope.functions import days_between, parse_daily_date
from channelscope.operators.lifecycle import FIRST_MONTH_DAYS, view_bands
from channelscope.operators.windows import with_window_flags
from channelscope.schema import bind_columns
from channelscope.streaming.common import advance_snapshot, current_rows, read_landing

DAY_SCHEMA = "video string, days_published int, extracted_at timestamp, export_id bigint, views bigint, in_cohort boolean"
DAY_KEY = ["video", "days_published"]


def first_month_rows(stream: DataFrame, videos: DataFrame, cohort_months: int = 12) -> DataFrame:
    """Stream rows of known videos at ages 0-30, with the columns that decide between rows of a day."""
    rows = bind_columns(stream, "daily_performance")
    parsed = rows.withColumn("date", parse_daily_date("date")).where(F.col("date").isNotNull())
    flagged = with_window_flags(videos, (cohort_months,)).select(
        F.col("video").alias("_video"),
        F.col("video_publish_time").alias("_publish"),
        F.col(f"in_{cohort_months}_months").alias("in_cohort"),
    )
    joined = parsed.join(flagged, parsed["external_video_id"] == flagged["_video"], "inner")
    aged = joined.withColumn("days_published", days_between("date", "_publish"))
    return aged.where(F.col("days_published").between(0, FIRST_MONTH_DAYS)).select(
        F.col("external_video_id").alias("video"),
        F.col("days_published").cast("int").alias("days_published"),
        "extracted_at",
        "export_id",
        "views",
        "in_cohort",
    )


def latest_days(rows: DataFrame) -> DataFrame:
    """The current row of every video and age."""
    # Structs compare field by field, with missing values lowest.
    latest = rows.groupBy(*DAY_KEY).agg(F.max(F.struct("extracted_at", "export_id", "views", "in_cohort")).alias("row"))
    return latest.select(*DAY_KEY, "row.*")


def current_curves(spark: SparkSession, root: str) -> DataFrame:
    """The current curve row of every (video, age) written by the stream."""
    days = current_rows(spark, root.rstrip("/"), "days", latest_days, DAY_SCHEMA)
    so_far = Window.partitionBy("video").orderBy("days_published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("video", "days_published", "views", F.sum("views").over(so_far).alias("cum_views"), "in_cohort")


def bands_from_curves(curves: DataFrame) -> DataFrame:
    """The channel's bands over the current per-video rows of the cohort."""
    aged = curves.select(
        "days_published", "views", "in_cohort", F.lit(True).alias("in_first_month")
    )
    return view_bands(aged)


def start_first_month_stream(
    spark: SparkSession,
    landing_dir: str,
    videos: DataFrame,
    root: str,
    checkpoint_dir: str,
    cohort_months: int = 12,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping every video's first-month curve, and the bands, current."""
    out = root.rstrip("/")
    rows = first_month_rows(read_landing(spark, landing_dir, "daily_performance", max_files_per_trigger), videos, cohort_months)

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = advance_snapshot(spark, out, "days", batch, batch_id, latest_days, DAY_SCHEMA)
        bands_from_curves(current).write.mode("overwrite").parquet(f"{out}/bands")

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_first_month_stream(
    spark: SparkSession, landing_dir: str, videos: DataFrame, root: str, checkpoint_dir: str, cohort_months: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Process every file now in ``landing_dir``; return (curves, bands)."""
    query = start_first_month_stream(spark, landing_dir, videos, root, checkpoint_dir, cohort_months)
    query.awaitTermination()
    curves = current_curves(spark, root).select("video", "days_published", "views", "cum_views")
    return curves, spark.read.parquet(f"{root.rstrip('/')}/bands")
