"""Streaming comment statistics per video.

Comments are de-duplicated by id across the whole stream (the stream keeps
every id it has seen in its state store), then counted per (video,
commenter). Keying the state by the pair spreads a viral video over many
tasks. Each micro-batch writes the updated pairs, and nothing else, to its own
partition of a log; the per-video statistics sum the latest row of each pair, so
distinct commenters are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelscope.streaming.common import latest_by_batch, read_landing, write_batch

PAIR_SCHEMA = "vid_id string, user_id string, comments bigint, total_likes bigint, last_comment_at timestamp"


def start_comment_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting comments of the files in ``landing_dir``."""
    out = root.rstrip("/")
    stream = read_landing(spark, landing_dir, "video_comments", max_files_per_trigger)
    pairs = (
        stream.dropDuplicates(["comment_id"])
        .where(F.col("vid_id").isNotNull())
        .groupBy("vid_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.sum("like_count").alias("total_likes"),
            F.max("date").alias("last_comment_at"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/pairs", batch_id)

    writer = pairs.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def comment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per video id: comments, distinct commenters, likes and latest comment time."""
    pairs = latest_by_batch(spark, f"{root.rstrip('/')}/pairs", ["vid_id", "user_id"], PAIR_SCHEMA)
    return pairs.groupBy("vid_id").agg(
        F.sum("comments").alias("comments"),
        F.count("user_id").alias("commenters"),
        F.sum("total_likes").alias("total_likes"),
        F.max("last_comment_at").alias("last_comment_at"),
    )


def run_comment_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str) -> DataFrame:
    """Process every file now in ``landing_dir`` and return the per-video totals."""
    query = start_comment_stream(spark, landing_dir, root, checkpoint_dir)
    query.awaitTermination()
    return comment_totals(spark, root)
