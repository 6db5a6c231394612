"""Ingest of the comment export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.schema import COLUMN_TYPES, bind_columns

COMMENT_COLUMNS = tuple(COLUMN_TYPES["video_comments"])


def clean_comments(video_comments: DataFrame) -> DataFrame:
    """One row per comment id; repeated export pages count once.

    Rows that share a comment id are copies of one comment, so the key alone
    decides. Text passes through unchanged, and comments of unknown or
    missing video ids are kept.
    """
    rows = bind_columns(video_comments, "video_comments")
    # Keep the first row of each id; ``row_number() == 1`` lets Spark drop
    # copies on the map side before the shuffle, and unused columns (the
    # text, for counts) are pruned below it.
    order = [F.col(c).desc_nulls_last() for c in ("date", "like_count", "reply_count", "user_id", "vid_id") if c in rows.columns]
    w = Window.partitionBy("comment_id").orderBy(*order)
    return rows.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
