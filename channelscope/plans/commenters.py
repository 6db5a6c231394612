"""What commenters do across the channel: who comes back, and who reposts the comments of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def commenter_retention(comments: DataFrame) -> DataFrame:
    """Per month of first comments and month after it, how many of those commenters commented then, and their share.

    Months are calendar months in UTC, up to that of the latest comment; months in which nobody came back count 0.
    Copies of a comment change nothing.
    """
    day = F.to_utc_timestamp("date", F.current_timezone())
    months = comments.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    active = months.withColumn("first", first).groupBy("first", "month").agg(F.count("*").alias("active"))
    # From here on there is one row per pair of calendar months at most.
    active = active.withColumn("last", F.max("month").over(Window.partitionBy()))
    cohorts = active.groupBy("first", "last").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month") - F.col("first"), "active"))).alias("by_month")
    )
    later = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("months_later"))
    counted = later.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("first_month"),
        "months_later",
        F.try_element_at("by_month", F.lit(0)).alias("commenters"),
        F.coalesce(F.try_element_at("by_month", F.col("months_later")), F.lit(0)).alias("active"),
    )
    return counted.withColumn("share", F.col("active") / F.col("commenters"))


def copying_accounts(comments: DataFrame, least_length: int = 30) -> DataFrame:
    """Accounts that posted a text which another account had posted first, with their number of such copies.

    Case and white space make no difference to a text. Texts shorter than ``least_length`` are common greetings and never
    copies. Of comments with the same date the smaller id came first. A text is compared by its SHA-256, and its comments
    are counted per account and video before they meet, so a text that is posted everywhere stays small.
    """
    text = F.trim(F.regexp_replace(F.lower("comments"), r"(?U)\s+", " "))
    texts = comments.withColumn("text", text).where(F.length("text") >= least_length)
    posts = texts.groupBy(F.unhex(F.sha2("text", 256)).alias("text"), "user_id", "vid_id").agg(
        F.count("*").alias("posts"), F.max("date").alias("last"), F.min(F.struct("date", "comment_id")).alias("earliest")
    )
    authors = posts.groupBy("text").agg(F.min_by("user_id", "earliest").alias("author"))
    copies = posts.join(authors, "text").where(F.col("user_id") != F.col("author"))
    by_video = copies.groupBy("user_id", "vid_id").agg(F.sum("posts").alias("posts"), F.max("last").alias("last"))
    copiers = by_video.groupBy("user_id").agg(
        F.sum("posts").alias("copies"), F.count("vid_id").alias("videos"), F.max("last").alias("last_copy_at")
    )
    written = comments.groupBy("user_id").agg(F.count("*").alias("comments"))
    return copiers.join(written, "user_id").select(
        "user_id", "comments", "copies", (F.col("copies") / F.col("comments")).alias("share"), "videos", "last_copy_at"
    )
