"""Comment reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import distinct_words
from channelscope.operators.ordering import global_position


def comment_counts(comments: DataFrame) -> DataFrame:
    """Per video id: comments, distinct commenters, likes and the latest comment time.

    The distinct count is planned by Spark as an aggregation keyed by
    (video, commenter) first, so one viral video is spread over many tasks.
    """
    return (
        comments.where(F.col("vid_id").isNotNull())
        .groupBy("vid_id")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.countDistinct("user_id").alias("commenters"),
            F.sum("like_count").alias("total_likes"),
            F.max("date").alias("last_comment_at"),
        )
    )


def comments_for_video(comments: DataFrame, video_id: str) -> DataFrame:
    """All comments of one video id, newest first, with their 1-based position."""
    rows = comments.where(F.col("vid_id") == video_id).select(
        "comment_id", "user_id", "comments", "like_count", "reply_count", "date"
    )
    by_day = rows.withColumn("_day", F.to_date("date"))
    order = [F.col("date").desc_nulls_last(), F.col("comment_id").asc_nulls_last()]
    return global_position(by_day, {"_day": "desc"}, order).drop("_day")


def comment_activity_by_age(comments: DataFrame, videos: DataFrame, days: int = 30) -> DataFrame:
    """Comments per video and day since publishing (ages 0-30), with running totals.

    A comment's day is its UTC calendar date. Comments are counted per
    (video, day) before they meet the videos, so a viral video's comments
    reduce to one row per day; the running total then works on at most 31 rows.
    """
    dated = comments.where(F.col("vid_id").isNotNull()).select(
        "vid_id", F.to_date(F.to_utc_timestamp(F.col("date"), F.current_timezone())).alias("_day")
    )
    counted = dated.groupBy("vid_id", "_day").agg(F.count(F.lit(1)).alias("_comments"))
    pub = videos.select(F.col("video"), F.col("video_publish_time"))
    joined = counted.join(pub, counted["vid_id"] == pub["video"], "inner")
    age = F.datediff(F.col("_day"), F.col("video_publish_time"))
    per_day = (
        joined.where(age.between(0, days))
        .groupBy("video", age.cast("int").alias("days_published"))
        .agg(F.sum("_comments").alias("comments"))
    )
    w = Window.partitionBy("video").orderBy("days_published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cum_comments", F.sum("comments").over(w))


def top_commenters(comments: DataFrame, k: int = 10) -> DataFrame:
    """Each video's k most active commenters: comments and likes, ties to the smaller id.

    Counting per (video, commenter) first spreads a viral video over many
    tasks, and ``row_number() <= k`` keeps a partial top-k per map partition.
    """
    per_user = (
        comments.where(F.col("vid_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("vid_id", "user_id")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("like_count").alias("likes"))
    )
    w = Window.partitionBy("vid_id").orderBy(F.col("comments").desc(), F.col("likes").desc_nulls_last(), F.col("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("vid_id", F.col("rank").cast("int").alias("rank"), "user_id", "comments", "likes")


# Writing systems a comment can be counted under, in tie-break order, with
# the letters that belong to each.
SCRIPTS = (
    ("latin", r"\p{IsLatin}"),
    ("cyrillic", r"\p{IsCyrillic}"),
    ("devanagari", r"\p{IsDevanagari}"),
    ("cjk", r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"),
)


def comment_script_mix(comments: DataFrame) -> DataFrame:
    """Per video id: how many comments are written mainly in each script, and their share.

    A comment counts for the script with the most letters in its whole
    text (ties in the order latin, cyrillic, devanagari, cjk), or ``none``
    when it has no letter of these scripts. Comments are counted per
    (video, script) with map-side combining, so a viral video is no hot spot.
    """
    text = F.coalesce(F.col("comments"), F.lit(""))
    scored = F.array(
        *[
            F.struct(F.regexp_count(text, F.lit(pattern)).alias("letters"), F.lit(-i).alias("order"), F.lit(name).alias("script"))
            for i, (name, pattern) in enumerate(SCRIPTS)
        ]
    )
    best = F.array_max(scored)
    script = F.when(best["letters"] > 0, best["script"]).otherwise(F.lit("none"))
    per_script = (
        comments.where(F.col("vid_id").isNotNull())
        .select("vid_id", script.alias("script"))
        .groupBy("vid_id", "script")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    total = F.sum("comments").over(Window.partitionBy("vid_id"))
    return per_script.select("vid_id", "script", "comments", (F.col("comments") / total).alias("share"))


# Comments of one video that a single task takes at most, about.
VIDEO_COMMENTS = 1_000_000


def comments_by_video(video_comments: DataFrame, limit: int = VIDEO_COMMENTS) -> DataFrame:
    """``vid_id``, ``comment_id`` and text of comments that have both a video and a text, each comment once.

    The comments of a video come to the same task, so words can be counted per video before they are shuffled. Videos
    with more than ``limit`` comments are spread over several tasks; only the list of these videos is broadcast.
    """
    texts = video_comments.where(F.col("vid_id").isNotNull() & F.col("comments").isNotNull()).select("vid_id", "comment_id", "comments")
    sizes = texts.groupBy("vid_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    spread = texts.join(F.broadcast(sizes), "vid_id", "left")
    piece = F.pmod(F.xxhash64("comment_id"), F.ceil(F.col("n") / limit))
    placed = spread.select(*texts.columns, F.coalesce(piece, F.lit(0)).alias("piece")).repartition("vid_id", "piece")
    return placed.distinct().drop("piece")


def comment_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """Per video id, the k words that set its comments apart from those of other videos.

    A word scores the number of the video's comments that contain it, times the logarithm of how rare it is among
    videos. Words that every video has score 0 and are left out. Comments are counted per (video, word)
    on the map side, so a viral video's comments are spread over tasks, and only its k best words per task
    are shuffled again.
    """
    texts = comments.where(F.col("vid_id").isNotNull() & F.col("comments").isNotNull())
    # The join below needs words that are not null. Asking for them here keeps all uses of the counts equal, so that Spark counts once.
    words = texts.select("vid_id", F.explode(distinct_words("comments")).alias("word")).where(F.col("word").isNotNull())
    counted = words.groupBy("vid_id", "word").agg(F.count(F.lit(1)).alias("comments"))
    # Counting by a condition on ``comments`` keeps this input equal to the other one, so Spark counts the words once.
    spread = counted.groupBy("word").agg(F.count_if(F.col("comments") > 0).alias("videos"))
    # One row, joined rather than a scalar subquery, which would count the words again.
    all_videos = counted.where("comments > 0").agg(F.countDistinct("vid_id").alias("_all"))
    scored = counted.join(spread, "word").crossJoin(F.broadcast(all_videos))
    scored = scored.withColumn("score", F.col("comments") * F.ln(F.col("_all") / F.col("videos"))).where("score > 0")
    best = Window.partitionBy("vid_id").orderBy(F.col("score").desc(), F.col("word"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("vid_id", "rank", "word", "comments", "videos", "score")


# Digits and colons that stand together, and those of them that are a time: M:SS or H:MM:SS.
_DIGITS_AND_COLONS = "[0-9:]+"
_TIME_CODE = "([0-9]{1,2}:[0-5][0-9]|[0-9]{1,2}):[0-5][0-9]"


def comment_time_codes(comments: DataFrame) -> DataFrame:
    """Per video id and minute: how many comments cite a moment of that minute, and their likes.

    A time code is ``M:SS`` or ``H:MM:SS`` without another digit or colon beside it. A comment may cite
    several minutes and counts once in each.
    """
    runs = F.regexp_extract_all("comments", F.lit(_DIGITS_AND_COLONS), F.lit(0))
    codes = F.filter(runs, lambda run: run.rlike(f"^{_TIME_CODE}$"))

    def minute(code: Column) -> Column:
        parts = F.transform(F.split(code, ":"), lambda part: part.cast("int"))
        return F.when(F.size(parts) == 3, parts[0] * 60 + F.get(parts, F.lit(1))).otherwise(parts[0])

    cited = comments.where(F.col("vid_id").isNotNull()).select(
        "vid_id", "like_count", F.explode(F.array_distinct(F.transform(codes, minute))).alias("minute")
    )
    return cited.groupBy("vid_id", "minute").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("like_count").alias("total_likes")
    )
