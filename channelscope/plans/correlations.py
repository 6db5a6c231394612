"""Which metrics of a channel's videos rise and fall together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.operators.percentiles import mean_ranks
from channelscope.schema import select_numeric


def metric_correlations(videos: DataFrame) -> DataFrame:
    """Spearman's rank correlation of every pair of numeric video metrics.

    Each pair looks only at the videos that have both values, and ranks each metric among them; equal values
    share their mean rank and Infinity ranks highest. ``videos`` is their number. The correlation is
    NULL when one of the metrics has fewer than two different values there.

    A metric's values are ranked once against all other metrics: every distinct value carries one count per
    other metric, of the videos that have it too, and running sums of these counts are the ranks.
    """
    metrics = sorted(select_numeric(videos).columns)
    values = {m: F.col(m).cast("double") for m in metrics}
    present = {m: F.when(~F.isnan(v), v) for m, v in values.items()}
    wide = videos.select("video", *[v.alias(m) for m, v in present.items()])
    held = F.array(*[F.col(m).isNotNull().cast("long") for m in metrics])
    long = wide.withColumn("_held", held).unpivot(["video", "_held"], metrics, "metric", "value").where("value is not null")

    beside = [f"_beside{i}" for i in range(len(metrics))]
    counts = long.groupBy("metric", "value").agg(*[F.sum(F.col("_held")[i]).alias(b) for i, b in enumerate(beside)])
    ranks = mean_ranks(counts, ["metric"], "value", beside).select("metric", "value", F.array(*beside).alias("ranks"))
    ranked = long.select("video", "metric", "value").join(ranks, ["metric", "value"])

    # A video has one row per metric, so it adds at most one pair for every two metrics.
    a = ranked.select("video", F.col("metric").alias("metric_a"), F.col("ranks").alias("ranks_a"))
    b = ranked.select("video", F.col("metric").alias("metric_b"), F.col("ranks").alias("ranks_b"))
    names = F.array(*[F.lit(m) for m in metrics])
    rank_a = F.element_at("ranks_a", F.array_position(names, F.col("metric_b")).cast("int"))
    rank_b = F.element_at("ranks_b", F.array_position(names, F.col("metric_a")).cast("int"))
    both = a.join(b, "video").where("metric_a < metric_b").select("metric_a", "metric_b", rank_a.alias("rank_a"), rank_b.alias("rank_b"))
    # ``corr`` fails on a constant column in ANSI mode.
    spread = F.stddev_pop("rank_a") * F.stddev_pop("rank_b")
    correlation = F.try_divide(F.covar_pop("rank_a", "rank_b"), spread)
    found = both.groupBy("metric_a", "metric_b").agg(F.count("*").alias("videos"), correlation.alias("correlation"))

    pairs = F.array(*[F.struct(F.lit(x).alias("metric_a"), F.lit(y).alias("metric_b")) for x in metrics for y in metrics if x < y])
    every_pair = videos.sparkSession.range(1).select(F.inline(pairs))
    return every_pair.join(found, ["metric_a", "metric_b"], "left").select(
        "metric_a",
        "metric_b",
        F.coalesce("videos", F.lit(0).cast("long")).alias("videos"),
        F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation")).alias("correlation"),
    )
