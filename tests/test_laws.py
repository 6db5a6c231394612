"""Laws the reports must keep, and the bounds of the estimated variants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.plans import aggregate_page, audience, video_page
from channelscope.sources import clean_audience, clean_videos, current_daily
from channelscope.sources.tables import read_table

TABLES = "sf0.01"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{TABLES}"


@pytest.fixture(scope="module")
def cleaned(spark, tables):
    videos = clean_videos(read_table(spark, tables, "video_totals")).cache()
    daily = current_daily(read_table(spark, tables, "daily_performance")).cache()
    aud = clean_audience(read_table(spark, tables, "audience_splits")).cache()
    countries = read_table(spark, tables, "country_codes")
    return videos, daily, aud, countries


def test_bucketing_keeps_views(cleaned):
    _, _, aud, countries = cleaned
    by_status = {(r[0], r[1]): r[2] for r in audience.views_by_subscription(aud).collect()}
    breakdown = video_page.audience_breakdown(aud, countries).groupBy("video_title", "is_subscribed").agg(F.sum("views"))
    assert {(r[0], r[1]): r[2] for r in breakdown.collect()} == by_status
    simple = audience.simple_country_buckets(aud).groupBy("video_title", "is_subscribed").agg(F.sum("views"))
    assert {(r[0], r[1]): r[2] for r in simple.collect()} == by_status
    named = video_page.audience_breakdown(aud, countries).where("country != 'Other'")
    per_title = named.groupBy("video_title").agg(F.countDistinct("country").alias("n"))
    assert per_title.agg(F.max("n")).first()[0] <= 10


def test_shares_add_up(cleaned):
    _, _, aud, countries = cleaned
    total = audience.channel_country_views(aud, countries).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_bands_are_ordered_and_curves_end_at_totals(cleaned):
    videos, daily, _, _ = cleaned
    bands = video_page.view_benchmark(daily, videos).collect()
    assert len(bands) <= 31
    for b in bands:
        assert b["p20_views"] <= b["median_views"] <= b["p80_views"]
    cmp = video_page.view_comparison(daily, videos)
    last = cmp.groupBy("video").agg(F.max_by("cum_views", "days_published").alias("last"), F.sum("views").alias("total"))
    assert last.where(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_title_filter_equals_filtered_channel(cleaned):
    videos, daily, aud, countries = cleaned
    title = aggregate_page.video_catalog(videos).where("position = 1").first()["video_title"]
    page = video_page.individual_video_page(daily, videos, aud, countries, title)
    whole = video_page.audience_breakdown(aud, countries).where(F.col("video_title") == title)
    assert sorted(page.audience.collect()) == sorted(whole.collect())
    ids = {r["video"] for r in page.comparison.collect()}
    own = daily.where(F.col("video_title") == title).select("external_video_id").distinct().collect()
    assert ids <= {r[0] for r in own}


def test_repartitioning_changes_nothing(cleaned):
    videos, daily, _, _ = cleaned
    a = video_page.view_comparison(daily, videos).collect()
    b = video_page.view_comparison(daily.repartition(3), videos.repartition(5)).collect()
    assert sorted(a) == sorted(b)


def _bounds(values, p, spread):
    v = np.array([x for x in values if x is not None], dtype=float)
    lo, hi = max(0.0, p - spread), min(1.0, p + spread)
    return np.percentile(v, lo * 100), np.percentile(v, hi * 100)


def test_view_benchmark_estimates_within_bounds(spark, tables, cleaned):
    videos, daily, _, _ = cleaned
    approx = {r["days_published"]: r for r in jobs.view_benchmark_approx(spark, tables).collect()}
    exact = {r["days_published"]: r for r in jobs.view_benchmark(spark, tables).collect()}
    assert set(approx) == set(exact)
    aged = video_page.daily_with_age(daily, videos).where("in_cohort and in_first_month").collect()
    for day, row in approx.items():
        vals = [r["views"] for r in aged if r["days_published"] == day]
        for col, p in (("p20_views", 0.2), ("median_views", 0.5), ("p80_views", 0.8)):
            lo, hi = _bounds(vals, p, 0.01)
            assert lo - 1e-9 <= row[col] <= hi + 1e-9
        assert row["mean_views"] == exact[day]["mean_views"]


def test_kpi_estimates_within_bounds(spark, tables, cleaned):
    videos, _, _, _ = cleaned
    approx = {r["metric"]: r for r in jobs.kpi_summary_approx(spark, tables).collect()}
    exact = {r["metric"]: r for r in jobs.kpi_summary(spark, tables).collect()}
    assert set(approx) == set(exact)
    anchor = aggregate_page.latest_publish_date(videos).first()
    rows = videos.collect()
    for metric, row in approx.items():
        assert row["label"] == exact[metric]["label"]
        for col, cut in (("median_recent", anchor["cutoff_6_months"]), ("median_baseline", anchor["cutoff_12_months"])):
            vals = [r[metric] for r in rows if r["video_publish_time"] >= cut and r[metric] is not None]
            if not vals:
                assert row[col] is None
                continue
            lo, hi = _bounds(vals, 0.5, 0.01)
            assert lo - 1e-9 <= row[col] <= hi + 1e-9


def test_global_position_equals_row_number(spark):
    from pyspark.sql import Window

    from channelscope.operators.ordering import global_position

    # Many rows over many partitions, with repeated leading keys.
    rows = spark.range(0, 60000, numPartitions=13).select(
        (F.col("id") * 7919 % 97).alias("day"), F.col("id").cast("string").alias("key")
    )
    order = [F.col("day").desc(), F.col("key").asc()]
    got = global_position(rows, {"day": "desc"}, order[1:]).select("day", "key", "position")
    want = rows.select("day", "key", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == 60000
    assert got.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, 60000, 60000)


def test_percentiles_with_a_hot_group_match_numpy(spark):
    from channelscope.operators.percentiles import exact_percentiles

    # One group holds most rows, so its values span many range partitions.
    n = 50000
    rows = spark.range(0, n, numPartitions=16).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 2654435761 % 1000).cast("double").alias("v"),
    )
    outs = {"p20": 0.2, "p50": 0.5, "p80": 0.8, "p99": 0.99}
    got = {r["g"]: r for r in exact_percentiles(rows, ["g"], "v", outs).collect()}
    local = rows.toPandas()
    for g, part in local.groupby("g"):
        for name, p in outs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(part["v"], p * 100)), rel=1e-12)


def test_percentiles_of_odd_values_match_numpy(spark):
    from channelscope.operators.percentiles import exact_percentiles

    pick = np.random.default_rng(3)
    groups = {
        "wide": np.exp(pick.normal(0, 9, 4000)) * pick.choice([-1, 1], 4000),
        "narrow": 1e6 + pick.random(3000) / 1000,
        "endless": np.array([-np.inf, 0.0, -0.0, 5e-324, 1.0, np.inf, np.inf]),
        "two": np.array([1.0, 2.0]),
        "one": np.array([-3.0]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("two", None)]
    outs = {"least": 0.0, "p20": 0.2, "p50": 0.5, "p80": 0.8, "most": 1.0}
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_percentiles(table, ["g"], "v", outs, mean="mean").collect()}
    assert set(got) == {*groups, "none"}
    assert [got["none"][c] for c in (*outs, "mean")] == [None] * 6
    for g, values in groups.items():
        for name, p in outs.items():
            ranked = np.sort(values)
            low, high = ranked[int(np.floor(p * (len(values) - 1)))], ranked[int(np.ceil(p * (len(values) - 1)))]
            part = p * (len(values) - 1) % 1
            assert got[g][name] == pytest.approx(low if low == high else low * (1 - part) + high * part, rel=1e-12)
    assert got["two"]["mean"] == 1.5


def test_values_of_a_hot_group_are_sorted_in_small_ranges(spark):
    from channelscope.operators.percentiles import value_range

    values = spark.range(200_000).select((F.col("id") * 37 % 100_003).cast("double").alias("v"))
    ranges = values.groupBy(value_range(F.col("v")).alias("range"))
    sizes = ranges.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("range").collect()
    assert max(r["n"] for r in sizes) < 200_000 / 400
    assert all(a["high"] < b["low"] for a, b in zip(sizes, sizes[1:]))
