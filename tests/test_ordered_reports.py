"""Reports in drawing order, and estimated percentiles of small and large groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.operators.percentiles import approx_percentiles
from channelscope.plans import video_page
from channelscope.sources import clean_audience
from tests import rows as R


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_audience_chart_keeps_every_row_in_order(spark):
    audience = clean_audience(spark.createDataFrame([*R.AUDIENCE_ROWS, ("Beta", "v2", "US", "True", 1, 1.0)], R.AUDIENCE_COLUMNS))
    countries = spark.createDataFrame(R.COUNTRY_ROWS, "alpha_2 string, name string")
    rows = video_page.audience_chart(audience, countries).orderBy("video_title", "position").collect()
    assert [tuple(r) for r in rows] == [
        ("Alpha", 1, False, "Other", None, 5),
        ("Alpha", 2, False, "India", "IN", 100),
        ("Alpha", 3, False, "Germany", "DE", 400),
        ("Alpha", 4, False, "United States", "US", 500),
        ("Alpha", 5, True, "India", "IN", 30),
        ("Alpha", 6, True, "United States", "US", 50),
        ("Beta", 1, True, "United States", "US", 1),
    ]


def test_ingests_write_their_tables(spark, tables):
    for job in (jobs.videos_ingest, jobs.audience_ingest, jobs.daily_ingest, jobs.comments_ingest):
        table = job(spark, tables)
        assert table.inputFiles() and all(job.__name__ in f for f in table.inputFiles())


def test_refresh_writes_seven_reports(spark, tables):
    written = {r["report"]: r for r in jobs.dashboard_refresh(spark, tables).collect()}
    assert len(written) == 7
    for name, row in written.items():
        table = spark.read.parquet(row["path"])
        fresh = getattr(jobs, name)(spark, tables)
        assert table.columns == fresh.columns and row["rows"] == fresh.count() > 0
        assert table.exceptAll(fresh).count() == 0


def test_view_curves_number_points_by_age(spark, tables):
    curves = {}
    for r in jobs.view_curves(spark, tables).collect():
        curves.setdefault(r["video"], []).append((r["position"], r["days_published"]))
    assert curves
    for points in curves.values():
        points.sort()
        assert [p for p, _ in points] == list(range(1, len(points) + 1))
        assert [d for _, d in points] == sorted(d for _, d in points)


def test_numeric_video_metrics_keep_every_video(spark, tables):
    got = jobs.numeric_video_metrics(spark, tables)
    assert got.count() == jobs.videos_ingest(spark, tables).count()
    assert all(t != "string" for name, t in got.dtypes if name != "video")


def test_estimates_stay_close_at_every_group_size(spark):
    sizes = [1, 2, 3, 10, 499, 501, 1000, 20000]
    df = spark.createDataFrame([(n,) for n in [0, *sizes]], "n int").select(
        "n", F.explode_outer(F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n")))).alias("i")
    )
    outputs = {f"p{p}": (p / 100, F.col("i") * F.col("i")) for p in (0, 20, 50, 80, 100)}
    rows = {r["n"]: r for r in approx_percentiles(df, ["n"], outputs).collect()}
    assert all(rows[0][name] is None for name in outputs)
    for n in sizes:
        values = np.arange(1, n + 1, dtype=float) ** 2
        for name, (p, _) in outputs.items():
            low, high = (np.quantile(values, min(1, max(0, p + d))) for d in (-0.01, 0.01))
            assert low - 1e-6 <= rows[n][name] <= high + 1e-6
