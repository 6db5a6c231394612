"""Physical plans: no Python in batch reports, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from channelscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    "view_comparison",
    "view_benchmark",
    "kpi_summary",
    "video_deviation",
    "audience_breakdown",
    "top_audience_rows",
    "comment_counts",
    "video_catalog",
    "restated_days",
    "export_schema_check",
    "top_commenters",
    "retention_by_age",
    "comment_activity_by_age",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_batch_reports(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.comment_counts(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema" in plan
    assert "comments:" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    df = jobs.top_audience_rows(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_comment_filter_reaches_the_scan(spark, data_root):
    df = jobs.comments_for_video(spark, f"{data_root}/sf0.001", video_id="abc")
    assert "PushedFilters: [IsNotNull(vid_id), EqualTo(vid_id,abc)]" in _plan(df)


def test_top_commenters_limited_before_the_shuffle(spark, data_root):
    df = jobs.top_commenters(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


@pytest.mark.parametrize("name", ["view_benchmark", "view_comparison"])
def test_first_month_reports_read_only_dates_and_views(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "extracted_at" in plan
    for column in ("video_likes_added", "user_subscriptions_added", "average_watch_time"):
        assert column not in plan
