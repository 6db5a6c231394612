"""Reports follow their tables: a new call reads what the files hold now."""

from __future__ import annotations

import shutil

import pytest

from channelscope import jobs

TABLES = ("video_totals", "audience_splits", "daily_performance", "country_codes")
REPORTS = ("kpi_summary", "video_catalog", "view_comparison", "audience_breakdown", "daily_upsert")


@pytest.mark.parametrize("name", REPORTS)
def test_report_reads_replaced_tables(spark, data_root, scratch, name):
    def put(size: str) -> None:
        for t in TABLES:
            shutil.copyfile(f"{data_root}/{size}/{t}.parquet", f"{scratch}/{t}.parquet")
        spark.catalog.refreshByPath(scratch)

    report = getattr(jobs, name)
    put("odd")
    report(spark, scratch).count()
    put("sf0.001")
    got = sorted(map(str, report(spark, scratch).collect()))
    assert got == sorted(map(str, report(spark, f"{data_root}/sf0.001").collect()))
