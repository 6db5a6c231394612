"""The daily store, the upsert and the streams: idempotent and restart-safe."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from channelscope.operators.store import DailyStore, merge_export_files
from channelscope.plans import comments as comment_reports
from channelscope.plans import video_page
from channelscope.sources import clean_comments, clean_videos, current_daily
from channelscope.sources.tables import read_table
from channelscope.streaming.comment_stream import comment_totals, start_comment_stream
from channelscope.streaming.daily_stream import start_daily_stream
from channelscope.streaming.first_month_stream import bands_from_curves, current_curves, start_first_month_stream
from tests import rows as R


def _files(raw):
    ids = [r[0] for r in raw.select("export_id", "extracted_at").distinct().orderBy("extracted_at", "export_id").collect()]
    return [raw.where(F.col("export_id") == i) for i in ids]


def _land(parts, landing, start):
    for i, p in enumerate(parts, start=start):
        p.coalesce(1).write.mode("overwrite").parquet(f"{landing}/file={i:05d}")


def _restated_daily(spark):
    # Made-up exports: a later file restates one day of v1 and adds a late row,
    # and a row with an unreadable date is quarantined.
    rows = list(R.DAILY_ROWS)
    rows.append(R.daily("2022-08-31", "v1", "Alpha", 11, export_id=2, extracted_at=R.T2))
    rows.append(R.daily("2021-08-30", "v5", "Alpha", 999, export_id=2, extracted_at=R.T2))
    rows.append(R.daily("2021-02-30", "v5", "Alpha", 1, export_id=2, extracted_at=R.T2))
    return spark.createDataFrame(rows, R.DAILY_COLUMNS)


def test_store_apply_is_idempotent(spark, scratch):
    raw = _restated_daily(spark)
    store = DailyStore(spark, f"{scratch}/store")
    for i, f in enumerate(_files(raw)):
        store.apply(f, i)
    store.apply(_files(raw)[1], 1)
    assert sorted(store.current().collect()) == sorted(current_daily(raw).collect())
    assert store.quarantine().count() == 1


def test_upsert_rerun_is_noop(spark, scratch):
    raw = _restated_daily(spark)
    first = sorted(merge_export_files(spark, raw, f"{scratch}/up").collect())
    again = sorted(merge_export_files(spark, raw, f"{scratch}/up").collect())
    assert first == again == sorted(current_daily(raw).collect())
    day = [r for r in first if r["external_video_id"] == "v1" and r["date"] == dt.date(2022, 8, 31)]
    assert day[0]["views"] == 11


def test_daily_stream_survives_restart(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "daily_performance")
    files = _files(raw)
    half = len(files) // 2
    landing = f"{scratch}/landing"
    _land(files[:half], landing, 0)
    start_daily_stream(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    _land(files[half:], landing, half)
    start_daily_stream(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    got = DailyStore(spark, f"{scratch}/store").compact()
    want = current_daily(raw)
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_first_month_stream_matches_batch(spark, scratch):
    raw = _restated_daily(spark)
    videos = clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))
    files = _files(raw)
    landing = f"{scratch}/landing"
    for i, f in enumerate(files):
        _land([f], landing, i)
        start_first_month_stream(spark, f"{landing}/*", videos, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    curves = current_curves(spark, f"{scratch}/out").select("video", "days_published", "views", "cum_views")
    batch = video_page.view_comparison(current_daily(raw), videos).select("video", "days_published", "views", "cum_views")
    assert sorted(curves.collect()) == sorted(batch.collect())
    v5 = [r for r in curves.collect() if r["video"] == "v5"]
    assert [(r["days_published"], r["cum_views"]) for r in v5] == [(0, 999)]
    bands = sorted(bands_from_curves(current_curves(spark, f"{scratch}/out")).collect())
    assert bands == sorted(video_page.view_benchmark(current_daily(raw), videos).collect())


def test_comment_stream_counts_repeats_once(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "video_comments")
    year = F.date_format("date", "yyyy")
    years = [r[0] for r in raw.select(year).distinct().orderBy(year).collect()]
    parts = [raw.where(year == y) for y in years]
    # Every year's file arrives twice, the second time after a restart.
    landing = f"{scratch}/landing"
    _land(parts, landing, 0)
    start_comment_stream(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(parts, landing, len(parts))
    start_comment_stream(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = comment_totals(spark, f"{scratch}/out")
    want = comment_reports.comment_counts(clean_comments(raw))
    assert sorted(got.collect()) == sorted(want.collect())


def test_first_month_state_keeps_counts_next_to_gaps(spark, scratch):
    # Made-up exports: v1 has a day without a view count, then a later file
    # adds another day, so the state is stored and read back with a gap.
    videos = clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))
    first = [R.daily("2022-08-31", "v1", "Alpha", 10), R.daily("2022-09-01", "v1", "Alpha", None)]
    second = [R.daily("2022-09-02", "v1", "Alpha", 7, export_id=2, extracted_at=R.T2)]
    landing = f"{scratch}/landing"
    for i, rows in enumerate((first, second)):
        _land([spark.createDataFrame(rows, R.DAILY_COLUMNS)], landing, i)
        start_first_month_stream(spark, f"{landing}/*", videos, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted((r["days_published"], r["views"], r["cum_views"]) for r in current_curves(spark, f"{scratch}/out").collect())
    assert got == [(0, 10, 10), (1, None, 10), (2, 7, 17)]


def _many_exports(spark, n):
    """Made-up exports, each with a day of its own and the same day restated."""
    rows = []
    for i in range(1, n + 1):
        at = R.T2 + dt.timedelta(hours=i)
        rows += [R.daily(f"2022-09-{i:02d}", "v1", "Alpha", i, export_id=i, extracted_at=at)]
        rows += [R.daily("2022-08-31", "v1", "Alpha", 100 + i, export_id=i, extracted_at=at)]
    return spark.createDataFrame(rows, R.DAILY_COLUMNS)


def test_upsert_passes_do_not_grow_with_the_number_of_files(spark, scratch):
    jobs = {}
    for n in (2, 14):
        raw = _many_exports(spark, n)
        spark.sparkContext.setJobGroup(f"{scratch}-{n}", "upsert")
        merged = merge_export_files(spark, raw, f"{scratch}/up-{n}")
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{n}"))
        spark.sparkContext.setJobGroup("rest", "")
        assert sorted(merged.collect()) == sorted(current_daily(raw).collect())
        assert DailyStore(spark, f"{scratch}/up-{n}").applied_files().count() == n
    assert jobs[14] <= jobs[2] + 6


def test_files_that_wait_share_a_micro_batch(spark, scratch):
    raw = _many_exports(spark, 4)
    _land(_files(raw), f"{scratch}/landing", 0)
    start_daily_stream(spark, f"{scratch}/landing/*", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    assert [f.name for f in Path(f"{scratch}/ck/commits").iterdir() if f.name.isdigit()] == ["0"]
    assert sorted(DailyStore(spark, f"{scratch}/store").compact().collect()) == sorted(current_daily(raw).collect())


def test_first_month_stream_prefers_more_views_within_a_file(spark, scratch):
    # Made-up export that holds one day twice, under two titles.
    videos = clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))
    raw = spark.createDataFrame([R.daily("2022-08-31", "v1", "Beta", 3), R.daily("2022-08-31", "v1", "Alpha", 8)], R.DAILY_COLUMNS)
    _land([raw, raw], f"{scratch}/landing", 0)
    start_first_month_stream(spark, f"{scratch}/landing/*", videos, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert [(r["days_published"], r["views"]) for r in current_curves(spark, f"{scratch}/out").collect()] == [(0, 8)]
    assert [f.name for f in Path(f"{scratch}/ck/commits").iterdir() if f.name.isdigit()] == ["0"]


def test_first_month_stream_remembers_only_its_snapshot(spark, scratch):
    videos = clean_videos(spark.createDataFrame(R.VIDEO_ROWS, R.VIDEO_COLUMNS))
    # The file extracted last arrives first, so its day must outlive the older one.
    for i, f in enumerate(reversed(_files(_many_exports(spark, 2)))):
        _land([f], f"{scratch}/landing", i)
        start_first_month_stream(spark, f"{scratch}/landing/*", videos, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted((r["days_published"], r["views"]) for r in current_curves(spark, f"{scratch}/out").collect())
    assert got == [(0, 102), (1, 1), (2, 2)]
    assert not Path(f"{scratch}/ck/state").exists()
