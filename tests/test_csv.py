"""CSV exports: raw headers bound by name, and text that survives a round trip."""

from __future__ import annotations

import datetime as dt

import pytest

from channelscope.schema import MissingColumnsError
from tests.compare import spark_rows
from channelscope.sources import clean_comments, clean_videos
from channelscope.sources.tables import read_export_csv, read_table, write_export_csv


def test_comment_text_round_trip(spark, data_root, scratch):
    comments = clean_comments(read_table(spark, f"{data_root}/odd", "video_comments"))
    write_export_csv(comments, f"{scratch}/comments")
    back = read_export_csv(spark, f"{scratch}/comments", "video_comments")
    assert back.columns == comments.columns
    assert back.subtract(comments).count() == 0 and comments.subtract(back).count() == 0


def test_text_edge_cases(spark, scratch):
    # Made-up comments for the test: quotes, commas, CRLF, padding, empty and missing text.
    rows = [
        ("c1", "v1", "u1", 'he said "hi",\r\nthen left  ', 1, 0, dt.datetime(2021, 1, 1, 12, 0, 0, 123456)),
        ("c2", "v1", "u2", "", 0, 0, dt.datetime(2021, 1, 2)),
        ("c3", None, "u3", None, 0, 0, dt.datetime(2021, 1, 3)),
        ("c4", "v2", "u4", "  great video  ", 0, 0, dt.datetime(2021, 1, 4)),
        ("c5", "v2", "u5", "多行\nтекст\nहिंदी 😀", 5, 1, dt.datetime(2021, 1, 5)),
    ]
    schema = "comment_id string, vid_id string, user_id string, comments string, like_count bigint, reply_count bigint, date timestamp"
    df = spark.createDataFrame(rows, schema)
    write_export_csv(df, f"{scratch}/c")
    back = read_export_csv(spark, f"{scratch}/c", "video_comments")
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_video_headers_bind_by_name(spark, scratch):
    header = (
        "Video,Video title,Vide­o publish time,Average view duration,Views,Likes,Disl­ikes,Comments added,Shares,"
        "Subscribers gained,Subscribers,RPM (USD),Average per­centage viewed (%),Impressions,"
        "Impressions click-through rate (%),Watch time (hours),Extra col"
    )
    body = [
        "Total,,,0:05:00,100,1,0,1,1,1,1,1.0,1.0,1,1.0,1.0,x",
        'abc,"Title, with comma","May 8, 2020",0:03:25,100,10,NA,5,5,10,3,2.5,40.5,1000,5.0,10.0,y',
    ]
    path = f"{scratch}/videos.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(header + "\n" + "\n".join(body) + "\n")
    raw = read_export_csv(spark, path, "video_totals")
    assert "extra_col" in raw.columns and "dislikes" in raw.columns
    rows = clean_videos(raw).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["video"], row["video_title"], row["video_publish_time"]) == ("abc", "Title, with comma", dt.date(2020, 5, 8))
    assert (row["dislikes"], row["engagement_ratio"], row["views_per_sub_gained"], row["extra_col"]) == (None, None, 10.0, "y")


def test_missing_required_column_is_named(spark, scratch):
    path = f"{scratch}/audience.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Video Title,Country Code,Views\nA,US,3\n")
    with pytest.raises(MissingColumnsError, match="is_subscribed"):
        read_export_csv(spark, path, "audience_splits")


def test_four_csv_exports_load_and_report(spark, data_root, scratch):
    """The four exports written as CSV under their raw header rows give the same tables."""
    from channelscope.plans import video_page
    from channelscope.sources import ChannelTables, clean_audience, clean_comments, clean_videos, current_daily
    from channelscope.sources.tables import DEFAULT_EXPORT_FILES

    src = f"{data_root}/sf0.001"
    headers = {r["file_kind"]: list(r["raw_headers"]) for r in read_table(spark, src, "export_files").collect()}
    for kind, file_name in DEFAULT_EXPORT_FILES.items():
        df = read_table(spark, src, kind)
        if kind == "daily_performance":
            # One hand-made daily file without export bookkeeping.
            df = df.drop("export_id", "extracted_at").dropDuplicates(["external_video_id", "date"])
        write_export_csv(df.toDF(*headers[kind]), f"{scratch}/{file_name}")
    tables = ChannelTables.from_csv_exports(spark, scratch)
    for got, want in (
        (clean_videos(tables.video_totals), clean_videos(read_table(spark, src, "video_totals"))),
        (clean_audience(tables.audience_splits), clean_audience(read_table(spark, src, "audience_splits"))),
        (clean_comments(tables.video_comments), clean_comments(read_table(spark, src, "video_comments"))),
    ):
        assert got.columns == want.columns
        assert spark_rows(got) == spark_rows(want)
    videos = clean_videos(tables.video_totals)
    curves = video_page.view_comparison(current_daily(tables.daily_performance), videos)
    assert curves.count() > 0
