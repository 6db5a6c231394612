"""Readers and ingest steps for the channel's exports."""

from channelscope.sources.audience import clean_audience, clean_audience_months
from channelscope.sources.comments import clean_comments
from channelscope.sources.daily import current_daily, daily_quarantine, parse_daily
from channelscope.sources.tables import (
    ChannelTables,
    read_export_csv,
    scan_audience,
    scan_comments,
    scan_daily,
    scan_videos,
    write_export_csv,
)
from channelscope.sources.videos import clean_videos, tag_videos, videos_quarantine

__all__ = [
    "ChannelTables",
    "clean_audience",
    "clean_audience_months",
    "clean_comments",
    "clean_videos",
    "current_daily",
    "daily_quarantine",
    "parse_daily",
    "read_export_csv",
    "scan_audience",
    "scan_comments",
    "scan_daily",
    "scan_videos",
    "tag_videos",
    "videos_quarantine",
    "write_export_csv",
]
