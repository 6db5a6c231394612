"""Column rules of the four channel exports.

Each export is bound to its columns by name, never by position: the known
columns are cast to their types, unknown columns pass through unchanged and
a missing required column fails the load with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from channelscope.functions.text import normalize_header_text

# Required columns of each export kind, in the order the cleaned tables use.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "video_totals": (
        "video",
        "video_title",
        "video_publish_time",
        "average_view_duration",
        "views",
        "likes",
        "dislikes",
        "comments_added",
        "shares",
        "subscribers_gained",
        "subscribers",
        "rpm_in_usd",
        "average_percentage_viewed",
        "impressions",
        "impressions_click_through_rate",
    ),
    "audience_splits": ("video_title", "country_code", "is_subscribed", "views"),
    "daily_performance": ("date", "external_video_id", "video_title", "views"),
    "video_comments": ("vid_id",),
}

# Types of every column the jobs know by name. Publish times, durations and
# daily dates stay text here; the ingest steps parse them.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "video_totals": {
        "video": "string",
        "video_title": "string",
        "video_publish_time": "string",
        "average_view_duration": "string",
        "views": "bigint",
        "likes": "bigint",
        "dislikes": "bigint",
        "comments_added": "bigint",
        "shares": "bigint",
        "subscribers_gained": "bigint",
        "subscribers": "bigint",
        "rpm_in_usd": "double",
        "average_percentage_viewed": "double",
        "impressions": "bigint",
        "impressions_click_through_rate": "double",
        "watch_time_in_hours": "double",
    },
    "audience_splits": {
        "video_title": "string",
        "external_video_id": "string",
        "country_code": "string",
        "is_subscribed": "string",
        "views": "bigint",
        "average_watch_time": "double",
    },
    "daily_performance": {
        "date": "string",
        "external_video_id": "string",
        "video_title": "string",
        "views": "bigint",
        "video_likes_added": "bigint",
        "video_dislikes_added": "bigint",
        "user_subscriptions_added": "bigint",
        "user_subscriptions_removed": "bigint",
        "average_view_percentage": "double",
        "average_watch_time": "double",
        "user_comments_added": "bigint",
        "export_id": "bigint",
        "extracted_at": "timestamp",
    },
    "video_comments": {
        "comment_id": "string",
        "vid_id": "string",
        "user_id": "string",
        "comments": "string",
        "like_count": "bigint",
        "reply_count": "bigint",
        "date": "timestamp",
    },
}

# The numeric columns of the cleaned per-video table, in table order.
VIDEO_NUMERIC_COLUMNS: tuple[str, ...] = (
    "views",
    "likes",
    "dislikes",
    "comments_added",
    "shares",
    "subscribers_gained",
    "subscribers",
    "rpm_in_usd",
    "average_percentage_viewed",
    "impressions",
    "impressions_click_through_rate",
    "watch_time_in_hours",
    "average_duration_in_sec",
    "engagement_ratio",
    "views_per_sub_gained",
)

# The ten headline metrics of the dashboard, in display order.
HEADLINE_METRICS: tuple[str, ...] = (
    "views",
    "likes",
    "subscribers",
    "shares",
    "comments_added",
    "rpm_in_usd",
    "average_percentage_viewed",
    "average_duration_in_sec",
    "engagement_ratio",
    "views_per_sub_gained",
)

# Columns that record which export file a row came from.
BOOKKEEPING_COLUMNS: dict[str, tuple[str, ...]] = {"daily_performance": ("export_id", "extracted_at")}

# Text that means "no value" in a numeric column of a CSV export.
NUMERIC_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")


class MissingColumnsError(ValueError):
    """An export lacks columns that its jobs need."""

    def __init__(self, kind: str, missing: list[str]):
        self.kind = kind
        self.missing = missing
        super().__init__(f"{kind} export is missing required columns: {', '.join(missing)}")


def check_required(df: DataFrame, kind: str) -> None:
    """Raise :class:`MissingColumnsError` naming every required column ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS[kind] if c not in present]
    if missing:
        raise MissingColumnsError(kind, missing)


def bind_columns(df: DataFrame, kind: str, extra_types: dict[str, str] | None = None) -> DataFrame:
    """Select the known columns of ``kind`` by name, typed, then the rest as they are.

    Text in numeric columns that cannot be read as a number becomes NULL.
    """
    check_required(df, kind)
    types = dict(COLUMN_TYPES[kind])
    types.update(extra_types or {})
    known = [c for c in types if c in df.columns]
    others = [c for c in df.columns if c not in types]
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c in known:
        target = types[c]
        col = F.col(c)
        if fields[c] == target:
            out.append(col)
        elif fields[c] == "string" and target in ("bigint", "double", "int"):
            cleaned = F.when(F.trim(col).isin(*NUMERIC_NULL_TOKENS), None).otherwise(F.trim(col))
            out.append(cleaned.try_cast(target).alias(c))
        else:
            out.append(col.try_cast(target).alias(c))
    # Export bookkeeping that a single hand-made file may lack: every row then
    # belongs to one unnamed file.
    for c in BOOKKEEPING_COLUMNS.get(kind, ()):
        if c not in df.columns:
            out.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*out, *[F.col(c) for c in others])


def normalize_headers(df: DataFrame, kind: str) -> DataFrame:
    """Rename every column of a raw export by the renaming rules of ``kind``."""
    return df.toDF(*[normalize_header_text(c, kind) for c in df.columns])


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns of ``df``, in order."""
    return df.select(*[f"`{f.name}`" for f in df.schema.fields if isinstance(f.dataType, NumericType)])
