"""Ingest of the audience export (views by video, country and subscriber status)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.schema import bind_columns

AUDIENCE_COLUMNS = ("video_title", "external_video_id", "country_code", "is_subscribed", "views", "average_watch_time")


def parse_subscribed(c: str = "is_subscribed"):
    """``true``/``false`` in any case to a boolean; anything else is NULL."""
    text = F.lower(F.col(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def clean_audience(audience_splits: DataFrame) -> DataFrame:
    """One row per distinct export row, with a boolean subscriber flag.

    Country codes are kept verbatim: ``NA`` is Namibia, not a missing value.
    Titles and ids are not trimmed or re-cased.
    """
    rows = bind_columns(audience_splits, "audience_splits").distinct()
    present = [c for c in AUDIENCE_COLUMNS if c in rows.columns]
    extras = [c for c in rows.columns if c not in AUDIENCE_COLUMNS]
    return rows.select(
        *[parse_subscribed().alias(c) if c == "is_subscribed" else F.col(c) for c in present],
        *extras,
    )


def clean_audience_months(audience_months: DataFrame) -> DataFrame:
    """One row per distinct export row, with the month as its first day and a boolean subscriber flag.

    Rows whose month is not a calendar month written ``yyyy-MM`` are left out.
    """
    valid = F.col("month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    first_day = F.when(valid, F.concat("month", F.lit("-01")).try_cast("date"))
    typed = audience_months.distinct().withColumns({"month": first_day, "is_subscribed": parse_subscribed()})
    return typed.where(F.col("month").isNotNull())
