"""Ingest of the daily performance exports.

Daily numbers arrive in many export files. A day usually first appears in
the file after it, may arrive much later (a late row) and may be sent again
with revised numbers (a restatement). The current table keeps, for each
video and day, the row of the most recently extracted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import parse_daily_date
from channelscope.schema import COLUMN_TYPES, bind_columns

DAILY_KEY = ("external_video_id", "date")
DAILY_COLUMNS = tuple(COLUMN_TYPES["daily_performance"])
TIE_BREAK = ("extracted_at", "export_id", "views", "user_subscriptions_added", "user_subscriptions_removed")
_PARSED = "_parsed_date"


def parse_daily(daily_performance: DataFrame) -> DataFrame:
    """Daily rows with ``date`` parsed; rows whose date cannot be read are dropped.

    Every source row is kept otherwise, repeats included.
    """
    rows = bind_columns(daily_performance, "daily_performance")
    parsed = rows.withColumn(_PARSED, parse_daily_date("date")).where(F.col(_PARSED).isNotNull())
    return parsed.select(*[F.col(_PARSED).alias(c) if c == "date" else F.col(c) for c in rows.columns])


def daily_quarantine(daily_performance: DataFrame) -> DataFrame:
    """Source rows, repeats included, whose date text matches no known format."""
    rows = bind_columns(daily_performance, "daily_performance")
    return rows.where(parse_daily_date("date").isNull()).select(
        "export_id",
        "external_video_id",
        "video_title",
        F.col("date").alias("raw_date"),
        "views",
    )


def latest_per_key(parsed: DataFrame, key: tuple[str, ...] = DAILY_KEY) -> DataFrame:
    """For each key, the row of the latest ``extracted_at``, ties to the larger ``export_id``.

    One file may hold different rows for a key; then the larger views decide, after them the
    subscriptions and then the other columns that ``parsed`` has. A report that reads views alone, or
    views and subscriptions, thus gets the numbers of the same row as one that reads everything.
    The ``row_number() <= 1`` filter lets Spark keep a partial top-1 per key on
    the map side before the shuffle.
    """
    first = [c for c in TIE_BREAK if c in parsed.columns]
    rest = [c for c in parsed.columns if c not in key and c not in first]
    order = [F.col(c).desc_nulls_last() for c in (*first, *rest)]
    w = Window.partitionBy(*key).orderBy(*order)
    return parsed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_daily(
    daily_performance: DataFrame | None = None, parsed: DataFrame | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per (video, day): the numbers of the most recent export file.

    ``columns`` names the numbers that a report needs, ``views`` for example; the others are then neither read nor shuffled.
    """
    if parsed is None:
        parsed = parse_daily(daily_performance)
    if columns is not None:
        parsed = parsed.select(*dict.fromkeys([*DAILY_KEY, "extracted_at", "export_id", "views", *columns]))
    return latest_per_key(parsed)
