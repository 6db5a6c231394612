"""Date and duration parsing for the export files.

Malformed values become NULL so that the ingest steps can quarantine the
rows that carry them instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publish dates in the per-video export, e.g. "May 8, 2020" or "May 08, 2020".
PUBLISH_DATE_FORMAT = "MMM d, yyyy"

# Formats seen in the daily exports, tried in this order; the first that
# parses wins. Month-first comes before any day-first reading.
DAILY_DATE_FORMATS = (
    "yyyy-M-d",
    "MMM d, yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "M/d/yyyy",
)

# "Sept" is a common abbreviation of September that Spark's "MMM" rejects.
_SEPT = r"\bSept\b"

_DURATION = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_publish_date(c: Column | str) -> Column:
    """Parse ``MMM d, yyyy`` (one- or two-digit day) to a date, else NULL."""
    return F.try_to_date(_as_column(c), PUBLISH_DATE_FORMAT)


# Shape of the text each daily format can match. Trying a format only on text
# of its shape avoids a failed parse, which is far costlier than a regex test.
_FORMAT_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "MMM d, yyyy": r"^[A-Za-z]{3,4} [0-9]{1,2}, [0-9]{4}$",
    "d MMM yyyy": r"^[0-9]{1,2} [A-Za-z]{3,4} [0-9]{4}$",
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]{3,} [0-9]{4}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def parse_daily_date(c: Column | str, formats: tuple[str, ...] = DAILY_DATE_FORMATS) -> Column:
    """Parse a daily-export date written in any of ``formats``.

    The first format that parses wins. The whole text must match and name a
    real calendar day ("2022-02-30" does not); otherwise the result is NULL.
    """
    raw = _as_column(c)
    text = F.when(raw.contains("Sept"), F.regexp_replace(raw, _SEPT, "Sep")).otherwise(raw)
    attempts = []
    for f in formats:
        shape = _FORMAT_SHAPES.get(f)
        parsed = F.try_to_date(text, f)
        attempts.append(parsed if shape is None else F.when(text.rlike(shape), parsed))
    return F.coalesce(*attempts)


def duration_seconds(c: Column | str) -> Column:
    """Seconds in an ``H:MM:SS`` duration; NULL when missing or malformed.

    Exactly three fields are required, with hours 0-23 and minutes and
    seconds 0-59 ("24:00:00" and "3:25" are malformed).
    """
    text = _as_column(c)
    parts = [F.regexp_extract(text, _DURATION, i).try_cast("bigint") for i in (1, 2, 3)]
    h, m, s = parts
    valid = text.rlike(_DURATION) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, h * 3600 + m * 60 + s)


def months_before(c: Column | str, months: int) -> Column:
    """The date ``months`` calendar months earlier, clamped to the month end."""
    return F.add_months(_as_column(c), -months)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when ``later`` is before."""
    return F.datediff(_as_column(later), _as_column(earlier))
