"""Text expressions: header names, display labels and formatted values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

THUMBNAIL_PREFIX = "https://i.ytimg.com/vi/"
THUMBNAIL_SUFFIX = "/hqdefault.jpg"

# Header renaming rules per export kind: ordered literal replacements applied
# after lower-casing.
HEADER_RULES: dict[str, tuple[tuple[str, str], ...]] = {
    "video_totals": (
        (" (%)", ""),
        (" ", "_"),
        ("(", "in_"),
        (")", ""),
        ("-", "_"),
        ("\u00ad", ""),
    ),
    "audience_splits": ((" ", "_"),),
    "daily_performance": ((" ", "_"),),
    "video_comments": (("vidid", "vid_id"),),
}

# Display-label replacements, applied in order after title-casing.
LABEL_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("Usd", "USD"),
    ("Percentage", "%"),
    ("Average", "Avg."),
    (" Added", ""),
    ("Click Through Rate", "CTR"),
)

# Splits text at every boundary between a run of letters and anything else.
_LETTER_RUN_BOUNDARY = r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})"
_LETTER_RUN = re.compile(r"[^\W\d_]+")


# A letter or digit, and the letters, digits and combining marks after it.
_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thumbnail_url(video: Column | str) -> Column:
    """Link to a video's high-quality thumbnail image."""
    return F.concat(F.lit(THUMBNAIL_PREFIX), _as_column(video), F.lit(THUMBNAIL_SUFFIX))


def normalize_header_text(raw: str, kind: str) -> str:
    """Column name of a raw export header by the renaming rules of ``kind``."""
    name = raw.lower()
    for old, new in HEADER_RULES[kind]:
        name = name.replace(old, new)
    return name


def normalize_header(raw: Column | str, kind: Column | str) -> Column:
    """Column form of :func:`normalize_header_text`; NULL for an unknown kind."""
    raw_c, kind_c = _as_column(raw), _as_column(kind)
    result = None
    for k, rules in HEADER_RULES.items():
        name = F.lower(raw_c)
        for old, new in rules:
            name = F.replace(name, F.lit(old), F.lit(new))
        result = F.when(kind_c == k, name) if result is None else result.when(kind_c == k, name)
    return result


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    parts = F.split(F.lower(_as_column(c)), _LETTER_RUN_BOUNDARY)
    return F.array_join(
        F.transform(parts, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))),
        "",
    )


def display_label(column_name: Column | str) -> Column:
    """Dashboard label of a column name, e.g. ``rpm_in_usd`` -> ``Rpm In USD``."""
    label = title_case_runs(F.replace(_as_column(column_name), F.lit("_"), F.lit(" ")))
    for old, new in LABEL_REPLACEMENTS:
        label = F.replace(label, F.lit(old), F.lit(new))
    return label


def display_label_text(column_name: str) -> str:
    """Python form of :func:`display_label`, for renaming DataFrame columns."""
    spaced = column_name.replace("_", " ")
    label = _LETTER_RUN.sub(lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), spaced.lower())
    for old, new in LABEL_REPLACEMENTS:
        label = label.replace(old, new)
    return label


def format_percent(c: Column | str, digits: int) -> Column:
    """``c * 100`` with ``digits`` decimals and a ``%`` sign.

    Ties on the exact binary value round to even, with no digit grouping;
    infinities print as ``inf%`` and ``-inf%``; NULL and NaN stay NULL.
    """
    pct = _as_column(c).cast("double") * 100
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.concat(F.call_function("format_number", pct, F.lit(pattern)), F.lit("%"))
    return (
        F.when(F.isnull(pct) | F.isnan(pct), F.lit(None).cast("string"))
        .when(pct == float("inf"), F.lit("inf%"))
        .when(pct == float("-inf"), F.lit("-inf%"))
        .otherwise(text)
    )


def sign_class(c: Column | str) -> Column:
    """``negative`` below zero, ``positive`` above; NULL for zero, NULL and NaN."""
    x = _as_column(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("string")).when(x < 0, F.lit("negative")).when(
        x > 0, F.lit("positive")
    )


def fixed_country_bucket(code: Column | str) -> Column:
    """Three fixed audience buckets: US -> USA, IN -> India, anything else -> Other."""
    x = _as_column(code)
    return F.when(x == "US", F.lit("USA")).when(x == "IN", F.lit("India")).otherwise(F.lit("Other"))


def distinct_words(text: Column | str) -> Column:
    """The different words of a text in lower case; case, punctuation and emoji make no difference."""
    found = F.regexp_extract_all(_as_column(text), F.lit(_WORD), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))
