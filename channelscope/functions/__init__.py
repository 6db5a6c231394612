"""Column expressions shared by the ingest steps and the reports.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from channelscope.functions.arithmetic import (
    engagement_ratio,
    relative_change,
    round_half_even,
    safe_divide,
    views_per_sub_gained,
)
from channelscope.functions.dates import (
    DAILY_DATE_FORMATS,
    PUBLISH_DATE_FORMAT,
    days_between,
    duration_seconds,
    months_before,
    parse_daily_date,
    parse_publish_date,
)
from channelscope.functions.text import (
    display_label,
    display_label_text,
    distinct_words,
    fixed_country_bucket,
    format_percent,
    normalize_header,
    normalize_header_text,
    sign_class,
    thumbnail_url,
    title_case_runs,
)

__all__ = [
    "DAILY_DATE_FORMATS",
    "PUBLISH_DATE_FORMAT",
    "days_between",
    "display_label",
    "display_label_text",
    "distinct_words",
    "duration_seconds",
    "engagement_ratio",
    "fixed_country_bucket",
    "format_percent",
    "months_before",
    "normalize_header",
    "normalize_header_text",
    "parse_daily_date",
    "parse_publish_date",
    "relative_change",
    "round_half_even",
    "safe_divide",
    "sign_class",
    "thumbnail_url",
    "title_case_runs",
    "views_per_sub_gained",
]
