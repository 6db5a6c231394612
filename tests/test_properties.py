"""Generated inputs: Spark expressions against Python's own semantics.

Each property builds one DataFrame of many generated values, so a single
Spark job checks them all.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from channelscope.functions import format_percent, parse_daily_date, round_half_even, title_case_runs
from channelscope.functions.text import display_label_text

_SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@_SETTINGS
@given(values=st.lists(finite, min_size=50, max_size=400))
def test_percent_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [
        (r[0], r[1], r[2])
        for r in df.select("x", format_percent("x", 1), format_percent("x", 2)).collect()
    ]
    for x, one, two in got:
        assert one == f"{x:.1%}"
        assert two == f"{x:.2%}"


@_SETTINGS
@given(values=st.lists(finite, min_size=50, max_size=400))
def test_rounding_matches_tenfold_halves_to_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, r in df.select("x", round_half_even("x", 1)).collect():
        assert r == round(x * 10) / 10


words = st.text(alphabet="abcdefXYZ _'-0123", min_size=0, max_size=20)


@_SETTINGS
@given(values=st.lists(words, min_size=20, max_size=200))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for s, t in df.select("s", title_case_runs("s")).collect():
        assert t == s.title()
        assert display_label_text(s) == s.replace("_", " ").title().replace("Usd", "USD").replace(
            "Percentage", "%"
        ).replace("Average", "Avg.").replace(" Added", "").replace("Click Through Rate", "CTR")


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))
_FORMATS = [
    lambda d: d.isoformat(),
    lambda d: f"{d.year}-{d.month}-{d.day}",
    lambda d: d.strftime("%b ") + f"{d.day}, {d.year}",
    lambda d: d.strftime("%b %d, %Y"),
    lambda d: f"{d.day} " + d.strftime("%b %Y"),
    lambda d: f"{d.day} " + d.strftime("%B %Y"),
    lambda d: f"{d.month}/{d.day}/{d.year}",
    lambda d: f"{d.day} Sept {d.year}" if d.month == 9 else d.isoformat(),
]


@_SETTINGS
@given(values=st.lists(st.tuples(dates, st.integers(0, len(_FORMATS) - 1)), min_size=50, max_size=400))
def test_daily_dates_round_trip(spark, values):
    rows = [(_FORMATS[i](d), d) for d, i in values]
    df = spark.createDataFrame(rows, "s string, d date")
    for s, want, got in df.select("s", "d", parse_daily_date("s")).collect():
        assert got == want, s


def test_infinite_percent(spark):
    df = spark.createDataFrame([(math.inf,), (-math.inf,)], "x double")
    assert [r[0] for r in df.select(format_percent("x", 2)).collect()] == [f"{math.inf:.2%}", f"{-math.inf:.2%}"]
