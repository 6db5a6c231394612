"""Division and rounding with the channel's numeric rules.

Ratios follow floating-point conventions rather than SQL's: a non-zero value
divided by zero is an infinity of the value's sign, while 0/0, a missing
operand or any NaN result is NULL. Spark's own ``/`` raises under ANSI mode
and ``try_divide`` turns every zero divisor into NULL, which would change the
medians computed over these ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double.

    x/0 is +Infinity or -Infinity by the sign of x; 0/0, a NULL operand and a
    NaN operand or result are NULL.
    """
    num = _as_column(numerator).cast("double")
    den = _as_column(denominator).cast("double")
    quotient = num / den
    return (
        F.when(num.isNull() | den.isNull() | F.isnan(num) | F.isnan(den), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(_INF)).when(num < 0, F.lit(-_INF)))
        .when(F.isnan(quotient), F.lit(None).cast("double"))
        .otherwise(quotient)
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    """``(value - base) / base`` with the rules of :func:`safe_divide`.

    A negative base flips the sign, as plain arithmetic does.
    """
    v = _as_column(value).cast("double")
    b = _as_column(base).cast("double")
    return safe_divide(v - b, b)


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, halves to even.

    The value is scaled by a power of ten and rounded there, so 0.25 becomes 0.2 and 0.35, whose
    tenfold is 3.5, becomes 0.4. Infinities pass through; NULL and NaN become NULL.
    """
    x = _as_column(c).cast("double")
    scale = F.lit(10.0**digits)
    return F.when(~F.isnan(x), F.rint(x * scale) / scale)


def engagement_ratio(comments: Column | str, shares: Column | str, likes: Column | str, dislikes: Column | str, views: Column | str) -> Column:
    """(comments + shares + likes + dislikes) / views, by the rules of :func:`safe_divide`."""
    total = _as_column(comments) + _as_column(shares) + _as_column(likes) + _as_column(dislikes)
    return safe_divide(total, views)


def views_per_sub_gained(views: Column | str, gained: Column | str) -> Column:
    """views / subscribers gained, by the rules of :func:`safe_divide`."""
    return safe_divide(views, gained)
