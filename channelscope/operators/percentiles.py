"""Grouped percentiles, exact or estimated.

Exact percentiles interpolate linearly at rank p*(n-1) over the non-null
values, as NumPy's default does. Values are first counted per
(group, value), which spreads a hot group over many tasks and shrinks the
data to one row per distinct value. The counts are then summed over narrow
ranges of values, and running sums over a group's ranges tell in which of them
each wanted rank lies. Only the values of those ranges are sorted, each range
in its own task and counted on from the ranges below it, so no task ever sorts a group's values.
:func:`approx_percentiles` takes a sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNT = "_count"

# Ranges that values are counted in, per factor of e between them.
_RANGES_PER_FACTOR_E = 512

# Steps of the evenly spaced quantiles that a sketch is asked for.
_STEPS = 500


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weights: dict[str, Column] | None = None) -> DataFrame:
    """Rows per (keys, value); with ``weights``, one count per named condition."""
    if weights is None:
        aggs = [F.count(F.lit(1)).alias(_COUNT)]
    else:
        aggs = [F.count(F.when(cond, 1)).alias(name) for name, cond in weights.items()]
    return df.groupBy(*keys, value).agg(*aggs)


def value_range(value: Column) -> Column:
    """Number of the range that ``value`` lies in; larger values never lie in a lower range.

    A range covers values that differ by a fifth of a percent, so a group has a few
    thousand ranges, of either sign. Zero, the infinities and NaN have ranges of their own; NULL has none.
    """
    x = value.cast("double")
    size = F.abs(x)
    # The smallest positive double has the logarithm -744.4.
    steps = F.floor((F.ln(size) + 745) * _RANGES_PER_FACTOR_E)
    signed = F.when(x > 0, steps).otherwise(-steps)
    limit = F.lit(1 << 40)
    return (
        F.when(F.isnan(x), limit + 1)
        .when(size == float("inf"), F.when(x > 0, limit).otherwise(-limit))
        .when(x == 0, F.lit(0))
        .otherwise(signed)
    )


def _in_ranges(counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """``counts`` with the range of each value; a count is 0 where the value is NULL."""
    held = F.col(value).isNotNull()
    return counts.select(
        *keys,
        F.col(value).alias("_value"),
        value_range(F.col(value)).alias("_range"),
        *[F.when(held, F.col(w)).otherwise(0).alias(f"_n{w}") for w in weights],
    )


def _range_offsets(present: DataFrame, keys: Sequence[str], weights: Sequence[str], sums: Sequence[Column] = ()) -> DataFrame:
    """One row per group and range: the counts in it, ``_below`` it and in the ``_total`` group, and other ``sums``."""
    group = Window.partitionBy(*keys)
    below = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = present.groupBy(*keys, "_range").agg(*[F.sum(f"_n{w}").alias(f"_n{w}") for w in weights], *sums)
    return ranges.select(
        "*",
        F.row_number().over(group.orderBy("_range")).alias("_place"),
        *[F.coalesce(F.sum(f"_n{w}").over(below), F.lit(0)).alias(f"_below{w}") for w in weights],
        *[F.sum(f"_n{w}").over(group).alias(f"_total{w}") for w in weights],
    )


def _counted_on(present: DataFrame, ranges: DataFrame, keys: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """The values of ``ranges`` with ``_upto``: how many values of their group are not larger."""
    names = {c: f"_key{i}" for i, c in enumerate([*keys, "_range"])}
    chosen = ranges.drop("_place", *[f"_n{w}" for w in weights]).withColumnsRenamed(names)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(k)) for c, k in names.items()])
    upto = Window.partitionBy(*names.values()).orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = chosen.join(present, same)
    return counted.select("*", *[(F.col(f"_below{w}") + F.sum(f"_n{w}").over(upto)).alias(f"_upto{w}") for w in weights]).drop(
        *names.values()
    )


def percentiles_of_counts(
    counts: DataFrame, keys: Sequence[str], value: str, outputs: dict[str, tuple[float, str]], mean: str | None = None
) -> DataFrame:
    """One row per group with a percentile for each of ``outputs``: name to (share, count column).

    ``counts`` has at most one row per group and value. NULL values are skipped; a group without values has
    NULL percentiles. ``mean`` names an optional column with the exact mean by the first count.
    """
    weights = list(dict.fromkeys(w for _, w in outputs.values()))
    present = _in_ranges(counts, keys, value, weights)
    sums = [] if mean is None else [F.sum(F.col("_value") * F.col(f"_n{weights[0]}")).alias("_sum")]
    ranges = _range_offsets(present, keys, weights, sums)
    if mean is not None:
        ranges = ranges.withColumn("_sum", F.sum("_sum").over(Window.partitionBy(*keys)))

    # Ranges that hold a wanted rank; the first range stays for groups without any.
    wanted = F.col("_place") == 1
    ranks = {}
    for name, (p, w) in outputs.items():
        position = F.lit(float(p)) * (F.col(f"_total{w}") - 1)
        ranks[name] = (F.floor(position), F.ceil(position))
        for rank in ranks[name]:
            wanted = wanted | ((F.col(f"_below{w}") <= rank) & (rank < F.col(f"_below{w}") + F.col(f"_n{w}")))
    values = _counted_on(present, ranges.where(wanted), keys, weights)

    picks = []
    for name, (_, w) in outputs.items():
        last = F.col(f"_upto{w}") - 1
        for side, rank in zip(("lo", "hi"), ranks[name], strict=True):
            here = (last - F.col(f"_n{w}") < rank) & (rank <= last)
            picks.append(F.max(F.when(here, F.col("_value").cast("double"))).alias(f"_{side}_{name}"))
    totals = [F.max(f"_total{w}").alias(f"_total{w}") for w in weights]
    if mean is not None:
        size = F.nullif(F.max(f"_total{weights[0]}"), F.lit(0))
        totals.append((F.max("_sum").cast("double") / size).alias(mean))
    grouped = values.groupBy(*keys).agg(*picks, *totals)
    return grouped.select(
        *keys,
        *([] if mean is None else [mean]),
        *[
            _interpolate(F.col(f"_lo_{n}"), F.col(f"_hi_{n}"), F.lit(float(p)) * (F.col(f"_total{w}") - 1)).alias(n)
            for n, (p, w) in outputs.items()
        ],
    )


def mean_ranks(counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """The rank from 1 of every value in its group, by each of the count columns ``weights``.

    ``counts`` has at most one row per group and value. Equal values share the mean of their ranks. Rows with a
    NULL value drop out; each column of ``weights`` is replaced by the rank.
    """
    held = counts.where(F.col(value).isNotNull())
    present = _in_ranges(held, keys, value, weights)
    values = _counted_on(present, _range_offsets(present, keys, weights), keys, weights)
    return values.select(
        *keys, F.col("_value").alias(value), *[(F.col(f"_upto{w}") - (F.col(f"_n{w}") - 1) / 2).alias(w) for w in weights]
    )


def _interpolate(lo_value: Column, hi_value: Column, position: Column) -> Column:
    lo, hi = F.floor(position), F.ceil(position)
    return F.when(lo == hi, lo_value).otherwise((hi - position) * lo_value + (position - lo) * hi_value)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, outputs: dict[str, float], mean: str | None = None
) -> DataFrame:
    """One row per group: an exact percentile column per ``outputs`` entry.

    ``outputs`` maps output names to percentages in [0, 1]. NULL values are
    skipped; a group whose values are all NULL still appears, with NULL
    percentiles. ``mean`` names an optional exact mean column.
    """
    wanted = {name: (p, _COUNT) for name, p in outputs.items()}
    return percentiles_of_counts(value_counts(df, keys, value), keys, value, wanted, mean)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    outputs: dict[str, tuple[float, Column]],
    extra: Sequence[Column] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group: an estimated percentile column per ``outputs`` entry, after the ``extra`` aggregates.

    ``outputs`` maps output names to a percentage in [0, 1] and the values it is taken of;
    NULL values are skipped. One sketch of bounded size gives evenly spaced
    quantiles of a group, and the two next to the wanted rank are interpolated.
    """
    steps = [i / _STEPS for i in range(_STEPS + 1)]
    aggs = []
    for name, (_, values) in outputs.items():
        aggs.append(F.percentile_approx(values.cast("double"), steps, accuracy).alias(f"_sketch_{name}"))
        aggs.append(F.count(values).alias(f"_size_{name}"))
    grouped = df.groupBy(*keys).agg(*extra, *aggs)

    def estimate(name: str, p: float) -> Column:
        size = F.col(f"_size_{name}")
        position = F.lit(float(p)) * (size - 1)

        def at(rank: Column) -> Column:
            step = F.round(_STEPS * F.try_divide(rank + F.lit(0.5), size)).cast("int")
            return F.get(F.col(f"_sketch_{name}"), step)

        return _interpolate(at(F.floor(position)), at(F.ceil(position)), position).alias(name)

    inner = [c for c in grouped.columns if not c.startswith(("_sketch_", "_size_"))]
    return grouped.select(*inner, *[estimate(n, p) for n, (p, _) in outputs.items()])
