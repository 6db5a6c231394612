"""Positions in a global order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Here rows are numbered within each value of the leading sort
columns, and the rows of all earlier values are added. Only the counts, one row
per leading value, are summed in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, lead: dict[str, str], then: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the order of ``lead``, then ``then``; together a total order.

    ``lead`` maps the leading sort columns to ``asc`` or ``desc``; NULLs come last either way.
    """
    order = [F.col(c).desc_nulls_last() if way == "desc" else F.col(c).asc_nulls_last() for c, way in lead.items()]
    counts = df.groupBy(*lead).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(c).alias(f"_{c}") for c in lead], F.coalesce(earlier, F.lit(0)).alias("_offset"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in lead])
    numbered = df.withColumn("_local", F.row_number().over(Window.partitionBy(*lead).orderBy(*then)))
    return numbered.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
