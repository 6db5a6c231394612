"""Audience ranking, top-country bucketing and country names.

A title's rows are ranked subscribed viewers first (true, false, then
unknown), then by views descending, then by country code. The "top
countries" of a title are the codes of its first k rows, so a code may count
twice and fewer than k countries may be named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER = "Other"


def audience_order():
    """Sort keys of the audience ranking, with a final tie-break on the code."""
    return [
        F.col("is_subscribed").desc_nulls_last(),
        F.col("views").desc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
    ]


def rank_audience(audience: DataFrame, k: int | None = None, by: str = "video_title") -> DataFrame:
    """Add ``rank`` (1-based) within each title; with ``k``, keep ranks up to k.

    Filtering on ``row_number() <= k`` lets Spark keep a partial top-k per
    map partition, so a title holding most rows does not reach one task whole.
    """
    w = Window.partitionBy(by).orderBy(*audience_order())
    ranked = audience.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def iso_countries(countries: DataFrame) -> DataFrame:
    """Country names keyed by code, one row per code."""
    return countries.where(F.col("alpha_2").isNotNull()).groupBy("alpha_2").agg(F.min("name").alias("name"))


def with_country_name(df: DataFrame, countries: DataFrame, code: str = "country_code", name: str = "country_name") -> DataFrame:
    """Add the ISO name of each row's code; NULL for a NULL or unknown code."""
    lookup = iso_countries(countries).select(F.col("alpha_2").alias("_code"), F.col("name").alias(name))
    return df.join(lookup, df[code] == lookup["_code"], "left").drop("_code")


def top_country_codes(audience: DataFrame, k: int = 10) -> DataFrame:
    """Distinct (video_title, country_code) among each title's first k rows."""
    top = rank_audience(audience, k)
    return top.where(F.col("country_code").isNotNull()).select("video_title", "country_code").distinct()


def with_country_label(rows: DataFrame, audience: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Add ``country`` to ``rows`` of titles and codes: the ISO name of a title's top codes, ``Other`` for the rest.

    The top codes are those of :func:`top_country_codes` over all of ``audience``.
    """
    top = top_country_codes(audience, k).withColumn("_top", F.lit(True))
    named = with_country_name(rows.join(top, ["video_title", "country_code"], "left"), countries)
    country = F.when(F.col("_top") & F.col("country_name").isNotNull(), F.col("country_name")).otherwise(F.lit(OTHER))
    return named.withColumn("country", country).drop("_top", "country_name")


def bucket_top_countries(audience: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Views per (title, status, country code) with the code's display country.

    Views are summed per code first, so the join with the top list sees one
    row per title, status and code.
    """
    per_code = audience.groupBy("video_title", "is_subscribed", "country_code").agg(F.sum("views").alias("views"))
    labelled = with_country_label(per_code, audience, countries, k)
    return labelled.select("video_title", "is_subscribed", "country_code", "country", "views")


def order_audience(df: DataFrame) -> DataFrame:
    """Rows of each title in chart order: subscriber status, then views, both ascending, then country.

    ``position`` numbers them within the title.
    """
    order = [F.col(c).asc_nulls_last() for c in ("is_subscribed", "views", "country", "country_code")]
    return df.withColumn("position", F.row_number().over(Window.partitionBy("video_title").orderBy(*order)))
