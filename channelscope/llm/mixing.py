"""Mixing the sources of a corpus to target shares.

The words of every source are counted, its share of the mix gives a rate of repetition, and each
document is taken as often as the whole part of that rate says, plus once more
with a chance equal to the fraction. The draw is a hash of the document, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ranked, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
_DRAWS = 1 << 53


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words that the mix should take of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. In order of their names, null last,
    sources get the ``weights`` in turn and share the size of the whole corpus. No source gives more than
    ``most`` times its size; what is left over goes to the others by weight.
    """
    named = sizes.select(F.lit(0).alias("tree"), F.col("source").isNull().alias("unnamed"), "source", "source_size")
    turn = (F.col("at") % len(weights)).cast("int")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    sources = ranked(named, ["unnamed", "source"]).select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("ceiling")
    )
    sources = stored(sources, "source-sizes")
    # A source is full once its weight's part exceeds its ceiling. Each round shares out anew what full
    # sources leave, which can only fill more of them.
    part, full = 0.0, -1
    while True:
        filled = F.col("ceiling") <= F.col("weight") * part
        now = sources.agg(
            F.count_if(filled).alias("full"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(filled, F.col("ceiling")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~filled, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        part, full = max(0.0, now["total"] - now["given"]) / now["open"], now["full"]
    return sources.select("source", "source_size", F.least("ceiling", F.col("weight") * part).alias("target"))


def repetitions(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``document`` (all its columns), ``size``, ``source_size``, ``target``, ``copies``.

    ``documents`` has ``doc_id``, ``source`` and ``text``. A size is a number of words; a null text has
    none, and documents without a source form a source of their own. ``copies`` is the source's target divided by its
    size, rounded down or up by a draw from ``seed``, the id and the text, so repeated rows are drawn alike. See
    :func:`source_targets` for the targets. An empty table gives no rows.
    """
    rows = documents.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"))
    sizes = rows.groupBy(F.col("document.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "document.doc_id", "document.text"), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = rows.join(targets, F.col("document.source").eqNullSafe(F.col("source")))
    return joined.select("document", "size", "source_size", "target", copies.alias("copies"))


def mixed(repeated: DataFrame) -> DataFrame:
    """The mix itself: every document of :func:`repetitions` as many times as its ``copies``."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return repeated.select("document", times.alias("time")).select("document.*")
