"""Benchmark passages in training documents, found with a positional inverted index.

The index lists where each benchmark word occurs in the documents: one
posting per document and position. A passage is looked up from its rarest
words: the posting lists of two of them, moved back by the words' places in
the passage, meet only where the passage may start, and those starts are
compared word by word. Everything is a join, a grouping or a built-in function.

Tables derived from the benchmark are joined without hints. Spark broadcasts
them while they are under its size limit and shuffles by word beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import stored

ANCHORS = 2


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term``, ``doc_id``, ``position``) of all ``terms`` (one column ``term``, distinct)."""
    tokens = documents.where("doc_id is not null").select(
        "doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term")
    )
    return stored(tokens.join(terms, "term").select("term", "doc_id", "position"), "postings")


def passages(items: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """All runs of ``length`` words of ``items`` (``item_id``, ``text``), a shorter text being one run.

    Returns the distinct runs (``passage`` number, ``words``, ``n``) and which items hold them
    (``passage``, ``item_id``).
    """
    words = items.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    runs = words.select("item_id", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (length - 1)))).alias("at"))
    cut = runs.select("item_id", F.slice("w", F.col("at"), F.lit(length)).alias("words"))
    held = cut.select("item_id", "words", F.sha2(F.array_join("words", " "), 256).alias("passage")).distinct()
    held = stored(held, "passages")
    distinct = held.groupBy("passage").agg(F.first("words").alias("words")).withColumn("n", F.size("words"))
    return distinct, held.select("passage", "item_id")


def anchors(index: DataFrame, runs: DataFrame, count: int = ANCHORS) -> DataFrame:
    """The ``count`` rarest words of each run: ``passage``, ``term``, ``offset``, ``rank`` from 1, and how many ``anchors`` the run has.

    Runs with a word that no document has are left out.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    places = runs.select("passage", "n", F.posexplode("words").alias("offset", "term")).join(frequency, "term")
    by_run = Window.partitionBy("passage")
    return (
        places.withColumn("present", F.count("*").over(by_run))
        .where("present = n")
        .withColumn("rank", F.row_number().over(by_run.orderBy("frequency", "offset")))
        .where(F.col("rank") <= count)
        .select("passage", "term", "offset", "rank", F.least("n", F.lit(count)).alias("anchors"))
    )


def phrase_matches(documents: DataFrame, index: DataFrame, runs: DataFrame) -> DataFrame:
    """Where the runs occur word by word: ``doc_id``, ``passage``, ``start`` (from 0) and ``n`` words."""
    chosen = stored(anchors(index, runs), "anchors")
    starts = (
        index.join(chosen, "term")
        .select("doc_id", "passage", (F.col("position") - F.col("offset")).alias("start"), "rank", "anchors")
        .where("start >= 0")
        .groupBy("doc_id", "passage", "start", "anchors")
        # One bit per anchor: a repeated document lists each posting more than once.
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, rank)))").alias("met"))
        .where("met = anchors")
    )
    candidates = stored(starts.select("doc_id", "passage", "start"), "starts")
    texts = documents.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", words_of(F.col("text")).alias("doc_words")
    )
    return (
        candidates.join(runs, "passage")
        .join(texts, "doc_id")
        .where(F.slice("doc_words", F.col("start") + 1, F.col("n")) == F.col("words"))
        .select("doc_id", "passage", "start", "n")
    )


def proximity_matches(index: DataFrame, runs: DataFrame, span: int, count: int = ANCHORS) -> DataFrame:
    """Documents where the ``count`` rarest words of a run stand within ``span`` words, in any order.

    Returns ``doc_id``, ``passage`` and ``position`` of the rarest word.
    """
    chosen = stored(anchors(index, runs, count), "anchors")
    rank = F.row_number().over(Window.partitionBy("passage").orderBy("frequency", "offset"))
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    ranked = chosen.join(frequency, "term").withColumn("rank", rank)
    found = index.join(ranked, "term").select("doc_id", "passage", "position", "rank", "anchors")
    first = found.where("rank = 1").select("doc_id", "passage", F.col("position").alias("at"), "anchors")
    near = found.where("rank > 1").select("doc_id", "passage", "position", "rank")
    return (
        first.join(near, ["doc_id", "passage"], "left")
        .withColumn("rank", F.when(F.abs(F.col("position") - F.col("at")) < span, F.col("rank")))
        .groupBy("doc_id", "passage", "at", "anchors")
        .agg(F.count_distinct("rank").alias("others"))
        .where("others = anchors - 1")
        .select("doc_id", "passage", F.col("at").alias("position"))
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """What each document shares with ``benchmark`` (``item_id``, ``text``).

    One row per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any shared run of ``length`` words), ``items`` (ids of the items
    those runs come from, as text, sorted). An item with fewer words is one run;
    items and documents without words, null texts included, share nothing. A row without ``doc_id``
    has no hits.
    """
    runs, held = passages(benchmark, length)
    index = build_index(documents, stored(runs.select(F.explode("words").alias("term")).distinct(), "terms"))
    matches = stored(phrase_matches(documents, index, runs).distinct(), "matches")
    before = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    hits = (
        matches.select("doc_id", "start", "n")
        .distinct()
        .withColumn("from", F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.lit(0), end - F.col("from"))).alias("n_hit"))
    )
    items = (
        matches.select("doc_id", "passage")
        .distinct()
        .join(held, "passage")
        .where("item_id is not null")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    sizes = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (
        sizes.join(hits, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
