"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. Two permutations make all
coordinates of its signature: one scatters the shingles over a circle, the
other, shifted by one more step for each coordinate, ranks them. Signatures are cut
into bands; documents that share a band are candidates, and a link counts
only after the full shingle sets have been compared.

Large groups of copies stay cheap. Documents with equal sets are one class
from the start. In a band with many members every member is compared with a
few of them; only members that remain apart from the rest of their band are
compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import stored
from channelscope.llm.components import connected_components
from channelscope.llm.words import forget_words, mixed, shingles

BANDS, BAND_ROWS = 25, 5
# A band with up to so many members is compared pair by pair.
SMALL_BAND = 12
# Documents on either side of one block-wise comparison, about.
COMPARED_BLOCK = 256
_BLOCK = 1 << 14


def signature(shingle_hashes: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The smallest rank of the set under each of ``size`` shifts of one permutation of 32-bit numbers."""
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    places = (mixed(shingle_hashes) >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(places), _BLOCK):
        x = places[None, i : i + _BLOCK] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal parts of different bands have different keys."""
    rows = sig.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mixed(key) + rows[:, i]
    return mixed(key).view(np.int64)


def _sketches(documents: DataFrame, n_words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text or "", n_words)
                if len(found):
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found), band_keys(signature(found))))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "bands"]).astype({"doc_id": "Int64"})
        forget_words()

    rows = documents.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_hash binary, bands array<long>"
    )
    return stored(rows, "sketches")


def _confirmed(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, first = a, shingles(text_a, n_words)
                second = shingles(text_b, n_words)
                both = len(first) + len(second) - len(np.union1d(first, second))
                keep.append(100 * both >= percent * (len(first) + len(second) - both))
            yield batch.loc[keep, ["a", "b"]]
        forget_words()

    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def _links_of_outsiders(
    large: DataFrame, links: DataFrame, texts: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Links across components among documents that share a large band.

    ``large`` has the columns ``band`` and ``id``. In each band the documents outside its largest
    component are compared with that whole component and with each other. Both
    sides are dealt out in blocks, so no task holds more than two blocks.
    """
    placed = large.join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("m"), F.count("*").alias("parts"))
    outsiders = stored(
        placed.join(main.where("parts > 1").select("band", F.col("m.component").alias("main")), "band")
        .where("component != main")
        .select("main", "id", "component")
        .distinct(),
        "outsiders",
    )
    mains = outsiders.select("main").distinct()
    insiders = (
        links.select(F.col("component").alias("main"), F.col("node").alias("id"))
        .unionByName(mains.select("main", F.col("main").alias("id")))
        .distinct()
        .join(mains, "main", "left_semi")
        .withColumn("component", F.col("main"))
    )
    everyone = insiders.unionByName(outsiders)
    counts = (
        everyone.groupBy("main")
        .agg(F.count("*").alias("everyone"), F.sum((F.col("component") != F.col("main")).cast("long")).alias("outside"))
        .select(
            "main",
            F.ceil(F.col("everyone") / COMPARED_BLOCK).alias("blocks"),
            F.ceil(F.col("outside") / COMPARED_BLOCK).alias("outer_blocks"),
        )
    )

    keys = ["main", "block", "outer_block"]

    def dealt(side: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (
            side.join(counts, "main")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_count)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
            .join(texts.withColumnRenamed("doc_id", "id"), "id")
            # Aliases give the two sides columns of their own.
            .select(*[F.col(c).alias(c) for c in (*keys, "id", "component", "text")])
        )

    def compare(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        pairs: list[tuple[int, int]] = []
        if len(inner) and len(outer):
            sets = [shingles(t, n_words) for t in inner["text"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            joined = np.concatenate(sets)
            ids, of = inner["id"].to_numpy(), inner["component"].to_numpy()
            for doc_id, component, text in zip(outer["id"], outer["component"], outer["text"], strict=True):
                own = shingles(text, n_words)
                at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
                both = np.add.reduceat((own[at] == joined).astype(np.int64), starts)
                linked = (100 * both >= percent * (sizes + len(own) - both)) & (of != component)
                # One link to each component is enough.
                _, one = np.unique(of[linked], return_index=True)
                pairs += [(doc_id, other) for other in ids[linked][one]]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return (
        dealt(everyone, "block", "blocks", "outer_block", "outer_blocks")
        .groupBy(*keys)
        .cogroup(dealt(outsiders, "outer_block", "outer_blocks", "block", "blocks").groupBy(*keys))
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: one row per row of ``documents`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``n_words``-word shingles have at
    least ``percent`` of their union in common. ``component_id`` is the
    smallest ``doc_id`` that links lead to, ``kept`` marks that document, and
    ``n_shingles`` is the size of the set. A text with fewer words is one
    shingle; null texts and texts without words have none and are linked with
    nothing. A row without ``doc_id`` stands alone and is kept. Of rows that
    repeat a ``doc_id`` all get the same component.
    """
    sketches = _sketches(documents, n_words)
    with_set = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = with_set.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    firsts = with_set.groupBy("set_hash").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    members = firsts.select(
        F.explode("first.bands").alias("band"), F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n")
    )
    sizes = members.groupBy("band").agg(F.count("*").alias("members"))
    shared = stored(members.join(sizes.where("members > 1"), "band"), "bands")

    def alike(a: str, b: str) -> object:
        """Sets whose sizes differ too much cannot be similar enough."""
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    small = shared.where(F.col("members") <= SMALL_BAND).select("band", "id", "n")
    other = small.select("band", F.col("id").alias("id2"), F.col("n").alias("n2"))
    large = shared.where(F.col("members") > SMALL_BAND).select("band", "id", "n")
    member = F.struct("id", "n")
    leaders = large.groupBy("band").agg(
        F.array_distinct(F.array(F.min(member), F.max(member), F.min_by(member, F.hash("id")))).alias("leaders")
    )
    led = large.join(leaders, "band").select("id", "n", F.explode("leaders").alias("leader"))
    candidates = stored(
        small.join(other, "band")
        .where((F.col("id") < F.col("id2")) & alike("n", "n2"))
        .select(*ordered("id", "id2"))
        .unionByName(
            led.where((F.col("id") != F.col("leader.id")) & alike("n", "leader.n")).select(*ordered("id", "leader.id"))
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_bands")),
        "candidates",
    )
    # Only documents that share a band are read again. Each is first compared with the candidate it shares most bands
    # with; what that connects needs no further comparison.
    texts = stored(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
        ),
        "texts",
    )
    sides = candidates.select("a", "b", F.explode(F.array("a", "b")).alias("id"), "shared_bands")
    best = sides.groupBy("id").agg(F.max(F.struct("shared_bands", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    links = connected_components(_confirmed(best, texts, n_words, percent))

    of_a = links.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    of_b = links.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    apart = (
        candidates.join(best, ["a", "b"], "left_anti")
        .join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
        .select("a", "b")
    )
    more = _confirmed(apart, texts, n_words, percent).unionByName(
        _links_of_outsiders(large.select("band", "id"), links, texts, n_words, percent)
    )
    links = connected_components(
        more.unionByName(links.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )

    first_of = classes.join(links, classes["first_id"] == links["node"], "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component_id")
    )
    return sketches.join(first_of, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
