"""Nearest neighbours with learned partitions.

On a bounded sample of the vectors a neighbour graph is built and cut into
parts of equal size with few links between them. A small classifier learns
which part a vector belongs to. It places every vector in its most
probable part, and sends a query to several of the most probable ones, where
all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import stored

SAMPLE_ROWS = 8_192
PARTS = 32
PROBES = 24
# A part has at least this many of the sample, so small tables have fewer parts.
LEAST_PART = 128
# Vectors on either side of one comparison, about.
BLOCK = 4_096


def neighbour_graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows of each unit vector."""
    k = min(k, len(x) - 1)
    near = np.empty((len(x), k), dtype=np.int64)
    for i in range(0, len(x), 1024):
        likeness = x[i : i + 1024] @ x.T
        likeness[np.arange(len(likeness)), np.arange(i, i + len(likeness))] = -np.inf
        near[i : i + 1024] = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    return near


def cut_graph(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part number for each node: the graph is halved again and again, along its slowest-mixing direction."""
    label = np.zeros(len(near), dtype=np.int64)
    a, b = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    while label.max() + 1 < parts:
        inner = label[a] == label[b]
        u, v = a[inner], b[inner]
        degree = np.bincount(u, minlength=len(near)) + 1.0
        size = np.bincount(label, weights=degree)
        value = rng.standard_normal(len(near))
        for _ in range(80):
            value -= (np.bincount(label, weights=value * degree) / size)[label]
            value = 0.5 * value + 0.5 * (np.bincount(u, weights=value[v], minlength=len(near)) + value) / degree
            value /= np.abs(value).max() + 1e-300
        order = np.lexsort((value, label))
        start = np.searchsorted(label[order], np.arange(label.max() + 1))
        count = np.bincount(label)
        place = np.arange(len(near)) - start[label[order]]
        label[order] = 2 * label[order] + (place >= (count[label[order]] + 1) // 2)
    return label


@dataclass
class PartClassifier:
    """One hidden layer; gives a score per part, higher for likelier ones."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    @classmethod
    def fit(cls, x: np.ndarray, target: np.ndarray, rng: np.random.Generator, hidden: int = 128, epochs: int = 40) -> PartClassifier:
        """``target`` holds the share of each part among a row's neighbours. Adam on cross entropy."""
        p = [
            rng.standard_normal((x.shape[1], hidden)) * (2 / x.shape[1]) ** 0.5,
            np.zeros(hidden),
            rng.standard_normal((hidden, target.shape[1])) * (1 / hidden) ** 0.5,
            np.zeros(target.shape[1]),
        ]
        m, v = [np.zeros_like(w) for w in p], [np.zeros_like(w) for w in p]
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), 256):
                rows = order[i : i + 256]
                step += 1
                h = np.maximum(x[rows] @ p[0] + p[1], 0)
                out = h @ p[2] + p[3]
                out = np.exp(out - out.max(axis=1, keepdims=True))
                error = (out / out.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
                back = (error @ p[2].T) * (h > 0)
                for j, g in enumerate((x[rows].T @ back, back.sum(0), h.T @ error, error.sum(0))):
                    m[j] = 0.9 * m[j] + 0.1 * g
                    v[j] = 0.999 * v[j] + 0.001 * g * g
                    rate = 3e-3 * (1 - epoch / epochs)
                    p[j] -= rate * (m[j] / (1 - 0.9**step)) / (np.sqrt(v[j] / (1 - 0.999**step)) + 1e-8)
        return cls(*p)


def learn_parts(x: np.ndarray, parts: int = PARTS, seed: int = 11) -> PartClassifier | None:
    """The classifier for vectors like the rows of ``x``; None if they are too few to divide."""
    while parts > 1 and len(x) < parts * LEAST_PART:
        parts //= 2
    if parts < 2:
        return None
    rng = np.random.default_rng(seed)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = neighbour_graph(unit)
    label = cut_graph(near, parts, rng)
    around = np.concatenate([np.repeat(label[:, None], 5, axis=1), label[near]], axis=1)
    target = np.stack([(around == p).mean(axis=1) for p in range(label.max() + 1)], axis=1)
    return PartClassifier.fit(unit, target, rng)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector``, its components as bytes, of vectors that have a direction."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch["vec_id"], batch["embedding"], strict=True):
                x = np.array([np.nan] if values is None else values, dtype=np.float64)
                if len(x) and np.isfinite(x).all() and x.any():
                    rows.append((vec_id, (x + 0.0).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "vector"])

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInPandas(convert, "id long, vector binary")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on the column ``id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores are ordered by ``vec_id``. Null and zero vectors, and those with
    null or non-finite components, take no part; vectors of another length than most are left out as well.
    Of rows that repeat a ``vec_id`` with the same vector one counts.

    Equal vectors are searched once: each stands for the ``k + 1`` smallest of its ids.
    """
    usable = _usable(vectors)
    usual = usable.groupBy(F.octet_length("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = stored(usable.where(F.octet_length("vector") == (usual["size"] if usual else 0)).distinct(), "vectors")
    by_vector = Window.partitionBy("vector").orderBy("id")
    copies = usable.withColumn("copy", F.row_number().over(by_vector)).where(F.col("copy") <= k + 1)
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("first"), F.max(is_query).alias("asked")), "distinct")

    total = distinct.count()
    buckets = 1 << 30
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(buckets)) < int(buckets * share)).orderBy("first")
    rows = [r["vector"] for r in sample.select("vector").collect()]
    model = learn_parts(_matrix(pd.Series(rows))) if rows else None

    def likely(vectors: pd.Series, count: int) -> np.ndarray:
        if model is None or not len(vectors):
            return np.zeros((len(vectors), 1), dtype=np.int64)
        x = _matrix(vectors)
        scores = model.scores(x / np.linalg.norm(x, axis=1, keepdims=True))
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]

    @F.pandas_udf("long")
    def own_part(vectors: pd.Series) -> pd.Series:
        return pd.Series(likely(vectors, 1)[:, 0])

    @F.pandas_udf("array<long>")
    def likely_parts(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(likely(vectors, probes)))

    placed = stored(distinct.select("first", "vector", own_part("vector").alias("part")), "placed")
    asked = stored(distinct.where("asked").select("first", "vector", F.explode(likely_parts("vector")).alias("part")), "queries")
    blocks = (
        placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "part")
    )
    keys = ["part", "block", "query_block"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(F.broadcast(blocks), "part")
            .withColumn(own, F.pmod(F.xxhash64("first"), F.col(own + "s")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1)))
            .select(*[F.col(c).alias(c) for c in (*keys, "first", "vector")])
        )

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, x = candidates["first"].to_numpy(), _matrix(candidates["vector"])
            norms = np.sqrt((x * x).sum(axis=1))
            unit = x / norms[:, None]
            for query_id, q in zip(queries["first"], _matrix(queries["vector"]), strict=True):
                rough = unit @ q
                # All that could tie with the last one wanted are measured the same way.
                last = np.partition(rough, -(k + 1))[-(k + 1)] if len(rough) > k + 1 else -np.inf
                close = np.flatnonzero(rough >= last - 1e-9 * abs(last))
                score = (x[close] * q).sum(axis=1) / (norms[close] * np.sqrt((q * q).sum()))
                best = np.lexsort((ids[close], -score))[: k + 1]
                found.append(pd.DataFrame({"query": query_id, "first": ids[close][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "first": [], "score": []})

    pairs = (
        dealt(placed, "block", "query_block")
        .groupBy(*keys)
        .cogroup(dealt(asked, "query_block", "block").groupBy(*keys))
        .applyInPandas(compare, "query long, first long, score double")
    )
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = pairs.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1).drop("n")

    firsts = distinct.select("first", "vector")
    named = copies.join(firsts, "vector").select("first", F.col("id").alias("vec_id"))
    queries = usable.where(is_query).join(firsts, "vector").select(F.col("first").alias("query"), F.col("id").alias("query_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.join(named, "first")
        .join(queries, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
