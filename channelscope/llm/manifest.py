"""A Merkle manifest of a data set: one root digest for all rows, and proofs for single rows.

Every row has a digest, its leaf. The leaves of a group stand in order of their key, and every
``FANOUT`` neighbours become the digest of their joined digests, level by level,
until one is left: the group's subroot. The subroots, in order of their groups, become the root in
the same way. What is stored are records from a digest to its children.

Proofs are found by descent from the root. On every level a digit of the row's rank selects a
child, and the digests of the others are collected. Rows whose ranks begin alike
travel as one request until they part, so no task gets all requests for the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ranked, stored

FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, lowest first, and the last node of each tree with the ``depth`` below it.

    A level has a row per run of neighbours: ``tree``, ``at``, ``width``, ``digest`` and its ``members`` with all their columns.
    """
    levels: list[DataFrame] = []
    tops: list[DataFrame] = []
    while True:
        tops.append(nodes.where("width = 1").select("tree", "digest", F.lit(len(levels)).alias("depth")))
        several = nodes.where("width > 1")
        if several.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        place, width = F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("width") / FANOUT).alias("width")
        member = F.struct("at", *[c for c in nodes.columns if c not in ("tree", "at", "width")])
        runs = several.groupBy("tree", place, width).agg(F.sort_array(F.collect_list(member)).alias("members"))
        levels.append(stored(runs.withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256)), "manifest-level"))
        nodes = levels[-1].select("tree", "at", "width", "digest")


@dataclass
class Manifest:
    """A built manifest: its leaves, groups and root, and the levels of the group trees and of the tree above them."""

    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    upper_levels: list[DataFrame]
    root: DataFrame

    def records(self) -> DataFrame:
        """The ``children`` of every inner ``digest``; equal parts of the data share a record."""
        none = self.root.where("false").select("digest", F.array("digest").alias("children"))
        levels = [level.select("digest", F.col("members.digest").alias("children")) for level in self.levels + self.upper_levels]
        return reduce(DataFrame.unionByName, levels, none).dropDuplicates(["digest"])


def build_manifest(rows: DataFrame) -> Manifest:
    """Build the manifest of ``rows``: ``tree`` (the group), ``key`` (the order in it), ``digest`` (the leaf) and any others.

    Other columns stay with their row as far as :func:`inclusion_proofs`; they must not be named ``at``
    or ``width``. A null group and null keys are values like others and come first; rows
    with equal keys go by digest, and repeated rows are leaves of their own. An empty table has no root.
    """
    # Digests are computed once here, not again when the ranges are sampled.
    leaves = ranked(stored(rows, "manifest-leaves"), ["key", "digest"])
    levels, tops = _grown(leaves)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "depth")
    groups = ranked(groups, ["group"])
    upper_levels, root = _grown(groups)
    return Manifest(leaves, levels, groups, upper_levels, root)


def _with_siblings(path: Column, digests: Column, at: Column) -> Column:
    """``path`` and the digests beside place ``at``."""
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FANOUT))
    return F.concat(path, F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))))


def _descended(starts: DataFrame, levels: list[DataFrame], until: int) -> DataFrame:
    """Follow ``starts`` down to the nodes of depth ``until``, adding their siblings to ``path`` on the way."""
    found = starts.where(F.col("depth") == len(levels))
    for depth in range(len(levels), until, -1):
        records = levels[depth - 1].select("digest", F.col("members.digest").alias("children")).dropDuplicates(["digest"])
        split = found.join(records, "digest").select("*", F.posexplode("children").alias("digit", "child"))
        below = split.withColumns(
            {
                "path": _with_siblings(F.col("path"), F.col("children"), F.col("digit")),
                "at": F.col("at") * FANOUT + F.col("digit"),
                "digest": F.col("child"),
                "depth": F.lit(depth - 1),
            }
        )
        found = below.select(*starts.columns).unionByName(starts.where(F.col("depth") == depth - 1))
    return found


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """The proof of every leaf: ``tree``, ``key``, ``digest``, ``subroot``, ``root``, ``path`` and the rows' other columns.

    ``path`` has an entry per level from the leaf to the root: the joined digests to the ``left`` and to the
    ``right`` of the row's own. :func:`folded` computes a root from it.
    """
    kept = [c for c in manifest.leaves.columns if c not in ("tree", "at", "width")]
    no_path = F.array().cast("array<struct<left string, right string>>")
    top = manifest.root.select("digest", "depth", F.lit(0).cast("long").alias("at"), no_path.alias("path"), F.col("digest").alias("root"))
    reached = _descended(top, manifest.upper_levels, 0).select("at", "path", "root")
    groups = manifest.groups.select(F.col("group").alias("_tree"), "at", "digest", "depth").join(reached, "at")
    starts = groups.withColumns({"subroot": F.col("digest"), "at": F.lit(0).cast("long")})

    alone = starts.where("depth = 0").select("_tree", "subroot", "root", "path")
    lone_leaves = manifest.leaves.where("width = 1").select("tree", *kept)
    proofs = lone_leaves.join(alone, F.col("tree").eqNullSafe(F.col("_tree")))
    if manifest.levels:
        nodes = _descended(starts, manifest.levels, 1).where("depth = 1").select("_tree", F.col("at").alias("_at"), "subroot", "root", "path")
        runs = manifest.levels[0].select("tree", "at", "members")
        joined = runs.join(nodes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at")))
        leaves = joined.select("*", F.posexplode("members").alias("digit", "leaf"))
        path = _with_siblings(F.col("path"), F.col("members.digest"), F.col("digit"))
        in_runs = leaves.select("tree", *[F.col("leaf")[c].alias(c) for c in kept], "_tree", "subroot", "root", path.alias("path"))
        proofs = proofs.unionByName(in_runs)
    return proofs.drop("_tree").withColumn("path", F.reverse("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))
