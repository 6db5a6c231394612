"""Manifests and proofs against trees built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from channelscope.llm.manifest import build_manifest, folded, inclusion_proofs, leaf_digest

SCHEMA = "tree string, key long, text string, at_hand long"


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``leaves`` and each one's path of siblings."""
    paths = [[] for _ in leaves]
    places, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for i, at in enumerate(places):
            run, digit = runs[at // 16], at % 16
            paths[i].append(("".join(run[:digit]), "".join(run[digit + 1 :])))
        places, level = [p // 16 for p in places], [joined(r) for r in runs]
    return level[0], paths


def expected(rows: list[tuple]) -> tuple[str, list[tuple]]:
    def leaf(text: str | None) -> str:
        return sha256(b"-" if text is None else f"{len(text.encode())}:{text}".encode()).hexdigest()

    groups: dict = {}
    for group, key, text, _ in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf(text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: (sorted(groups[g]), *tree([x[2] for x in sorted(groups[g])])) for g in names}
    root, upper = tree([grown[g][1] for g in names])
    found = []
    for g, above in zip(names, upper, strict=True):
        leaves, subroot, paths = grown[g]
        found += [(g or "-", k if there else -1, d, subroot, root, p + above) for (there, k, d), p in zip(leaves, paths, strict=True)]
    return root, sorted(found)


def proofs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return inclusion_proofs(build_manifest(table.select("tree", "key", leaf_digest(F.col("text")).alias("digest"), "at_hand")))


@pytest.mark.parametrize("groups", [{"a": 1}, {"a": 16, "b": 17, None: 3, "é": 1}, {f"s{i}": 1 + i % 3 for i in range(40)} | {"hot": 600}])
def test_proofs_of_all_rows(spark, groups):
    rows = [(g, 7 * i % 1009, f"{g} text {i}", i) for g, n in groups.items() for i in range(n)]
    root, wanted = expected(rows)
    found = proofs(spark, rows).withColumn("folded", folded(F.col("digest"), F.col("path"))).collect()
    got = [(r["tree"] or "-", r["key"], r["digest"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in found]
    assert sorted(got) == wanted
    assert {r["folded"] for r in found} == {root}


def test_repeated_rows_and_nulls(spark):
    rows = [("a", 5, "same", 0)] * 40 + [("a", None, None, 0), ("a", 6, "", 0), (None, None, "x" * 100_000, 0)]
    root, wanted = expected(rows)
    found = proofs(spark, rows).collect()
    assert sorted((r["tree"] or "-", -1 if r["key"] is None else r["key"], r["digest"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in found) == wanted


def test_changed_rows_and_records(spark):
    rows = [("a", i, f"text {i}", i) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA)
    claimed = leaf_digest(F.when(F.col("key") == 3, "other").otherwise(F.col("text")))
    manifest = build_manifest(table.select("tree", "key", leaf_digest(F.col("text")).alias("digest"), claimed.alias("claimed")))
    found = inclusion_proofs(manifest).where(folded(F.col("claimed"), F.col("path")) != F.col("root"))
    assert [r["key"] for r in found.collect()] == [3]
    records = {r["digest"]: r["children"] for r in manifest.records().collect()}
    assert sorted(len(c) for c in records.values()) == [2, 4, 16]
    assert all(joined(children) == digest for digest, children in records.items())


def test_empty_table(spark):
    assert proofs(spark, []).count() == 0
