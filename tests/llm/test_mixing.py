"""Targets of sources against sharing by hand, and the documents that a mix takes."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from channelscope.llm.mixing import mixed, repetitions, source_targets

SCHEMA = "doc_id long, source string, text string, size string, target long"


def shared(sizes: dict) -> dict:
    """Share all words by weight, cut what is too much and share it again, until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        room = [s for s in names if target[s] < 3 * sizes[s]]
        total = sum(weight[s] for s in room)
        for s in room:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in room)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 1000},
        {"b": 1, "B": 2, "é": 300, "z": 40_000, None: 5, "": 7},
        {"only": 12},
        {"none": 0, "some": 4},
        {"none": 0},
        {f"s{i}": 3**i for i in range(12)},
    ],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(3)
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == {s: pytest.approx(t) for s, t in shared(sizes).items()}


def test_documents_of_a_mix(spark):
    rows = [(i, ("a", "b", "c", None)[min(3, i % 13)], "word " * (1 + i % 7), "x", i) for i in range(6000)]
    rows += [(9000, "a", None, "x", 1), (9001, "a", " \n", "x", 1), (9002, "b", "two words", "x", 1), (9002, "b", "two words", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    repeated = repetitions(table.repartition(5))
    got = repeated.select("document.doc_id", "document.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, source, text, *_ in rows:
        sizes[source] += len((text or "").split())
    targets, taken = shared(sizes), Counter()
    for r in got:
        rate = targets[r["source"]] / sizes[r["source"]]
        assert (r["source_size"], r["target"]) == (sizes[r["source"]], pytest.approx(targets[r["source"]]))
        assert int(rate) <= r["copies"] <= min(3, int(rate) + 1)
        taken[r["source"]] += r["copies"] * r["size"]
    assert taken == {s: pytest.approx(t, rel=0.1) for s, t in targets.items()}
    mix = mixed(repetitions(table.repartition(2)))
    assert mix.columns == table.columns
    wanted = Counter()
    for r in got:
        wanted[r["doc_id"]] += r["copies"]
    assert Counter(r["doc_id"] for r in mix.collect()) == +wanted


def test_empty_table(spark):
    assert repetitions(spark.createDataFrame([], SCHEMA)).count() == 0
