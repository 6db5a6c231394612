"""Operators over whole tables, on small rows made here, against brute force."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope.llm import ngram_model
from channelscope.llm.decontamination import benchmark_overlap, build_index, passages, proximity_matches
from channelscope.llm.near_duplicates import near_duplicates
from channelscope.llm.neighbours import nearest_neighbours
from channelscope.llm.ngram_model import score_documents
from channelscope.llm.repeated_spans import repeated_spans
from channelscope.llm.warc import read_pages, write_pages
from channelscope.session import shared_root

SCHEMA = "doc_id long, text string, score double, part long"


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic, short, empty and null texts."""
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(300)]
    base = [" ".join(pick.choices(words, k=90)) for _ in range(12)]
    near = [b.replace(b.split()[40], "changed", 1) for b in base[:6]]
    shared = " ".join(pick.choices(words, k=40))
    mixed = [f"{a[:200]} {shared} {a[200:]}" for a in base[6:]]
    return [*base, *near, *base[:3], *mixed, "same " * 60, "one two", "one two", "One", "", None, "  \n"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i * 7 % 101, t, 0.5, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, empty):
    sets = {}
    for r in documents.collect():
        w = (r["text"] or "").split()
        sets[r["doc_id"]] = {tuple(x.lower() for x in w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_repeated_spans(documents, empty):
    seen, expected = set(), {}
    for r in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        expected[r["doc_id"]] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_spans(documents).collect()} == expected
    assert repeated_spans(empty).count() == 0


def test_different_texts_around_one_string_stay(spark):
    # Random letters made up for the test. Half of the bits of the two texts' fingerprints agree.
    common = "xlhhqjsszuwzjbnidbmdtcznaqjoisfl"
    texts = [
        f"rqekevkileiolvqwepxwvcjthmkbxwnlkv{common}itmqmzndmhrwgtqupqiqwcmikrnxsdqpvw",
        f"ijtuiosguqwrdohyveoqmlkozqtfghvytw{common}qlzdbhfqxmeeclwjdyrarhzvhwctcvpdux",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_spans(rows).collect()} == dict(enumerate(texts))


def test_benchmark_overlap(spark, documents, texts, empty):
    items = spark.createDataFrame(
        [(1, " ".join(texts[0].split()[5:25])), (2, "One"), (3, None), (4, "!"), (5, "not in there")], "item_id long, text string"
    )
    got = {r["doc_id"]: r for r in benchmark_overlap(documents, items).collect()}
    assert got[0]["n_hit"] == 20 and got[0]["items"] == ["1"]
    assert got[texts.index("One") * 7 % 101]["items"] == ["2"]
    assert len(got) == len(texts) and benchmark_overlap(empty, items).count() == 0
    runs, _ = passages(items.where("item_id = 1"), 10)
    index = build_index(documents, runs.select(F.explode("words").alias("term")).distinct())
    assert 0 in {r["doc_id"] for r in proximity_matches(index, runs, span=10).collect()}


def test_benchmark_overlap_of_repeated_rows(spark):
    passage = "a b c d e f g h i j"
    rows = spark.createDataFrame([(1, f"x {passage} y")] * 2 + [(2, passage), (3, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = sorted((r["doc_id"], r["n_hit"]) for r in benchmark_overlap(rows, items).collect())
    assert got == [(1, 10), (1, 10), (2, 10), (3, 0)]


def test_probabilities_of_texts(documents, empty):
    got = {r["doc_id"]: r for r in score_documents(documents, F.col("doc_id") % 4 != 1).collect()}
    assert len(got) == documents.count()
    assert all(r["n_tokens"] >= 1 and r["score"] < 0 for r in got.values())
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in documents.collect()}
    seen = Counter()
    for t in (t for i, t in tokens.items() if i % 4 != 1):
        for n in (1, 2, 3):
            padded = t if n == 1 else [None, *t]
            seen.update(tuple(padded[i : i + n]) for i in range(len(padded) - n + 1))
    followed, fanout = Counter(), Counter()
    for run, count in seen.items():
        followed[run[:-1]] += count
        fanout[run[:-1]] += 1

    def chance(run):
        if len(run) == 1:
            return (seen[run] + 1) / (followed[()] + fanout[()] + 1)
        size = followed[run[:-1]]
        if not size:
            return chance(run[1:])
        return (max(0, seen[run] - 0.75) + 0.75 * fanout[run[:-1]] * chance(run[1:])) / size

    for i, t in tokens.items():
        padded = [None, *t]
        expected = sum(np.log10(chance(tuple(padded[max(0, k - 2) : k + 1]))) for k in range(1, len(padded)))
        assert got[i]["score"] == pytest.approx(expected, rel=1e-3)
    # A text whose copy was learned is likelier than by its words alone.
    assert got[0]["score"] > got[0]["base_score"]
    assert score_documents(empty, F.lit(True)).count() == 0


def test_probabilities_over_many_buckets(spark, documents, monkeypatch):
    def files(purpose):
        folders = glob.glob(f"{shared_root(spark).removeprefix('file:')}/corpus/{purpose}-*")
        return {f for folder in folders for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f)}

    in_training, before = F.col("doc_id") % 4 != 1, files("tries")
    whole = sorted(score_documents(documents, in_training).collect())
    monkeypatch.setattr(ngram_model, "BUCKET_BYTES", 2000)
    parted = sorted(score_documents(documents, in_training).collect())
    assert [r[:4] for r in parted] == [r[:4] for r in whole]
    assert np.array([r[4:] for r in parted]) == pytest.approx(np.array([r[4:] for r in whole]), rel=1e-9)
    # A trie takes disk only while it is in use.
    assert files("tries") == before


def test_nearest_neighbours(spark):
    x = np.random.default_rng(2).standard_normal((300, 8))
    x[7] = x[3]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = nearest_neighbours(vectors, F.col("id") % 50 == 3, k=5).collect()
    for q in range(3, 300, 50):
        scores = unit @ unit[q]
        scores[q] = -9
        best = sorted(range(300), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    assert nearest_neighbours(vectors.where("vec_id > 400"), F.col("id") > 0).count() == 0


def test_pages_in_archives(spark):
    pages = spark.createDataFrame(
        [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", None), (4, "x y", ""), (5, "", "é")],
        "page_id long, url string, html string",
    )
    got = {r["page_id"]: r for r in read_pages(write_pages(pages)).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload_bytes"]) == ("revisit", 2, 4)
    assert got[3]["refers_to"] == 4 and bytes(got[5]["payload"]) == "é".encode()
    assert read_pages(write_pages(pages.where("page_id > 9"))).count() == 0
