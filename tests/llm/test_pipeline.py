"""Every stage of the corpus pipeline on small tables; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from channelscope.llm.repeated_spans import whole_characters

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed: int, n: int) -> str:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(200)]
    return " ".join(pick.choices(words, k=n))


@pytest.fixture
def tables(spark, scratch):
    """A folder of documents, labels and benchmark items."""

    def write(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
        toxic = [(d, 1, int("nasty" in (t or ""))) for d, t, *_ in rows if d is not None]
        spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        items = [(1, "the benchmark asks which of these ten plain words comes last here")]
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_all_stages(spark, tables):
    shared = sentences(900, 60)
    clean = {i: sentences(i, 80) for i in range(40)}
    rows = [(i, t, "en", "a", len(t)) for i, t in clean.items()]
    rows += [(100 + i, f"nasty nasty {sentences(100 + i, 30)} nasty", "en", "a", 1) for i in range(30)]
    rows += [
        (200, clean[0], "en", "b", 1),
        (201, f"{sentences(201, 50)} the benchmark asks which of these ten plain words comes last here", "en", "b", 1),
        (202, f"{sentences(202, 40)} {shared}", "en", "b", 1),
        (203, f"{sentences(203, 40)} {shared} \ufffd é", "en", None, None),
        (204, None, None, None, None),
        (205, "", "en", "b", 0),
        (206, "twice", "en", "b", 5),
        (206, "twice", "en", "b", 5),
    ]
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables(rows)).collect()}
    assert set(out) == {*range(40), 202, 203, 204, 205, 206}
    assert {i: out[i]["text"] for i in clean} == clean
    assert out[202]["text"] == rows[72][1]
    assert shared not in out[203]["text"] and out[203]["text"].endswith("\ufffd é")
    assert out[204]["text"] == out[205]["text"] == "" and len(out[205]["ids"]) == 2


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


def test_characters_cut_in_half_go(spark):
    rows = spark.createDataFrame([(b"\xa9ab\xef\xbf\xbdc\xc3",), (None,), (b"",)], "kept binary")
    assert [r[0] for r in rows.select(whole_characters(rows["kept"])).collect()] == ["ab\ufffdc", None, ""]
