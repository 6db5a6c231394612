"""Conversation repair against a search over all edits; every chat turn here is made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from channelscope.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, notes string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, initials and text of the best repair, found by trying edits in order of cost and spelling."""
    faults = []
    for i, (role, text) in enumerate(turns):
        words = (text or "").strip(" \t\n\v\f\r")
        faults.append("b" if not words or (role, text) in turns[:i] else "" if words[-1] in ".!?" else "t")
    agenda, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, said = heapq.heappop(agenda)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if at == len(turns) and (not roles or roles[-1] == "a"):
            return cost, audit, "\n".join(said)
        options = [("I", r, "", 3, 0) for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append(("D", None, None, 4, 1))
            if faults[at] != "b":
                late = 3 if faults[at] else 0
                options += [("K", role or " ", text, late, 1)] + [("R", r, text, 3 + late, 1) for r in ("user", "assistant")]
        for edit, role, text, price, step in options:
            if role is None:
                heapq.heappush(agenda, (cost + price, audit + edit, at + step, roles, said))
            elif (roles[-1:] + role[0]) in ("s", "u", "su", "ua", "au"):
                heapq.heappush(agenda, (cost + price, audit + edit, at + step, roles + role[0], (*said, f"{role}:{text}")))


def reports(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return {r["conv_id"]: r for r in conversation_reports(repair_conversations(turns)).collect()}


@pytest.mark.parametrize("batch", [2, 10_000])
def test_cheapest_edits(spark, batch):
    pick = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?\n", None, "a . b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    conversations = {c: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 9))] for c in range(150)}
    rows = [(c, 2 * i, role, text, "extra") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = reports(spark, rows)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        cost, audit, text = cheapest(turns)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit), turns
        assert got[c]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        initials = [(role or "")[:1] for role, _ in turns]
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert got[c]["gaps"] == len(turns) - 1


def test_faults_and_missing_numbers(spark):
    rows = [
        (1, None, "system", "Be kind.", ""),
        (1, 5, "user", "Hello?", ""),
        (1, 5, "user", "Hello?", ""),
        (1, 9, "assistant", "Hi", ""),
        (None, None, "user", "", ""),
        (2**60 + 1, 2**60, "assistant", "Long. " * 50_000, ""),
    ]
    got = reports(spark, rows)
    first = got[1].asDict()
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [3, 0, 1, 1, 1, 7, "KKDK"]
    assert (got[None]["blank"], got[None]["audit"]) == (1, "D")
    assert got[None]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[2**60 + 1]["audit"] == "IK"


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(30_000)]
    got = reports(spark, rows)[7]
    assert (got["cost"], got["audit"]) == (0, "K" * 30_000)
    assert reports(spark, []) == {}
