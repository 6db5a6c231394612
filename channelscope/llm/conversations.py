"""Repair of conversations whose turns are damaged, by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Rows are spread over tasks by conversation and sorted by
turn, and two passes stream over them. The first runs from the last turn to
the first and notes for every row the best edit for each state in which a
reader could arrive there; the second runs forward and follows the notes. What a pass
carries from one Arrow batch to the next is four costs or one state, and the notes
travel with the rows, so that Spark's sort spills them to disk. A conversation may
therefore have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# What may follow in each state, by role initial: nothing read yet, after a system, user and assistant turn.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that an inserted or renamed turn gets in each state, and the roles that complete it.
_FITTING = ("u", "u", "a", "u")
_MISSING = ("", "ua", "a", "")
_ROLES = {"u": "user", "a": "assistant"}

_EDITS = ("delete", "keep", "rerole")
_COSTS = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3}
_TRUNCATED_COST = 3


@lru_cache(maxsize=None)
def _best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from this row on, less the smallest, and the best edit in each state as four bits each.

    ``after`` holds the costs from the next row on. Equal costs go to the edits
    whose initials come first in the alphabet; no two choices start alike, so this row decides.
    """
    costs, notes = [], 0
    for start in range(4):
        options, state = [], start
        for inserts in range(3):
            paid, ahead = inserts * _COSTS["insert"], "i" * inserts
            options.append((paid + _COSTS["delete"] + after[state], ahead + "delete", inserts))
            if fault not in ("blank", "duplicate"):
                kept = paid + (_TRUNCATED_COST if fault == "truncated" else 0)
                if initial in _FOLLOWS[state]:
                    options.append((kept + after[_FOLLOWS[state][initial]], ahead + "keep", inserts))
                renamed = _FOLLOWS[state][_FITTING[state]]
                options.append((kept + _COSTS["rerole"] + after[renamed], ahead + "rerole", inserts))
            state = _FOLLOWS[state][_FITTING[state]]
        cost, edits, inserts = min(options)
        costs.append(cost)
        notes |= (3 * inserts + _EDITS.index(edits[inserts:])) << 4 * start
    return tuple(c - min(costs) for c in costs), notes


_AT_END = tuple(_COSTS["insert"] * len(roles) for roles in _MISSING)


def _note_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``notes`` to rows that come with the last turn of a conversation first."""
    current, costs = object(), _AT_END
    for rows in batches:
        notes = []
        for conv, role, fault in zip(rows["conv_id"], rows["role"], rows["fault"], strict=True):
            if conv != current:
                current, costs = conv, _AT_END
            costs, note = _best_edits(costs, (role or "")[:1], fault)
            notes.append(note)
        yield rows.assign(notes=notes)


def _follow_notes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation in order, one row each."""
    columns = ["conv_id", "edit", "fault", "turn", "role_before", "role", "text"]
    nothing = object()
    current, state = nothing, 0
    for rows in batches:
        edits = []
        for conv, turn, role, text, fault, note in rows.itertuples(index=False, name=None):
            if conv != current:
                if current is not nothing:
                    edits += [(current, "insert", None, None, None, _ROLES[r], "") for r in _MISSING[state]]
                current, state = conv, 0
            inserts, edit = divmod(note >> 4 * state & 15, 3)
            for _ in range(inserts):
                edits.append((conv, "insert", None, None, None, _ROLES[_FITTING[state]], ""))
                state = _FOLLOWS[state][_FITTING[state]]
            edit = _EDITS[edit]
            if edit == "delete":
                edits.append((conv, edit, fault, turn, role, None, None))
                continue
            after = role if edit == "keep" else _ROLES[_FITTING[state]]
            edits.append((conv, edit, fault, turn, role, after, text))
            state = _FOLLOWS[state][after[0]]
        yield pd.DataFrame(edits, columns=columns, dtype=object)
    if current is not nothing:
        last = [(current, "insert", None, None, None, _ROLES[r], "") for r in _MISSING[state]]
        yield pd.DataFrame(last, columns=columns, dtype=object)


def _fault(first: Column) -> Column:
    """The first fault of a row: ``blank``, ``duplicate`` or ``truncated``; null for a sound row."""
    written = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    return (
        F.when(written == "", "blank")
        .when(~first, "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order within each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A text without a visible character is ``blank``, a role and text that
    the conversation had before ``duplicate``, and a text that does not end in ``.``,
    ``!`` or ``?`` is ``truncated``. Blank and duplicate turns are deleted. ``keep`` costs 0,
    ``rerole`` (to user or assistant) 3, ``delete`` 4 and ``insert`` (an empty text) 3; a truncated
    turn that stays costs 3 more.

    Returns ``conv_id``, ``edit``, ``fault``, ``turn`` and ``role_before`` (null where a turn is
    inserted), ``role`` and ``text`` (null where it is deleted). All edits of a conversation
    lie in one partition, one after the other. Turns without a number come first, and turns of equal number go
    by role and text. A null text counts as blank, a null role fits nowhere, and rows with a null
    ``conv_id`` form a conversation. An empty table gives no rows.
    """
    types = dict(turns.dtypes)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first(), F.col("copy")]
    backward = [F.col("turn").desc_nulls_last(), F.col("role").desc_nulls_last(), F.col("text").desc_nulls_last(), F.col("copy").desc()]
    # Numbers travel as text, because pandas would turn numbers with gaps into floating point.
    texts = "conv_id string, turn string, role string, text string, fault string"
    judged = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(copies))
        .withColumn("fault", _fault(F.col("copy") == 1))
        .sortWithinPartitions("conv_id", *backward)
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault", "copy")
    )
    noted = judged.mapInPandas(_note_edits, f"{texts}, copy int, notes int").withColumn("turn", F.col("turn").cast(types["turn"]))
    forward = noted.sortWithinPartitions("conv_id", *order).select("conv_id", F.col("turn").cast("string"), "role", "text", "fault", "notes")
    edits = forward.mapInPandas(
        _follow_notes, "conv_id string, edit string, fault string, turn string, role_before string, role string, text string"
    )
    return edits.withColumns({c: F.col(c).cast(types[c]) for c in ("conv_id", "turn")})


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nothing = object()
    current, report = nothing, None
    for edits in batches:
        done = []
        for conv, edit, fault, turn, before, role, text in edits.itertuples(index=False, name=None):
            if conv != current:
                if report is not None:
                    done.append(report.row())
                current, report = conv, _Report(conv)
            report.add(edit, fault, turn, before, role, text)
        yield pd.DataFrame(done, columns=_Report.COLUMNS)
    if report is not None:
        yield pd.DataFrame([report.row()], columns=_Report.COLUMNS)


class _Report:
    """Counts and digests of one conversation's edits, added one at a time."""

    COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, conv: str | None):
        self.conv = conv
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.previous = None
        self.turns = self.illegal = self.cost = 0
        self.audit = bytearray()
        self.digest, self.separator = hashlib.sha256(), b""

    def add(self, edit: str, fault: str | None, turn: str | None, before: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit[0].upper().encode()
        self.cost += _COSTS[edit]
        if edit != "insert":
            if fault is not None:
                self.faults[fault] += 1
            if turn is not None and int(turn) != self.last:
                self.last = int(turn)
                self.first = self.last if self.first is None else self.first
                self.turns += 1
            initial = (before or "")[:1]
            if self.previous is not None:
                self.illegal += self.previous + initial not in ("su", "ua", "au")
            self.previous = initial
        if edit != "delete":
            self.cost += _TRUNCATED_COST if fault == "truncated" else 0
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair_conversations` returned.

    ``gaps`` counts turn numbers that are missing between the first and the last one; ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` neighbouring turns whose roles do not
    follow each other; ``cost`` is the price of all edits and ``audit`` their
    initials; ``repaired_sha256`` is the SHA-256 of the repaired turns, each written ``role:text``, one per line.
    """
    counts = ", ".join(f"{c} long" for c in _Report.COLUMNS[1:7])
    reports = edits.select("conv_id", "edit", "fault", F.col("turn").cast("string"), "role_before", "role", "text")
    reports = reports.withColumn("conv_id", F.col("conv_id").cast("string"))
    return reports.mapInPandas(_reports, f"conv_id string, {counts}, audit string, repaired_sha256 string").withColumn(
        "conv_id", F.col("conv_id").cast(dict(edits.dtypes)["conv_id"])
    )
