"""Merge-type SentencePiece vocabularies: encoding and decoding.

A text is cut where no piece of the vocabulary can cross: before a word's
leading space mark and around characters that only stand alone. Within a cut
the encoder keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they form and joins the best pair until none is left. Short cuts of known
characters, which most words are, take these steps side by side in arrays. What each task
encodes for the first time is checked against the sentencepiece library, one
call per Arrow batch.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.llm.common import release_memory

SPACE = "▁"
# Cuts kept per Python worker, about 200 bytes each, and the longest that is kept.
_REMEMBERED = 250_000
_LONGEST_REMEMBERED = 64
# Longest cut that is joined side by side with others, and how many at a time.
_SHORT = 24
_SIDE_BY_SIDE = 20_000
_NEVER = np.iinfo(np.int32).max


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in portions of about two million characters, so that lists of cuts and ids stay small."""
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and size < 2_000_000:
            size += len(texts[stop])
            stop += 1
        yield texts[at:stop]
        at = stop


@dataclass
class PieceModel:
    """A merge-type vocabulary, read from the bytes of its ``.model`` file."""

    serialized: bytes
    _ready: bool = field(default=False, repr=False)

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            return cls(f.read())

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized, "_ready": False}

    def prepare(self) -> PieceModel:
        if self._ready:
            return self
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=self.serialized)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.surface: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        inner: set[str] = set()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif lib.is_control(i):
                self.surface.append(b"")
            elif lib.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.scores[piece], self.ids[piece] = lib.get_score(i), i
                self.surface.append(piece.replace(SPACE, " ").encode())
                if len(piece) > 1:
                    inner.update(piece)
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"the vocabulary joins words: {piece!r}")
        self.bos, self.eos, self.unknown = lib.bos_id(), lib.eos_id(), lib.unk_id()
        alone = "".join(c for c in "\n\r\t" if c not in inner)
        stop = f"[{re.escape(alone)}]" if alone else r"(?!)"
        self.cuts = re.compile(f"{stop}|{SPACE}*[^{SPACE}{re.escape(alone)}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self._prepare_pairs()
        self._ready = True
        return self

    def forget(self) -> None:
        """Free all that was prepared and remembered; a Python worker outlives its task and would keep it."""
        self.__dict__ = self.__getstate__()
        release_memory()

    def _prepare_pairs(self) -> None:
        """List which two pieces form which other piece, and how early: a lower rank is a better score."""
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        rows = [
            (self.ids[piece[:i]] << 32 | self.ids[piece[i:]], ranks[score], self.ids[piece])
            for piece, score in self.scores.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        ]
        table = np.array(sorted(rows) or [(-1, _NEVER, 0)], dtype=np.int64)
        self.pair_keys, self.pair_ranks, self.pair_ids = table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)
        single = {ord(p): i for p, i in self.ids.items() if len(p) == 1}
        self.character_ids = np.full(0x110000, -1, dtype=np.int32)
        self.character_ids[list(single)] = list(single.values())
        # Characters that are only parts of pieces have no id to be joined by.
        self.plain = re.compile(f"[{re.escape(''.join(map(chr, single)))}]{{1,{_SHORT}}}") if single else re.compile(r"(?!)")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each two pieces form; -1 stands for no piece."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        formed = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(formed, self.pair_ranks[at], _NEVER), self.pair_ids[at]

    def merge_short(self, texts: list[str]) -> list[bytes]:
        """What ``merge`` gives for each text, as 32-bit numbers; the texts match ``plain``."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        # One row per text, with an empty place at either end.
        width = int(lengths.max(initial=0)) + 2
        inside = np.arange(width) - 1
        inside = (inside >= 0) & (inside < lengths[:, None])
        pieces = np.full(inside.shape, -1, dtype=np.int32)
        pieces[inside] = self.character_ids[np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")]
        rank, joined = np.full(inside.shape, _NEVER, dtype=np.int32), np.zeros(inside.shape, dtype=np.int32)
        rank[:, :-1], joined[:, :-1] = self._ranks(pieces[:, :-1], pieces[:, 1:])
        after = np.tile(np.minimum(np.arange(width) + 1, width - 1), (len(texts), 1))
        before = np.tile(np.maximum(np.arange(width) - 1, 0), (len(texts), 1))
        row = np.arange(len(texts))
        while len(row):
            # The first of equal ranks is the leftmost pair.
            i = rank[row].argmin(axis=1)
            row, i = (x[rank[row, i] < _NEVER] for x in (row, i))
            j, h = after[row, i], before[row, i]
            k = after[row, j]
            pieces[row, i], pieces[row, j] = joined[row, i], -1
            after[row, i], before[row, k], rank[row, j] = k, i, _NEVER
            rank[row, i], joined[row, i] = self._ranks(pieces[row, i], pieces[row, k])
            rank[row, h], joined[row, h] = self._ranks(pieces[row, h], pieces[row, i])
        left = pieces >= 0
        ends = np.cumsum(left.sum(axis=1)) * 4
        ids = pieces[left].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def merge(self, text: str) -> list[int]:
        """Ids of ``text``, in which spaces are space marks, by joining the best-scored pair first.

        Pairs of equal score are joined from the left.
        """
        symbols: list[str] = list(text)
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        score, push, pop = self.scores.get, heapq.heappush, heapq.heappop
        # Entries are (minus score, position, joined piece); None marks a pair that forms no piece.
        pairs = [(score(a + b), i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))]
        agenda = [(-p[0], p[1], p[2]) for p in pairs if p[0] is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = pop(agenda)
            j = after[i]
            # The pair is out of date once either side has been joined to something else.
            if j >= end or not symbols[i] or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                joined = pair + symbols[k]
                s = score(joined)
                if s is not None:
                    push(agenda, (-s, i, joined))
            h = before[i]
            if h >= 0:
                joined = symbols[h] + pair
                s = score(joined)
                if s is not None:
                    push(agenda, (-s, h, joined))
        ids: list[int] = []
        for s in symbols:
            if not s:
                continue
            if s in self.ids:
                ids.append(self.ids[s])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in s.encode())
            else:
                ids.append(self.unknown)
        return ids

    def _learn(self, cuts: set[str]) -> dict[str, bytes]:
        """Encode ``cuts`` and compare every one with the library."""
        plain = self.plain.fullmatch
        short = [c for c in cuts if plain(c)]
        found: dict[str, bytes] = {}
        for at in range(0, len(short), _SIDE_BY_SIDE):
            some = short[at : at + _SIDE_BY_SIDE]
            found.update(zip(some, self.merge_short(some), strict=True))
        found.update((c, array("I", self.merge(c)).tobytes()) for c in cuts if c not in found)
        # A newline in front keeps the library's own leading space apart from the cut.
        theirs = self.library.encode(["\n" + c.replace(SPACE, " ") for c in found], num_threads=1)
        prefix = len(self.library.encode("\n"))
        for (cut, mine), reference in zip(found.items(), theirs, strict=True):
            if mine != array("I", reference[prefix:]).tobytes():
                raise ValueError(f"encoding of {cut!r} differs from the library: {list(array('I', mine))} and {reference[prefix:]}")
        return found

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with the begin and end ids around them."""
        self.prepare()
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.bos, self.eos))
        found: list[np.ndarray] = []
        for portion in _portions(texts):
            cuts = [self.cuts.findall(self.library.normalize(t)) for t in portion]
            needed = set().union(*cuts)
            if len(self.known) + len(needed) > _REMEMBERED:
                self.known = {c: b for c, b in self.known.items() if c in needed}
            self.known.update(self._learn(needed.difference(self.known)))
            known = self.known
            found += [np.frombuffer(b"".join([begin, *[known[c] for c in row], end]), dtype="<u4") for row in cuts]
            for c in needed:
                if len(c) > _LONGEST_REMEMBERED:
                    del known[c]
            del cuts, needed
            release_memory()
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        self.prepare()
        surface = self.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encoded(model: PieceModel, text: Column) -> Column:
    """Token ids of each text with begin and end ids; null counts as an empty text."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([i.astype(np.int32) for i in model.encode_batch(texts.fillna("").tolist())])

    return encode(text)


def decoded(model: PieceModel, ids: Column) -> Column:
    """The text of each list of token ids; null stays null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else model.decode(np.asarray(i)) for i in lists], dtype=object)

    return decode(ids)


def tokenised(model: PieceModel, text: Column) -> Column:
    """Per text: its ``ids`` with begin and end ids, and the ``text`` decoded from them."""

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in _portions(batch.fillna("").tolist()):
                ids = model.encode_batch(texts)
                yield pd.DataFrame({"ids": [i.astype(np.int32) for i in ids], "text": [model.decode(i) for i in ids]})
            del batch
        texts = ids = None
        model.forget()

    return both(text)


def round_trip(model: PieceModel, text: Column) -> Column:
    """Per text: number of ids, SHA-256 of the ids as 32-bit little-endian numbers, and of the decoded text."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest())
            for ids in model.encode_batch(texts.fillna("").tolist())
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
