"""Byte strings that repeat across and within documents, found with sampled suffix arrays.

Every window of ``LENGTH`` bytes is represented by one of its suffixes, the
one that starts with the window's smallest ``PREFIX``-byte fingerprint.
Windows with the same bytes choose the same suffix, and neighbouring windows mostly share
theirs, so about one suffix in 35 bytes is kept. A suffix stands for a run of windows.

The suffixes are dealt out by fingerprint. Each part keeps a family of suffix
arrays in fingerprint order: a new batch becomes an array of its own, and
arrays of equal size merge, so every suffix is merged only a logarithmic
number of times. The batches are then scanned against the result:

* a run whose bytes occur earlier is repeated as a whole,
* a suffix that no other run shares is new,
* the runs between, at the edges of repeated passages, are compared window
  by window in the same way.

Bytes are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import release_memory, stored, tidy
from channelscope.llm.words import mixed

LENGTH, PREFIX = 100, 32
# Text per bucket of documents and per part of the index, and bytes scanned at once.
BUCKET_BYTES = 16 << 20
_SCAN = 1 << 20
_FLUSH = 2_000_000
_PLACE = np.uint64((1 << 24) - 1)
_LAST_ID = (1 << 63) - 1

# Suffixes or windows of one batch that go to one part: places and fingerprints as packed numbers.
_PACKED = "part long, doc binary, pos binary, size binary, key binary, content binary"
_TYPES = {"doc": np.int64, "pos": np.int64, "size": np.uint8, "key": np.uint64, "content": np.uint64}


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(mixed(a) + b)


def fingerprints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place its ``PREFIX`` bytes and its ``LENGTH`` bytes as 64-bit numbers; ``data`` has 100 bytes at least."""
    f8 = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).copy()
    f16 = _joined(f8[:-8], f8[8:])
    f32 = _joined(f16[:-16], f16[16:])
    f64 = _joined(f32[:-32], f32[32:])
    return f32, _joined(f64[: -(LENGTH - 64)], f64[LENGTH - 64 :])


def window_runs(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same representative suffix.

    ``valid`` marks the window starts that lie within one document. Returns
    each run's first window, number of windows, suffix fingerprint, and a fingerprint of all its bytes.
    """
    prefix, whole = fingerprints(data)
    least = (mixed(prefix) & ~_PLACE) | np.arange(len(prefix), dtype=np.uint64)
    span, wanted = 1, LENGTH - PREFIX + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
    chosen = (least & _PLACE).astype(np.int64)
    chosen[~valid] = -1
    first = np.flatnonzero(np.diff(chosen, prepend=-2))
    count = np.diff(first, append=len(chosen))
    keep = chosen[first] >= 0
    first, count = first[keep], count[keep]
    # The first and the last window cover every byte of the run.
    content = _joined(whole[first], whole[first + count - 1]) + count.astype(np.uint64)
    return first, count, prefix[chosen[first]], mixed(content)


def _buffers(ids: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to about ``_SCAN`` bytes: the bytes, valid window starts, and id and text offset of each place."""
    group: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(t for _, _, t in group), dtype=np.uint8)
        lengths = np.array([len(t) for _, _, t in group])
        starts = np.cumsum(lengths) - lengths
        left = np.repeat(starts + lengths, lengths) - np.arange(len(data))
        return data, (left >= LENGTH)[: len(data) - LENGTH + 1], starts, np.array([(i, o) for i, o, _ in group])

    for doc_id, text in zip(ids, texts, strict=True):
        # A very long text goes in pieces that share no window.
        for at in range(0, max(0, len(text) - LENGTH + 1), _SCAN):
            piece = text[at : at + _SCAN + LENGTH - 1]
            group.append((doc_id, at, piece))
            size += len(piece)
            if size >= _SCAN:
                yield joined()
                group, size = [], 0
    if group:
        yield joined()


def _places(first: np.ndarray, starts: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(starts, first, side="right") - 1
    return origin[at, 0], first - starts[at] + origin[at, 1]


def _pack(columns: dict[str, np.ndarray], part: np.ndarray) -> pd.DataFrame:
    """One row per part with its entries of every column."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    rows = {"part": parts.astype(np.int64)}
    for name, kind in _TYPES.items():
        values = columns[name].astype(kind)[order]
        rows[name] = [v.tobytes() for v in np.split(values, first[1:])] if len(parts) else []
    return pd.DataFrame(rows)


def _unpack(rows: pd.DataFrame) -> list[dict[str, np.ndarray]]:
    return [{n: np.frombuffer(row[n], dtype=t) for n, t in _TYPES.items()} for row in rows[list(_TYPES)].to_dict("records")]


def _together(batches: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {n: np.concatenate([b[n] for b in batches] or [np.empty(0, t)]) for n, t in _TYPES.items()}


class SuffixArrays:
    """Suffix arrays of geometrically growing size; of equal runs each keeps the earliest."""

    def __init__(self) -> None:
        self.levels: list[dict[str, np.ndarray]] = []

    @staticmethod
    def _sorted(entries: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.argsort(entries["key"], kind="stable")
        key = entries["key"][order]
        same = key[1:] == key[:-1]
        tied = np.append(same, False) | np.append(False, same)
        some = order[tied]
        order[tied] = some[np.lexsort([entries[n][some] for n in ("pos", "doc", "content", "key")])]
        repeats = np.append(False, same & (entries["content"][order][1:] == entries["content"][order][:-1]))
        return {n: v[order[~repeats]] for n, v in entries.items()}

    def add(self, batch: dict[str, np.ndarray]) -> None:
        level = self._sorted(batch)
        while self.levels and len(self.levels[-1]["key"]) < 2 * len(level["key"]):
            level = self._sorted(_together([self.levels.pop(), level]))
        self.levels.append(level)

    def merged(self) -> dict[str, np.ndarray]:
        if len(self.levels) != 1:
            self.levels = [self._sorted(_together(self.levels))]
        return self.levels[0]

    def scan(self, batch: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each entry whether equal bytes occur earlier, and whether other runs share its suffix."""
        level = self.merged()
        if not len(batch["key"]):
            return np.empty(0, bool), np.empty(0, bool)
        low = np.searchsorted(level["key"], batch["key"], side="left")
        after = np.minimum(low + 1, len(level["key"]) - 1)
        shared = (low + 1 < len(level["key"])) & (level["key"][after] == batch["key"])
        some = np.flatnonzero(shared)
        if len(some):
            both = lambda e: mixed(mixed(e["key"]) + e["content"])
            code = both(level)
            order = np.argsort(code)
            low = low.copy()
            low[some] = order[np.searchsorted(code, both({n: batch[n][some] for n in ("key", "content")}), sorter=order)]
        earlier = (level["doc"][low] != batch["doc"]) | (level["pos"][low] != batch["pos"])
        return earlier, shared


def _resolve(buckets: int, with_edges: bool) -> object:
    """Per part of the index: its repeated runs and, unless they are single windows, those to compare in detail."""

    @tidy
    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        batches = _unpack(rows)
        family = SuffixArrays()
        for b in batches:
            family.add(b)
        found = []
        for b in batches:
            earlier, shared = family.scan(b)
            keep = earlier | shared if with_edges else earlier
            # ``key`` now says whether the run is repeated as a whole.
            found.append({n: v[keep] for n, v in b.items()} | {"key": earlier[keep].astype(np.uint64)})
        hits = _together(found)
        return _pack(hits | {"content": np.zeros(len(hits["key"]))}, _bucket(hits["doc"], buckets))

    return resolve


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(doc.astype(np.uint64)) >> np.uint64(20)) % np.uint64(buckets)


def _with_bucket(documents: DataFrame, buckets: int, carry: tuple[str, ...]) -> DataFrame:
    @F.pandas_udf("long")
    def bucket(ids: pd.Series) -> pd.Series:
        return pd.Series(_bucket(ids.to_numpy(), buckets).astype(np.int64))

    return documents.select(
        bucket(F.coalesce("doc_id", F.lit(_LAST_ID))).alias("part"),
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        *carry,
    )


def _flushed(entries: list[dict[str, np.ndarray]], parts: int) -> pd.DataFrame:
    together = _together(entries)
    return _pack(together, (together["key"] >> np.uint64(16)) % np.uint64(parts))


def _suffixes(documents: DataFrame, parts: int) -> DataFrame:
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, size = [], 0
        for batch in batches:
            for data, valid, starts, origin in _buffers(batch["doc_id"], [t.encode() for t in batch["text"]]):
                first, count, key, content = window_runs(data, valid)
                doc, pos = _places(first, starts, origin)
                entries.append({"doc": doc, "pos": pos, "size": count, "key": key, "content": content})
                entries[-1] = {n: entries[-1][n].astype(t) for n, t in _TYPES.items()}
                size += len(first)
                if size >= _FLUSH:
                    yield _flushed(entries, parts)
                    entries, size = [], 0
        yield _flushed(entries, parts)
        del entries
        release_memory()

    texts = documents.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(sample, _PACKED)


def repeated_spans(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every byte that lies in a 100-byte string occurring earlier.

    ``documents`` has ``doc_id`` and ``text``; texts are taken as UTF-8. Earlier means in a smaller
    ``doc_id``, or further ahead in the same document. Strings never cross
    documents and are judged on the texts as given, not on what is left.

    Returns one row per row of ``documents``: ``doc_id``, ``n_bytes``,
    ``removed`` (start and end of each maximal removed run) and ``kept``, the
    remaining bytes, and after them the string columns named in ``carry``. Null texts count as empty. Rows without ``doc_id`` come
    after all others. Rows that repeat a ``doc_id`` do not count as earlier
    than each other at the same place.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    placed = _with_bucket(documents, buckets, carry)
    runs = stored(_suffixes(documents, buckets).groupBy("part").applyInPandas(_resolve(buckets, True), _PACKED), "runs")

    @tidy
    def edge_windows(key: tuple, docs: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        """Fingerprints of the windows in runs that share their suffix, but not all bytes, with others."""
        run = _together(_unpack(hits))
        run = {n: v[run["key"] == 0] for n, v in run.items()}
        order = np.lexsort((run["pos"], run["doc"]))
        run = {n: v[order] for n, v in run.items()}
        docs = docs[docs["doc_id"].isin(np.unique(run["doc"]))]
        entries = []
        for data, _, starts, origin in _buffers(docs["doc_id"], [t.encode() for t in docs["text"]]):
            whole = fingerprints(data)[1]
            ends = np.append(starts[1:], len(data))
            for (doc_id, offset), start, end in zip(origin, starts, ends, strict=True):
                a, b = np.searchsorted(run["doc"], [doc_id, doc_id + 1]) if doc_id < _LAST_ID else (
                    np.searchsorted(run["doc"], doc_id), len(run["doc"]))
                at, count = run["pos"][a:b] - offset, run["size"][a:b].astype(np.int64)
                inside = (at >= 0) & (at <= end - start - LENGTH)
                at, count = at[inside], count[inside]
                pos = np.repeat(at - (np.cumsum(count) - count), count) + np.arange(count.sum())
                entries.append(
                    {
                        "doc": np.full(len(pos), doc_id),
                        "pos": pos + offset,
                        "size": np.ones(len(pos), np.uint8),
                        "key": whole[start + pos],
                        "content": np.zeros(len(pos), np.uint64),
                    }
                )
        return _flushed(entries, buckets)

    @tidy
    def cut(key: tuple, docs: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        run = _together(_unpack(hits))
        run = {n: v[run["key"] == 1] for n, v in run.items()}
        order = np.lexsort((run["pos"], run["doc"]))
        doc, pos = run["doc"][order], run["pos"][order]
        end = pos + run["size"][order].astype(np.int64) + LENGTH - 1
        rows = []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            data = text.encode()
            a, b = np.searchsorted(doc, doc_id, "left"), np.searchsorted(doc, doc_id, "right")
            spans = []
            if b > a:
                # Windows of a repeated id with a shorter text reach no further than that text.
                from_, to = pos[a:b], np.maximum.accumulate(np.minimum(end[a:b], len(data)))
                new = np.append(True, from_[1:] > to[:-1])
                first = np.flatnonzero(new)
                spans = [(int(s), int(e)) for s, e in zip(from_[first], to[np.append(first[1:], b - a) - 1]) if s < e]
            kept, at = [], 0
            for s, e in spans:
                kept.append(data[at:s])
                at = e
            rows.append((None if doc_id == _LAST_ID else doc_id, len(data), spans, b"".join([*kept, data[at:]])))
        got = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"]).astype({"doc_id": "Int64"})
        got["removed"] = [[{"start": s, "end": e} for s, e in r] for r in got["removed"]]
        return got.assign(**{c: docs[c].to_numpy() for c in carry})

    by_bucket = placed.groupBy("part")
    edges = by_bucket.cogroup(runs.groupBy("part")).applyInPandas(edge_windows, _PACKED)
    windows = stored(edges.groupBy("part").applyInPandas(_resolve(buckets, False), _PACKED), "windows")
    return by_bucket.cogroup(runs.unionByName(windows).groupBy("part")).applyInPandas(
        cut,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
        + "".join(f", `{c}` string" for c in carry),
    )


def whole_characters(kept: Column) -> Column:
    """The bytes left of a text as text, without the characters that a cut went through."""

    @F.pandas_udf("string")
    def read(parts: pd.Series) -> pd.Series:
        texts = pd.Series([None if p is None else bytes(p).decode("utf-8", "ignore") for p in parts], dtype=object)
        release_memory()
        return texts

    return read(kept)
