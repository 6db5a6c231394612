"""Elias-Fano sequences: sorted numbers in little more than their entropy, searched without decoding."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

_BLOCK = 1 << 15
# _NTH[b, k]: place of the k-th set bit of byte b.
_NTH = np.zeros((256, 8), dtype=np.int64)
for _b in range(256):
    for _k, _i in enumerate(i for i in range(8) if _b >> i & 1):
        _NTH[_b, _k] = _i


def _nth_bit(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Place of the ``k``-th (from 0) set bit in each 64-bit word."""
    k, place = k.copy(), np.zeros(len(words), dtype=np.int64)
    for size in (32, 16, 8):
        part = (words >> place.astype(np.uint64)) & np.uint64((1 << size) - 1)
        ones = np.bitwise_count(part).astype(np.int64)
        above = k >= ones
        k -= np.where(above, ones, 0)
        place += np.where(above, size, 0)
    byte = (words >> place.astype(np.uint64)) & np.uint64(255)
    return place + _NTH[byte.astype(np.int64), k]


@dataclass
class EliasFano:
    """A sorted sequence of unsigned 64-bit numbers.

    The low bits of every number are packed side by side. The high bits are a bit
    string: one set bit per number, one clear bit after all numbers with the same high part.
    """

    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    size: int

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(1, n)).bit_length() - 1)
        low = np.zeros(n * bits // 64 + 2, dtype=np.uint64)
        if bits:
            part = values & np.uint64((1 << bits) - 1)
            at = np.arange(n, dtype=np.uint64) * np.uint64(bits)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            over = shift + np.uint64(bits) > 64
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        above = (values >> np.uint64(bits)).astype(np.int64)
        places = above + np.arange(n)
        length = n + (top >> bits) + 1
        flags = np.zeros((length // 64 + 1) * 64, dtype=np.uint8)
        flags[places] = 1
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        return cls(bits, low, high, ones, n)

    def _lows(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), dtype=np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        rest = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | rest) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at places ``i``."""
        word = np.searchsorted(self.ones, i, side="right") - 1
        place = word * 64 + _nth_bit(self.high[word], i - self.ones[word])
        return ((place - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(i)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``high``."""
        k = high - 1
        zeros = np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(zeros, np.maximum(k, 0), side="right") - 1
        inside = word < len(self.high)
        word = np.minimum(word, len(self.high) - 1)
        place = word * 64 + _nth_bit(~self.high[word], np.maximum(k, 0) - zeros[word])
        return np.where(high <= 0, 0, np.where(inside, place - k, self.size))

    def find(self, values: np.ndarray, first: np.ndarray | int = 0, end: np.ndarray | None = None) -> np.ndarray:
        """Place of each value, looked for from place ``first`` up to ``end``; -1 where it is absent."""
        if not self.size or not len(values):
            return np.full(len(values), -1, dtype=np.int64)
        if len(values) > _BLOCK:
            # Smaller blocks need less memory at a time, and stay in the processor's cache.
            first, end = (np.broadcast_to(x, len(values)) for x in (first, self.size if end is None else end))
            blocks = [slice(i, i + _BLOCK) for i in range(0, len(values), _BLOCK)]
            return np.concatenate([self.find(values[b], first[b], end[b]) for b in blocks])
        values = values.astype(np.uint64)
        high = values >> np.uint64(self.low_bits)
        possible = high <= np.uint64(self._top_high())
        high = np.where(possible, high, 0).astype(np.int64)
        a = np.maximum(self._before(high), first)
        b = np.minimum(self._before(high + 1), self.size if end is None else end)
        stop, wanted = b, values & np.uint64((1 << self.low_bits) - 1)
        b = b.copy()
        left = np.flatnonzero(a < b)
        while len(left):
            from_, to = a[left], b[left]
            middle = (from_ + to) // 2
            less = self._lows(middle) < wanted[left]
            a[left], b[left] = np.where(less, middle + 1, from_), np.where(less, to, middle)
            left = left[a[left] < b[left]]
        at = np.minimum(a, self.size - 1)
        return np.where(possible & (a < stop) & (self._lows(at) == wanted), a, -1)

    def _top_high(self) -> int:
        last = np.array([self.size - 1])
        return int(self[last][0]) >> self.low_bits


def packed(levels: dict[str, EliasFano | np.ndarray]) -> bytes:
    """The levels as one block of bytes from which ``unpacked`` reads without copying."""
    arrays: dict[str, np.ndarray] = {}
    about: dict[str, dict] = {}
    for name, level in levels.items():
        if isinstance(level, EliasFano):
            about[name] = {"low_bits": level.low_bits, "size": level.size}
            arrays |= {f"{name}.{part}": getattr(level, part) for part in ("low", "high", "ones")}
        else:
            arrays[name] = level
    at, table, data = 0, {}, []
    for name, a in arrays.items():
        raw = a.tobytes() + bytes(-a.nbytes % 8)
        table[name] = [a.dtype.str, len(a), at]
        data.append(raw)
        at += len(raw)
    head = json.dumps({"levels": about, "arrays": table}).encode()
    head += b" " * (-len(head) % 8)
    return b"".join([len(head).to_bytes(8, "little"), head, *data])


def unpacked(buffer: memoryview | bytes) -> dict[str, EliasFano | np.ndarray]:
    size = int.from_bytes(bytes(buffer[:8]), "little")
    head = json.loads(bytes(buffer[8 : 8 + size]))
    arrays = {
        name: np.frombuffer(buffer, dtype=kind, count=count, offset=8 + size + at)
        for name, (kind, count, at) in head["arrays"].items()
    }
    return {n: a for n, a in arrays.items() if "." not in n} | {
        n: EliasFano(low=arrays[f"{n}.low"], high=arrays[f"{n}.high"], ones=arrays[f"{n}.ones"], **about)
        for n, about in head["levels"].items()
    }
