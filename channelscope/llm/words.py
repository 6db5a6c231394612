"""Words of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from channelscope.llm.common import release_memory

_REMEMBERED = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _Hashes()


def forget_words() -> None:
    """Free the remembered words; a Python worker outlives its task and would keep them."""
    _HASHES.clear()
    release_memory()


def word_hashes(text: str) -> np.ndarray:
    """One hash per word: A-Z in lower case, words parted by ASCII white space."""
    words = text.encode().lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words, in text order."""
    size = len(words) - n + 1
    total = np.full(max(size, 0), n, dtype=np.uint64)
    for i in range(n if size > 0 else 0):
        total = mixed(total) + words[i : i + size]
    return mixed(total)


def shingles(text: str, n: int) -> np.ndarray:
    """The distinct runs of ``n`` words, sorted; a shorter text is one run, and one without words has none."""
    words = word_hashes(text)
    return np.unique(runs_of(words, min(n, len(words)))) if len(words) else words
