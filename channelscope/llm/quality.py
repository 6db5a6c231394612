"""Text quality by a linear classifier on n-gram indicators.

Each document becomes a set of indicators: its words, and runs of one to
three word shapes (letter case, digits and punctuation of a word, and whether
it repeats the word before). Every indicator is scaled by its log-count ratio
between the classes (naive Bayes), and a linear model with hinge loss is fitted to the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import fit_logistic, logistic

HASH_BITS = 20
_MASK = (1 << HASH_BITS) - 1
_RUNS = re.compile(r"([^\W\d_])(?:[^\W\d_])*|\d+|(.)\2*", re.DOTALL)
_MEMO_LIMIT = 200_000
_LONGEST_REMEMBERED = 64
# Chinese and Japanese characters stand for words, which no spaces part.
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def word_shape(word: str) -> str:
    """Runs of letters, digits and signs, one character each: ``Word,`` is ``Aa,`` and ``A1%%`` is ``A0%``."""

    def run(m: re.Match) -> str:
        s = m[0]
        if s[0].isdigit():
            return "0"
        if not s[0].isalpha():
            return s[0]
        return "A" if len(s) > 1 and s.isupper() else "Aa" if s[0].isupper() else "a"

    return _RUNS.sub(run, word)


class _Vocabulary(dict):
    """Word to (shape number, word feature), remembered for frequent words."""

    def __missing__(self, word: str) -> tuple[int, int]:
        found = (zlib.crc32(word_shape(word).encode()) >> 8, zlib.crc32(b"w" + word.lower().encode()) & _MASK)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _MEMO_LIMIT:
                self.clear()
            self[word] = found
        return found


_VOCABULARY = _Vocabulary()


def indicators(text: str) -> np.ndarray:
    """The distinct features of ``text``, as numbers below ``2 ** HASH_BITS``."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.split()
    if not words:
        return np.empty(0, dtype=np.int64)
    known = np.array([_VOCABULARY[w] for w in words], dtype=np.uint64)
    shape = known[:, 0].copy()
    repeats = np.fromiter((a == b for a, b in zip(words, words[1:], strict=False)), dtype=bool, count=len(words) - 1)
    shape[1:][repeats] = 7
    parts = [known[:, 1]]
    run = np.zeros(len(shape), dtype=np.uint64)
    for n in range(1, 4):
        if len(shape) < n:
            break
        run = run[: len(shape) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + shape[n - 1 :] + np.uint64(n)
        parts.append((run * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - HASH_BITS))
    return np.unique(np.concatenate(parts)).astype(np.int64)


@dataclass
class QualityModel:
    """One weight per feature, the intercept of the linear model, and the curve from margin to score."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Document vectors have length one, so long and short texts are comparable."""
        return self.bias + (float(self.weights[features].sum()) / len(features) ** 0.5 if len(features) else 0.0)


def fit_linear_svm(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, c: float = 1.0, epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent over sparse rows.

    ``rows[i]`` lists the features of row i, whose values are
    ``values[feature] / sqrt(len(rows[i]))``; ``y`` is -1 or 1. The last
    coordinate is a constant feature of value one.
    """
    w, bias = np.zeros(len(values)), 0.0
    alpha = np.zeros(len(rows))
    x = [values[r] / max(1, len(r)) ** 0.5 for r in rows]
    norm = np.array([float(v @ v) + 1.0 for v in x])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = y[i] * (float(w[rows[i]] @ x[i]) + bias) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), c)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * x[i]
                bias += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w, bias


def fit_quality(sample: DataFrame, c: float = 1.0) -> QualityModel:
    """Learn a model from ``sample`` (``text``, ``label`` 0 or 1), a bounded set of rows.

    Features are made in Spark tasks; the driver gets feature numbers only.
    With a single class every document gets that class's side of the curve.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame(
                {"features": [indicators(t).astype(np.int32).tobytes() for t in b["text"]], "label": b["label"]}
            )

    got = sample.mapInPandas(extract, "features binary, label int").toPandas()
    rows = [np.frombuffer(f, dtype=np.int32) for f in got["features"]]
    label = got["label"].to_numpy(dtype=int)
    size = 1 << HASH_BITS
    if len(set(label)) < 2:
        side = 0.0 if len(label) == 0 else 6.0 if label[0] else -6.0
        return QualityModel(np.zeros(size, dtype=np.float32), intercept=side)
    counts = [
        np.bincount(np.concatenate([r for r, l in zip(rows, label, strict=True) if l == k]), minlength=size) + 1.0
        for k in (0, 1)
    ]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    # Features seen once or twice say nothing beyond their own documents.
    ratio[counts[0] + counts[1] < 5] = 0.0
    w, bias = fit_linear_svm(rows, ratio, np.where(label == 1, 1.0, -1.0), c)
    model = QualityModel((w * ratio).astype(np.float32), bias)
    margins = np.array([model.margin(r) for r in rows])
    model.slope, model.intercept = fit_logistic(margins, label)
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text; null counts as empty, and an empty text is scored by the intercept."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = np.array([model.margin(indicators(t or "")) for t in texts], dtype=float)
        return pd.Series(logistic(model.slope * margins + model.intercept))

    return score(text)
