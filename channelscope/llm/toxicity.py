"""Toxicity scores from a weighted lexicon.

Text is folded first: lower case, accents and look-alike letters become plain
Latin letters, digits and signs used in place of letters become those
letters, and everything else becomes a space. An Aho-Corasick automaton then
finds the lexicon's terms at the start of words in one pass over the text.
The matched weights are summed, without matches inside exception phrases, and
divided by the number of words; a logistic curve turns this rate into a score.

The lexicon holds a few common insults and the word beginnings that set
labelled toxic documents apart, so it follows the languages of the corpus.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import fit_logistic, logistic

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ս": "u",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g", "ʟ": "l", "ß": "ss", "æ": "ae", "œ": "oe", "ø": "o",
}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INSULTS = (
    "idiot", "moron", "stupid", "pathetic", "disgusting", "worthless", "loser", "scum", "trash", "clown",
    "imbecile", "dumbass", "bastard", "asshole", "retard", "bitch",
)
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "stupid question")

INSULT_WEIGHT = 3.0
MIN_STEM, MAX_STEM = 4, 12


def _folding_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {}
    for cp in [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        ch = chr(cp).lower()
        plain = "".join(
            SUBSTITUTES.get(c, LOOKALIKES.get(c, c))
            for c in unicodedata.normalize("NFKD", LOOKALIKES.get(ch, ch))
            if not unicodedata.combining(c)
        )
        table[cp] = plain if plain and plain.isalpha() else " "
    # Soft hyphens, zero-width characters and loose accents hide inside words.
    table.update(dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)]))
    table.update(dict.fromkeys(range(0x2010, 0x2070), " ") | dict.fromkeys([0x200B, 0x200C, 0x200D, 0x2060]))
    return table


FOLDING = _folding_table()
ASCII_FOLDING = bytes(ord(FOLDING[i] or " ") if i < 128 else 32 for i in range(256))


def fold(text: str) -> str:
    """``text`` as plain lower-case letters and spaces, with a space before the first word."""
    if text.isascii():
        return " " + text.encode().translate(ASCII_FOLDING).decode("ascii")
    return " " + text.translate(FOLDING)


@dataclass
class ToxicityModel:
    """Word beginnings with weights, exception phrases, and the curve from rate to score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    intercept: float = -4.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _matcher(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                automaton.add_word(" " + term, (len(term), weight))
            for phrase in self.exceptions:
                folded = fold(phrase)
                automaton.add_word(folded, (len(folded) - 1, -1.0))
            automaton.make_automaton()
            self._automaton = automaton
        return self._automaton

    def rate(self, text: str) -> float:
        """Matched weight per hundred words, as ``log(1 + rate)``; each word counts its heaviest term."""
        folded = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        if self.terms or self.exceptions:
            for end, (length, weight) in self._matcher().iter(folded):
                start = end - length + 1
                if weight < 0:
                    excused.append((start, end))
                elif weight > best.get(start, 0.0):
                    best[start] = weight
        if not best:
            return 0.0
        excused.sort()
        total, passed, reach = 0.0, 0, -1
        for at, weight in sorted(best.items()):
            while passed < len(excused) and excused[passed][0] <= at:
                reach = max(reach, excused[passed][1])
                passed += 1
            if at > reach:
                total += weight
        return math.log1p(100 * total / len(folded.split()))

    def score(self, texts: pd.Series) -> np.ndarray:
        return logistic(self.slope * np.array([self.rate(t) for t in texts], dtype=float) + self.intercept)


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word beginning, split by label, summed within the partition."""
    seen = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set(fold(text).split())
            seen[label].update({w[:n] for w in words for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1)})
    stems = list(seen[0].keys() | seen[1].keys())
    for i in range(0, len(stems), 50_000):
        part = stems[i : i + 50_000]
        yield pd.DataFrame({"stem": part, "clean": [seen[0][s] for s in part], "toxic": [seen[1][s] for s in part]})


def choose_stems(counts: list[tuple[str, int, int]], clean: int, toxic: int) -> dict[str, float]:
    """The word beginnings that mark toxic documents, with their log ratios as weights.

    ``counts`` holds (stem, clean documents, toxic documents). A beginning
    gives way to a longer one found in the same toxic documents if those are
    many or the longer one is purer, and one whose own beginning already
    serves as well is left out.
    """
    support = {s: t for s, _, t in counts}
    weight = {s: math.log((t + 0.5) / (toxic + 1) * (clean + 1) / (c + 0.5)) for s, c, t in counts}
    extended: set[str] = set()
    for s, t in support.items():
        shorter = s[:-1]
        if t >= 0.95 * support.get(shorter, math.inf) and (t >= 20 or weight[s] > weight[shorter] + 0.3):
            extended.add(shorter)
    kept: dict[str, float] = {}
    for s in sorted(support, key=len):
        if s in extended or any(i.startswith(s) for i in INSULTS) or any(kept.get(s[:n], -1.0) >= weight[s] - 1 for n in range(MIN_STEM, len(s))):
            continue
        kept[s] = weight[s]
    return kept


def fit_toxicity(sample: DataFrame, min_weight: float = 2.5, min_surprise: float = 8.0, min_share: float = 0.025, max_terms: int = 5000) -> ToxicityModel:
    """Learn a model from ``sample`` (``text``, ``label`` 0 or 1), a bounded set of rows.

    Terms are counted in Spark; only those that are much more frequent in
    toxic documents reach the driver, ``max_terms`` at most, the best
    supported first, and each found in ``min_share`` of the toxic documents at
    least, since passages copied between documents make rarer words look telling. Without toxic rows only the common insults are used.
    """
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    terms = dict.fromkeys(INSULTS, INSULT_WEIGHT)
    if toxic:
        share = toxic / (clean + toxic)
        found = F.col("toxic") + F.col("clean")
        ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5))
        # How unlikely so many toxic documents are if the stem had nothing to do with the label.
        surprise = F.col("toxic") * F.log(F.col("toxic") / found / share) + F.when(
            F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / found / (1 - share))
        ).otherwise(0.0)
        counts = (
            sample.mapInPandas(_count_stems, "stem string, clean long, toxic long")
            .groupBy("stem")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= max(4, min_share * toxic)) & (ratio >= min_weight) & (surprise >= min_surprise))
            .orderBy(F.desc("toxic"), "stem")
            .limit(max_terms)
            .collect()
        )
        terms |= choose_stems([tuple(r) for r in counts], clean, toxic)
    model = ToxicityModel(terms)
    if clean and toxic:
        rates = sample.select(rate_column(model, F.col("text")).alias("rate"), "label").toPandas()
        model.slope, model.intercept = fit_logistic(rates["rate"].to_numpy(), rates["label"].to_numpy())
    return model


def rate_column(model: ToxicityModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series([model.rate(t or "") for t in texts], dtype=float)

    return rate(text)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text; null counts as empty, and an empty text gets the score of no match."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.fillna("")))

    return score(text)
