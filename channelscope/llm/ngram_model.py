"""Language-model scores from tries of one to three words in Elias-Fano form.

The corpus is counted in buckets of documents. Each part of the vocabulary,
with all pairs that start with its words, becomes one trie: a level of words
and a level of successors, joined by monotone pointers. The third level, what follows
each pair, is parted by pair, so that a frequent word does not fill one part;
its tries have hashed pairs in place of words. A successor is stored
relative to its context, with its smoothed probability in 16 bits. The levels are written to shared
storage and mapped into memory, and every bucket of documents receives the
values for just the words, pairs and triples it contains. So no task holds the whole model.

Pairs come first, and their answers tell which pairs other buckets have too. Only for these
are triples sent: all that follows any other pair is in the bucket itself.

Triples and pairs are smoothed by absolute discounting: what is taken from the triples
seen goes to the pair probabilities, and what is taken from the pairs to the plain word probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from channelscope.llm.common import new_folder, stored_by, tidy
from channelscope.llm.elias_fano import EliasFano, packed, unpacked
from channelscope.llm.files import mapped_for_now, read_rows
from channelscope.llm.small_numbers import restored, shrunk
from channelscope.llm.words import mixed, word_hashes

BUCKET_BYTES = 16 << 20
DISCOUNT = 0.75
# The token after the last word. It is also what stands before the first one. No word holds a line break.
END = word_hashes("x")[0] ^ np.uint64(0x5DEECE66D)
_SUCCESSOR_BITS = np.uint64(40)
_STEPS = 2048  # 16-bit steps per power of e, down to e**-32

_NUMBERED = "bucket long, doc_ids array<long>, in_training binary, lengths binary, words binary, tokens binary"
_REQUEST = "part long, bucket long, keys binary, fanout binary, successors binary, seen binary"
_ANSWER = "bucket long, part long, counts binary, backoff binary, shares binary, shared binary, tokens long, known_words long"
_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _frame(rows: Iterable[tuple], fields: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")])


def _quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities in steps of their logarithm; 65535 stands for zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log(p) * _STEPS), 65535).astype(np.uint16)


def _restored(q: np.ndarray) -> np.ndarray:
    return np.where(q == 65535, 0.0, np.exp(q / -_STEPS))


def _discounted(context: np.ndarray, seen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What is left for other successors of each of ``size`` contexts, and the share of each successor, seen ``seen`` times."""
    followed = np.bincount(context, weights=seen, minlength=size)
    fanout = np.bincount(context[seen > 0], minlength=size)
    left = np.where(followed > 0, DISCOUNT * fanout / np.maximum(followed, 1), 1.0)
    share = np.where(seen > 0, (seen - DISCOUNT) / np.maximum(followed, 1)[context], 0.0)
    return _quantised(left), _quantised(share)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the number of each value among them."""
    bits = np.uint64(len(values).bit_length())
    if len(values) and int(values.max()) >> (64 - int(bits)) == 0:
        # Value and place fit in one number: sorting these is faster than a hash table.
        both = np.sort((values.astype(np.uint64) << bits) | np.arange(len(values), dtype=np.uint64))
        at, both = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), (both >> bits).astype(values.dtype)
        new = np.append(True, both[1:] != both[:-1])
        number = np.empty(len(values), dtype=np.int64)
        number[at] = np.cumsum(new) - 1
        return both[new], number
    codes, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[codes]


def _tally(numbers: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(numbers, minlength=size)


def _number_words(bucket: int, docs: pa.Table) -> pa.Table:
    """One row with the tokens of a bucket's documents as numbers; frequent words have small ones."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"].combine_chunks()))
    # One end token closes every text; an empty text is split into one empty word, which becomes its end.
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", "\n")))
    found = split.flatten().dictionary_encode()
    spelled = found.dictionary.to_numpy(zero_copy_only=False)
    words = np.array([xxh3_64_intdigest(w) if w else END for w in spelled], dtype=np.uint64)
    codes = found.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    row = {
        "bucket": bucket,
        "doc_ids": docs["doc_id"].to_pylist(),
        "in_training": shrunk(docs["in_training"].to_numpy()),
        "lengths": shrunk(pc.list_value_length(split).to_numpy()),
        "words": shrunk(words[order]),
        "tokens": shrunk(number[codes]),
    }
    kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(row.items(), kinds)})


class _Bucket:
    """Tokens of a bucket's documents: its distinct words and pairs, and where they occur."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.lengths = restored(row["lengths"]).astype(np.int64)
        self.training = np.repeat(restored(row["in_training"]) > 0, self.lengths)
        self.words, number = _numbered(restored(row["words"]))
        self.word = number[restored(row["tokens"]).astype(np.int64)]
        before = np.append(np.searchsorted(self.words, END), self.word[:-1])
        pairs, self.pair = _numbered(before * len(self.words) + self.word)
        self.context, self.successor = np.divmod(pairs, len(self.words))

    def add_triples(self, shared: np.ndarray) -> None:
        """Find the distinct triples, and in which order those are sent whose first two words are a ``shared`` pair."""
        # Triples end at every token but the first of a text.
        first = np.zeros(len(self.word), dtype=bool)
        first[np.cumsum(self.lengths) - self.lengths] = True
        self.third = np.flatnonzero(~first)
        triples, self.triple = _numbered(self.pair[self.third - 1] * len(self.words) + self.word[self.third])
        self.triple_context, self.triple_successor = np.divmod(triples, len(self.words))
        self.triple_seen = _tally(self.triple[self.training[self.third]], len(triples))
        fanout = _tally(self.triple_context, len(self.context))
        sent = np.flatnonzero(shared & (fanout > 0))
        keys = mixed(mixed(self.words[self.context[sent]]) + self.words[self.successor[sent]])
        order = np.argsort(keys)
        self.sent_keys, self.sent_pairs = keys[order], sent[order]
        self.sent_fanout = fanout[self.sent_pairs]
        # The triples of a pair lie side by side.
        start = (np.cumsum(fanout) - fanout)[self.sent_pairs] - (np.cumsum(self.sent_fanout) - self.sent_fanout)
        self.sent_triples = np.repeat(start, self.sent_fanout) + np.arange(self.sent_fanout.sum())


def _successor_codes(words: np.ndarray) -> np.ndarray:
    return words >> (np.uint64(64) - _SUCCESSOR_BITS)


def _requests(
    bucket: int, parts: int, keys: np.ndarray, fanout: np.ndarray, successors: np.ndarray, seen: np.ndarray
) -> Iterator[tuple]:
    """A row for each part that holds some of the sorted ``keys``; ``fanout[i]`` successors belong to ``keys[i]``."""
    starts = [-(-(part << 32) // parts) << 32 for part in range(parts)]
    cuts = np.append(np.searchsorted(keys, np.array(starts, dtype=np.uint64)), len(keys))
    ends = np.append(0, np.cumsum(fanout))
    for part in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[part], cuts[part + 1]
        after = slice(ends[a], ends[b])
        steps = np.diff(keys[a:b], prepend=np.uint64(starts[part]))
        yield part, bucket, shrunk(steps), shrunk(fanout[a:b]), shrunk(successors[after]), shrunk(seen[after])


def _answers(requests: pd.DataFrame, folder: str) -> Iterator[tuple]:
    """Make the trie of one part from all buckets' requests, and look up what each of them asks for."""
    read = lambda name: [restored(x) for x in requests[name]]
    keys, successors = [np.cumsum(x) for x in read("keys")], read("successors")
    of_keys, of_pairs = ([len(x) for x in lists] for lists in (keys, successors))
    distinct, place = _numbered(np.concatenate(keys))
    context = np.repeat(place, np.concatenate(read("fanout")).astype(np.int64)).astype(np.uint64)
    successors = np.concatenate(successors)
    successors |= context << _SUCCESSOR_BITS
    del keys, context
    pairs, number = _numbered(successors)
    del successors
    shared = _tally(number, len(pairs)) > 1
    seen = np.bincount(number, weights=np.concatenate(read("seen")), minlength=len(pairs))
    context, codes = (pairs >> _SUCCESSOR_BITS).astype(np.int64), pairs & np.uint64((1 << 40) - 1)
    # Every token has one successor: an end token has the first word of the next text.
    counts = np.bincount(context, weights=seen, minlength=len(distinct)).astype(np.int64)
    # Words that only occur in other texts have no place in the trie.
    trained = counts > 0
    moved = (np.cumsum(trained) - 1).astype(np.uint64)[context[seen > 0]]
    trie = build_trie(distinct[trained], counts[trained], (moved << _SUCCESSOR_BITS) | codes[seen > 0], seen[seen > 0])
    with mapped_for_now(folder, trie) as data:
        found = look_up(unpacked(memoryview(data)), distinct, _tally(context, len(distinct)), codes)
    total = int(counts.sum()), int(trained.sum())
    of_keys, of_pairs = np.split(place, np.cumsum(of_keys)[:-1]), np.split(number, np.cumsum(of_pairs)[:-1])
    for i, (bucket, part) in enumerate(zip(requests["bucket"], requests["part"])):
        values = found[0][of_keys[i]], found[1][of_keys[i]], found[2][of_pairs[i]], shared[of_pairs[i]]
        yield bucket, part, *map(shrunk, values), *(total if i == 0 else (0, 0))


def _joined(rows: Iterable[dict], name: str) -> np.ndarray:
    """The values of all parts, in the order in which they were asked for."""
    return np.concatenate([np.empty(0, np.uint64), *(restored(r[name]) for r in sorted(rows, key=lambda r: r["part"]))])


def build_trie(words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray) -> bytes:
    """A part's trie.

    ``words`` are sorted and distinct; ``pairs`` are (place of the context in ``words``) * 2**40 +
    successor code, sorted and distinct.
    """
    context = (pairs >> _SUCCESSOR_BITS).astype(np.int64)
    fanout = np.bincount(context, minlength=len(words))
    left, share = _discounted(context, pair_counts, len(words))
    return packed(
        {
            "words": EliasFano.of(words),
            "totals": EliasFano.of(np.append(0, np.cumsum(counts))),
            "pointers": EliasFano.of(np.append(0, np.cumsum(fanout))),
            "successors": EliasFano.of(pairs),
            "backoff": left,
            "shares": share,
        }
    )


def look_up(
    trie: dict, words: np.ndarray, fanout: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and back-off weights of ``words``, and the shares of their ``fanout[i]`` successors each."""
    place = trie["words"].find(words)
    known = place >= 0
    at = np.maximum(place, 0)
    if not trie["words"].size:
        return np.zeros(len(words), np.uint32), np.zeros(len(words), np.uint16), np.full(len(successors), 65535, np.uint16)
    counts = np.where(known, trie["totals"][at + 1] - trie["totals"][at], 0).astype(np.uint32)
    backoff = np.where(known, trie["backoff"][at], 0).astype(np.uint16)
    first, end = (np.repeat(trie["pointers"][at + i].astype(np.int64), fanout) for i in (0, 1))
    end = np.where(np.repeat(known, fanout), end, 0)
    wanted = (np.repeat(at, fanout).astype(np.uint64) << _SUCCESSOR_BITS) | successors
    found = trie["successors"].find(wanted, first, end)
    shares = trie["shares"]
    pairs = np.where(found >= 0, shares[np.maximum(found, 0)], 65535) if len(shares) else np.full(len(found), 65535)
    return counts, backoff, pairs.astype(np.uint16)


def _scores(b: _Bucket, pairs: list[dict], triples: list[dict], n: int, v: int) -> pd.DataFrame:
    """Scores of a bucket's documents by the answers on its pairs and triples, with ``n`` tokens and ``v`` words in training."""
    b.add_triples(_joined(pairs, "shared") > 0)
    counts, backoff, share = _joined(pairs, "counts"), _restored(_joined(pairs, "backoff")), _restored(_joined(pairs, "shares"))
    pair_backoff, triple_share = _discounted(b.triple_context, b.triple_seen, len(b.context))
    pair_backoff[b.sent_pairs], triple_share[b.sent_triples] = _joined(triples, "backoff"), _joined(triples, "shares")
    plain = (counts + 1) / (n + v + 1)
    chance = (share + backoff[b.context] * plain[b.successor])[b.pair]
    chance[b.third] = _restored(triple_share)[b.triple] + _restored(pair_backoff)[b.pair[b.third - 1]] * chance[b.third]
    starts = np.cumsum(b.lengths) - b.lengths
    total = lambda x: np.add.reduceat(x, starts)
    return pd.DataFrame(
        {
            "doc_id": pd.array(b.doc_ids, dtype="Int64"),
            "n_tokens": b.lengths,
            "n_known": total((counts[b.word] > 0).astype(np.int64)),
            "train_tokens": n,
            "base_score": total(np.log10(plain)[b.word]),
            "score": total(np.log10(chance)),
        }
    )


def score_documents(documents: DataFrame, in_training: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows for which ``in_training`` holds.

    Words are parted by ASCII white space, with A-Z in lower case; one end token closes every text. One
    row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (each token by its own count, plus one) and
    ``score`` (each token after the two before it). Null texts count as
    empty and have the end token only. Without training rows every token has probability one.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BUCKET_BYTES
    n_tries = 2 * parts  # making a trie takes more memory for the same text than a bucket does
    tries = new_folder(spark, "tries")
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("bucket"),
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
    )

    @tidy
    def number(key: tuple, docs: pa.Table) -> pa.Table:
        return _number_words(key[0].as_py(), docs)

    tokens = stored_by(texts.groupBy("bucket").applyInArrow(number, _NUMBERED), "bucket", "tokens")
    buckets = spark.range(0, parts, 1, parts)

    @tidy
    def pairs_of(bucket: int, row: dict) -> pd.DataFrame:
        b = _Bucket(row)
        fanout, seen = _tally(b.context, len(b.words)), _tally(b.pair[b.training], len(b.context))
        return _frame(_requests(bucket, n_tries, b.words, fanout, _successor_codes(b.words)[b.successor], seen), _REQUEST)

    @tidy
    def triples_of(bucket: int, row: dict) -> pd.DataFrame:
        b = _Bucket(row)
        b.add_triples(_joined(read_rows(f"{pairs}/bucket={bucket}"), "shared") > 0)
        successors, seen = _successor_codes(b.words)[b.triple_successor[b.sent_triples]], b.triple_seen[b.sent_triples]
        return _frame(_requests(bucket, n_tries, b.sent_keys, b.sent_fanout, successors, seen), _REQUEST)

    @tidy
    def answer(requests: pd.DataFrame) -> pd.DataFrame:
        return _frame(_answers(requests, tries), _ANSWER)

    def answers(wanted: Callable) -> DataFrame:
        def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for bucket in (i for batch in batches for i in batch["id"]):
                for row in read_rows(f"{tokens}/bucket={bucket}"):
                    yield wanted(bucket, row)

        return buckets.mapInPandas(ask, _REQUEST).groupBy("part").applyInPandas(answer, _ANSWER)

    pairs = stored_by(answers(pairs_of).repartition("bucket"), "bucket", "pairs")
    n, v = (x or 0 for x in spark.read.schema(_ANSWER).parquet(pairs).agg(F.sum("tokens"), F.sum("known_words")).first())

    @tidy
    def score(key: tuple, _: pd.DataFrame, triples: pd.DataFrame) -> pd.DataFrame:
        for row in read_rows(f"{tokens}/bucket={key[0]}"):
            return _scores(_Bucket(row), read_rows(f"{pairs}/bucket={key[0]}"), triples.to_dict("records"), n, v)
        return _frame([], _SCORES)

    triples = answers(triples_of).select("bucket", "part", "backoff", "shares")
    return buckets.groupBy("id").cogroup(triples.groupBy("bucket")).applyInPandas(score, _SCORES)
