"""Importance resampling: draw the documents that look most like a target text collection.

Texts are folded to lower case (A to Z only) and cut into words.  A feature is
a run of one to ``longest`` consecutive words, and features are hashed into
buckets by their CRC-32.  A bucket's gain says how much more often it occurs in
the target texts than in the documents; a document's weight is the mean gain
of its features.  Adding Gumbel noise to the weights and taking the highest
scores draws without replacement, each document by its weight.

A few frequent words make up most of every text.  Their checksums, and the
buckets of frequent word pairs, are computed once and sent to all workers; any
other word is hashed where it occurs.  Both ways give the same buckets, so the
vocabulary decides about speed only.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmerge.llm.common import cut_lineage
from dialmerge.llm.tokens import portions
from dialmerge.operators.files import ordered_number

HEAD_WORDS = 1 << 15   # frequent words, and as many pairs, that every worker gets
_HEAD_BYTES = 64       # a longer word or pair isn't sent around, however frequent
_COUNTED = 1 << 19     # distinct words or pairs a task counts before it drops the rarer half

# Digits, a to z and all bytes of non-ASCII characters stay, A to Z are lowered and the rest parts words.
_FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The folded words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class _States(dict):
    """CRC-32 of frequent words; that of any other word is computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Features:
    """Turns texts into feature buckets."""

    def __init__(self, buckets: int, longest: int, words=(), pairs=()):
        self.buckets, self.longest = buckets, longest
        self.states = _States((w, crc32(w)) for w in words)
        self.pairs = {pair: crc32(b" ".join(pair)) for pair in pairs}

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all features of all texts, and the number of words and of features in each text."""
        words = [words_of(t) for t in texts.cast(pa.binary()).to_pylist()]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        if self.longest == 1:
            found = np.fromiter(map(self.states.__getitem__, chain.from_iterable(words)), np.uint32, counts.sum())
            return found % np.uint32(self.buckets), counts, counts
        found = []
        for text in words:
            states = [self.states[w] for w in text]
            found += states
            for length in range(2, min(self.longest, len(text)) + 1):
                # a checksum goes on from where that of the shorter run ended
                ends = text[length - 1:]
                if length == 2:
                    states = [self.pairs.get((w, end)) or crc32(b" " + end, s) for w, end, s in zip(text, ends, states)]
                else:
                    states = [crc32(b" " + end, s) for end, s in zip(ends, states)]
                found += states
        sizes = sum(np.maximum(counts - k, 0) for k in range(self.longest))
        return np.array(found, np.uint32) % np.uint32(self.buckets), counts, sizes


def _texts(docs: DataFrame, text: str, *keys: str) -> DataFrame:
    return docs.select(*keys, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))


def frequent_runs(docs: DataFrame, text: str, length: int, most: int = HEAD_WORDS) -> list:
    """About the most frequent words (length 1) or word pairs (2) of all texts, as bytes or pairs of bytes.

    Every task counts all of its texts and passes on its most frequent ones, so
    the sums of rarer ones may be too low, which costs a little speed later.
    """
    def count(batches):
        seen = Counter()
        for batch in batches:
            for part in portions(batch, "_text"):
                for t in part["_text"].cast(pa.binary()).to_pylist():
                    words = words_of(t)
                    seen.update(words if length == 1 else map(b" ".join, zip(words, words[1:])))
                if len(seen) > _COUNTED:
                    seen = Counter(dict(seen.most_common(_COUNTED // 2)))
        top = [(k, n) for k, n in seen.most_common(most) if len(k) <= _HEAD_BYTES and n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                                         ["run", "n"])

    found = _texts(docs, text).mapInArrow(count, "run binary, n long")
    top = found.groupBy("run").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "run").limit(most).collect()
    return [bytes(r.run) if length == 1 else tuple(bytes(r.run).split(b" ")) for r in top]


def bucket_totals(docs: DataFrame, text: str, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def total(batches):
        sums = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for part in portions(batch, "_text"):
                sums += np.bincount(features.of(part["_text"])[0], minlength=features.buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(sums[used])], ["bucket", "n"])

    found = _texts(docs, text).mapInArrow(total, "bucket long, n long")
    out = np.zeros(features.buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    b = len(source)
    # whole numbers stay exact up to the division, however many features there are
    ratio = [(int(t) + 1) * (int(source.sum()) + b) / ((int(s) + 1) * (int(target.sum()) + b)) for s, t in zip(source, target)]
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(key: Column, seed: str) -> Column:
    """Thousandths of Gumbel noise that depends on seed and key alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def weigh(docs: DataFrame, features: Features, gains: np.ndarray, key: str, text: str) -> DataFrame:
    """key, n_words, n_features and weight of every document."""
    def score(batches):
        for batch in batches:
            for part in portions(batch, "_text"):
                found, words, counts = features.of(part["_text"])
                sums = np.diff(np.concatenate([[0], np.cumsum(gains[found])])[np.concatenate([[0], np.cumsum(counts)])])
                yield pa.RecordBatch.from_arrays(
                    [part[key], pa.array(words), pa.array(counts), pa.array(sums // np.maximum(counts, 1))],
                    [key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return _texts(docs, text, key).mapInArrow(score, f"`{key}` {kind}, n_words long, n_features long, weight long")


def rank_by_importance(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
                       min_words: int = 20, buckets: int = 10000, longest: int = 1, seed: str = "2024") -> DataFrame:
    """Every document's key, n_words, n_features, weight and score, and the rank of those that are drawn.

    Of the N documents with at least min_words words, the floor(percent * N /
    100) highest scores are drawn and ranked from 1; the others' rank is NULL.
    Equal scores rank by key.  target holds the texts to resemble, under the
    same column name.

    NULL and empty texts have no feature and weight 0.  Rows that repeat a key
    share its noise; each is a document of its own.  A NULL key counts as empty
    text.  Without target texts every gain follows from the documents alone.
    """
    runs = [frequent_runs(docs, text, length) for length in range(1, min(longest, 2) + 1)]
    features = Features(buckets, longest, *runs)
    gains = bucket_gains(bucket_totals(docs, text, features), bucket_totals(target, text, features))
    weighed = weigh(docs, features, gains, key, text)
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)))
    fits = F.col("n_words") >= min_words
    drawn = scored.where(fits).count() * percent // 100
    ranked = ordered_number(scored, [fits.desc(), F.desc("score"), F.col(key)], "rank")
    return ranked.withColumn("rank", F.when(fits & (F.col("rank") <= drawn), F.col("rank")))


def draw(docs: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; see rank_by_importance."""
    ranked = rank_by_importance(docs, target, key, **options).where("rank IS NOT NULL").select(key).distinct()
    return docs.join(ranked, key, "left_semi")
