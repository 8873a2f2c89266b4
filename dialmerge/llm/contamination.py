"""Benchmark passages in training text, found with spaced seeds.

A spaced seed is a fixed mask over a run of words: the words it selects are
hashed, the others ignored, so one changed word costs only the seeds that
select it.  The seeds of all benchmark texts form a sorted table.  Every
position of every document is looked up in it, and around each match the two
texts are laid side by side: an overlap counts where most words of a whole
stretch agree.

The benchmark is taken in blocks of bounded size, and documents are never
shuffled or paired.  A passage that a third of all documents share costs each
of them the same few lookups.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Selected places of each mask; any run of its length with few changes keeps a match in one of them.
SEEDS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 8, 9), (0, 1, 2, 5, 6, 10), (0, 1, 2, 3, 4, 5))
STRETCH = 13          # words compared side by side, or the whole benchmark text if shorter
AGREEMENT = 0.8       # share of them that must be equal
EXACT_BELOW = 8       # benchmark texts of fewer words must agree in all of them
PHRASE_WORDS = 4      # and those of fewer than these are ordinary phrases, unless they are the whole document
BLOCK_WORDS = 1 << 20  # words of the benchmark that a task holds at a time
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _needed(n: int) -> int:
    """Words that must agree in a stretch of a benchmark text of n words."""
    return n if n < EXACT_BELOW else math.ceil(AGREEMENT * min(n, STRETCH))


@lru_cache(maxsize=None)
def _masks(n: int) -> tuple[tuple[int, ...], ...]:
    """The masks for a benchmark text of n words.

    A text shorter than a stretch is cut into blocks, three more than words
    may change; each mask leaves out as many blocks as words may change.
    """
    if n >= STRETCH:
        return SEEDS
    changes = n - _needed(n)
    blocks = np.array_split(np.arange(n), changes + 3) if changes else [np.arange(n)]
    return tuple(tuple(np.concatenate(kept).tolist()) for kept in combinations(blocks, len(blocks) - changes)) if n else ()


def _seed_hashes(ids: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the selected words at every position where the mask fits."""
    n = max(0, len(ids) - mask[-1])
    out = np.full(n, mask[-1], np.uint64)
    for place in mask:
        out = (out ^ ids[place:place + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Benchmark:
    """One block of benchmark texts: numbered words and the sorted table of their seeds."""

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[str, int] = {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(t)], np.int64)
                      for t in texts]
        self.tables = []
        holders = defaultdict(list)
        for number, words in enumerate(self.items):
            for mask in _masks(len(words)):
                holders[mask].append(number)
        for mask, numbers in holders.items():
            # a text shorter than a stretch is compared as a whole, so its first place is enough
            hashes = [_seed_hashes(i, mask)[:None if len(i) >= STRETCH else 1] for i in map(self.items.__getitem__, numbers)]
            item = np.repeat(numbers, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, np.int64)])
            flat = np.concatenate(hashes or [np.empty(0, np.uint64)])
            order = np.argsort(flat, kind="stable")
            self.tables.append((mask, flat[order], item[order], place[order]))

    def _alignments(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """(item, where the item would begin in the text) for every seed the text shares with the table."""
        known, found = ids >= 0, set()
        for mask, hashes, item, place in self.tables:
            n = len(ids) - mask[-1]
            if n <= 0 or not len(hashes) or len(mask) < PHRASE_WORDS and len(mask) != len(ids):
                continue
            at = np.flatnonzero(np.logical_and.reduce([known[p:p + n] for p in mask]))
            looked = _seed_hashes(ids, mask)[at]
            low, high = np.searchsorted(hashes, looked), np.searchsorted(hashes, looked, "right")
            size = high - low
            entry = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
            found.update(zip(item[entry].tolist(), (np.repeat(at, size) - place[entry]).tolist()))
        return found

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, first word, words, equal words) of every overlap with an item; those with one item are disjoint."""
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in words_of(text)], np.int64)
        found = defaultdict(list)
        for item, start in self._alignments(ids):
            theirs = self.items[item]
            stretch = min(STRETCH, len(theirs))
            first, last = max(0, start), min(len(ids), start + len(theirs))
            if last - first < stretch:
                continue
            equal = np.concatenate([[0], np.cumsum(ids[first:last] == theirs[first - start:last - start])])
            good = np.flatnonzero(equal[stretch:] - equal[:-stretch] >= _needed(len(theirs)))
            for run in np.split(good, np.flatnonzero(np.diff(good) > stretch) + 1) if len(good) else ():
                a, b = int(run[0]), int(run[-1]) + stretch
                found[item].append((first + a, np.diff(equal[a:b + 1])))
        return [(item, *row) for item, stretches in found.items() for row in _disjoint(stretches, len(ids), len(self.items[item]))]


def _disjoint(stretches: list[tuple[int, np.ndarray]], size: int, item_size: int) -> list[tuple[int, int, int]]:
    """(first word, words, equal words) of stretches (first word, which words agree), the closest first.

    Where two share words the closer one has them; the other's rest counts if
    it is over half a stretch long and agrees as well.
    """
    rows, free = [], np.ones(size if len(stretches) > 1 else 0, bool)
    for first, same in sorted(stretches, key=lambda s: (-int(s[1].sum()), s[0])):
        left = np.flatnonzero(free[first:first + len(same)]) if rows else np.arange(len(same))
        for part in np.split(left, np.flatnonzero(np.diff(left) > 1) + 1):
            n, equal = len(part), int(same[part].sum())
            if n and (n == len(same) or 2 * n > min(STRETCH, item_size) and equal >= AGREEMENT * n):
                rows.append((first + int(part[0]), n, equal))
                free[first + int(part[0]):first + int(part[-1]) + 1] = False
    return rows


@lru_cache(maxsize=1)
def _prepared(texts: tuple[str, ...]) -> Benchmark:
    return Benchmark(list(texts))


def _blocks(benchmark: DataFrame, item: str, text: str):
    """(ids, texts) of the distinct benchmark texts, in blocks of about BLOCK_WORDS words."""
    distinct = benchmark.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(item).alias("item"))
    ids, texts, size = [], [], 0
    for row in distinct.orderBy("item", "text").toLocalIterator():
        n = len(words_of(row["text"]))
        if not n:
            continue
        if texts and size + n > BLOCK_WORDS:
            yield ids, tuple(texts)
            ids, texts, size = [], [], 0
        ids, texts, size = [*ids, row["item"]], [*texts, row["text"]], size + n
    yield ids, tuple(texts)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Add overlaps to every row of docs: array of (item, first_word, n_words, n_equal), empty if clean.

    An overlap is a stretch of STRETCH words (the whole benchmark text if
    that is shorter) of which AGREEMENT agree place by place, extended over
    all such stretches.  Every copy or part of a benchmark text is
    reported, under the smallest id that carries the text.  Of benchmark texts
    below EXACT_BELOW words all words must agree, and those below PHRASE_WORDS
    must be the whole document.  NULL texts overlap nothing.  An existing
    column overlaps is replaced.
    """
    kind = benchmark.schema[item].dataType.simpleString()
    fields = f"array<struct<item:{kind},first_word:int,n_words:int,n_equal:int>>"
    context = docs.sparkSession.sparkContext

    def against(ids: list, texts: tuple[str, ...]):
        shared = context.broadcast((ids, texts))

        @F.pandas_udf(fields)
        def overlaps(values: pd.Series) -> pd.Series:
            names, known = shared.value
            table = _prepared(known)
            return pd.Series([[{"item": names[i], "first_word": a, "n_words": n, "n_equal": e}
                               for i, a, n, e in sorted(table.overlaps(v))] for v in values])

        return overlaps(F.col(text).cast("string"))

    return docs.withColumn("overlaps", F.concat(*(against(*b) for b in _blocks(benchmark, item, item_text))))
