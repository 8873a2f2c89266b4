"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q: words q apart are
identical, it lasts several periods, and no neighbouring word goes on with it.

Seeds are found first.  In a run of period q, all but the last q words are
followed by the same word q places on, so a word sequence of that guaranteed
length occurs twice, q places apart.  Periods are taken in classes that double,
and for each class the sequences of the length guaranteed to its smallest
period are indexed.  They are longer than the period, and so the next place
where such a sequence occurs in the document is exactly q words on: it is enough
to pair every occurrence with the next one.  A sequence that occurs once
can't be part of a longer one that occurs twice, so each class looks only at
what the class before it left over.

A seed (place, lag) is then extended to both sides as long as words lag apart
are identical.  A table holds, for every lag, how far the text is covered;
seeds inside a covered stretch are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmerge.llm.tokens import portions

_RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _guaranteed(period: int, min_length: int, min_periods: int) -> int:
    """How many words of any run of at least this period are followed by the same word one period on."""
    return min(max(min_length, min_periods * q) - q for q in range(period, max(period, min_length) + 1))


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    out, same = np.zeros(len(values), bool), values[1:] == values[:-1]
    out[1:] |= same
    out[:-1] |= same
    return out


def _names(*parts: np.ndarray) -> np.ndarray:
    """A number for every distinct combination of the parts' values."""
    out = parts[0]
    for part in parts[1:]:
        out = np.unique(out.astype(np.int64) << 32 | part, return_inverse=True)[1]
    return out


def _first_places(words: np.ndarray, doc: np.ndarray, end_of: np.ndarray, size: int) -> np.ndarray:
    """Places of word sequences that may occur twice in their document, by a hash."""
    places = np.flatnonzero(np.arange(len(words)) + size <= end_of)
    factors = np.random.default_rng(7).integers(1 << 62, size=size + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashed = doc[places].astype(np.uint64) * factors[size]
    for k in range(size):
        hashed += (words[places + k].astype(np.uint64) + np.uint64(1)) * factors[k]
    order = np.argsort(hashed)
    return np.sort(places[order[_repeated(hashed[order])]])


def _matching_until(words: np.ndarray, at: int, lag: int, end: int) -> int:
    """The first place from at on whose word differs from the word lag places on, or end."""
    size = 16
    while at < end:
        stop = min(at + size, end)
        different = np.flatnonzero(words[at:stop] != words[at + lag:stop + lag])
        if len(different):
            return at + int(different[0])
        at, size = stop, size * 4
    return at


def find_runs(words: np.ndarray, counts: np.ndarray, min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """All runs of several documents as rows (start, length, period), by start and then period.

    words: a number for every word of all documents, one document after the
    other; counts: how many words each document has.  start counts through all
    words.  min_periods must be 3 or more, or next occurrences aren't enough.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    ends = np.cumsum(counts)
    end_of, doc = np.repeat(ends, counts), np.repeat(np.arange(len(counts)), counts)
    begin_of, longest = np.repeat(ends - counts, counts), int(counts.max(initial=0))
    size = _guaranteed(1, min_length, min_periods)
    places = _first_places(words, doc, end_of, size)
    names = _names(doc[places], *(words[places + k] for k in range(size)))
    found, low = [], 1  # periods from low to twice low
    while len(places) and min_periods * low <= longest:
        longer = _guaranteed(low, min_length, min_periods)
        if longer > size:  # a longer sequence is named by the names of its first and its last part
            named = np.full(len(words), -1, np.int64)
            named[places] = names
            fits = places + longer <= end_of[places]
            places, names = places[fits], names[fits]
            last = named[places + longer - size]
            places, names, size = places[last >= 0], _names(names[last >= 0], last[last >= 0]), longer
        order = np.argsort(names, kind="stable")
        lags = np.diff(places[order])
        seeds = np.flatnonzero((names[order][1:] == names[order][:-1]) & (lags >= low) & (lags < 2 * low))
        seeds = seeds[np.argsort(places[order[seeds]])]
        covered: dict[int, int] = {}
        for start, lag in zip(places[order[seeds]].tolist(), lags[seeds].tolist()):
            if start < covered.get(lag, 0):
                continue
            covered[lag] = stop = _matching_until(words, start + size, lag, int(end_of[start]) - lag)
            while start > begin_of[start] and words[start - 1] == words[start - 1 + lag]:
                start -= 1
            if stop + lag - start >= max(min_length, min_periods * lag):
                found.append((start, stop + lag - start, lag))
        kept = np.sort(order[_repeated(names[order])])
        places, names, low = places[kept], names[kept], 2 * low
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _describe(texts: pa.Array, min_length: int, min_periods: int) -> pa.Array:
    """Number of words, runs and collapsed text of every text."""
    split = pc.ascii_split_whitespace(texts)
    flat, doc = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(flat, "")  # white space at either end of a text leaves an empty word
    flat, doc = flat.filter(real), doc.filter(real).to_numpy()
    counts = np.bincount(doc, minlength=len(texts))
    runs = find_runs(flat.dictionary_encode().indices.to_numpy(), counts, min_length, min_periods)
    start, length, period = runs.T
    repeats = np.zeros(len(flat) + 1, np.int64)  # +1 where a run's second period begins, -1 behind its end
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats[:-1]) == 0
    collapsed = pc.binary_join(_lists(flat.filter(pa.array(kept)), np.bincount(doc[kept], minlength=len(texts))), " ")
    before = (np.cumsum(counts) - counts)[doc[start]]
    rows = pa.StructArray.from_arrays([pa.array(start - before), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), _lists(rows, np.bincount(doc[start], minlength=len(texts))), collapsed],
        ["n_words", "runs", "collapsed"])


def repeated_runs(text: Column, min_length: int = 6, min_periods: int = 4) -> Column:
    """n_words, runs and collapsed text, as one struct, of a text column.

    Words are what ASCII white space parts, numbered from 0.  runs lists start,
    length and period of every run of at least min_length words and
    min_periods periods, by start and then period.  collapsed is the text
    without what repeats a run's first period, joined by single spaces.

    NULL and empty texts have no words, no runs and an empty collapsed text.
    """
    def describe(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [_describe(part["text"], min_length, min_periods) for part in portions(batch)]
        return pa.concat_arrays(parts) if parts else _describe(texts, min_length, min_periods)

    return F.arrow_udf(describe, _RESULT)(F.coalesce(text.cast("string"), F.lit("")))
