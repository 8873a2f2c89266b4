"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter 1- to 3-grams in order of
frequency.  A text is compared by its own profile: each of its n-grams adds
how many places it lies from its place in the language profile, and a fixed
penalty where the profile lacks it.  The language with the smallest sum wins.

N-grams are packed into 64-bit integers (21 bits a character), so counting a
text is a sort of one integer array, whatever its length.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm.common import sample_classes

PROFILE_SIZE = 300
TRAINING_DOCS = 1500
UNKNOWN = "und"
GAP = 1  # code of a word boundary; no letter has it


@cache
def _letter_codes() -> np.ndarray:
    """Per code point: itself for a letter, GAP for anything else."""
    return np.fromiter((c if chr(c).isalpha() else GAP for c in range(sys.maxunicode + 1)), np.uint64,
                       sys.maxunicode + 1)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-grams of a text's words and their counts; empty without a letter."""
    raw = np.frombuffer(("\n" + (text or "").lower() + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = _letter_codes()[raw]
    gap = codes == GAP
    codes = codes[~(gap & np.roll(gap, 1)) | (np.arange(len(codes)) == 0)]
    if len(codes) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    shift = np.uint64(21)
    pairs = (codes[:-1] << shift) | codes[1:]
    triples = ((pairs[:-1] << shift) | codes[2:])[codes[1:-1] != GAP]
    return np.unique(np.concatenate([codes[codes != GAP], pairs, triples]), return_counts=True)


def ranked_grams(text: str | None, size: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by code."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(docs: DataFrame, text: str, lang: str, key: str, size: int = PROFILE_SIZE,
                 max_docs: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """Profile of every language in lang, from about max_docs documents of each.

    Counting runs on the executors; the driver gets size n-grams per language.
    """
    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                parts = [gram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                total = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams))
                yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": total.astype(np.int64)})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    sample, _ = sample_classes(labelled, "lang", "key", max_docs)
    counted = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size).toPandas()
    return {name: g.sort_values("place")["gram"].to_numpy(np.uint64) for name, g in top.groupby("lang")}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """Add lang_pred and score to every row of docs; existing columns of these names are replaced.

    score is 1 for a text whose n-grams all hold the same places as in the
    language's profile and 0 for one that shares none.  A NULL text, a text
    without a letter, and any text when there are no profiles get `und` and
    0.  Ties go to the language first in code-point order.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.uint64)
    places = np.full((len(names), len(known) + 1), -1, np.int64)  # the last column stands for unknown n-grams
    for row, name in enumerate(names):
        places[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(value: str | None) -> tuple[str, float]:
        grams = ranked_grams(value, size)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        theirs = places[:, at]
        distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(grams)))).sum(1)
        best = int(distance.argmin())
        return names[best], float(1 - distance[best] / (size * len(grams)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    found = predict(F.col(text).cast("string"))
    return docs.withColumn("_language", found).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
