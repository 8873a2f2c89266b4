import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmerge.llm.repetition import find_runs, repeated_runs


def brute(words, min_length=6, min_periods=4):
    """Every run by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_length, min_periods * q):
                found.setdefault((i, length), q)  # the smallest period comes first
            i = j + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def texts():
    rng = random.Random(4)
    out = []
    for n in range(400):
        words = []
        while len(words) < rng.randint(0, 90):
            part = rng.choices("ab" if n % 3 else "abcdefgh", k=rng.randint(1, 9))
            words += (part * rng.choice([1, 1, 2, 4, 5, 9]))[:rng.randint(1, 60)]
        out.append(words)
    return out + [["a"] * 3000, list("ab") * 1500 + ["a"], [], ["a"] * 5, ["a"] * 6, list("abc") * 4, list("abc") * 3 + list("ab")]


@pytest.mark.parametrize("least", [(6, 4), (2, 3), (20, 4), (9, 5)])
def test_runs_equal_brute_force(least):
    docs = texts()
    numbers = np.array([ord(w) for d in docs for w in d], np.int64)
    counts = np.array([len(d) for d in docs])
    expected, at = [], 0
    for d in docs:
        expected += [[at + s, length, q] for s, length, q in brute(d, *least)]
        at += len(d)
    assert find_runs(numbers, counts, *least).tolist() == expected


def test_texts_are_described_and_collapsed(spark):
    docs = [" ".join(d) for d in texts()] + [None, "", " \n ", "  say  no\tno\nno no no no more\x1c ", "é é é é é é\xa0é"]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("runs", F.lit("the caller's"))
    for r in frame.repartition(3).select("doc_id", "runs", repeated_runs(F.col("text")).alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id] or "")
        runs = brute(words)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert r.runs == "the caller's" and r.found.n_words == len(words)
        assert [tuple(x) for x in r.found.runs] == runs
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert frame.limit(0).select(repeated_runs(F.col("text"))).count() == 0
