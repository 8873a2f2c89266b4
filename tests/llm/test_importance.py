import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from dialmerge.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(docs, target, longest, buckets, percent, min_words):
    """The same by definition, on one machine."""
    of = {i: features(text, longest) for i, text in docs}
    bucket = lambda f: crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, fs in of.values() for f in fs)
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (n, fs) in of.items():
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in of if of[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_ranks_follow_the_definition(spark):
    rng = random.Random(1)
    words = ["the", "The", "río", "Río", "x1", "don't", "a_b", "ÀB", "zebra", "--", "9", "\n", "\0q"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "only " * 3000), (303, docs[0][1])]
    target = ["zebra x1 zebra 9", None, "the zebra"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("the caller's")).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2, 3):
        found = resampling.rank_by_importance(frame, wanted, longest=longest, buckets=97, percent=30).collect()
        assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == \
            expected(docs, target, longest, 97, 30, 20), longest
    drawn = resampling.draw(frame, wanted)
    assert drawn.columns == frame.columns and 0 < drawn.count() <= 30


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert resampling.rank_by_importance(none, some).count() == 0
    assert resampling.rank_by_importance(some, none, min_words=1, percent=100).count() == 3
