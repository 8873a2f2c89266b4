"""Text quality by compression against good and bad reference text.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A text is compressed in blocks with each; how much
smaller one result is than the other, in proportion, tells which kind of text
it resembles.  A logistic curve turns that difference into the probability of
a good text.  The curve also sees how far the text compresses at all, since
a text that repeats itself shrinks to nothing with either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmerge.llm.common import fit_logistic, predict_logistic, sample_labelled

TRAINING_DOCS = 1500
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 4096
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple


def _blocks(text: str | None, size: int = BLOCK_BYTES) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i:i + size] for i in range(0, len(raw), size)]


def train_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the plain text itself where there is too little to train on."""
    samples = [b for t in texts for b in _blocks(t, 1024)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def measure(texts, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the compressed share, and terms of both."""
    packers = [zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(d)) if d else
               zstandard.ZstdCompressor(LEVEL) for d in (good, bad)]
    rows = []
    for text in texts:
        blocks = _blocks(text)
        with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        length = max(1, sum(map(len, blocks)))
        rows.append(((with_bad - with_good) / max(with_good, with_bad, 1), with_good / length, np.log(length)))
    d, share, length = np.array(rows, float).reshape(-1, 3).T
    return np.stack([d, share, length, d * d, share * share, share ** 3, d * share, share * length], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str,
                max_docs: int = TRAINING_DOCS) -> QualityModel:
    """Fit on about max_docs documents of each label (1 good, 0 bad), the bound on what the driver holds.

    Half of them train the dictionaries and the other half the curve.
    """
    sample, weights = sample_labelled(docs, labels, text, label, key, max_docs)
    sample = sample.orderBy(F.xxhash64("key"), "key").toPandas()
    for_curve = np.arange(len(sample)) % 2 == 1
    texts = {k: sample["text"][~for_curve & (sample["label"] == k)].tolist() for k in (1, 0)}
    good, bad = train_dictionary(texts[1]), train_dictionary(texts[0])
    rest = sample[for_curve]
    curve = fit_logistic(measure(rest["text"], good, bad), rest["label"].to_numpy(float),
                         rest["label"].map(weights).to_numpy(float))
    return QualityModel(good, bad, curve)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add score, the probability that a text is good; an existing column score is replaced.

    NULL counts as the empty text, which gets the curve's value at length zero.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(predict_logistic(model.curve, measure(texts, model.good, model.bad)))

    return docs.withColumn("score", score(F.col(text).cast("string")))
