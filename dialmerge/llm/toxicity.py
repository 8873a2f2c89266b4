"""Toxicity by a weighted lexicon with exception phrases.

The lexicon is learned from labelled documents: words and word beginnings
whose share among toxic documents is far above that among others, weighted by
the logarithm of that ratio.  Phrases of a lexicon word and its neighbour that
other documents use at least as often are exceptions and count nothing.

Texts are folded first: letters that look like Latin ones become Latin, and
digits or signs standing for a letter in a word become that letter.  One
Aho-Corasick pass finds the longest terms from left to right, so an exception
phrase hides the word in it.  The weights found, in total and for the text's
length, become a probability through a logistic curve.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmerge.llm.common import cut_lineage, fit_logistic, predict_logistic, sample_labelled

TRAINING_DOCS = 4000
MIN_DOCS = 4        # documents a term or an exception must occur in
MIN_WEIGHT = 2.0    # natural logarithm of the ratio of shares, at the least
PREFIXES = range(4, 13)

# Cyrillic and Greek letters and the Latin letters they look like.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁһкмтвнαορυκντιε", "aeopcyxijsdhkmtbhaopukvtie")
# Digits and signs used for a letter in a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_TO_LETTERS = str.maketrans(SUBSTITUTES)
# Digits and signs that touch a letter; exclamation marks at a word's end are punctuation.
_SUBSTITUTED = regex.compile(r"(?<![0-9@$!])[0-9@$!]++(?=[a-z])|(?<=[a-z])[0-9@$!]*[0-9@$]")
_MENTIONED = regex.compile(r"(?<![\w@$!.])@([a-z][a-z0-9@$!]*)")
_NOT_WORD = regex.compile(r"[\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]   # folded text after a space, a whole word if it ends with one -> weight
    curve: tuple


def _plain(text: str | None) -> str:
    """Lower-case text without accents or look-alikes."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text).translate(HOMOGLYPHS)
        text = regex.sub(r"\p{M}+", "", text)
    return text


def _letters(plain: str) -> str:
    plain = _SUBSTITUTED.sub(lambda m: m[0].translate(_TO_LETTERS), plain)
    return f" {_NOT_WORD.sub(' ', plain).strip()} "


def fold(text: str | None) -> str:
    """Lower-case words without accents, look-alikes or substitutes, each between single spaces."""
    return _letters(_plain(text))


def readings(text: str | None) -> str:
    """fold(text), then the words after a leading @ once more without it, as it may also address someone."""
    plain = _plain(text)
    named = _MENTIONED.findall(plain) if "@" in plain else []
    return _letters(plain) + (_letters(" ".join(named))[1:] if named else "")


def _terms(folded: str) -> set[str]:
    """Every word of a text, and its beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n}


def _phrases(folded: str, lexicon: dict[str, float]) -> set[str]:
    """Pairs of neighbouring words of which one is in the lexicon."""
    words = folded.split()
    listed = [f" {w} " in lexicon or any(f" {w[:n]}" in lexicon for n in PREFIXES) for w in words]
    return {f" {a} {b} " for a, b, x, y in zip(words, words[1:], listed, listed[1:]) if x or y}


def _holding(rows: DataFrame, terms_of, least: int) -> dict[str, int]:
    """How many of the rows' texts hold each term, for terms that at least so many hold."""
    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(terms_of(readings(text)))
            if found:
                yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    counted = rows.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return dict(map(tuple, counted.where(F.col("n") >= least).collect()))


def _automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in terms.items():
        automaton.add_word(term, weight)
    automaton.make_automaton()
    return automaton


def measure(texts, terms: dict[str, float]) -> np.ndarray:
    """Per text: the weight found, for its length and in total, both on a logarithmic scale."""
    automaton, rows = _automaton(terms), []
    for text in texts:
        # a word's two spaces are doubled so that neighbouring terms don't compete for one
        folded = readings(text).replace(" ", "  ")
        total = sum(w for _, w in automaton.iter_long(folded)) if terms else 0.0
        rows.append((np.log1p(1000 * total / (len(folded) + 200)), np.log1p(total)))
    return np.array(rows, float).reshape(-1, 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str,
                 max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on about max_docs documents of each label (1 toxic, 0 not).

    Three quarters of them give the lexicon and the others the curve.
    """
    sample, weights = sample_labelled(docs, labels, text, label, key, max_docs)
    sample = cut_lineage(sample.withColumn("curve", F.pmod(F.xxhash64(F.lit("curve"), "key"), F.lit(4)) == 0))
    toxic, clean = (sample.where(~F.col("curve") & (F.col("label") == k)) for k in (1, 0))
    n_toxic, n_clean = toxic.count(), clean.count()

    def weight(toxic_docs: int, clean_docs: int) -> float:
        """Logarithm of the ratio of shares, less 1.5 standard errors, so that chance finds stay out."""
        a, b = toxic_docs + 0.5, clean_docs + 0.5
        return float(np.log(a / (n_toxic + 1) * (n_clean + 1) / b) - 1.5 * np.sqrt(1 / a + 1 / b))

    often = _holding(toxic, _terms, MIN_DOCS)
    known = frozenset(often)
    rarely = _holding(clean, lambda folded: _terms(folded) & known, 1)
    terms: dict[str, float] = {}
    for term in sorted(often, key=lambda t: (len(t), t)):
        found = weight(often[term], rarely.get(term, 0))
        shorter = max((terms.get(term[:n], 0.0) for n in range(1, len(term))), default=0.0)
        if found >= MIN_WEIGHT and found > shorter + 0.5:   # a longer term must say more than its beginning
            terms[term] = found
    if terms:
        lexicon = dict(terms)
        innocent = _holding(clean, lambda folded: _phrases(folded, lexicon), MIN_DOCS)
        same = frozenset(innocent)
        guilty = _holding(toxic, lambda folded: _phrases(folded, lexicon) & same, 1)
        terms |= {t.replace(" ", "  ")[1:-1]: 0.0 for t, n in innocent.items() if weight(guilty.get(t, 0), n) <= 0}
    rest = sample.where("curve").select("text", "label").toPandas()
    curve = fit_logistic(measure(rest["text"], terms), rest["label"].to_numpy(float),
                         rest["label"].map(weights).to_numpy(float))
    return ToxicityModel(terms, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score, the probability that a text is toxic; an existing column score is replaced.

    NULL and empty texts hold no term and get the curve's lowest value.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(predict_logistic(model.curve, measure(texts, model.terms)))

    return docs.withColumn("score", score(F.col(text).cast("string")))
