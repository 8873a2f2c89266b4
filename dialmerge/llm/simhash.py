"""Near-duplicate documents by SimHash fingerprints and a table of the codes around them.

A fingerprint bit is set where more than half of a text's shingle hashes have
it set, so similar texts differ in few bits.

Finding fingerprints within d bits of each other: each fingerprint and all
codes one bit from it are entries of one table.  Two fingerprints up to two
bits apart always meet: at either one's own code if one bit apart, and at
the code between them if two apart.  As an entry holds the whole code, only
close fingerprints share it - at most 65 of them for a ball of radius one -
so thousands of near copies cost a fixed number of entries each and no pairs.
Each fingerprint is linked to the smallest one it shares an entry with, after
a check of the complete distance.  For links of one bit, it is linked to the
fingerprints among its codes instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm.common import cut_lineage
from dialmerge.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned 64-bit number.

    Words are what lies between ASCII white space, with A-Z lower-cased.  A
    text shorter than a shingle is one shingle; a text without words gets 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = found[start:start + _CHUNK + words - 1] if n > 1 else found
        joined = zip(*(part[i:] for i in range(words))) if n > 1 else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in joined), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def _ball(bits: int) -> list[int]:
    """What to flip to get every code within so many bits (0 or 1), as signed 64-bit masks."""
    masks = [0, *(1 << p for p in range(64))] if bits else [0]
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints fp up to max_bits (0 to 2) apart.

    Not every pair is listed: fingerprints that share a table entry are all
    linked to the smallest there, or for one bit to the one whose own code it is.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("balls of radius one cover distances up to two bits")
    masks = F.array(*(F.lit(m) for m in _ball(min(max_bits, 1))))
    entries = prints.select("fp", F.explode(masks).alias("_flip")).select("fp", F.col("fp").bitwiseXOR(F.col("_flip")).alias("code"))
    centre = F.min("fp" if max_bits == 2 else F.when(F.col("fp") == F.col("code"), F.col("fp"))).over(Window.partitionBy("code"))
    return entries.select(F.col("fp").alias("a"), centre.alias("b")).where("a != b") \
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, key: str, text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: key, fp (signed 64-bit fingerprint), component.

    component is the smallest key that chains of fingerprints up to max_bits
    apart reach, the document itself included.  NULL, empty and blank texts
    have fingerprint 0.  Equal texts share a component.  Repeated rows are
    each returned.  A NULL key stays NULL and doesn't count for the smallest.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    marked = cut_lineage(docs.select(key, fingerprint(F.col(text).cast("string")).alias("fp")))
    prints = marked.groupBy("fp").agg(F.min(key).alias("first"))
    nodes = connected_components(close_fingerprints(prints, max_bits))
    grouped = prints.join(nodes, prints["fp"] == nodes["node"], "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component"))
    found = grouped.join(least, "root").select("fp", "component")
    return marked.join(found, "fp").select(key, "fp", "component")
