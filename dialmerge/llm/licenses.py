"""License notices in documents, found by MinHash over overlapping text windows.

Notices are compared by their runs of five words.  A document is cut into
overlapping windows about as long as a notice, so that a notice fills a good
part of some window.  The smallest hashes of the window under many hash
functions, one per band, are joined with those of the notices; there are
enough bands that a notice as altered as CONTAINED allows shares one with
probability RETRIEVED at least.  A notice then counts if the window really
holds that share of its runs, and no similar notice of another license a
larger share.

Windows without any run of a notice can't share a smallest hash with it, so
they are left out before hashing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINED = 0.8
RETRIEVED = 0.999

# Notices by SPDX identifier: the short forms and the openings of the long ones.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    *((f"{name}-or-later", f"under the terms of the GNU {kind} Public License as published by the Free Software "
                           f"Foundation, either version {version} of the License, or (at your option) any later version")
      for name, kind, version in [
          ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
          ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
          ("AGPL-3.0", "Affero General", "3")]),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}") for name, kind, version in [
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((f"CC-{name}-4.0", f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License")
      for name, terms in [("BY-SA", "ShareAlike"), ("BY-NC", "NonCommercial"), ("BY-ND", "NoDerivatives"),
                          ("BY-NC-SA", "NonCommercial-ShareAlike"), ("BY-NC-ND", "NonCommercial-NoDerivatives")]),
]


def shingles(text: Column) -> Column:
    """Hashes of all runs of SHINGLE_WORDS words in lower case; empty for fewer words or NULL."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    last = SHINGLE_WORDS - 1
    return F.transform(F.array(words), lambda w: F.when(F.size(w) > last, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 1 - last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))).otherwise(F.array().cast("array<bigint>")))[0]


def _window(size: Column) -> Column:
    """Runs in the windows that a notice of so many runs is sought in: 3, 6, 12 ... so that it fills a third at least."""
    return (3 * F.pow(F.lit(2.0), F.greatest(F.lit(0.0), F.ceil(F.log2(size / 2))))).cast("int")


def bands(contained: float = CONTAINED, retrieved: float = RETRIEVED) -> int:
    """Bands needed for a notice that fills a third of its window and keeps the share contained of its runs."""
    similar = contained / (3 + 1 - contained)
    return math.ceil(math.log(1 - retrieved) / math.log(1 - similar))


def _smallest(runs: Column) -> Column:
    """Per band, the smallest hash of the runs."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands())), lambda b: F.array_min(F.transform(runs, lambda h: F.xxhash64(b, h))))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """license, runs, window of every notice with at least one run."""
    rows = F.array(*(F.struct(F.lit(n).alias("license"), F.lit(t).alias("notice")) for n, t in notices))
    table = spark.range(1).select(F.inline(rows)).select("license", F.array_distinct(shingles(F.col("notice"))).alias("runs"))
    return table.where(F.size("runs") > 0).withColumn("window", _window(F.size("runs")))


def find_licenses(docs: DataFrame, key: str, text: str = "text", notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per key and license it carries: key, license, contained, first_word.

    contained is the largest share of a notice's runs found together, and
    first_word where the first such window begins.  Texts without a notice,
    NULL and short ones have no row; repeated keys are taken together.
    """
    table = notice_table(docs.sparkSession, NOTICES if notices is None else notices)
    known = table.collect()  # as long as the list of notices
    if not known:
        return docs.select(key, F.lit("").alias("license"), F.lit(0.0).alias("contained"), F.lit(0).alias("first_word")).limit(0)
    every = F.array(*(F.lit(h) for h in sorted({h for r in known for h in r["runs"]})))
    found = docs.select(F.col(key).alias("key"), shingles(F.col(text)).alias("all")).where(F.arrays_overlap("all", every))
    steps = F.array(*(F.lit(w) for w in sorted({r["window"] for r in known})))
    windows = found.select("key", "all", F.explode(steps).alias("window"))
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.greatest(F.col("window") / 3, F.lit(1)).cast("int"))
    cut = F.filter(F.transform(starts, lambda s: F.struct(s.alias("first_word"), F.slice("all", s + 1, F.col("window")).alias("part"))),
                   lambda w: F.arrays_overlap(w["part"], every))
    windows = windows.select("key", "window", F.inline(cut))
    probes = windows.select("key", "window", "first_word", "part", F.posexplode(_smallest(F.col("part"))).alias("band", "least"))
    notices_known = F.array(*(F.struct(F.lit(r["license"]).alias("license"), F.array(*map(F.lit, r["runs"])).alias("runs")) for r in known))
    rivals = F.filter(notices_known, lambda n: (n["license"] != F.col("license")) & (
        2 * F.size(F.array_intersect(n["runs"], F.col("runs"))) >= F.size("runs")))
    entries = table.select("license", "runs", "window", rivals.alias("rivals"), F.posexplode(_smallest(F.col("runs"))).alias("band", "least"))
    share = F.size(F.array_intersect("part", "runs")) / F.size("runs")
    hits = probes.join(entries, ["window", "band", "least"]).withColumn("contained", share).where(F.col("contained") >= CONTAINED) \
        .where(~F.exists("rivals", lambda r: F.size(F.array_intersect(F.col("part"), r["runs"])) / F.size(r["runs"]) > F.col("contained")))
    return hits.groupBy(F.col("key").alias(key), "license").agg(
        F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
