"""Mixing sources of which one document is very long."""

import random

from pyspark.sql import functions as F

from dialmerge.llm import mixing


def test_targets_are_met_past_a_long_document(spark):
    rng = random.Random(3)
    rows = [(s * 1000 + i, f"s{s:02}", 600 if i == 0 else rng.randint(1, 10)) for s in range(40) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "doc_id", "source", "size", mixing.cycling_weights(docs, "source"))
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 5 for r in taken.collect())


def test_a_last_document_that_is_too_long_replaces_another(spark):
    """Few documents of like sizes: adding one more or none misses by half a document."""
    rng = random.Random(5)
    rows = [(s * 1000 + i, f"s{s:02}", rng.randint(300, 1200)) for s in range(20) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "doc_id", "source", "size", mixing.cycling_weights(docs, "source"))
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in taken)
