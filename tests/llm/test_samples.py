from pyspark.sql import functions as F

from dialmerge.llm.common import _hash_bound, sample_classes


def test_samples_of_rare_shares_are_never_empty():
    assert _hash_bound(1.0) == 2**63 - 1 and abs(_hash_bound(0.5)) < 2
    assert _hash_bound(1e-9) - -2**63 == int(1e-9 * 2**64) - 1 > 10**10


def test_samples_have_about_the_wanted_size(spark):
    rows = spark.range(40000).select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    sample, weights = sample_classes(rows, "label", "id", 500)
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert weights == {0: 60, 1: 20} and all(400 < n < 600 for n in counts.values())
