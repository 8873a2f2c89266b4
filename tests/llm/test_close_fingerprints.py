"""Links between fingerprints one bit apart."""

from dialmerge.llm import simhash


def test_links_of_one_bit_are_complete(spark):
    prints = spark.createDataFrame([(3,), (4,), (6,), (7,)], "fp long")
    found = {frozenset((r.a, r.b)) for r in simhash.close_fingerprints(prints, 1).collect()}
    assert found == {frozenset(p) for p in [(3, 7), (4, 6), (6, 7)]}
