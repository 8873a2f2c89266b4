"""Stages of the corpus pipeline on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_that_share_an_id_are_both_kept(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "house"))
    rows = [(1, one, "a"), (1, two, "a"), (2, one, "a"), (1, one, "b"), (None, two, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([one, two])


def test_own_columns_survive_all_stages(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(40))
    words = [" ".join(f"w{n * 31 + i * i}" for i in range(60)) for n in range(12)]
    rows = [(n, text, "en", f"s{n % 2}") for n, text in enumerate([*words, words[0], item, "1 2 3", None])]
    own = {"score": "mine", "target": "t", "col": "c", "lang_pred": "l", "copies": "k", "a.b": "dot", "overlaps": "o"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({k: F.lit(v) for k, v in own.items()})
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [set(range(14)), set(range(12)) | {13}, set(range(12))]
    for (name, stage), expected in zip(corpus_pipeline.STAGES[:4], [*left, None]):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", *own], name
        assert all([r[k] for k in own] == list(own.values()) for r in found), name
        assert expected is None or {r.doc_id for r in found} == expected, name
    assert 0 < len(found) and {r.doc_id for r in found} <= left[-1]
    index = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path))
    assert index.count() == len(found)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
