"""Neighbours among repeated rows, searched in several blocks."""

import numpy as np

from dialmerge.llm import neighbours


def test_repeats_are_each_a_neighbour_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    vectors = np.random.default_rng(2).standard_normal((400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 3 + [(500 + i, vectors[9].tolist()) for i in range(30)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), "vec_id", "embedding", 5).collect()
    ids, all_vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits, queries = 0, sorted({i for i in ids.tolist() if i % 20 == 0})
    for q in queries:
        scores = all_vectors @ all_vectors[ids == q][0]
        best = sorted((round(-s, 9), i) for s, i in zip(scores, ids.tolist()) if i != q)[:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        hits += sum(min(got.count(i), [b for _, b in best].count(i)) for i in set(got))
    assert len(found) == 5 * len(queries) and hits >= 0.9 * len(found)
