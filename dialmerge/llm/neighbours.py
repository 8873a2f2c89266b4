"""Nearest neighbours by inner product over stable random projections.

Vectors are lengthened by one component so that all have the same norm; then
the largest inner product is the smallest distance.  Each is projected onto a
few Gaussian directions, and the projections are indexed by a kd-tree.  For a
query, leaves are visited by the distance of their box to the query's
projection.  The vectors in them are compared exactly.

A projected distance divided by the true one is chi-square distributed, which
gives the stopping test: once the next leaf lies so far that a vector closer
than the k-th best found would project there with probability 1 - CONFIDENCE
only, the search ends.

Rows and queries are cut into blocks, every pair of blocks is one task's
group, and each block of rows has an index of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIRECTIONS = 8
CONFIDENCE = 0.98
LEAF = 128
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
SEED = 7


def _chi_square(x: np.ndarray, degrees: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    terms = sum(half ** i / math.factorial(i) for i in range(degrees // 2))
    return 1 - np.exp(-half) * terms


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The kd-tree's leaves: halves along the widest direction until LEAF points are left."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        open_ += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return done


class Index:
    """The kd-tree over one block's projected vectors; equal vectors are one point."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, keep: int):
        order = np.argsort(ids, kind="stable")
        distinct, self.owner = np.unique(vectors[order], axis=0, return_inverse=True)
        by_owner = np.argsort(self.owner.ravel(), kind="stable")
        starts = np.searchsorted(self.owner.ravel()[by_owner], np.arange(len(distinct) + 1))
        #: Of equal vectors the smallest ids; more than keep can't be among the nearest.
        members = (order[by_owner[a:min(b, a + keep)]] for a, b in zip(starts, starts[1:]))
        self.ids = [np.repeat(ids[m], copies[m])[:keep] for m in members]
        self.vectors = distinct
        norms = (distinct ** 2).sum(1)
        self.reach = norms.max()
        longer = np.sqrt(np.maximum(self.reach - norms, 0))
        self.directions = np.random.default_rng(SEED).standard_normal((distinct.shape[1] + 1, DIRECTIONS))
        projected = np.hstack([distinct, longer[:, None]]) @ self.directions
        self.leaves = _leaves(projected)
        self.low = np.array([projected[r].min(0) for r in self.leaves])
        self.high = np.array([projected[r].max(0) for r in self.leaves])

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the k nearest distinct vectors found for each query, and their inner products."""
        projected = queries @ self.directions[:-1]
        away = sum(np.maximum(np.maximum(self.low[None, :, j] - projected[:, None, j],
                                         projected[:, None, j] - self.high[None, :, j]), 0) ** 2 for j in range(DIRECTIONS))
        order = np.argsort(away, axis=1, kind="stable")
        rows = np.full((len(queries), k), -1)
        best = np.full((len(queries), k), -np.inf)
        lengths = (queries ** 2).sum(1) + self.reach
        active, at, step = np.arange(len(queries)), 0, max(1, -(-4 * k // LEAF))
        while len(active) and at < len(self.leaves):
            visit = order[active, at:at + step]
            for leaf in np.unique(visit):
                who = active[(visit == leaf).any(1)]
                members = self.leaves[leaf]
                scores = np.hstack([best[who], queries[who] @ self.vectors[members].T])
                named = np.hstack([rows[who], np.broadcast_to(members, (len(who), len(members)))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best[who], rows[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(named, top, 1)
            at, step = at + step, 2 * step
            if at < len(self.leaves):
                farthest = np.maximum(lengths[active] - 2 * best[active].min(1), 1e-12)
                active = active[_chi_square(away[active, order[active, at]] / farthest, DIRECTIONS) < CONFIDENCE]
        return rows, best


def _long(n: int) -> Column:
    return F.lit(n).cast("long")


def nearest(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The k rows with the largest inner product for every query: query_id, rank, key, score.

    queries has the columns of rows; a row is no neighbour of a query with
    its key.  Ranks begin at 1; ties go to the smaller key.  Vectors that are
    NULL, all zero or hold a NULL, NaN or infinite component take no part,
    and vectors are compared with those of equal length.  Repeated keys in
    rows are each a neighbour; in queries they are searched once.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull()
    rows, queries = (d.where(sound).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                     for d in (rows, queries))
    queries = queries.dropDuplicates(["id"])
    row_blocks, query_blocks = (max(1, -(-d.count() // n)) for d, n in ((rows, BLOCK_ROWS), (queries, BLOCK_QUERIES)))
    block = [F.size("vector").alias("length"), "id", "vector"]
    # equal rows are one with its number; more than k + 1 can't be among the nearest
    rows = rows.groupBy("id", "vector").agg(F.least(F.count(F.lit(1)), F.lit(k + 1)).alias("copies"))
    rows = rows.select(*block, "copies", F.pmod(F.xxhash64("id", "vector"), F.lit(row_blocks)).alias("r"),
                       F.explode(F.sequence(*map(_long, (0, query_blocks - 1)))).alias("q"))
    queries = queries.select(*block, F.explode(F.sequence(*map(_long, (0, row_blocks - 1)))).alias("r"),
                             F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("q"))

    def search(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if there.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        index = Index(there["id"].to_numpy(), np.stack(there["vector"]), there["copies"].to_numpy(), k + 1)
        wanted = np.stack(asked["vector"])
        found, scores = index.search(wanted, min(k + 1, len(index.vectors)))
        out = []
        for query, members, values in zip(asked["id"], found, scores):
            ids = [index.ids[m] for m in members]
            near = pd.DataFrame({"id": np.concatenate(ids), "score": np.repeat(values, [len(i) for i in ids])})
            near = near[near["id"] != query].sort_values(["score", "id"], ascending=[False, True]).head(k)
            out.append(near.assign(query_id=query))
        return pd.concat(out)[["query_id", "id", "score"]]

    groups = ["length", "r", "q"]
    found = rows.groupBy(*groups).cogroup(queries.groupBy(*groups)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
