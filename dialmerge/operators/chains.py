"""Chains of calls: runs of one identity whose successive calls lie within the tolerance.

Chain starts come from the gap to the previous call of the identity.  The
previous call is found inside (identity, hour bucket) partitions, and for a
bucket's first call from the bucket summaries of the identity (one row per
bucket), so an identity holding a large share of all calls is still spread
over many partitions.  The spaced de-duplication follows "next kept" links
by pointer doubling, so it needs no per-chain arrays either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.functions.keys import fold_key
from dialmerge.operators.matching import DEFAULT_TOL, _band
from dialmerge.schemas import MATCH_KEYS
from dialmerge.session import save

K_COLS = ["k_phone", "k_lead", "k_list", "k_disposition"]
BUCKET_SECONDS = 3600


def with_identity(df: DataFrame) -> DataFrame:
    return df.withColumns({kc: fold_key(F.col(k)) for k, kc in zip(MATCH_KEYS, K_COLS)})


def with_chain(rows: DataFrame, tol: int = DEFAULT_TOL, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add _us (Date in microseconds) and _chain (the _us of the chain's first call).

    rows: identity columns K_COLS and a non-NULL Date.  A call starts a chain
    when it lies more than tol whole seconds after the previous call.
    """
    w_gap = _band(tol)
    rows = rows.withColumn("_us", F.unix_micros("Date")).withColumn(
        "_b", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(*K_COLS, "_b").orderBy("_us")
    by_bucket = Window.partitionBy(*K_COLS).orderBy("_b")
    summary = rows.groupBy(*K_COLS, "_b").agg(F.max("_us").alias("_bmax"))
    summary = summary.withColumn("_prev_bmax", F.lag("_bmax").over(by_bucket))
    rows = rows.join(summary.select(*K_COLS, "_b", "_prev_bmax"), [*K_COLS, "_b"])
    prev = F.coalesce(F.lag("_us").over(in_bucket), F.col("_prev_bmax"))
    rows = rows.withColumn("_start", prev.isNull() | (F.col("_us") - prev >= w_gap))
    started = F.when(F.col("_start"), F.col("_us"))
    rows = rows.withColumn("_run", F.max(started).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = rows.groupBy(*K_COLS, "_b").agg(F.max(started).alias("_bstart"))
    starts = starts.withColumn("_carry", F.last("_bstart", ignorenulls=True).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(starts.select(*K_COLS, "_b", "_carry"), [*K_COLS, "_b"])
    return rows.withColumn("_chain", F.coalesce("_run", "_carry")).drop(
        "_b", "_prev_bmax", "_start", "_run", "_carry")


def call_chains(calls: DataFrame, tol: int = DEFAULT_TOL) -> DataFrame:
    """One row per chain: identity, first_date, last_date, calls, distinct_hashes."""
    rows = with_chain(with_identity(calls).where(F.col("Date").isNotNull()), tol)
    return rows.groupBy(*K_COLS, "_chain").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("calls"), F.count_distinct("RowHash").alias("distinct_hashes")
    ).drop("_chain")


def _next_spaced(nodes: DataFrame, w_gap: int, tile: int) -> DataFrame:
    """For each node (_id, K_COLS, _us): _nxt, the first node of its identity in [_us + W, _us + 2W)."""
    probes = nodes.select(*K_COLS, "_us", "_id", F.floor(F.col("_us") / tile).alias("_tile"),
                          F.lit(None).cast("long").alias("_t"))
    us = F.col("_us")
    tiles = F.array_distinct(F.array(F.floor(us / tile), F.floor((us - 2 * w_gap + 1) / tile)))
    targets = nodes.select(*K_COLS, "_us", F.lit(None).cast("long").alias("_id"),
                           F.explode(tiles).alias("_tile"), F.struct("_us", "_id").alias("_t"))
    frame = Window.partitionBy(*K_COLS, "_tile").orderBy("_us").rangeBetween(w_gap, 2 * w_gap - 1)
    both = probes.select(*targets.columns[:-1], F.lit(None).cast("struct<_us:bigint,_id:bigint>").alias("_t")) \
        .unionByName(targets)
    got = both.withColumn("_first", F.min("_t").over(frame)).where(F.col("_id").isNotNull())
    return got.select("_id", F.col("_first._id").alias("_nxt"))


def keep_spaced_calls(calls: DataFrame, tol: int = DEFAULT_TOL, tile_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per identity, the earliest call and each call more than tol seconds after the last kept.

    Calls with a NULL Date are all kept.  Of calls with equal identity and
    Date one is kept.  The next kept time after t is the first time at least
    tol + 1 s later; if none lies within another tol + 1 s, the next time
    starts a new chain and is kept anyway.  So the kept times are the chain
    starts and everything they reach through that "next" link, found by
    pointer doubling: each round joins the marked set with the 2^k-th links,
    and the rounds stop when no link of that length exists.  Every step is a
    join on node ids or a windowed pass over (identity, tile), so no
    identity or chain is gathered into one task.
    """
    w_gap = _band(tol)
    tile = max(2 * w_gap, tile_seconds * 1_000_000)
    dated = with_chain(with_identity(calls).where(F.col("Date").isNotNull()), tol)
    one = dated.withColumn("_pick", F.row_number().over(
        Window.partitionBy(*K_COLS, "_us").orderBy("RowHash", "SourceFile"))).where("_pick = 1").drop("_pick")
    nodes = save(one.withColumn("_id", F.monotonically_increasing_id()), "spaced-nodes")
    links = save(_next_spaced(nodes.select("_id", *K_COLS, "_us"), w_gap, tile), "spaced-links")
    marked = save(nodes.where(F.col("_us") == F.col("_chain")).select("_id"), "spaced-marked")
    while links.where(F.col("_nxt").isNotNull()).limit(1).count() > 0:
        reached = marked.join(links, "_id").where(F.col("_nxt").isNotNull()).select(F.col("_nxt").alias("_id"))
        marked = save(marked.unionByName(reached).distinct(), "spaced-marked")
        hop = links.alias("a").join(links.alias("b"), F.col("a._nxt") == F.col("b._id"), "left")
        links = save(hop.select(F.col("a._id").alias("_id"), F.col("b._nxt").alias("_nxt")), "spaced-links")
    out = nodes.join(marked, "_id", "left_semi").drop("_id", "_us", "_chain")
    undated = with_identity(calls).where(F.col("Date").isNull())
    return out.unionByName(undated)
