"""Mixing sources to target weights by Pareto order sampling.

A source's target is its share of the whole, at most max_copies times its
size.  Each of its documents is due target / size copies on average.  The
whole copies are certain.  For the fraction left, documents are ranked by the
odds of a uniform random number divided by the odds of that fraction, and
taken in this order until the target is met: an unequal-probability sample of
fixed size.  A document too long for what is still open is passed over.  The
last place goes to the document whose size fits best, and if that is too much,
one taken earlier may make room.

The random number is a hash of the key, so reruns agree.  No source is sorted
whole: sums over slices of the ranking say which slice holds the first
document that doesn't fit, and only that slice is ordered.  The next pass goes
on behind it with the documents that still fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.llm.common import cut_lineage

MAX_COPIES = 3
SLICES = 4096
SMALL_GAP = 0.001  # share of a target that may be open when the passes end


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source: str, weights=(1, 2, 3)) -> DataFrame:
    """Give the distinct sources, in code-point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return sources.select(source).distinct().withColumn("weight", F.get(turn, place % len(weights)))


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add target to sizes(source_size, weight), one row per source.

    The sum of all sizes is shared out by weight.  Shares above max_copies
    times their source's size stop there, and what they leave is shared by
    weight among the others until none is above.  The sources that stop are
    those with the least room for their weight, so one pass over them in
    that order finds where the stopping ends.
    """
    room = F.when(F.col("weight") > 0, max_copies * F.col("source_size") / F.col("weight"))
    order = Window.orderBy(F.col("_room").asc_nulls_last())
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = sizes.withColumn("_room", room).withColumns({
        "_left": F.sum("source_size").over(everyone) - F.coalesce(F.sum(max_copies * F.col("source_size")).over(before), F.lit(0)),
        "_weights": F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))})
    level = F.min(F.when(F.col("_room") >= F.col("_left") / F.col("_weights"), F.struct("_room", F.col("_left") / F.col("_weights")))) \
        .over(everyone)
    return rows.withColumn("_level", level["col2"]).withColumn("target", F.coalesce(F.least(
        max_copies * F.col("source_size").cast("double"), F.col("weight") * F.col("_level")),
        max_copies * F.col("source_size").cast("double"))).drop("_room", "_left", "_weights", "_level")


def mix_sources(docs: DataFrame, key: str, source: str, size: str, weights: DataFrame, preference: str | None = None,
                max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes a document) to every row of docs.

    weights has one row per source: the source column and weight; a source
    it lacks weighs nothing.  preference, a column of positive numbers, makes
    documents of a source likelier in proportion; without it, or where NULL,
    all weigh 1.  Rows of size 0 or NULL are taken 0 times.  Repeated keys are
    ranked side by side, so they are taken or left together where the target
    allows.  A NULL source is a source.  Existing columns named source_size,
    target or copies are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    wish = F.coalesce(F.greatest(F.col(preference).cast("double"), F.lit(1e-9)), F.lit(1.0)) if preference else F.lit(1.0)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    measures = {"_source": F.col(source), "_size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
                "_wish": wish, "_chance": chance}
    rows = cut_lineage(docs.select(*(c.alias(n) for n, c in measures.items()), F.xxhash64(F.col(key)).alias("_key")))

    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"),
                                        F.sum(F.col("_size") * F.col("_wish")).alias("_wished"))
    given = weights.select(F.col(source).alias("_s"), "weight")
    sizes = sizes.join(given, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s") \
        .fillna({"weight": 0.0})
    plan = cut_lineage(source_targets(sizes, max_copies))

    # copies due, the certain ones, and the rank for one more
    due = F.least(F.lit(float(max_copies)), F.col("target") * F.col("_wish") / F.col("_wished"))
    part = F.col("_due") - F.floor("_due")
    odds = F.col("_chance") / (1 - F.col("_chance"))
    typical = F.col("target") / F.col("source_size") - F.floor(F.col("target") / F.col("source_size"))
    rank = F.when(part > 1e-12, odds / (part / (1 - part)))
    spread = F.col("_rank") * F.greatest(typical, F.lit(1e-6)) / F.greatest(1 - typical, F.lit(1e-6))

    def ranked(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_due", F.when(F.col("_size") > 0, due)).withColumn("_rank", rank)

    def with_plan(frame: DataFrame, table: DataFrame) -> DataFrame:
        return frame.join(table.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")

    due_rows = ranked(with_plan(rows, plan)).where("_due is not null").withColumn(
        "_slice", F.floor(SLICES * spread / (1 + spread)))
    by_source, place = Window.partitionBy("_source"), F.struct("_rank", "_key")
    kind = "struct<_rank:double,_key:bigint>"
    passes = cut_lineage(due_rows.groupBy("_source").agg(
        F.first("target").alias("_target"),
        (F.first("target") - F.sum(F.floor("_due") * F.col("_size"))).alias("_gap")).select(
        "*", F.lit(None).cast(kind).alias("_after"), F.lit(True).alias("_more"),
        F.array().cast(f"array<struct<most:double,after:{kind},before:{kind}>>").alias("_passes")))
    while not (unmet := passes.where(F.col("_more") & (F.col("_gap") > SMALL_GAP * F.col("_target")))).isEmpty():
        fits = with_plan(due_rows.select("_source", "_slice", "_rank", "_key", "_size"), unmet.select("_source", "_gap", "_after")) \
            .where(F.col("_rank").isNotNull() & (F.col("_size") <= F.col("_gap")) & (F.col("_after").isNull() | (place > F.col("_after"))))
        slices = fits.groupBy("_source", "_slice").agg(F.sum("_size").alias("_sum"), F.first("_gap").alias("_gap")) \
            .withColumn("_before", F.sum("_sum").over(by_source.orderBy("_slice")) - F.col("_sum"))
        # the slice in which the target is met, or the last
        edge = slices.where("_before <= _gap").groupBy("_source").agg(F.max(F.struct("_slice", "_before")).alias("_edge")) \
            .select("_source", F.col("_edge._slice").alias("_edge"), "_edge._before")
        inside = with_plan(fits, edge).where("_slice = _edge") \
            .withColumn("_upto", F.col("_before") + F.sum("_size").over(by_source.orderBy("_rank", "_key")))
        ends = inside.groupBy("_source").agg(
            F.min(F.when(F.col("_upto") > F.col("_gap"), place)).alias("_stop"),
            F.coalesce(F.max(F.when(F.col("_upto") <= F.col("_gap"), F.col("_upto"))), F.first("_before")).alias("_filled"))
        this = F.struct(F.col("_gap").alias("most"), F.col("_after").alias("after"), F.col("_stop").alias("before"))
        passes = cut_lineage(with_plan(passes, ends).select(
            "_source", "_target", (F.col("_gap") - F.coalesce("_filled", F.lit(0))).alias("_gap"), F.col("_stop").alias("_after"),
            F.col("_stop").isNotNull().alias("_more"),
            F.when(F.col("_filled").isNotNull(), F.concat("_passes", F.array(this))).otherwise(F.col("_passes")).alias("_passes")))
    # of the documents left, the one that brings the sum closest to the target
    gap = F.col("_gap")
    taken = F.exists("_passes", lambda p: (F.col("_size") <= p["most"]) & (p["after"].isNull() | (place > p["after"]))
                     & (p["before"].isNull() | (place < p["before"])))
    left = with_plan(due_rows.select("_source", "_rank", "_key", "_size"), passes).where(F.col("_rank").isNotNull() & ~taken)
    best = left.groupBy("_source").agg(F.min(F.struct(
        F.abs(F.col("_size") - gap).alias("miss"), F.col("_rank").alias("rank"), F.col("_key").alias("key"),
        (F.col("_size") - gap).alias("over"))).alias("_best"))
    plan = with_plan(plan, passes.select("_source", "_passes", "_gap"))
    plan = cut_lineage(with_plan(plan, best).select("_source", "source_size", "target", "_wished", "_passes", "_gap", "_best"))
    # where it is too much, the document that best makes up for it is left out, if that helps
    over = F.col("_best.over")
    given_up = with_plan(due_rows.select("_source", "_rank", "_key", "_size"), plan.where(over > 0).select("_source", "_passes", "_best")) \
        .where(F.col("_rank").isNotNull() & taken).groupBy("_source").agg(F.min(F.struct(
            F.abs(F.col("_size") - over).alias("miss"), F.col("_rank").alias("rank"), F.col("_key").alias("key"))).alias("_out"))
    swap = F.coalesce(F.col("_out.miss") < F.least("_best.miss", "_gap"), F.lit(False))
    plan = cut_lineage(with_plan(plan, given_up).select(
        "_source", "source_size", "target", "_wished", "_passes", F.when(swap, F.col("_out.key")).alias("_left_out"),
        F.when(swap | (F.col("_best.miss") < F.col("_gap")), F.col("_best.key")).alias("_extra")))

    out = docs.withColumns(measures | {"_key": F.xxhash64(F.col(key))})
    out = ranked(with_plan(out, plan))
    more = F.col("_rank").isNotNull() & (F.coalesce(taken & ~F.col("_key").eqNullSafe(F.col("_left_out")), F.lit(False))
                                            | F.coalesce(F.col("_key") == F.col("_extra"), F.lit(False)))
    copies = F.coalesce(F.floor("_due"), F.lit(0)) + F.when(more, 1).otherwise(0)
    return out.withColumn("copies", copies.cast("int")).select(*docs.columns, "source_size", "target", "copies")
