"""Time-tolerant matching of calls.

Two calls match when their four identity keys (Phone, LeadID, ListID,
Disposition), each cast to text with NULL folded to '', are equal and both
times are non-NULL and differ by at most ``tol`` whole seconds (the
difference truncated toward zero, so 60.9 s matches at tol 60).  With times
in microseconds that is ``|a - b| <= W - 1`` for ``W = (tol + 1) * 10**6``.

Counting matches (``band_counts``) never forms pairs.  Probe and target rows
are unioned and partitioned by (keys, time tile); inside a partition, rows
are ordered by time and the number of target rows in the band around each
probe is the difference of two running counts with an unbounded-preceding
range frame, which Spark evaluates incrementally.  A target row is copied
into the neighbouring tile only when it lies within the band of the tile
edge, so a hot identity key is spread over many tiles and the cost stays
O(n log n) however many calls share a key.

Listing pairs (``band_pairs``) is output-bound; it joins on the keys plus a
time bucket of width 2W, copying one side into the (at most two) buckets its
band touches, so every pair meets exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.functions.keys import fold_key
from dialmerge.functions.times import utc_date_text
from dialmerge.schemas import CLEAN_COLUMNS, MATCH_KEYS
from dialmerge.session import save

K_COLS = ["k_phone", "k_lead", "k_list", "k_disposition"]
DEFAULT_TOL = 60
DEFAULT_TILE_SECONDS = 3600
_US = 1_000_000


def _kcols(keys) -> list[str]:
    return [f"_k{i}" for i in range(len(list(keys)))]


def match_keys(df: DataFrame, keys: Iterable[str] = MATCH_KEYS, date_col: str = "Date") -> list[Column]:
    """Folded identity keys (_k0, _k1, ...) and the time in microseconds."""
    keys = list(keys)
    ks = [fold_key(F.col(k)).alias(kc) for k, kc in zip(keys, _kcols(keys))]
    return ks + [F.unix_micros(F.col(date_col)).alias("_us")]


def _band(tol: int) -> int:
    return (tol + 1) * _US


def band_counts(probe: DataFrame, targets: Mapping[str, tuple[DataFrame, Mapping[str, Column]]],
                tols: Iterable[int] = (DEFAULT_TOL,), keys: Iterable[str] = MATCH_KEYS,
                tile_seconds: int = DEFAULT_TILE_SECONDS) -> DataFrame:
    """Probe rows with the number of matching target rows, per count and tolerance.

    targets maps a target name to (DataFrame, {count name: condition on the
    target row}).  With one tolerance a count is named as given; with several
    it is named '<count>_<tol>'.  A probe row with a NULL time matches
    nothing.  Probe rows keep all their columns and repeats.
    """
    tols = list(tols)
    keys = list(keys)
    names = [n for _, conds in targets.values() for n in conds]
    count_cols = {(n, t): (n if len(tols) == 1 else f"{n}_{t}") for n in names for t in tols}
    live_tols = [t for t in tols if t >= 0]
    probe_cols = probe.columns
    zero = {c: F.lit(0).cast("long") for c in count_cols.values()}
    if not live_tols:
        return probe.withColumns(zero)

    kc = _kcols(keys)
    w_max = _band(max(live_tols))
    tile = max(2 * w_max, tile_seconds * _US)
    payload = F.struct(*[F.col(c) for c in probe_cols]).alias("_p")

    # Probe rows with a NULL time get a NULL tile, which no target row has, so
    # they count 0 without a second scan of the probe side.
    flags = {n: F.lit(0) for n in names}
    parts = [probe.select(*match_keys(probe, keys), F.lit(True).alias("_probe"),
                          *[v.alias(f"_f_{n}") for n, v in flags.items()], payload)]
    p_type = parts[0].schema["_p"].dataType
    for tdf, conds in targets.values():
        t = tdf.where(F.col("Date").isNotNull())
        base = t.select(*match_keys(t, keys),
                        *[F.when(conds[n], 1).otherwise(0).alias(f"_f_{n}") if n in conds
                          else F.lit(0).alias(f"_f_{n}") for n in names])
        us = F.col("_us")
        tiles = F.array_distinct(F.array(F.floor((us - (w_max - 1)) / tile),
                                         F.floor((us + (w_max - 1)) / tile)))
        parts.append(base.select(*kc, "_us", F.explode(tiles).alias("_tile"),
                                 F.lit(False).alias("_probe"), *[f"_f_{n}" for n in names],
                                 F.lit(None).cast(p_type).alias("_p")))
    parts[0] = parts[0].withColumn("_tile", F.floor(F.col("_us") / tile))
    cols = [*kc, "_us", "_tile", "_probe", *[f"_f_{n}" for n in names], "_p"]
    u = parts[0].select(*cols)
    for p in parts[1:]:
        u = u.unionByName(p.select(*cols))

    w = Window.partitionBy(*kc, "_tile").orderBy("_us")
    counts = {}
    for (n, t), out in count_cols.items():
        if t < 0:
            counts[out] = F.lit(0).cast("long")
            continue
        b = _band(t)
        upto = F.sum(f"_f_{n}").over(w.rangeBetween(Window.unboundedPreceding, b - 1))
        before = F.sum(f"_f_{n}").over(w.rangeBetween(Window.unboundedPreceding, -b))
        counts[out] = F.when(F.col("_us").isNull(), F.lit(0)).otherwise(
            F.coalesce(upto, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long")
    got = u.withColumns(counts).where(F.col("_probe"))
    return got.select(*[F.col("_p")[c].alias(c) for c in probe_cols], *count_cols.values())


def band_pairs(left: DataFrame, right: DataFrame, tol: int = DEFAULT_TOL,
               keys: Iterable[str] = MATCH_KEYS, left_prefix: str = "s_", right_prefix: str = "h_",
               left_cols: Iterable[str] = (), right_cols: Iterable[str] = ()) -> DataFrame:
    """Every matching (left, right) pair, repeats giving repeated pairs.

    Output: the prefixed columns of both sides plus seconds_apart (right
    time minus left time, whole seconds, truncated toward zero).
    """
    left_cols, right_cols, keys = list(left_cols), list(right_cols), list(keys)
    if tol < 0:
        left = left.limit(0)
    w = _band(tol)
    width = 2 * w
    l = left.where(F.col("Date").isNotNull()).select(
        *match_keys(left, keys), *[F.col(c).alias(left_prefix + c) for c in left_cols])
    l = l.withColumn("_b", F.explode(F.array_distinct(F.array(
        F.floor((F.col("_us") - (w - 1)) / width), F.floor((F.col("_us") + (w - 1)) / width)))))
    r = right.where(F.col("Date").isNotNull()).select(
        *match_keys(right, keys), *[F.col(c).alias(right_prefix + c) for c in right_cols])
    r = r.withColumn("_b", F.floor(F.col("_us") / width)).withColumnRenamed("_us", "_rus")
    j = l.join(r, [*_kcols(keys), "_b"]).where(F.abs(F.col("_rus") - F.col("_us")) <= w - 1)
    diff = F.col("_rus") - F.col("_us")
    secs = F.when(diff >= 0, F.floor(diff / _US)).otherwise(-F.floor(-diff / _US)).cast("long")
    return j.select(*[left_prefix + c for c in left_cols], *[right_prefix + c for c in right_cols],
                    secs.alias("seconds_apart"))


def expand_copies(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times (0 drops it)."""
    cols = df.columns
    return df.withColumn("_n", copies).where(F.col("_n") > 0).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_x")).drop("_x")


def history_copies(all_matches: Column, null_phone_matches: Column, strict: bool) -> Column:
    """How often a staged row leaves the history filter.

    Unmatched rows pass once.  The reference filter passes a matched row once
    per matching history row whose Phone is NULL (its outer-join test reads
    the unfolded phone); strict mode passes none.
    """
    if strict:
        return F.when(all_matches == 0, 1).otherwise(0)
    return F.when(all_matches == 0, 1).otherwise(null_phone_matches)


def history_targets(history: DataFrame) -> dict:
    return {"history": (history, {"h_all": F.lit(True), "h_null": F.col("Phone").isNull()})}


def _pruned(df: DataFrame, keep: Iterable[str] | None, keys: Iterable[str] = MATCH_KEYS) -> DataFrame:
    """df reduced to the kept columns plus what matching reads, so the band pass
    shuffles no column the result drops."""
    if keep is None:
        return df
    need = list(dict.fromkeys([*keep, *keys, "Date"]))
    return df.select(*[c for c in need if c in df.columns])


def exclude_history(staged: DataFrame, history: DataFrame, tol: int = DEFAULT_TOL,
                    strict: bool = False, keep: Iterable[str] | None = None) -> DataFrame:
    """Staged rows that history does not hold within tol (with the NULL-phone leak unless strict)."""
    counted = band_counts(_pruned(staged, keep), history_targets(history), [tol])
    out = expand_copies(counted, history_copies(F.col("h_all"), F.col("h_null"), strict))
    return out.select(*(keep or staged.columns))


def merge_new_calls(source: DataFrame, clean: DataFrame, tol: int = DEFAULT_TOL,
                    keep: Iterable[str] | None = None) -> DataFrame:
    """Insert-only merge: source rows matching no clean row, repeats kept."""
    counted = band_counts(_pruned(source, keep), {"clean": (clean, {"c_all": F.lit(True)})}, [tol])
    return counted.where(F.col("c_all") == 0).select(*(keep or source.columns))


def insert_copies(staged: DataFrame, history: DataFrame, clean: DataFrame, tol: int = DEFAULT_TOL,
                  strict: bool = False, keep: Iterable[str] | None = None) -> DataFrame:
    """The staged calls that the reconciliation inserts, once each, with copies, the number of times it does.

    One shuffle: staging, history and clean are counted in a single band pass.
    """
    targets = {**history_targets(history), "clean": (clean, {"c_all": F.lit(True)})}
    counted = band_counts(_pruned(staged, keep), targets, [tol])
    copies = F.when(F.col("c_all") > 0, 0).otherwise(
        history_copies(F.col("h_all"), F.col("h_null"), strict))
    return counted.withColumn("copies", copies.cast("long")).where("copies > 0").drop("h_all", "h_null", "c_all")


def merge_staging(staged: DataFrame, history: DataFrame, clean: DataFrame, tol: int = DEFAULT_TOL,
                  strict: bool = False, keep: Iterable[str] | None = CLEAN_COLUMNS) -> DataFrame:
    """The reconciliation: staged calls neither history nor clean holds within tol."""
    out = expand_copies(insert_copies(staged, history, clean, tol, strict, keep), F.col("copies"))
    return out.select(*(keep or staged.columns))


def take_copies(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows whose key is chosen, each as often as the column copies of chosen says.

    key is a whole number from 0 that tells the rows apart.  The choice is
    packed, one bit for a row, into a table that is small beside the rows, so
    that these needn't be moved to be found.  Copies are packed by their binary
    digits: a row with 5 has a bit among the fours and one among the ones.
    """
    digit = F.explode(F.filter(F.sequence(F.lit(0), F.lit(62)), lambda d: F.getbit("copies", d) == 1))
    packed = chosen.select(key, digit.alias("_digit")).groupBy(F.expr(f"shiftright({key}, 6)").alias("_of"), "_digit").agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({key} & 63 as int))")).alias("_bits"))
    packed = save(packed, "chosen-rows")  # saved, so that Spark knows how small it is
    found = rows.join(packed, F.expr(f"shiftright({key}, 6) = _of and getbit(_bits, cast({key} & 63 as int)) = 1"))
    return expand_copies(found, F.expr("shiftleft(1L, _digit)")).select(*rows.columns)


def inserted_by_tolerance(staged: DataFrame, history: DataFrame, clean: DataFrame,
                          tols: Iterable[int]) -> DataFrame:
    """Rows merge_staging would insert at each tolerance, from one band pass."""
    tols = list(tols)
    targets = {**history_targets(history), "clean": (clean, {"c_all": F.lit(True)})}
    counted = band_counts(staged.select("Date", *MATCH_KEYS), targets, tols)
    sums = []
    for t in tols:
        h_all, h_null, c_all = (F.col(f"{n}_{t}") if len(tols) > 1 else F.col(n)
                                for n in ("h_all", "h_null", "c_all"))
        copies = F.when(c_all > 0, 0).otherwise(history_copies(h_all, h_null, False))
        sums.append(F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias(str(t)))
    agg = counted.agg(*sums)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(t).cast("int").alias("tol"), F.col(f"`{t}`").alias("inserted")) for t in tols])))


def touched_days(calls: DataFrame, tol: int = DEFAULT_TOL) -> list[str]:
    """The UTC days that hold a time within tol seconds of any call; as many as the calendar has at most."""
    margin = F.make_dt_interval(secs=F.lit(tol + 1))
    ends = F.array(utc_date_text(F.col("Date") - margin), utc_date_text(F.col("Date") + margin))
    return [r.day for r in calls.where("Date IS NOT NULL").select(F.explode(ends).alias("day")).distinct().collect()]


def call_day(date: Column) -> Column:
    """The UTC day of a call time, by which tables of calls are parted; 'none' without a time."""
    return F.coalesce(utc_date_text(date), F.lit("none"))


def within_days(calls: DataFrame, days: list[str]) -> DataFrame:
    """Only the calls that may match others of the given days, as filters that reach the table's scan.

    A table parted by call_day is read for these days alone, any other one by
    bounds on Date.
    """
    if not days:
        return calls.limit(0)
    if "call_day" in calls.columns:
        return calls.where(F.col("call_day").isin(days))
    first, last = (dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc) for d in (min(days), max(days)))
    return calls.where((F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(last + dt.timedelta(days=1))))
