"""Corrections of calls that are already loaded: an export taken back, a clock that
ran in another zone, staging derived anew from its raw records.

Each writes the corrected table to a new folder and leaves the old one as it
is; swapping them is up to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.functions.times import resolve_zone, to_utc, with_local_time
from dialmerge.operators.matching import DEFAULT_TOL, band_counts, merge_staging, touched_days, within_days
from dialmerge.operators.normalize import DEFAULT_ZONE, add_fingerprint, call_fields
from dialmerge.plans.ingest import append_calls
from dialmerge.schemas import CLEAN_COLUMNS, CONSTANT_NULL_COLUMNS, MATCH_KEYS, STAGING_COLUMNS
from dialmerge.session import save
from dialmerge.sources.exports import fields_of_raw


@dataclass
class Retraction:
    staging: DataFrame   # staged calls of the other exports
    kept: DataFrame      # clean calls of the other exports
    let_in: DataFrame    # calls that only the removed ones had kept out


def plan_retraction(staging: DataFrame, clean: DataFrame, history: DataFrame, source_file: str,
                    tol: int = DEFAULT_TOL, strict: bool = False) -> Retraction:
    """What is left without the calls of source_file, once every other staged call has been merged.

    Only a staged call that matches a removed one can be new now.  So the
    merge takes these alone and reads the days they touch.
    """
    own = F.col("SourceFile").eqNullSafe(source_file)
    removed = clean.where(own)
    left = staging.where(~own).select(*STAGING_COLUMNS)
    days = touched_days(removed, tol)
    near = within_days(left, days)
    blocked = save(band_counts(near, {"removed": (removed, {"_removed": F.lit(True)})}, [tol]).where("_removed > 0").drop("_removed"),
                   "retract-blocked")
    around = touched_days(blocked, tol)
    kept = clean.where(~own)
    let_in = merge_staging(blocked, within_days(history, around), within_days(kept, around), tol, strict)
    return Retraction(left, kept.select(*CLEAN_COLUMNS), save(let_in, "retract-let-in"))


def retract_export(spark: SparkSession, staging: str, clean: str, history: DataFrame, source_file: str,
                   new_staging: str, new_clean: str, tol: int = DEFAULT_TOL, strict: bool = False) -> DataFrame:
    """Write both tables anew without an export's calls, and with those it had blocked; return the new clean table.

    source_file is compared exactly, so all uploads of that name go.  Its
    staged calls go too, or a later merge would bring them back.
    """
    found = plan_retraction(spark.read.parquet(staging), spark.read.parquet(clean), history, source_file, tol, strict)
    found.staging.write.parquet(new_staging)
    append_calls(found.kept.unionByName(found.let_in), new_clean)
    return spark.read.parquet(new_clean).select(*CLEAN_COLUMNS)


def retime_calls(calls: DataFrame, zone: str, old_label: str = DEFAULT_ZONE) -> DataFrame:
    """Calls with those timed by old_label timed anew from their local time text, by another zone's clock.

    Date, SourceTimezone, DedupKey and RowHash follow; calls whose local time
    can't be read, and all others, stay as they are.  A second time changes
    nothing, as no call bears the old label then.
    """
    rule = resolve_zone(zone)
    timed = with_local_time(calls, "SourceLocalTime", "_local", wall_col="_wall")
    timed = timed.withColumn("_again", (F.col("SourceTimezone") == old_label) & F.col("_local").isNotNull())
    fresh = add_fingerprint(timed.select(
        "_again", F.struct(*calls.columns).alias("_old"), to_utc(F.col("_wall"), rule).alias("Date"), *MATCH_KEYS))
    new = {"Date": F.col("Date"), "SourceTimezone": F.lit(rule.label), "DedupKey": F.col("DedupKey"), "RowHash": F.col("RowHash")}
    return fresh.select(*(F.when(F.col("_again"), new[c]).otherwise(F.col("_old")[c]).alias(c) if c in new else F.col("_old")[c].alias(c)
                          for c in calls.columns))


def rederived_calls(staging: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every staged row with the call columns its raw record gives, the row as it was (staged) and good.

    Only SourceFile, IngestedAt and _raw are taken from the row.  good says
    whether _raw is a JSON object with a call date that reads.  A field that
    the record lacks is NULL, whatever the row held.
    """
    kept = ["SourceFile", "IngestedAt", "_raw"]
    records = staging.select(F.struct(*staging.columns).alias("staged"), *kept,
                             *(cell.alias(field) for field, cell in fields_of_raw(F.col("_raw")).items()))
    calls = add_fingerprint(call_fields(records, zone)).withColumns({c: F.lit(None).cast("string") for c in CONSTANT_NULL_COLUMNS})
    return calls.select("staged", "good", *STAGING_COLUMNS)


def rebuild_staging(staging: DataFrame, new_staging: str, quarantine: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write staging anew from its raw records; return the new table.

    Rows whose raw record gives no call are written to the quarantine table as they were.
    """
    calls = rederived_calls(staging, zone)
    calls.where("good").select(*STAGING_COLUMNS).write.parquet(new_staging)
    calls.where("not good").select("staged.*").write.parquet(quarantine)
    return staging.sparkSession.read.parquet(new_staging)
