"""Operators over the export listing: prefix filter, pending set, archive plan, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.session import save
from dialmerge.sources.exports import DEFAULT_PREFIX, source_uri, under_prefix

ARCHIVE_FOLDER = "processed/"


def filter_input_prefix(files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Uploads whose object name starts with the prefix (case-sensitive)."""
    return files.where(under_prefix(F.col("object_name"), prefix)).select(
        "file_id", "object_name", "uploaded_at",
        source_uri(F.col("bucket"), F.col("object_name")).alias("source_file"))


def ordered_number(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """df with name, the 1-based position of each row in the total order of order.

    A window ordered over the whole frame would run in one task. Instead the
    sort range-partitions the rows over all tasks; monotonically_increasing_id
    then tags each row with its partition (the high bits) and its place inside
    it (the low 33 bits). The tagged rows are saved, since a sort that runs
    again may cut its partitions elsewhere. A partition's offset is the
    running count of the partitions before it: a table of one row per sort
    partition, so its broadcast is bounded by the partition count, not by the
    data.
    """
    tagged = save(df.sort(*order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    tagged = (tagged
              .withColumn("_part", F.shiftright(F.col("_id"), 33))
              .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_pos") + 1)
            .drop("_id", "_part", "_pos", "_off"))


def pending_files(files: DataFrame, ledger: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Uploads under the prefix not yet in the ledger, with their processing order seq."""
    done = ledger.select("file_id")
    todo = files.where(under_prefix(F.col("object_name"), prefix)).join(done, "file_id", "left_anti")
    return ordered_number(todo, ["uploaded_at", "file_id"], "seq")


def archive_plan(pending: DataFrame) -> DataFrame:
    """Archive name of each pending file and whether a later file overwrites it."""
    name = F.concat(F.lit(ARCHIVE_FOLDER), F.regexp_extract(F.col("object_name"), r"([^/]*)$", 1))
    later = F.max("seq").over(Window.partitionBy("archive_name"))
    return (pending.withColumn("archive_name", name)
            .withColumn("overwritten", F.col("seq") < later)
            .select("file_id", "object_name", "archive_name", "seq", "overwritten"))


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Object names uploaded more than once."""
    g = files.groupBy("bucket", "object_name").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("last_upload"))
    return g.where(F.col("uploads") >= 2)


def count_by_file(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """total, good and bad records per file; files without records give zeros.

    verdicts: one row per record with file_id and a boolean good.  The
    per-file aggregate is partial (map-side), so a huge file costs no more
    than its share of the scan.
    """
    per_file = verdicts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("good")).alias("good"))
    out = files.select("file_id").join(per_file, "file_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    good = F.coalesce(F.col("good"), F.lit(0)).cast("long")
    return out.select("file_id", total.alias("total"), good.alias("good"), (total - good).alias("bad"))


def audit_rows(files: DataFrame, counts: DataFrame) -> DataFrame:
    """One audit row per file: totals, errors and the processing note."""
    j = files.join(counts, "file_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad"), F.lit(0)).cast("long")
    return j.select(
        source_uri(F.col("bucket"), F.col("object_name")).alias("SourceFile"),
        total.alias("RowsTotal"),
        F.lit(None).cast("long").alias("RowsInserted"),
        F.lit(None).cast("long").alias("RowsSkippedExisting"),
        bad.alias("RowsErrored"),
        F.format_string("Processed good=%d, bad=%d", total - bad, bad).alias("Notes"))
