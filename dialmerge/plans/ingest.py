"""The batch loader: pending CSV exports to staging, clean, audit and ledger.

One run takes every upload under the input prefix that the ledger does not
hold, in (uploaded_at, file_id) order, and gives the result of loading them
one at a time: each file's good records are appended to staging, the
reconciliation inserts into clean the staged calls that neither history nor
clean holds within the tolerance, every file gets an audit row (also when no
record is good) and a ledger row, and processed files are copied to the
archive folder.

The files are not loaded by one Spark job each.  They are read together,
normalised in one projection, reconciled against history and clean in one
band pass, and ordered by ``insert_in_batch_order``, which reproduces the
file-by-file outcome (a file's inserts block later files' calls; calls of one
file never block each other).  Each table gets one append per run.

A load merges only what no load has merged before: calls staged earlier can't
be new later, as clean only grows.  Clean is parted by the calls' UTC day, and a
load reads the days its calls touch.  Only one run may use the tables at a time;
plans.parallel is for loads that run side by side.

Restarts are safe: a file joins the ledger only after its calls reached
clean, and staged calls already in clean match themselves, so a rerun after
a failure inserts nothing twice.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.functions.keys import row_hash
from dialmerge.operators import files as fops
from dialmerge.operators.matching import DEFAULT_TOL, call_day, insert_copies, take_copies, touched_days, within_days
from dialmerge.operators.normalize import DEFAULT_ZONE, fingerprint_good, judged_calls, keep_good
from dialmerge.operators.ordered import insert_in_batch_order
from dialmerge.schemas import (CLEAN_COLUMNS, CLEAN_SCHEMA, LEDGER_SCHEMA,
                               STAGING_COLUMNS, STAGING_SCHEMA)
from dialmerge.session import save
from dialmerge.sources.exports import DEFAULT_PREFIX, export_records, scan_exports, source_uri


STAGED_BEFORE = 1 << 62  # numbers of calls that earlier loads staged begin here, beyond those of new records


@dataclass(frozen=True)
class LoadTables:
    """Parquet folders of the loader's tables (created on first write)."""
    staging: str
    clean: str
    audit: str
    ledger: str
    archive: str | None = None

    @property
    def merged(self) -> str:
        """Which of staging's data files are merged already."""
        return f"{self.staging.rstrip('/')}-merged"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def unmerged_staging(spark: SparkSession, tables: LoadTables) -> tuple[DataFrame, list[str]]:
    """Staged calls that no load has merged yet, and the data files that hold them."""
    files = set(read_or_empty(spark, tables.staging, STAGING_SCHEMA).inputFiles())
    files -= {r.file for r in read_or_empty(spark, tables.merged, "file string").collect()}
    if not files:
        return spark.createDataFrame([], STAGING_SCHEMA), []
    return spark.read.option("mergeSchema", True).schema(STAGING_SCHEMA).parquet(*sorted(files)), sorted(files)


def without_hashes(calls: DataFrame) -> DataFrame:
    """The calls to be moved or kept aside: a RowHash that follows from its key is left out, as it hardly compresses."""
    follows = F.col("RowHash").eqNullSafe(row_hash(F.col("DedupKey")))
    return calls.withColumns({"_follows": follows, "RowHash": F.when(~follows, F.col("RowHash"))})


def with_hashes(calls: DataFrame) -> DataFrame:
    """The calls as they were before without_hashes."""
    return calls.withColumn("RowHash", F.when(F.col("_follows"), row_hash(F.col("DedupKey"))).otherwise(F.col("RowHash"))).drop("_follows")


def append_calls(calls: DataFrame, table: str) -> None:
    """Append to the clean table, parted by call day unless it is an older table that isn't."""
    spark = calls.sparkSession
    if path_exists(spark, table) and "call_day" not in spark.read.parquet(table).columns:
        calls.write.mode("append").parquet(table, compression="zstd")
        return
    rows = without_hashes(calls.withColumn("call_day", call_day(F.col("Date")))).repartition("call_day")
    with_hashes(rows).select(*calls.columns, "call_day").write.mode("append").partitionBy("call_day").parquet(table, compression="zstd")


@dataclass
class LoadResult:
    inserted: DataFrame      # calls appended to clean: clean columns, seq, file_id, row_no
    staged: DataFrame        # good records appended to staging, with file_id, row_no, seq
    counts: DataFrame        # file_id, seq, SourceFile, total, good, bad
    pending: DataFrame       # the pending uploads as loaded
    first_merge_seq: int | None
    merged_files: list[str] = field(default_factory=list)  # of staging, merged by this load


def read_calls(spark: SparkSession, pending: DataFrame, zone: str = DEFAULT_ZONE,
               ingested_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Every record of the pending files with its verdict and call columns, and the counts per file.

    pending: file_id, path, bucket, object_name and seq.  Both results are saved.
    The column call numbers the records of all files, with gaps.
    """
    head, rows = scan_exports(spark, pending.select("file_id", "path"))
    files = save(head.join(pending.select("file_id", "bucket", "object_name", "seq"), "file_id"), "load-headers")
    recs = export_records(files, rows, file_columns=("bucket", "object_name", "seq"), keep_cells=True)
    judged = judged_calls(recs, zone, ingested_at).join(pending.select("file_id", "seq"), "file_id")
    # fingerprints follow from the other columns and hardly compress, so they are made when they are read
    judged = fingerprint_good(save(judged.drop("DedupKey", "RowHash").withColumn("call", F.monotonically_increasing_id()), "load-records"))
    counts = fops.count_by_file(pending, judged.select("file_id", "good")).join(
        pending.select("file_id", "seq", source_uri(F.col("bucket"), F.col("object_name")).alias("SourceFile")),
        "file_id")
    return judged, save(counts, "load-counts")


def plan_load(spark: SparkSession, pending: DataFrame, staging: DataFrame, history: DataFrame,
              clean: DataFrame, zone: str = DEFAULT_ZONE, tol: int = DEFAULT_TOL,
              strict: bool = False, ingested_at: Column | None = None,
              ordered: bool = True) -> LoadResult:
    """Compute what loading the pending files in seq order inserts, without writing tables.

    pending: file_id, path, bucket, object_name, uploaded_at, seq.
    Staged rows that were never merged are merged with the first file that
    has a good record; if no file has one, nothing is merged.  With ordered
    False all files are reconciled as one batch (no file blocks another).
    """
    pending = save(pending, "load-pending")
    judged, counts = read_calls(spark, pending, zone, ingested_at)
    staged = keep_good(judged).drop("good")
    first = counts.where(F.col("good") > 0).agg(F.min("seq").alias("s")).collect()[0]["s"]
    extra = ["seq", "file_id", "row_no"]
    empty = staged.select(*CLEAN_COLUMNS, *extra).limit(0)
    if first is None:
        return LoadResult(empty, staged, counts, pending, None)
    batch = F.lit(first).cast("long") if ordered else F.lit(0).cast("long")
    left = staging.select(*CLEAN_COLUMNS, batch.alias("seq"), F.lit(None).cast("long").alias("file_id"),
                          F.lit(None).cast("int").alias("row_no"), (F.monotonically_increasing_id() + STAGED_BEFORE).alias("call"))
    source = with_hashes(save(without_hashes(left), "load-unmerged")).unionByName(staged.select(
        *CLEAN_COLUMNS, (F.col("seq") if ordered else batch).alias("seq"), "file_id", "row_no", "call"))
    days = touched_days(source, tol)
    # matching moves the keys, times and numbers of the calls; their other columns stay where they are
    merged = insert_copies(source, within_days(history, days), within_days(clean, days), tol, strict, ["call", "seq"])
    if ordered:
        merged = insert_in_batch_order(merged, "seq", tol)
    inserted = take_copies(source, merged, "call").select(*CLEAN_COLUMNS, *extra)
    return LoadResult(inserted, staged, counts, pending, first)


def audit_rows(counts: DataFrame, *more: Column) -> DataFrame:
    """One audit row per file; inserted and skipped counts stay NULL as in the audit table.  more: columns to add."""
    return counts.select(
        "SourceFile", F.col("total").alias("RowsTotal"),
        F.lit(None).cast("long").alias("RowsInserted"),
        F.lit(None).cast("long").alias("RowsSkippedExisting"),
        F.col("bad").alias("RowsErrored"),
        F.format_string("Processed good=%d, bad=%d", F.col("good"), F.col("bad")).alias("Notes"), *more)


def _fs_path(path: str):
    """The pyarrow filesystem and path of a file URI or absolute path."""
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _present(batches):
    """Per archive target: whether it exists before the copies start."""
    import pyarrow as pa
    import pyarrow.fs as pafs
    for b in batches:
        found = []
        for dst in b.column("dst").to_pylist():
            fs, p = _fs_path(dst)
            found.append(fs.get_file_info(p).type != pafs.FileType.NotFound)
        yield pa.RecordBatch.from_arrays([b.column("file_id"), pa.array(found, pa.bool_())],
                                         ["file_id", "present"])


def _copy(batches):
    """Copy each src to dst inside the task.

    The bytes land under a temporary name unique to the attempt and are then
    renamed into place, so a failed or retried task never leaves a partial
    archive file, and a target already in place is left alone.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    for b in batches:
        for src, dst in zip(b.column("src").to_pylist(), b.column("dst").to_pylist()):
            sfs, sp = _fs_path(src)
            dfs, dp = _fs_path(dst)
            if dfs.get_file_info(dp).type != pafs.FileType.NotFound:
                continue
            parent, name = dp.rsplit("/", 1)
            dfs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.part"
            with sfs.open_input_stream(sp) as fin, dfs.open_output_stream(tmp) as fout:
                while chunk := fin.read(1 << 22):
                    fout.write(chunk)
            dfs.move(tmp, dp)
        yield pa.RecordBatch.from_arrays([b.column("file_id")], ["file_id"])


def archive_files(spark: SparkSession, pending: DataFrame, archive: str) -> DataFrame:
    """Copy processed files to archive/<basename>; return the plan with a copied flag.

    Of the files of one run sharing a basename only the last is copied, as a
    later upload replaces the earlier copy.  Nothing is deleted or replaced:
    the originals stay (the ledger, not deletion, marks them done) and an
    archive name already present is left as it is and reported as not copied.
    The copies run in executor tasks, spread over the cluster's cores, so no
    file's bytes pass through the driver.  Which targets already exist is
    recorded before any copy starts, so a retried copy task cannot change
    the report.  Paths are URIs or absolute paths that pyarrow's filesystems
    open (local, HDFS, S3, GCS).
    """
    plan = fops.archive_plan(pending).join(pending.select("file_id", "path"), "file_id")
    dst = F.concat(F.lit(archive.rstrip("/") + "/"), F.regexp_extract(F.col("archive_name"), r"^[^/]*/(.*)$", 1))
    todo = plan.where(~F.col("overwritten")).select("file_id", F.col("path").alias("src"), dst.alias("dst"))
    todo = todo.repartition(spark.sparkContext.defaultParallelism, "file_id")
    present = save(todo.mapInArrow(_present, "file_id long, present boolean"), "archive-present")
    todo.join(present.where(~F.col("present")), "file_id", "left_semi").mapInArrow(
        _copy, "file_id long").write.format("noop").mode("overwrite").save()
    out = plan.join(present, "file_id", "left")
    return out.select("file_id", "object_name", "archive_name", "seq", "overwritten",
                      F.coalesce(~F.col("present"), F.lit(False)).alias("copied"))


def archive_and_record(spark: SparkSession, listing: DataFrame, tables: LoadTables,
                       prefix: str = DEFAULT_PREFIX, processed_at: Column | None = None) -> DataFrame:
    """Archive the pending uploads of listing and append them to the ledger; return the plan."""
    ledger = read_or_empty(spark, tables.ledger, LEDGER_SCHEMA)
    pending = save(fops.pending_files(listing, ledger, prefix), "archive-pending")
    plan = save(archive_files(spark, pending, tables.archive), "archive-plan")
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    pending.select("file_id", "object_name", "uploaded_at",
                   stamp.alias("processed_at")).write.mode("append").parquet(tables.ledger)
    return plan


def commit_load(spark: SparkSession, result: LoadResult, tables: LoadTables,
                steps=("clean", "staging", "audit", "archive", "ledger"),
                processed_at: Column | None = None) -> None:
    """Write a planned load to the tables, in the given steps.

    Clean is appended before staging and the ledger last, so a run stopped
    between any two steps can be rerun as is: files without a ledger row are
    loaded again, and their calls, already in clean, match themselves.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    merged = result.first_merge_seq is not None
    for step in steps:
        if step == "clean" and merged:
            append_calls(result.inserted.select(*CLEAN_COLUMNS), tables.clean)
        elif step == "staging" and merged:
            _, before = unmerged_staging(spark, tables)
            result.staged.select(*STAGING_COLUMNS).write.mode("append").parquet(tables.staging, compression="zstd")
            _, after = unmerged_staging(spark, tables)
            result.merged_files += sorted(set(after) - set(before))
        elif step == "audit":
            audit_rows(result.counts).write.mode("append").parquet(tables.audit)
        elif step == "ledger":
            result.pending.select("file_id", "object_name", "uploaded_at",
                                  stamp.alias("processed_at")).write.mode("append").parquet(tables.ledger)
            if result.merged_files:
                spark.createDataFrame([(f,) for f in result.merged_files], "file string").coalesce(1).write.mode(
                    "append").parquet(tables.merged)
        elif step == "archive" and tables.archive:
            archive_files(spark, result.pending, tables.archive)


def plan_pending(spark: SparkSession, listing: DataFrame, history: DataFrame, tables: LoadTables,
                 prefix: str = DEFAULT_PREFIX, zone: str = DEFAULT_ZONE, tol: int = DEFAULT_TOL,
                 strict: bool = False, ingested_at: Column | None = None) -> LoadResult:
    """Plan the load of listing's uploads that are under the prefix and not in the ledger."""
    ledger = read_or_empty(spark, tables.ledger, LEDGER_SCHEMA)
    pending = fops.pending_files(listing, ledger, prefix)
    staging, files = unmerged_staging(spark, tables)
    clean = read_or_empty(spark, tables.clean, CLEAN_SCHEMA)
    result = plan_load(spark, pending, staging, history, clean, zone, tol, strict, ingested_at)
    if result.first_merge_seq is not None:
        result.merged_files = files
    return result


def ingest_exports(spark: SparkSession, listing: DataFrame, history: DataFrame, tables: LoadTables,
                   prefix: str = DEFAULT_PREFIX, zone: str = DEFAULT_ZONE, tol: int = DEFAULT_TOL,
                   strict: bool = False, ingested_at: Column | None = None) -> DataFrame:
    """Load the pending uploads of listing; return the calls inserted into clean.

    listing: one row per upload with file_id, path, bucket, object_name and
    uploaded_at.  Objects outside the prefix are ignored.
    """
    result = plan_pending(spark, listing, history, tables, prefix, zone, tol, strict, ingested_at)
    commit_load(spark, result, tables)
    return result.inserted.select(*CLEAN_COLUMNS)
