"""Structured Streaming over arriving uploads.

``route_upload_events`` turns a stream of upload events (rows of the export
listing landing as parquet files) into the uploads the loader must handle:
those under the input prefix, each exactly once.  The parquet file sink and
the checkpoint make a restarted stream neither drop nor repeat events.

``ingest_stream`` runs the batch loader on CSV exports as they arrive in a
folder.  Each micro-batch takes the new files in arrival order (the file
source orders by modification time) and loads them with
``plans.ingest``; the ledger makes a replayed micro-batch harmless, since
finished files are skipped and re-staged calls match themselves in clean.
Only file paths flow through the stream (the binary file source reads no
content when none is selected); the files are read by the loader.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dialmerge.plans.ingest import LoadTables, commit_load, plan_pending
from dialmerge.sources.exports import DEFAULT_PREFIX, same_path, source_uri, under_prefix


BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def route_upload_events(spark: SparkSession, events_dir: str, schema: StructType, out_dir: str,
                        checkpoint: str, prefix: str = DEFAULT_PREFIX,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the routing stream (available data only) and return its query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_dir)
    kept = events.where(under_prefix(F.col("object_name"), prefix)).select(
        "file_id", "object_name", "uploaded_at",
        source_uri(F.col("bucket"), F.col("object_name")).alias("source_file"))
    return (kept.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out_dir))


def arrived(batch: DataFrame, input_dir: str, bucket: str) -> DataFrame:
    """Upload metadata taken from the files alone: file_id, path, bucket, object_name, uploaded_at.

    input_dir is the bucket's root.  A file changed under its old name is a new upload.
    """
    root = same_path(F.lit(input_dir))
    name = F.ltrim(F.substr(same_path(F.col("path")), F.length(root) + 1), F.lit("/"))
    return batch.select(F.xxhash64("path", "modificationTime", "length").alias("file_id"), "path",
                        F.lit(bucket).alias("bucket"), name.alias("object_name"),
                        F.col("modificationTime").alias("uploaded_at"))


def ingest_stream(spark: SparkSession, input_dir: str, uploads: DataFrame | None, history: DataFrame,
                  tables: LoadTables, checkpoint: str, prefix: str = DEFAULT_PREFIX,
                  max_files_per_trigger: int | None = 1, available_now: bool = True,
                  bucket: str = "local", batch_log: str | None = None) -> StreamingQuery:
    """Start the loading stream over input_dir and return its query.

    uploads: the upload metadata of arriving files (file_id, path, bucket,
    object_name, uploaded_at), joined to each micro-batch by path.  What it
    does not list, or everything if it is None, is loaded as the file itself
    tells (see arrived).

    With several files in a micro-batch, the calls inserted are those of one
    file after another, for one pass over the tables.  batch_log names a table
    that gets a row per micro-batch to compare such settings by: batch_id,
    files, records, inserted, started_at and seconds.  A micro-batch that the
    stream repeats after a stop has a row for each time; the repeat shows
    only what was still open.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.load(input_dir).select("path", "modificationTime", "length")
    fields = ["file_id", "bucket", "object_name", "uploaded_at"]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        listing = arrived(batch, input_dir, bucket)
        if uploads is not None:
            known = uploads.select(same_path(F.col("path")).alias("_path"), F.struct(*fields).alias("_known"))
            listing = listing.join(known, same_path(F.col("path")) == F.col("_path"), "left").select(
                "path", *(F.coalesce(F.col(f"_known.{f}"), F.col(f)).alias(f) for f in fields))
        if listing.isEmpty():
            return
        started, clock = datetime.now(timezone.utc), time.monotonic()
        result = plan_pending(spark, listing, history, tables, prefix)
        commit_load(spark, result, tables)
        if batch_log:
            loaded = result.counts.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("total"), F.lit(0)).alias("records"))
            loaded.select(F.lit(batch_id).cast("long").alias("batch_id"), "files", "records",
                          F.lit(result.inserted.count()).cast("long").alias("inserted"), F.lit(started).alias("started_at"),
                          F.lit(time.monotonic() - clock).alias("seconds")).write.mode("append").parquet(batch_log)

    writer = arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
