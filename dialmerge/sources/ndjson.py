"""Newline-delimited JSON interchange of normalised calls, and the staging load.

``write_ndjson`` writes one object per input file at
``<root>/tmp/normalized/<object_name>.ndjson``: one JSON object per good
record in record order, every field present (NULLs as explicit nulls), Date
as RFC 3339 text with a ``+00:00`` offset.  The objects are written by one
distributed job (records shuffled by file, sorted by record number) into a
scratch folder made for the run, then each part file is renamed to its
object key.

``load_staging`` appends NDJSON records to the staging table and accepts
fields the table does not yet have: each field becomes a column, and the
table is read back with ``mergeSchema`` so older rows show NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.functions.times import utc_date_text
from dialmerge.schemas import NDJSON_COLUMNS, STAGING_SCHEMA
from dialmerge.session import scratch_dir
from dialmerge.sources.exports import read_lines

NDJSON_PREFIX = "tmp/normalized/"


def rfc3339_utc(ts) -> F.Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00' of an instant, whatever the session zone."""
    secs = F.unix_seconds(ts)
    sod = F.pmod(secs, F.lit(86400))
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d+00:00", utc_date_text(ts), (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int")))


def write_ndjson(calls: DataFrame, root: str, prefix: str = NDJSON_PREFIX) -> DataFrame:
    """Write one NDJSON object per file of calls; return (ndjson_path, lines) per object.

    calls: normalised calls with file_id, row_no, object_name and the NDJSON
    fields.  Of uploads sharing an object name the last (highest file_id
    by seq if present, else by file_id) is the
    one that remains, as a later write of the same key replaces it.
    Each object's records are written by one task, in record order.
    """
    spark = calls.sparkSession
    order = "seq" if "seq" in calls.columns else "file_id"
    last = calls.groupBy("object_name").agg(F.max(order).alias("_last"))
    keep = calls.join(last, "object_name").where(F.col(order) == F.col("_last"))
    out = keep.select(F.sha2(F.col("object_name"), 256).alias("_key"), "row_no", *[
        rfc3339_utc(F.col("Date")).alias("Date") if c == "Date" else F.col(c) for c in NDJSON_COLUMNS])
    tmp = scratch_dir(spark, "ndjson")
    (out.repartition("_key").sortWithinPartitions("_key", "row_no").drop("row_no")
     .write.partitionBy("_key").option("ignoreNullFields", False).option("maxRecordsPerFile", 0).json(tmp))
    counts = spark.read.text(tmp).groupBy("_key").agg(F.count(F.lit(1)).alias("lines"))
    names = keep.select("object_name", F.sha2(F.col("object_name"), 256).alias("_key")).distinct()
    objects = names.join(counts, "_key").collect()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    base = root.rstrip("/")
    for r in objects:
        folder = Path(f"{tmp}/_key={r['_key']}")
        fs = folder.getFileSystem(conf)
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        dst = Path(f"{base}/{prefix}{r['object_name']}.ndjson")
        fs.mkdirs(dst.getParent())
        if fs.exists(dst):
            raise FileExistsError(f"{dst} exists; write NDJSON objects under a new root")
        fs.rename(parts[0], dst)
    return spark.createDataFrame([(f"{prefix}{r['object_name']}.ndjson", r["lines"]) for r in objects],
                                 "ndjson_path string, lines bigint")


def load_staging(spark: SparkSession, paths: list[str], staging: str) -> DataFrame:
    """Append NDJSON records to the staging table; return the table after the load.

    Known fields take the staging types; unknown fields are kept as text
    columns and added to the table's schema.
    """
    lines = read_lines(spark, spark.createDataFrame([(p,) for p in paths], "path string"), paths)
    recs = lines.select(F.from_json("line", "map<string,string>").alias("fields"))
    found = {r.name for r in recs.select(F.explode(F.map_keys("fields")).alias("name")).distinct().collect()}
    types = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
    names = [c for c in types if c in found] + sorted(found - set(types))
    recs.select(*(F.col("fields")[c].cast(types.get(c, "string")).alias(c) for c in names)).write.mode("append").parquet(staging)
    table = spark.read.option("mergeSchema", True).parquet(staging)
    order = [c for c in types if c in table.columns] + [c for c in table.columns if c not in types]
    return table.select(*[F.col(f"`{c}`") for c in order])
