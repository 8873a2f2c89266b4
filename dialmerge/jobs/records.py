"""Per-record jobs over the export listing and the export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.functions.text import clean_header_name, edge_trim, has_digit, is_blank
from dialmerge.functions.times import resolve_zone, to_utc, wall_clock_as_utc
from dialmerge.operators.normalize import (DEFAULT_ZONE, TEXT_FIELDS, add_fingerprint, call_fields, keep_bad,
                                          keep_good, normalized_calls)
from dialmerge.schemas import CONSTANT_NULL_COLUMNS
from dialmerge.session import scratch_dir
from dialmerge.sources.exports import (DEFAULT_PREFIX, LEAD_FIELDS, MAPPED_FIELDS, export_records,
                                       raw_json_of, read_table, source_uri, under_prefix)


def _tables(spark, tables_dir):
    return read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "export_rows")


def _fields(spark, tables_dir, zone=DEFAULT_ZONE, file_columns=(), keep_cells=False,
            prefix=None) -> DataFrame:
    files, rows = _tables(spark, tables_dir)
    if prefix is not None:
        files = files.where(under_prefix(F.col("object_name"), prefix))
    return call_fields(export_records(files, rows, file_columns, keep_cells), zone)


def parse_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local call time of every record, NULL where no accepted layout fits."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "local_time")


def apply_row_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's own whole-hour GMT offset, NULL when not a valid integer hour."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "row_offset")


def apply_default_zone(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """UTC time of records timed by the configured default zone, with its label."""
    rule = resolve_zone(zone)
    df = _fields(spark, tables_dir, zone)
    lt = F.col("local_time")
    utc = F.when(lt.isNotNull() & F.col("row_offset").isNull(), to_utc(wall_clock_as_utc(lt), rule))
    return df.select("file_id", "row_no", utc.alias("utc_time"), F.lit(rule.label).alias("label"))


def localize_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC call time and lineage labels of every loadable record."""
    return (_fields(spark, tables_dir).transform(keep_good)
            .select("file_id", "row_no", "Date", "SourceLocalTime", "SourceTimezone"))


def resolve_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column supplies each record's phone, and its cell as written."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "phone_source", "phone_raw")


def standardize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digits of each record's chosen phone cell."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "Phone")


def resolve_lead_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-empty lead id candidate of each record, trimmed."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "LeadID")


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine free-text fields of each record, edge-trimmed, empty as NULL."""
    return _fields(spark, tables_dir).select("file_id", "row_no", *TEXT_FIELDS.keys())


def fingerprint_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedup key and SHA-256 row hash of every loadable record."""
    df = add_fingerprint(_fields(spark, tables_dir).transform(keep_good))
    return df.select("file_id", "row_no", "DedupKey", "RowHash")


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's verdict: good when its call date reads."""
    return _fields(spark, tables_dir).select("file_id", "row_no", "good")


def list_rejected_rows(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rejected records with their call date text and the reason, kept in a quarantine table.

    The records are appended to the quarantine table (a new table under the
    checkpoint folder unless a path is given) and read back from it.
    """
    df = _fields(spark, tables_dir, keep_cells=True).transform(keep_bad)
    reason = (F.when(F.col("call_date").isNull(), F.lit("missing"))
              .when(is_blank(F.col("call_date")), F.lit("blank"))
              .otherwise(F.lit("unparseable")))
    quarantine = quarantine or scratch_dir(spark, "quarantine")
    df.select("file_id", "row_no", "call_date", reason.alias("reason"), "cells").write.mode(
        "append").parquet(quarantine)
    return spark.read.parquet(quarantine).select("file_id", "row_no", "call_date", "reason")


def capture_raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as JSON under its original headers, surplus cells included."""
    files, rows = _tables(spark, tables_dir)
    recs = export_records(files, rows, keep_cells=True)
    return recs.select("file_id", "row_no", raw_json_of(F.col("cells"), F.col("raw_keys")).alias("_raw"))


def project_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business columns of every loadable record; constant columns empty."""
    df = _fields(spark, tables_dir).transform(keep_good)
    df = df.withColumns({c: F.lit(None).cast("string") for c in CONSTANT_NULL_COLUMNS})
    return df.select("file_id", "row_no", "FirstName", "LastName", "CallNotes", "Phone", "Email",
                     "LeadID", "SiteName", "ListID", "Disposition", "TalkTime", "TermReason",
                     "SubscriberID", "ListDescription", "Source", "LeadType", "Address")


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source URI, call time text and zone label of every loadable record."""
    df = _fields(spark, tables_dir, file_columns=("bucket", "object_name")).transform(keep_good)
    return df.select("file_id", "row_no",
                     source_uri(F.col("bucket"), F.col("object_name")).alias("SourceFile"),
                     "SourceLocalTime", "SourceTimezone")


def normalize_exports(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """Staging call records of the loadable records of files under the prefix."""
    files, rows = _tables(spark, tables_dir)
    files = files.where(under_prefix(F.col("object_name"), prefix))
    recs = export_records(files, rows, ("bucket", "object_name"), keep_cells=True)
    return normalized_calls(recs, zone)


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record and call field: the supplying header position, header text and cell."""
    files, rows = _tables(spark, tables_dir)
    recs = export_records(files, rows, keep_cells=True)
    dialed = F.col("phone_number_dialed").isNotNull()
    targets = [("phone", F.when(dialed, F.col("pos")["phone_number_dialed"])
                .when(F.col("phone_number").isNotNull(), F.col("pos")["phone_number"]))]
    for f in ["call_date", "gmt_offset_now", "first_name", "last_name", "address1", "call_notes",
              "campaign_id", "email", "list_description", "list_id", "status"]:
        targets.append((f, F.when(F.col(f).isNotNull(), F.col("pos")[f])))
    entries = F.array(*[F.struct(F.lit(t).alias("target"), p.alias("position")) for t, p in targets])
    out = recs.select("file_id", "row_no", "cells", "header", F.inline(entries))
    out = out.where(F.col("position").isNotNull())
    return out.select("file_id", "row_no", "target", "position",
                      F.element_at("header", F.col("position")).alias("source_header"),
                      F.element_at("cells", F.col("position")).alias("value"))


def blocked_phone_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records whose empty dialed cell hides a phone_number that has digits."""
    df = _fields(spark, tables_dir, prefix=DEFAULT_PREFIX).transform(keep_good)
    df = df.where((F.col("phone_source") == "phone_number_dialed") & F.col("Phone").isNull()
                  & F.col("phone_number").isNotNull() & has_digit(F.col("phone_number")))
    return df.select("file_id", "row_no", F.col("phone_number_dialed").alias("dialed_raw"),
                     F.col("phone_number").alias("phone_number_raw"))


def blank_lead_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records whose whitespace-only lead candidate hides a later real one."""
    df = _fields(spark, tables_dir, prefix=DEFAULT_PREFIX).transform(keep_good)
    lost = F.lit(None).cast("string")
    for f in reversed(LEAD_FIELDS):
        v = edge_trim(F.col(f))
        later = F.array_position(F.array(*[F.lit(x) for x in LEAD_FIELDS]), F.lit(f))
        lost = F.when((F.array_position(F.array(*[F.lit(x) for x in LEAD_FIELDS]),
                                        F.col("lead_source")) < later) & (v != F.lit("")), v).otherwise(lost)
    df = df.where(F.col("lead_source").isNotNull() & F.col("LeadID").isNull()).withColumn("lost_value", lost)
    return df.where(F.col("lost_value").isNotNull()).select(
        "file_id", "row_no", F.col("lead_source").alias("winner"), "lost_value")


def align_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header cell's cleaned name and whether its position supplies that name."""
    files = read_table(spark, tables_dir, "export_files").where(F.col("header").isNotNull())
    cells = files.select("file_id", F.posexplode("header").alias("p", "original"))
    cells = cells.select("file_id", (F.col("p") + 1).alias("position"), "original",
                         clean_header_name(F.col("original")).alias("name"))
    last = F.max("position").over(Window.partitionBy("file_id", "name"))
    return cells.withColumn("wins", F.col("position") == last)


def unmapped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header positions no call field reads (unmapped, or shadowed by a later duplicate)."""
    heads = align_headers(spark, tables_dir)
    mapped = F.col("name").isin(MAPPED_FIELDS)
    return heads.where(~mapped | ~F.col("wins")).select(
        "file_id", "position", F.col("original").alias("header"))


def discover_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned header layouts with their file counts."""
    files = read_table(spark, tables_dir, "export_files").where(F.col("header").isNotNull())
    lay = files.select(F.transform("header", clean_header_name).alias("layout"))
    return lay.groupBy("layout").agg(F.count(F.lit(1)).alias("files")).withColumn(
        "mapped_call_date", F.array_contains("layout", "call_date"))
