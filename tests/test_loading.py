"""Numbering large listings, known UTC times, and uploads that no listing names."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from dialmerge.functions.times import resolve_zone, to_utc
from dialmerge.operators.files import ordered_number
from dialmerge.operators.normalize import call_fields
from dialmerge.plans.ingest import LoadTables, append_calls, ingest_exports
from dialmerge.schemas import CLEAN_SCHEMA
from dialmerge.session import checkpoint_root
from dialmerge.sources.exports import export_records
from dialmerge.streaming.uploads import ingest_stream


def test_numbering_keeps_every_wide_row(spark):
    wide = F.array_repeat(F.lit("a long header name"), 40)
    files = spark.range(6000).select(F.col("id").alias("file_id"), (F.col("id") * 7919 % 6000).alias("at"), wide.alias("header"))
    found = ordered_number(files.repartition(9), ["at", "file_id"], "seq")
    assert found.count() == 6000 and found.where("seq != at + 1").count() == 0


def test_default_zones_move_local_times_to_utc(spark):
    local = [dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 11, 12)]  # either side of a clock change
    rows = spark.createDataFrame([(t.isoformat(" "),) for t in local], "t string").select(F.col("t").cast("timestamp").alias("t"))
    hours = {"UTC-7": (19, 19), "UTC+05": (7, 7), "utc-7": (12, 12), "UTC+5:30": (12, 12), "UTC-24": (12, 12),
             "Nowhere/Else": (12, 12), "America/New_York": (17, 16)}
    for zone, expected in hours.items():
        found = rows.select(F.hour(to_utc(F.col("t"), resolve_zone(zone))).alias("h")).collect()
        assert tuple(r.h for r in found) == expected, zone


def test_a_records_own_offset_wins(spark):
    files = spark.createDataFrame([(1, ["call_date", "gmt_offset_now"])], "file_id long, header array<string>")
    rows = spark.createDataFrame([(1, 1, ["2024-03-02 11:02:00", "-4"]), (1, 2, ["2024-03-02 11:02:00", ""])],
                                 "file_id long, row_no int, cells array<string>")
    found = {r.row_no: r.Date for r in call_fields(export_records(files, rows)).select(
        "row_no", F.date_format("Date", "yyyy-MM-dd HH:mm").alias("Date")).collect()}
    assert found == {1: "2024-03-02 15:02", 2: "2024-03-02 18:02"}


def test_unlisted_uploads_are_loaded_once(spark, tmp_path):
    # made-up exports that appear after the stream was first started
    folder = tmp_path / "bucket" / "call-exports"
    folder.mkdir(parents=True)
    tables = LoadTables(*(str(tmp_path / t) for t in ("staging", "clean", "audit", "ledger")))
    history = spark.createDataFrame([], CLEAN_SCHEMA)
    for n in (1, 2):
        (folder / f"day {n}.csv").write_text(f"call_date,phone_number,lead_id\n2024-03-0{n} 10:00:00,555000{n},L{n}\n")
        ingest_stream(spark, f"{tmp_path}/bucket", None, history, tables, str(tmp_path / "state")).awaitTermination()
        found = [r.Phone for r in spark.read.parquet(tables.clean).orderBy("Phone").collect()]
        assert found == [f"555000{k}" for k in range(1, n + 1)]


def test_matching_moves_no_notes(spark, tmp_path):
    """Made-up calls: one known to history twice without a phone, one new, one staged by no load."""
    (tmp_path / "a.csv").write_text("call_date,phone_number,lead_id,call_notes\n2024-02-01 10:00:00,,L,leaks\n2024-02-01 11:00:00,5550,L,new\n")
    at = dt.datetime(2024, 2, 1, 17, tzinfo=dt.timezone.utc)
    history = spark.createDataFrame([tuple({"Date": at, "LeadID": "L"}.get(f.name) for f in CLEAN_SCHEMA)] * 2, CLEAN_SCHEMA)
    listing = spark.createDataFrame([(1, f"{tmp_path}/a.csv", "b", "call-exports/a.csv", at)],
                                    "file_id long, path string, bucket string, object_name string, uploaded_at timestamp")
    old = set(glob.glob(f"{checkpoint_root(spark)}/ordered-cand-*"))
    found = ingest_exports(spark, listing, history, LoadTables(*(f"{tmp_path}/{t}" for t in ("staging", "clean", "audit", "ledger"))))
    assert sorted(r.CallNotes for r in found.collect()) == ["leaks", "leaks", "new"]
    (matched,) = set(glob.glob(f"{checkpoint_root(spark)}/ordered-cand-*")) - old
    assert "CallNotes" not in spark.read.parquet(matched).columns


def test_hashes_reach_the_table_as_they_are(spark, tmp_path):
    """Made-up calls: a hash that follows from its key, one that doesn't, and none."""
    at = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    true = "2c26b46b68ffc68ff99b453c1d30413413422d706483bfa0f98a5e886266e7ae"  # of foo
    rows = [("foo", true), ("foo", "other"), ("foo", None), (None, None), (None, "x")]
    calls = spark.createDataFrame([tuple({"Date": at, "DedupKey": k, "RowHash": h}.get(f.name) for f in CLEAN_SCHEMA) for k, h in rows], CLEAN_SCHEMA)
    append_calls(calls, f"{tmp_path}/clean")
    found = spark.read.parquet(f"{tmp_path}/clean").select("DedupKey", "RowHash").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, rows))
