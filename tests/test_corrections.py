"""Exports taken back, clocks corrected, raw fields unpacked.  All calls are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from dialmerge.jobs.calls import extract_raw_fields
from dialmerge.jobs.records import normalize_exports
from dialmerge.operators.matching import merge_staging, touched_days, within_days
from dialmerge.plans.corrections import plan_retraction, rebuild_staging, rederived_calls, retime_calls
from dialmerge.plans.ingest import LoadTables, append_calls, commit_load, plan_pending
from dialmerge.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from dialmerge.sources.exports import read_table

DAY = dt.datetime(2024, 3, 2, 12)


def calls(spark, rows, schema):
    """rows: (phone, seconds after noon, source file)."""
    frame = spark.createDataFrame([(p, DAY + dt.timedelta(seconds=s), f) for p, s, f in rows],
                                  "Phone string, Date timestamp, SourceFile string")
    return frame.select(*(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def test_a_retracted_export_lets_in_what_it_blocked(spark):
    clean = calls(spark, [("1", 0, "bad"), ("2", 0, "good"), ("3", 0, "bad"), ("4", 0, None)], CLEAN_SCHEMA)
    staged = calls(spark, [("1", 0, "bad"), ("1", 60, "good"), ("1", 62, "good"), ("2", 0, "good"), ("3", 0, "bad"), ("3", 30, "late"),
                           ("3", 30, "late"), ("4", 0, None)], STAGING_SCHEMA)
    history = calls(spark, [("9", 0, None)], CLEAN_SCHEMA)
    found = plan_retraction(staged, clean, history, "bad")
    assert sorted((r.Phone, r.Date.second, r.SourceFile) for r in found.let_in.collect()) == [("1", 0, "good"), ("3", 30, "late"), ("3", 30, "late")]
    assert found.staging.count() == 6 and sorted(r.Phone for r in found.kept.collect()) == ["2", "4"]
    assert plan_retraction(staged, clean, history, "unknown").let_in.count() == 0


def test_retraction_equals_a_merge_of_all_staging(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    staged, history = read_table(spark, sf, "staged_calls"), read_table(spark, sf, "dial_history")
    clean = read_table(spark, sf, "clean_calls")
    clean = clean.unionByName(merge_staging(staged, history, clean)).select(*CLEAN_COLUMNS).checkpoint()
    source = clean.groupBy("SourceFile").count().orderBy(F.desc("count"), "SourceFile").first().SourceFile
    found = plan_retraction(staged, clean, history, source)
    kept = clean.where(F.col("SourceFile") != source)
    full = merge_staging(staged.where(F.col("SourceFile") != source), history, kept)
    assert found.let_in.exceptAll(full).count() == 0 and full.exceptAll(found.let_in).count() == 0


def test_calls_are_retimed_once(spark):
    rows = [("UTC-7", "2024-03-09 12:00:00"), ("UTC-7", "03/11/2024 12:00"), ("UTC-7", "soon"), ("UTC-7", None), ("UTC-04:00", "2024-03-11 12:00")]
    frame = calls(spark, [(str(i), 0, "f") for i in range(5)], CLEAN_SCHEMA).drop("SourceTimezone", "SourceLocalTime")
    frame = frame.join(spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "Phone string, SourceTimezone string, SourceLocalTime string"), "Phone")
    once = retime_calls(frame.select(*CLEAN_COLUMNS), "America/Denver")
    assert once.columns == CLEAN_COLUMNS
    found = {r.Phone: (r.Date.strftime("%d %H"), r.SourceTimezone, r.DedupKey) for r in once.withColumn("Date", F.col("Date")).collect()}
    assert found == {"0": ("09 19", "America/Denver", "0||||2024-03-09 19:00"), "1": ("11 18", "America/Denver", "1||||2024-03-11 18:00"),
                     "2": ("02 12", "UTC-7", None), "3": ("02 12", "UTC-7", None), "4": ("02 12", "UTC-04:00", None)}
    assert retime_calls(once, "America/Denver").exceptAll(once).count() == 0


def test_raw_fields_keep_their_kind(spark, tmp_path):
    raw = {"agent's note": "[not a list", "list": '["a"]', "": None, "$['x']": "", "null": ["x", "", "y's"]}
    rows = [("f", "h", json.dumps(raw)), ("f", "h", "[1]"), ("f", "h", "no json"), ("f", "h", None), ("f", "h", "{}")]
    spark.createDataFrame(rows, "SourceFile string, RowHash string, _raw string").write.parquet(f"{tmp_path}/staged_calls.parquet")
    found = [(r.field, r.pos, r.value) for r in extract_raw_fields(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted([("agent's note", None, "[not a list"), ("list", None, '["a"]'), ("", None, None),
                                             ("$['x']", None, ""), ("null", 1, "x"), ("null", 2, ""), ("null", 3, "y's")], key=str)


def test_a_merge_reads_only_new_staging_and_touched_days(spark, tmp_path):
    tables = LoadTables(*(f"{tmp_path}/{t}" for t in ("staging", "clean", "audit", "ledger")))
    append_calls(calls(spark, [("1", 86400 * d, "old") for d in range(30)], CLEAN_SCHEMA), tables.clean)
    calls(spark, [("1", 0, "f"), ("2", 0, "f")], STAGING_SCHEMA).write.parquet(tables.staging)
    history = calls(spark, [], CLEAN_SCHEMA)
    for n, expected in ((1, ["2", "5551"]), (2, ["5552"])):
        (tmp_path / f"{n}.csv").write_text(f"call_date,phone_number\n2024-03-0{n} 04:00:00,555{n}\n")
        listing = spark.createDataFrame([(n, f"{tmp_path}/{n}.csv", "b", f"call-exports/{n}.csv", DAY)],
                                        "file_id long, path string, bucket string, object_name string, uploaded_at timestamp")
        load = plan_pending(spark, listing, history, tables)
        assert bool(load.merged_files) == (n == 1)
        commit_load(spark, load, tables)
        assert sorted(r.Phone for r in load.inserted.collect()) == expected
    assert spark.read.parquet(tables.clean).count() == 33 and spark.read.parquet(tables.staging).count() == 4
    plan = within_days(spark.read.parquet(tables.clean), touched_days(load.inserted))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(call_day" in plan or "PartitionFilters: [call_day" in plan


def test_staging_is_rebuilt_from_its_raw_records(spark, tmp_path):
    raws = ['{"status":"OLD","Call_Date":"2024-03-02 11:02:00","phone_number":"(555) 01","Status":"SALE","null":["x","y"]}',
            '{"call_date":"2024-03-02 11:02:00","leadid":null,"it\'s":"[a","status":""}', '{"call_date":"soon"}', '["call_date"]', "{'call_date':'2024-03-02 11:02:00'}",
            '{"call_date":', "", None]
    staged = calls(spark, [(str(i), 0, f"file {i}") for i in range(len(raws))], STAGING_SCHEMA)
    texts = spark.createDataFrame([(str(i), r) for i, r in enumerate(raws)], "Phone string, text string")
    staged = staged.join(texts, "Phone").withColumn("_raw", F.col("text")).select(*STAGING_COLUMNS)
    out = rebuild_staging(staged, f"{tmp_path}/new", f"{tmp_path}/quarantine")
    got = sorted((r.SourceFile, r.Phone, r.Disposition, r.Date.hour) for r in out.collect())
    assert got == [("file 0", "55501", "SALE", 18), ("file 1", None, None, 18)]
    assert sorted(r.Phone for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == ["2", "3", "4", "5", "6", "7"]
    again = rederived_calls(out).where("good").select(*STAGING_COLUMNS)
    assert again.exceptAll(out).isEmpty() and again.count() == 2


def test_rebuilt_staging_equals_the_normalised_exports(spark, data_dir):
    loaded = normalize_exports(spark, f"{data_dir}/sf0.001").select(*STAGING_COLUMNS)
    again = rederived_calls(loaded).where("good").select(*STAGING_COLUMNS)
    assert again.exceptAll(loaded).isEmpty() and loaded.exceptAll(again).isEmpty()
