"""Uploads loaded side by side: names that readers hide, overlapping calls, stops and restarts.  All calls are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialmerge.plans.ingest import LoadTables, ingest_exports
from dialmerge.plans.parallel import LoadStore, Upload, load_upload, load_uploads
from dialmerge.schemas import CLEAN_SCHEMA

HEADER = "call_date,phone_number,lead_id\n"
NAMES = ["_late.csv", ".x.csv", "ok.csv", "a b%20[1].csv", "empty.csv", "bad.csv", "zero.csv"]


@pytest.fixture()
def uploads(tmp_path):
    folder = tmp_path / "call-exports"
    folder.mkdir()
    out = []
    for i, name in enumerate(NAMES):
        # one caller each, and one whose calls lie 50 seconds apart, on both sides of midnight in UTC
        at = dt.datetime(2024, 3, 2, 16, 58, 20) + dt.timedelta(seconds=50 * i)
        text = f"{HEADER}{at},555{i},L\n{at},777,L\n"
        text = {"empty.csv": HEADER, "bad.csv": HEADER + "yesterday,1,2\n", "zero.csv": ""}.get(name, text)
        (folder / name).write_text(text)
        out.append(Upload(i, "b", f"call-exports/{name}", f"{folder}/{name}"))
    return out


def inserted(store):
    return sorted((r.load, r.Phone, r.SourceLocalTime) for r in store.clean(after=0).collect())


def test_side_by_side_equals_one_after_another(spark, uploads, tmp_path):
    history = spark.createDataFrame([], CLEAN_SCHEMA)
    one = LoadStore(spark, f"{tmp_path}/one")
    load_uploads(one, uploads, history, at_once=1)
    expected = inserted(one)
    assert [p for _, p, _ in expected].count("777") == 2 and {p for _, p, _ in expected} == {"5550", "5551", "5552", "5553", "777"}

    many = LoadStore(spark, f"{tmp_path}/many")
    for u in uploads:
        many.ticket(u)
    with pytest.raises(TimeoutError):  # the third load runs first and gives up waiting, having staged its calls
        load_upload(many, uploads[2], history, patience=0)
    assert many.committed() == 0 and inserted(many) == []
    load_uploads(many, uploads, history, at_once=7)
    load_uploads(many, uploads, history)  # events that come again change nothing
    assert inserted(many) == expected and many.committed() == len(uploads)
    assert spark.read.parquet(f"{many.root}/staging").count() == 8
    audit = {r.SourceFile.rpartition("/")[2]: (r.RowsTotal, r.RowsErrored) for r in spark.read.parquet(f"{many.root}/audit").collect()}
    assert audit == {n: {"empty.csv": (0, 0), "zero.csv": (0, 0), "bad.csv": (1, 1)}.get(n, (2, 0)) for n in NAMES}
    assert {r.call_day for r in many.clean().select("call_day").distinct().collect()} == {"2024-03-02", "2024-03-03"}


def test_the_batch_loader_takes_every_name(spark, uploads, tmp_path):
    listing = spark.createDataFrame([(u.id, u.path, u.bucket, u.object_name) for u in uploads],
                                    "file_id long, path string, bucket string, object_name string")
    tables = LoadTables(*(f"{tmp_path}/{t}" for t in ("staging", "clean", "audit", "ledger")))
    found = ingest_exports(spark, listing.withColumn("uploaded_at", F.timestamp_seconds("file_id")),
                           spark.createDataFrame([], CLEAN_SCHEMA), tables)
    assert {r.Phone: r.n for r in found.groupBy("Phone").agg(F.count("*").alias("n")).collect()} == \
        {"5550": 1, "5551": 1, "5552": 1, "5553": 1, "777": 2}
    assert spark.read.parquet(tables.audit).count() == len(NAMES)
