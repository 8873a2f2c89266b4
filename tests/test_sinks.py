import datetime as dt
import json
import os

from pyspark.sql import functions as F

from dialmerge.plans.ingest import archive_files
from dialmerge.schemas import NDJSON_COLUMNS, STAGING_SCHEMA
from dialmerge.sources.ndjson import load_staging, write_ndjson


def calls(spark):
    # made-up normalised calls of two exports
    base = {c: None for c in NDJSON_COLUMNS}
    rows = []
    for fid, name, n in [(1, "call-exports/a/x.csv", 3), (2, "call-exports/b/y.txt", 1)]:
        for i in range(1, n + 1):
            r = dict(base, Date=dt.datetime(2024, 3, 2, 18, 2, i, tzinfo=dt.timezone.utc),
                     Phone=f"41555501{i:02d}", SourceFile=f"gs://b/{name}", DedupKey="k", RowHash="h",
                     SourceLocalTime="t", SourceTimezone="UTC-7", _raw="{}")
            rows.append({"file_id": fid, "row_no": i, "object_name": name, **r})
    schema = "file_id bigint, row_no int, object_name string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMA.fields if f.name in NDJSON_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in ["file_id", "row_no", "object_name", *NDJSON_COLUMNS])
                                  for r in rows], schema)


def test_ndjson_objects_round_trip(spark, tmp_path):
    root = "file:" + str(tmp_path / "bucket")
    out = {r.ndjson_path: r.lines for r in write_ndjson(calls(spark), root).collect()}
    assert out == {"tmp/normalized/call-exports/a/x.csv.ndjson": 3, "tmp/normalized/call-exports/b/y.txt.ndjson": 1}
    lines = open(tmp_path / "bucket/tmp/normalized/call-exports/a/x.csv.ndjson").read().splitlines()
    first = json.loads(lines[0])
    assert list(first) == NDJSON_COLUMNS and first["FirstName"] is None
    assert [json.loads(x)["Date"] for x in lines] == [f"2024-03-02T18:02:0{i}+00:00" for i in (1, 2, 3)]

    staging = str(tmp_path / "staging")
    spark.createDataFrame([], STAGING_SCHEMA).write.parquet(staging)
    extra = tmp_path / "extra.ndjson"
    extra.write_text(json.dumps({"Date": "2024-03-02T18:02:00+00:00", "Phone": "1", "Campaign": "c7"}) + "\n")
    paths = [f"{root}/{p}" for p in out] + ["file:" + str(extra)]
    table = load_staging(spark, paths, staging)
    assert table.count() == 5
    assert table.columns[:24] == [f.name for f in STAGING_SCHEMA.fields] and "Campaign" in table.columns
    assert table.where(F.col("Campaign") == "c7").first().Date == dt.datetime(2024, 3, 2, 18, 2)
    again = load_staging(spark, ["file:" + str(extra)], staging)
    assert again.count() == 6
    assert os.path.exists(tmp_path / "bucket/tmp/normalized/call-exports/b/y.txt.ndjson")


def test_archive_copies_in_tasks(spark, tmp_path):
    src = tmp_path / "uploads"
    (src / "a").mkdir(parents=True)
    (src / "b").mkdir()
    # made-up export bodies; x.csv is uploaded twice under different folders
    bodies = {"a/x.csv": b"h1,h2\r\n1,2\r\n", "b/x.csv": b"h1\n\xef\xbb\xbfnew\n", "a/y.csv": b"",
              "a/z.csv": b"z", "b/w.csv": bytes(range(256)) * 20_000}
    for name, body in bodies.items():
        (src / name).write_bytes(body)
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "z.csv").write_bytes(b"kept")
    pending = spark.createDataFrame(
        [(i + 1, f"call-exports/{name}", f"file:{src / name}", i + 1) for i, name in enumerate(bodies)],
        "file_id long, object_name string, path string, seq long")
    plan = {r.file_id: r for r in archive_files(spark, pending, f"file:{archive}").collect()}
    assert {k: (r.overwritten, r.copied) for k, r in plan.items()} == {
        1: (True, False), 2: (False, True), 3: (False, True), 4: (False, False), 5: (False, True)}
    assert (archive / "x.csv").read_bytes() == bodies["b/x.csv"]
    assert (archive / "y.csv").read_bytes() == b""
    assert (archive / "z.csv").read_bytes() == b"kept"
    assert (archive / "w.csv").read_bytes() == bodies["b/w.csv"]
    assert sorted(p.name for p in archive.iterdir()) == ["w.csv", "x.csv", "y.csv", "z.csv"]
    again = archive_files(spark, pending, str(archive)).collect()
    assert not any(r.copied for r in again)
