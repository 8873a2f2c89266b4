"""NDJSON objects whose names hold spaces, signs and brackets.  The calls are made up."""

from pyspark.sql import functions as F

from dialmerge.schemas import NDJSON_COLUMNS, STAGING_SCHEMA
from dialmerge.sources.ndjson import load_staging, write_ndjson

NAMES = ["a b.csv", "c[1].csv", "50%20.csv", "_late.csv", "añadidas+1.csv", "plain.csv"]


def test_objects_keep_their_names_and_load(spark, tmp_path):
    rows = [(i, n, f"call-exports/{name}", f"{i}{n}") for i, name in enumerate(NAMES) for n in range(i + 1)]
    calls = spark.createDataFrame(rows, "file_id long, row_no int, object_name string, Phone string")
    types = {f.name: f.dataType for f in STAGING_SCHEMA}
    calls = calls.select("*", *(F.lit(None).cast(types[c]).alias(c) for c in NDJSON_COLUMNS if c != "Phone"))
    written = {r.ndjson_path: r.lines for r in write_ndjson(calls, str(tmp_path)).collect()}
    assert written == {f"tmp/normalized/call-exports/{name}.ndjson": i + 1 for i, name in enumerate(NAMES)}
    (tmp_path / "more.ndjson").write_text('{"Phone": "x", "new field": "kept"}\n')
    table = load_staging(spark, [f"{tmp_path}/{p}" for p in [*written, "more.ndjson"]], f"{tmp_path}/staging")
    assert sorted(r.Phone for r in table.collect()) == sorted([r[3] for r in rows] + ["x"])
    assert table.where("`new field` = 'kept'").count() == 1
