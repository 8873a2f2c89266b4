import os

from pyspark.sql import functions as F

from dialmerge.sources.exports import export_records, raw_json, scan_exports


def test_scan_keeps_each_files_header(spark, tmp_path):
    # made-up exports: two layouts, quoted commas, quotes and newlines, an empty
    # record, short and long records and a BOM on the first header
    a = ('﻿"call_date","Phone_Number_Dialed","call_notes"\n'
         '"2024-03-02 11:02:00","(415) 555-0199","said ""hi"", then\nleft"\n'
         '\n'
         '"2024-03-02 11:03:00",""\n'
         '"2024-03-02 11:04:00","1","n","extra1","extra2"\n')
    b = 'call_notes,CALL_DATE\n"x",3/2/24 1:02 PM\n'
    for name, text in [("a.csv", a), ("b.csv", b)]:
        (tmp_path / name).write_text(text, encoding="utf-8")
    listing = spark.createDataFrame(
        [(1, "file:" + str(tmp_path / "a.csv")), (2, "file:" + str(tmp_path / "b.csv"))],
        "file_id bigint, path string")
    files, rows = scan_exports(spark, listing)
    got = {(r.file_id, r.row_no): r.cells for r in rows.collect()}
    assert got[(1, 1)] == ["2024-03-02 11:02:00", "(415) 555-0199", 'said "hi", then\nleft']
    assert got[(1, 2)] == []
    assert got[(1, 3)] == ["2024-03-02 11:03:00", ""]
    assert got[(1, 4)] == ["2024-03-02 11:04:00", "1", "n", "extra1", "extra2"]
    assert got[(2, 1)] == ["x", "3/2/24 1:02 PM"]
    recs = {(r.file_id, r.row_no): r for r in export_records(files, rows).collect()}
    assert recs[(2, 1)].call_date == "3/2/24 1:02 PM" and recs[(2, 1)].call_notes == "x"
    assert recs[(1, 3)].call_notes is None and recs[(1, 3)].phone_number_dialed == ""
    assert (1, 2) not in recs
    heads = {r.file_id: r.header for r in files.collect()}
    raw = rows.join(files, "file_id").where("file_id = 1 AND row_no = 4").select(
        raw_json(F.col("cells"), F.col("header")).alias("j")).first().j
    import json
    assert json.loads(raw) == {"call_date": "2024-03-02 11:04:00", "Phone_Number_Dialed": "1",
                               "call_notes": "n", "null": ["extra1", "extra2"]}
    assert heads[1][0] == "call_date"
