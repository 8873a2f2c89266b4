"""Invariants of the record and file jobs over the smallest tables."""

import hashlib
import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.jobs import records
from dialmerge.operators.files import ordered_number
from dialmerge.operators.normalize import judged_calls, keep_bad, keep_good
from dialmerge.sources.exports import export_records


def test_normalised_calls_are_consistent(spark, data_dir):
    calls = records.normalize_exports(spark, f"{data_dir}/sf0.001").collect()
    assert calls
    for c in calls:
        assert c.Phone is None or re.fullmatch(r"\d+", c.Phone)
        assert c.RowHash == hashlib.sha256(c.DedupKey.encode()).hexdigest()
        assert c.DedupKey.endswith(c.Date.strftime("%Y-%m-%d %H:%M"))
        assert c.SourceTimezone == "UTC-7" or re.fullmatch(r"UTC([+-]\d\d:00)?", c.SourceTimezone)
        assert c.SourceFile.startswith("gs://") and c.SiteName is None
        for v in (c.FirstName, c.LastName, c.LeadID, c.Disposition):
            assert v is None or (v == v.strip() and v != "")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_verdict_filter_parses_once(spark, data_dir, capsys):
    for d in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        listing = spark.read.parquet(f"{d}/export_files.parquet")
        rows = spark.read.parquet(f"{d}/export_rows.parquet")
        recs = export_records(listing, rows, ("bucket", "object_name"), keep_cells=True)
        judged = judged_calls(recs)
        kept = keep_good(judged)
        assert _same_rows(kept, judged.where(F.col("good")))
        assert _same_rows(keep_bad(judged), judged.where(~F.col("good")))
        kept.explain("formatted")
        plan = capsys.readouterr().out
        join_lines = [ln for ln in plan.splitlines() if "Join condition" in ln]
        assert join_lines and all("rlike" not in ln.lower() for ln in join_lines)


def test_ordered_number_equals_one_task_rank(spark):
    # made-up rows: one time holds a third of them and some times are null
    rows = [(i, None if i % 97 == 0 else (7 if i % 3 == 0 else (i * 7919) % 500)) for i in range(6000)]
    df = spark.createDataFrame(rows, "file_id long, uploaded_at long").repartition(13)
    got = ordered_number(df, ["uploaded_at", "file_id"], "seq")
    exp = df.withColumn("seq", F.row_number().over(Window.orderBy("uploaded_at", "file_id")).cast("long"))
    assert got.count() == 6000
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert ordered_number(df.limit(0), ["uploaded_at", "file_id"], "seq").count() == 0
