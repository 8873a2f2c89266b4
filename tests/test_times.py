import datetime as dt

from pyspark.sql import functions as F

from dialmerge.functions.keys import dedup_key, row_hash
from dialmerge.functions.times import resolve_zone, row_offset, with_local_time

NTZ = dt.datetime


def local_times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "call_date string")
    return [r.local_time for r in with_local_time(df, "call_date").collect()]


def test_accepted_layouts(spark):
    texts = ["2024-03-02 11:02:00", "2024-03-02 11:02", "03/02/2024 11:02:07", "3/2/2024 11:02",
             "3/2/24 11:02:09", "3/2/24 1:02", "3/2/24 1:02 PM", "03/02/2024 12:15 am",
             "  2024-3-2\t 9:5:1 ", "1/1/69 00:00", "1/1/68 00:00"]
    assert local_times(spark, texts) == [
        NTZ(2024, 3, 2, 11, 2), NTZ(2024, 3, 2, 11, 2), NTZ(2024, 3, 2, 11, 2, 7), NTZ(2024, 3, 2, 11, 2),
        NTZ(2024, 3, 2, 11, 2, 9), NTZ(2024, 3, 2, 1, 2), NTZ(2024, 3, 2, 13, 2), NTZ(2024, 3, 2, 0, 15),
        NTZ(2024, 3, 2, 9, 5, 1), NTZ(1969, 1, 1), NTZ(2068, 1, 1)]


def test_rejected_layouts(spark):
    texts = ["2024-03-02T11:02:00", "2024-03-02", "2024-03-02 11:02:00.5", "2024-02-30 10:00",
             "2024-03-02 24:00", "2024-03-02 10:00:60", "0000-01-01 00:00", "not a date", "", "   ",
             None, "3/2/24 1:02:03 PM", "3/2/24 13:02 PM", "2024-03-02 11:02:00Z", "24-03-02 11:02"]
    assert local_times(spark, texts) == [None] * len(texts)


def test_row_offsets(spark):
    vals = ["-4", " -4 ", "+5", "0", "007", "-4.00", "5.5", "24", "-23", "", None, "x"]
    df = spark.createDataFrame([(v,) for v in vals], "o string")
    got = [r[0] for r in df.select(row_offset(F.col("o"))).collect()]
    assert got == [-4, -4, 5, 0, 7, None, None, None, -23, None, None, None]


def test_zone_rules():
    assert (resolve_zone("UTC-7").kind, resolve_zone("UTC-7").hours) == ("fixed", -7)
    assert resolve_zone("UTC+05").hours == 5
    for text in ["utc-7", "UTC+5:30", "UTC-07:00", "No/Such_Zone"]:
        rule = resolve_zone(text)
        assert rule.kind == "utc" and rule.label == text
    assert resolve_zone("America/Denver").kind == "named"


def test_dedup_key_and_hash(spark):
    df = spark.createDataFrame(
        [("4155550199", None, "7", "SALE", dt.datetime(2024, 3, 2, 18, 2, 59, tzinfo=dt.timezone.utc))],
        "Phone string, LeadID string, ListID string, Disposition string, Date timestamp")
    key = dedup_key(F.col("Phone"), F.col("LeadID"), F.col("ListID"), F.col("Disposition"),
                    F.unix_seconds("Date"))
    r = df.select(key.alias("k")).select("k", row_hash(F.col("k")).alias("h")).first()
    assert r.k == "4155550199||7|SALE|2024-03-02 18:02"
    import hashlib
    assert r.h == hashlib.sha256(r.k.encode()).hexdigest()
