import datetime as dt

from dialmerge.streaming.uploads import route_upload_events

SCHEMA = "file_id bigint, bucket string, object_name string, uploaded_at timestamp"


def test_routing_survives_a_restart(spark, tmp_path):
    # made-up upload events landing one small file at a time
    names = ["call-exports/s1/a.csv", "Call-Exports/s1/b.csv", "call-exports/s2/a.csv", "other/c.csv",
             "call-exports/s1/a.csv", "call-exports-old/d.csv"]
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    land, out, ckpt = (str(tmp_path / d) for d in ("land", "out", "ckpt"))
    for part in ([0, 1, 2], [3, 4, 5]):
        for i in part:
            spark.createDataFrame([(i, "bkt", names[i], t0 + dt.timedelta(minutes=i))], SCHEMA) \
                .coalesce(1).write.parquet(f"{land}/{i:03d}")
        route_upload_events(spark, f"{land}/*", spark.createDataFrame([], SCHEMA).schema, out, ckpt,
                            max_files_per_trigger=1).awaitTermination()
    got = sorted((r.file_id, r.source_file) for r in spark.read.parquet(out).collect())
    assert got == [(0, "gs://bkt/call-exports/s1/a.csv"), (2, "gs://bkt/call-exports/s2/a.csv"),
                   (4, "gs://bkt/call-exports/s1/a.csv")]
