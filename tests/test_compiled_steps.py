"""The JVM compiles no method of over 8,000 bytes of bytecode, so that a longer one runs many times slower."""

from pyspark.sql import functions as F

from dialmerge.functions.text import ANY_WS_RUN, WS_CHARS, edge_trim
from dialmerge.operators.normalize import judged_calls
from dialmerge.sources.exports import export_records


def test_normalising_runs_in_compiled_methods(spark, tmp_path):
    spark.createDataFrame([(1, "b", "o", ["call_date", "status"])], "file_id long, bucket string, object_name string, header array<string>") \
        .write.parquet(f"{tmp_path}/files")
    spark.createDataFrame([(1, 1, ["2024-01-01 10:00:00", "NI"])], "file_id long, row_no int, cells array<string>").write.parquet(f"{tmp_path}/rows")
    files, rows = (spark.read.parquet(f"{tmp_path}/{t}") for t in ("files", "rows"))
    calls = judged_calls(export_records(files, rows, file_columns=("bucket", "object_name"), keep_cells=True))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else there is no final plan before a run
    try:
        stages = calls.drop("DedupKey", "RowHash")._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())) <= 8000


def test_trimming_takes_all_white_space_and_nothing_else(spark):
    chars = spark.range(1, 0x10000).where("id < 55296 or id > 57343").select(F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    same = chars.select("c", edge_trim(F.concat("c", F.lit("x y"), "c")).alias("got"),
                        F.when(F.col("c").rlike(f"^{ANY_WS_RUN}$"), "x y").otherwise(F.concat("c", F.lit("x y"), "c")).alias("want"))
    assert same.where("got IS DISTINCT FROM want").count() == 0
    assert same.where("got = 'x y'").count() == len(WS_CHARS)
