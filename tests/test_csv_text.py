"""CSV text as records: against Python's own reader, and files with awkward names."""

import csv
import glob
import io
import random

import pytest
from pyspark.sql import functions as F

from dialmerge.session import checkpoint_root
from dialmerge.sources.exports import csv_records, read_upload_texts, scan_exports


def expected(text: str) -> list[list[str]]:
    text = text.removeprefix("﻿")
    if not text:
        return []
    records = list(csv.reader(io.StringIO(text, newline=""), skipinitialspace=True))
    return records[:1] + [r for r in records[1:] if r]


# made-up texts: quotes and line breaks in every position
CASES = [
    "", "a,b\n1,2\n", "﻿a,b\r\n1,2\r\n\r\n 3 ,4", 'a\nsize 12" or 14"\nx\ny\n', 'a,b\n"x ""y"" z","1\r\n2"\r\n3,4\r\n',
    'a\n"x"y"z,"w\nnext",1\n', 'a,b\n  "q, r" s,  t\n   \n', 'a,b\n1,"cut off\nhere, and', '\n\na,b\n', 'a,b\n,\n"",""\n"\n"\n',
]


def test_records_equal_those_of_a_plain_reader(spark):
    rng = random.Random(3)
    made = ["".join(rng.choices(['"', '"', ",", "\n", "\r\n", " ", "a", "é"], k=rng.randint(1, 40))) for _ in range(400)]
    # a plain reader keeps the line break that ends an unclosed text; so does ours
    texts = CASES + made
    rows = spark.createDataFrame(list(enumerate(texts)), "upload_id long, content string")
    got = {}
    for r in read_upload_texts(rows).orderBy("upload_id", "record_no").collect():
        got.setdefault(r.upload_id, []).append(r.cells)
    for i, text in enumerate(texts):
        assert got.get(i, []) == expected(text), repr(text)


@pytest.mark.parametrize("block_lines", [1, 2, 5])
def test_blocks_of_a_text_give_the_records_of_the_whole(spark, block_lines):
    rng = random.Random(block_lines)
    texts = CASES[1:] + ["".join(rng.choices(['"', ",", "\n", "\n", " ", "a"], k=80)) for _ in range(100)]
    lines = [(i, at // block_lines, at, line) for i, text in enumerate(texts) for at, line in enumerate(text.split("\n"))]
    rows = csv_records(spark.createDataFrame(lines, "text long, block long, at long, line string"), "text", "block", "at")
    got = {}
    for r in rows.orderBy("text", "record").collect():
        if r.record == 1 or r.cells:
            got.setdefault(r.text, []).append(r.cells)
    for i, text in enumerate(texts):
        assert got[i] == expected(text), repr(text)


def test_one_file_is_read_in_several_blocks(spark, tmp_path):
    text = "".join(f'{i},"first\nsecond, ""{i}"""\n' for i in range(400))
    (tmp_path / "long.csv").write_text("n,note\n" + text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        _, rows = scan_exports(spark, spark.createDataFrame([(1, f"file:{tmp_path}/long.csv")], "file_id long, path string"))
        assert [tuple(r) for r in rows.orderBy("row_no").select("row_no", "cells").collect()] == [
            (i + 1, [str(i), f'first\nsecond, "{i}"']) for i in range(400)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_with_awkward_names_are_read_whole(spark, tmp_path):
    names = ["a b.csv", "100%.csv", "a%20b.csv", "x+y.csv", "é[1].csv", "{z}*.csv"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f"call_date,n\nday,{i}\n", "utf-8")
    listing = spark.createDataFrame([(i, f"file:{tmp_path}/{n}") for i, n in enumerate(names)], "file_id long, path string")
    files, rows = scan_exports(spark, listing)
    assert sorted((r.file_id, r.cells[1]) for r in rows.collect()) == [(i, str(i)) for i in range(len(names))]
    assert files.where(F.size("header") == 2).count() == len(names)


def test_line_breaks_in_long_texts(spark):
    """Made-up records, every third with line breaks in a cell, over several blocks of lines."""
    records = [[str(i), "a\n\n,b" * (i % 3 == 0) + '"x"' * (i % 5 == 0)] for i in range(300)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(records)
    lines = [(7, i // 150, i, line) for i, line in enumerate(out.getvalue().rstrip("\n").split("\n"))]
    old = set(glob.glob(f"{checkpoint_root(spark)}/csv-numbers-*"))
    rows = csv_records(spark.createDataFrame(lines, "text long, block long, at long, line string"), "text", "block", "at")
    assert [r.cells for r in rows.orderBy("record").collect()] == records
    (numbers,) = set(glob.glob(f"{checkpoint_root(spark)}/csv-numbers-*")) - old
    assert spark.read.parquet(numbers).count() < len(lines) / 30  # what the lines are joined to stays small
