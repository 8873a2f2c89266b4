"""Queries compared with their DuckDB statements over the smallest tables."""

import datetime as dt

import duckdb
import pytest

from dialmerge.jobs import calls

TABLES = ["staged_calls", "dial_history", "clean_calls", "export_files", "file_ledger"]


def plain(v):
    """Datetimes as naive UTC, so DuckDB's zoned values compare with Spark's."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    rel = con.sql(sql)
    return sorted((tuple(plain(v) for v in r) for r in rel.fetchall()), key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job, sql", [
    (calls.exclude_history, calls.EXCLUDE_HISTORY_SQL),
    (calls.merge_staging, calls.MERGE_STAGING_SQL),
])
def test_reconciliation_matches_sql(spark, data_dir, job, sql):
    got = rows(job(spark, f"{data_dir}/sf0.001"))
    exp = duck(data_dir, sql)
    assert len(got) == len(exp)
    assert got == exp


def test_key_skew_matches_sql(spark, data_dir):
    got = rows(calls.match_key_skew(spark, f"{data_dir}/sf0.001"))
    assert got == duck(data_dir, calls.MATCH_KEY_SKEW_SQL)
