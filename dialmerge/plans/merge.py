"""Reconciliation steps that write: insert-only appends to the clean table and
appends to staging.

Each computes its rows against the table as it stands, writes them under the
checkpoint folder first (so the append cannot change what was computed from
the table it appends to), then appends them and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialmerge.operators.matching import DEFAULT_TOL, merge_new_calls, merge_staging
from dialmerge.operators.ordered import insert_in_batch_order
from dialmerge.session import save
from dialmerge.schemas import CLEAN_COLUMNS, STAGING_COLUMNS


def _append(rows: DataFrame, columns, table: str, purpose: str) -> DataFrame:
    fixed = save(rows, purpose)
    fixed.select(*columns).write.mode("append").parquet(table)
    return fixed


def merge_staging_into(spark: SparkSession, staged: DataFrame, history: DataFrame, clean_table: str,
                       tol: int = DEFAULT_TOL, strict: bool = False) -> DataFrame:
    """Insert into clean the staged calls neither history nor clean holds; return them."""
    clean = spark.read.parquet(clean_table)
    return _append(merge_staging(staged, history, clean, tol, strict=strict), CLEAN_COLUMNS,
                   clean_table, "merge-inserted")


def merge_new_calls_into(spark: SparkSession, source: DataFrame, clean_table: str,
                         tol: int = DEFAULT_TOL) -> DataFrame:
    """Insert into clean the source calls that match no clean call; return them."""
    clean = spark.read.parquet(clean_table)
    return _append(merge_new_calls(source, clean, tol, keep=CLEAN_COLUMNS), CLEAN_COLUMNS,
                   clean_table, "merge-inserted")


def merge_files_into(spark: SparkSession, batch: DataFrame, history: DataFrame, clean_table: str,
                     seq_col: str = "seq", tol: int = DEFAULT_TOL) -> DataFrame:
    """Insert a batch of files as file-by-file loads in seq_col order would; return the inserts.

    Each file's calls are checked against clean as grown by the files
    before it; the rows are then appended in one write.
    """
    clean = spark.read.parquet(clean_table)
    merged = merge_staging(batch, history, clean, tol, keep=CLEAN_COLUMNS + [seq_col])
    return _append(insert_in_batch_order(merged, seq_col, tol), CLEAN_COLUMNS, clean_table, "merge-inserted")


def stage_calls(calls: DataFrame, staging_table: str) -> DataFrame:
    """Append normalised calls to the staging table; return the appended rows."""
    return _append(calls, STAGING_COLUMNS, staging_table, "staged")
