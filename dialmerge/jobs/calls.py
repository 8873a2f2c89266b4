"""Jobs over the call tables: staging, history, legacy history and clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialmerge.functions.keys import dedup_key, fold_key, row_hash
from dialmerge.functions.times import utc_date_text
from dialmerge.operators import chains
from dialmerge.operators import matching as M
from dialmerge.plans.corrections import rebuild_staging, retime_calls
from dialmerge.plans.ingest import append_calls
from dialmerge.session import scratch_dir
from dialmerge.schemas import CLEAN_COLUMNS, MATCH_KEYS
from dialmerge.sources.exports import read_table

TOLERANCE_STEPS = [0, 1, 5, 30, 60, 120, 300, 3600]
PAIR_LEFT = ["Phone", "LeadID", "ListID", "Disposition", "Date", "SourceFile", "RowHash"]
PAIR_RIGHT = ["Phone", "LeadID", "ListID", "Disposition", "FirstName", "LastName", "Date"]


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def add_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded identity keys of staging, history and legacy history rows."""
    out = None
    for source, name in [("staging", "staged_calls"), ("history", "dial_history"),
                         ("legacy", "legacy_history")]:
        df = _t(spark, tables_dir, name)
        part = df.select(F.lit(source).alias("source"),
                         *[fold_key(F.col(k)).alias(kc) for k, kc in zip(MATCH_KEYS, M.K_COLS)],
                         "Date")
        out = part if out is None else out.unionByName(part)
    return out


def match_within_tolerance(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Every (staged, history) pair the loader treats as one call."""
    return M.band_pairs(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                        tol, left_cols=PAIR_LEFT, right_cols=PAIR_RIGHT)


def match_by_name(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Pairs of the name fallback: lead-less calls with equal phone, names, list and disposition.

    Every such pair is also a match_within_tolerance pair, since both leads
    fold to '' and the other terms repeat.
    """
    staged = _t(spark, tables_dir, "staged_calls").where(F.col("LeadID").isNull())
    hist = _t(spark, tables_dir, "dial_history").where(F.col("LeadID").isNull())
    keys = ["Phone", "FirstName", "LastName", "ListID", "Disposition"]
    return M.band_pairs(staged, hist, tol, keys=keys, left_cols=PAIR_LEFT, right_cols=PAIR_RIGHT)


def exclude_history(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Staged rows history does not hold, with the NULL-phone multiplication."""
    return M.exclude_history(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                             tol, keep=CLEAN_COLUMNS)


def exclude_history_strict(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Staged rows that match no history row (true anti-join)."""
    return M.exclude_history(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                             tol, strict=True, keep=CLEAN_COLUMNS)


def merge_new_calls(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Staged rows matching no clean row, on the tolerant match alone."""
    return M.merge_new_calls(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "clean_calls"),
                             tol, keep=CLEAN_COLUMNS)


def merge_staging(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """The reconciliation as the loader runs it (NULL-phone leak included)."""
    return M.merge_staging(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                           _t(spark, tables_dir, "clean_calls"), tol)


def merge_staging_strict(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """The reconciliation with the NULL-phone leak fixed."""
    return M.merge_staging(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                           _t(spark, tables_dir, "clean_calls"), tol, strict=True)


def merge_legacy_history(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """The reconciliation against the integer-keyed legacy table as history."""
    return M.merge_staging(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "legacy_history"),
                           _t(spark, tables_dir, "clean_calls"), tol)


def inserted_by_tolerance(spark: SparkSession, tables_dir: str, tols=TOLERANCE_STEPS) -> DataFrame:
    """Rows the reconciliation inserts at each candidate tolerance."""
    return M.inserted_by_tolerance(_t(spark, tables_dir, "staged_calls"), _t(spark, tables_dir, "dial_history"),
                                   _t(spark, tables_dir, "clean_calls"), tols)


def null_phone_leak_rows(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Staged rows that match history rows without a phone, with their match counts."""
    staged = _t(spark, tables_dir, "staged_calls")
    c = M.band_counts(staged, M.history_targets(_t(spark, tables_dir, "dial_history")), [tol])
    return c.where(F.col("h_null") > 0).select(
        "Date", "Phone", "LeadID", "ListID", "Disposition", "SourceFile", "RowHash",
        F.col("h_null").alias("null_phone_matches"),
        (F.col("h_all") - F.col("h_null")).alias("other_matches"))


def staged_match_rates(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Per staged source file: rows matched by history, by NULL-phone history, by clean, and new."""
    staged = _t(spark, tables_dir, "staged_calls").select("SourceFile", "Date", *MATCH_KEYS)
    targets = {**M.history_targets(_t(spark, tables_dir, "dial_history")),
               "clean": (_t(spark, tables_dir, "clean_calls"), {"c_all": F.lit(True)})}
    c = M.band_counts(staged, targets, [tol])
    return c.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("h_all") > 0).alias("history_matched"),
        F.count_if(F.col("h_null") > 0).alias("null_phone_matched"),
        F.count_if(F.col("c_all") > 0).alias("clean_matched"),
        F.count_if((F.col("h_all") == 0) & (F.col("c_all") == 0)).alias("new_calls"))


def legacy_vs_dial_history(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Legacy history rows the current history does not hold within tol."""
    legacy = _t(spark, tables_dir, "legacy_history")
    c = M.band_counts(legacy, {"history": (_t(spark, tables_dir, "dial_history"), {"n": F.lit(True)})}, [tol])
    return c.where(F.col("n") == 0).select(*legacy.columns)


def clean_near_duplicates(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Clean rows that match another clean row within tol, with how many."""
    clean = _t(spark, tables_dir, "clean_calls").select(
        "Date", "Phone", "LeadID", "ListID", "Disposition", "SourceFile", "DedupKey")
    c = M.band_counts(clean, {"clean": (clean, {"n": F.lit(True)})}, [tol])
    return c.where(F.col("n") > 1).withColumn("matches", F.col("n") - 1).drop("n")


def match_key_skew(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The identity keys holding the most history rows, with their staged rows.

    History is aggregated per key (partial, map-side), the top keys are taken
    with a distributed top-k, and only those keys are counted in staging.
    """
    def keyed(df):
        return df.select(*[fold_key(F.col(k)).alias(kc) for k, kc in zip(MATCH_KEYS, M.K_COLS)])
    h = keyed(_t(spark, tables_dir, "dial_history")).groupBy(*M.K_COLS).agg(
        F.count(F.lit(1)).alias("history_rows"))
    order = [F.col("history_rows").desc(), *[F.col(k).asc() for k in M.K_COLS]]
    ranked = h.orderBy(*order).limit(top)
    staged = keyed(_t(spark, tables_dir, "staged_calls")).join(F.broadcast(ranked.select(*M.K_COLS)), M.K_COLS)
    s = staged.groupBy(*M.K_COLS).agg(F.count(F.lit(1)).alias("staged_rows"))
    j = ranked.join(s, M.K_COLS, "left")
    w = Window.orderBy(*order)
    return j.select(F.row_number().over(w).cast("int").alias("rank"), *M.K_COLS, "history_rows",
                    F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"))


def dedup_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedup keys carried by more than one clean row."""
    g = _t(spark, tables_dir, "clean_calls").groupBy("DedupKey").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("SourceFile").alias("files"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    return g.where(F.col("rows") >= 2)


def staging_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that occur more than once with identical content."""
    st = _t(spark, tables_dir, "staged_calls")
    g = st.groupBy(*st.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("SourceFile", "DedupKey", "Date", "IngestedAt", "copies")


def verify_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose dedup key or row hash disagrees with their own columns."""
    clean = _t(spark, tables_dir, "clean_calls").withColumn("_secs", F.unix_seconds("Date"))
    expect = dedup_key(F.col("Phone"), F.col("LeadID"), F.col("ListID"), F.col("Disposition"), F.col("_secs"))
    key_ok = F.coalesce(F.col("DedupKey") == expect, F.lit(False))
    hash_ok = F.coalesce(F.col("RowHash") == row_hash(F.col("DedupKey")), F.lit(False))
    out = clean.select("SourceFile", "DedupKey", "RowHash", key_ok.alias("key_ok"), hash_ok.alias("hash_ok"))
    return out.where(~F.col("key_ok") | ~F.col("hash_ok"))


def clean_rows_without_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose (SourceFile, RowHash) never appears in staging."""
    clean = _t(spark, tables_dir, "clean_calls")
    staged = _t(spark, tables_dir, "staged_calls").select("SourceFile", "RowHash")
    orphan = clean.join(staged, ["SourceFile", "RowHash"], "left_anti")
    return orphan.groupBy("SourceFile", "RowHash").agg(
        F.count(F.lit(1)).alias("rows"), F.min("Date").alias("first_date"))


def approx_keys_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean source file: exact rows and an HLL estimate of distinct dedup keys."""
    return _t(spark, tables_dir, "clean_calls").groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("DedupKey", 0.01).cast("double").alias("keys"))


def approx_callers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: an HLL estimate of distinct phones reached."""
    clean = _t(spark, tables_dir, "clean_calls").where(F.col("Phone").isNotNull() & F.col("Date").isNotNull())
    month = F.substring(utc_date_text(F.col("Date")), 1, 7)
    return clean.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("Phone", 0.01).cast("double").alias("callers"))


def extract_raw_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member of each staged row's raw JSON record (list members per element)."""
    st = _t(spark, tables_dir, "staged_calls").select("SourceFile", "RowHash", "_raw")
    whole = st.where(F.schema_of_variant(F.try_parse_json("_raw")).startswith("OBJECT"))
    members = whole.select("SourceFile", "RowHash", F.explode(F.from_json("_raw", "map<string,variant>")).alias("field", "_v"))
    # a cell that merely looks like a list is a string and stays one
    is_list = F.schema_of_variant("_v").startswith("ARRAY")
    items = F.when(is_list, F.transform(F.try_variant_get("_v", "$", "array<string>"),
                                        lambda v, i: F.struct((i + 1).cast("int").alias("pos"), v.alias("value"))))
    one = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.try_variant_get("_v", "$", "string").alias("value")))
    return members.select("SourceFile", "RowHash", "field", F.inline(F.coalesce(items, one)))


def retime_default_zone_calls(spark: SparkSession, tables_dir: str, zone: str = "America/Denver",
                              out: str | None = None) -> DataFrame:
    """The clean table with calls timed by the default offset timed by a named zone; written as a new table."""
    out = out or scratch_dir(spark, "retimed")
    append_calls(retime_calls(_t(spark, tables_dir, "clean_calls"), zone), out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def rebuild_staging_from_raw(spark: SparkSession, tables_dir: str, out: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Staging derived anew from the raw record kept with each call, written as a new table.

    Rows that give no call go to a quarantine table.
    """
    return rebuild_staging(_t(spark, tables_dir, "staged_calls"), out or scratch_dir(spark, "rebuilt-staging"),
                           quarantine or scratch_dir(spark, "staging-quarantine"))


def call_chains(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL) -> DataFrame:
    """Chains of clean calls of one identity whose successive calls lie within tol."""
    return chains.call_chains(_t(spark, tables_dir, "clean_calls"), tol)


def dedupe_clean_table(spark: SparkSession, tables_dir: str, tol: int = M.DEFAULT_TOL,
                       out: str | None = None) -> DataFrame:
    """Write a de-duplicated copy of the clean table (all its columns) to a new folder.

    Returns the kept rows' identity, Date, RowHash and SourceFile, read back
    from the written copy.
    """
    clean = _t(spark, tables_dir, "clean_calls")
    kept = chains.keep_spaced_calls(clean, tol)
    out = out or scratch_dir(spark, "clean-deduped")
    kept.select(*clean.columns).write.parquet(out)
    return chains.with_identity(spark.read.parquet(out)).select(*chains.K_COLS, "Date", "RowHash", "SourceFile")


# DuckDB statement of the same reconciliation, written as the warehouse merge
# reads: a left join to history kept where the unfolded history phone is NULL,
# then an anti-join to clean.  Used to test merge_staging.
_MATCH = """coalesce(CAST({a}.Phone AS VARCHAR), '') = coalesce(CAST({b}.Phone AS VARCHAR), '')
   AND coalesce(CAST({a}.LeadID AS VARCHAR), '') = coalesce(CAST({b}.LeadID AS VARCHAR), '')
   AND coalesce(CAST({a}.ListID AS VARCHAR), '') = coalesce(CAST({b}.ListID AS VARCHAR), '')
   AND coalesce(CAST({a}.Disposition AS VARCHAR), '') = coalesce(CAST({b}.Disposition AS VARCHAR), '')
   AND abs(epoch_us({a}.Date) - epoch_us({b}.Date)) < 61000000"""

EXCLUDE_HISTORY_SQL = f"""
SELECT S.Date, S.FirstName, S.LastName, S.CallNotes, S.Phone, S.Email, S.LeadID, S.SiteName,
       S.ListID, S.Disposition, S.TalkTime, S.TermReason, S.SubscriberID, S.ListDescription,
       S.Source, S.LeadType, S.Address, S.SourceLocalTime, S.SourceTimezone, S.SourceFile,
       S.RowHash, S.DedupKey, S.IngestedAt
FROM staged_calls S LEFT JOIN dial_history E ON {_MATCH.format(a="S", b="E")}
WHERE E.Phone IS NULL
"""

MERGE_STAGING_SQL = f"""
WITH src AS ({EXCLUDE_HISTORY_SQL})
SELECT * FROM src
WHERE NOT EXISTS (SELECT 1 FROM clean_calls T WHERE {_MATCH.format(a="src", b="T")})
"""

DEDUP_KEY_COLLISIONS_SQL = """
SELECT DedupKey, count(*) AS rows, count(DISTINCT SourceFile) AS files,
       min(Date) AS first_date, max(Date) AS last_date
FROM clean_calls GROUP BY DedupKey HAVING count(*) >= 2
"""

MATCH_KEY_SKEW_SQL = """
WITH h AS (
  SELECT coalesce(CAST(Phone AS VARCHAR), '') AS k_phone, coalesce(CAST(LeadID AS VARCHAR), '') AS k_lead,
         coalesce(CAST(ListID AS VARCHAR), '') AS k_list, coalesce(CAST(Disposition AS VARCHAR), '') AS k_disposition,
         count(*) AS history_rows
  FROM dial_history GROUP BY ALL),
s AS (
  SELECT coalesce(CAST(Phone AS VARCHAR), '') AS k_phone, coalesce(CAST(LeadID AS VARCHAR), '') AS k_lead,
         coalesce(CAST(ListID AS VARCHAR), '') AS k_list, coalesce(CAST(Disposition AS VARCHAR), '') AS k_disposition,
         count(*) AS staged_rows
  FROM staged_calls GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY history_rows DESC, h.k_phone, h.k_lead, h.k_list, h.k_disposition) AS INT)
         AS rank, h.k_phone, h.k_lead, h.k_list, h.k_disposition, history_rows, coalesce(staged_rows, 0) AS staged_rows
FROM h LEFT JOIN s USING (k_phone, k_lead, k_list, k_disposition)
ORDER BY rank LIMIT 20
"""
