"""Normalisation of export records into call records.

``call_fields`` adds every derived column of a record in one projection;
queries select the columns they need and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmerge.functions.keys import dedup_key, row_hash
from dialmerge.functions.text import clean_text, digits_only, edge_trim
from dialmerge.functions.times import (offset_label, resolve_zone, row_offset, shift_hours,
                                       to_utc, with_local_time)
from dialmerge.schemas import CONSTANT_NULL_COLUMNS, STAGING_COLUMNS
from dialmerge.sources.exports import LEAD_FIELDS, raw_json_of, source_uri

DEFAULT_ZONE = "UTC-7"

# Free-text call columns and the export field each one is read from.
TEXT_FIELDS = {
    "FirstName": "first_name",
    "LastName": "last_name",
    "Address": "address1",
    "CallNotes": "call_notes",
    "Email": "email",
    "ListDescription": "list_description",
    "ListID": "list_id",
    "Disposition": "status",
    "TalkTime": "campaign_id",
}


def lead_winner(fields=LEAD_FIELDS):
    """(name, raw) of the first lead candidate that is present and not ''."""
    name = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for f in reversed(fields):
        hit = F.col(f).isNotNull() & (F.col(f) != F.lit(""))
        name = F.when(hit, F.lit(f)).otherwise(name)
        raw = F.when(hit, F.col(f)).otherwise(raw)
    return name, raw


def call_fields(recs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the parsed time, offset, zone, phone, lead, text fields and verdict."""
    rule = resolve_zone(zone)
    staged = with_local_time(recs, "call_date", wall_col="_local_wall")
    read = F.col("_local_wall").isNotNull()  # local_time itself is then made only where it is asked for
    off = F.col("row_offset")
    lead_name, lead_raw = lead_winner()
    cols = {
        "row_offset": row_offset(F.col("gmt_offset_now")),
        "good": read,
        "phone_source": F.when(F.col("phone_number_dialed").isNotNull(), F.lit("phone_number_dialed"))
                         .when(F.col("phone_number").isNotNull(), F.lit("phone_number")),
        "phone_raw": F.coalesce(F.col("phone_number_dialed"), F.col("phone_number")),
        "lead_source": lead_name,
        "lead_raw": lead_raw,
    }
    staged = staged.withColumns(cols)
    staged = staged.withColumns({
        "Date": F.when(off.isNotNull(), shift_hours(F.col("_local_wall"), -off))
                 .otherwise(to_utc(F.col("_local_wall"), rule)),
        "SourceLocalTime": F.when(read, edge_trim(F.col("call_date"))),
        "SourceTimezone": F.when(off.isNotNull(), offset_label(off)).otherwise(F.lit(rule.label)),
        "Phone": digits_only(F.col("phone_raw")),
        "LeadID": clean_text(F.col("lead_raw")),
        **{name: clean_text(F.col(src)) for name, src in TEXT_FIELDS.items()},
    })
    return staged.drop("_local_wall")


def _by_verdict(df: DataFrame, good: bool) -> DataFrame:
    """Rows whose verdict equals good, filtered above the normalising projection.

    The verdict is the parsed call date, and the date's position comes from
    the file's header, so a plain filter on it references both sides of the
    join that attaches the header.  Catalyst would then move it into that
    join's condition with the whole date parse inlined, run the parse a
    second time there without common-subexpression elimination, and push
    the stage past the 64 KB method limit of whole-stage codegen.  Filtering
    on a generated copy of the flag keeps the filter where it is, so the
    parse runs once per record.
    """
    flagged = df.withColumn("_verdict", F.explode(F.array(F.col("good"))))
    keep = F.col("_verdict") if good else ~F.col("_verdict")
    return flagged.where(keep).drop("_verdict")


def keep_good(df: DataFrame) -> DataFrame:
    """Records whose call date reads (use with ``DataFrame.transform``)."""
    return _by_verdict(df, True)


def keep_bad(df: DataFrame) -> DataFrame:
    """Records whose call date is missing, blank or unreadable."""
    return _by_verdict(df, False)


def add_fingerprint(df: DataFrame) -> DataFrame:
    """Add DedupKey and RowHash from Phone, LeadID, ListID, Disposition and Date."""
    df = df.withColumn("_date_secs", F.unix_seconds(F.col("Date")))
    key = dedup_key(F.col("Phone"), F.col("LeadID"), F.col("ListID"), F.col("Disposition"),
                    F.col("_date_secs"))
    return (df.withColumn("DedupKey", key).withColumn("RowHash", row_hash(F.col("DedupKey")))
            .drop("_date_secs"))


def fingerprint_good(calls: DataFrame) -> DataFrame:
    """Add DedupKey and RowHash to the records with a verdict; they stay NULL for bad ones."""
    return add_fingerprint(calls).withColumns({c: F.when(F.col("good"), F.col(c)) for c in ("DedupKey", "RowHash")})


def normalized_calls(recs: DataFrame, zone: str = DEFAULT_ZONE,
                     ingested_at=None) -> DataFrame:
    """Staging call records of the loadable records.

    recs must come from ``export_records(..., file_columns=("bucket", "object_name"),
    keep_cells=True)``.  Output: file_id, row_no and the staging columns;
    IngestedAt is the given column or NULL.
    """
    return keep_good(judged_calls(recs, zone, ingested_at)).drop("good")


def judged_calls(recs: DataFrame, zone: str = DEFAULT_ZONE, ingested_at=None) -> DataFrame:
    """Every record with its verdict good and, for good ones, its staging columns.

    One pass gives both the rows to stage and the per-file counts.
    """
    calls = fingerprint_good(call_fields(recs, zone)).withColumns({
        "SourceFile": source_uri(F.col("bucket"), F.col("object_name")),
        "_raw": raw_json_of(F.col("cells"), F.col("raw_keys")),
        "IngestedAt": ingested_at if ingested_at is not None else F.lit(None).cast("timestamp"),
        **{c: F.lit(None).cast("string") for c in CONSTANT_NULL_COLUMNS},
    })
    return calls.select("file_id", "row_no", "good", *STAGING_COLUMNS)
