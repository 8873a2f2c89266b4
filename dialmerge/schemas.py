"""Column lists and schemas of the call tables."""

from pyspark.sql import types as T

# The four identity columns two calls must share (NULL folded to '') to match.
MATCH_KEYS = ["Phone", "LeadID", "ListID", "Disposition"]

# Columns of the clean call table, in insert order.
CLEAN_COLUMNS = [
    "Date", "FirstName", "LastName", "CallNotes", "Phone", "Email", "LeadID",
    "SiteName", "ListID", "Disposition", "TalkTime", "TermReason",
    "SubscriberID", "ListDescription", "Source", "LeadType", "Address",
    "SourceLocalTime", "SourceTimezone", "SourceFile", "RowHash", "DedupKey",
    "IngestedAt",
]

# Staging is the clean columns plus the raw record as JSON text.
STAGING_COLUMNS = CLEAN_COLUMNS + ["_raw"]

# Fields of a normalised record as written to NDJSON (staging without IngestedAt).
NDJSON_COLUMNS = [c for c in STAGING_COLUMNS if c != "IngestedAt"]

# Business columns that the loader always leaves empty.
CONSTANT_NULL_COLUMNS = ["SiteName", "TermReason", "SubscriberID", "Source", "LeadType"]


def _field(name):
    if name in ("Date", "IngestedAt"):
        return T.StructField(name, T.TimestampType(), True)
    return T.StructField(name, T.StringType(), True)


CLEAN_SCHEMA = T.StructType([_field(c) for c in CLEAN_COLUMNS])
STAGING_SCHEMA = T.StructType([_field(c) for c in STAGING_COLUMNS])
NDJSON_SCHEMA = T.StructType([_field(c) for c in NDJSON_COLUMNS])

AUDIT_SCHEMA = T.StructType([
    T.StructField("SourceFile", T.StringType(), True),
    T.StructField("RowsTotal", T.LongType(), True),
    T.StructField("RowsInserted", T.LongType(), True),
    T.StructField("RowsSkippedExisting", T.LongType(), True),
    T.StructField("RowsErrored", T.LongType(), True),
    T.StructField("Notes", T.StringType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("object_name", T.StringType(), True),
    T.StructField("uploaded_at", T.TimestampType(), True),
    T.StructField("processed_at", T.TimestampType(), True),
])
