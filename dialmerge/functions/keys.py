"""Identity keys and call fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmerge.functions.times import utc_minute_text


def fold_key(c: Column) -> Column:
    """A key as text with NULL folded to ''; nothing trimmed or re-cased."""
    return F.coalesce(c.cast("string"), F.lit(""))


def dedup_key(phone: Column, lead: Column, list_id: Column, disposition: Column,
              date_secs: Column) -> Column:
    """phone|lead|list|disposition|UTC minute; NULL parts become '', pipes unescaped.

    date_secs is the call time as unix seconds.
    """
    return F.concat_ws("|", fold_key(phone), fold_key(lead), fold_key(list_id),
                       fold_key(disposition), utc_minute_text(date_secs))


def row_hash(key: Column) -> Column:
    """Lower-case hex SHA-256 of the key's UTF-8 bytes."""
    return F.sha2(key, 256)
